-- Adverse-event totals per organ system, upper-cased stripped term and event type.
SELECT organ_system, term, event_type, count(DISTINCT nct_id) AS trials,
       coalesce(sum(subjects_affected), 0) AS affected, coalesce(sum(event_count), 0) AS events
FROM (SELECT DISTINCT ON (id) *, upper(regexp_replace(adverse_event_term, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g')) AS term
      FROM reported_events
      WHERE nct_id IN (SELECT nct_id FROM studies) AND adverse_event_term IS NOT NULL AND adverse_event_term <> '')
GROUP BY 1, 2, 3
