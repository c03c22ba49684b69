-- Candidate ids per source: checked, added (not yet queued) and skipped (already queued).
WITH cand AS (SELECT DISTINCT 'ctgov' AS source_code, nct_id AS id FROM studies
              UNION SELECT DISTINCT 'isrctn', isrctn_id FROM trial_xml),
     k AS (SELECT DISTINCT source_code, source_record_id FROM load_ledger)
SELECT c.source_code, count(*) AS checked, count(*) FILTER (WHERE k.source_record_id IS NULL) AS added,
       count(*) FILTER (WHERE k.source_record_id IS NOT NULL) AS skipped
FROM cand c LEFT JOIN k ON c.source_code = k.source_code AND c.id = k.source_record_id
GROUP BY 1
