-- Per trial and entity: source rows (repeated ids once) against rows of the conformed table;
-- target counts are NULL when the trial is not in the trial hub.
WITH keys AS (SELECT DISTINCT nct_id FROM studies),
     hub AS (SELECT primary_registry_id AS nct_id FROM (
{{conform_trial}}
     )),
     src AS (
       SELECT 'conditions' AS entity, nct_id, count(*) AS n FROM (SELECT DISTINCT nct_id, id FROM conditions) GROUP BY 1, 2
       UNION ALL SELECT 'sponsors', nct_id, count(*) FROM (SELECT DISTINCT nct_id, id FROM sponsors) GROUP BY 1, 2
       UNION ALL SELECT 'overall_officials', nct_id, count(*) FROM (SELECT DISTINCT nct_id, id FROM overall_officials) GROUP BY 1, 2
       UNION ALL SELECT 'facilities', nct_id, count(*) FROM (SELECT DISTINCT nct_id, id FROM facilities) GROUP BY 1, 2
       UNION ALL SELECT 'interventions', nct_id, count(*) FROM (SELECT DISTINCT nct_id, id FROM interventions) GROUP BY 1, 2
       UNION ALL SELECT 'design_groups', nct_id, count(*) FROM (SELECT DISTINCT nct_id, id FROM design_groups) GROUP BY 1, 2
       UNION ALL SELECT 'result_groups', nct_id, count(*) FROM (SELECT DISTINCT nct_id, id FROM result_groups) GROUP BY 1, 2
       UNION ALL SELECT 'reported_events', nct_id, count(*) FROM (SELECT DISTINCT nct_id, id FROM reported_events) GROUP BY 1, 2),
     tgt AS (
       SELECT 'conditions' AS entity, nct_id, count(*) AS n FROM (
{{trial_indication}}
       ) GROUP BY 1, 2
       UNION ALL SELECT 'sponsors', nct_id, count(*) FROM (
{{trial_sponsor}}
       ) GROUP BY 1, 2
       UNION ALL SELECT 'overall_officials', nct_id, count(*) FROM (
{{trial_investigator}}
       ) GROUP BY 1, 2
       UNION ALL SELECT 'facilities', nct_id, count(*) FROM (
{{trial_site}}
       ) GROUP BY 1, 2
       UNION ALL SELECT 'interventions', nct_id, count(*) FROM (
{{intervention}}
       ) GROUP BY 1, 2
       UNION ALL SELECT 'design_groups', nct_id, count(*) FROM (
{{arm}}
       ) GROUP BY 1, 2
       UNION ALL SELECT 'result_groups', nct_id, count(*) FROM (
{{result_group}}
       ) GROUP BY 1, 2
       UNION ALL SELECT 'reported_events', nct_id, count(*) FROM (
{{adverse_event}}
       ) GROUP BY 1, 2),
     entities AS (SELECT unnest(['conditions', 'sponsors', 'overall_officials', 'facilities', 'interventions',
                                 'design_groups', 'result_groups', 'reported_events']) AS entity)
SELECT k.nct_id, e.entity, CAST(coalesce(s.n, 0) AS BIGINT) AS source_n,
       CAST(CASE WHEN h.nct_id IS NOT NULL THEN coalesce(t.n, 0) END AS BIGINT) AS target_n,
       h.nct_id IS NOT NULL AS in_target
FROM keys k CROSS JOIN entities e
LEFT JOIN src s ON s.nct_id = k.nct_id AND s.entity = e.entity
LEFT JOIN tgt t ON t.nct_id = k.nct_id AND t.entity = e.entity
LEFT JOIN hub h ON h.nct_id = k.nct_id
