-- Two smallest trial ids per cohort over each trial's latest snapshot row.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY snapshot_date DESC) rn FROM studies) WHERE rn = 1),
     r AS (SELECT DISTINCT nct_id FROM result_groups)
(SELECT nct_id, 'interventional_phase3' AS category FROM l WHERE study_type = 'INTERVENTIONAL' AND phase = 'PHASE3' ORDER BY nct_id LIMIT 2)
UNION ALL
(SELECT nct_id, 'observational' FROM l WHERE study_type = 'OBSERVATIONAL' ORDER BY nct_id LIMIT 2)
UNION ALL
(SELECT nct_id, 'with_results' FROM l WHERE has_dmc AND nct_id IN (SELECT nct_id FROM r) ORDER BY nct_id LIMIT 2)
