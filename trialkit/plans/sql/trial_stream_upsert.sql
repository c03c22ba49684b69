-- Final trial hub after streaming every studies row: the latest titled version per trial.
SELECT nct_id AS primary_registry_id, brief_title AS title, overall_status AS status,
       CASE WHEN upper(enrollment_type) IN ('ANTICIPATED', 'ESTIMATED') THEN enrollment END AS enrollment_planned,
       CASE WHEN upper(enrollment_type) = 'ACTUAL' THEN enrollment END AS enrollment_actual,
       last_update_submitted_date AS source_last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY snapshot_date DESC) AS rn
      FROM (SELECT DISTINCT * FROM studies WHERE brief_title IS NOT NULL))
WHERE rn = 1
