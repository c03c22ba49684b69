-- The 2026-06-01 snapshot rows of studies, exact repeats once.
SELECT DISTINCT nct_id, snapshot_date, brief_title, overall_status, enrollment, last_update_submitted_date
FROM studies WHERE snapshot_date = DATE '2026-06-01'
