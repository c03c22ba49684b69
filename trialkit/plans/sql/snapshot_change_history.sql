-- Changed fields between consecutive single-row snapshot versions of each trial.
WITH v AS (SELECT DISTINCT nct_id, snapshot_date, brief_title, official_title, overall_status, phase,
                  CAST(enrollment AS VARCHAR) AS enrollment, enrollment_type, why_stopped,
                  strftime(completion_date, '%Y-%m-%d') AS completion_date FROM studies),
     s AS (SELECT * FROM v WHERE (nct_id, snapshot_date) IN
             (SELECT (nct_id, snapshot_date) FROM v GROUP BY nct_id, snapshot_date HAVING count(*) = 1)),
     p AS (SELECT *, lag(snapshot_date) OVER w AS from_date,
                  lag(brief_title) OVER w AS o_brief_title, lag(official_title) OVER w AS o_official_title,
                  lag(overall_status) OVER w AS o_overall_status, lag(phase) OVER w AS o_phase,
                  lag(enrollment) OVER w AS o_enrollment, lag(enrollment_type) OVER w AS o_enrollment_type,
                  lag(why_stopped) OVER w AS o_why_stopped, lag(completion_date) OVER w AS o_completion_date
           FROM s WINDOW w AS (PARTITION BY nct_id ORDER BY snapshot_date))
SELECT nct_id, from_date, snapshot_date AS to_date, field, old_value, new_value FROM (
  SELECT *, 'brief_title' AS field, o_brief_title AS old_value, brief_title AS new_value FROM p
  UNION ALL SELECT *, 'official_title', o_official_title, official_title FROM p
  UNION ALL SELECT *, 'overall_status', o_overall_status, overall_status FROM p
  UNION ALL SELECT *, 'phase', o_phase, phase FROM p
  UNION ALL SELECT *, 'enrollment', o_enrollment, enrollment FROM p
  UNION ALL SELECT *, 'enrollment_type', o_enrollment_type, enrollment_type FROM p
  UNION ALL SELECT *, 'why_stopped', o_why_stopped, why_stopped FROM p
  UNION ALL SELECT *, 'completion_date', o_completion_date, completion_date FROM p)
WHERE from_date IS NOT NULL AND old_value IS DISTINCT FROM new_value
