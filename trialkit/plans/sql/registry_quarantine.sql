-- Trial versions accepted or rejected, all or nothing, with the first reason.
SELECT nct_id, snapshot_date, reason IS NULL AS accepted, reason
FROM (SELECT nct_id, snapshot_date,
             CASE WHEN bool_or(brief_title IS NULL) THEN 'title_missing'
                  WHEN count(DISTINCT s) > 1 THEN 'duplicate_version' END AS reason
      FROM (SELECT *, to_json(studies) AS s FROM studies) GROUP BY 1, 2)
