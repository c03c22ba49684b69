-- One record per trial: latest title and status, sorted name lists, first three facilities by id.
WITH l AS (
  SELECT nct_id, brief_title, overall_status
  FROM (SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY snapshot_date DESC) AS rn
        FROM (SELECT DISTINCT * FROM studies))
  WHERE rn = 1),
sp AS (SELECT nct_id, list(name ORDER BY name ASC NULLS LAST) AS sponsors
       FROM (SELECT DISTINCT ON (id) * FROM sponsors) GROUP BY nct_id),
ar AS (SELECT nct_id, list(title ORDER BY title ASC NULLS LAST) AS arms
       FROM (SELECT DISTINCT ON (id) * FROM design_groups) GROUP BY nct_id),
iv AS (SELECT nct_id, list(name ORDER BY name ASC NULLS LAST) AS interventions
       FROM (SELECT DISTINCT ON (id) * FROM interventions) GROUP BY nct_id),
fa AS (SELECT nct_id, list(name ORDER BY id) AS facilities
       FROM (SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY id) AS rn
             FROM (SELECT DISTINCT ON (id) * FROM facilities))
       WHERE rn <= 3 GROUP BY nct_id)
SELECT l.nct_id, l.brief_title, l.overall_status,
       coalesce(sp.sponsors, []::VARCHAR[]) AS sponsors, coalesce(ar.arms, []::VARCHAR[]) AS arms,
       coalesce(iv.interventions, []::VARCHAR[]) AS interventions,
       coalesce(fa.facilities, []::VARCHAR[]) AS facilities
FROM l
LEFT JOIN sp ON sp.nct_id = l.nct_id
LEFT JOIN ar ON ar.nct_id = l.nct_id
LEFT JOIN iv ON iv.nct_id = l.nct_id
LEFT JOIN fa ON fa.nct_id = l.nct_id
