-- Per trial: distinct sites, sponsors and arms, and whether results exist.
WITH t AS (SELECT DISTINCT nct_id FROM studies),
s AS (SELECT nct_id, count(*) AS n FROM (SELECT DISTINCT nct_id, nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '') AS nm, city, state, zip FROM facilities) WHERE nm IS NOT NULL GROUP BY 1),
p AS (SELECT nct_id, count(DISTINCT lower(nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), ''))) AS n FROM sponsors GROUP BY 1),
a AS (SELECT nct_id, count(DISTINCT id) AS n FROM design_groups GROUP BY 1),
r AS (SELECT DISTINCT nct_id FROM result_groups)
SELECT t.nct_id, coalesce(s.n, 0) AS number_of_sites, coalesce(p.n, 0) AS number_of_sponsors,
       coalesce(a.n, 0) AS number_of_arms, r.nct_id IS NOT NULL AS has_results
FROM t LEFT JOIN s USING (nct_id) LEFT JOIN p USING (nct_id) LEFT JOIN a USING (nct_id) LEFT JOIN r USING (nct_id)
