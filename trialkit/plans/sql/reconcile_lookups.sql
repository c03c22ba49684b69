-- Per trial: distinct source lookups against linked bridge rows.
WITH t AS (SELECT DISTINCT nct_id FROM studies),
src AS (
  SELECT nct_id, 'organization' AS lookup, count(DISTINCT n) AS c FROM (SELECT nct_id, nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '') n FROM sponsors) WHERE n IS NOT NULL GROUP BY 1
  UNION ALL SELECT nct_id, 'person', count(DISTINCT n) FROM (SELECT nct_id, nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '') n FROM overall_officials) WHERE n IS NOT NULL GROUP BY 1
  UNION ALL SELECT nct_id, 'condition', count(DISTINCT n) FROM (SELECT nct_id, nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '') n FROM conditions) WHERE n IS NOT NULL GROUP BY 1
  UNION ALL SELECT nct_id, 'site', count(*) FROM (SELECT DISTINCT nct_id, name, city, state, zip FROM facilities WHERE name IS NOT NULL) GROUP BY 1),
tgt AS (
  SELECT nct_id, 'organization' AS lookup, count(*) AS c FROM (SELECT DISTINCT nct_id, lower(nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '')), agency_class,
         coalesce(nullif(lower(lead_or_collaborator), ''), 'sponsor') FROM sponsors WHERE nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '') IS NOT NULL AND nct_id IN (SELECT nct_id FROM t)) GROUP BY 1
  UNION ALL SELECT nct_id, 'person', count(*) FROM (SELECT DISTINCT nct_id, nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), ''), role FROM overall_officials
         WHERE nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '') IS NOT NULL AND nct_id IN (SELECT nct_id FROM t)) GROUP BY 1
  UNION ALL SELECT nct_id, 'condition', count(*) FROM (SELECT DISTINCT nct_id, nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '') FROM conditions
         WHERE nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '') IS NOT NULL AND nct_id IN (SELECT nct_id FROM t)) GROUP BY 1
  UNION ALL SELECT nct_id, 'site', count(*) FROM (SELECT DISTINCT nct_id, nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), ''), city, state, zip FROM facilities
         WHERE nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '') IS NOT NULL AND nct_id IN (SELECT nct_id FROM t)) GROUP BY 1),
l AS (SELECT nct_id, lookup FROM t, (VALUES ('organization'), ('person'), ('condition'), ('site')) v(lookup))
SELECT l.nct_id, l.lookup, coalesce(src.c, 0) AS source_n, coalesce(tgt.c, 0) AS target_n
FROM l LEFT JOIN src USING (nct_id, lookup) LEFT JOIN tgt USING (nct_id, lookup)
