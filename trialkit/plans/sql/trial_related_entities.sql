-- Distinct organizations, sites and indications of every trial.
SELECT DISTINCT * FROM (
  SELECT nct_id, 'organization' AS entity, lower(nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '')) AS name FROM sponsors
  UNION ALL SELECT nct_id, 'organization', lower(nullif(regexp_replace(affiliation, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '')) FROM overall_officials
  UNION ALL SELECT nct_id, 'site', nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '') FROM facilities
  UNION ALL SELECT nct_id, 'indication', nullif(regexp_replace(name, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]+$', '', 'g'), '') FROM conditions)
WHERE name IS NOT NULL AND nct_id IN (SELECT nct_id FROM studies)
