-- Exact row count and stored column list, with Spark type names, of each source table.
WITH cols AS (
  SELECT table_name, ordinal_position AS position, column_name, data_type, is_nullable = 'YES' AS nullable
  FROM information_schema.columns
  WHERE table_name IN ('studies', 'conditions', 'sponsors', 'overall_officials', 'facilities', 'interventions',
                       'design_groups', 'design_group_interventions', 'result_groups', 'reported_events',
                       'trial_xml', 'load_ledger')),
counts AS (
  SELECT 'studies' AS table_name, count(*) AS n FROM studies
  UNION ALL SELECT 'conditions', count(*) FROM conditions
  UNION ALL SELECT 'sponsors', count(*) FROM sponsors
  UNION ALL SELECT 'overall_officials', count(*) FROM overall_officials
  UNION ALL SELECT 'facilities', count(*) FROM facilities
  UNION ALL SELECT 'interventions', count(*) FROM interventions
  UNION ALL SELECT 'design_groups', count(*) FROM design_groups
  UNION ALL SELECT 'design_group_interventions', count(*) FROM design_group_interventions
  UNION ALL SELECT 'result_groups', count(*) FROM result_groups
  UNION ALL SELECT 'reported_events', count(*) FROM reported_events
  UNION ALL SELECT 'trial_xml', count(*) FROM trial_xml
  UNION ALL SELECT 'load_ledger', count(*) FROM load_ledger)
SELECT c.table_name, CAST(n.n AS BIGINT) AS rows, CAST(c.position AS INTEGER) AS position, c.column_name,
       CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
            WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(c.data_type) END AS data_type,
       c.nullable
FROM cols c JOIN counts n ON n.table_name = c.table_name
