-- Arms keyed by the source row id as text.
SELECT DISTINCT nct_id, CAST(id AS VARCHAR) AS arm_code, title AS arm_title, group_type AS arm_type, description
FROM design_groups WHERE nct_id IN (SELECT nct_id FROM studies)
