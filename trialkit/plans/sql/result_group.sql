-- Result groups per trial, code and type; the largest id's title (default 'Untitled') and description.
SELECT nct_id, ctgov_group_code AS group_code, result_type,
       coalesce(nullif(arg_max_null(title, id), ''), 'Untitled') AS title, arg_max_null(description, id) AS description
FROM result_groups WHERE nct_id IN (SELECT nct_id FROM studies)
GROUP BY 1, 2, 3
