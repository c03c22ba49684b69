-- First five rows of each previewed table by all columns (NULLs first), one row per column,
-- values as text cut at 100 characters with '...'.
WITH p_studies AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY nct_id ASC NULLS FIRST, snapshot_date ASC NULLS FIRST, brief_title ASC NULLS FIRST, official_title ASC NULLS FIRST, acronym ASC NULLS FIRST, study_type ASC NULLS FIRST, phase ASC NULLS FIRST, overall_status ASC NULLS FIRST, why_stopped ASC NULLS FIRST, has_dmc ASC NULLS FIRST, source_class ASC NULLS FIRST, enrollment ASC NULLS FIRST, enrollment_type ASC NULLS FIRST, start_date ASC NULLS FIRST, start_date_type ASC NULLS FIRST, primary_completion_date ASC NULLS FIRST, completion_date ASC NULLS FIRST, completion_date_type ASC NULLS FIRST, plan_to_share_ipd ASC NULLS FIRST, last_update_submitted_date ASC NULLS FIRST, study_first_posted_date ASC NULLS FIRST, results_first_submitted_date ASC NULLS FIRST) AS row_no FROM studies)
       WHERE row_no <= 5),
     p_conditions AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY id ASC NULLS FIRST, nct_id ASC NULLS FIRST, name ASC NULLS FIRST) AS row_no FROM conditions)
       WHERE row_no <= 5),
     p_sponsors AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY id ASC NULLS FIRST, nct_id ASC NULLS FIRST, name ASC NULLS FIRST, agency_class ASC NULLS FIRST, lead_or_collaborator ASC NULLS FIRST) AS row_no FROM sponsors)
       WHERE row_no <= 5),
     p_facilities AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY id ASC NULLS FIRST, nct_id ASC NULLS FIRST, status ASC NULLS FIRST, name ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, zip ASC NULLS FIRST, country ASC NULLS FIRST) AS row_no FROM facilities)
       WHERE row_no <= 5),
     p_reported_events AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY id ASC NULLS FIRST, nct_id ASC NULLS FIRST, result_group_id ASC NULLS FIRST, ctgov_group_code ASC NULLS FIRST, time_frame ASC NULLS FIRST, event_type ASC NULLS FIRST, subjects_affected ASC NULLS FIRST, subjects_at_risk ASC NULLS FIRST, event_count ASC NULLS FIRST, organ_system ASC NULLS FIRST, adverse_event_term ASC NULLS FIRST, frequency_threshold ASC NULLS FIRST, vocab ASC NULLS FIRST, assessment ASC NULLS FIRST, description ASC NULLS FIRST) AS row_no FROM reported_events)
       WHERE row_no <= 5),
     p_load_ledger AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY source_record_id ASC NULLS FIRST, source_code ASC NULLS FIRST, status ASC NULLS FIRST, error_message ASC NULLS FIRST, created_at ASC NULLS FIRST, last_attempt_at ASC NULLS FIRST, processed_at ASC NULLS FIRST, updated_at ASC NULLS FIRST) AS row_no FROM load_ledger)
       WHERE row_no <= 5),
     cells AS (
       SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'nct_id' AS column_name, nct_id AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'snapshot_date' AS column_name, strftime(snapshot_date, '%Y-%m-%d') AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'brief_title' AS column_name, brief_title AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'official_title' AS column_name, official_title AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'acronym' AS column_name, acronym AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'study_type' AS column_name, study_type AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'phase' AS column_name, phase AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'overall_status' AS column_name, overall_status AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'why_stopped' AS column_name, why_stopped AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'has_dmc' AS column_name, CAST(has_dmc AS VARCHAR) AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'source_class' AS column_name, source_class AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'enrollment' AS column_name, CAST(enrollment AS VARCHAR) AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'enrollment_type' AS column_name, enrollment_type AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'start_date' AS column_name, strftime(start_date, '%Y-%m-%d') AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'start_date_type' AS column_name, start_date_type AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'primary_completion_date' AS column_name, strftime(primary_completion_date, '%Y-%m-%d') AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'completion_date' AS column_name, strftime(completion_date, '%Y-%m-%d') AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'completion_date_type' AS column_name, completion_date_type AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'plan_to_share_ipd' AS column_name, plan_to_share_ipd AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'last_update_submitted_date' AS column_name, strftime(last_update_submitted_date, '%Y-%m-%d') AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'study_first_posted_date' AS column_name, strftime(study_first_posted_date, '%Y-%m-%d') AS v FROM p_studies
       UNION ALL SELECT 'studies' AS table_name, CAST(row_no AS INTEGER) AS row, 'results_first_submitted_date' AS column_name, strftime(results_first_submitted_date, '%Y-%m-%d') AS v FROM p_studies
       UNION ALL SELECT 'conditions' AS table_name, CAST(row_no AS INTEGER) AS row, 'id' AS column_name, CAST(id AS VARCHAR) AS v FROM p_conditions
       UNION ALL SELECT 'conditions' AS table_name, CAST(row_no AS INTEGER) AS row, 'nct_id' AS column_name, nct_id AS v FROM p_conditions
       UNION ALL SELECT 'conditions' AS table_name, CAST(row_no AS INTEGER) AS row, 'name' AS column_name, name AS v FROM p_conditions
       UNION ALL SELECT 'sponsors' AS table_name, CAST(row_no AS INTEGER) AS row, 'id' AS column_name, CAST(id AS VARCHAR) AS v FROM p_sponsors
       UNION ALL SELECT 'sponsors' AS table_name, CAST(row_no AS INTEGER) AS row, 'nct_id' AS column_name, nct_id AS v FROM p_sponsors
       UNION ALL SELECT 'sponsors' AS table_name, CAST(row_no AS INTEGER) AS row, 'name' AS column_name, name AS v FROM p_sponsors
       UNION ALL SELECT 'sponsors' AS table_name, CAST(row_no AS INTEGER) AS row, 'agency_class' AS column_name, agency_class AS v FROM p_sponsors
       UNION ALL SELECT 'sponsors' AS table_name, CAST(row_no AS INTEGER) AS row, 'lead_or_collaborator' AS column_name, lead_or_collaborator AS v FROM p_sponsors
       UNION ALL SELECT 'facilities' AS table_name, CAST(row_no AS INTEGER) AS row, 'id' AS column_name, CAST(id AS VARCHAR) AS v FROM p_facilities
       UNION ALL SELECT 'facilities' AS table_name, CAST(row_no AS INTEGER) AS row, 'nct_id' AS column_name, nct_id AS v FROM p_facilities
       UNION ALL SELECT 'facilities' AS table_name, CAST(row_no AS INTEGER) AS row, 'status' AS column_name, status AS v FROM p_facilities
       UNION ALL SELECT 'facilities' AS table_name, CAST(row_no AS INTEGER) AS row, 'name' AS column_name, name AS v FROM p_facilities
       UNION ALL SELECT 'facilities' AS table_name, CAST(row_no AS INTEGER) AS row, 'city' AS column_name, city AS v FROM p_facilities
       UNION ALL SELECT 'facilities' AS table_name, CAST(row_no AS INTEGER) AS row, 'state' AS column_name, state AS v FROM p_facilities
       UNION ALL SELECT 'facilities' AS table_name, CAST(row_no AS INTEGER) AS row, 'zip' AS column_name, zip AS v FROM p_facilities
       UNION ALL SELECT 'facilities' AS table_name, CAST(row_no AS INTEGER) AS row, 'country' AS column_name, country AS v FROM p_facilities
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'id' AS column_name, CAST(id AS VARCHAR) AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'nct_id' AS column_name, nct_id AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'result_group_id' AS column_name, CAST(result_group_id AS VARCHAR) AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'ctgov_group_code' AS column_name, ctgov_group_code AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'time_frame' AS column_name, time_frame AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'event_type' AS column_name, event_type AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'subjects_affected' AS column_name, CAST(subjects_affected AS VARCHAR) AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'subjects_at_risk' AS column_name, CAST(subjects_at_risk AS VARCHAR) AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'event_count' AS column_name, CAST(event_count AS VARCHAR) AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'organ_system' AS column_name, organ_system AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'adverse_event_term' AS column_name, adverse_event_term AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'frequency_threshold' AS column_name, CAST(frequency_threshold AS VARCHAR) AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'vocab' AS column_name, vocab AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'assessment' AS column_name, assessment AS v FROM p_reported_events
       UNION ALL SELECT 'reported_events' AS table_name, CAST(row_no AS INTEGER) AS row, 'description' AS column_name, description AS v FROM p_reported_events
       UNION ALL SELECT 'load_ledger' AS table_name, CAST(row_no AS INTEGER) AS row, 'source_record_id' AS column_name, source_record_id AS v FROM p_load_ledger
       UNION ALL SELECT 'load_ledger' AS table_name, CAST(row_no AS INTEGER) AS row, 'source_code' AS column_name, source_code AS v FROM p_load_ledger
       UNION ALL SELECT 'load_ledger' AS table_name, CAST(row_no AS INTEGER) AS row, 'status' AS column_name, status AS v FROM p_load_ledger
       UNION ALL SELECT 'load_ledger' AS table_name, CAST(row_no AS INTEGER) AS row, 'error_message' AS column_name, error_message AS v FROM p_load_ledger
       UNION ALL SELECT 'load_ledger' AS table_name, CAST(row_no AS INTEGER) AS row, 'created_at' AS column_name, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS v FROM p_load_ledger
       UNION ALL SELECT 'load_ledger' AS table_name, CAST(row_no AS INTEGER) AS row, 'last_attempt_at' AS column_name, strftime(last_attempt_at, '%Y-%m-%d %H:%M:%S') AS v FROM p_load_ledger
       UNION ALL SELECT 'load_ledger' AS table_name, CAST(row_no AS INTEGER) AS row, 'processed_at' AS column_name, strftime(processed_at, '%Y-%m-%d %H:%M:%S') AS v FROM p_load_ledger
       UNION ALL SELECT 'load_ledger' AS table_name, CAST(row_no AS INTEGER) AS row, 'updated_at' AS column_name, strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS v FROM p_load_ledger)
SELECT table_name, row, column_name, CASE WHEN length(v) > 100 THEN substr(v, 1, 100) || '...' ELSE v END AS value
FROM cells
