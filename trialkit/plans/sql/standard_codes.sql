-- Standard codes of each trial's latest titled version, its sponsors' roles and its reported outcomes.
WITH t AS (
  SELECT nct_id, study_type, phase, overall_status
  FROM (SELECT *, row_number() OVER (PARTITION BY nct_id ORDER BY snapshot_date DESC) AS rn
        FROM (SELECT DISTINCT * FROM studies WHERE brief_title IS NOT NULL))
  WHERE rn = 1),
sex AS (SELECT nct_id, max(gender) AS sex FROM study_details GROUP BY nct_id),
roles AS (
  SELECT nct_id, list_sort(list(DISTINCT CASE lower(trim(lead_or_collaborator)) WHEN 'lead' THEN 'sponsor' ELSE 'collaborator' END)) AS codes
  FROM sponsors WHERE lower(trim(lead_or_collaborator)) IN ('lead', 'collaborator') GROUP BY nct_id),
types AS (
  SELECT nct_id, list_sort(list(DISTINCT replace(lower(trim(outcome_type)), 'post_hoc', 'other'))) AS codes
  FROM outcomes WHERE lower(trim(outcome_type)) IN ('primary', 'secondary', 'other', 'post_hoc') GROUP BY nct_id)
SELECT nct_id AS primary_registry_id,
       study_type,
       CASE upper(trim(study_type)) WHEN 'INTERVENTIONAL' THEN 'Interventional' WHEN 'OBSERVATIONAL' THEN 'Observational'
            WHEN 'EXPANDED_ACCESS' THEN 'Expanded Access' END AS study_type_code,
       phase,
       CASE upper(trim(phase)) WHEN 'EARLY_PHASE1' THEN 'Early Phase 1' WHEN 'PHASE1' THEN 'Phase 1'
            WHEN 'PHASE1/PHASE2' THEN 'Phase 1/Phase 2' WHEN 'PHASE2' THEN 'Phase 2'
            WHEN 'PHASE2/PHASE3' THEN 'Phase 2/Phase 3' WHEN 'PHASE3' THEN 'Phase 3' WHEN 'PHASE4' THEN 'Phase 4'
            WHEN 'NA' THEN 'Not Applicable' END AS phase_code,
       overall_status AS status,
       CASE upper(trim(overall_status)) WHEN 'NOT_YET_RECRUITING' THEN 'Not yet recruiting'
            WHEN 'RECRUITING' THEN 'Recruiting' WHEN 'ENROLLING_BY_INVITATION' THEN 'Enrolling by invitation'
            WHEN 'ACTIVE_NOT_RECRUITING' THEN 'Active, not recruiting' WHEN 'SUSPENDED' THEN 'Suspended'
            WHEN 'TERMINATED' THEN 'Terminated' WHEN 'COMPLETED' THEN 'Completed' WHEN 'WITHDRAWN' THEN 'Withdrawn'
            WHEN 'UNKNOWN' THEN 'Unknown status' END AS status_code,
       sex,
       CASE upper(trim(sex)) WHEN 'ALL' THEN 'All' WHEN 'FEMALE' THEN 'Female' WHEN 'MALE' THEN 'Male' END AS sex_code,
       coalesce(roles.codes, []) AS sponsor_role_codes,
       coalesce(types.codes, []) AS outcome_type_codes
FROM t LEFT JOIN sex USING (nct_id) LEFT JOIN roles USING (nct_id) LEFT JOIN types USING (nct_id)
