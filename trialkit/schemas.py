"""Declared schemas of the source tables.

Source tables are read with these schemas, never inferred: a missing table or
column is an error at plan time rather than a silent column of NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Relational registry snapshot: one table per entity, keyed by nct_id; every
# table except studies carries a source row id.
SOURCE_DDL = {
    "studies": (
        "nct_id string, snapshot_date date, brief_title string, official_title string, acronym string, "
        "study_type string, phase string, overall_status string, why_stopped string, has_dmc boolean, "
        "source_class string, enrollment int, enrollment_type string, start_date date, "
        "start_date_type string, primary_completion_date date, completion_date date, "
        "completion_date_type string, plan_to_share_ipd string, last_update_submitted_date date, "
        "study_first_posted_date date, results_first_submitted_date date"),
    "conditions": "id bigint, nct_id string, name string",
    "sponsors": "id bigint, nct_id string, name string, agency_class string, lead_or_collaborator string",
    "overall_officials": "id bigint, nct_id string, role string, name string, affiliation string",
    "facilities": ("id bigint, nct_id string, status string, name string, city string, state string, "
                   "zip string, country string"),
    "interventions": "id bigint, nct_id string, intervention_type string, name string, description string",
    "design_groups": "id bigint, nct_id string, group_type string, title string, description string",
    "design_group_interventions": "id bigint, nct_id string, design_group_id bigint, intervention_id bigint",
    "result_groups": ("id bigint, nct_id string, ctgov_group_code string, result_type string, title string, "
                      "description string"),
    "reported_events": (
        "id bigint, nct_id string, result_group_id bigint, ctgov_group_code string, time_frame string, "
        "event_type string, subjects_affected int, subjects_at_risk int, event_count int, "
        "organ_system string, adverse_event_term string, frequency_threshold double, vocab string, "
        "assessment string, description string"),
    # Landed documents of the XML registry and the load ledger.
    "trial_xml": "isrctn_id string, raw_xml string, fetched_at timestamp",
    "load_ledger": (
        "source_record_id string, source_code string, status string, error_message string, "
        "created_at timestamp, last_attempt_at timestamp, processed_at timestamp, updated_at timestamp"),
}

# Optional satellites of a full registry dump; jobs that need them take them
# as DataFrames.
SATELLITE_DDL = {
    "designs": ("id bigint, nct_id string, allocation string, intervention_model string, "
                "observational_model string, primary_purpose string, time_perspective string, masking string"),
    "id_information": "id bigint, nct_id string, id_value string, id_type string",
    "keywords": "id bigint, nct_id string, name string",
    "central_contacts": "id bigint, nct_id string, name string, phone string, email string",
    "provided_documents": "id bigint, nct_id string, document_type string, document_date date, url string",
    "study_references": "id bigint, nct_id string, pmid string, reference_type string, citation string",
    "eligibilities": "id bigint, nct_id string, criteria string",
    "design_outcomes": ("id bigint, nct_id string, outcome_type string, measure string, time_frame string, "
                        "description string"),
    "outcomes": ("id bigint, nct_id string, outcome_type string, title string, description string, "
                 "time_frame string"),
    "outcome_measurements": (
        "id bigint, nct_id string, outcome_id bigint, result_group_id bigint, classification string, "
        "category string, title string, description string, units string, param_type string, "
        "param_value string, param_value_num double, dispersion_type string, dispersion_value string, "
        "dispersion_value_num double, dispersion_lower_limit double, dispersion_upper_limit double, "
        "explanation_of_na string"),
    "outcome_analyses": (
        "id bigint, nct_id string, outcome_id bigint, non_inferiority_type string, "
        "non_inferiority_description string, param_type string, param_value double, "
        "dispersion_type string, dispersion_value double, p_value_modifier string, p_value double, "
        "ci_n_sides string, ci_percent double, ci_lower_limit double, ci_upper_limit double, "
        "method string, method_description string, estimate_description string, "
        "result_group_ids array<bigint>"),
    # What else the registry says of a trial, one row each; see `trialkit.plans.details`.
    "study_details": (
        "nct_id string, allocation string, intervention_model string, observational_model string, "
        "primary_purpose string, time_perspective string, masking string, gender string, criteria string, "
        "minimum_age string, maximum_age string, healthy_volunteers boolean, adult boolean, child boolean, "
        "older_adult boolean, sampling_method string, population string, brief_summary string, "
        "detailed_description string, number_of_facilities int, were_results_reported boolean, "
        "id_information array<struct<id_value: string, id_type: string>>, keywords array<string>, "
        "central_contacts array<struct<name: string, phone: string, email: string>>, "
        "provided_documents array<struct<document_type: string, document_date: date, url: string>>, "
        "study_references array<struct<pmid: string, reference_type: string, citation: string>>, "
        "design_outcomes array<struct<outcome_type: string, measure: string, time_frame: string, "
        "description: string>>"),
    "outcome_analysis_groups": "id bigint, nct_id string, outcome_analysis_id bigint, result_group_id bigint",
}

RELATIONAL_TABLES = ["studies", "conditions", "sponsors", "overall_officials", "facilities", "interventions",
                     "design_groups", "design_group_interventions", "result_groups", "reported_events"]
ALL_SOURCE_TABLES = RELATIONAL_TABLES + ["trial_xml", "load_ledger"]


def schema_of(name: str) -> StructType:
    ddl = SOURCE_DDL.get(name) or SATELLITE_DDL[name]
    return StructType.fromDDL(ddl)
