"""Standard codes on conformed trials, their sponsors and their reported outcomes.

The registry's raw vocabularies are mapped to the unified model's codes with
literal maps evaluated inside the query (no join, no driver round trip).
Unknown raw values map to NULL, so a new source value shows up as a gap
rather than as a wrong code; `unmapped_codes` lists them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Study type: raw registry value -> standard study type.
STUDY_TYPES = {
    "INTERVENTIONAL": "Interventional",
    "OBSERVATIONAL": "Observational",
    "EXPANDED_ACCESS": "Expanded Access",
}

# Phase: raw registry value -> standard phase.
PHASES = {
    "EARLY_PHASE1": "Early Phase 1",
    "PHASE1": "Phase 1",
    "PHASE1/PHASE2": "Phase 1/Phase 2",
    "PHASE2": "Phase 2",
    "PHASE2/PHASE3": "Phase 2/Phase 3",
    "PHASE3": "Phase 3",
    "PHASE4": "Phase 4",
    "NA": "Not Applicable",
}

# Overall status: raw registry value -> standard status.
STATUSES = {
    "NOT_YET_RECRUITING": "Not yet recruiting",
    "RECRUITING": "Recruiting",
    "ENROLLING_BY_INVITATION": "Enrolling by invitation",
    "ACTIVE_NOT_RECRUITING": "Active, not recruiting",
    "SUSPENDED": "Suspended",
    "TERMINATED": "Terminated",
    "COMPLETED": "Completed",
    "WITHDRAWN": "Withdrawn",
    "UNKNOWN": "Unknown status",
}

# Sponsor role: lower-cased raw role -> standard role.
SPONSOR_ROLES = {
    "lead": "sponsor",
    "collaborator": "collaborator",
}

# Sex that a trial takes: raw value -> standard sex.
SEXES = {"ALL": "All", "FEMALE": "Female", "MALE": "Male"}

# Type of a reported outcome: lower-cased raw type -> standard type.
OUTCOME_TYPES = {"primary": "primary", "secondary": "secondary", "other": "other", "post_hoc": "other"}


def code(c: Column, mapping: dict[str, str], fold: str | None = "upper") -> Column:
    """The standard code of a raw value; raw values are compared stripped and case-folded."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    key = F.trim(c)
    key = F.upper(key) if fold == "upper" else F.lower(key) if fold == "lower" else key
    return m[key]


def standard_codes(trials: DataFrame) -> DataFrame:
    """Per conformed trial its raw and standard study type, phase and status."""
    return trials.select(
        "primary_registry_id",
        "study_type", code(F.col("study_type"), STUDY_TYPES).alias("study_type_code"),
        "phase", code(F.col("phase"), PHASES).alias("phase_code"),
        "status", code(F.col("status"), STATUSES).alias("status_code"))


def _codes_per_trial(rows: DataFrame, column: str, mapping: dict[str, str], name: str) -> DataFrame:
    """The distinct standard codes that a trial's rows have, in order; at most as many as the mapping has."""
    coded = rows.select(F.col("nct_id").alias("primary_registry_id"), code(F.col(column), mapping, fold="lower").alias("code"))
    return coded.groupBy("primary_registry_id").agg(F.array_sort(F.collect_set("code")).alias(name))


def with_detail_codes(coded: DataFrame, details: DataFrame, sponsors: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Adds the sex that a trial takes, its sponsors' roles and the types of its reported outcomes.

    Roles and types are lists, empty where a trial has none.
    """
    sex = details.groupBy(F.col("nct_id").alias("primary_registry_id")).agg(F.max("gender").alias("sex"))
    lists = [_codes_per_trial(sponsors, "lead_or_collaborator", SPONSOR_ROLES, "sponsor_role_codes"),
             _codes_per_trial(outcomes, "outcome_type", OUTCOME_TYPES, "outcome_type_codes")]
    out = coded.join(sex.withColumn("sex_code", code(F.col("sex"), SEXES)), "primary_registry_id", "left")
    for found in lists:
        name = found.columns[1]
        out = out.join(found, "primary_registry_id", "left").withColumn(name, F.coalesce(name, F.array().cast("array<string>")))
    return out


def unmapped_codes(coded: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """`(field, raw_value, n)` for non-NULL raw values without a standard code."""
    parts = [coded.where(F.col(raw).isNotNull() & F.col(std).isNull())
             .groupBy(F.lit(raw).alias("field"), F.col(raw).alias("raw_value")).count().withColumnRenamed("count", "n")
             for raw, std in pairs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
