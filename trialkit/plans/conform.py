"""Conforming the relational registry into the unified trial model.

Each function takes source DataFrames and returns one target table keyed by
its natural key.  Surrogate ids are hashes of those keys (see
`trialkit.functions.keys`), so bridges and children compute their foreign
keys without joining back to the dimensions.  Children are always restricted
to trials present in `studies` by a semi-join.

"Non-blank" means not NULL and not empty after stripping outer white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialkit.functions import (default_if_blank, flag_equals, split_enrollment, strip_ws, stripped_or_null,
                                surrogate_key)
from trialkit.operators import dedup_by_key, restrict_to_keys, trial_keys

UNNAMED_INTERVENTION = "SERVERGENERATED: Unnamed Intervention"
UNNAMED_OUTCOME = "SERVERGENERATED: Unnamed Outcome"
UNTITLED_GROUP = "Untitled"


def _of_trials(df: DataFrame, studies: DataFrame) -> DataFrame:
    return restrict_to_keys(df, trial_keys(studies))


# --- sources -----------------------------------------------------------------

def dim_source(codes: DataFrame, code_col: str = "source_code") -> DataFrame:
    """Source register: each code once with a stable UUID derived from the code."""
    c = codes.select(F.col(code_col).alias("source_code")).where(F.col("source_code").isNotNull()).distinct()
    return c.select("source_code", surrogate_key("source", "source_code").alias("source_id"))


class UnknownSourceError(ValueError):
    """Rows name a source code that is not in the register."""


def resolve_source(df: DataFrame, sources: DataFrame, code_col: str = "source_code") -> DataFrame:
    """Attach source_id; raises when any row names an unregistered code."""
    unknown = (df.select(F.col(code_col).alias("source_code")).distinct()
               .join(sources, "source_code", "left_anti").limit(5).collect())
    if unknown:
        raise UnknownSourceError(f"unregistered source codes: {[r.source_code for r in unknown]}")
    return df.join(sources.withColumnRenamed("source_code", code_col), code_col, "inner")


def require_source(source_code: str, ledger: DataFrame) -> None:
    """Raises when no record of the ledger registers the source that a load is for."""
    if ledger.where(F.col("source_code") == source_code).isEmpty():
        raise UnknownSourceError(f"unregistered source code: {source_code}")


# --- trial versions ------------------------------------------------------------

def registry_quarantine(studies: DataFrame) -> DataFrame:
    """Accept or reject each (nct_id, snapshot_date) version, all or nothing.

    'title_missing' when any row lacks brief_title, else 'duplicate_version'
    when the version's rows are not all identical.  One grouped aggregate:
    the smallest and largest whole row of a version are equal exactly when
    all its rows are.
    """
    row = F.struct(*[F.col(c) for c in studies.columns])
    g = studies.groupBy("nct_id", "snapshot_date").agg(
        F.max(F.col("brief_title").isNull()).alias("_no_title"),
        F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    reason = (F.when(F.col("_no_title"), F.lit("title_missing"))
              .when(~F.col("_lo").eqNullSafe(F.col("_hi")), F.lit("duplicate_version")))
    return g.select("nct_id", "snapshot_date", reason.isNull().alias("accepted"), reason.alias("reason"))


def without_rejected(studies: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of `studies` whose version the quarantine accepts."""
    r = verdicts.where(~F.col("accepted")).select(F.col("nct_id").alias("_id"), F.col("snapshot_date").alias("_date"))
    return studies.join(r, F.col("nct_id").eqNullSafe(F.col("_id")) & F.col("snapshot_date").eqNullSafe(F.col("_date")),
                        "left_anti")


TRIAL_COLUMNS = [
    "primary_registry_id", "title", "official_title", "acronym", "study_type", "phase", "status",
    "why_stopped", "data_monitoring_committee", "source_class", "enrollment_planned", "enrollment_actual",
    "enrollment_type", "start_date", "start_date_type", "primary_completion_date", "completion_date",
    "completion_date_type", "plan_to_share_ipd", "source_last_updated", "first_seen_at",
]


def trial_rows(studies: DataFrame) -> DataFrame:
    """Studies rows mapped to trial columns (one per source row), keeping snapshot_date."""
    planned, actual = split_enrollment("enrollment", "enrollment_type")
    return studies.select(
        F.col("nct_id").alias("primary_registry_id"), F.col("brief_title").alias("title"),
        "official_title", "acronym", "study_type", "phase", F.col("overall_status").alias("status"),
        "why_stopped", F.col("has_dmc").alias("data_monitoring_committee"), "source_class",
        planned.alias("enrollment_planned"), actual.alias("enrollment_actual"), "enrollment_type",
        "start_date", "start_date_type", "primary_completion_date", "completion_date", "completion_date_type",
        "plan_to_share_ipd", F.col("last_update_submitted_date").alias("source_last_updated"),
        F.col("study_first_posted_date").alias("first_seen_at"), "snapshot_date")


def latest_accepted_versions(studies: DataFrame) -> DataFrame:
    """Per trial, its latest row with a title (a NULL title is rejected; '' is kept).

    A grouped max_by rather than a window, so the choice is aggregated
    partially before the shuffle.  Ties on snapshot_date fall to the remaining
    columns, which makes the result independent of input order.
    """
    rows = trial_rows(studies.where(F.col("brief_title").isNotNull()))
    return dedup_by_key(rows, "primary_registry_id", ["snapshot_date"], keep="last")


def conform_trial(studies: DataFrame) -> DataFrame:
    """Trial hub: each trial's latest accepted version, as after date-ordered upserts."""
    return latest_accepted_versions(studies).select(*TRIAL_COLUMNS)


def trial_versions(studies: DataFrame, source_id: str | Column) -> DataFrame:
    """Each trial's latest accepted version with its ids and `snapshot_date`."""
    src = source_id if isinstance(source_id, Column) else F.lit(source_id)
    inc = latest_accepted_versions(studies).withColumn("source_id", src)
    return inc.withColumn("trial_id", surrogate_key("trial", "source_id", "primary_registry_id"))


def merge_trials(stored: DataFrame | None, incoming: DataFrame, run_ts: Column) -> DataFrame:
    """The trial hub after an upsert of `incoming` rows, which have a `snapshot_date` but no stamps.

    Keyed by (source_id, primary_registry_id).  An incoming version replaces the stored one unless
    its snapshot_date is older, overwriting every column (NULLs included); `updated_at` is stamped
    only where a value changed, so replaying the same rows changes nothing.
    """
    value_cols = [c for c in TRIAL_COLUMNS if c != "primary_registry_id"] + ["snapshot_date"]
    if stored is None:
        return incoming.select("trial_id", "source_id", *TRIAL_COLUMNS, "snapshot_date",
                               run_ts.alias("created_at"), run_ts.alias("updated_at"))
    s = stored.alias("s")
    i = incoming.alias("i")
    j = s.join(i, (F.col("s.source_id") == F.col("i.source_id"))
               & (F.col("s.primary_registry_id") == F.col("i.primary_registry_id")), "full_outer")
    has_s = F.col("s.trial_id").isNotNull()
    has_i = F.col("i.trial_id").isNotNull()
    older = F.coalesce(F.col("i.snapshot_date") < F.col("s.snapshot_date"), F.lit(False))
    take_i = has_i & ~(has_s & older)
    changed = None
    for c in value_cols:
        d = ~F.col(f"s.{c}").eqNullSafe(F.col(f"i.{c}"))
        changed = d if changed is None else changed | d
    out = [F.when(take_i, F.col(f"i.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
           for c in ["trial_id", "source_id"] + TRIAL_COLUMNS + ["snapshot_date"]]
    out.append(F.when(has_s, F.col("s.created_at")).otherwise(run_ts).alias("created_at"))
    out.append(F.when(take_i & (~has_s | changed), run_ts).otherwise(F.col("s.updated_at")).alias("updated_at"))
    return j.select(*out)


def upsert_trials(stored: DataFrame | None, studies: DataFrame, source_id: str | Column,
                  run_ts: Column) -> DataFrame:
    """Apply incoming studies rows to the stored trial hub; see `merge_trials`."""
    return merge_trials(stored, trial_versions(studies, source_id), run_ts)


# --- dimensions ----------------------------------------------------------------

def organization_candidates(sponsors: DataFrame, officials: DataFrame, studies: DataFrame) -> DataFrame:
    """Sponsors typed by agency class plus untyped official affiliations, stripped, blanks dropped."""
    typed = _of_trials(sponsors, studies).select(
        stripped_or_null("name").alias("organization_name"), F.col("agency_class").alias("organization_type"))
    untyped = _of_trials(officials, studies).select(
        stripped_or_null("affiliation").alias("organization_name"),
        F.lit(None).cast("string").alias("organization_type"))
    c = typed.unionByName(untyped).where(F.col("organization_name").isNotNull())
    return c.withColumn("normalized_name", F.lower("organization_name"))


def dim_organization(sponsors: DataFrame, officials: DataFrame, studies: DataFrame) -> DataFrame:
    """One organization per (normalized_name, organization_type); the smallest spelling is kept."""
    c = organization_candidates(sponsors, officials, studies)
    return (c.groupBy("normalized_name", "organization_type")
            .agg(F.min("organization_name").alias("organization_name")))


def dim_indication(conditions: DataFrame, studies: DataFrame) -> DataFrame:
    """One indication per stripped, case-sensitive condition name."""
    n = _of_trials(conditions, studies).select(stripped_or_null("name").alias("name")).where(F.col("name").isNotNull())
    return n.distinct().withColumn("normalized_name", F.lower("name"))


def dim_person(officials: DataFrame, studies: DataFrame) -> DataFrame:
    """One person per stripped official name; namesakes merge."""
    n = _of_trials(officials, studies).select(stripped_or_null("name").alias("full_name"))
    return n.where(F.col("full_name").isNotNull()).distinct()


def site_rows(facilities: DataFrame, studies: DataFrame) -> DataFrame:
    """Facilities with the site key: stripped name, city, state and zip as given."""
    f = _of_trials(facilities, studies).withColumn("site_name", stripped_or_null("name"))
    return f.where(F.col("site_name").isNotNull()).select(
        "id", "nct_id", "site_name", "city", F.col("state").alias("state_province"),
        F.col("zip").alias("postal_code"), "status")


SITE_KEY = ["site_name", "city", "state_province", "postal_code"]


def dim_site(facilities: DataFrame, studies: DataFrame) -> DataFrame:
    """One site per (stripped name, city, state, zip), NULL equal to NULL; country not kept."""
    return site_rows(facilities, studies).select(*SITE_KEY).distinct()


# --- bridges -------------------------------------------------------------------

def trial_indication(conditions: DataFrame, studies: DataFrame) -> DataFrame:
    """Trials to indications by exact stripped name; never primary."""
    c = _of_trials(conditions, studies).select("nct_id", stripped_or_null("name").alias("indication_name"))
    return (c.where(F.col("indication_name").isNotNull()).distinct()
            .withColumn("is_primary", F.lit(False)))


def trial_sponsor(sponsors: DataFrame, studies: DataFrame) -> DataFrame:
    """Trials to typed sponsor organizations with role and lead flag."""
    s = _of_trials(sponsors, studies).withColumn("_name", stripped_or_null("name")).where(F.col("_name").isNotNull())
    role = default_if_blank(F.lower("lead_or_collaborator"), "sponsor")
    s = s.select("nct_id", F.lower("_name").alias("normalized_name"),
                 F.col("agency_class").alias("organization_type"), role.alias("sponsor_role"))
    return s.distinct().withColumn("is_lead", F.col("sponsor_role") == "lead")


def trial_investigator(officials: DataFrame, studies: DataFrame) -> DataFrame:
    """Trials to investigators; the smallest source id decides the affiliation."""
    o = _of_trials(officials, studies).withColumn("full_name", stripped_or_null("name")).where(
        F.col("full_name").isNotNull())
    o = o.select("id", "nct_id", "full_name", "role",
                 F.lower(stripped_or_null("affiliation")).alias("affiliation_name"),
                 flag_equals("role", "PRINCIPAL_INVESTIGATOR", fold_case=True).alias("is_principal"))
    picked = o.groupBy("nct_id", "full_name", "role").agg(
        F.min_by(F.struct("affiliation_name", "is_principal"), F.struct("id", "affiliation_name")).alias("_v"))
    return picked.select("nct_id", "full_name", "role", "_v.affiliation_name", "_v.is_principal")


def trial_site(facilities: DataFrame, studies: DataFrame) -> DataFrame:
    """Trials to sites; the smallest source id's status fills both status columns."""
    f = site_rows(facilities, studies)
    g = f.groupBy("nct_id", *SITE_KEY).agg(F.min_by("status", F.struct("id", "status")).alias("recruitment_status"))
    return g.withColumn("source_status", F.col("recruitment_status"))


# --- arms and interventions ----------------------------------------------------

def arm(design_groups: DataFrame, studies: DataFrame) -> DataFrame:
    """Arms keyed by (trial, source row id as text); values as given."""
    d = _of_trials(design_groups, studies)
    return d.select("nct_id", F.col("id").cast("string").alias("arm_code"), F.col("title").alias("arm_title"),
                    F.col("group_type").alias("arm_type"), "description").distinct()


def intervention_rows(interventions: DataFrame, studies: DataFrame) -> DataFrame:
    """Interventions with their key: stripped name (placeholder when blank) and type."""
    i = _of_trials(interventions, studies)
    return i.select("id", "nct_id", default_if_blank("name", UNNAMED_INTERVENTION, strip=True).alias("intervention_name"),
                    "intervention_type", "description")


INTERVENTION_KEY = ["nct_id", "intervention_name", "intervention_type"]


def intervention(interventions: DataFrame, studies: DataFrame) -> DataFrame:
    """One intervention per (trial, stripped name, type); the largest id's description wins."""
    i = intervention_rows(interventions, studies)
    return i.groupBy(*INTERVENTION_KEY).agg(F.max_by("description", "id").alias("description"))


def intervention_crosswalk(interventions: DataFrame, studies: DataFrame) -> DataFrame:
    """Source intervention id to the surviving intervention key (built before dedup)."""
    return intervention_rows(interventions, studies).select(F.col("id").alias("source_id"), *INTERVENTION_KEY).distinct()


def arm_crosswalk(design_groups: DataFrame, studies: DataFrame) -> DataFrame:
    return _of_trials(design_groups, studies).select(
        F.col("id").alias("source_id"), "nct_id", F.col("id").cast("string").alias("arm_code")).distinct()


def arm_intervention_links(links: DataFrame, design_groups: DataFrame, interventions: DataFrame,
                           studies: DataFrame) -> DataFrame:
    """Distinct arm and intervention pairs whose both ends resolve, with the trial of either end."""
    arms = arm_crosswalk(design_groups, studies).select(
        F.col("source_id").alias("design_group_id"), "nct_id", "arm_code")
    ints = intervention_crosswalk(interventions, studies).select(
        F.col("source_id").alias("intervention_id"), F.col("nct_id").alias("intervention_nct_id"),
        "intervention_name", "intervention_type")
    l = links.select("design_group_id", "intervention_id").distinct()
    j = l.join(arms, "design_group_id").join(ints, "intervention_id")
    return j.select("nct_id", "arm_code", "intervention_nct_id", "intervention_name", "intervention_type").distinct()


def arm_intervention(links: DataFrame, design_groups: DataFrame, interventions: DataFrame,
                     studies: DataFrame) -> DataFrame:
    """Distinct arm and intervention pairs whose both ends resolve, by the arm's trial."""
    return arm_intervention_links(links, design_groups, interventions, studies).drop("intervention_nct_id").distinct()


# --- results -------------------------------------------------------------------

RESULT_GROUP_KEY = ["nct_id", "group_code", "result_type"]


def result_group(result_groups: DataFrame, studies: DataFrame) -> DataFrame:
    """One group per (trial, code, result type); the largest id's title and description win."""
    r = _of_trials(result_groups, studies)
    g = r.groupBy("nct_id", F.col("ctgov_group_code").alias("group_code"), "result_type").agg(
        F.max_by(F.struct("title", "description"), "id").alias("_v"))
    return g.select(*RESULT_GROUP_KEY, default_if_blank("_v.title", UNTITLED_GROUP).alias("title"),
                    F.col("_v.description").alias("description"))


def result_group_crosswalk(result_groups: DataFrame, studies: DataFrame | None = None) -> DataFrame:
    r = result_groups if studies is None else _of_trials(result_groups, studies)
    return r.select(F.col("id").alias("source_id"), "nct_id", F.col("ctgov_group_code").alias("group_code"),
                    "result_type").distinct()


ADVERSE_EVENT_COLUMNS = [
    "nct_id", "result_group_code", "result_type", "time_frame", "event_type", "subjects_affected",
    "subjects_at_risk", "event_count", "organ_system", "adverse_event_term", "frequency_threshold",
    "vocabulary", "assessment", "description",
]


def adverse_event(reported_events: DataFrame, result_groups: DataFrame, studies: DataFrame,
                  keep_source_id: bool = False) -> DataFrame:
    """Adverse events with a non-empty term; the group link is optional.

    Repeated source rows (same id) count once.  The event's group is looked
    up by id and kept NULL when the id is NULL or unknown.  With `keep_source_id`
    the events' ids and the trials of their groups (`group_nct_id`) are kept too.
    """
    e = _of_trials(reported_events, studies).where(
        F.col("adverse_event_term").isNotNull() & (F.col("adverse_event_term") != ""))
    e = e.dropDuplicates(["id"])
    groups = result_groups.select(F.col("id").alias("_gid"), F.col("ctgov_group_code").alias("result_group_code"),
                                  "result_type", F.col("nct_id").alias("group_nct_id")).dropDuplicates(["_gid"])
    j = e.join(groups, e["result_group_id"] == groups["_gid"], "left")
    cols = [F.col(c) for c in ADVERSE_EVENT_COLUMNS if c != "vocabulary"]
    cols.insert(ADVERSE_EVENT_COLUMNS.index("vocabulary"), F.col("vocab").alias("vocabulary"))
    if keep_source_id:
        cols = [F.col("id").alias("source_id"), F.col("group_nct_id")] + cols
    return j.select(*cols)
