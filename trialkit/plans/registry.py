"""The whole relational load: one snapshot's tables conformed into the unified model.

`conform_model` composes the per-table conforming functions of
`trialkit.plans.conform` in dependency order and gives every entity its
surrogate UUID.  Ids are hashes of natural keys, so a bridge computes both
of its foreign keys from its own columns instead of joining back to the
dimensions; the only joins left are the ones that resolve source row ids
(arm links, result groups of events).

Trial versions are quarantined first: children and dimensions are built only
from trials with an accepted version, so a rejected trial leaves no
organization, site or person behind.  `write_model` writes parents before
children, and `load_registry` does both for one run folder.  The tables are
given to the writer as builder functions (`model_builders`), so each
table's plan is built in the thread that writes it and plan building
overlaps with the other tables' jobs.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions import surrogate_key
from trialkit.operators import kept_apart
from trialkit.plans import conform as C

SOURCE_CODE = "ctgov"

# Write order: every table's parents come before it.  The tables from
# `publication` on are built only when their source tables are given.
MODEL_TABLES = [
    "source", "organization", "indication", "person", "site", "trial",
    "trial_indication", "trial_sponsor", "trial_investigator", "trial_site",
    "arm", "intervention", "arm_intervention", "result_group", "adverse_event",
    "publication", "design_attribute", "secondary_identifier", "subject_tag", "contact", "document",
    "trial_publication", "eligibility_criterion", "outcome", "outcome_measurement", "outcome_analysis",
    "outcome_analysis_group",
]

# Natural key of each table, used by reloads to merge or replace rows.
MODEL_KEYS = {
    "source": ["source_id"], "organization": ["organization_id"], "indication": ["indication_id"],
    "person": ["person_id"], "site": ["site_id"], "trial": ["trial_id"],
    "trial_indication": ["trial_id", "indication_id"], "trial_sponsor": ["trial_id", "organization_id", "sponsor_role"],
    "trial_investigator": ["trial_id", "person_id", "role"], "trial_site": ["trial_id", "site_id"],
    "arm": ["arm_id"], "intervention": ["intervention_id"], "arm_intervention": ["arm_id", "intervention_id"],
    "result_group": ["result_group_id"], "adverse_event": ["adverse_event_id"],
    "publication": ["publication_id"], "design_attribute": ["trial_id", "attribute_type", "attribute_value"],
    "secondary_identifier": ["trial_id", "identifier_value", "identifier_type"],
    "subject_tag": ["trial_id", "subject_tag"], "contact": ["contact_id"],
    "document": ["trial_id", "document_type", "document_url", "document_date"],
    "trial_publication": ["trial_id", "publication_id"], "eligibility_criterion": ["trial_id", "sequence_no"],
    "outcome": ["outcome_id"], "outcome_measurement": ["measurement_id"], "outcome_analysis": ["analysis_id"],
    "outcome_analysis_group": ["analysis_id", "result_group_id"],
}

DIMENSIONS = ["source", "organization", "indication", "person", "site", "publication"]


def source_id(code: str | Column) -> Column:
    c = F.lit(code) if isinstance(code, str) else code
    return surrogate_key("source", c)


def trial_id(source: Column, registry_id: str | Column) -> Column:
    return surrogate_key("trial", source, registry_id)


def organization_id(normalized_name, organization_type) -> Column:
    return surrogate_key("organization", normalized_name, organization_type)


def _nct_trial_id(source: Column) -> Column:
    return trial_id(source, "nct_id")


def accepted_trial_keys(studies: DataFrame) -> DataFrame:
    """Trials with at least one accepted version (`nct_id`)."""
    v = C.registry_quarantine(studies)
    return v.where("accepted").select("nct_id").distinct()


def conform_model(tables: Mapping[str, DataFrame], source_code: str = SOURCE_CODE,
                  accepted: DataFrame | None = None) -> dict[str, DataFrame]:
    """All target tables, keyed by name, with surrogate ids.

    `tables` holds the relational source tables; `accepted` (nct_id) limits
    the load to trials with an accepted version and defaults to the
    quarantine's verdict over `studies`.
    """
    return {name: build() for name, build in model_builders(tables, source_code, accepted).items()}


def model_builders(tables: Mapping[str, DataFrame], source_code: str = SOURCE_CODE,
                   accepted: DataFrame | None = None,
                   crosswalks: Mapping[str, DataFrame] | None = None,
                   event_trials: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """One function per target table that builds its plan.

    The tables are independent plans over the same sources, so a writer can
    build and run them side by side.  `crosswalks` may hold stored ones, see
    `source_crosswalks`.  `event_trials` are the accepted trials again, for the
    adverse events: by far the largest table, which other joins may treat differently.
    """
    studies = tables["studies"]
    keys = accepted if accepted is not None else accepted_trial_keys(studies)
    src = source_id(source_code)
    tid = _nct_trial_id(src)

    def source() -> DataFrame:
        codes = studies.sparkSession.range(1).select(F.lit(source_code).alias("source_code"))
        if "load_ledger" in tables:
            codes = codes.unionByName(tables["load_ledger"].select("source_code"))
        return C.dim_source(codes).select("source_id", "source_code")

    def organization() -> DataFrame:
        org = C.dim_organization(tables["sponsors"], tables["overall_officials"], keys)
        return org.select(organization_id("normalized_name", "organization_type").alias("organization_id"),
                          "organization_name", "normalized_name", "organization_type")

    def indication() -> DataFrame:
        ind = C.dim_indication(tables["conditions"], keys)
        return ind.select(surrogate_key("indication", "name").alias("indication_id"), "name", "normalized_name")

    def person() -> DataFrame:
        per = C.dim_person(tables["overall_officials"], keys)
        return per.select(surrogate_key("person", "full_name").alias("person_id"), "full_name")

    def site() -> DataFrame:
        return C.dim_site(tables["facilities"], keys).select(surrogate_key("site", *C.SITE_KEY).alias("site_id"),
                                                             *C.SITE_KEY)

    def trial() -> DataFrame:
        t = C.latest_accepted_versions(studies.join(keys, "nct_id", "left_semi"))
        return t.select(trial_id(src, "primary_registry_id").alias("trial_id"), src.alias("source_id"),
                        *C.TRIAL_COLUMNS)

    def trial_indication() -> DataFrame:
        ti = C.trial_indication(tables["conditions"], keys)
        return ti.select(tid.alias("trial_id"), surrogate_key("indication", "indication_name").alias("indication_id"),
                         "is_primary")

    def trial_sponsor() -> DataFrame:
        ts = C.trial_sponsor(tables["sponsors"], keys)
        return ts.select(tid.alias("trial_id"),
                         organization_id("normalized_name", "organization_type").alias("organization_id"),
                         "sponsor_role", "is_lead")

    def trial_investigator() -> DataFrame:
        inv = C.trial_investigator(tables["overall_officials"], keys)
        aff = F.when(F.col("affiliation_name").isNotNull(),
                     organization_id("affiliation_name", F.lit(None).cast("string")))
        return inv.select(tid.alias("trial_id"), surrogate_key("person", "full_name").alias("person_id"),
                          aff.alias("organization_id"), "role", "is_principal")

    def trial_site() -> DataFrame:
        tsi = C.trial_site(tables["facilities"], keys)
        return tsi.select(tid.alias("trial_id"), surrogate_key("site", *C.SITE_KEY).alias("site_id"),
                          "recruitment_status", "source_status")

    def arm_id() -> Column:
        return surrogate_key("arm", tid, "arm_code")

    def intervention_id(nct_id: str = "nct_id") -> Column:
        return surrogate_key("intervention", trial_id(src, nct_id), "intervention_name", "intervention_type")

    def arm() -> DataFrame:
        return C.arm(tables["design_groups"], keys).select(arm_id().alias("arm_id"), tid.alias("trial_id"), "arm_code",
                                                           "arm_title", "arm_type", "description")

    def intervention() -> DataFrame:
        iv = C.intervention(tables["interventions"], keys)
        return iv.select(intervention_id().alias("intervention_id"), tid.alias("trial_id"), "intervention_name",
                         "intervention_type", "description")

    def arm_intervention() -> DataFrame:
        ai = C.arm_intervention_links(tables["design_group_interventions"], tables["design_groups"],
                                      tables["interventions"], keys)
        return ai.select(arm_id().alias("arm_id"), intervention_id("intervention_nct_id").alias("intervention_id"),
                         tid.alias("trial_id"))

    def result_group() -> DataFrame:
        rg = C.result_group(tables["result_groups"], keys)
        rg_id = surrogate_key("result_group", tid, "group_code", "result_type")
        return rg.select(rg_id.alias("result_group_id"), tid.alias("trial_id"), *C.RESULT_GROUP_KEY[1:], "title",
                         "description")

    def adverse_event() -> DataFrame:
        # Groups of trials that aren't loaded have no row to refer to.
        groups = tables["result_groups"].join(keys, "nct_id", "left_semi")
        ae = C.adverse_event(tables["reported_events"], groups, keys if event_trials is None else event_trials, keep_source_id=True)
        ae_group = F.when(F.col("group_nct_id").isNotNull(),
                          surrogate_key("result_group", trial_id(src, "group_nct_id"), "result_group_code", "result_type"))
        value_cols = [c for c in C.ADVERSE_EVENT_COLUMNS if c not in ("nct_id", "result_group_code", "result_type")]
        return ae.select(surrogate_key("adverse_event", F.lit(source_code), "source_id").alias("adverse_event_id"),
                         tid.alias("trial_id"), ae_group.alias("result_group_id"), *value_cols)

    builders: dict[str, Callable[[], DataFrame]] = {
        "source": source, "organization": organization, "indication": indication, "person": person, "site": site,
        "trial": trial, "trial_indication": trial_indication, "trial_sponsor": trial_sponsor,
        "trial_investigator": trial_investigator, "trial_site": trial_site, "arm": arm,
        "intervention": intervention, "arm_intervention": arm_intervention, "result_group": result_group,
        "adverse_event": adverse_event,
    }
    return builders | satellite_builders(tables, keys, source_code, crosswalks)


def source_crosswalks(tables: Mapping[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
    """The keys that source row ids of reported outcomes and result groups stand for.

    Several tables look them up, so a whole load stores them first.
    """
    from trialkit.plans import satellites as S
    found = {}
    if "outcomes" in tables:
        found["outcome"] = S.outcome_crosswalk(tables["outcomes"], keys)
    if "result_groups" in tables:
        found["result_group"] = C.result_group_crosswalk(tables["result_groups"], keys)
    return found


def satellite_builders(tables: Mapping[str, DataFrame], keys: DataFrame, source_code: str = SOURCE_CODE,
                       crosswalks: Mapping[str, DataFrame] | None = None) -> dict[str, Callable[[], DataFrame]]:
    """One function per model table on details, publications and reported outcomes.

    A table is left out unless all its source tables are present in `tables`.
    """
    from trialkit.plans import satellites as S
    src = source_id(source_code)
    tid = _nct_trial_id(src)
    known = source_crosswalks(tables, keys) if crosswalks is None else crosswalks

    def publication_id() -> Column:
        return surrogate_key("publication", "pmid")

    def outcome_id(nct_id: str = "outcome_nct_id") -> Column:
        return surrogate_key("outcome", trial_id(src, nct_id), "outcome_type", "measure")

    def group_id() -> Column:
        return surrogate_key("result_group", trial_id(src, "group_nct_id"), "group_code", "result_type")

    def design_attribute() -> DataFrame:
        return S.design_attribute(tables["designs"], keys).select(tid.alias("trial_id"), "attribute_type", "attribute_value")

    def secondary_identifier() -> DataFrame:
        return S.secondary_identifier(tables["id_information"], keys).select(
            tid.alias("trial_id"), "identifier_value", "identifier_type")

    def subject_tag() -> DataFrame:
        return S.subject_tag(tables["keywords"], keys).select(tid.alias("trial_id"), "subject_tag")

    def contact() -> DataFrame:
        c = tables["central_contacts"].join(keys, "nct_id", "left_semi").dropDuplicates(["id"])
        return c.select(surrogate_key("contact", F.lit(source_code), "id").alias("contact_id"), tid.alias("trial_id"),
                        "name", "phone", "email")

    def document() -> DataFrame:
        return S.document(tables["provided_documents"], keys, source_code).select(
            tid.alias("trial_id"), "document_type", "document_url", "document_date",
            source_id(source_code).alias("source_id"))

    def publication() -> DataFrame:
        return S.dim_publication(tables["study_references"], keys).select(
            publication_id().alias("publication_id"), "pmid", "title")

    def trial_publication() -> DataFrame:
        return S.trial_publication(tables["study_references"], keys).select(
            tid.alias("trial_id"), publication_id().alias("publication_id"), "relationship_type")

    def eligibility_criterion() -> DataFrame:
        return S.eligibility_criterion(tables["eligibilities"], keys).select(
            tid.alias("trial_id"), "criterion_type", "criterion_text", "sequence_no")

    def outcome() -> DataFrame:
        found = S.design_outcome(tables["design_outcomes"], keys)
        if "outcomes" in tables:
            found, _ = S.result_outcome(found, tables["outcomes"], keys)
        return found.select(outcome_id("nct_id").alias("outcome_id"), tid.alias("trial_id"), "outcome_type", "measure",
                            "time_frame", "description", "sequence_no")

    def outcome_measurement() -> DataFrame:
        m = S.outcome_measurement(tables["outcome_measurements"], known["outcome"], known["result_group"], keys)
        return m.select(surrogate_key("outcome_measurement", F.lit(source_code), "source_id").alias("measurement_id"),
                        outcome_id().alias("outcome_id"), group_id().alias("result_group_id"), tid.alias("trial_id"),
                        *S.MEASUREMENT_VALUES)

    def outcome_analysis() -> DataFrame:
        return S.outcome_analysis(tables["outcome_analyses"], known["outcome"], keys).select(
            "analysis_id", outcome_id().alias("outcome_id"), tid.alias("trial_id"), *S.ANALYSIS_VALUES)

    def outcome_analysis_group() -> DataFrame:
        g = S.outcome_analysis_group(tables["outcome_analysis_groups"], tables["outcome_analyses"], known["outcome"],
                                     known["result_group"], keys)
        return g.select("analysis_id", group_id().alias("result_group_id"), tid.alias("trial_id"))

    reported = ["design_outcomes", "outcomes", "result_groups"]
    needs = [
        (design_attribute, ["designs"]), (secondary_identifier, ["id_information"]), (subject_tag, ["keywords"]),
        (contact, ["central_contacts"]), (document, ["provided_documents"]), (publication, ["study_references"]),
        (trial_publication, ["study_references"]), (eligibility_criterion, ["eligibilities"]),
        (outcome, ["design_outcomes"]), (outcome_measurement, ["outcome_measurements", *reported]),
        (outcome_analysis, ["outcome_analyses", *reported]),
        (outcome_analysis_group, ["outcome_analysis_groups", "outcome_analyses", *reported]),
    ]
    return {build.__name__: build for build, sources in needs if all(t in tables for t in sources)}


def trials_to_keep(stored: Mapping[str, DataFrame], trial_ids: DataFrame, path: str) -> DataFrame | None:
    """The trials with stored rows that a load of `trial_ids` leaves alone, if they are fewer than the loaded ones.

    Every stored table is filtered by one of the two sets.  When a load brings most trials again, the others
    are few or none, so the filters neither send long lists of ids around nor shuffle the stored tables.
    """
    ids = [df.select("trial_id") for n, df in stored.items() if n != "trial" and "trial_id" in df.columns]
    if not ids:
        return None
    functools.reduce(DataFrame.unionAll, ids).distinct().join(kept_apart(trial_ids), "trial_id", "left_anti").write.parquet(path)
    others = trial_ids.sparkSession.read.schema("trial_id string").parquet(path)
    return others if others.count() < trial_ids.count() else None


def table_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Rows per written table, read back from the files (`table`, `rows`)."""
    parts = [spark.read.parquet(p).groupBy().count().select(F.lit(n).alias("table"),
                                                             F.col("count").alias("rows"))
             for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_model(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """The model tables that a load wrote, by name."""
    return {n: spark.read.parquet(p) for n, p in paths.items() if n in MODEL_TABLES}
