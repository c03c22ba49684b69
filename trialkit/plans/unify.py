"""The shredded XML registry mapped into the unified trial model.

The XML registry's trials, conditions, organizations, centres and
interventions become rows of the same tables the relational registry fills,
with the same key rules: a site or an indication that both registries name
gets one id, because ids are hashes of the normalized natural keys, not of
the source.  Trials keep their own source, so the hub stays unique on
`(source_id, primary_registry_id)`.

`store_documents` loads them into a stored model, where every trial also gets the
id of its unified trial: the records of both registries that describe one
trial share it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions import stripped_or_null, surrogate_key
from trialkit.functions.dates import iso_date
from trialkit.plans import conform as C
from trialkit.plans import registry as R
from trialkit.plans import shred

SOURCE_CODE = "isrctn"

# Column types of the trial hub, as the relational load writes them.
HUB_TYPES = {
    "primary_registry_id": "string", "title": "string", "official_title": "string", "acronym": "string",
    "study_type": "string", "phase": "string", "status": "string", "why_stopped": "string",
    "data_monitoring_committee": "boolean", "source_class": "string", "enrollment_planned": "int",
    "enrollment_actual": "int", "enrollment_type": "string", "start_date": "date", "start_date_type": "string",
    "primary_completion_date": "date", "completion_date": "date", "completion_date_type": "string",
    "plan_to_share_ipd": "string", "source_last_updated": "date", "first_seen_at": "date",
}


# The shredded tables that have a place in the unified model, and the model tables that they fill.
SHREDDED = ["trials", "participant_details", "conditions", "organizations", "trial_centres", "interventions"]
SHARED_TABLES = ["source", "organization", "indication", "site", "trial", "trial_indication", "trial_sponsor",
                 "trial_site", "intervention"]


def unify_xml(shredded: Mapping[str, DataFrame], source_code: str = SOURCE_CODE) -> dict[str, DataFrame]:
    """The `SHARED_TABLES` from the shredded ones, which are named as in `SHREDDED`."""
    src = R.source_id(source_code)
    tid = R.trial_id(src, "isrctn_id")
    t = shredded["trials"].alias("t")
    p = shredded["participant_details"].select(
        "isrctn_id", "target_enrolment", "total_final_enrolment", "recruitment_start")
    trial = t.join(p, "isrctn_id", "left")
    values = {
        "primary_registry_id": F.col("isrctn_id"), "title": F.col("title"), "official_title": F.col("scientific_title"),
        "acronym": F.col("acronym"), "study_type": F.col("primary_study_design"), "phase": F.lit(None),
        "status": F.col("recruitment_status_override"), "why_stopped": F.col("reason_abandoned"),
        "data_monitoring_committee": F.lit(None), "source_class": F.lit(None),
        "enrollment_planned": F.col("target_enrolment"), "enrollment_actual": F.col("total_final_enrolment"),
        "enrollment_type": F.lit(None), "start_date": F.col("recruitment_start"), "start_date_type": F.lit(None),
        "primary_completion_date": F.lit(None), "completion_date": F.col("overall_end_date"),
        "completion_date_type": F.lit(None), "plan_to_share_ipd": F.col("ipd_sharing_plan"),
        "source_last_updated": iso_date("last_updated"),
        "first_seen_at": F.col("isrctn_date_assigned"),
    }
    out = {"trial": trial.select(tid.alias("trial_id"), src.alias("source_id"),
                                 *[v.cast(HUB_TYPES[n]).alias(n) for n, v in values.items()])}

    codes = t.sparkSession.range(1).select(F.lit(source_code).alias("source_code"))
    out["source"] = C.dim_source(codes).select("source_id", "source_code")

    cond = shredded["conditions"].select("isrctn_id", stripped_or_null("description").alias("name")).where(
        F.col("name").isNotNull())
    out["indication"] = cond.select("name").distinct().select(
        surrogate_key("indication", "name").alias("indication_id"), "name", F.lower("name").alias("normalized_name"))
    out["trial_indication"] = cond.select(tid.alias("trial_id"), surrogate_key("indication", "name").alias("indication_id"),
                                          F.lit(False).alias("is_primary")).distinct()

    org = shredded["organizations"].select(
        "isrctn_id", "org_role", stripped_or_null("organization_name").alias("organization_name"),
        F.when(F.col("org_role") == "SPONSOR", F.col("sponsor_type")).alias("organization_type")).where(
        F.col("organization_name").isNotNull()).withColumn("normalized_name", F.lower("organization_name"))
    oid = R.organization_id("normalized_name", "organization_type")
    out["organization"] = org.groupBy("normalized_name", "organization_type").agg(
        F.min("organization_name").alias("organization_name")).select(
        oid.alias("organization_id"), "organization_name", "normalized_name", "organization_type")
    out["trial_sponsor"] = org.select(tid.alias("trial_id"), oid.alias("organization_id"),
                                      F.lower("org_role").alias("sponsor_role"),
                                      (F.col("org_role") == "SPONSOR").alias("is_lead")).distinct()

    centres = shredded["trial_centres"].select(
        "isrctn_id", stripped_or_null("name").alias("site_name"), "city", F.col("state").alias("state_province"),
        F.col("zip").alias("postal_code")).where(F.col("site_name").isNotNull())
    sid = surrogate_key("site", *C.SITE_KEY)
    out["site"] = centres.select(*C.SITE_KEY).distinct().select(sid.alias("site_id"), *C.SITE_KEY)
    out["trial_site"] = centres.select(tid.alias("trial_id"), sid.alias("site_id"),
                                       F.lit(None).cast("string").alias("recruitment_status"),
                                       F.lit(None).cast("string").alias("source_status")).distinct()

    iv = shredded["interventions"].select(
        "isrctn_id", F.coalesce(stripped_or_null("drug_names"), stripped_or_null("description"),
                                F.lit(C.UNNAMED_INTERVENTION)).alias("intervention_name"),
        "intervention_type", "description")
    key = ["isrctn_id", "intervention_name", "intervention_type"]
    iv = iv.groupBy(*key).agg(F.max("description").alias("description"))
    out["intervention"] = iv.select(
        surrogate_key("intervention", tid, "intervention_name", "intervention_type").alias("intervention_id"),
        tid.alias("trial_id"), "intervention_name", "intervention_type", "description")
    return out


def store_documents(spark: SparkSession, docs: DataFrame, stored: Mapping[str, DataFrame], clusters: DataFrame,
                    target: str) -> dict[str, DataFrame]:
    """Loads judged documents into a stored model; returns the model with the tables written to `target`.

    `clusters` names the unified trial (`cluster_id`) of every record of both registries
    (`record_id`); all stored trials get it as `unified_id`.
    """
    model = unify_xml({n: shred.SHREDDERS[n](docs) for n in SHREDDED})
    # The documents already show each trial's latest state.
    model["trial"] = model["trial"].withColumn("snapshot_date", F.col("source_last_updated"))
    loaded = docs.where("accepted").select(R.trial_id(R.source_id(SOURCE_CODE), "isrctn_id").alias("trial_id")).distinct()
    merged = R.merged_builders(stored, {n: (lambda d=d: d) for n, d in model.items()}, loaded, F.current_timestamp())
    unified = clusters.select(F.col("record_id").alias("primary_registry_id"), F.col("cluster_id").alias("unified_id"))
    hub = merged["trial"]
    merged["trial"] = lambda: hub().join(unified, "primary_registry_id", "left")
    return {**stored, **R.stored_model(spark, R.write_model(merged, target))}


def unified_trials(model: Mapping[str, DataFrame]) -> DataFrame:
    """One row per unified trial: its records, indications and organizations, each once and in order.

    The canonical record is the smallest id of the relational registry, or of the other one if there
    is none; it gives the title.  Names are in lower case.
    """
    indications = model["trial_indication"].join(model["indication"], "indication_id").select(
        "trial_id", F.col("normalized_name").alias("indication"), F.lit(None).cast("string").alias("organization"))
    organizations = model["trial_sponsor"].join(model["organization"], "organization_id").select(
        "trial_id", F.lit(None).cast("string").alias("indication"), F.col("normalized_name").alias("organization"))
    named = model["trial"].select(
        "trial_id", "unified_id", F.struct((F.col("source_id") != R.source_id(R.SOURCE_CODE)).alias("other"),
                                           F.col("primary_registry_id").alias("id"), "title").alias("record")
    ).join(indications.unionByName(organizations), "trial_id", "left")
    lists = {"record_ids": "record.id", "indications": "indication", "organizations": "organization"}
    merged = named.groupBy("unified_id").agg(
        F.min("record").alias("canonical"), *[F.array_sort(F.collect_set(c)).alias(n) for n, c in lists.items()])
    return merged.select("unified_id", F.col("canonical.id").alias("canonical_id"), "canonical.title", *lists)
