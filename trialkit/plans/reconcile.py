"""Reconciling source tables against the conformed model, for all trials at once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.functions import stripped_or_null
from trialkit.operators import trial_keys
from trialkit.plans import conform as C

# Source table and the conformed table that carries its rows.
ENTITY_PAIRS = [
    ("conditions", "trial_indication"),
    ("sponsors", "trial_sponsor"),
    ("overall_officials", "trial_investigator"),
    ("facilities", "trial_site"),
    ("interventions", "intervention"),
    ("design_groups", "arm"),
    ("result_groups", "result_group"),
    ("reported_events", "adverse_event"),
]


def conformed_tables(src: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    s = src["studies"]
    return {
        "trial_indication": C.trial_indication(src["conditions"], s),
        "trial_sponsor": C.trial_sponsor(src["sponsors"], s),
        "trial_investigator": C.trial_investigator(src["overall_officials"], s),
        "trial_site": C.trial_site(src["facilities"], s),
        "intervention": C.intervention(src["interventions"], s),
        "arm": C.arm(src["design_groups"], s),
        "result_group": C.result_group(src["result_groups"], s),
        "adverse_event": C.adverse_event(src["reported_events"], src["result_groups"], s),
    }


def _per_trial(df: DataFrame, name: str, col: str) -> DataFrame:
    return df.groupBy("nct_id").agg(F.count(F.lit(1)).alias(col)).withColumn("entity", F.lit(name))


def reconcile_counts(src: Mapping[str, DataFrame], target: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Per trial and entity: source rows (repeated ids once) against conformed rows.

    Counts are grouped per table and unioned, then joined once to the trial
    list; target counts are NULL for trials absent from the trial hub.
    """
    target = target or conformed_tables(src)
    keys = trial_keys(src["studies"])
    hub = C.conform_trial(src["studies"]).select(F.col("primary_registry_id").alias("nct_id")).withColumn(
        "in_target", F.lit(True))
    s_counts = None
    t_counts = None
    for s_name, t_name in ENTITY_PAIRS:
        s = src[s_name].select("nct_id", "id").distinct()
        sc = _per_trial(s, s_name, "source_n")
        tc = _per_trial(target[t_name], s_name, "target_n")
        s_counts = sc if s_counts is None else s_counts.unionByName(sc)
        t_counts = tc if t_counts is None else t_counts.unionByName(tc)
    # Every trial paired with every entity: one pass over the keys with a literal array.
    entities = keys.select("nct_id", F.explode(F.array(*[F.lit(n) for n, _ in ENTITY_PAIRS])).alias("entity"))
    j = (entities.join(s_counts, ["nct_id", "entity"], "left").join(t_counts, ["nct_id", "entity"], "left")
         .join(hub, "nct_id", "left"))
    present = F.col("in_target").isNotNull()
    return j.select("nct_id", "entity", F.coalesce("source_n", F.lit(0)).cast("bigint").alias("source_n"),
                    F.when(present, F.coalesce("target_n", F.lit(0))).cast("bigint").alias("target_n"),
                    present.alias("in_target"))


def reconcile_lookups(src: Mapping[str, DataFrame], target: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Per trial: distinct organizations, persons, conditions and sites, source against conformed."""
    target = target or conformed_tables(src)
    keys = trial_keys(src["studies"])
    source_sets = {
        "organization": src["sponsors"].select("nct_id", F.struct(stripped_or_null("name").alias("k")).alias("v"))
        .where(F.col("v.k").isNotNull()),
        "person": src["overall_officials"].select("nct_id", F.struct(stripped_or_null("name").alias("k")).alias("v"))
        .where(F.col("v.k").isNotNull()),
        "condition": src["conditions"].select("nct_id", F.struct(stripped_or_null("name").alias("k")).alias("v"))
        .where(F.col("v.k").isNotNull()),
        "site": src["facilities"].where(F.col("name").isNotNull())
        .select("nct_id", F.struct("name", "city", "state", "zip").alias("v")),
    }
    target_sets = {"organization": "trial_sponsor", "person": "trial_investigator", "condition": "trial_indication",
                   "site": "trial_site"}
    s_counts = t_counts = None
    looks = keys.select("nct_id", F.explode(F.array(*[F.lit(n) for n in source_sets])).alias("lookup"))
    for lookup, df in source_sets.items():
        sc = df.distinct().groupBy("nct_id").agg(F.count(F.lit(1)).alias("source_n")).withColumn("lookup", F.lit(lookup))
        t = target[target_sets[lookup]]
        tc = t.distinct().groupBy("nct_id").agg(F.count(F.lit(1)).alias("target_n")).withColumn("lookup", F.lit(lookup))
        s_counts = sc if s_counts is None else s_counts.unionByName(sc)
        t_counts = tc if t_counts is None else t_counts.unionByName(tc)
    j = looks.join(s_counts, ["nct_id", "lookup"], "left").join(t_counts, ["nct_id", "lookup"], "left")
    return j.select("nct_id", "lookup", F.coalesce("source_n", F.lit(0)).cast("bigint").alias("source_n"),
                    F.coalesce("target_n", F.lit(0)).cast("bigint").alias("target_n"))
