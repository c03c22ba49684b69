"""Corpus-wide summaries over conformed and source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialkit.functions import normalize_name, strip_ws
from trialkit.operators import restrict_to_keys, trial_keys
from trialkit.plans import conform as C


def lead_sponsor_phase_summary(studies: DataFrame, sponsors: DataFrame) -> DataFrame:
    """How many trials each lead sponsor runs, by phase, and with what actual enrolment.

    Joins the lead links of the sponsor bridge to the trial hub; the join is
    on trial id after both sides are reduced to one row per trial and
    organization, and the totals are summed with partial aggregation.
    """
    trials = C.conform_trial(studies).select("primary_registry_id", "phase", "enrollment_actual")
    leads = C.trial_sponsor(sponsors, studies).where("is_lead").select(
        F.col("nct_id").alias("primary_registry_id"), "normalized_name", "organization_type")
    j = leads.join(trials, "primary_registry_id")
    return j.groupBy("normalized_name", "organization_type", "phase").agg(
        F.count("*").alias("trials"),
        F.count("enrollment_actual").alias("trials_with_actual"),
        F.coalesce(F.sum("enrollment_actual"), F.lit(0)).cast("bigint").alias("actual_enrollment"))


def adverse_event_totals(reported_events: DataFrame, studies: DataFrame) -> DataFrame:
    """Adverse-event totals per organ system, case-folded term and event type.

    Repeated source ids count once.  The grouping key is low-cardinality and
    skew-free relative to trials; the hot trial's events spread over many
    terms, and partial aggregation reduces each task's rows before the shuffle.
    """
    e = restrict_to_keys(reported_events, trial_keys(studies)).where(
        F.col("adverse_event_term").isNotNull() & (F.col("adverse_event_term") != ""))
    e = e.dropDuplicates(["id"])
    e = e.select("nct_id", "organ_system", F.upper(strip_ws("adverse_event_term")).alias("term"), "event_type",
                 "subjects_affected", "event_count")
    return e.groupBy("organ_system", "term", "event_type").agg(
        F.count_distinct("nct_id").alias("trials"),
        F.coalesce(F.sum("subjects_affected"), F.lit(0)).cast("bigint").alias("affected"),
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("events"))


def trial_activity(trials: DataFrame, indications: DataFrame, last_day: DataFrame) -> DataFrame:
    """Trials started, completed and running per indication and month, up to the month of `last_day`.

    `last_day` has one row and column.  A trial runs from its start month to its completion month,
    both included.  Trials are first reduced to monthly changes, so that the running total sorts
    months of an indication, not trials, however common the indication is.
    """
    last = F.trunc(last_day.scalar(), "month")
    named = indications.select(F.col("nct_id").alias("primary_registry_id"), F.lower("indication_name").alias("indication"))
    t = named.where("indication is not null").distinct().join(trials, "primary_registry_id").select(
        "indication", F.trunc("start_date", "month").alias("start"), F.trunc("completion_date", "month").alias("end"))
    runs = F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("end") >= F.col("start")))

    def change(month: Column, started: int, completed: int, running: Column) -> Column:
        return F.struct(month.alias("month"), F.lit(started).alias("started"), F.lit(completed).alias("completed"),
                        running.alias("running"))

    changes = F.array(change(F.col("start"), 1, 0, runs.cast("int")), change(F.col("end"), 0, 1, F.lit(0)),
                      change(F.add_months("end", 1), 0, 0, -runs.cast("int")))
    monthly = t.select("indication", F.explode(changes).alias("c")).select("indication", "c.*").where(
        "month is not null").groupBy("indication", "month").agg(
        *[F.sum(c).alias(c) for c in ("started", "completed", "running")])
    by_month = Window.partitionBy("indication").orderBy("month")
    totals = monthly.withColumn("running", F.sum("running").over(by_month)).withColumn("next", F.lead("month").over(by_month))
    # A month without changes has no row yet; it is needed while trials run.
    until = F.when(F.col("running") > 0, F.coalesce(F.add_months("next", -1), F.greatest("month", last))).otherwise(F.col("month"))
    filled = totals.select("*", F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("at"))
    own = F.col("at") == F.col("month")
    return filled.where((F.col("at") <= last) & ((F.col("running") > 0) | (own & (F.col("started") + F.col("completed") > 0)))).select(
        "indication", F.col("at").alias("month"), *[F.when(own, F.col(c)).otherwise(0).alias(c) for c in ("started", "completed")], "running")


def shared_names(named: DataFrame) -> DataFrame:
    """Rows of `named` (entity, name, source_code, trial_id) whose name several sources use for the entity.

    Names are compared without outer white space and in lower case.  Null and blank names don't count.
    """
    n = named.withColumn("name", normalize_name("name")).where("name is not null").distinct()
    shared = n.groupBy("entity", "name").agg(F.min("source_code").alias("a"), F.max("source_code").alias("b")).where("a != b")
    return n.join(shared, ["entity", "name"], "left_semi")
