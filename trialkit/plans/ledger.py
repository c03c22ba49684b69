"""The load ledger: one row per (source_code, source_record_id) queued for loading.

Statuses are pending, processing, completed and error; the XML queue's
'failed' is read as 'error'.  Every operation returns a new ledger frame;
callers write it as a new table version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialkit.functions import truncate_text

LEDGER_COLUMNS = ["source_record_id", "source_code", "status", "error_message", "created_at", "last_attempt_at",
                  "processed_at", "updated_at"]

# Statuses each retry policy may take, after 'failed' is read as 'error'.
POLICIES = {
    "pending": ("pending",),
    "retry": ("pending", "error"),
    "errors": ("error",),
}
MAX_ERROR_LENGTH = 500


def normalized_status(c: Column | str = "status") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "failed", F.lit("error")).otherwise(c)


def ledger_status(ledger: DataFrame) -> DataFrame:
    """Row counts per source and stored status."""
    return ledger.groupBy("source_code", "status").agg(F.count("*").alias("n"))


def seed_candidates(studies: DataFrame, trial_xml: DataFrame) -> DataFrame:
    """Record ids present in the sources, tagged with their source code."""
    ct = studies.select(F.col("nct_id").alias("source_record_id")).distinct().withColumn("source_code", F.lit("ctgov"))
    xm = trial_xml.select(F.col("isrctn_id").alias("source_record_id")).distinct().withColumn(
        "source_code", F.lit("isrctn"))
    return ct.unionByName(xm)


def ledger_seed(ledger: DataFrame, candidates: DataFrame, run_ts: Column) -> tuple[DataFrame, DataFrame]:
    """Add unseen ids as pending; returns (new ledger, counts per source).

    Counts: checked distinct candidates, skipped those already queued under
    the same source code, added the rest.  Existing rows are unchanged.
    """
    cand = candidates.select("source_code", "source_record_id").distinct()
    known = ledger.select("source_code", "source_record_id").distinct().withColumn("_known", F.lit(True))
    tagged = cand.join(known, ["source_code", "source_record_id"], "left")
    counts = tagged.groupBy("source_code").agg(
        F.count("*").alias("checked"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("_known"), 1)).alias("skipped"))
    fresh = tagged.where(F.col("_known").isNull()).select(
        "source_record_id", "source_code", F.lit("pending").alias("status"),
        F.lit(None).cast("string").alias("error_message"), run_ts.alias("created_at"),
        F.lit(None).cast("timestamp").alias("last_attempt_at"), F.lit(None).cast("timestamp").alias("processed_at"),
        run_ts.alias("updated_at"))
    return ledger.select(*LEDGER_COLUMNS).unionByName(fresh), counts.select("source_code", "checked", "added", "skipped")


def eligible_statuses(ledger: DataFrame, policy: str) -> tuple[str, ...]:
    if policy == "errors_if_idle":
        # One small action decides the policy: is anything pending at all?
        idle = ledger.where(F.col("status") == "pending").limit(1).count() == 0
        return ("error",) if idle else ("pending",)
    if policy not in POLICIES:
        raise ValueError(f"unknown retry policy {policy!r}")
    return POLICIES[policy]


def eligible_records(ledger: DataFrame, policy: str = "retry") -> DataFrame:
    """Every record the policy may attempt, unordered (a filter, for jobs that take them all)."""
    statuses = eligible_statuses(ledger, policy)
    return ledger.withColumn("status", normalized_status()).where(F.col("status").isin(*statuses)).select(
        "source_record_id", "source_code", "status")


def ledger_select(ledger: DataFrame, policy: str = "pending", limit: int = 500) -> DataFrame:
    """The oldest eligible ids, at most `limit`, ranked from 1.

    A global top-k: each task keeps its `limit` oldest rows and only those
    reach the final merge, which runs in one task, so `limit` should stay
    small.  Jobs that take every eligible record use `eligible_records`, and
    the incremental load splits them into batches by range partitioning.
    Each id appears once, so a run attempts it once.
    """
    statuses = eligible_statuses(ledger, policy)
    e = ledger.withColumn("status", normalized_status()).where(F.col("status").isin(*statuses))
    top = e.orderBy("created_at", "source_record_id", "source_code").limit(limit)
    w = Window.orderBy("created_at", "source_record_id", "source_code")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "source_record_id", "source_code", "status")


def ledger_claim(ledger: DataFrame, selected: DataFrame, run_ts: Column) -> DataFrame:
    """Mark the selected ids as processing with this run's attempt time."""
    sel = selected.select("source_code", "source_record_id").withColumn("_sel", F.lit(True))
    j = ledger.join(sel, ["source_code", "source_record_id"], "left")
    hit = F.col("_sel").isNotNull()
    return j.select(
        "source_record_id", "source_code", F.when(hit, F.lit("processing")).otherwise(F.col("status")).alias("status"),
        "error_message", "created_at", F.when(hit, run_ts).otherwise(F.col("last_attempt_at")).alias("last_attempt_at"),
        "processed_at", F.when(hit, run_ts).otherwise(F.col("updated_at")).alias("updated_at"))


def ledger_record(ledger: DataFrame, outcomes: DataFrame, run_ts: Column | None = None,
                  stamp_col: str | None = None) -> DataFrame:
    """Apply per-record outcomes `(source_code, source_record_id, ok, error_message)`.

    Success completes the record, stamps processed_at and clears the error;
    failure sets 'error' with the message cut to 500 characters.  Records
    without an outcome are unchanged.  The stamp is `run_ts`, or the
    outcome's own `stamp_col` when outcomes come from several runs.
    """
    extra = [F.col(stamp_col).alias("_stamp")] if stamp_col else []
    o = outcomes.select("source_code", "source_record_id", F.col("ok").alias("_ok"),
                        F.col("error_message").alias("_msg"), *extra).withColumn("_has", F.lit(True))
    if stamp_col:
        run_ts = F.col("_stamp")
    j = ledger.join(o, ["source_code", "source_record_id"], "left")
    has = F.col("_has").isNotNull()
    ok = has & F.col("_ok")
    bad = has & ~F.col("_ok")
    return j.select(
        "source_record_id", "source_code",
        F.when(ok, F.lit("completed")).when(bad, F.lit("error")).otherwise(F.col("status")).alias("status"),
        F.when(ok, F.lit(None).cast("string")).when(bad, truncate_text(F.coalesce("_msg", F.lit("unknown error")),
                                                                      MAX_ERROR_LENGTH))
        .otherwise(F.col("error_message")).alias("error_message"),
        "created_at",
        F.when(has, run_ts).otherwise(F.col("last_attempt_at")).alias("last_attempt_at"),
        F.when(ok, run_ts).otherwise(F.col("processed_at")).alias("processed_at"),
        F.when(has, run_ts).otherwise(F.col("updated_at")).alias("updated_at"))


def ledger_requeue(ledger: DataFrame, status: str, limit: int | None = None) -> DataFrame:
    """Return records of `status` (the oldest `limit`, or all) to pending; others unchanged."""
    if limit is None:
        return ledger.withColumn("status", F.when(F.col("status") == status, F.lit("pending")).otherwise(F.col("status")))
    chosen = (ledger.where(F.col("status") == status).orderBy("created_at", "source_record_id", "source_code")
              .limit(limit).select("source_code", "source_record_id").withColumn("_chosen", F.lit(True)))
    j = ledger.join(chosen, ["source_code", "source_record_id"], "left")
    return j.withColumn("status", F.when(F.col("_chosen").isNotNull(), F.lit("pending")).otherwise(F.col("status"))
                        ).select(*ledger.columns)


def validation_outcomes(selected: DataFrame, registry_verdicts: DataFrame, xml_verdicts: DataFrame) -> DataFrame:
    """Outcome of validating each selected record against its source.

    A record succeeds when its source holds an accepted version; it fails with
    the rejection reason, or with 'not found in source' when no source row
    exists.
    """
    rv = registry_verdicts.groupBy(F.col("nct_id").alias("source_record_id")).agg(
        F.max("accepted").alias("_acc"), F.min("reason").alias("_reason")).withColumn("source_code", F.lit("ctgov"))
    xv = xml_verdicts.groupBy(F.col("isrctn_id").alias("source_record_id")).agg(
        F.max("accepted").alias("_acc"), F.min("reason").alias("_reason")).withColumn("source_code", F.lit("isrctn"))
    v = rv.unionByName(xv)
    j = selected.select("source_code", "source_record_id").join(v, ["source_code", "source_record_id"], "left")
    ok = F.coalesce(F.col("_acc"), F.lit(False))
    msg = (F.when(F.col("_acc").isNull(), F.lit("not found in source"))
           .when(~F.col("_acc"), F.concat(F.lit("rejected: "), F.col("_reason"))))
    return j.select("source_code", "source_record_id", ok.alias("ok"), msg.alias("error_message"))


def verdict_outcomes(selected: DataFrame, verdicts: DataFrame, id_col: str) -> DataFrame:
    """Outcome per selected record from per-version verdicts `(id_col, accepted, reason)`.

    A record succeeds when any of its versions is accepted; it fails with the
    smallest rejection reason, or with 'not found in source' when its source
    holds no version.
    """
    v = verdicts.groupBy(F.col(id_col).alias("source_record_id")).agg(
        F.max("accepted").alias("_acc"), F.min("reason").alias("_reason"))
    j = selected.select("source_code", "source_record_id").join(v, "source_record_id", "left")
    msg = (F.when(F.col("_acc").isNull(), F.lit("not found in source"))
           .when(~F.col("_acc"), F.concat(F.lit("rejected: "), F.col("_reason"))))
    return j.select("source_code", "source_record_id", F.coalesce(F.col("_acc"), F.lit(False)).alias("ok"),
                    msg.alias("error_message"))
