"""Ledger-driven incremental load of the relational registry.

A run repeatedly takes the oldest outstanding trials from the ledger, loads
them as one batch and records each trial's outcome, until nothing
outstanding is left.  Every batch is one commit of a `BatchLog`: its table
deltas, the trials it replaced and its ledger outcomes are written first and
the commit record last, so a stop at any point loses at most the open batch,
and the next run simply starts it again.  State is read back merged:

* dimensions are insert-only: a batch writes only keys never committed;
* the trial hub keeps, per trial, the row of its latest batch, which the
  batch computed as an upsert against the stored row (a NULL overwrites,
  `updated_at` moves only when a value changed);
* every other table is replaced per trial: a trial's rows are those of the
  latest batch that accepted it, so a reload never duplicates rows;
* the ledger is the seeded ledger with, per record, its latest outcome.

A record is attempted at most once per run, so a failing trial cannot be
claimed again in the same run.  A rejected trial keeps its earlier rows.
"""

from __future__ import annotations

import datetime as dt
import functools
import math
import uuid
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from trialkit.plans import conform as C
from trialkit.plans import ledger as L
from trialkit.plans import registry as R
from trialkit.session import ensure_checkpoint_dir, scratch_path
from trialkit.sources.batch_log import BatchLog, write_concurrently

LEDGER_KEY = ["source_code", "source_record_id"]
OUTCOMES = "ledger_outcomes"
QUARANTINE = "registry_quarantine"


def current_ledger(ledger: DataFrame, log: BatchLog) -> DataFrame:
    """The ledger with every record's latest committed outcome applied, plus `last_run`."""
    outcomes = log.read_latest_per_key(OUTCOMES, LEDGER_KEY)
    base = ledger.select(*L.LEDGER_COLUMNS)
    if outcomes is None:
        return base.withColumn("last_run", F.lit(None).cast("string"))
    applied = L.ledger_record(base, outcomes, stamp_col="recorded_at")
    runs = outcomes.select(*LEDGER_KEY, F.col("run_id").alias("last_run"))
    return applied.join(runs, LEDGER_KEY, "left")


def stored_trials(log: BatchLog) -> DataFrame | None:
    return log.read_latest_per_key("trial", ["trial_id"])


def stored_model(log: BatchLog) -> dict[str, DataFrame]:
    """The loaded model as of the last committed batch."""
    out = {}
    for name in R.MODEL_TABLES:
        if name in R.DIMENSIONS or name == "trial":
            df = log.read_latest_per_key(name, R.MODEL_KEYS[name])
        else:
            df = log.read_replaced(name, ["trial_id"], "trial")
        if df is not None:
            out[name] = df
    return out


def stored_quarantine(log: BatchLog) -> DataFrame | None:
    """Every trial version that a batch rejected, with the latest reason."""
    return log.read_latest_per_key(QUARANTINE, ["nct_id", "snapshot_date"])


def _batch_outcomes(selected: DataFrame, verdicts: DataFrame, run_id: str, run_ts) -> DataFrame:
    """One outcome per selected record, tagged with the run and its time."""
    o = L.verdict_outcomes(selected, verdicts, "nct_id")
    return o.select("*", F.lit(run_id).alias("run_id"), F.lit(run_ts).cast("timestamp").alias("recorded_at"))


def split_sources(tables: Mapping[str, DataFrame], batches: DataFrame, target: str) -> dict[str, DataFrame]:
    """Stores each source table's rows by the batch that loads their trial (`nct_id`, `_part`).

    All tables are read once for all batches; a batch then reads only its own folders.  The rows of
    a batch are spread over several files, also if most of them belong to one trial.
    """
    def part(name: str) -> DataFrame:
        rows = tables[name].join(batches, "nct_id")
        return rows.repartition("_part", F.pmod(F.xxhash64(*tables[name].columns), F.lit(FILES_PER_BATCH)))

    paths = {n: f"{target}/{n}" for n, d in tables.items() if "nct_id" in d.columns}
    write_concurrently({n: functools.partial(part, n) for n in paths}, paths, partition_by="_part")
    schemas = {n: StructType([*tables[n].schema, StructField("_part", IntegerType())]) for n in paths}
    return {**tables, **{n: tables[n].sparkSession.read.schema(schemas[n]).parquet(p) for n, p in paths.items()}}


def load_batch(log: BatchLog, batch: int, tables: Mapping[str, DataFrame], selected: DataFrame, run_id: str,
               run_ts: dt.datetime, source_code: str = R.SOURCE_CODE) -> None:
    """Load the selected trials, whose source rows `tables` holds, as one committed batch."""
    verdicts = C.registry_quarantine(tables["studies"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _load_restricted(log, batch, tables, verdicts, selected, run_id, run_ts, source_code)
    finally:
        verdicts.unpersist()


def _load_restricted(log: BatchLog, batch: int, restricted: Mapping[str, DataFrame], verdicts: DataFrame,
                     selected: DataFrame, run_id: str, run_ts: dt.datetime, source_code: str) -> None:
    accepted = verdicts.where("accepted").select("nct_id").distinct()
    restricted = {**restricted, "studies": C.without_rejected(restricted["studies"], verdicts)}
    builders = R.model_builders(restricted, source_code, accepted)
    ts = F.lit(run_ts).cast("timestamp")
    batch_trials = builders["trial"]().select("trial_id")

    def new_keys(name: str):
        def build() -> DataFrame:
            d = builders[name]()
            known = log.read_all(name)
            if known is None:
                return d
            return d.join(known.select(*R.MODEL_KEYS[name]), R.MODEL_KEYS[name], "left_anti")
        return build

    def hub() -> DataFrame:
        stored = stored_trials(log)
        if stored is not None:
            stored = stored.join(batch_trials, "trial_id", "left_semi")
        return C.upsert_trials(stored, restricted["studies"], R.source_id(source_code), ts)

    deltas: dict = {name: new_keys(name) for name in R.DIMENSIONS if name in builders}
    deltas["trial"] = hub
    for name in R.MODEL_TABLES:
        if name in builders and name not in R.DIMENSIONS and name != "trial":
            deltas[name] = builders[name]
    deltas[QUARANTINE] = lambda: verdicts.where(~F.col("accepted")).select("nct_id", "snapshot_date", "reason")
    deltas[OUTCOMES] = lambda: _batch_outcomes(selected, verdicts, run_id, run_ts)
    log.commit(batch, deltas, {"trial": batch_trials})


#: Records of a batch, unless that makes more than `MOST_BATCHES` of them.
DEFAULT_BATCH_SIZE = 100_000
MOST_BATCHES = 6
FILES_PER_BATCH = 16


def batch_count(records: int, batch_size: int | None = None) -> int:
    """Batches for so many records.  Without a set size their number is bounded, as each has a fixed cost."""
    if batch_size is None:
        return max(1, min(MOST_BATCHES, math.ceil(records / DEFAULT_BATCH_SIZE)))
    return max(1, math.ceil(records / max(1, batch_size)))


def run_incremental_load(spark: SparkSession, tables: Mapping[str, DataFrame], ledger: DataFrame, state_root: str,
                         batch_size: int | None = None, policy: str = "retry",
                         source_code: str = R.SOURCE_CODE, run_ts: dt.datetime | None = None,
                         max_batches: int | None = None) -> BatchLog:
    """Load every outstanding record of `source_code`, oldest first, about `batch_size` records per batch.

    A batch costs a fixed number of Spark jobs whatever its size, so batches
    should be large; the default takes a registry of any size in a handful.
    `max_batches` stops the run early (as a crash would); calling again with
    the same `state_root` resumes where the last commit left off.
    """
    C.require_source(source_code, ledger)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = uuid.uuid4().hex
    ensure_checkpoint_dir(spark)
    log = BatchLog(spark, state_root)
    statuses = L.eligible_statuses(ledger, policy)

    def outstanding() -> DataFrame:
        view = current_ledger(ledger, log).where(F.col("source_code") == source_code)
        view = view.withColumn("status", L.normalized_status())
        return view.where(F.col("status").isin(*statuses) & ~F.col("last_run").eqNullSafe(F.lit(run_id)))

    # Batches are contiguous age ranges: range partitioning by (created_at, id) into
    # `batch_count` parts numbers every outstanding record with its batch in one
    # distributed pass.  A top-k per batch would merge batch_size rows from every
    # partition in a single task.
    pending = outstanding()
    total = pending.count()
    parts = batch_count(total, batch_size)
    assigned = (pending.select(*LEDGER_KEY, "created_at")
                .repartitionByRange(parts, "created_at", "source_record_id")
                .select(*LEDGER_KEY, F.spark_partition_id().alias("_part"))).checkpoint()
    batches = assigned.select(F.col("source_record_id").alias("nct_id"), "_part")
    split = split_sources(tables, batches, scratch_path(spark, "batch-sources")) if total else {}
    done = 0
    for part in range(parts if total else 0):
        if max_batches is not None and done >= max_batches:
            break
        sel = assigned.where(F.col("_part") == part).select(*LEDGER_KEY)
        if sel.isEmpty():
            continue
        own = {n: d.where(F.col("_part") == part).drop("_part") if "_part" in d.columns else d for n, d in split.items()}
        load_batch(log, log.last_batch() + 1, own, sel, run_id, run_ts, source_code)
        done += 1
    return log


def requeue_interrupted(ledger: DataFrame) -> DataFrame:
    """Records left `processing` by a stopped run go back to pending."""
    return L.ledger_requeue(ledger, "processing", None)
