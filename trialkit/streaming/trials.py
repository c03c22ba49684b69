"""Streaming upsert of registry studies rows into the trial hub.

Each micro-batch is applied with `foreachBatch` as one commit of a
`BatchLog`: the batch's trials are merged against their stored rows with the
hub's upsert rule and written as a delta; the hub is read back as, per
trial, the row of its latest batch.  Because the rule keeps a stored version
whenever the incoming one is older, the final hub does not depend on how
the input was split into batches or in which order versions arrived.  The hub
is stored by bucket of the trial, so a batch reads only the buckets it changes.

Spark replays a micro-batch after a failure with the same batch id; a batch
id that already has a commit is skipped, so a replay changes nothing.  The
stream's checkpoint makes a restarted query read only files it has not
processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialkit.plans import conform as C
from trialkit.plans import registry as R
from trialkit.sources.batch_log import BatchLog, buckets_of, in_buckets

HUB = "trial"


def apply_trial_batch(log: BatchLog, batch: DataFrame, batch_id: int, source_code: str = R.SOURCE_CODE) -> None:
    """Merge one batch of studies rows into the stored hub (idempotent per batch id)."""
    if log.is_committed(batch_id):
        return
    src = R.source_id(source_code)
    incoming = batch.where(F.col("brief_title").isNotNull()).select(
        R.trial_id(src, "nct_id").alias("trial_id")).distinct()
    stored = log.read_latest_per_key(HUB, ["trial_id"], buckets_of(incoming, "trial_id"))
    if stored is not None:
        stored = stored.join(incoming, "trial_id", "left_semi")
    merged = C.upsert_trials(stored, batch, src, F.current_timestamp())
    log.commit(batch_id, {HUB: in_buckets(merged, "trial_id")})


def start_trial_upserts(stream: DataFrame, state_root: str, checkpoint: str, source_code: str = R.SOURCE_CODE,
                        available_now: bool = True) -> StreamingQuery:
    """Start the upsert query; with `available_now` it stops once all landed input is processed."""
    log = BatchLog(stream.sparkSession, state_root)
    w = (stream.writeStream.foreachBatch(lambda df, bid: apply_trial_batch(log, df, bid, source_code))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stored_hub(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The hub as of the last committed batch."""
    return BatchLog(spark, state_root).read_latest_per_key(HUB, ["trial_id"])
