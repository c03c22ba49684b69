"""Streaming ingestion of landed registry XML documents.

Documents arrive as files of `(isrctn_id, raw_xml, fetched_at)` rows.  Each
micro-batch is one commit of a `BatchLog`:

1. the batch's documents not stored yet (rows under a stored
   `(isrctn_id, fetched_at)` are copies) are parsed and judged once, and
   staged as the batch's part of the parsed-document store;
2. for every trial with a new document, its accepted documents (stored and
   new, all parsed already) are shredded into the 18 tables, exactly as the
   batch load does over the whole corpus;
3. those tables are committed as the touched trials' replacement rows.

Reload rules depend on `fetched_at`, not on arrival, and step 2 always sees
every document of a touched trial, so the final tables do not depend on how
documents were split into batches or in which order they landed.  No
document is parsed twice, and the parsed trees live in Parquet, where each
table reads back only its own nested columns.  They are stored by bucket of the
trial, and a batch reads only the buckets of its own trials.  A replayed batch id that
already committed is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialkit.plans import shred
from trialkit.sources.batch_log import BUCKET, BatchLog, buckets_of, in_buckets
from trialkit.sources.xml import landed_documents, parse_documents

DOCUMENTS = "documents"
DOC_KEY = ["isrctn_id", "fetched_at"]


def apply_document_batch(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    if log.is_committed(batch_id):
        return
    landed = landed_documents(batch.select("isrctn_id", "raw_xml", "fetched_at"))
    stored = log.read_all(DOCUMENTS, buckets_of(batch, "isrctn_id"))
    new = landed if stored is None else landed.join(stored.select(*DOC_KEY), DOC_KEY, "left_anti")
    attempt = log.begin()
    staged = log.stage(attempt, DOCUMENTS, in_buckets(shred.with_verdict(parse_documents(new)), "isrctn_id")).drop(BUCKET)
    touched = staged.select("isrctn_id").distinct()
    docs = staged
    if stored is not None:
        docs = docs.unionByName(stored.drop("_batch").join(touched, "isrctn_id", "left_semi"))
    log.commit(batch_id, shred.shred_builders(docs, "xml_"), {"trial": touched}, attempt=attempt)


def start_document_ingest(stream: DataFrame, state_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    log = BatchLog(stream.sparkSession, state_root)
    w = (stream.writeStream.foreachBatch(lambda df, bid: apply_document_batch(log, df, bid))
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def stored_table(spark: SparkSession, state_root: str, name: str) -> DataFrame | None:
    """A shredded table (`trials`, `conditions`, ...) as of the last committed batch."""
    return BatchLog(spark, state_root).read_replaced(f"xml_{name}", ["isrctn_id"], "trial")


def stored_quarantine(spark: SparkSession, state_root: str) -> DataFrame | None:
    """Rejected documents with their reason."""
    d = BatchLog(spark, state_root).read_all(DOCUMENTS)
    return None if d is None else d.where(~F.col("accepted")).select("isrctn_id", "fetched_at", "reason")
