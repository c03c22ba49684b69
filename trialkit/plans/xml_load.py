"""The whole XML-registry load: parse, quarantine, shred, record.

Landed documents are parsed exactly once and the parsed frame, with each
document's verdict, is written to the run folder; the 18 shredded tables
and the quarantine are then projections of that one table, written as
concurrent jobs.  Parquet is the right store for the parsed tree: each
table reads back only its own nested columns, whereas caching or
checkpointing the tree, or parsing again per table, measured slower.  The ledger is written last: outstanding records of the
registry complete when an accepted document exists, and fail with the
rejection reason (or as missing) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.plans import ledger as L
from trialkit.plans import shred
from trialkit.plans.registry import table_counts
from trialkit.sources.batch_log import write_concurrently
from trialkit.sources.xml import landed_documents, parse_documents

SOURCE_CODE = "isrctn"


def load_documents(spark: SparkSession, trial_xml: DataFrame, ledger: DataFrame, target: str, run_ts: Column,
                   policy: str = "retry") -> DataFrame:
    """Load every landed document into `target`; returns rows per written table."""
    target = target.rstrip("/")
    parsed_path = f"{target}/_parsed"
    shred.with_verdict(parse_documents(landed_documents(trial_xml))).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    tables = shred.shred_builders(parsed, "xml_")
    tables["xml_quarantine"] = parsed.where(~F.col("accepted")).select("isrctn_id", "fetched_at", "reason")
    paths = {n: f"{target}/{n}" for n in tables}
    write_concurrently(tables, paths)

    statuses = L.eligible_statuses(ledger, policy)
    own = ledger.where(F.col("source_code") == SOURCE_CODE).withColumn("_s", L.normalized_status())
    selected = own.where(F.col("_s").isin(*statuses))
    outcomes = L.verdict_outcomes(selected, parsed.select("isrctn_id", "accepted", "reason"), "isrctn_id")
    paths["load_ledger"] = f"{target}/load_ledger"
    L.ledger_record(ledger, outcomes, run_ts).write.parquet(paths["load_ledger"])
    return table_counts(spark, paths)
