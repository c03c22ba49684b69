"""Content hashes of landed documents for lineage and dedup of identical refetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def raw_landing_hash(trial_xml: DataFrame) -> DataFrame:
    """One row per distinct (isrctn_id, document text) with its SHA-256, first fetch and copies.

    The hash is computed on the map side and the grouping uses it instead of
    the text, so only 64 characters per row are shuffled.
    """
    h = trial_xml.select("isrctn_id", F.sha2(F.col("raw_xml"), 256).alias("payload_hash"), "fetched_at")
    return h.groupBy("isrctn_id", "payload_hash").agg(F.min("fetched_at").alias("first_fetched_at"),
                                                       F.count(F.lit(1)).alias("copies"))
