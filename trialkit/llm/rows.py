"""Telling the rows of a table apart, whatever their ids are."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.session import scratch_path


def with_row_ids(rows: DataFrame, name: str = "_row") -> DataFrame:
    """Adds a 64-bit id to each row that is the same whenever the table is read.

    It is a hash of the row's file and its place there.  A table that isn't read from files is
    stored first, so that both exist.  Rows that explode() made from one row of a file share its id;
    store such a table before.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(name)
    try:
        return rows.select("*", place)
    except AnalysisException:  # no files below these rows
        path = scratch_path(rows.sparkSession, "rows")
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path).select("*", place)


def only(rows: DataFrame, kept: DataFrame, name: str = "_row") -> DataFrame:
    """The rows whose ids `kept` holds, without the id."""
    return rows.join(kept.select(name), name, "left_semi").drop(name)
