"""Registry id lists delivered as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.functions import stripped_or_null

BOM = "\ufeff"


class MissingIdColumnError(ValueError):
    """The CSV header has no column with the requested name."""


def scan_id_csv(spark: SparkSession, path: str, column: str = "ISRCTN") -> DataFrame:
    """Ids from the `column` column of the CSV files at `path`, as `id`.

    The header may start with a UTF-8 byte-order mark; the column is found by
    a case-insensitive match on its exact name.  Values are stripped of
    outer white space, blank values dropped and duplicates kept.  Every
    column is read as text and only the id column is kept after the header
    check, so the scan reads no typed values.
    """
    reader = (spark.read.option("header", "true").option("encoding", "UTF-8")
              .option("inferSchema", "false").option("multiLine", "true")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    df = reader.csv(path)
    match = [c for c in df.columns if c.removeprefix(BOM).upper() == column.upper()]
    if not match:
        raise MissingIdColumnError(f"no {column!r} column in {path}; columns are {df.columns}")
    ids = df.select(stripped_or_null(F.col(f"`{match[0]}`")).alias("id"))
    return ids.where(F.col("id").isNotNull())
