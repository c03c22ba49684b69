"""Reading source tables with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from trialkit.schemas import schema_of


class SourceSchemaError(ValueError):
    """A source table or column is missing, or has the wrong type."""


def _compatible(stored, declared) -> bool:
    # Zone-less Parquet timestamps are read as session-zone (UTC) timestamps.
    if isinstance(declared, TimestampType) and isinstance(stored, TimestampNTZType):
        return True
    return stored == declared


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """One source table with its declared columns and types, optionally pruned.

    The stored schema (from the file footers) is checked against the
    declared one: a missing column or a type mismatch raises instead of
    reading as NULL.  Zone-less timestamps are read as session-zone (UTC)
    timestamps.
    """
    declared = schema_of(name)
    path = table_path(root, name)
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        raise SourceSchemaError(f"source table {name!r} not found at {path}") from exc
    stored_types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in declared.fields:
        if f.name not in stored_types:
            raise SourceSchemaError(f"source table {name!r} lacks column {f.name!r}")
        if not _compatible(stored_types[f.name], f.dataType):
            raise SourceSchemaError(
                f"column {name}.{f.name} is {stored_types[f.name].simpleString()}, expected {f.dataType.simpleString()}")
        cols.append(f.name if stored_types[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name))
    df = df.select(*cols)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def scan_snapshot(spark: SparkSession, root: str, snapshot_date: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The studies rows of one dated snapshot, exact repeated rows once, uncleaned.

    The date filter is pushed into the Parquet scan (row-group skipping on
    snapshot_date); repeated rows are copies, so `distinct` keeps one.
    """
    studies = read_table(spark, root, "studies")
    snap = studies.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    if columns is not None:
        snap = snap.select(*columns)
    return snap.distinct()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A source table read as a file stream with its declared schema.

    The file stream source lists a folder; the path is given as a one-name
    glob so that a table stored as a single file and one stored as a folder
    of part files are both accepted.  Files landing later are picked up by
    the next trigger.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
