"""Field-level change history of trials between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRACKED_FIELDS = ["brief_title", "official_title", "overall_status", "phase", "enrollment", "enrollment_type",
                  "why_stopped", "completion_date"]


def _text(c, dtype):
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def snapshot_change_history(studies: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per changed field between consecutive snapshot versions of a trial.

    Versions holding two different rows are skipped.  Consecutive pairs come
    from `lag` over each trial's versions (a trial has few snapshots, so the
    window is small); NULL against a value is a change, NULL against NULL is not.
    """
    fields = fields or TRACKED_FIELDS
    types = {f.name: f.dataType for f in studies.schema.fields}
    v = studies.select("nct_id", "snapshot_date", *fields).distinct()
    single = v.groupBy("nct_id", "snapshot_date").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1")
    v = v.join(single.drop("_n"), ["nct_id", "snapshot_date"], "left_semi")
    w = Window.partitionBy("nct_id").orderBy("snapshot_date")
    p = v.select("nct_id", F.lag("snapshot_date").over(w).alias("from_date"), F.col("snapshot_date").alias("to_date"),
                 *[F.struct(F.lag(f).over(w).alias("o"), F.col(f).alias("n")).alias(f) for f in fields])
    p = p.where(F.col("from_date").isNotNull())
    changes = F.array(*[F.struct(F.lit(f).alias("field"), _text(F.col(f"{f}.o"), types[f]).alias("old_value"),
                                 _text(F.col(f"{f}.n"), types[f]).alias("new_value"),
                                 (~F.col(f"{f}.o").eqNullSafe(F.col(f"{f}.n"))).alias("changed"))
                        for f in fields])
    e = p.select("nct_id", "from_date", "to_date", F.explode(changes).alias("c")).where("c.changed")
    return e.select("nct_id", "from_date", "to_date", "c.field", "c.old_value", "c.new_value")
