"""Profiling, previews and per-trial lookups over whole tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialkit.functions import number_to_text, normalize_name, stripped_or_null, truncate_text
from trialkit.operators import dedup_by_key, restrict_to_keys, trial_keys


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame],
                   stored_schemas: Mapping[str, T.StructType] | None = None) -> DataFrame:
    """Exact row count and ordered, typed column list of each table.

    Column metadata comes from the schemas (no data is read for it); row
    counts are one aggregate per table, unioned.
    """
    meta = []
    for name, df in tables.items():
        nullable = {f.name: f.nullable for f in (stored_schemas or {}).get(name, df.schema).fields}
        for i, f in enumerate(df.schema.fields, start=1):
            meta.append((name, i, f.name, f.dataType.simpleString(), nullable.get(f.name, f.nullable)))
    cols = spark.createDataFrame(meta, "table_name string, position int, column_name string, data_type string, "
                                       "nullable boolean")
    counts = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return cols.join(counts, "table_name").select("table_name", "rows", "position", "column_name", "data_type",
                                                 "nullable")


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A value rendered as text: ISO dates, second-precision timestamps, Python-style floats."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return number_to_text(c)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def preview_table(name: str, df: DataFrame, n: int = 5, width: int = 100) -> DataFrame:
    """First n rows by all columns (ascending, NULLs first) in long form, long strings cut."""
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    top = df.orderBy(*order).limit(n)
    ranked = top.withColumn("row", F.row_number().over(Window.orderBy(*order)).cast("int"))
    texts = ranked.select("row", *[as_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
    long = texts.unpivot("row", df.columns, "column_name", "value")
    return long.select(F.lit(name).alias("table_name"), "row", "column_name",
                       truncate_text("value", width, "...").alias("value"))


def preview_tables(tables: Mapping[str, DataFrame], n: int = 5) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = preview_table(name, df, n)
        out = p if out is None else out.unionByName(p)
    return out


def trial_records(tables: Mapping[str, DataFrame], trials: DataFrame, cap: int = 1000) -> DataFrame:
    """Per chosen trial and table: its row count and up to `cap` rows as a JSON array.

    Rows are taken in ascending id order (studies by snapshot date).  The
    tables are counted and cut before they meet the chosen trials: each task
    keeps at most `cap` of its own rows per trial before the shuffle, so a hot
    trial never sends all of its rows to one task.
    """
    keys = trials.select("nct_id").distinct()
    out = None
    for name, df in tables.items():
        order = ["snapshot_date"] if name == "studies" else ["id"]
        order += [c for c in df.columns if c not in order]
        w = Window.partitionBy("nct_id").orderBy(*order)
        capped = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= cap)
        rows = capped.groupBy("nct_id").agg(
            F.array_sort(F.collect_list(F.struct(F.col("_rn"), F.struct(*df.columns).alias("r")))).alias("_rows"))
        rows = rows.select("nct_id", F.to_json(F.transform("_rows", lambda x: x["r"]),
                                               {"ignoreNullFields": "false"}).alias("rows"))
        counts = df.groupBy("nct_id").agg(F.count(F.lit(1)).alias("n"))
        t = (keys.join(counts, "nct_id", "left").join(rows, "nct_id", "left")
             .select("nct_id", F.lit(name).alias("table_name"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                     F.coalesce("rows", F.lit("[]")).alias("rows")))
        out = t if out is None else out.unionByName(t)
    return out


def latest_study_rows(studies: DataFrame) -> DataFrame:
    """Each trial's row from its latest snapshot."""
    return dedup_by_key(studies, "nct_id", ["snapshot_date"], keep="last")


def cohort_sample(studies: DataFrame, result_groups: DataFrame, n: int = 2) -> DataFrame:
    """The n smallest trial ids of each cohort; a trial may carry several labels."""
    latest = latest_study_rows(studies).select("nct_id", "study_type", "phase", "has_dmc")
    with_results = result_groups.select("nct_id").distinct().withColumn("_res", F.lit(True))
    s = latest.join(with_results, "nct_id", "left")
    cohorts = {
        "interventional_phase3": (F.col("study_type") == "INTERVENTIONAL") & (F.col("phase") == "PHASE3"),
        "observational": F.col("study_type") == "OBSERVATIONAL",
        "with_results": F.coalesce(F.col("has_dmc"), F.lit(False)) & F.col("_res").isNotNull(),
    }
    out = None
    for label, pred in cohorts.items():
        c = s.where(pred).select("nct_id").orderBy("nct_id").limit(n).withColumn("category", F.lit(label))
        out = c if out is None else out.unionByName(c)
    return out


def _names_per_trial(df: DataFrame, col: str, alias: str) -> DataFrame:
    d = df.dropDuplicates(["id"])
    g = d.groupBy("nct_id").agg(F.collect_list(F.struct(F.col(col).alias("v"))).alias("_l"))
    return g.select("nct_id", F.array_sort(F.transform("_l", lambda x: x["v"])).alias(alias))


def nest_trial(studies: DataFrame, sponsors: DataFrame, design_groups: DataFrame, interventions: DataFrame,
               facilities: DataFrame) -> DataFrame:
    """One nested record per trial: title, status, sorted name lists and its first three facilities."""
    latest = latest_study_rows(studies).select("nct_id", "brief_title", "overall_status")
    w = Window.partitionBy("nct_id").orderBy("id")
    first3 = (facilities.dropDuplicates(["id"]).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 3)
              .groupBy("nct_id").agg(F.array_sort(F.collect_list(F.struct("_rn", F.struct(F.col("name").alias("v"))
                                                                              .alias("s")))).alias("_f"))
              .select("nct_id", F.transform("_f", lambda x: x["s"]["v"]).alias("facilities")))
    j = (latest.join(_names_per_trial(sponsors, "name", "sponsors"), "nct_id", "left")
         .join(_names_per_trial(design_groups, "title", "arms"), "nct_id", "left")
         .join(_names_per_trial(interventions, "name", "interventions"), "nct_id", "left")
         .join(first3, "nct_id", "left"))
    empty = F.array().cast("array<string>")
    return j.select("nct_id", "brief_title", "overall_status",
                    *[F.coalesce(c, empty).alias(c) for c in ["sponsors", "arms", "interventions", "facilities"]])


def trial_related_entities(trials: DataFrame, sponsors: DataFrame, officials: DataFrame, facilities: DataFrame,
                           conditions: DataFrame) -> DataFrame:
    """Distinct organizations (via sponsor or investigator), sites and indications of chosen trials."""
    keys = trials.select("nct_id").distinct()
    parts = [
        sponsors.select("nct_id", F.lit("organization").alias("entity"), normalize_name("name").alias("name")),
        officials.select("nct_id", F.lit("organization").alias("entity"), normalize_name("affiliation").alias("name")),
        facilities.select("nct_id", F.lit("site").alias("entity"), stripped_or_null("name").alias("name")),
        conditions.select("nct_id", F.lit("indication").alias("entity"), stripped_or_null("name").alias("name")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return restrict_to_keys(u.where(F.col("name").isNotNull()), keys).distinct()


def trial_site_counts(studies: DataFrame, facilities: DataFrame, sponsors: DataFrame, design_groups: DataFrame,
                      result_groups: DataFrame) -> DataFrame:
    """Per trial: distinct sites, sponsors and arms, and whether results exist; 0 when none."""
    keys = trial_keys(studies)
    sites = (facilities.withColumn("_n", stripped_or_null("name")).where(F.col("_n").isNotNull())
             .select("nct_id", "_n", "city", "state", "zip").distinct()
             .groupBy("nct_id").agg(F.count(F.lit(1)).alias("number_of_sites")))
    spons = (sponsors.select("nct_id", normalize_name("name").alias("_n")).where(F.col("_n").isNotNull()).distinct()
             .groupBy("nct_id").agg(F.count(F.lit(1)).alias("number_of_sponsors")))
    arms = design_groups.select("nct_id", "id").distinct().groupBy("nct_id").agg(F.count(F.lit(1)).alias("number_of_arms"))
    res = result_groups.select("nct_id").distinct().withColumn("has_results", F.lit(True))
    j = keys.join(sites, "nct_id", "left").join(spons, "nct_id", "left").join(arms, "nct_id", "left").join(
        res, "nct_id", "left")
    return j.select("nct_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ["number_of_sites", "number_of_sponsors", "number_of_arms"]],
                    F.coalesce("has_results", F.lit(False)).alias("has_results"))
