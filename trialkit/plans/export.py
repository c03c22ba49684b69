"""Per-trial exports and their inventory: sectioned CSV text and JSON records.

A sectioned CSV holds, for one trial and for each table that carries the
trial key (in table-name order): a line with the table name, the header,
up to `cap` data rows (a single empty line when there are none) and a blank
line.  Lines end in CRLF, as Python's csv writer emits them; values are
quoted only when they contain a comma, a quote or a line break, and quotes
are doubled.  Texts are assembled per trial with bounded arrays: rows are
capped per trial and table before they are collected, and the cap itself is
a salted two-stage top-k, so a trial holding a large share of a table never
sorts in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, FloatType, TimestampNTZType, TimestampType)

from trialkit.functions import number_to_text, strip_ws

CRLF = "\r\n"
DEFAULT_CAP = 1000
SALT_BUCKETS = 64


def top_n_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str], n: int,
                  salt_col: str | None = None, buckets: int = SALT_BUCKETS, rank_col: str = "_rank") -> DataFrame:
    """The first `n` distinct rows per key by `order`, ranked 1..n in `rank_col`.

    Rows with equal `order` values are copies and count once.  Rows are first
    ranked inside (key, salt) groups, where the salt is a hash of `salt_col` (or
    of the order columns); only each group's first `n` survive, so the final
    per-key ranking sees at most `n * buckets` rows however large the key is.
    Given rows that aren't shuffled yet, each task applies both limits to its
    own rows first, so only those are shuffled.
    """
    key, order = list(key), list(order)
    salt_src = [F.col(salt_col)] if salt_col else [F.col(c) for c in order]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(buckets)))
    w1 = Window.partitionBy(*key, "_salt").orderBy(*order)
    pre = salted.withColumn("_r1", F.dense_rank().over(w1)).where(F.col("_r1") <= n)
    pre = pre.dropDuplicates([*key, "_salt", *[c for c in order if c not in key]]).drop("_r1", "_salt")
    w2 = Window.partitionBy(*key).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= n)


def csv_field(c: Column, dtype) -> Column:
    """A value as Python's csv writer renders it: NULL empty, True/False, floats as `str`."""
    if isinstance(dtype, BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    elif isinstance(dtype, (DoubleType, FloatType)):
        text = number_to_text(c)
    elif isinstance(dtype, DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        text = F.regexp_replace(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"), r"\.000000$", "")
    else:
        text = c.cast("string")
    text = F.coalesce(text, F.lit(""))
    needs_quotes = text.rlike('[,"\r\n]')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))).otherwise(text)


def csv_line(df: DataFrame, columns: Sequence[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(",", *[csv_field(F.col(c), types[c]) for c in columns])


def _header(columns: Sequence[str]) -> str:
    return ",".join(f'"{c}"' if any(ch in c for ch in ',"\r\n') else c for c in columns)


def table_sections(name: str, df: DataFrame, key: str, cap: int, columns: Sequence[str]) -> DataFrame:
    """`(key, table, body)`: a table's capped CSV rows per trial, joined into one text.

    `columns` gives the table's own column order, which the lines follow.
    """
    order = ["id"] if "id" in df.columns else list(columns)
    top = top_n_per_key(df.withColumn("_line", csv_line(df, columns)), [key], order, cap,
                        salt_col="id" if "id" in df.columns else None)
    g = top.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col("_line")))).alias("_rows"))
    body = F.array_join(F.transform("_rows", lambda r: r["_line"]), CRLF)
    return g.select(key, F.lit(name).alias("table"), body.alias("body"))


def export_sectioned_csv(tables: Mapping[str, DataFrame], ids: DataFrame, key: str = "nct_id",
                         cap: int = DEFAULT_CAP) -> DataFrame:
    """One sectioned CSV text per trial in `ids`: `(key, text)`.

    Every table carrying `key` gets a section for every trial, empty or not;
    the table list is fixed and small, so each trial is paired with it by
    exploding a literal array rather than by a join.  Rows repeated under
    the same `id` (or, without one, wholly repeated) are copies and appear once.
    Tables are cut to their first rows before they meet the trials.
    """
    keyed = {n: d for n, d in sorted(tables.items()) if key in d.columns}
    names = list(keyed)
    headers = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(_header(keyed[n].columns)))])
    trials = ids.select(key).distinct()
    slots = trials.select(key, F.posexplode(F.array(*[F.lit(n) for n in names])).alias("_pos", "table"))
    bodies = None
    for n in names:
        s = table_sections(n, keyed[n], key, cap, keyed[n].columns)
        bodies = s if bodies is None else bodies.unionByName(s)
    j = slots.join(bodies, [key, "table"], "left")
    section = F.concat(F.col("table"), F.lit(CRLF), headers[F.col("table")], F.lit(CRLF),
                       F.coalesce(F.concat(F.col("body"), F.lit(CRLF)), F.lit(CRLF)), F.lit(CRLF))
    g = j.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col("_pos"), section.alias("s")))).alias("_s"))
    return g.select(key, F.array_join(F.transform("_s", lambda x: x["s"]), "").alias("text"))


def scan_sectioned_csv(files: DataFrame, file_col: str = "file", text_col: str = "text") -> DataFrame:
    """Inventory of sectioned CSV texts: `(file, table, header, row_count)`.

    Lines are compared stripped.  A comma-free line at the start of a file or
    after a blank line opens a section; the next line is its header (split
    on commas as written) and the physical lines up to the next blank line
    are its rows.  A table named twice in one file keeps its last section.
    Work is per file: a file's lines are numbered in one task, as a file is
    one read unit anyway.
    """
    lines = files.select(F.col(file_col).alias("file"),
                         F.posexplode(F.split(F.col(text_col), r"\r?\n|\r")).alias("i", "raw"))
    lines = lines.withColumn("line", F.coalesce(strip_ws("raw"), F.lit(""))).withColumn("blank", F.col("line") == "")
    w = Window.partitionBy("file").orderBy("i")
    # A block is a maximal run of non-blank lines; its number is the count of blank lines before it.
    # Its first line is at the start of the file or after a blank line, so it may open a section.
    lines = lines.withColumn("block", F.sum(F.col("blank").cast("int")).over(w))
    body = lines.where(~F.col("blank"))
    wb = Window.partitionBy("file", "block").orderBy("i")
    body = body.withColumn("k", F.row_number().over(wb))
    blocks = body.groupBy("file", "block").agg(
        F.min_by("line", "i").alias("first"),
        F.max(F.when(F.col("k") == 2, F.col("line"))).alias("header_line"),
        F.count("*").alias("n"))
    sections = blocks.where(~F.col("first").contains(","))
    sections = sections.select("file", "block", F.col("first").alias("table"),
                               F.split(F.coalesce(F.col("header_line"), F.lit("")), ",").alias("header"),
                               F.greatest(F.col("n") - 2, F.lit(0)).cast("long").alias("row_count"))
    last = sections.groupBy("file", "table").agg(F.max_by(F.struct("header", "row_count"), "block").alias("_v"))
    return last.select("file", "table", "_v.header", "_v.row_count")


def export_json(df: DataFrame, key: str) -> DataFrame:
    """`(key, json)`: each record as a JSON object with every column, NULLs written as null.

    Strings (UUIDs included) stay strings, decimals and numbers are numbers,
    dates are ISO dates and timestamps ISO date-times.
    """
    opts = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "dateFormat": "yyyy-MM-dd"}
    return df.select(F.col(key), F.to_json(F.struct(*[F.col(c) for c in df.columns]), opts).alias("json"))
