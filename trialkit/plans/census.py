"""Structure census of landed XML documents whose schema is not known up front.

A document's element paths cannot be declared in advance, so a small
ElementTree node walker runs inside `mapInPandas` on the executors.  What a
task reads is reduced before it leaves Python (counts per path, at most three
sample values per path, the first occurrence of each path), and Spark merges
the partial results with ordinary grouped aggregates.

A path is the '/'-joined local names from the root, e.g.
'fullTrial/trial/participants'; attributes are 'path@name'.  Documents that
do not parse are skipped; exact repeated rows count once.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialkit.session import scratch_path
from trialkit.sources.xml import landed_documents

# The walker functions travel to the executors by value, so the Python
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_SIZE = 3
SAMPLE_WIDTH = 200


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1] if tag.startswith("{") else tag


def walk(raw: str):
    """Yield (kind, path, value) for every element and attribute in document order; None if unparsable."""
    try:
        root = ET.fromstring(raw)
    except (ET.ParseError, TypeError, ValueError):
        return None
    out = []
    stack = [(root, _local(root.tag))]
    while stack:
        node, path = stack.pop()
        out.append(("element", path, node.text))
        for k, v in node.attrib.items():
            out.append(("attribute", f"{path}@{_local(k)}", v))
        stack.extend((c, f"{path}/{_local(c.tag)}") for c in reversed(list(node)) if isinstance(c.tag, str))
    return out


def _element_sample(text):
    if text is None:
        return None
    s = text.strip()
    return s[:SAMPLE_WIDTH] if s else None


def _census_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per path for all documents of a task."""
    counts: dict[tuple[str, str], int] = {}
    samples: dict[tuple[str, str], list[str]] = {}
    for pdf in batches:
        for raw in pdf["raw_xml"]:
            nodes = walk(raw)
            if nodes is None:
                continue
            for kind, path, value in nodes:
                key = (kind, path)
                counts[key] = counts.get(key, 0) + 1
                v = _element_sample(value) if kind == "element" else value
                if v is not None:
                    s = samples.setdefault(key, [])
                    if len(s) < SAMPLE_SIZE and v not in s:
                        s.append(v)
    yield pd.DataFrame({
        "kind": [k for k, _ in counts], "path": [p for _, p in counts], "n": list(counts.values()),
        "samples": [samples.get(k, []) for k in counts]})


def _partial_census(trial_xml: DataFrame) -> DataFrame:
    docs = landed_documents(trial_xml).select("raw_xml")
    return docs.mapInPandas(_census_batches, "kind string, path string, n long, samples array<string>")


def xml_path_census(trial_xml: DataFrame) -> DataFrame:
    """Occurrences of every element path and path@attribute across parseable documents."""
    return _partial_census(trial_xml).groupBy("kind", "path").agg(F.sum("n").alias("n"))


def xml_value_samples(trial_xml: DataFrame) -> DataFrame:
    """Per path: its occurrence count and up to three distinct sample values.

    Every task keeps at most three distinct values per path.  These few rows are stored, so that
    the documents are parsed once.  The three smallest values of a path stay; each task cuts its own
    to three before they are shuffled, so no list grows with the corpus.
    """
    path = scratch_path(trial_xml.sparkSession, "path-census")
    partial = _partial_census(trial_xml)
    partial.write.parquet(path)
    stored = trial_xml.sparkSession.read.schema(partial.schema).parquet(path)
    values = stored.select("kind", "path", F.explode("samples").alias("value"))
    rank = F.dense_rank().over(Window.partitionBy("kind", "path").orderBy("value"))
    few = values.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_SIZE).distinct()
    samples = few.groupBy("kind", "path").agg(F.array_sort(F.collect_list("value")).alias("samples"))
    counts = stored.groupBy("kind", "path").agg(F.sum("n").alias("n"))
    return counts.join(samples, ["kind", "path"], "left").select(
        "kind", "path", "n", F.coalesce("samples", F.array().cast("array<string>")).alias("samples"))


def xml_top_paths(trial_xml: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent element paths, ties by path, with occurrences per parsed document.

    Every parsed document has exactly one root element, so the number of
    parsed documents is the total count of root paths (those without '/').
    """
    c = xml_path_census(trial_xml).where(F.col("kind") == "element")
    docs = F.sum(F.when(~F.col("path").contains("/"), F.col("n"))).over(Window.partitionBy(F.lit(1)))
    top = c.withColumn("_docs", docs).orderBy(F.desc("n"), F.asc("path")).limit(k)
    return top.select("path", "n", (F.lit(100.0) * F.col("n") / F.col("_docs")).alias("pct"))


def _template_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        first: dict[tuple[str, str], tuple] = {}
        value: dict[tuple[str, str], tuple] = {}
        for ts, iid, raw in zip(pdf["fetched_at"], pdf["isrctn_id"], pdf["raw_xml"]):
            nodes = walk(raw)
            if nodes is None:
                continue
            for seq, (kind, path, v) in enumerate(nodes):
                key = (kind, path)
                order = (pd.Timestamp(ts).value, iid, seq)
                if key not in first or order < first[key]:
                    first[key] = order
                vv = (v.strip() or None) if (kind == "element" and v is not None) else v
                if vv is not None and (key not in value or order < value[key][0]):
                    value[key] = (order, vv)
        keys = list(first)
        yield pd.DataFrame({
            "kind": [k for k, _ in keys], "path": [p for _, p in keys],
            "first_ts": [first[k][0] for k in keys], "first_id": [first[k][1] for k in keys],
            "first_seq": [first[k][2] for k in keys],
            "value": [value[k][1] if k in value else None for k in keys],
            "value_ts": pd.array([value[k][0][0] if k in value else None for k in keys], dtype="Int64"),
            "value_id": [value[k][0][1] if k in value else None for k in keys],
            "value_seq": pd.array([value[k][0][2] if k in value else None for k in keys], dtype="Int64")})


def xml_union_template(trial_xml: DataFrame) -> DataFrame:
    """Union of all structures: each path once in first-seen order, with its first non-blank value.

    Documents are taken in (fetched_at, isrctn_id) order and nodes in document
    order.  Element values are stripped text; attribute values are kept whole.
    """
    docs = landed_documents(trial_xml).select("fetched_at", "isrctn_id", "raw_xml")
    p = docs.mapInPandas(_template_batches, "kind string, path string, first_ts long, first_id string, first_seq long, "
                                           "value string, value_ts long, value_id string, value_seq long")
    g = p.groupBy("kind", "path").agg(
        F.min(F.struct("first_ts", "first_id", "first_seq")).alias("_first"),
        F.min_by("value", F.when(F.col("value").isNotNull(), F.struct("value_ts", "value_id", "value_seq"))).alias("value"))
    w = Window.orderBy("_first")
    return g.select(F.row_number().over(w).cast("int").alias("order"), "kind", "path", "value")
