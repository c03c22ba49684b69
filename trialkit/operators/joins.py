"""Equi-joins used by the conforming jobs.

The physical strategy is left to Catalyst and adaptive execution: dimension
lookups broadcast when runtime statistics prove the side small, and fall
back to a shuffled join otherwise.  A broadcast side passes through the
driver, so jobs with very many joins mark their lookups with `kept_apart`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trial_keys(studies: DataFrame, key: str = "nct_id") -> DataFrame:
    """Distinct trial keys of a studies frame."""
    return studies.select(key).distinct()


def kept_apart(lookup: DataFrame) -> DataFrame:
    """`lookup` for the right side of joins that must not broadcast it.

    Its rows, one per key, are shuffled to the rows that look them up.  A whole load has about a hundred
    joins: were their lookups broadcast, the driver would receive the same keys again for each of them.
    """
    return lookup.hint("shuffle_hash")


def restrict_to_keys(df: DataFrame, keys: DataFrame, key: str = "nct_id") -> DataFrame:
    """Rows of `df` whose key occurs in `keys` (a semi-join; no columns added)."""
    return df.join(keys.select(key), key, "left_semi")


def restrict_tables(tables: Mapping[str, DataFrame], keys: DataFrame, key: str = "nct_id") -> dict[str, DataFrame]:
    return {n: restrict_to_keys(d, keys, key) if key in d.columns else d for n, d in tables.items()}


def lookup_dimension(df: DataFrame, dim: DataFrame, on: Sequence[str], id_col: str, required: bool = True,
                     dim_on: Sequence[str] | None = None) -> DataFrame:
    """Resolve a natural key to a dimension id; NULL key parts match NULL.

    With `required` the unresolved rows are dropped (inner join), else they
    keep a NULL id (left join).
    """
    dim_on = list(dim_on or on)
    d = dim.select(*[F.col(c).alias(f"_d_{i}") for i, c in enumerate(dim_on)], F.col(id_col))
    cond = None
    for i, c in enumerate(on):
        e = df[c].eqNullSafe(d[f"_d_{i}"])
        cond = e if cond is None else cond & e
    j = df.join(d, cond, "inner" if required else "left")
    return j.drop(*[f"_d_{i}" for i in range(len(dim_on))])


def remap_keys(child: DataFrame, crosswalk: DataFrame, source_col: str, target_cols: Sequence[str],
               required: bool = True, prefix: str = "") -> DataFrame:
    """Translate a source row id to the target key through a crosswalk.

    The crosswalk holds one row per source id (`source_id` plus target
    columns); every collapsed duplicate maps to its survivor.  Orphans are
    dropped, or kept with NULL targets when not `required`.
    """
    cw = crosswalk.select(F.col("source_id").alias("_cw_id"),
                          *[F.col(c).alias(prefix + c) for c in target_cols])
    j = child.join(cw, child[source_col] == cw["_cw_id"], "inner" if required else "left")
    return j.drop("_cw_id")
