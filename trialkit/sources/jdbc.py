"""Reading a relational registry straight from its database over JDBC.

Each table becomes a DataFrame read in parallel: either split on a numeric
column into `num_partitions` ranges, or by explicit predicates (one task
each).  Rows are fetched `fetch_size` at a time.  Filters applied to the
returned frames are pushed into the database's WHERE clause by Spark's JDBC
source; a join is not, so a small set of trial ids is better applied with
`restrict_ids` (an IN list) than with a semi-join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FETCH_SIZE = 50_000


def scan_jdbc(spark: SparkSession, url: str, schema: str, tables: Iterable[str],
              properties: Mapping[str, str] | None = None, fetch_size: int = DEFAULT_FETCH_SIZE,
              partitioning: Mapping[str, tuple[str, int, int, int]] | None = None,
              predicates: Mapping[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
    """`{table: DataFrame}` for the named tables of `schema`.

    `partitioning[table]` is `(column, lower_bound, upper_bound, num_partitions)`;
    `predicates[table]` is a list of WHERE conditions, one partition each.
    """
    props = dict(properties or {})
    props["fetchsize"] = str(fetch_size)
    out = {}
    for t in tables:
        name = f"{schema}.{t}"
        if predicates and t in predicates:
            out[t] = spark.read.jdbc(url, name, predicates=list(predicates[t]), properties=props)
        elif partitioning and t in partitioning:
            col, lo, hi, n = partitioning[t]
            out[t] = spark.read.jdbc(url, name, column=col, lowerBound=lo, upperBound=hi, numPartitions=n,
                                     properties=props)
        else:
            out[t] = spark.read.jdbc(url, name, properties=props)
    return out


def restrict_ids(df: DataFrame, ids: Sequence[str], key: str = "nct_id") -> DataFrame:
    """Rows of the given ids as a literal IN filter, which the JDBC source pushes to the database."""
    return df.where(F.col(key).isin(list(ids)))
