"""Quality rules: text statistics and robust outliers, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialkit.llm.rows import only, with_row_ids
from trialkit.session import ensure_checkpoint_dir

SPACE = r"[ \t\n\x0B\f\r]+"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Smallest spread of each entry of a statistic vector.  Most good texts have no symbols or
#: repeated lines at all; without a floor any single one would make a text an outlier.
SPREADS = {"word_length": 0.1, "symbols": 0.5, "dup_lines": 0.1, "repeats": 0.1}
#: Squared distance beyond which a text is an outlier.  For four normal statistics one text in
#: about ten million lies beyond 40.
CUTOFF = 40.0


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the columns of STATISTICS, counted over the whole text; a null text counts as empty.

    `n_repeat_words` counts the words that lie in three-word windows found twice or more.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    words = docs.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
    n = F.size("_words")
    pairs = F.zip_with("_words", F.slice("_words", F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, F.slice("_words", F.lit(3), n), lambda h, c: F.when(c.isNotNull(), F.xxhash64(h, c)))
    windows = words.withColumn(
        "_windows", F.sort_array(F.transform(F.slice(triples, F.lit(1), F.greatest(n - 2, F.lit(0))), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    )
    twins = F.zip_with(
        "_windows",
        F.slice("_windows", F.lit(2), F.size("_windows")),
        lambda a, b: F.when(a.h == b.h, F.array(a.i, a.i + 1, a.i + 2, b.i, b.i + 1, b.i + 2)),
    )
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    return (
        windows.withColumn("_lines", lines)
        .withColumns({
            "n_words": n.cast("long"),
            "word_chars": F.char_length(F.regexp_replace(text, SPACE, "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.size(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull())))).cast("long"),
        })
        .drop("_words", "_windows", "_lines")
    )


def _vector() -> dict[str, Column]:
    """The transformed statistics: logarithms and roots make those of good texts roughly normal."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.log1p(100 * F.col("n_symbols") / words),
        "dup_lines": F.log1p(F.col("n_dup_lines").cast("double")) / 4,
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of the entries from the group's `center` under its `factor`.

    `factor` holds the lower triangle of the unit Cholesky factor of the covariance and, on the
    diagonal, the variances left after the entries before.
    """
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col("center")[i]
        for j, z in enumerate(solved):
            rest = rest - F.col("factor")[i][j] * z
        solved.append(rest)
    return sum((z * z / F.col("factor")[i][i] for i, z in enumerate(solved)), F.lit(0.0))


def _factored(groups: DataFrame, names: list[str], scale: float) -> DataFrame:
    """Turns the moments of each group into `center` and `factor`; every variance gets its floor."""
    p = range(len(names))
    spread = list(SPREADS.values())
    entry = {(i, j): scale * F.col(f"cov_{i}_{j}") + (spread[i] ** 2 if i == j else 0.0) for i in p for j in range(i + 1)}
    out = groups
    for j in p:
        pivot = entry[j, j]
        for k in range(j):
            pivot = pivot - F.col(f"f_{j}_{k}") ** 2 * F.col(f"f_{k}_{k}")
        out = out.withColumn(f"f_{j}_{j}", F.greatest(pivot, F.lit(spread[j] ** 2)))
        for i in range(j + 1, len(names)):
            value = entry[i, j]
            for k in range(j):
                value = value - F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}") * F.col(f"f_{k}_{k}")
            out = out.withColumn(f"f_{i}_{j}", value / F.col(f"f_{j}_{j}"))
    return out.select(
        "group",
        F.array(*[F.col(f"mean_{i}") for i in p]).alias("center"),
        F.array(*[F.array(*[F.col(f"f_{i}_{j}") for j in range(i + 1)]) for i in p]).alias("factor"),
    )


def robust_estimates(vectors: DataFrame, names: list[str], share: float = 0.75, steps: int = 3) -> DataFrame:
    """Minimum-covariance-determinant estimates of location and scatter for each `group`.

    Starts from medians and interquartile ranges.  Each concentration step keeps the `share` of a
    group's vectors nearest to the current estimate and takes their mean and covariance, which
    never raises the determinant.
    """
    p = range(len(names))
    quartiles = vectors.groupBy("group").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, n in enumerate(names)])
    start = quartiles.select(
        "group",
        *[F.col(f"q_{i}")[1].alias(f"mean_{i}") for i in p],
        *[((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349).alias(f"s_{i}") for i in p],
    )
    start = start.withColumns({f"cov_{i}_{j}": F.col(f"s_{i}") ** 2 if i == j else F.lit(0.0) for i in p for j in range(i + 1)})
    estimates = _factored(start, names, 1.0)
    for _ in range(steps):
        near = vectors.join(estimates, "group").select("group", *names, _distance(names).alias("d"))
        limits = near.groupBy("group").agg(F.percentile_approx("d", share, 1000).alias("limit"))
        kept = near.join(limits, "group").filter("d <= limit")
        moments = kept.groupBy("group").agg(
            *[F.avg(n).alias(f"mean_{i}") for i, n in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i in p for j in range(i + 1)],
        )
        # The nearest three quarters of four normal variables have 0.64 of their variance.
        estimates = _factored(moments, names, 1 / 0.64).checkpoint()
    return estimates


def quality_verdicts(docs: DataFrame, cutoff: float = CUTOFF, least: int = 200) -> DataFrame:
    """For each document its statistics, whether the base rules reject it, and whether it is kept.

    The base rules reject texts of fewer than 50 words and those with more than half their words in
    repeated three-word windows.  The others are compared with the texts of their language and
    source, which pass the base rules; those far from them are rejected.  Groups of fewer than
    `least` texts share one estimate.  Null languages and sources form groups of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vector = _vector()
    names = list(vector)
    stats = with_statistics(docs.select("doc_id", "lang", "source", "text"))
    stats = stats.select(
        "doc_id", "lang", "source", *STATISTICS,
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
    ).checkpoint()
    own = F.to_json(F.array("lang", "source"))
    large = stats.filter("not base_failed").groupBy(own.alias("group")).count().filter(F.col("count") >= least)
    vectors = (
        stats.withColumns(vector)
        .withColumn("own", own)
        .join(large.select(F.col("group").alias("own"), F.lit(True).alias("large")), "own", "left")
        .withColumn("group", F.when(F.col("large"), F.col("own")).otherwise("small groups"))
    )
    estimates = robust_estimates(vectors.filter("not base_failed"), names)
    judged = vectors.join(estimates, "group", "left").withColumn("distance", _distance(names))
    return judged.select(
        "doc_id", *STATISTICS, "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"),
        "distance",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose texts are kept, with all their columns.  Ids may be null or repeat."""
    rows = with_row_ids(docs)
    verdicts = quality_verdicts(rows.select(F.col("_row").alias("doc_id"), "lang", "source", "text"))
    return only(rows, verdicts.filter("kept").select(F.col("doc_id").alias("_row")))
