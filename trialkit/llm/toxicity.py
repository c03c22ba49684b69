"""A convolutional text classifier for toxic language, trained on all labelled texts by Spark.

In each round every task trains a copy of the model on its own share of the texts, and the mean of
the copies starts the next round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.llm.words import chunks, words_of
from trialkit.session import ensure_checkpoint_dir

#: Word embeddings are shared by the words that hash to the same row; row 0 stands for no word.
ROWS = 1 << 16
#: Labelled documents that one task trains on.
SHARE = 8000
#: Parts in which the tasks' results are added up.
PARTS = 32
#: Steps between 0 and 1 at which a threshold may lie.
STEPS = 1000

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def word_rows(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For runs of texts: their rows, the embedding rows of their words, and each text's first word.

    Words are runs of letters in lower case; every other ASCII character parts them.
    """
    for rows, data, offsets in chunks(texts):
        words = words_of(_LETTERS[data], offsets)
        yield rows, (words.hashes % np.uint64(ROWS - 1) + np.uint64(1)).astype(np.int32), words.first


@dataclass
class TextCNN:
    """Embeddings, filters of several widths with max pooling over the whole text, and one output."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    size: int = 8
    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, seen: np.ndarray, totals: np.ndarray) -> TextCNN:
        """Random weights; one entry of each embedding is the word's log odds of being in a toxic text.

        `seen` counts the texts of either class that have the word, and `totals` all of them.
        """
        random = np.random.default_rng(self.seed)
        self.weights = {"embedding": random.normal(0, 0.05, (ROWS, self.size)).astype(np.float32)}
        rate = (seen + 0.5 * totals[:, None] / totals.max()) / (totals[:, None] + 1)
        shrink = seen.sum(0) / (seen.sum(0) + 5)
        self.weights["embedding"][:, 0] += shrink * np.log(rate[1] / rate[0])
        self.weights["embedding"][0] = 0
        for width in self.widths:
            kernel = random.normal(0, 0.2, (width, self.size, self.filters))
            kernel[0, 0] = np.abs(kernel[0, 0]) + 0.3
            self.weights[f"kernel{width}"] = kernel.astype(np.float32)
        self.weights["output"] = np.full(self.filters * len(self.widths), 0.2, np.float32)
        self.weights["bias"] = np.full(1, -1.0, np.float32)
        return self

    def pooled(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Greatest response of each filter in each text, and the responses by width."""
        count = np.diff(first)
        some = np.flatnonzero(count)
        out = np.zeros((len(count), self.filters * len(self.widths)), np.float32)
        left = np.repeat(first[1:], count) - np.arange(len(words))
        responses = {}
        for i, width in enumerate(self.widths):
            total = np.zeros((len(words), self.filters), np.float32)
            for offset in range(width):
                table = self.tables[width][offset]
                inside = left > offset
                total[: len(words) - offset] += table[np.where(inside, np.roll(words, -offset), 0)[: len(words) - offset]]
            if len(some):
                out[some, i * self.filters : (i + 1) * self.filters] = np.maximum.reduceat(total, first[some], axis=0)
            responses[width] = total
        return np.maximum(out, 0), responses

    @property
    def tables(self) -> dict[int, list[np.ndarray]]:
        """Responses of each kernel row to each embedding, so that applying a filter is looking up and adding."""
        if not hasattr(self, "_tables"):
            self._tables = {w: [self.weights["embedding"] @ k for k in self.weights[f"kernel{w}"]] for w in self.widths}
        return self._tables

    def scores(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of toxic language for each text; texts without words get that of the bias."""
        logits = self.pooled(words, first)[0] @ self.weights["output"] + self.weights["bias"]
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epochs: int = 1, batch: int = 64, rate: float = 0.01, decay: float = 1e-4) -> TextCNN:
        """Trains on by Adam on the cross entropy; a filter learns from the words at its maximum alone."""
        random = np.random.default_rng(self.seed + 1)
        # Only the embeddings of words that occur take part.
        whole = self.weights["embedding"].copy()
        used = np.unique(np.concatenate([np.zeros(1, np.int64), *documents])).astype(np.int64)
        self.weights["embedding"] = whole[used]
        documents = [np.searchsorted(used, d) for d in documents]
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(documents))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                first = np.append(0, np.cumsum([len(documents[i]) for i in chosen]))
                words = np.concatenate([documents[i] for i in chosen]).astype(np.int64)
                step += 1
                self._step(words, first, labels[chosen], moments, step, rate, decay)
        whole[used] = self.weights["embedding"]
        self.weights["embedding"] = whole
        self.__dict__.pop("_tables", None)
        return self

    def _step(self, words, first, labels, moments, step, rate, decay) -> None:
        self.__dict__.pop("_tables", None)
        pooled, responses = self.pooled(words, first)
        logits = pooled @ self.weights["output"] + self.weights["bias"]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels).astype(np.float32) / len(labels)
        gradient = {k: decay * v for k, v in self.weights.items()}
        gradient["output"] += pooled.T @ error
        gradient["bias"] += error.sum()
        back = error[:, None] * self.weights["output"] * (pooled > 0)
        embedding = self.weights["embedding"]
        some = np.flatnonzero(np.diff(first))
        last = first[some + 1][:, None] - 1
        for i, width in enumerate(self.widths if len(some) else ()):
            kernel = self.weights[f"kernel{width}"]
            part = back[:, i * self.filters : (i + 1) * self.filters]
            best = np.stack([start + responses[width][start:stop].argmax(0) for start, stop in zip(first[some], first[some + 1], strict=True)])
            for offset in range(width):
                rows = words[np.minimum(best + offset, last)]
                flow = part[some] * (best + offset <= last)
                gradient[f"kernel{width}"][offset] += np.einsum("tfs,tf->sf", embedding[rows], flow)
                np.add.at(gradient["embedding"], rows.ravel(), (flow[:, :, None] * kernel[offset].T).reshape(-1, self.size))
        gradient["embedding"][0] = 0
        for name, value in self.weights.items():
            mean, square = moments[name]
            mean += 0.1 * (gradient[name] - mean)
            square += 0.001 * (gradient[name] ** 2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All labelled documents with the embedding rows of their words, dealt out to tasks by a hash.

    Documents whose CRC-32 of the id is divisible by five are held out, and null labels don't count.
    `apart` marks a quarter, on which thresholds are set.
    """
    learned = "crc32(cast(doc_id as string)) % 5 != 0"
    known = labels.filter(f"toxic in (0, 1) and {learned}").select("doc_id", F.col("toxic").cast("int").alias("toxic"))

    @F.arrow_udf("binary")
    def rows(texts: pa.Array) -> pa.Array:
        out = [part.astype(np.uint16).tobytes() for _, words, first in word_rows(texts) for part in np.split(words, first[1:-1])]
        return pa.array(out, pa.binary())

    shares = max(1, -(-known.count() // SHARE))

    def dealt(rows: DataFrame) -> DataFrame:
        # Every share costs a whole model in each round, so their number follows from the texts alone.
        return rows.withColumn("share", F.pmod(F.hash("doc_id"), F.lit(shares))).repartitionById(shares, F.col("share"))

    # Both sides are dealt alike, so the join moves nothing; words take a third of their text's bytes.
    words = docs.filter(learned).select("doc_id", "lang", rows("text").alias("words"))
    texts = dealt(words).join(dealt(known), ["share", "doc_id"])
    keyed = texts.select(F.xxhash64("doc_id", "toxic", "words").alias("key"), "lang", "toxic", "words")
    return keyed.withColumn("apart", F.pmod(F.xxhash64("key"), F.lit(4)) == 0)


def _results(texts: DataFrame, result: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> DataFrame:
    """What `result` makes of the words and labels in each task, in parts of single-precision numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, None) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            table = table.sort_by("key")
            found = result([np.frombuffer(w.as_buffer(), np.uint16) for w in table["words"]], table["toxic"].to_numpy().astype(np.float32))
            parts = [part.astype(np.float32).tobytes() for part in np.array_split(found, PARTS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(PARTS), pa.int32()), pa.array([table["key"][0].as_py()] * PARTS, pa.int64()),
                 pa.array([table.num_rows] * PARTS, pa.int64()), pa.array(parts, pa.binary())], ["part", "task", "texts", "numbers"])

    return texts.select("key", "toxic", "words").mapInArrow(run, "part int, task long, texts long, numbers binary")


def _summed(texts: DataFrame, result: Callable[[list[np.ndarray], np.ndarray], np.ndarray], by_texts: bool = False) -> np.ndarray | None:
    """The sum of the tasks' results, times their numbers of texts if `by_texts`, or None without texts."""

    def add(table: pa.Table) -> pa.Table:
        # In a fixed order, so that reruns agree to the last bit.
        table = table.sort_by("task")
        total = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) * (n.as_py() if by_texts else 1)
                    for x, n in zip(table["numbers"], table["texts"], strict=True))
        return pa.table({"part": table["part"][:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    rows = sorted(_results(texts, result).groupBy("part").applyInArrow(add, "part int, numbers binary").collect())
    return np.concatenate([np.frombuffer(r.numbers, np.float64) for r in rows]) if rows else None


def trained(texts: DataFrame, rounds: int = 4) -> TextCNN | None:
    """A classifier that learned from all `texts`, or None if these aren't of both classes."""

    def count(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        seen = np.zeros((2, ROWS + 1))
        for words, label in zip(documents, labels, strict=True):
            seen[int(label), np.unique(words)] += 1
            seen[int(label), ROWS] += 1
        return seen.ravel()

    seen = _summed(texts, count)
    if seen is None or not seen.reshape(2, -1)[:, ROWS].all():
        return None
    seen = seen.reshape(2, -1)
    model = TextCNN().start(seen[:, :ROWS], seen[:, ROWS])
    for number in range(rounds):
        start = model.weights

        def train(documents: list[np.ndarray], labels: np.ndarray, start=start, seed=number) -> np.ndarray:
            own = TextCNN(seed=seed, weights={k: v.copy() for k, v in start.items()}).fit(documents, labels)
            return np.append(np.concatenate([v.ravel() for v in own.weights.values()]), np.float32(1))

        total = _summed(texts, train, by_texts=True)
        ends = np.cumsum([v.size for v in start.values()])
        means = np.split((total[:-1] / total[-1]).astype(np.float32), ends[:-1])
        model = TextCNN(weights={k: m.reshape(v.shape) for (k, v), m in zip(start.items(), means, strict=True)})
    return model


def calibrated(toxic: np.ndarray, other: np.ndarray, least: int = 20) -> float:
    """The threshold with the best F1, given the texts of either class by steps of their score; 0.5 for few."""
    if toxic.sum() < least or other.sum() < least:
        return 0.5
    hits, found = np.cumsum(toxic[::-1])[::-1], np.cumsum((toxic + other)[::-1])[::-1]
    return float(np.clip(np.argmax(2 * hits / (found + toxic.sum())), 1, STEPS - 1)) / STEPS


def language_thresholds(texts: DataFrame) -> dict[str | None, float]:
    """The threshold of each language, and under None that of all texts.

    They come from the scores that the texts set apart get by a model of the others.
    """
    model = trained(texts.filter("not apart"))
    if model is None:
        return {}

    @F.arrow_udf("int")
    def step(words: pa.Array) -> pa.Array:
        documents = [np.frombuffer(w.as_buffer(), np.uint16) for w in words]
        first = np.append(0, np.cumsum([len(d) for d in documents])).astype(np.int64)
        return pa.array((model.scores(np.concatenate(documents).astype(np.int64), first) * STEPS).astype(np.int32), pa.int32())

    counts: dict[str | None, np.ndarray] = {}
    for r in texts.filter("apart").groupBy("lang", "toxic", step("words").alias("step")).count().collect():
        for lang in {r.lang, None}:
            counts.setdefault(lang, np.zeros((2, STEPS + 1)))[r.toxic, r.step] += r["count"]
    return {lang: calibrated(c[1], c[0]) for lang, c in counts.items()}


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of each whole text by a classifier trained on all labelled ones that aren't held out.

    `score` depends on the text alone.  It is shifted so that 0.5, from which `predicted` is 1, has the
    best F1 on labelled texts that the model didn't see.  `flagged` uses the threshold
    calibrated for the document's language instead.  Without labelled rows of both classes every
    score is 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = labelled_texts(docs, labels).checkpoint()
    model = trained(texts)
    logits = {lang: np.log(t / (1 - t)) for lang, t in language_thresholds(texts).items()} if model is not None else {}
    middle = logits.pop(None, 0.0)
    thresholds = {lang: float(1 / (1 + np.exp(middle - x))) for lang, x in logits.items()}
    if model is not None:
        model.weights["bias"] -= np.float32(middle)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        if model is not None:
            for part, rows, first in word_rows(texts):
                out[part] = model.scores(rows, first)
        return pa.array(out)

    known = F.create_map(*[F.lit(x) for item in thresholds.items() for x in item]) if thresholds else None
    threshold = F.coalesce(known[F.col("lang")], F.lit(0.5)) if known is not None else F.lit(0.5)
    scored = docs.select("doc_id", "lang", score("text").alias("score"))
    return scored.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= threshold).alias("flagged"),
    )
