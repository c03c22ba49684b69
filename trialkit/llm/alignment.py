"""Aligns the tokens of two tokenizers over the same texts.

The tokens of both are laid over a text's bytes.  Tokens that overlap, directly or through others,
form a group, which ends where a token of each ends.  Groups are found by pointer jumping: every
token points to the overlapping token that reaches farthest right, and then again and again to
where its target points.  After about log n steps over all n tokens at once, each token points
to the last one of its group.

Two tokens that end a group together are linked.  How often a pair is linked in the whole corpus
tells which tokens of the two vocabularies stand for each other.  One of such a pair's byte strings
ends with the other one, so the vocabularies hold no more pairs than they have suffixes.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialkit.llm.packed import unpack
from trialkit.llm.tokens import _byte_letters
from trialkit.session import scratch_path

#: The split rule of byte-level vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts take the slower library, as long white space overflows the stack of the other one.
LONG_TEXT = 200_000

#: Texts are aligned in runs of about this many characters.
RUN_CHARS = 1 << 17


class Pieces:
    """The byte strings of a vocabulary, by id."""

    def __init__(self, pieces: list[bytes]):
        self.size = np.array([len(p) for p in pieces], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(pieces), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        return self.data[np.arange(size.sum()) + np.repeat(self.start[ids] - np.cumsum(size) + size, size)]


class BytePieces(Pieces):
    """A byte-level BPE file of the `tokenizers` library without a normalizer.

    Its merges are ranked like its ids, so the quicker `tiktoken` gives the same ids.
    """

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        special = {t["content"] for t in rules["added_tokens"]}
        byte = {letter: i for i, letter in enumerate(_byte_letters())}
        ranks = {bytes(byte[c] for c in word): i for word, i in rules["model"]["vocab"].items() if word not in special}
        self.quick = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        pieces = dict(zip(ranks.values(), ranks, strict=True))
        super().__init__([pieces.get(i, b"") for i in range(max(pieces) + 1)])

    @functools.cached_property
    def slow(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.int64)
        return self.quick.encode_to_numpy(text).astype(np.int64)


class WordPieces(Pieces):
    """A sentencepiece model, which puts a space before each text and may fall back to bytes."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(i) for i in ids]
        super().__init__([bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names, strict=True)])

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text), np.int64)


@functools.cache
def _vocabularies(a: str, b: str) -> tuple[BytePieces, WordPieces]:
    return BytePieces(a), WordPieces(b)


@functools.cache
def _numbers(n: int) -> np.ndarray:
    """All ids below `n` as text, followed by each of the four signs that may come after one."""
    return np.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(n)], object)


def last_of_group(end_a: np.ndarray, end_b: np.ndarray) -> np.ndarray:
    """For each token of a and then of b the last token of b in its group.

    The arrays hold the ends of two rows of tokens that cover the same bytes.  Tokens of b are
    numbered after those of a.
    """
    n = len(end_a)
    over_a, over_b = np.searchsorted(end_b, end_a), np.searchsorted(end_a, end_b)
    last = end_a[over_b] == end_b
    to = np.concatenate([over_a + n, np.where(last, np.arange(len(end_b)) + n, over_b)])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to
        to = farther


def _aligned(a: Pieces, b: Pieces, texts: list[str | None]) -> Iterator[tuple[int, int, str, np.ndarray]]:
    """For each text its numbers of tokens, its groups as text and the packed pairs of linked ids."""
    kept, ids_a, ids_b = [], [], []
    for i, text in enumerate(texts):
        if text:
            spaced = f" {text}"
            x, y = a.ids(spaced), b.ids(text)
            data = np.frombuffer(spaced.encode(), np.uint8)
            if np.array_equal(a.joined(x), data) and np.array_equal(b.joined(y), data):
                kept.append(i)
                ids_a.append(x)
                ids_b.append(y)
    result = [(0, 0, "", np.empty(0, np.uint64))] * len(texts)
    if not kept:
        return result
    first_a, first_b = (np.append(0, np.cumsum([len(x) for x in ids])) for ids in (ids_a, ids_b))
    ids_a, ids_b = np.concatenate(ids_a), np.concatenate(ids_b)
    n, m = len(ids_a), len(ids_b)
    end_a, end_b = np.cumsum(a.size[ids_a]), np.cumsum(b.size[ids_b])
    last = last_of_group(end_a, end_b) - n
    closes_b = last[n:] == np.arange(m)
    final_b = np.flatnonzero(closes_b)
    final_a = np.searchsorted(end_a, end_b[final_b])
    links = (ids_a[final_a].astype(np.uint64) << np.uint64(32)) | ids_b[final_b].astype(np.uint64)
    # Groups follow one another, each with its tokens of a before those of b.
    group_a, group_b = np.searchsorted(final_b, last[:n]), np.searchsorted(final_b, last[n:])
    signs = np.zeros(n + m, np.int64)
    place_a = np.arange(n) + np.append(0, final_b + 1)[group_a]
    place_b = np.arange(m) + final_a[group_b] + 1
    signs[place_a[final_a]], signs[place_b[final_b]] = 1, 2
    signs[place_b[first_b[1:] - 1]] = 3
    most = max(len(a.size), len(b.size))
    signs *= most
    signs[place_a] += ids_a
    signs[place_b] += ids_b
    written = _numbers(most)[signs]
    first = np.searchsorted(final_b, first_b)
    for k, i in enumerate(kept):
        text = "".join(written[first_a[k] + first_b[k] : first_a[k + 1] + first_b[k + 1]].tolist())
        result[i] = int(first_a[k + 1] - first_a[k]), int(first_b[k + 1] - first_b[k]), text, links[first[k] : first[k + 1]]
    return result


def _runs(texts: pa.Array) -> Iterator[tuple[slice, list[str | None]]]:
    start, chars, run = 0, 0, []
    for text in texts:
        run.append(text.as_py())
        chars += len(run[-1] or "")
        if chars > RUN_CHARS:
            yield slice(start, start + len(run)), run
            start, chars, run = start + len(run), 0, []
    if run:
        yield slice(start, start + len(run)), run


def align_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """The token groups of each text under the byte-level BPE file `a` and the sentencepiece model `b`.

    `b` puts a space before the text, and `a` gets one too.  Strings of special tokens count as text.
    Returns `doc_id`, the numbers of tokens `n_a` and `n_b`, and `groups`: ids in order, groups apart by
    semicolons, the two tokenizers' ids by a bar.  `links` holds the pair of ids that ends each group,
    as packed 64-bit integers (the id of `a` in the upper half).  Texts that are null or empty, or that
    a tokenizer doesn't give back byte by byte, have no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in _runs(batch.column(1)):
                n_a, n_b, groups, links = zip(*_aligned(*_vocabularies(a, b), texts), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), pa.array([x.tobytes() for x in links], pa.binary())],
                    ["doc_id", "n_a", "n_b", "groups", "links"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, groups string, links binary")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: `a`, `b` and `count`, summed over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            new, n = np.unique(unpack(pa.chunked_array([batch.column(0)]), np.uint64), return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
        ids = [pa.array((half & np.uint64(0xFFFFFFFF)).astype(np.int64)) for half in (pairs >> np.uint64(32), pairs)]
        yield pa.RecordBatch.from_arrays([*ids, pa.array(counts)], ["a", "b", "count"])

    return aligned.select("links").mapInArrow(count, "a long, b long, count long").groupBy("a", "b").agg(F.sum("count").alias("count"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Adds to each text how usual its links are in the whole corpus.

    `n_links` counts the links, `n_best` those whose pair is the most frequent one of its id of `b`,
    ties included, and `count_sum` adds up how often the pairs are linked.  `links` is dropped.  The
    alignment is written once and read twice.  The counts of all pairs go to every task; the
    vocabularies bound their number, whatever the size of the corpus.
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "alignment")
    aligned.write.parquet(path)
    stored = spark.read.schema(aligned.schema).parquet(path)
    known = pair_counts(stored).toArrow()
    a, b, count = (known[c].to_numpy() for c in ("a", "b", "count"))
    best = np.zeros(int(b.max()) + 1 if len(b) else 1, np.int64)
    np.maximum.at(best, b, count)
    pairs = (a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64)
    order = np.argsort(pairs)
    table = spark.sparkContext.broadcast((pairs[order], count[order], (count == best[b])[order]))

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def score(links: pa.Array) -> pa.Array:
        pairs, count, best = table.value
        column = links.cast(pa.large_binary())
        ends = np.append(0, np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False) // 8))
        at = np.searchsorted(pairs, unpack(pa.chunked_array([column]), np.uint64))
        sums = [np.append(0, np.cumsum(x[at]))[ends] for x in (np.ones(len(pairs), np.int64), best.astype(np.int64), count)]
        return pa.StructArray.from_arrays([pa.array(np.diff(x)) for x in sums], ["n_links", "n_best", "count_sum"])

    return stored.withColumn("score", score("links")).select(*[c for c in stored.columns if c != "links"], "score.*")
