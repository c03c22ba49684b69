"""Token ids and token counts of whole texts, with each distinct word merged once a process."""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a process has at hand.  As many older ones are kept behind them, and come back when used.
REMEMBERED = 250_000


class PieceCounts(dict):
    """Tokens of each space-separated piece of text under a sentencepiece BPE model.

    No vocabulary string of the model holds a word mark after another character, so no merge
    crosses the start of a word, and a text's count is the sum over its words.  Strings that are
    whole tokens are proved once, by encoding the vocabulary, and count as 1 without merging.
    A key carries the spaces before its word, less the one that the model itself adds.  Line feeds
    are byte tokens, which never merge; a word right after one is keyed with it.
    """

    def __init__(self, path: str):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        ordinary = [p for i, p in enumerate(pieces) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.splits = (
            not any("▁" in p.lstrip("▁") or "\n" in p for p in ordinary)
            and self.model.encode("a  b", out_type=str) == ["▁a", "▁", "▁b"]
            and self.model.encode("a\nb", out_type=str) == ["▁a", "<0x0A>", "b"]
        )
        words = [p[1:] for p in ordinary if p.startswith("▁") and len(p) > 1]
        self.whole = {w: 1 for w, ids in zip(words, self.model.encode(words, num_threads=1), strict=True) if len(ids) == 1}
        self.older: dict[str, int] = {}

    def __missing__(self, piece: str) -> int:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        n = self.older.get(piece) or self.whole.get(piece)
        self[piece] = n = len(self.model.encode(piece)) if n is None else n
        return n

    def count(self, text: str) -> int:
        """Tokens of `text`, without begin and end tokens; a special token's string is ordinary text."""
        if not text:
            return 0
        if not self.splits:
            return len(self.model.encode(text))
        text = text.replace("▁", " ")  # the model writes a space as this mark and can't tell them apart
        if "  " in text or " \n" in text or text[0] in " \n" or text[-1] == " ":
            return self._irregular(text)
        # "x\ny" becomes "x" and "\ny"; the latter is counted with a word mark that isn't there.
        return sum(map(self.__getitem__, text.replace("\n", " \n").split(" "))) - text.count("\n")

    def _irregular(self, text: str) -> int:
        total = 0
        for m in re.finditer(r"( *)([^ \n]*)(\n?)", " " + text):
            spaces, word, line = m.groups()
            if spaces and (word or len(spaces) > 1):
                total += self[spaces[1:] + word]
            elif spaces:
                total += 1
            elif word:
                total += self["\n" + word] - 2
            total += len(line)
        return total


@functools.cache
def piece_counts(path: str) -> PieceCounts:
    return PieceCounts(path)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each whole text under the sentencepiece model at the path `model`.

    Null and empty texts have none.  `over_limit` tells whether a text has more than `limit` tokens.
    """

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counts = piece_counts(model)
        return pa.array([counts.count(t.as_py() or "") for t in texts], pa.int64())

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


_LATIN = re.compile("[a-zß-öø-ÿ]+")
_SIGNS = frozenset(b".,;:!?")


def _byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in prints else next(others)) for b in range(256)]


class WordIds(dict):
    """Token ids, as packed 32-bit integers, of each word under a `tokenizers` file.

    Where the file's rules drop white space and merge only inside words, a text's ids are those of
    its words in turn.  Words that are plain letters, perhaps with a sign after them, skip the
    rules and go to the merges in lower case.  Under any other rules whole texts are encoded.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.older: dict[bytes, bytes] = {}
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        kinds = [x["type"] for x in (rules.get("normalizer") or {}).get("normalizers", [])]
        steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.splits = (
            kinds == ["NFC", "Replace", "Lowercase"]
            and [s.get("type") for s in steps] == ["Split", "ByteLevel"]
            and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
            and steps[0]["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
        )

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        if (ids := self.older.get(word)) is not None:
            self[word] = ids
            return ids
        text = word.decode()
        lower = text.lower()
        if _LATIN.fullmatch(lower) and len(lower) == len(text):
            if lower != text:
                ids = self[lower.encode()]
            else:
                text = text if text.isascii() else "".join([self.letters[b] for b in word])
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()
        elif len(word) > 1 and word[-1] in _SIGNS and _LATIN.fullmatch(lower, 0, len(lower) - 1) and len(lower) == len(text):
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.encode(text)
        self[word] = ids
        return ids

    def forget(self) -> None:
        """Frees the words: a Python worker outlives its task, and other jobs need the memory."""
        self.clear()
        self.older = {}

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        if self.splits:
            return b"".join(map(self.__getitem__, text.split()))
        return self.encode(text.decode())


@functools.cache
def word_ids(path: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordIds(path)
