"""Finds credentials in texts by their form and by their randomness, and masks them."""

from __future__ import annotations

import bisect
import functools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds found by form, in the order in which spans with the same start are listed.
FORMS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

SPANS = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy, in bits a character, from which a window of it counts as random."""

    kind: str
    characters: str
    bits: float


#: Random strings of 24 characters have about 3.5 bits (hexadecimal) and 4.3 bits (the others) a
#: character; identifiers and words stay well below.
CLASSES = (
    CharacterClass("random_hex", "0-9A-Fa-f", 3.2),
    CharacterClass("random_text", "A-Za-z0-9+/_=-", 4.1),
)

#: Width of the window for keys of letters and digits only.
KEY_WIDTH = 16
#: Bits a character by which the entropy of a random key's window may stay below the expected one.
MARGIN = 0.35
_KEY = re.compile(rf"(?<![A-Za-z0-9])[A-Za-z0-9]{{{KEY_WIDTH},}}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]{2,}")

#: Harmless parts of strings that look random: UUIDs, and words with written-out alphabets or marks of samples.
ALLOWED = (
    r"(?<![A-Za-z0-9])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9])[A-Za-z0-9]*?(?:abcdefgh|0123456789|example|placeholder|xxxxxx)[A-Za-z0-9]*",
)


@functools.cache
def expected_bits(alphabet: int, width: int) -> float:
    """Mean entropy, in bits a character, of `width` characters drawn at random from an alphabet."""
    p = 1 / alphabet
    repeated = sum(math.comb(width, c) * p**c * (1 - p) ** (width - c) * c * math.log2(c) for c in range(2, width + 1))
    return math.log2(width) - alphabet * repeated / width


def is_random_key(key: str) -> bool:
    """Whether letters and digits are as mixed as in a random key of the characters that `key` uses.

    Windows need the entropy expected for that alphabet, and change between lower case, upper case
    and digits often enough.  Names made of words, with capitals or without, are no keys.
    """
    lower, upper, digit = (any(map(test, key)) for test in (str.islower, str.isupper, str.isdigit))
    if lower + upper + digit < 2 or not (lower or upper):
        return False
    # Keys of upper case and digits are mostly base32, which has fewer digits.
    alphabet, changes = (62 if digit else 52, 0.25) if lower and upper else (36, 0.2) if lower else (32, 0.1)
    if lower and upper and sum(len(w) for w in _NAME_WORD.findall(key)) > 0.8 * len(key):
        return False
    kinds = ["d" if c.isdigit() else "l" if c.islower() else "u" for c in key]
    changed = [a != b for a, b in zip(kinds, kinds[1:], strict=False)]
    bits = expected_bits(alphabet, KEY_WIDTH) - MARGIN
    return any(sum(changed[a : b - 1]) >= changes * (b - a - 1) for a, b in random_windows(key, KEY_WIDTH, bits))


def random_windows(candidate: str, width: int, bits: float) -> Iterator[tuple[int, int]]:
    """Stretches of `candidate` covered by windows of `width` characters with `bits` of entropy or more.

    The counts of a window come from the previous window's: one character enters, one leaves.
    """
    counts: dict[str, int] = {}
    weighted = 0.0
    weight = [0.0] + [c * math.log2(c) for c in range(1, width + 2)]
    most = width * (math.log2(width) - bits) + 1e-9
    begin = stop = -1
    for i, c in enumerate(candidate):
        n = counts.get(c, 0)
        weighted += weight[n + 1] - weight[n]
        counts[c] = n + 1
        if i >= width:
            n = counts[candidate[i - width]]
            weighted += weight[n - 1] - weight[n]
            counts[candidate[i - width]] = n - 1
        if i >= width - 1 and weighted <= most:
            if i - width + 1 > stop:
                if stop > 0:
                    yield begin, stop
                begin = i - width + 1
            stop = i + 1
    if stop > 0:
        yield begin, stop


class Cover:
    """The places of a text that some spans take up."""

    def __init__(self, spans: list[tuple[str, int, int]]):
        self.starts, self.ends = [], []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        """Whether any span overlaps the one from `start` to `end`."""
        i = bisect.bisect_left(self.starts, end) - 1
        return i >= 0 and self.ends[i] > start


class SecretScanner:
    """Scans texts for credentials; `width` is the length of an entropy window."""

    def __init__(self, width: int = 24, classes: tuple[CharacterClass, ...] = CLASSES, allowed: tuple[str, ...] = ALLOWED):
        self.width, self.classes = width, classes
        self.candidates = [re.compile(f"(?<![{c.characters}])[{c.characters}]{{{width},}}") for c in classes]
        self.allowed = re.compile("|".join(f"(?:{a})" for a in allowed) or r"(?!)", re.IGNORECASE)
        self.order = {kind: i for i, kind in enumerate([*FORMS, *(c.kind for c in classes)])}

    def _suspect(self, run: re.Match) -> Iterator[tuple[int, str]]:
        """Parts of a run of characters that are not allowed, with their places in the text."""
        at = 0
        for a in self.allowed.finditer(run.group()):
            yield run.start() + at, run.group()[at : a.start()]
            at = a.end()
        yield run.start() + at, run.group()[at:]

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """Spans (kind, start, end) in code points, by start and then kind."""
        if not text:
            return []
        found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
        by_form, rest = Cover(found), []
        for alphabet, pattern in zip(self.classes, self.candidates, strict=True):
            taken = Cover([*found, *rest])
            for m in pattern.finditer(text):
                if not any(c.isdigit() for c in m.group()):
                    continue
                for at, part in self._suspect(m):
                    for a, b in random_windows(part, self.width, alphabet.bits):
                        if not taken.meets(a + at, b + at):
                            rest.append((alphabet.kind, a + at, b + at))
        # A key of letters and digits counts whole, with what the windows above found of it.  Those
        # spans lie apart, so in order of their starts only the last one before a key can reach into it.
        rest.sort(key=lambda s: s[1])
        later, i = [], 0
        for m in _KEY.finditer(text):
            a, b = m.span()
            while i < len(rest) and rest[i][2] <= a:
                later.append(rest[i])
                i += 1
            touched = [later.pop()] if later and later[-1][2] > a else []
            while i < len(rest) and rest[i][1] < b:
                touched.append(rest[i])
                i += 1
            if by_form.meets(a, b) or self.allowed.search(m.group()) or not is_random_key(m.group()):
                later += touched
                continue
            kind = min((s[0] for s in touched), key=self.order.get, default=self.classes[-1].kind)
            later.append((kind, min([a, *(s[1] for s in touched)]), max([b, *(s[2] for s in touched)])))
        return sorted([*found, *later, *rest[i:]], key=lambda s: (s[1], self.order[s[0]]))

    def mask(self, text: str | None) -> str | None:
        """The text with every secret, or run of overlapping ones, replaced by `[secret]`."""
        spans = self.scan(text)
        if not spans:
            return text
        parts, at = [], 0
        for _, start, end in spans:
            if start >= at:
                parts += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])


def secret_spans(text: Column, scanner: SecretScanner | None = None) -> Column:
    """Secrets of each whole text as an array of (kind, start, end); empty for null and empty texts.

    Kinds `assign`, `access` and `hex` come from their form.  The others are strings whose sliding
    windows are random for the characters they use, do not overlap a secret found by form, and hold
    nothing that an allowed pattern matches.
    """
    scanner = scanner or SecretScanner()

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in scanner.scan(t.as_py())] for t in texts]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(kind))

    return scan(text)


def mask_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """`docs` with secrets masked in `text`, and `n_chars`, if present, counted anew where text changed."""
    scanner = scanner or SecretScanner()

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.mask(t.as_py()) for t in texts], pa.string())

    masked = docs.select(*[mask(docs[c]).alias(c) if c == "text" else docs[c] for c in docs.columns])
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.char_length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return masked


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of each document: counts by form, a digest of those found by form, and all spans.

    A span is written kind:start:end in code points.  Null and empty texts have no spans.
    """
    found = docs.select("doc_id", secret_spans(docs["text"]).alias("secrets"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in FORMS],
        F.sha2(line(F.filter("secrets", lambda s: s.kind.isin(*FORMS))), 256).alias("base_sha256"),
        line(F.col("secrets")).alias("spans"),
    )
