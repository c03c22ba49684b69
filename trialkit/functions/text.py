"""Text column expressions shared by the conforming and shredding jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: the Unicode White_Space set
# (matched by \s under (?U) in Java regex) plus the separators \x1c-\x1f.
_WS = r"[\s\x1c-\x1f]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"


# Stands for a '<' that a parsed XML text contains, as opposed to one that opens a child element's
# tag: two private-use characters, which no real text holds side by side.
ESCAPED_LESS_THAN = "\ue000\ue001"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def blank_to_null(c) -> Column:
    """NULL when the value is NULL or '' ."""
    c = _col(c)
    return F.when(c != "", c)


def stripped_or_null(c) -> Column:
    """Stripped value, NULL when NULL or empty after stripping."""
    return blank_to_null(strip_ws(c))


def normalize_name(c) -> Column:
    """Match key of a display name: stripped and Unicode lower case."""
    return F.lower(stripped_or_null(c))


def default_if_blank(c, default: str, strip: bool = False) -> Column:
    """Placeholder for missing text: NULL or '' (after stripping when asked)."""
    c = strip_ws(c) if strip else _col(c)
    return F.coalesce(F.when(c != "", c), F.lit(default))


def truncate_text(c, n: int, ellipsis: str | None = None) -> Column:
    """First n characters; with an ellipsis, longer values get it appended."""
    c = _col(c)
    if ellipsis is None:
        return F.substring(c, 1, n)
    return F.when(F.length(c) > n, F.concat(F.substring(c, 1, n), F.lit(ellipsis))).otherwise(c)


def join_list_or_text(items, text) -> Column:
    """Non-empty items joined with ', ', else the container's own text."""
    kept = F.filter(_col(items), lambda x: x.isNotNull() & (x != ""))
    return F.when(F.size(kept) > 0, F.array_join(kept, ", ")).otherwise(_col(text))


def leading_text(c) -> Column:
    """Text of an element before its first child element.

    Spark returns the inner markup of an element with child elements; the
    element's own text is what precedes the first tag.  A '<' of the text itself
    arrives as `ESCAPED_LESS_THAN`.
    """
    return F.replace(F.substring_index(_col(c), "<", 1), F.lit(ESCAPED_LESS_THAN), F.lit("<"))
