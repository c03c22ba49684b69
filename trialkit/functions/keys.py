"""Deterministic surrogate keys formatted as UUID strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialkit.functions.text import _col

_UUID_GROUPS = r"^(.{8})(.{4})(.{4})(.{4})(.{12})$"
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"


def md5_uuid(text) -> Column:
    """MD5 of a text, formatted 8-4-4-4-12 as a UUID string (one regex rewrite of the hex digest)."""
    return F.regexp_replace(F.md5(_col(text)), _UUID_GROUPS, "$1-$2-$3-$4-$5")


def surrogate_key(entity: str, *cols) -> Column:
    """UUID derived from an entity name and its natural key.

    Key parts are hashed as a JSON array so that NULL parts stay distinct
    from empty strings and from each other (concat_ws would skip NULLs).
    """
    parts = F.to_json(F.array(*[_col(c).cast("string") for c in cols]))
    return md5_uuid(F.concat(F.lit(entity + ":"), parts))


def is_uuid(c) -> Column:
    return _col(c).rlike(UUID_PATTERN)
