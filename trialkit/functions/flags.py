"""Two-valued flags in which a missing value is false."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialkit.functions.text import _col


def flag_equals(c, literal: str, fold_case: bool = False) -> Column:
    """True exactly when the value equals the literal; NULL gives false."""
    c = _col(c)
    if fold_case:
        c = F.upper(c)
        literal = literal.upper()
    return c.eqNullSafe(F.lit(literal))
