"""Lenient numeric parsing and Python-style number rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialkit.functions.text import _col

# Decimal or exponent notation after outer white space is removed.  The guard
# rejects forms that a bare cast would accept but Python's float() would not
# ('5d', '5f') and keeps 'inf' and 'nan' spellings out.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_double(c) -> Column:
    """Text to double: plain decimals and exponents; anything else is NULL."""
    s = F.regexp_replace(_col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))


def lenient_long(c) -> Column:
    """Text to integer through double, truncating toward zero ('80.0' is 80, '-2.9' is -2)."""
    d = lenient_double(c)
    return F.when(d.isNotNull() & (F.abs(d) < 9.2e18), d.cast("long"))


def lenient_int(c) -> Column:
    d = lenient_double(c)
    return F.when(d.isNotNull() & (F.abs(d) < 2.147483648e9), d.cast("int"))


def number_to_text(c) -> Column:
    """A double rendered as Python's str() does; NULL stays NULL.

    Spark writes 1.0E-4 and 1.0E20 where Python writes 0.0001 and 1e+20:
    Python uses plain notation for exponents from -5 up to 15 and
    shortest-repr digits otherwise, with a two-digit signed exponent.
    """
    d = _col(c).cast("double")
    s = d.cast("string")
    # Spark's shortest digits: mantissa and exponent of the scientific form.
    mant = F.regexp_extract(s, r"^(-?[0-9.]+)E(-?[0-9]+)$", 1)
    exp = F.regexp_extract(s, r"^(-?[0-9.]+)E(-?[0-9]+)$", 2).try_cast("int")
    neg = F.startswith(mant, F.lit("-"))
    digits = F.regexp_replace(F.regexp_replace(mant, "-", ""), r"\.", "")
    digits = F.regexp_replace(digits, r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    nd = F.length(digits)
    sign = F.when(neg, F.lit("-")).otherwise(F.lit(""))
    # Plain notation for -5 <= exp < 16 (Python repr switches at 1e16).
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    int_part = F.when(nd > exp + 1, F.substring(digits, 1, exp + 1)).otherwise(
        F.concat(digits, F.repeat(F.lit("0"), exp + 1 - nd)))
    frac = F.when(nd > exp + 1, F.substring(digits, exp + 2, 1000)).otherwise(F.lit("0"))
    plain_big = F.concat(sign, int_part, F.lit("."), frac)
    sci_mant = F.when(nd > 1, F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 1000))).otherwise(digits)
    sci = F.concat(sign, sci_mant, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.lpad(F.abs(exp).cast("string"), 2, "0"))
    sci_form = (F.when(exp < -4, sci).when(exp < 0, plain_small).when(exp < 16, plain_big).otherwise(sci))
    special = (F.when(F.isnan(d), F.lit("nan"))
               .when(d == float("inf"), F.lit("inf"))
               .when(d == float("-inf"), F.lit("-inf")))
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(d) | (F.abs(d) == float("inf")), special)
            .when(exp.isNull(), s)
            .otherwise(sci_form))
