"""Text comparison helpers.

The nursery data compares text the way its source database did: case and
trailing spaces do not count (`fold`); customer names also ignore accents
(`loose`). Both are plain column expressions that stay inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation that ignores case, accents and trailing spaces; leading and inner
# spaces still count.
LOOSE_COLLATION = "UNICODE_CI_AI_RTRIM"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Lower-case with trailing spaces removed (leading spaces kept)."""
    return F.lower(F.rtrim(col_of(c)))


def fold_eq(c: Column | str, value: str) -> Column:
    """Text equality that ignores case and trailing spaces."""
    return fold(c) == F.lit(value.lower().rstrip(" "))


def fold_in(c: Column | str, values) -> Column:
    return fold(c).isin([v.lower().rstrip(" ") for v in values])


def loose(c: Column | str) -> Column:
    """The string under a collation that ignores case, accents and trailing spaces."""
    return F.collate(col_of(c), LOOSE_COLLATION)


def binary(c: Column | str) -> Column:
    """Back to plain binary string order (for labels and output)."""
    return F.collate(col_of(c), "UTF8_BINARY")


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after trimming spaces."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


# Leading decimal number: optional white space, sign, digits with an optional
# point (or a point and digits), optional exponent.
LEADING_NUMBER = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def leading_number_text(c: Column | str) -> Column:
    """The longest leading decimal number of a text, or NULL when there is none."""
    found = F.regexp_extract(col_of(c), LEADING_NUMBER, 1)
    return F.when(found != F.lit(""), found)
