"""Reading numbers that arrive as text.

Exported values are text such as '540.0', '1,260', '$12.25' or ''. A value counts as a number only when,
after trimming white space, it is a plain decimal or exponent form with an optional sign. That rules out
thousands separators, currency signs, NaN, infinities and Java's 'd'/'f' suffixes, which a bare cast to
DOUBLE would accept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.functions.keys import strip_ws

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_double(c: Column | str) -> Column:
    """The trimmed text as a finite DOUBLE, or NULL when it is not a decimal or exponent number or too large."""
    text = strip_ws(_col(c))
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def read_whole(c: Column | str) -> Column:
    """The trimmed text as a BIGINT when it reads as a whole number ('540.0' gives 540, '540.5' NULL). Plain
    digits are read exactly, also beyond the 53 bits that a DOUBLE holds."""
    text, value = strip_ws(_col(c)), read_double(c)
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint")).otherwise(
        F.when(value % 1 == 0, value.try_cast("bigint"))
    )
