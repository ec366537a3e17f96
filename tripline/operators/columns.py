"""Column-level steps: renaming columns to snake_case, numeric filters on text, projection, preview."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions import read_double

# Runs of characters other than Unicode letters, digits and '_' (Python's \w on text).
_NON_WORD = re.compile(r"[^\w]+")


def snake_case(name: str) -> str:
    """Header name to snake_case: trim, lower-case, non-word runs to '_', strip '_'."""
    return _NON_WORD.sub("_", name.strip().lower()).strip("_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to snake_case; only names are computed on the driver.

    Raises on a name that normalises to nothing or on two columns that collide.
    """
    names = [snake_case(c) for c in df.columns]
    empty = [c for c, n in zip(df.columns, names) if not n]
    if empty:
        raise ValueError(f"column names normalise to empty names: {empty}")
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def numeric_filter(df: DataFrame, column: str, bound: float) -> DataFrame:
    """Rows whose text ``column``, trimmed and read as a number, is below ``bound``; unreadable text,
    NaN and NULL drop out. The column itself stays text."""
    return df.where(read_double(column) < F.lit(float(bound)))


def project_columns(df: DataFrame, *columns: str) -> DataFrame:
    """The named columns, unchanged and without removing duplicates."""
    return df.select(*columns)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` names a total order (NULLs last)."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    return df.limit(n)
