"""The typed trip record: whole numbers as BIGINT, amounts and coordinates as DOUBLE, the rest text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions import read_double, read_whole
from tripline.schemas import DOUBLE_FIELDS, TYPED_COLUMNS, WHOLE_FIELDS


def typed_column(name: str) -> Column:
    """The typed value of one raw text column."""
    if name in WHOLE_FIELDS:
        return read_whole(name).alias(name)
    if name in DOUBLE_FIELDS:
        return read_double(name).alias(name)
    return F.col(name)


def typed_trips(raw: DataFrame, require_ids: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project raw rows onto the typed record.

    With ``require_ids`` rows whose ``trip_id`` is NULL or empty are dropped; repeated rows stay.
    Unreadable numbers ('', '1,260', '$12.25', 'abc', NaN, infinities) become NULL. Columns named in
    ``keep`` (such as ``kafka_record_timestamp``) are carried along after the typed ones.
    """
    rows = raw.where(F.col("trip_id").isNotNull() & (F.col("trip_id") != "")) if require_ids else raw
    return rows.select(*[typed_column(name) for name in TYPED_COLUMNS], *keep)
