"""Turning records into messages: stamp them and encode each row as one JSON object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions import utc_iso_stamp
from tripline.schemas import STAMP_FIELD


def stamp_ingestion(df: DataFrame, clock: Column | None = None, session_time_zone: str = "UTC") -> DataFrame:
    """Add or overwrite ``ingestion_timestamp`` with the publishing time as ISO-8601 UTC text."""
    return df.withColumn(STAMP_FIELD, utc_iso_stamp(clock, session_time_zone))


def encode_json(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One BINARY ``value`` per row: a UTF-8 JSON object of ``columns`` (all by default), NULL fields
    written as ``null``."""
    cols = list(columns) if columns is not None else df.columns
    body = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return df.select(body.cast("binary").alias("value"))
