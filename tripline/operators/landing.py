"""From topic messages to raw-table rows. Every step is a narrow projection, so the whole chain runs in
one stage with no shuffle, on batch and streaming input alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions import stamp_date
from tripline.functions.payloads import STRICT_JSON, is_one_value
from tripline.schemas import BRONZE_COLUMNS, RAW_SCHEMA, STAMP_FIELD, TEXT_FIELDS


def decode_envelope(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Message bytes as UTF-8 text (``json_payload``) and the record time (``kafka_record_timestamp``);
    the other envelope columns are dropped unless named in ``keep``."""
    return messages.select(
        *keep,
        F.col("value").cast("string").alias("json_payload"),
        F.col("timestamp").alias("kafka_record_timestamp"),
    )


def parse_payload(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``json_payload`` against the 24 text fields into a struct ``data``.

    Keys match case-sensitively; strings are kept as they are and other JSON values as their JSON text;
    missing keys give NULL and unknown keys are ignored; a repeated key keeps its last value. Null, empty,
    malformed or non-object payloads, and those with text after the object, give all-NULL fields.
    """
    return decoded.select(
        *keep,
        F.when(is_one_value(F.col("json_payload")), F.from_json("json_payload", RAW_SCHEMA, STRICT_JSON)).alias("data"),
        "kafka_record_timestamp",
    )


def flatten_payload(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lift the parsed fields to top-level columns beside the record time."""
    return parsed.select(*keep, *[F.col(f"data.{name}").alias(name) for name in TEXT_FIELDS], "kafka_record_timestamp")


def add_date_parts(rows: DataFrame, strict: bool = False) -> DataFrame:
    """``ingestion_date`` from the stamp's written date, then its year, month and day."""
    dated = rows.withColumn("ingestion_date", stamp_date(STAMP_FIELD, strict=strict))
    return dated.withColumns(
        {
            "ingestion_year": F.year("ingestion_date"),
            "ingestion_month": F.month("ingestion_date"),
            "ingestion_day": F.dayofmonth("ingestion_date"),
        }
    )


def land_messages(messages: DataFrame, keep: Sequence[str] = (), strict: bool = False) -> DataFrame:
    """Topic messages to raw-table rows: decode, parse, flatten, add date parts.

    The result has the raw table's 29 columns, preceded by the envelope columns named in ``keep``
    (such as ``partition`` and ``offset``).
    """
    keep = tuple(keep)
    landed = add_date_parts(flatten_payload(parse_payload(decode_envelope(messages, keep), keep), keep), strict)
    return landed.select(*keep, *BRONZE_COLUMNS)
