"""Checks on message payloads and stamps, all in Spark's JSON and regex functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stamp shapes: date, 'T', time, optional 1-6 digit fraction, then Z or an offset.
ISO_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
_UTC_FRACTION = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}(\+00:00|Z)\z"
_UTC_WHOLE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\+00:00|Z)\z"
_ANY_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}:[0-9]{2}\z"

#: Parser options that hold JSON to its standard.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Expected identifier shapes: lower-case hex of fixed length.
TRIP_ID_PATTERN = r"^[0-9a-f]{40}\z"
TAXI_ID_PATTERN = r"^[0-9a-f]{128}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: Column | str = "value") -> Column:
    """Message bytes decoded as UTF-8, invalid bytes replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(_col(value).cast("string"))


def is_one_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value. Spark's parser stops after the first value, so the text is
    also parsed as the only element of an array and as a field with another one behind it: text after the
    value breaks one of the two."""
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":"1"}')), "end string", STRICT_JSON)
    return F.coalesce((F.size(element) == 1) & field.getField("end").isNotNull(), F.lit(False))


def is_json(text: Column) -> Column:
    """True when ``text`` is valid UTF-8 holding one JSON value."""
    return F.is_valid_utf8(text) & is_one_value(text)


def json_keys(text: Column) -> Column:
    """Top-level keys of a JSON object, unescaped, in order, repeats kept; NULL for anything else."""
    return F.json_object_keys(text)


def has_trip_id(text: Column) -> Column:
    """True when the object has a top-level ``trip_id`` whose value is a non-empty JSON string."""
    field = F.from_json(text, "trip_id variant").getField("trip_id")
    is_string = F.schema_of_variant(field) == "STRING"
    return F.coalesce(is_string & (F.variant_get(field, "$", "string") != ""), F.lit(False))


def bad_message_reason(value: Column | str = "value") -> Column:
    """Why a message carries no usable trip, or NULL when it does: the first of ``null_value``,
    ``empty_value``, ``not_json``, ``not_object`` and ``missing_trip_id`` that applies."""
    raw = _col(value)
    text = raw.cast("string")
    return (
        F.when(raw.isNull(), "null_value")
        .when(F.octet_length(raw) == 0, "empty_value")
        .when(~is_json(text), "not_json")
        .when(json_keys(text).isNull(), "not_object")
        .when(~has_trip_id(text), "missing_trip_id")
    )


def stamp_class(stamp: Column | str) -> Column:
    """Format class of an ingestion stamp: null, empty, utc_fraction, utc_whole, offset or other."""
    s = _col(stamp)
    return (
        F.when(s.isNull(), "null")
        .when(F.trim(F.regexp_replace(s, r"\s", " ")) == "", "empty")
        .when(s.rlike(_UTC_FRACTION), "utc_fraction")
        .when(s.rlike(_UTC_WHOLE), "utc_whole")
        .when(s.rlike(_ANY_OFFSET), "offset")
        .otherwise("other")
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))
