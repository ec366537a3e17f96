"""Time expressions: the publisher's stamp, its date partition, and trip times written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stamp whose first ten characters are a date, followed by the end, 'T' or a space.
_LEADING_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|\z)"
# Trip times as exported: 12-hour clock with AM/PM, or ISO with milliseconds.
_TWELVE_HOUR = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AP]M)\z"
_ISO_MILLIS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_date(stamp: Column | str, strict: bool = False) -> Column:
    """DATE written at the start of an ISO-8601 stamp, whatever its offset; NULL when there is none.

    The date is taken as written, never through a timestamp, so neither the stamp's offset nor the
    session time zone moves it to another day. With ``strict`` an unreadable stamp fails the query
    instead of landing in the null partition.
    """
    text = _col(stamp)
    if strict:
        return F.to_date(F.substring(text, 1, 10))
    return F.when(text.rlike(_LEADING_DATE), F.substring(text, 1, 10).try_cast("date"))


def parse_trip_time(text: Column | str) -> Column:
    """TIMESTAMP_NTZ wall-clock time from 'MM/dd/yyyy hh:mm:ss AM|PM' or 'yyyy-MM-ddTHH:mm:ss.SSS'.

    The 12-hour form is rebuilt as ISO text and cast, so no time zone is involved; impossible dates,
    hours outside 01..12 and any other text give NULL.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _TWELVE_HOUR, i)

    hour12 = part(4).cast("int")
    hour24 = (hour12 % 12) + F.when(part(7) == "PM", 12).otherwise(0)
    iso = F.format_string("%s-%s-%sT%02d:%s:%s", part(3), part(1), part(2), hour24, part(5), part(6))
    twelve = F.when(t.rlike(_TWELVE_HOUR) & hour12.between(1, 12), iso.try_cast("timestamp_ntz"))
    return F.when(t.rlike(_ISO_MILLIS), t.try_cast("timestamp_ntz")).otherwise(twelve)


def utc_iso_stamp(clock: Column | None = None, session_time_zone: str = "UTC") -> Column:
    """ISO-8601 UTC text with six fraction digits and '+00:00', e.g. 2024-07-01T12:00:00.000000+00:00.

    ``clock`` defaults to the query's current time, read once per query or micro-batch. The value is
    shifted from the session zone to UTC before formatting, so the text is UTC in any session.
    """
    ts = F.current_timestamp() if clock is None else clock
    utc_wall = F.to_utc_timestamp(ts, session_time_zone)
    return F.concat(F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
