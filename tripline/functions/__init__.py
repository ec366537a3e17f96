"""Column expressions built only from Spark's own functions, so they stay inside generated code."""

from tripline.functions.csvline import split_csv_cells
from tripline.functions.keys import company_key, normalize_name, payment_key, strip_ws
from tripline.functions.numbers import NUMBER_PATTERN, read_double, read_whole
from tripline.functions.times import parse_trip_time, stamp_date, utc_iso_stamp

__all__ = [
    "NUMBER_PATTERN",
    "company_key",
    "normalize_name",
    "parse_trip_time",
    "payment_key",
    "read_double",
    "read_whole",
    "split_csv_cells",
    "stamp_date",
    "strip_ws",
    "utc_iso_stamp",
]
