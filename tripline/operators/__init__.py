"""DataFrame-to-DataFrame steps shared by the jobs."""

from tripline.operators.columns import normalize_columns, numeric_filter, preview, project_columns
from tripline.operators.landing import (
    add_date_parts,
    decode_envelope,
    flatten_payload,
    land_messages,
    parse_payload,
)
from tripline.operators.publishing import encode_json, stamp_ingestion
from tripline.operators.silver import latest_per_trip, merge_latest, silver_trips, silver_with_record_time, with_trip_times
from tripline.operators.materialize import materialize
from tripline.operators.ordering import nearest_rank, with_predecessor
from tripline.operators.typing import typed_trips

__all__ = [
    "add_date_parts",
    "decode_envelope",
    "encode_json",
    "flatten_payload",
    "land_messages",
    "latest_per_trip",
    "materialize",
    "merge_latest",
    "nearest_rank",
    "normalize_columns",
    "numeric_filter",
    "parse_payload",
    "preview",
    "project_columns",
    "silver_trips",
    "silver_with_record_time",
    "stamp_ingestion",
    "typed_trips",
    "with_predecessor",
    "with_trip_times",
]
