"""The cleaned trip table: typed rows, one per trip id, the latest landing wins, trip times parsed.

Picking the latest copy is an aggregate of ``max`` over a struct ordered by (record time, stamp, row),
not a window: the aggregate combines map-side, so a trip id republished millions of times still reaches
its reducer as one partial row per map task instead of a sort of all its copies in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.functions import parse_trip_time
from tripline.operators.typing import typed_trips
from tripline.schemas import SILVER_COLUMNS, TYPED_COLUMNS


def latest_per_trip(typed: DataFrame, order: tuple[str, ...] = ("kafka_record_timestamp", "ingestion_timestamp")) -> DataFrame:
    """One row per ``trip_id``: the row greatest by ``order`` (NULLs lowest). Rows tied on ``order``
    are decided by the remaining columns in their order, so the choice is the same on every run.

    The ``order`` columns are kept beside the typed columns.
    """
    payload = [c for c in typed.columns if c != "trip_id" and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    picked = typed.groupBy("trip_id").agg(best)
    return picked.select("trip_id", *[F.col(f"_best.{c}").alias(c) for c in payload + list(order) if c != "trip_id"])


#: Parsed trip times and the texts they come from.
TRIP_TIMES = {"trip_start": "trip_start_timestamp", "trip_end": "trip_end_timestamp"}


def with_trip_times(df: DataFrame) -> DataFrame:
    """Add ``trip_start`` and ``trip_end`` (TIMESTAMP_NTZ) parsed from those trip time texts that ``df`` has."""
    return df.withColumns({name: parse_trip_time(text) for name, text in TRIP_TIMES.items() if text in df.columns})


def silver_with_record_time(raw: DataFrame, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Cleaned trips plus the ``kafka_record_timestamp`` of the kept copy (used by merges).

    Only ``columns`` and what decides the latest copy are read and shuffled. Copies of a trip that tie in record
    time and stamp are decided by the columns asked for.
    """
    needed = {TRIP_TIMES.get(c, c) for c in columns} | {"trip_id", "ingestion_timestamp"}
    typed = typed_trips(raw, keep=("kafka_record_timestamp",))
    latest = latest_per_trip(typed.select(*[c for c in TYPED_COLUMNS if c in needed], "kafka_record_timestamp"))
    return with_trip_times(latest).select(*columns, "kafka_record_timestamp")


def silver_trips(raw: DataFrame, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """The cleaned trip table, or some of its columns, from raw rows (the 29-column raw layout)."""
    return silver_with_record_time(raw, columns).select(*columns)


def merge_latest(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``target`` by ``trip_id``; both carry ``kafka_record_timestamp``.

    An update replaces the target row only when its record time is strictly later; ties keep the target
    row; new trip ids are inserted; untouched rows stay. Merging the same updates again changes nothing.
    It is one full outer join on ``trip_id``, which is unique on both sides, so no key can be hot.
    """
    cols = list(SILVER_COLUMNS) + ["kafka_record_timestamp"]
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols])
    u = updates.select(*[F.col(c).alias(f"u_{c}") for c in cols])
    joined = t.join(u, F.col("t_trip_id") == F.col("u_trip_id"), "full_outer")
    take_update = F.col("t_trip_id").isNull() | (
        F.col("u_trip_id").isNotNull()
        & (
            F.col("t_kafka_record_timestamp").isNull()
            | (F.col("u_kafka_record_timestamp") > F.col("t_kafka_record_timestamp"))
        )
    )
    return joined.select(
        *[F.when(take_update, F.col(f"u_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in cols]
    )


__all__ = [
    "TYPED_COLUMNS",
    "latest_per_trip",
    "merge_latest",
    "silver_trips",
    "silver_with_record_time",
    "with_trip_times",
]
