"""The skew-safe helpers agree with brute force on rows built here, including one very hot key."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripline.operators.ordering import nearest_rank, with_predecessor
from tripline.operators.silver import latest_per_trip, merge_latest


def test_with_predecessor_matches_a_plain_lag(spark):
    rnd = random.Random(3)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        taxi = "hot" if i % 3 else f"t{i % 7}"
        start = base + timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
        rows.append((taxi, f"trip{i:04d}", start, start + timedelta(minutes=rnd.randrange(1, 90))))
    # Equal start times within one taxi, ordered by trip id.
    rows.append(("hot", "trip9998", base, base))
    rows.append(("hot", "trip9999", base, None))
    df = spark.createDataFrame(rows, "taxi_id string, trip_id string, trip_start timestamp_ntz, trip_end timestamp_ntz")
    got = with_predecessor(df, "taxi_id", ("trip_start", "trip_id"), ("trip_end",), F.date_trunc("hour", "trip_start"))
    got = {r.trip_id: r.prev_trip_id for r in got.collect()}
    expected = {}
    by_taxi: dict[str, list] = {}
    for r in rows:
        by_taxi.setdefault(r[0], []).append(r)
    for trips in by_taxi.values():
        trips.sort(key=lambda r: (r[2], r[1]))
        for prev, cur in zip([None] + trips[:-1], trips):
            expected[cur[1]] = prev[1] if prev else None
    assert got == expected


def test_nearest_rank_matches_sorting(spark):
    rnd = random.Random(5)
    rows = [("hot" if i % 2 else f"g{i % 5}", float(rnd.choice([1, 2, 2, 3, 5, 8, 13, -1, 1e9]))) for i in range(999)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.p25, r.p50, r.p90) for r in nearest_rank(df, ["k"], "v", {"p25": 0.25, "p50": 0.5, "p90": 0.9}).collect()}
    for k in {r[0] for r in rows}:
        vals = sorted(v for kk, v in rows if kk == k)
        n = len(vals)

        def pick(p):
            return vals[math.ceil(round(p * n, 9)) - 1]

        assert got[k] == (n, pick(0.25), pick(0.5), pick(0.9))


def test_latest_per_trip_and_merge(spark):
    t1, t2 = datetime(2024, 7, 1), datetime(2024, 7, 2)
    rows = [("a", "x1", t1, "s1"), ("a", "x2", t2, "s0"), ("a", "x3", t2, "s2"), ("b", "y", t1, None), ("b", "z", t1, "s")]
    df = spark.createDataFrame(rows, "trip_id string, taxi_id string, kafka_record_timestamp timestamp, ingestion_timestamp string")
    got = {r.trip_id: r.taxi_id for r in latest_per_trip(df).collect()}
    assert got == {"a": "x3", "b": "z"}


def test_merge_latest_rules(spark):
    from tripline.schemas import SILVER_COLUMNS

    cols = list(SILVER_COLUMNS) + ["kafka_record_timestamp"]

    def table(rows):
        full = [{c: None for c in cols} | r for r in rows]
        df = spark.createDataFrame([tuple(r[c] for c in cols) for r in full], ", ".join(
            f"{c} {'timestamp' if c == 'kafka_record_timestamp' else 'timestamp_ntz' if c in ('trip_start', 'trip_end') else 'double' if c in ('trip_miles','fare','tips','tolls','extras','trip_total','pickup_centroid_latitude','pickup_centroid_longitude','dropoff_centroid_latitude','dropoff_centroid_longitude') else 'bigint' if c in ('trip_seconds','pickup_community_area','dropoff_community_area') else 'string'}"
            for c in cols))
        return df

    t1, t2 = datetime(2024, 7, 1), datetime(2024, 7, 2)
    target = table([{"trip_id": "a", "taxi_id": "old", "kafka_record_timestamp": t1},
                    {"trip_id": "b", "taxi_id": "keep", "kafka_record_timestamp": t2},
                    {"trip_id": "c", "taxi_id": "tie", "kafka_record_timestamp": t1}])
    updates = table([{"trip_id": "a", "taxi_id": "new", "kafka_record_timestamp": t2},
                     {"trip_id": "b", "taxi_id": "older", "kafka_record_timestamp": t1},
                     {"trip_id": "c", "taxi_id": "other", "kafka_record_timestamp": t1},
                     {"trip_id": "d", "taxi_id": "insert", "kafka_record_timestamp": t1}])
    once = merge_latest(target, updates)
    got = {r.trip_id: r.taxi_id for r in once.collect()}
    assert got == {"a": "new", "b": "keep", "c": "tie", "d": "insert"}
    twice = {r.trip_id: r.taxi_id for r in merge_latest(once, updates).collect()}
    assert twice == got


def test_overlap_band_join_matches_all_pairs(spark, monkeypatch):
    from tripline.plans import trips as trip_jobs

    rnd = random.Random(9)
    base = datetime(2024, 3, 1)
    rows = []
    for i in range(300):
        taxi = "hot" if i % 2 else f"t{i % 4}"
        start = base + timedelta(minutes=15 * rnd.randrange(0, 2000))
        length = rnd.choice([15, 15, 30, 45, 60 * 30, 60 * 24 * 5, 60 * 24 * 90])
        rows.append((f"trip{i:03d}", taxi, start, start + timedelta(minutes=length)))
    rows.append(("trip900", "hot", base, base + timedelta(minutes=15)))
    rows.append(("trip901", "hot", base, base + timedelta(minutes=15)))
    df = spark.createDataFrame(rows, "trip_id string, taxi_id string, trip_start timestamp_ntz, trip_end timestamp_ntz")
    monkeypatch.setattr(trip_jobs, "cleaned", lambda spark_, data_dir, *columns: df)
    got = sorted((r.trip_id_a, r.trip_id_b, round(r.overlap_minutes, 6)) for r in trip_jobs.overlapping_trips(spark, "unused").collect())
    want = []
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a[1] == b[1] and a[2] < b[3] and b[2] < a[3]:
                lo, hi = sorted((a[0], b[0]))
                shared = (min(a[3], b[3]) - max(a[2], b[2])).total_seconds() / 60
                want.append((lo, hi, round(shared, 6)))
    assert got == sorted(want)
