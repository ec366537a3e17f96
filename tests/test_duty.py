"""Shifts, company periods and fleet peaks against plain loops, over trips made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tripline.plans.duty import company_periods, fleet_peak, fleet_peaks, shifts, taxi_company_history, taxi_shifts

SCHEMA = "trip_id string, taxi_id string, company string, trip_start timestamp_ntz, trip_end timestamp_ntz, trip_total double"


def _trips() -> list[tuple]:
    """One taxi with half of all trips; overlapping, long and zero-length trips; several at one start."""
    rng, rows = random.Random(8), []
    for i in range(600):
        taxi = "busy" if i % 2 else f"t{i % 14}"
        start = datetime(2024, 3, 1) + timedelta(minutes=15 * rng.randrange(3000 if taxi == "busy" else 1500))
        length = rng.choice([0, 0, 15, 15, 30, 45, 600, 60 * 30])
        company = rng.choices(["A", "B", "C"], [6, 2, 1])[0]
        rows.append((f"trip{i:04d}", taxi, company, start, start + timedelta(minutes=length), rng.choice([None, 5.0, 7.25])))
    return rows


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(_trips(), SCHEMA)


def test_shifts(trips):
    expected = []
    by_taxi = defaultdict(list)
    for row in _trips():
        by_taxi[row[1]].append(row)
    for taxi, own in by_taxi.items():
        shift, latest = None, None
        for *_, start, end, total in sorted(own, key=lambda r: r[3]):
            if latest is None or start >= latest + timedelta(hours=8):
                shift = [taxi, start, end, 0, 0.0, None]
                expected.append(shift)
            shift[4] += max(0.0, (end - max(start, latest or start)).total_seconds() / 60)
            latest = max(end, latest or end)
            shift[2], shift[3] = latest, shift[3] + 1
            shift[5] = shift[5] if total is None else (shift[5] or 0.0) + total
    assert sorted(map(tuple, shifts(trips).collect())) == sorted(map(tuple, expected))


def test_company_periods(trips):
    expected = []
    for taxi in {r[1] for r in _trips()}:
        last, number = None, 0
        for trip_id, _, company, start, *_ in sorted((r for r in _trips() if r[1] == taxi), key=lambda r: (r[3], r[0])):
            if company != last:
                number += 1
                expected.append([taxi, number, company, start, start, 0])
            last = company
            expected[-1][4], expected[-1][5] = start, expected[-1][5] + 1
    assert sorted(map(tuple, company_periods(trips).collect())) == sorted(map(tuple, expected))


def test_fleet_peaks(trips):
    rows = _trips()
    expected = {}
    for company, day in {(r[2], r[3].date()) for r in rows}:
        midnight = datetime.combine(day, datetime.min.time())
        own = [r for r in rows if r[2] == company]
        moments = {midnight} | {r[3] for r in own if r[3].date() == day}
        counts = {m: len({r[1] for r in own if r[3] <= m <= r[4]}) for m in moments}
        most = max(counts.values())
        expected[company, day] = (most, min(m for m, n in counts.items() if n == most))
    assert {(r[0], r[1]): (r[2], r[3]) for r in fleet_peaks(trips).collect()} == expected


def test_jobs_over_the_raw_table(spark, sf001):
    taken = taxi_shifts(spark, sf001)
    assert taken.where("busy_minutes > timestampdiff(SECOND, shift_start, shift_end) / 60.0 + 1e-6").count() == 0
    history = taxi_company_history(spark, sf001)
    assert history.groupBy("taxi_id").agg({"period": "max", "*": "count"}).where("`max(period)` <> `count(1)`").count() == 0
    peaks = fleet_peak(spark, sf001)
    assert peaks.count() > 0 and peaks.where("peak_taxis < 1 or to_date(peak_start) <> trip_date").count() == 0


def test_empty_tables(trips):
    none = trips.limit(0)
    assert shifts(none).count() == company_periods(none).count() == fleet_peaks(none).count() == 0
