"""Tables kept up to date by replacing partitions, with made-up trips and stops in the middle of a change."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripline.operators.silver import merge_latest, silver_with_record_time
from tripline.plans import upkeep
from tripline.plans.landing import bronze_backfill
from tripline.schemas import BRONZE_COLUMNS
from tripline.sources.bronze import read_bronze, write_bronze
from tripline.sources.changes import KeptTable, append_once
from tripline.sources.tables import read_table, scratch_dir
from tripline.streaming.backfill import backfill_until_done
from tests.conftest import normalized_rows


def _files(path: str) -> dict[str, set[str]]:
    root = path.removeprefix("file:")
    return {d: {f for f in os.listdir(f"{root}/{d}") if f.endswith(".parquet")} for d in os.listdir(root) if "=" in d}


def test_append_once_goes_on_after_a_stop(spark, monkeypatch):
    from tripline.sources import changes

    path = scratch_dir(spark, "append") + "/table"
    rows = spark.range(100).select("id", (F.col("id") % 7).alias("p"))
    append_once(rows, path, "a-0", ["p"])
    move, moved = changes._Files.move, []

    def stop_after_three(self, source, target):
        if len(moved) == 3:
            raise RuntimeError("stopped")
        moved.append(target)
        move(self, source, target)

    monkeypatch.setattr(changes._Files, "move", stop_after_three)
    with pytest.raises(RuntimeError):
        append_once(rows, path, "a-1", ["p"])
    monkeypatch.setattr(changes._Files, "move", move)
    for _ in range(2):
        append_once(rows, path, "a-1", ["p"])
    table = spark.read.parquet(path)
    assert table.count() == 200 and table.select("id").distinct().count() == 100


def test_replaced_partitions_and_a_repeated_change(spark, monkeypatch):
    table = KeptTable(scratch_dir(spark, "kept") + "/table", "id long, p string", by="p", key="id")
    table.create(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, p string"))
    before = _files(table.path)

    def change():
        return spark.createDataFrame([("a",), (None,)], "p string"), table.read(spark).where("id = 3").selectExpr("id + 10 as id", "p")

    write = KeptTable._write
    monkeypatch.setattr(KeptTable, "_write", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        table.replace(spark, "x", change)
    monkeypatch.setattr(KeptTable, "_write", write)
    for _ in range(2):
        touched = table.replace(spark, "x", change)
        assert {r.p for r in touched.collect()} == {"a", None}
        assert sorted(map(tuple, table.read(spark).collect())) == [(2, "b"), (13, None)]
    assert _files(table.path)["p=b"] == before["p=b"]


def test_merge_touches_only_changed_dates(spark):
    def trips(*rows):
        df = spark.createDataFrame(rows, "trip_id string, start string, trip_total double, time string")
        times = [F.col("start").cast("timestamp_ntz").alias("trip_start"), F.col("time").cast("timestamp").alias("kafka_record_timestamp")]
        return df.select("trip_id", *times, F.lit("C").alias("company"), "trip_total", F.lit(None).cast("double").alias("tips"))

    first = trips(
        ("moves", "2024-01-01 10:00:00", 1.0, "2024-06-01"),
        ("stays", "2024-01-02 10:00:00", 2.0, "2024-06-01"),
        ("older", "2024-01-02 11:00:00", 4.0, "2024-06-05"),
        ("undated", None, 8.0, "2024-06-01"),
    )
    work = scratch_dir(spark, "merge")
    table, gold = upkeep.cleaned_table(f"{work}/silver", first), upkeep.revenue_table(f"{work}/gold")
    table.create(upkeep._dated(first))
    gold.create(upkeep.daily_revenue(table.read(spark)))
    before = _files(table.path), _files(gold.path)
    new = trips(("moves", "2024-01-03 10:00:00", 16.0, "2024-07-01"), ("older", "2024-01-02 12:00:00", 32.0, "2024-06-05"), ("fresh", None, None, "2024-07-01"))
    for name in ("one", "two"):
        dates = upkeep.merge_trips(spark, table, new, name)
        upkeep.refresh_revenue(spark, gold, table, dates, name)
        got = {r.trip_id: (str(r.trip_date), r.trip_total) for r in table.read(spark).collect()}
        assert got == {"moves": ("2024-01-03", 16.0), "stays": ("2024-01-02", 2.0), "older": ("2024-01-02", 4.0), "undated": ("None", 8.0), "fresh": ("None", None)}
        revenue = {str(r.trip_date): (r.trips, r.revenue) for r in gold.read(spark).collect()}
        assert revenue == {"2024-01-03": (1, 16.0), "2024-01-02": (2, 6.0), "None": (2, 8.0)}
    assert dates.count() == 0
    for path, old in zip((table.path, gold.path), before):
        assert _files(path)["trip_date=2024-01-02"] == old["trip_date=2024-01-02"]


def test_refreshed_revenue_equals_revenue_of_merged_trips(spark, sf001):
    updates = silver_with_record_time(upkeep.land_messages(read_table(spark, sf001, "topic_log")))
    merged = merge_latest(silver_with_record_time(read_table(spark, sf001, "bronze_trips")), updates)
    expected = upkeep.daily_revenue(upkeep._dated(merged)).select("company", "trip_date", "trips", "revenue", "tips")
    assert normalized_rows(upkeep.gold_refresh(spark, sf001).collect()) == normalized_rows(expected.collect())


def test_backfill_holds_all_rows_and_messages(spark, sf001):
    expected = sum(read_table(spark, sf001, t).count() for t in ("bronze_trips", "topic_log"))
    assert bronze_backfill(spark, sf001).count() == expected


def test_ingest_starts_over_without_its_checkpoint(spark, sf0001):
    raw, log = (read_table(spark, sf0001, t) for t in ("bronze_trips", "topic_log"))
    work = scratch_dir(spark, "lost")
    table = f"{work}/bronze"
    write_bronze(raw.select(*BRONZE_COLUMNS), table, mode="error")
    log.where("offset % 3 = 0").write.parquet(f"{work}/part")
    backfill_until_done(spark, f"{work}/part", table, f"{work}/lost")
    expected = raw.select(*BRONZE_COLUMNS).unionByName(upkeep.land_messages(log)).distinct()
    for checkpoint in ("new", "newer"):
        upkeep.restart_ingest(spark, f"{sf0001}/topic_log.parquet", table, f"{work}/{checkpoint}")
        assert normalized_rows(read_bronze(spark, table).collect()) == normalized_rows(expected.collect())
