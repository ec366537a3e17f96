"""Streams over temporary topics: stop and restart, replay after a lost commit, backfill, monitors."""

from __future__ import annotations

import os
import random
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripline.operators.publishing import encode_json
from tripline.schemas import BRONZE_COLUMNS
from tripline.sources.bronze import read_bronze, write_bronze
from tripline.sources.tables import scratch_dir
from tripline.sources.topic import publish
from tripline.streaming.backfill import backfill_until_done
from tripline.streaming.ingest import ingest_until_idle
from tripline.streaming.monitors import counted_windows, late_day_counts, sessionize, taxi_sessions, window_counts
from tests.conftest import normalized_rows


def trips(spark, ids, stamp="2024-07-01T10:00:00+00:00"):
    # Made-up trips with only an id, a taxi and a stamp.
    rows = [(f"t{i}", f"x{i % 3}", stamp) for i in ids]
    return spark.createDataFrame(rows, "trip_id string, taxi_id string, ingestion_timestamp string")


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_restart_lands_every_message_once(spark):
    work = scratch_dir(spark, "test-restart")
    topic, table, cp = f"{work}/topic", f"{work}/bronze", f"{work}/cp"
    publish(encode_json(trips(spark, range(0, 40, 2))), topic, "t")
    ingest_until_idle(spark, topic, table, cp, trigger="available_now")
    assert read_bronze(spark, table).count() == 20
    publish(encode_json(trips(spark, range(1, 40, 2))), topic, "t")
    ingest_until_idle(spark, topic, table, cp, trigger="1 second")
    ingest_until_idle(spark, topic, table, cp, trigger="available_now")
    landed = read_bronze(spark, table)
    assert landed.count() == 40
    assert landed.select("trip_id").distinct().count() == 40

    commits = os.path.join(_local(cp), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    ingest_until_idle(spark, topic, table, cp, trigger="available_now")
    assert read_bronze(spark, table).count() == 40


def test_same_rows_published_twice_land_twice(spark):
    work = scratch_dir(spark, "test-twice")
    topic = f"{work}/topic"
    publish(encode_json(trips(spark, range(5))), topic, "t")
    publish(encode_json(trips(spark, range(5))), topic, "t")
    ingest_until_idle(spark, topic, f"{work}/bronze", f"{work}/cp", trigger="available_now")
    assert read_bronze(spark, f"{work}/bronze").count() == 10


def test_late_and_malformed_messages_land_in_their_partitions(spark):
    work = scratch_dir(spark, "test-partitions")
    topic = f"{work}/topic"
    publish(encode_json(trips(spark, [1], stamp="2024-06-11T10:00:00+00:00")), topic, "t")
    bad = spark.createDataFrame([(bytearray(b"not json"),)], "value binary")
    publish(bad, topic, "t")
    ingest_until_idle(spark, topic, f"{work}/bronze", f"{work}/cp", trigger="available_now")
    rows = read_bronze(spark, f"{work}/bronze").orderBy("trip_id").collect()
    assert [(r.trip_id, r.ingestion_year, r.ingestion_month, r.ingestion_day) for r in rows] == [
        (None, None, None, None),
        ("t1", 2024, 6, 11),
    ]
    dirs = os.listdir(_local(f"{work}/bronze"))
    assert "ingestion_year=__HIVE_DEFAULT_PARTITION__" in dirs and "ingestion_year=2024" in dirs


def test_backfill_keeps_existing_rows(spark):
    work = scratch_dir(spark, "test-backfill")
    topic, table = f"{work}/topic", f"{work}/bronze"
    existing = trips(spark, range(3)).withColumns(
        {"kafka_record_timestamp": F.current_timestamp(), "ingestion_date": F.lit(None).cast("date")}
    )
    for c in BRONZE_COLUMNS:
        if c not in existing.columns:
            existing = existing.withColumn(c, F.lit(None).cast("string" if c not in ("ingestion_year", "ingestion_month", "ingestion_day") else "int"))
    write_bronze(existing.select(*BRONZE_COLUMNS), table, mode="error")
    publish(encode_json(trips(spark, range(2))), topic, "t")
    backfill_until_done(spark, topic, table, f"{work}/cp")
    backfill_until_done(spark, topic, table, f"{work}/cp")
    assert read_bronze(spark, table).count() == 5


def test_window_counts_and_sessions_batch(spark):
    ts = ["2024-07-01 10:00:00", "2024-07-01 10:14:59", "2024-07-01 10:15:00", "2024-07-01 11:00:00", "2024-07-01 11:29:00"]
    df = spark.createDataFrame([(t, "x" if i % 2 else None) for i, t in enumerate(ts)], "t string, trip_id string")
    df = df.select(F.col("t").cast("timestamp").alias("kafka_record_timestamp"), "trip_id")
    got = sorted((str(r.window_start), r.messages, r.trips) for r in window_counts(df).collect())
    assert got == [("2024-07-01 10:00:00", 2, 1), ("2024-07-01 10:15:00", 1, 0), ("2024-07-01 11:00:00", 1, 1),
                   ("2024-07-01 11:15:00", 1, 0)]
    events = df.select(F.lit("taxi").alias("taxi_id"), F.col("kafka_record_timestamp").alias("ts"))
    sessions = sorted((str(r.session_start), r.messages) for r in sessionize(events).collect())
    assert sessions == [("2024-07-01 10:00:00", 3), ("2024-07-01 11:00:00", 2)]


def test_kafka_backend_is_wired_to_the_kafka_source(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from tripline.sources.topic import read_topic_stream

    # Without the connector on the classpath Spark must fail on the kafka format itself.
    with pytest.raises(AnalysisException) as err:
        read_topic_stream(spark, "driver_telemetry", backend="kafka", max_per_trigger=1000, **{"kafka.bootstrap.servers": "localhost:9092"})
    assert "kafka" in str(err.value).lower()


def _arrivals(spark, batches):
    """A topic of made-up messages (taxi, record time, stamp), one file per micro-batch in the order given."""
    topic = scratch_dir(spark, "test-arrivals")
    for rows in batches:
        df = spark.createDataFrame(rows, "taxi_id string, timestamp string, ingestion_timestamp string").coalesce(1)
        value = F.to_json(F.struct("taxi_id", "ingestion_timestamp", F.col("taxi_id").alias("trip_id"))).cast("binary")
        df.select(value.alias("value"), F.col("timestamp").cast("timestamp").alias("timestamp")).write.mode("append").parquet(topic)
        time.sleep(1.1)  # the stream takes files by their time
    return topic


def test_late_messages_correct_windows_and_sessions_in_any_order(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["x", "x", "x", "y", ""]), f"2024-07-0{rng.randrange(1, 4)} {rng.randrange(24):02d}:{rng.randrange(60):02d}:00", None)
        for _ in range(120)
    ] + [("x", "2024-07-01 23:50:00", None), ("x", "2024-07-02 00:10:00", None)]
    events = spark.createDataFrame(rows, "taxi_id string, t string, s string").select(
        "taxi_id", F.col("t").cast("timestamp").alias("kafka_record_timestamp"), F.col("taxi_id").alias("trip_id")
    )
    windows = normalized_rows(window_counts(events).collect())
    sessions = []
    for taxi in ("x", "y"):
        last = None
        for t in sorted(datetime.fromisoformat(r[1]) for r in rows if r[0] == taxi):
            if last is None or t >= last + timedelta(minutes=30):
                sessions.append([taxi, t, None, 0])
            last = t
            sessions[-1][2:] = [t + timedelta(minutes=30), sessions[-1][3] + 1]
    sessions = normalized_rows(sessions)
    plain = sessionize(events.where("taxi_id <> ''").select("taxi_id", F.col("kafka_record_timestamp").alias("ts")))
    assert normalized_rows(plain.collect()) == sessions
    for parts in (1, 3):
        rng.shuffle(rows)
        topic, work = _arrivals(spark, [rows[i::parts] for i in range(parts)]), scratch_dir(spark, "test-monitors")
        assert normalized_rows(counted_windows(spark, topic, f"{work}/w", max_per_trigger=1).collect()) == windows
        assert normalized_rows(taxi_sessions(spark, topic, f"{work}/s", max_per_trigger=1).collect()) == sessions
        assert normalized_rows(taxi_sessions(spark, topic, f"{work}/s", max_per_trigger=1).collect()) == sessions


def test_messages_that_come_after_their_day_closed_are_late(spark):
    day = "2024-07-01T10:00:00+00:00"
    times = ["2024-07-01 10:00:01", "2024-07-02 00:59:00", "2024-07-02 01:00:01", "2024-07-05 00:00:00"]
    topic = _arrivals(spark, [[("a", t, day)] for t in times] + [[("a", "2024-07-05 00:00:00", "no stamp")]])
    rows = late_day_counts(spark, topic, scratch_dir(spark, "test-late"), max_per_trigger=2).collect()
    assert [(str(r.day), r.messages, r.late) for r in rows] == [("2024-07-01", 2, 2)]


def test_a_trip_published_again_much_later_appears_once(spark):
    from tripline.streaming.monitors import TRIP_SEEN, dedup_trips, insert_new_trips

    work = scratch_dir(spark, "test-dedup")
    topic = f"{work}/topic"
    publish(encode_json(trips(spark, [1, 2, 2])), topic, "t")
    dedup_trips(spark, topic, work)
    publish(encode_json(trips(spark, [2, 3])), topic, "t")
    assert sorted(r.trip_id for r in dedup_trips(spark, topic, work).collect()) == ["t1", "t2", "t3"]

    # Made-up arrivals: 90 days after the first, and one 40 days before it.
    table = f"{work}/direct"
    spark.createDataFrame([], TRIP_SEEN).write.parquet(table)
    for day, name in (("2024-03-01", "a"), ("2024-05-30", "a"), ("2024-01-21", "b"), ("2024-01-21", "b")):
        batch = spark.createDataFrame([(name, day)], "trip_id string, t string")
        insert_new_trips(batch.select("trip_id", F.col("t").cast("timestamp").alias("timestamp")), table)
    assert sorted((r.trip_id, str(r.timestamp.date())) for r in spark.read.parquet(table).collect()) == [
        ("a", "2024-03-01"), ("b", "2024-01-21")]


def test_every_batch_is_reported_beyond_the_progress_history(spark):
    from tripline.streaming.ingest import ingest_with_report

    work = scratch_dir(spark, "test-report")
    for i in range(5):
        publish(encode_json(trips(spark, range(i + 1)).coalesce(1)), f"{work}/topic", "t")
    before = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        rows = ingest_with_report(spark, f"{work}/topic", work, max_per_trigger=1).collect()
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", before)
    assert sorted(r.input_rows for r in rows) == [1, 2, 3, 4, 5]
    assert read_bronze(spark, f"{work}/bronze").count() == 15


def test_reported_batches_read_each_message_once(spark, monkeypatch):
    from tripline.streaming import ingest

    work, read = scratch_dir(spark, "test-report"), spark.sparkContext.accumulator(0)
    for i in range(2):
        publish(encode_json(trips(spark, range(10 * i, 10 * i + 10)).coalesce(1)), f"{work}/topic", "t")

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    land = ingest.land_messages
    monkeypatch.setattr(ingest, "land_messages", lambda messages: land(messages.mapInArrow(counted, messages.schema)))
    rows = ingest.ingest_with_report(spark, f"{work}/topic", work, max_per_trigger=1).collect()
    assert sorted(r.input_rows for r in rows) == [10, 10]
    assert read.value == 20
