"""Export parsing, publishing, landing and CSV round trips on rows built here."""

from __future__ import annotations

import csv
import io
import uuid

import pytest
from pyspark.sql import functions as F

from tripline.operators.landing import land_messages
from tripline.operators.publishing import encode_json, stamp_ingestion
from tripline.plans.landing import clean_records, publish_records, write_clean_files
from tripline.schemas import BRONZE_COLUMNS, TEXT_FIELDS
from tripline.sources.csvfiles import read_csv, write_csv
from tripline.sources.exports import check_headers, export_records, header_table
from tripline.sources.tables import scratch_dir
from tripline.sources.topic import publish, read_topic


def lines_df(spark, files: dict[str, list[str]]):
    rows, i = [], 0
    for name, lines in files.items():
        for n, line in enumerate(lines, start=1):
            rows.append((i, name, n, line))
            i += 1
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_export_records_short_surplus_blank_and_quoted(spark):
    lines = lines_df(
        spark,
        {
            "a.csv": ["﻿\"Trip ID\",Fare ($),Company", "t1,12.50,\"North, \"\"Star\"\" Taxi\"", "t2,", "", "t3,1,x,surplus", "t3,1,x,surplus"],
            "b.csv": ["company,trip_id", "Año Taxi,t4"],
        },
    )
    recs = export_records(lines, ["trip_id", "fare", "company"], missing="")
    got = sorted(tuple(r) for r in recs.collect())
    assert got == [
        ("a.csv", 2, "t1", "12.50", 'North, "Star" Taxi'),
        ("a.csv", 3, "t2", "", ""),
        ("a.csv", 5, "t3", "1", "x"),
        ("a.csv", 6, "t3", "1", "x"),
        ("b.csv", 2, "t4", "", "Año Taxi"),
    ]
    nulls = export_records(lines, ["trip_id", "fare", "company"], missing=None)
    assert sorted(tuple(r) for r in nulls.collect())[1] == ("a.csv", 3, "t2", "", None)


def test_header_checks(spark):
    good = header_table(lines_df(spark, {"a.csv": ["Trip ID,Fare ($)", "x,1"]}))
    assert good.first().clean_names == ["trip_id", "fare"]
    check_headers(good)
    bad = header_table(lines_df(spark, {"a.csv": ["Trip ID,trip-id", "x,1"], "b.csv": ["###,fare", "1,2"]}))
    assert [r.ok for r in bad.orderBy("file_name").collect()] == [False, False]
    with pytest.raises(ValueError):
        check_headers(bad)


def test_clean_csv_files_read_back_unchanged(spark):
    # Made-up export lines with quoting, commas, non-ASCII text and a short row.
    lines = lines_df(spark, {"x.csv": ["Trip ID,Company,Fare", 't1,"Elm, ""Oak"" Cab",  12.5 ', "t2,Año,", "t3"]})
    exports = clean_records(lines, missing="")
    out = scratch_dir(spark, "test-clean") + "/csv"
    write_clean_files(exports, out)
    back = read_csv(spark, f"{out}/file_name=x.csv", "trip_id string, company string, fare string")
    assert sorted(tuple(r) for r in back.collect()) == [
        ("t1", 'Elm, "Oak" Cab', "  12.5 "),
        ("t2", "Año", ""),
        ("t3", "", ""),
    ]
    text = spark.read.text(f"{out}/file_name=x.csv").collect()
    parsed = list(csv.reader(io.StringIO("\n".join(r.value for r in text))))
    assert parsed[0] == ["trip_id", "company", "fare"]


def test_publish_and_land_round_trip(spark):
    rows = [("t1", None, "Año \"Taxi\""), ("t2", "", "x")]
    df = spark.createDataFrame(rows, "trip_id string, taxi_id string, company string")
    topic = scratch_dir(spark, "test-topic") + "/topic"
    sent = publish(encode_json(stamp_ingestion(df)), topic, "t")
    assert sent == 2
    landed = land_messages(read_topic(spark, topic))
    assert landed.columns == list(BRONZE_COLUMNS)
    got = sorted(landed.select("trip_id", "taxi_id", "company", "ingestion_timestamp", "ingestion_date").collect())
    assert [(r.trip_id, r.taxi_id, r.company) for r in got] == [("t1", None, 'Año "Taxi"'), ("t2", "", "x")]
    assert all(r.ingestion_timestamp.endswith("+00:00") and r.ingestion_date is not None for r in got)


def test_publish_records_counts(spark):
    lines = lines_df(spark, {"x.csv": ["Trip ID,Fare", "t1,1", "", "t1,1"]})
    exports = clean_records(lines, missing=None)
    topic = scratch_dir(spark, "test-publish") + "/topic"
    assert publish_records(exports.records, exports.columns, topic) == 2
    assert read_topic(spark, topic).count() == 2


def test_land_messages_payload_cases(spark):
    # Made-up message payloads: odd keys, numbers, nesting, duplicates and broken JSON.
    payloads = [
        b'{"trip_id":"1","x":2}',
        b'{"trip_id":12.50,"company":{"k": [1, 2]}}',
        b'{"TRIP_ID":"1"}',
        b'{"trip_id":"1","trip_id":"2"}',
        b"not json",
        b'[{"trip_id":"1"}]',
        b'{"trip_id":"1","company":',
        b"",
        None,
    ]
    rows = [(bytearray(p) if p is not None else None, 1, i, None) for i, p in enumerate(payloads)]
    msgs = spark.createDataFrame(rows, "value binary, partition int, offset bigint, key binary").withColumn(
        "timestamp", F.lit("2024-07-01T00:00:00Z").cast("timestamp")
    )
    got = [(r.trip_id, r.company) for r in land_messages(msgs, keep=("offset",)).orderBy("offset").collect()]
    assert got == [("1", None), ("12.5", '{"k":[1,2]}'), (None, None), ("2", None), (None, None), (None, None),
                   (None, None), (None, None), (None, None)]


def test_csv_folder_round_trip_keeps_nulls_empties_and_microseconds(spark):
    from datetime import datetime

    schema = "s string, d double, n bigint, t timestamp_ntz"
    rows = [("", 1.25, 3, datetime(2024, 1, 1, 10, 0, 0, 123456)), (None, None, None, None),
            ('Elm, "Oak" Año', -0.5, -7, datetime(2023, 5, 5)), ("  padded  ", 1e300, 0, None)]
    df = spark.createDataFrame(rows, schema)
    path = scratch_dir(spark, f"test-csv-{uuid.uuid4().hex[:6]}") + "/csv"
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_landed_columns_are_the_raw_layout(spark):
    msgs = spark.createDataFrame([(bytearray(b'{"trip_id":"a"}'),)], "value binary").withColumn(
        "timestamp", F.current_timestamp()
    )
    landed = land_messages(msgs)
    assert landed.columns[: len(TEXT_FIELDS)] == list(TEXT_FIELDS)
    assert dict(landed.dtypes)["ingestion_year"] == "int"


def test_column_operators(spark):
    from tripline.operators.columns import normalize_columns, numeric_filter, preview, project_columns

    df = spark.createDataFrame([("60", "1.5"), (" 99.9 ", "x"), ("100", "2"), ("abc", "3"), (None, "4"), ("NaN", "5"), ("-5", "6")],
                               "`Trip Seconds` string, `Trip Miles` string")
    norm = normalize_columns(df)
    assert norm.columns == ["trip_seconds", "trip_miles"]
    kept = numeric_filter(norm, "trip_seconds", 100)
    assert sorted(r.trip_miles for r in project_columns(kept, "trip_miles").collect()) == ["1.5", "6", "x"]
    assert [r.trip_miles for r in preview(norm, 2, ["trip_miles"]).collect()] == ["1.5", "2"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`Trip ID` int, `trip-id` int"))
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1,)], "`###` int"))


def test_read_raw_csv(spark, tmp_path):
    from tripline.sources.csvfiles import read_raw_csv

    # Made-up CSV text with quotes, an empty cell, a short row and a surplus cell.
    path = tmp_path / "trips.csv"
    path.write_text('a,b,c\n1,,""\n1,"x ""y"", z",3\n1,2\n1,2,3,4\n', encoding="utf-8")
    rows = [tuple(r) for r in read_raw_csv(spark, str(path)).collect()]
    assert rows == [("1", "", ""), ("1", 'x "y", z', "3"), ("1", "2", ""), ("1", "2", "3")]


def test_exported_trips_keep_line_breaks(spark, tmp_path):
    from tripline.plans.audits import export_typed_csv
    from tripline.plans.trips import cleaned

    # Made-up company names with line breaks, quotes and backslashes.
    rows = spark.createDataFrame([("t1", 'A\nB "x"', ""), ("t2", "C\r\nD\\", None), ("t3", "\n", "y")], "trip_id string, company string, payment_type string")
    extra = {c: F.lit(None).cast("string") for c in TEXT_FIELDS if c not in rows.columns}
    raw = rows.withColumns(extra).withColumn("kafka_record_timestamp", F.lit("2024-07-01").cast("timestamp"))
    raw.write.parquet(f"{tmp_path}/bronze_trips.parquet")
    assert sorted(map(str, export_typed_csv(spark, str(tmp_path)).collect())) == sorted(map(str, cleaned(spark, str(tmp_path)).collect()))
