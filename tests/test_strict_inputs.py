"""Inputs that look right at first sight: text after JSON, line breaks after ids, huge numbers, long cells."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripline.functions.csvline import split_csv_cells
from tripline.functions.numbers import read_double, read_whole
from tripline.functions.payloads import TRIP_ID_PATTERN, bad_message_reason
from tripline.operators.landing import parse_payload


def test_only_whole_json_lands(spark):
    """The payloads are deliberately corrupted for the test."""
    good = ['{"trip_id":"x"}', ' {"trip_id":"x"}\n', '{"trip_id":"x","note":"}]"}']
    bad = ['{"trip_id":"x"} trailing', "{'trip_id':'x'}", '{"trip_id":"x"}{"trip_id":"y"}', '{"trip_id":"x"},{}', "NaN", '{"trip_id":"x"']
    rows = spark.createDataFrame([(t,) for t in good + bad], "json_payload string").withColumn("kafka_record_timestamp", F.current_timestamp())
    landed = parse_payload(rows, keep=["json_payload"])
    got = landed.select("json_payload", "data.trip_id", bad_message_reason(F.col("json_payload").cast("binary")).alias("why")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == {t: ("x", None) for t in good} | {t: (None, "not_json") for t in bad}


def test_numbers_keep_their_value(spark):
    texts = ["1e400", "-1e400", "9007199254740993", "540.0", "540.5", "12\n", "99999999999999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(read_double("t"), read_whole("t")).collect()
    assert [r[1] for r in rows] == [None, None, 9007199254740993, 540, None, 12, None]
    assert rows[0][0] is None and rows[1][0] is None


def test_a_line_break_is_no_part_of_an_id(spark):
    ids = spark.createDataFrame([("a" * 40,), ("a" * 40 + "\n",)], "t string")
    assert [r[0] for r in ids.select(F.col("t").rlike(TRIP_ID_PATTERN)).collect()] == [True, False]


def test_long_quoted_cells(spark):
    line = "1,\"" + "x" * 20_000 + "\",\"" + '""' * 20_000 + "\",2"
    cells = spark.createDataFrame([(line,)], "t string").select(split_csv_cells("t")).first()[0]
    assert cells == ["1", "x" * 20_000, '"' * 20_000, "2"]
