"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripline.functions import (
    company_key,
    normalize_name,
    parse_trip_time,
    payment_key,
    read_double,
    read_whole,
    split_csv_cells,
    stamp_date,
    utc_iso_stamp,
)
from tripline.functions.payloads import bad_message_reason, stamp_class, utc_date


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_csv_cells(spark):
    lines = ['1,,""', '1,"x ""y"", z",3', "1,2", "1,2,3,4", "007,NA,60", ",", ",b", "a,", ' a , b ', '""""']
    got = one_col(spark, lines, split_csv_cells)
    assert got == [
        ["1", "", ""],
        ["1", 'x "y", z', "3"],
        ["1", "2"],
        ["1", "2", "3", "4"],
        ["007", "NA", "60"],
        ["", ""],
        ["", "b"],
        ["a", ""],
        [" a ", " b "],
        ['"'],
    ]


def test_read_double(spark):
    values = ["60", "60.0", "99.9", "100", " 42 ", "1e1", "-5", "+3.", ".5", "NaN", "Infinity", "-Infinity",
              "", "abc", "1,200", "$5", "5d", "1_0", None]
    got = one_col(spark, values, read_double)
    assert got == [60.0, 60.0, 99.9, 100.0, 42.0, 10.0, -5.0, 3.0, 0.5, None, None, None,
                   None, None, None, None, None, None, None]


def test_read_whole(spark):
    got = one_col(spark, ["540", "540.0", "540.5", " 7 ", "1e3", "1e30", "x", None], read_whole)
    assert got == [540, 540, None, 7, 1000, None, None, None]


@pytest.mark.parametrize(
    "raw,clean",
    [
        ("Trip ID", "trip_id"),
        ("Dropoff Centroid  Location", "dropoff_centroid_location"),
        ("Fare ($)", "fare"),
        ("TripMiles", "tripmiles"),
        ("a_ b", "a__b"),
        ("Año", "año"),
        ("2nd-Leg", "2nd_leg"),
        ("﻿\"Trip ID\"", "trip_id"),
        ("  Pickup Community Area ", "pickup_community_area"),
        ("###", ""),
    ],
)
def test_normalize_name(spark, raw, clean):
    assert one_col(spark, [raw], normalize_name) == [clean]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12), min_size=1, max_size=8))
def test_normalize_name_is_idempotent(spark, names):
    once = one_col(spark, names, normalize_name)
    twice = one_col(spark, once, normalize_name)
    assert once == twice
    for n in once:
        assert not n.startswith("_") and not n.endswith("_")
        assert not re.search(r"\s", n)


def test_company_and_payment_keys(spark):
    companies = ["  Acme  Cab ", "ACME CAB", "acme\tcab", "Ñandú", "ÑANDÚ", "", "   ", None]
    assert one_col(spark, companies, company_key) == ["ACME CAB", "ACME CAB", "ACME CAB", "ÑANDÚ", "ÑANDÚ", None, None, None]
    payments = [" Credit Card", "CASH ", "", None]
    assert one_col(spark, payments, payment_key) == ["credit card", "cash", None, None]


def test_stamp_date(spark):
    stamps = [
        "2024-01-31T23:59:59.123456+00:00",
        "2024-01-31T23:59:59+00:00",
        "2024-01-31T23:30:00-06:00",
        "2024-01-31 10:00:00",
        "2024-01-31",
        "2024-02-30T00:00:00+00:00",
        "20240131",
        "",
        "junk",
        None,
    ]
    assert one_col(spark, stamps, stamp_date) == [
        date(2024, 1, 31), date(2024, 1, 31), date(2024, 1, 31), date(2024, 1, 31), date(2024, 1, 31),
        None, None, None, None, None,
    ]


def test_stamp_date_strict_raises(spark):
    df = spark.createDataFrame([("junk",)], "v string")
    with pytest.raises(Exception):
        df.select(stamp_date("v", strict=True)).collect()


def test_parse_trip_time(spark):
    texts = ["05/26/2024 06:30:00 PM", "12/25/2023 12:30:00 AM", "12/25/2023 12:30:00 PM",
             "2023-08-18T17:15:00.000", "13/40/2024 06:30:00 PM", "05/26/2024 13:30:00 PM",
             "2024-03-10 02:30:00", "", None]
    assert one_col(spark, texts, parse_trip_time) == [
        datetime(2024, 5, 26, 18, 30), datetime(2023, 12, 25, 0, 30), datetime(2023, 12, 25, 12, 30),
        datetime(2023, 8, 18, 17, 15), None, None, None, None, None,
    ]


def test_utc_iso_stamp_format(spark):
    clock = F.lit("2024-07-01 12:00:00.5").cast("timestamp")
    got = spark.range(1).select(utc_iso_stamp(clock)).first()[0]
    assert got == "2024-07-01T12:00:00.500000+00:00"


def test_utc_iso_stamp_in_another_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        clock = F.lit("2024-07-01T12:00:00+00:00").cast("timestamp")
        got = spark.range(1).select(utc_iso_stamp(clock, "America/Chicago")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == "2024-07-01T12:00:00.000000+00:00"


def test_bad_message_reason(spark):
    # Made-up payloads covering each reason.
    values = [
        None,
        b"",
        b"not json",
        b'{"trip_id": "abc", "fare":',
        b'[{"trip_id": "abc"}]',
        b"null",
        b'"just text"',
        b'{"taxi_id": "x"}',
        b'{"trip_id": ""}',
        b'{"trip_id": ["abc"]}',
        b'{"Trip_ID": "abc"}',
        b'{"trip_id": null}',
        b'{"trip_id": 12}',
        b'{"trip_id": "abc"}',
        b'{"trip_id": "abc", "nested": {"trip_id": 1}}',
    ]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in values], "v binary")
    got = [r[0] for r in df.select(bad_message_reason("v")).collect()]
    assert got == [
        "null_value", "empty_value", "not_json", "not_json", "not_object", "not_object", "not_object",
        "missing_trip_id", "missing_trip_id", "missing_trip_id", "missing_trip_id", "missing_trip_id",
        "missing_trip_id", None, None,
    ]


def test_stamp_class(spark):
    stamps = [None, "", "  ", "2024-07-01T10:00:00.123+00:00", "2024-07-01T10:00:00Z", "2024-07-01T10:00:00+00:00",
              "2024-07-01T10:00:00.5-05:00", "2024-07-01T10:00:00-05:00", "2024-07-01 10:00:00", "07/01/2024",
              "2024-07-01T10:00:00.1234567+00:00"]
    assert one_col(spark, stamps, stamp_class) == [
        "null", "empty", "empty", "utc_fraction", "utc_whole", "utc_whole", "offset", "offset", "other", "other", "other",
    ]


def test_utc_date_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = spark.range(1).select(utc_date(F.lit("2024-07-01T23:30:00+00:00").cast("timestamp"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == date(2024, 7, 1)
