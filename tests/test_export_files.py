"""Export CSV files at a path: numbered lines, cleaned copies, and a replay next to the running ingest."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tripline.plans.landing import clean_files, query_table, raw_table_sql, replay_files
from tripline.sources.bronze import read_bronze
from tripline.sources.exportfiles import read_export_lines

# Made-up exports: other columns per file, a quoted cell over several lines, blank lines, a file with only a header.
FILES = {
    "a.csv": 'Trip ID,Company,Fare\nt1,"Elm\nand ""Oak""\n\nCab",1\n\nt2,"x, y",\nt3\n' + "".join(f"n{i},c,{i}\n" for i in range(40)),
    "b 1%.csv": "﻿Fare ($),Trip_ID\r\n5,u1\r\n6,u2\r\n",
    "header.csv": "Trip ID,Tips\n",
}


@pytest.fixture
def folder(tmp_path):
    os.makedirs(tmp_path / "exports")
    for name, text in FILES.items():
        (tmp_path / "exports" / name).write_text(text, encoding="utf-8", newline="")
    return tmp_path


def _expected() -> dict[str, list[list[str]]]:
    out = {}
    for name, text in FILES.items():
        header, *rows = [r for r in csv.reader(text.replace("\r\n", "\n").splitlines(keepends=True)) if r]
        out[name] = [(r + [""] * len(header))[: len(header)] for r in rows]
    return out


@pytest.mark.parametrize("split", ["128m", "40b"])
def test_lines_are_numbered_whatever_the_splits(spark, folder, split):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines = {(r.file_name, r.line_no): r.line for r in read_export_lines(spark, str(folder / "exports")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert lines["a.csv", 1] == "Trip ID,Company,Fare" and lines["a.csv", 2] == 't1,"Elm\nand ""Oak""\n\nCab",1'
    assert lines["a.csv", 6] == "" and lines["a.csv", 7] == 't2,"x, y",' and lines["a.csv", 48] == "n39,c,39"
    assert lines["b 1%.csv", 2] == "5,u1" and len(lines) == 45 + 3 + 1


def test_each_cleaned_file_has_its_own_columns_in_line_order(spark, folder):
    clean_files(spark, str(folder / "exports"), str(folder / "clean"))
    names = {"a.csv": ["trip_id", "company", "fare"], "b 1%.csv": ["fare", "trip_id"], "header.csv": ["trip_id", "tips"]}
    for name, rows in _expected().items():
        parts = sorted((folder / "clean" / f"file_name={name.replace('%', '%25')}").glob("part-*.csv"))
        got = []
        for part in parts:
            with open(part, encoding="utf-8", newline="") as lines:
                header, *cells = csv.reader(lines)
            assert header == names[name]
            got += cells
        assert got == rows and parts


def test_replay_lands_every_record_once(spark, folder):
    args = [f"{folder}/{name}" for name in ("exports", "topic", "bronze", "checkpoint")]
    sent = replay_files(spark, *args, trigger="1 second")
    table = read_bronze(spark, args[2])
    records = [(r[0], r[1], r[2]) for r in _expected()["a.csv"]] + [(r[1], "", r[0]) for r in _expected()["b 1%.csv"]]
    assert sorted(map(tuple, table.select("trip_id", "company", "fare").collect())) == sorted(records) and sent == len(records)
    assert table.where("ingestion_date is null or kafka_record_timestamp is null").count() == 0
    replay_files(spark, *args, trigger="1 second")
    assert read_bronze(spark, args[2]).count() == 2 * sent


def test_replay_that_fails_leaves_no_running_ingest(spark, folder):
    (folder / "exports" / "bad.csv").write_text("Trip ID,trip-id\n1,2\n")
    with pytest.raises(ValueError, match="colliding"):
        replay_files(spark, *[f"{folder}/{name}" for name in ("exports", "topic", "bronze", "checkpoint")])
    assert not spark.streams.active


def test_any_statement_over_a_raw_table(spark, sf001):
    rows = raw_table_sql(spark, sf001)
    assert rows.agg(F.sum("landed_rows")).first()[0] == spark.read.parquet(f"{sf001}/bronze_trips.parquet").count()
    path = f"{sf001}/bronze_trips.parquet"
    assert query_table(spark, path, "SELECT 1 + count(*) * 0 AS one FROM bronze_trips").collect()[0].one == 1
    with pytest.raises(AnalysisException, match="no_such_column"):
        query_table(spark, path, "SELECT no_such_column FROM bronze_trips")
