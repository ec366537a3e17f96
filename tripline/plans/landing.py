"""Landing jobs: clean the export CSVs, publish records as messages, stream messages into the raw table,
backfill, and the SQL over the raw table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.functions import NUMBER_PATTERN
from tripline.operators.landing import land_messages
from tripline.operators.materialize import materialize
from tripline.operators.publishing import encode_json, stamp_ingestion
from tripline.schemas import BRONZE_COLUMNS, TEXT_FIELDS, TRIP_FIELDS
from tripline.sources.bronze import read_bronze, write_bronze
from tripline.sources.csvfiles import partition_name, write_csv
from tripline.sources.exportfiles import read_export_lines
from tripline.sources.exports import check_headers, export_records, header_columns, header_table
from tripline.sources.tables import read_table, scratch_dir
from tripline.sources.topic import publish, read_topic
from tripline.streaming.ingest import drain, ingest_until_idle, start_ingest

TOPIC_NAME = "driver_telemetry"
_LOG = logging.getLogger(__name__)


# ---------------------------------------------------------------- export files


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each export file's header: raw names, normalised names, and whether the set is usable."""
    return header_table(read_table(spark, data_dir, "export_lines"))


@dataclass(frozen=True)
class Exports:
    """The records of some export files: ``records`` has ``file_name``, ``line_no`` and all ``columns`` that any file
    has; ``headers`` tells which of them each file has itself."""

    records: DataFrame
    columns: list[str]
    headers: DataFrame


def clean_records(lines: DataFrame, missing: str | None = "") -> Exports:
    """Records of all export files under normalised names, after checking every header.

    Headers (one row per file) and records are written once, so checks, counts, the cleaned files and the messages do
    not each parse the export lines again.
    """
    headers = materialize(header_table(lines))
    check_headers(headers)
    columns = header_columns(headers)
    return Exports(materialize(export_records(lines, columns, missing=missing, headers=headers), "records"), columns, headers)


def write_clean_files(exports: Exports, out_dir: str) -> None:
    """One cleaned CSV per export file under ``file_name=<name>/``: its own columns in their order, header first, rows in
    line order, every value quoted so that it reads back unchanged. A large file may take several parts, each with the
    header. Files with the same columns are written together; a file without records keeps its header."""
    spark, order = exports.records.sparkSession, ["file_name", "line_no"]
    filled = exports.records.select("file_name").distinct()
    for (names,) in exports.headers.select("clean_names").distinct().collect():
        files = exports.headers.where(F.col("clean_names") == F.array(*map(F.lit, names))).select("file_name")
        rows = exports.records.join(files, "file_name", "left_semi").repartitionByRange(*order).sortWithinPartitions(*order)
        cells = [F.coalesce(name, F.lit("")).alias(name) for name in names]
        write_csv(rows.select("file_name", *cells), out_dir, mode="append", partition_by=("file_name",), quote_all=True)
        for (file,) in files.join(filled, "file_name", "left_anti").collect():
            only_header = spark.createDataFrame([], ", ".join(f"`{name}` string" for name in names))
            write_csv(only_header, f"{out_dir}/file_name={partition_name(file)}", quote_all=True)


def clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite each export CSV with snake_case header names, values untouched.

    The cleaned files go to a fresh folder; the result is the cleaned records keyed by file and line.
    """
    exports = clean_records(read_table(spark, data_dir, "export_lines"))
    write_clean_files(exports, scratch_dir(spark, "clean_csv") + "/csv")
    cells = [F.col(c) if c in exports.columns else F.lit("").alias(c) for c in TRIP_FIELDS]
    return exports.records.select("file_name", "line_no", *cells)


def clean_files(spark: SparkSession, path: str, out_dir: str) -> None:
    """Clean the export CSV files at ``path`` into the new folder ``out_dir``, as :func:`clean_csv` does for a table."""
    write_clean_files(clean_records(read_export_lines(spark, path)), out_dir)


def publish_records(
    records: DataFrame, columns: list[str], topic_location: str, session_time_zone: str = "UTC", topic: str = TOPIC_NAME, **backend: str
) -> int:
    """Stamp each record, encode it as one JSON object (NULLs kept) and publish it. Logs and returns the number
    of messages sent, and raises if it is not the number of records."""
    stamped = stamp_ingestion(records.select(*columns), session_time_zone=session_time_zone)
    sent, expected = publish(encode_json(stamped), topic_location, topic, **backend), records.count()
    if sent != expected:
        raise RuntimeError(f"published {sent} messages for {expected} records")
    _LOG.info("published %d messages to %s", sent, topic)
    return sent


def publish_files(spark: SparkSession, path: str, topic: str, backend: str = "parquet", **options: str) -> int:
    """Publish the records of the export CSV files at ``path`` and return their number. ``topic`` is a folder, or a Kafka
    topic with ``backend="kafka"``; missing cells are published as ''."""
    exports = clean_records(read_export_lines(spark, path))
    zone, name = spark.conf.get("spark.sql.session.timeZone"), topic if backend == "kafka" else TOPIC_NAME
    return publish_records(exports.records, exports.columns, topic, zone, name, backend=backend, **options)


def replay_files(
    spark: SparkSession,
    path: str,
    topic: str,
    table_path: str,
    checkpoint: str,
    clean_dir: str | None = None,
    backend: str = "parquet",
    trigger: str = "5 seconds",
    **options: str,
) -> int:
    """Publish the export CSV files at ``path`` while the ingest, started before the first message, lands them in the raw
    table. Returns the number of messages published, once all of them have landed and the ingest has stopped.

    ``topic`` is a folder, or a Kafka topic with ``backend="kafka"``. With ``clean_dir`` the cleaned files are kept there.
    Missing cells are published as ''. If publishing fails, the ingest stops between two batches; started again with the
    same checkpoint, it lands what is still on the topic.
    """
    if backend == "parquet":
        # The stream takes the topic's layout from what is there when it starts.
        publish(spark.createDataFrame([], "value binary"), topic, TOPIC_NAME)
    ingest = start_ingest(spark, topic, table_path, checkpoint, trigger=trigger, backend=backend, **options)
    try:
        if clean_dir:
            clean_files(spark, path, clean_dir)
        sent = publish_files(spark, path, topic, backend, **options)
    finally:
        drain(ingest)
    return sent


def decoded_messages(spark: SparkSession, topic_location: str, fields=TEXT_FIELDS) -> DataFrame:
    """Messages on a topic with their JSON objects decoded into the text fields."""
    landed = land_messages(read_topic(spark, topic_location))
    return landed.select(*fields)


def publish_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every cleaned export record as one stamped, keyless JSON message; the result is the
    published messages decoded. The published count is read back from the write itself and logged."""
    exports = clean_records(read_table(spark, data_dir, "export_lines"), missing=None)
    topic = scratch_dir(spark, "publish_csv") + "/topic"
    publish_records(exports.records, exports.columns, topic, spark.conf.get("spark.sql.session.timeZone"))
    return decoded_messages(spark, topic)


def csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: clean the export files, publish their records, stream them into a fresh raw table.

    The cleaned files show missing cells as ''; the messages carry them as null. The published count
    must equal the rows landed.
    """
    work = scratch_dir(spark, "csv_to_bronze")
    exports = clean_records(read_table(spark, data_dir, "export_lines"), missing=None)
    write_clean_files(exports, f"{work}/csv")
    sent = publish_records(exports.records, exports.columns, f"{work}/topic", spark.conf.get("spark.sql.session.timeZone"))
    ingest_until_idle(spark, f"{work}/topic", f"{work}/bronze", f"{work}/checkpoint", trigger="available_now")
    table = read_bronze(spark, f"{work}/bronze")
    landed = table.count()
    if landed != sent:
        raise RuntimeError(f"published {sent} messages but landed {landed} rows")
    return table


# ---------------------------------------------------------------- topic to raw table


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a fresh day-partitioned raw table with a 5-second trigger, until every
    message has landed; the result is the table."""
    work = scratch_dir(spark, "bronze_ingest")
    ingest_until_idle(spark, f"{data_dir}/topic_log.parquet", f"{work}/bronze", f"{work}/checkpoint", trigger="5 seconds")
    return read_bronze(spark, f"{work}/bronze")


def stream_ingest_progress(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Land the topic into a fresh raw table and report each micro-batch of the stream: batch id, input rows,
    rows per second and duration in milliseconds. Batches are capped at ``max_files_per_trigger`` topic files,
    as a service catching up would be."""
    from tripline.streaming.ingest import ingest_with_report

    work = scratch_dir(spark, "ingest_progress")
    return ingest_with_report(spark, f"{data_dir}/topic_log.parquet", work, max_files_per_trigger)


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land everything now on the topic into a copy of the existing raw table with a run-once trigger.

    Existing rows and partitions stay as they are; nothing is deduplicated.
    """
    from tripline.streaming.backfill import backfill_until_done

    work = scratch_dir(spark, "bronze_backfill")
    write_bronze(read_table(spark, data_dir, "bronze_trips").select(*BRONZE_COLUMNS), f"{work}/bronze", mode="error")
    backfill_until_done(spark, f"{data_dir}/topic_log.parquet", f"{work}/bronze", f"{work}/checkpoint")
    return read_bronze(spark, f"{work}/bronze")


# ---------------------------------------------------------------- SQL over the raw table

def _sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_TRIMMED_SECONDS = f"regexp_replace(trip_seconds, {_sql_literal(r'^\s+|\s+$')}, '')"

# Miles of every trip whose duration text, trimmed, reads as a number below 100 seconds.
SHORT_TRIPS_SQL = f"""
SELECT trip_miles
FROM bronze_trips
WHERE {_TRIMMED_SECONDS} RLIKE {_sql_literal(NUMBER_PATTERN)}
  AND TRY_CAST({_TRIMMED_SECONDS} AS DOUBLE) < 100
"""


def run_sql(spark: SparkSession, table: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``table`` under ``view`` and answer ``sql`` over it."""
    table.createOrReplaceTempView(view)
    return spark.sql(sql)


# How each payment type is written, with its rows and taxis.
PAYMENT_TYPES_SQL = """
SELECT payment_type, COUNT(*) AS landed_rows, COUNT(DISTINCT taxi_id) AS taxis
FROM bronze_trips
GROUP BY payment_type
"""


def query_table(spark: SparkSession, path: str, statement: str, fmt: str = "parquet") -> DataFrame:
    """Answer any SQL statement over the raw table at ``path``, which the statement calls ``bronze_trips``. An invalid
    statement fails with Spark's own error."""
    return run_sql(spark, read_bronze(spark, path, fmt), "bronze_trips", statement)


def raw_table_sql(spark: SparkSession, data_dir: str, statement: str = PAYMENT_TYPES_SQL) -> DataFrame:
    """Answer ``statement`` over the raw table, by default the rows and taxis of each payment type as written."""
    return query_table(spark, f"{data_dir}/bronze_trips.parquet", statement)


def short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles, as stored text, of every raw-table trip shorter than 100 seconds, answered in SQL."""
    return run_sql(spark, read_table(spark, data_dir, "bronze_trips"), "bronze_trips", SHORT_TRIPS_SQL)


def short_trips_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A repeatable preview: the first ``n`` short trips by trip id, then miles (NULLs last)."""
    bronze = read_table(spark, data_dir, "bronze_trips")
    kept = run_sql(spark, bronze.select("trip_id", "trip_seconds", "trip_miles"), "bronze_trips",
                   SHORT_TRIPS_SQL.replace("SELECT trip_miles", "SELECT trip_id, trip_miles"))
    top = kept.orderBy(F.col("trip_id").asc_nulls_last(), F.col("trip_miles").asc_nulls_last()).limit(n)
    order = Window.orderBy(F.col("trip_id").asc_nulls_last(), F.col("trip_miles").asc_nulls_last())
    return top.select(F.row_number().over(order).cast("int").alias("position"), "trip_id", "trip_miles")
