"""Data-quality audits of the topic, the export files and the raw table, and table maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import NUMBER_PATTERN, parse_trip_time, strip_ws
from tripline.functions.payloads import (
    ISO_STAMP,
    TAXI_ID_PATTERN,
    TRIP_ID_PATTERN,
    bad_message_reason,
    is_json,
    json_keys,
    payload_text,
    stamp_class,
    utc_date,
)
from tripline.operators.materialize import materialize
from tripline.operators.landing import land_messages
from tripline.operators.ordering import nearest_rank
from tripline.operators.publishing import encode_json
from tripline.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, PARTITION_COLUMNS, SILVER_COLUMNS, TEXT_FIELDS, TRIP_FIELDS
from tripline.sources.csvfiles import read_csv, write_csv
from tripline.sources.exports import check_headers, export_records, header_columns, header_table
from tripline.sources.tables import read_table, scratch_dir
from tripline.sources.topic import publish, read_topic, read_topic_stream
from tripline.sources.versioned import commit_version, read_version

# Cells the export scan treats as missing, besides the empty cell.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def landed_topic(spark: SparkSession, data_dir: str, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Topic messages landed as the ingest stream lands them, with envelope columns kept."""
    return land_messages(read_table(spark, data_dir, "topic_log"), keep=keep)


# ---------------------------------------------------------------- topic audits


def stamp_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per ingestion-stamp format class, with the smallest stamp of each class."""
    landed = landed_topic(spark, data_dir, keep=())
    return landed.groupBy(stamp_class("ingestion_timestamp").alias("stamp_class")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("ingestion_timestamp").alias("example")
    )


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct top-level JSON keys over the topic's object payloads, with how many messages carry each."""
    text = payload_text("value")
    msgs = read_table(spark, data_dir, "topic_log").select(F.col("value").cast("string").alias("raw"), text.alias("text"))
    objects = msgs.where(is_json(F.col("raw"))).select(F.array_distinct(json_keys(F.col("raw"))).alias("keys"))
    keys = objects.where(F.col("keys").isNotNull()).select(F.explode("keys").alias("key_name"))
    counts = keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("messages"))
    return counts.withColumn("known", F.col("key_name").isin(*TEXT_FIELDS))


def id_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose trip id is not 40 lower-case hex digits or whose taxi id is not 128."""
    landed = landed_topic(spark, data_dir, keep=("partition", "offset"))
    bad_trip = F.col("trip_id").isNotNull() & ~F.col("trip_id").rlike(TRIP_ID_PATTERN)
    bad_taxi = F.col("taxi_id").isNotNull() & (F.col("taxi_id") != "") & ~F.col("taxi_id").rlike(TAXI_ID_PATTERN)
    flagged = landed.select("partition", "offset", "trip_id", "taxi_id", bad_trip.alias("bad_trip_id"), bad_taxi.alias("bad_taxi_id"))
    return flagged.where(F.col("bad_trip_id") | F.col("bad_taxi_id"))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose stamp names a day before the UTC day they reached the topic."""
    landed = landed_topic(spark, data_dir)
    dated = landed.select(
        "partition",
        "offset",
        "trip_id",
        "ingestion_date",
        utc_date("timestamp").alias("record_date"),
    ).withColumn("days_late", F.datediff("record_date", "ingestion_date"))
    return dated.where(F.col("ingestion_date").isNotNull() & (F.col("days_late") >= 1))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC record day: messages with a readable ISO stamp and their publish-to-topic lag percentiles."""
    landed = landed_topic(spark, data_dir, keep=("timestamp",))
    stamp = F.col("ingestion_timestamp")
    readable = landed.where(stamp.rlike(ISO_STAMP))
    lag = F.unix_micros("timestamp") - F.unix_micros(stamp.try_cast("timestamp"))
    lags = readable.select(utc_date("timestamp").alias("record_date"), lag.alias("lag_us"))
    q = nearest_rank(lags, ["record_date"], "lag_us", {"p50_lag_us": 0.5, "p99_lag_us": 0.99})
    return q.select("record_date", F.col("n").alias("messages"), "p50_lag_us", "p99_lag_us", F.col("max").alias("max_lag_us"))


def topic_bronze_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips on the topic that the raw table already holds, with message and row counts."""
    topic = landed_topic(spark, data_dir, keep=()).where(F.col("trip_id").isNotNull())
    t = topic.groupBy("trip_id").agg(F.count(F.lit(1)).alias("topic_messages"))
    bronze = read_table(spark, data_dir, "bronze_trips").where(F.col("trip_id").isNotNull())
    b = bronze.groupBy("trip_id").agg(F.count(F.lit(1)).alias("bronze_rows"))
    return t.join(b, "trip_id")


def quarantine_rows(messages: DataFrame) -> DataFrame:
    """Messages without a usable trip, with the reason and the payload as text."""
    tagged = messages.select(
        "partition", "offset", "timestamp", payload_text("value").alias("payload"), bad_message_reason("value").alias("reason")
    )
    return tagged.where(F.col("reason").isNotNull())


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into two tables: messages without a usable trip (with the reason) into a
    quarantine table, all others landed into the raw table. The result is the quarantine table."""
    from tripline.sources.bronze import start_bronze_stream
    from tripline.streaming.ingest import drain

    work = scratch_dir(spark, "quarantine")
    topic = f"{data_dir}/topic_log.parquet"
    stream = read_topic_stream(spark, topic)
    bad = quarantine_rows(stream)
    q_bad = (
        bad.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{work}/checkpoint_quarantine")
        .trigger(availableNow=True)
        .start(f"{work}/quarantine")
    )
    good = land_messages(read_topic_stream(spark, topic).where(bad_message_reason("value").isNull()))
    q_good = start_bronze_stream(good, f"{work}/bronze", f"{work}/checkpoint_bronze", trigger="available_now")
    for q in (q_bad, q_good):
        q.awaitTermination()
        drain(q)
    return spark.read.parquet(f"{work}/quarantine").select("partition", "offset", "timestamp", "payload", "reason")


# ---------------------------------------------------------------- export audits


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type per export column over all records, after blanking missing-value tokens."""
    lines = read_table(spark, data_dir, "export_lines")
    headers = materialize(header_table(lines))
    check_headers(headers)
    columns = header_columns(headers)
    records = export_records(lines, columns, missing=None, headers=headers)
    cells = records.unpivot([], columns, "column_name", "cell")
    cell = F.when(F.col("cell").isNotNull() & (F.col("cell") != "") & ~F.col("cell").isin(*MISSING_TOKENS), F.col("cell"))
    cells = cells.select("column_name", cell.alias("cell"))
    present = F.col("cell").isNotNull()
    is_int = F.col("cell").rlike(r"^[+-]?[0-9]+$") & F.col("cell").try_cast("bigint").isNotNull()
    is_num = F.col("cell").rlike(NUMBER_PATTERN)
    is_bool = F.col("cell").isin("true", "false")
    agg = cells.groupBy("column_name").agg(
        F.count(F.when(~present, 1)).alias("null_cells"),
        F.count(F.when(present, 1)).alias("filled"),
        F.bool_and(F.when(present, is_int)).alias("all_int"),
        F.bool_and(F.when(present, is_num)).alias("all_num"),
        F.bool_and(F.when(present, is_bool)).alias("all_bool"),
    )
    inferred = (
        F.when(F.col("filled") == 0, "string")
        .when(F.col("all_int"), "bigint")
        .when(F.col("all_num"), "double")
        .when(F.col("all_bool"), "boolean")
        .otherwise("string")
    )
    return agg.select("column_name", inferred.alias("inferred_type"), "null_cells")


# ---------------------------------------------------------------- raw-table audits


def bronze_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct trips and malformed rows per ingestion-day partition."""
    b = read_table(spark, data_dir, "bronze_trips")
    return b.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trip_id").alias("trips"),
        F.count(F.when(F.col("trip_id").isNull(), 1)).alias("malformed"),
    )


def duplicate_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids landed more than once: rows, distinct stamps and distinct versions of the other fields."""
    b = read_table(spark, data_dir, "bronze_trips").where(F.col("trip_id").isNotNull())
    others = [c for c in TRIP_FIELDS if c != "trip_id"]
    version = F.to_json(F.array(*[F.col(c) for c in others]))
    # The ids alone tell which trips repeat; only those trips' rows are then read in full and compared.
    repeated = materialize(b.groupBy("trip_id").agg(F.count(F.lit(1)).alias("rows")).where("rows >= 2"), "repeated_trips")
    versions = b.join(repeated, "trip_id", "left_semi").groupBy("trip_id").agg(
        F.count_distinct("ingestion_timestamp").alias("stamps"), F.count_distinct(version).alias("versions")
    )
    return repeated.join(versions, "trip_id")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the raw table: rows, NULLs, blanks, distinct values and the longest value."""
    b = read_table(spark, data_dir, "bronze_trips").select(*TEXT_FIELDS)
    cells = b.unpivot([], list(TEXT_FIELDS), "column_name", "v")
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("nulls"),
        F.count(F.when(F.col("v").isNotNull() & (F.trim(F.regexp_replace("v", r"\s", " ")) == ""), 1)).alias("blanks"),
        F.count_distinct("v").alias("distinct_values"),
        F.max(F.length("v")).cast("int").alias("max_length"),
    )


def _time_format(c):
    text = F.col(c)
    return (
        F.when(text.isNull(), "null")
        .when(strip_ws(text) == "", "empty")
        .when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M$"), "twelve_hour")
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"), "iso_millis")
        .otherwise("other")
    )


def trip_time_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the raw table writes trip start and end times: per column and format class (null, empty,
    twelve_hour, iso_millis, other) the rows, how many of them parse, and the smallest example."""
    b = read_table(spark, data_dir, "bronze_trips").select("trip_start_timestamp", "trip_end_timestamp")
    cells = b.unpivot([], ["trip_start_timestamp", "trip_end_timestamp"], "column_name", "v")
    classed = cells.select("column_name", "v", _time_format("v").alias("format"), parse_trip_time("v").alias("t"))
    return classed.groupBy("column_name", "format").agg(
        F.count(F.lit(1)).alias("rows"), F.count("t").alias("parsed"), F.min("v").alias("example")
    )


def _number_form(c):
    text = F.col(c)
    trimmed = strip_ws(text)
    return (
        F.when(text.isNull(), "null")
        .when(trimmed == "", "empty")
        .when(trimmed.rlike(NUMBER_PATTERN), "number")
        .when(trimmed.rlike(r"^-?\$"), "currency")
        .when(trimmed.rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"), "thousands")
        .otherwise("other")
    )


def numeric_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the raw table writes its numeric fields: per column and form (null, empty, number, currency,
    thousands, other) the rows and the smallest example. Only 'number' reads into the typed record."""
    from tripline.schemas import DOUBLE_FIELDS, WHOLE_FIELDS

    columns = list(WHOLE_FIELDS + DOUBLE_FIELDS)
    b = read_table(spark, data_dir, "bronze_trips").select(*columns)
    cells = b.unpivot([], columns, "column_name", "v")
    return cells.groupBy("column_name", _number_form("v").alias("form")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("v").alias("example")
    )


def partition_files(table: DataFrame) -> DataFrame:
    """Per day partition of a partitioned raw table: files, bytes and rows, from the file source's
    ``_metadata`` column (no file listing on the driver)."""
    per_file = table.select(*PARTITION_COLUMNS, "_metadata.file_path", "_metadata.file_size").groupBy(
        *PARTITION_COLUMNS, "file_path"
    ).agg(F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes"))
    return per_file.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        (F.sum("bytes") / F.count(F.lit(1))).alias("avg_file_bytes"),
    )


def bronze_partition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic with the ingest stream, then report files, bytes and rows per day partition of the
    landed table, the figures that decide when a partition needs compaction."""
    from tripline.streaming.ingest import ingest_until_idle

    work = scratch_dir(spark, "partition_files")
    ingest_until_idle(spark, f"{data_dir}/topic_log.parquet", f"{work}/bronze", f"{work}/checkpoint", trigger="available_now")
    return partition_files(spark.read.schema(BRONZE_SCHEMA).parquet(f"{work}/bronze"))


# ---------------------------------------------------------------- maintenance


def republish_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw-table rows with a trip id onto a new topic as JSON; the result is the messages decoded."""
    b = read_table(spark, data_dir, "bronze_trips").where(F.col("trip_id").isNotNull())
    topic = scratch_dir(spark, "republish") + "/topic"
    sent = publish(encode_json(b, TEXT_FIELDS), topic, "driver_telemetry_replay")
    out = land_messages(read_topic(spark, topic)).select(*TEXT_FIELDS)
    if out.count() != sent:
        raise RuntimeError("republished count does not match the topic")
    return out


def compact_partitions(df: DataFrame, rows_per_file: int = 1_000_000) -> DataFrame:
    """Arrange rows so each day partition is written as about ``rows / rows_per_file`` files.

    The file number within a partition comes from a hash of the row, not a random number, so a retried
    task after an executor loss sends every row to the same file again.
    """
    counts = df.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.select(*[F.col(c).alias(f"_{c}") for c in PARTITION_COLUMNS], "_rows")
    on = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PARTITION_COLUMNS]
    sized = df.join(materialize(counts), on).drop(*[f"_{c}" for c in PARTITION_COLUMNS])
    files = F.greatest(F.lit(1), F.ceil(F.col("_rows") / rows_per_file))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in BRONZE_COLUMNS]), files)
    return sized.repartition(*[F.col(c) for c in PARTITION_COLUMNS], salt).drop("_rows")


def bronze_compaction(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite each day partition of a copy of the raw table into fewer files, then switch readers to it."""
    root = scratch_dir(spark, "compaction") + "/bronze"
    bronze = read_table(spark, data_dir, "bronze_trips").select(*BRONZE_COLUMNS)
    commit_version(spark, bronze, root, partition_by=PARTITION_COLUMNS)
    current = read_version(spark, root, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)
    commit_version(spark, compact_partitions(current, rows_per_file), root, partition_by=PARTITION_COLUMNS)
    return read_version(spark, root, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


#: Rows in one exported CSV file.
EXPORT_ROWS = 500_000


def export_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned trip table as a CSV folder with a header (replacing any earlier export) and
    read it back with the cleaned table's types."""
    from tripline.plans.trips import cleaned

    silver = cleaned(spark, data_dir)
    path = scratch_dir(spark, "export_typed_csv") + "/csv"
    # Values may hold line breaks, so a reader takes each file whole; this bounds the files.
    write_csv(silver, path, mode="overwrite", max_records=EXPORT_ROWS)
    return read_csv(spark, path, silver.schema, multi_line=True).select(*SILVER_COLUMNS)
