"""Recover trips from messages that were set aside although their payload is readable: a renamed id key, an id in a list,
or trips packed in an array."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import normalize_name
from tripline.functions.payloads import STRICT_JSON, bad_message_reason
from tripline.operators.landing import add_date_parts
from tripline.plans.audits import quarantine_rows
from tripline.schemas import BRONZE_COLUMNS, PARTITION_COLUMNS, TEXT_FIELDS
from tripline.sources.bronze import write_bronze
from tripline.sources.changes import append_once
from tripline.sources.tables import read_table, scratch_dir
from tripline.sources.topic import read_topic_stream
from tripline.streaming.ingest import drain

#: Reasons for which a message may still hold trips.
READABLE = ("not_object", "missing_trip_id")
_PLACE = ("partition", "offset", "item")


def _string(value: Column) -> Column:
    """The text in a JSON value that is a text or a list of exactly one; NULL for all others."""
    kind = F.schema_of_variant(value)
    single = (kind == "ARRAY<STRING>") & F.try_variant_get(value, "$[1]", "variant").isNull()
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string")).when(single, F.try_variant_get(value, "$[0]", "string"))


def _text(value: Column) -> Column:
    """A JSON value as the raw table holds it: a text (also one in a list) as it is, other values as JSON, null as NULL."""
    return F.coalesce(_string(value), F.when(F.schema_of_variant(value) != "VOID", F.to_json(value)))


def recovered_trips(messages: DataFrame) -> DataFrame:
    """Trips in ``messages`` (partition, offset, timestamp, value) that carry no usable trip as they are.

    A trip is the JSON object itself or an object directly inside an array. Keys are folded like header names; the key
    that is spelt exactly so wins. Trips without a non-empty text as id are left out. One row per trip: partition, offset,
    ``item`` (its place in the array, from 1), the text fields and the record time.
    """
    bad = messages.where(bad_message_reason("value").isin(*READABLE))
    text = F.col("value").cast("string")
    # A lone object is parsed as an array of one, so that both cases go the same way.
    listed = F.when(text.rlike(r"^\s*\["), text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    parsed = F.from_json(listed, "array<variant>", STRICT_JSON)
    items = bad.select("partition", "offset", "timestamp", F.posexplode(parsed).alias("pos", "v"))
    objects = items.where(F.schema_of_variant("v").startswith("OBJECT")).select(
        "partition",
        "offset",
        (F.col("pos") + 1).alias("item"),
        F.col("timestamp").alias("kafka_record_timestamp"),
        F.map_entries(F.from_json(F.to_json("v"), "map<string,variant>", STRICT_JSON)).alias("entries"),
    )
    named = objects.withColumn(
        "named", F.transform("entries", lambda e: F.struct(normalize_name(e["key"]).alias("name"), e["key"].alias("key"), e["value"].alias("value")))
    )

    def value(name: str) -> Column:
        exact = F.filter("named", lambda e: e["key"] == name)
        folded = F.filter("named", lambda e: e["name"] == name)
        return F.try_element_at(F.when(F.size(exact) > 0, exact).otherwise(folded), F.lit(-1))["value"]

    trips = named.where(_string(value("trip_id")) != "")
    return trips.select(*_PLACE, *[_text(value(name)).alias(name) for name in TEXT_FIELDS], "kafka_record_timestamp")


def recover_until_done(
    spark: SparkSession, topic: str, table_path: str, recovered_path: str, quarantine_path: str, checkpoint: str, **source: str
) -> None:
    """Go through the bad messages now on ``topic``: append the trips in them to the raw table and, with their place on the
    topic, to ``recovered_path``; keep messages without any in quarantine. Each message is handled once: a later call with
    the same checkpoint goes on from there, and a batch that runs again after a stop adds nothing."""
    app = hashlib.sha1(f"recover {checkpoint}".encode()).hexdigest()[:16]

    def recover(batch: DataFrame, batch_id: int) -> None:
        name = f"{app}-{batch_id}"
        append_once(recovered_trips(batch), recovered_path, name)
        trips = recovered_trips(batch)
        append_once(add_date_parts(trips).select(*BRONZE_COLUMNS), table_path, name, PARTITION_COLUMNS)
        append_once(quarantine_rows(batch).join(trips.select("partition", "offset"), ["partition", "offset"], "left_anti"), quarantine_path, name)

    stream = read_topic_stream(spark, topic, **source).writeStream.foreachBatch(recover)
    query = stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    drain(query)


def _recovered_schema() -> str:
    texts = ", ".join(f"{name} string" for name in TEXT_FIELDS)
    return f"partition int, offset bigint, item int, {texts}, kafka_record_timestamp timestamp"


def recover_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trips found in quarantined messages in a copy of the raw table; the result is these trips."""
    work = scratch_dir(spark, "recover")
    write_bronze(read_table(spark, data_dir, "bronze_trips"), f"{work}/bronze", mode="error")
    tables = [f"{work}/{name}" for name in ("bronze", "recovered", "quarantine")]
    recover_until_done(spark, f"{data_dir}/topic_log.parquet", *tables, checkpoint=f"{work}/checkpoint")
    return spark.read.schema(_recovered_schema()).parquet(f"{work}/recovered").select(*_PLACE, *TEXT_FIELDS)
