"""Tool calls in chats: link calls with results, order them, check their arguments, write canonical JSON.

Everything runs as DataFrame expressions and joins on identifiers, so no conversation is ever gathered in one
place, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.operators.materialize import materialize


def call_depths(calls: DataFrame) -> DataFrame:
    """(call_id, depth) for ``calls`` (call_id, after): how many calls must run before each one.

    ``after`` names the call whose result this one uses. A call after none, or after an unknown one, has depth
    0. Calls on or behind a circle have a null depth. Each step doubles the stretch that every call looks
    back over, so a chain of a million calls takes twenty steps.
    """
    known = calls.select(F.col("call_id").alias("after"))
    back = calls.select("call_id", "after").join(known.withColumn("_there", F.lit(True)), "after", "left")
    ahead = F.when(F.col("_there"), F.col("after"))
    back = materialize(back.select("call_id", ahead.alias("after"), ahead.isNotNull().cast("long").alias("depth")), "depths")
    steps, total = 0, back.count()
    while 2**steps <= total and back.where("after is not null").limit(1).count():
        far = back.select(F.col("call_id").alias("after"), F.col("after").alias("_next"), F.col("depth").alias("_more"))
        back = back.join(far, "after", "left").select(
            "call_id", F.col("_next").alias("after"), (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth")
        )
        back, steps = materialize(back, "depths"), steps + 1
    return back.select("call_id", F.when(F.col("after").isNull(), F.col("depth")).alias("depth"))


def _whole_json(name: str) -> Column:
    """The value that a whole text holds; null for broken JSON and for text after the value, which the
    parser would pass over."""
    text = F.col(name)
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = named.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    return F.when(single, F.try_variant_get(alone, "$[0]", "variant"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call or result identifier, with its state and canonical JSON.

    ``calls``: conv_id, turn, call_id, after, tool, arguments (JSON). ``results``: call_id, turn, content.
    ``schemas``: tool and fields, an array of (name, type, required) with the types string, integer, number,
    boolean, object and array. Of repeated identifiers the earliest call and result count. ``state`` is the first
    that holds of: orphan_result, circular, unknown_tool, bad_json, bad_arguments, no_result, linked. Rows
    with a null identifier are left out, as nothing can refer to them. Reading a conversation by depth, turn and
    call_id puts every call after the one it needs. ``record`` has sorted keys and no white space.
    """
    first = F.struct("turn", "tool", "arguments", "after", "conv_id")
    calls = calls.where("call_id is not null").groupBy("call_id").agg(F.min(first).alias("c")).select("call_id", "c.*")
    calls = materialize(calls, "calls")
    results = results.where("call_id is not null").groupBy("call_id").agg(F.min(F.struct("turn", "content")).alias("r"))
    schemas = schemas.groupBy("tool").agg(F.first("fields").alias("fields"))
    linked = (
        calls.join(call_depths(calls), "call_id")
        .withColumn("_call", F.lit(True))
        .join(schemas, "tool", "left")
        .join(results, "call_id", "full")
        .withColumn("_value", _whole_json("arguments"))
    )
    linked = linked.withColumn("_object", F.schema_of_variant("_value").startswith("OBJECT"))
    given = F.when(F.col("_object"), F.expr("cast(_value as map<string,variant>)"))
    linked = linked.withColumn("_given", F.transform_values(given, lambda _, v: F.schema_of_variant(v)))

    def fits(field):
        kind, found = field["type"], F.try_element_at("_given", field["name"])
        whole = found == "BIGINT"
        right = (
            F.when(kind == "string", found == "STRING")
            .when(kind == "integer", whole)
            .when(kind == "number", whole | found.startswith("DECIMAL") | (found == "DOUBLE"))
            .when(kind == "boolean", found == "BOOLEAN")
            .when(kind == "object", found.startswith("OBJECT"))
            .when(kind == "array", found.startswith("ARRAY"))
        )
        return F.when(found.isNull(), ~field["required"]).otherwise(F.coalesce(right, F.lit(False)))

    names = F.transform("fields", lambda f: f["name"])
    valid = F.forall("fields", fits) & (F.size(F.array_except(F.map_keys("_given"), names)) == 0)
    state = (
        F.when(F.col("_call").isNull(), "orphan_result")
        .when(F.col("depth").isNull(), "circular")
        .when(F.col("fields").isNull(), "unknown_tool")
        .when(F.col("_value").isNull() | ~F.col("_object"), "bad_json")
        .when(~valid, "bad_arguments")
        .when(F.col("r").isNull(), "no_result")
        .otherwise("linked")
    )
    record = F.to_json(
        F.struct(F.col("_value").alias("arguments"), "call_id", F.col("r.content").alias("result"), "tool"),
        {"ignoreNullFields": "false"},
    )
    return linked.select("conv_id", "depth", "turn", "call_id", "after", "tool", state.alias("state"), record.alias("record"))
