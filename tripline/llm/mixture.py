"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks. The k-th block of a source with weight w may not run before slot
floor(k / w) and must have run by slot ceil((k + 1) / w). Serving, in each slot, the released block with the
earliest deadline keeps every source within one block of its share at every moment.

The driver plans the whole run from the exact weights, since a short plan that repeats would add up its rounding
errors. It handles one number per block, not per document, and writes the plan out in pieces, so its memory stays
flat. Documents find their slots with DataFrame expressions.
"""

from __future__ import annotations

import heapq
import json
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.sources.tables import scratch_dir

BLOCK = 32
SMOOTHING = 0.9
#: Rows that are ranked together within a source.
RANKED_TOGETHER = 1000
#: Slots in one row of the plan, and rows that are written at once.
SLOTS_TOGETHER = 256
ROWS_TOGETHER = 4096
_PLAN = "_source string, _group long, _slots array<long>"


def schedule(weights: Mapping[str, float]) -> Iterator[str]:
    """The source that earliest-deadline-first serves in each slot, without end."""
    exact = {s: Fraction(w) for s, w in weights.items()}
    whole = math.lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * whole) for s, w in exact.items()}
    total = sum(parts.values())
    # A source's next block is in one of these: (deadline, source, block) or, before its release, (release, ...).
    waiting = [(-(-total // n), s, 0) for s, n in parts.items()]
    later: list[tuple[int, int, str, int]] = []
    heapq.heapify(waiting)
    now = 0
    while True:
        while later and later[0][0] <= now:
            heapq.heappush(waiting, heapq.heappop(later)[1:])
        _, source, k = heapq.heappop(waiting)
        yield source
        k, n, now = k + 1, parts[source], now + 1
        heapq.heappush(later, (k * total // n, -(-(k + 1) * total // n), source, k))


def _write_plan(spark: SparkSession, weights: Mapping[str, float], blocks: Mapping[str, int]) -> tuple[DataFrame, dict[str, int]]:
    """The slots of every source, in rows of ``SLOTS_TOGETHER``, until each has had its ``blocks``; and their number."""
    path = scratch_dir(spark, "mixture")
    served, open_rows, rows = dict.fromkeys(blocks, 0), {s: [] for s in blocks}, []

    def write() -> None:
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.list_(pa.int64())))]
        table = pa.table(columns, ["_source", "_group", "_slots"])
        spark.createDataFrame(table, _PLAN).coalesce(1).write.mode("append").parquet(path)
        rows.clear()

    left = len(blocks)
    for slot, source in enumerate(schedule(weights) if blocks else ()):
        open_rows[source].append(slot)
        served[source] += 1
        left -= served[source] == blocks[source]
        if len(open_rows[source]) == SLOTS_TOGETHER:
            rows.append((source, (served[source] - 1) // SLOTS_TOGETHER, open_rows[source]))
            open_rows[source] = []
            if len(rows) == ROWS_TOGETHER:
                write()
        if not left:
            break
    rows += [(s, served[s] // SLOTS_TOGETHER, slots) for s, slots in open_rows.items() if slots]
    write()
    return spark.read.schema(_PLAN).parquet(path), served


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block: int = BLOCK) -> DataFrame:
    """``docs`` (doc_id, source and any others) with ``slot``, ``place`` in the slot's block, and ``epoch``.

    Read by slot and place, the rows hold every source in its target weight. No document is left out: the
    mixture runs until each source has been read once, and sources that end sooner start over (``epoch`` 1, 2,
    ...). Without ``weights``, a source counts by its number of documents to the power 0.9, which lifts small
    sources a little. Sources missing from ``weights`` or without a positive weight raise ``ValueError``. A null
    source is a source of its own, named "" in ``weights``, together with empty ones. The order within a source
    is a hash of the id, so it is the same in every run. Columns named slot, place or epoch are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("slot", "place", "epoch")
    key = F.coalesce("source", F.lit(""))
    sizes = {r["s"]: r["n"] for r in docs.groupBy(key.alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = {s: n**SMOOTHING for s, n in sizes.items()} if weights is None else {s: weights.get(s, 0) for s in sizes}
    if any(w <= 0 for w in chosen.values()):
        raise ValueError(f"no weight for {sorted(s for s, w in chosen.items() if w <= 0)}")
    blocks = {s: -(-n // block) for s, n in sizes.items()}
    plan, served = _write_plan(spark, chosen, blocks)
    table = [
        {"_source": s, "_lots": -(-n // RANKED_TOGETHER), "_blocks": blocks[s], "_served": served[s]} for s, n in sizes.items()
    ]
    schema = "array<struct<_source:string,_lots:long,_blocks:long,_served:long>>"
    known = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(table)), schema)))
    order = F.xxhash64("doc_id")
    rows = docs.withColumn("_source", key).join(F.broadcast(known), "_source")
    rows = rows.withColumn("_lot", F.pmod(F.xxhash64(F.lit("lot"), "doc_id"), "_lots"))
    before = (
        docs.select(key.alias("_source"), "doc_id")
        .join(F.broadcast(known.select("_source", "_lots")), "_source")
        .groupBy("_source", F.pmod(F.xxhash64(F.lit("lot"), "doc_id"), "_lots").alias("_lot"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    earlier = Window.partitionBy("_source").orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)
    before = before.select("_source", "_lot", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_source", "_lot").orderBy(order, "doc_id")
    ranked = rows.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["_source", "_lot"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    first = F.floor(F.col("_rank") / block)
    last_epoch = F.floor((F.col("_served") - 1 - first) / F.col("_blocks"))
    turns = ranked.withColumn("_first", first).withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last_epoch)))
    turns = turns.withColumn("_turn", F.col("_first") + F.col("epoch") * F.col("_blocks"))
    turns = turns.withColumn("_group", F.floor(F.col("_turn") / SLOTS_TOGETHER)).join(plan, ["_source", "_group"])
    turns = turns.withColumn("slot", F.get("_slots", F.pmod("_turn", F.lit(SLOTS_TOGETHER)).cast("int")))
    return turns.withColumn("place", F.pmod("_rank", F.lit(block))).select(*docs.columns, "slot", "place", "epoch")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot of every document in a mixture of all sources."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source"))
