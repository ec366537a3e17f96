"""Skew-safe building blocks for per-key ordered work.

A window over ``partitionBy(taxi_id)`` puts every trip of a taxi in one task; one fleet id can hold a
large share of all trips. These helpers split each key by a time bucket, do the ordered work inside
(key, bucket), and stitch bucket edges together with a per-key pass over bucket summaries, whose size is
bounded by the number of buckets, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_predecessor(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for every ``c`` in ``order`` and ``carry``: the values of the row just before
    each row within ``key`` when rows are ordered by ``order`` (ascending; no NULLs in ``order``).

    ``bucket`` must be monotone in the order (such as the hour of the first order column). The first row
    of a bucket takes the last row of the nearest earlier non-empty bucket of the same key. ``df`` is
    read twice (rows and bucket edges), so pass a materialised input when it is expensive to compute.
    """
    fields = list(order) + [c for c in carry if c not in order]
    rec = F.struct(*[F.col(c) for c in fields])
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*[F.col(c) for c in order])
    b = df.withColumn("_bucket", bucket).withColumns(
        {"_prev": F.lag(rec).over(in_bucket), "_last": F.lead(F.lit(1)).over(in_bucket).isNull()}
    )
    across = Window.partitionBy(key).orderBy("_bucket")
    last = b.where("_last").select(key, "_bucket", rec.alias("_rec"))
    edges = last.select(key, "_bucket", F.lag("_rec").over(across).alias("_edge"))
    joined = b.join(edges, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_edge"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(c).alias(prefix + c) for c in fields],
    )


def with_running(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    bucket: Column,
    name: str,
    total: bool = False,
    include_current: bool = False,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` (or with ``total`` the sum) over all rows of ``key`` before each row when
    ordered by ``order``, or up to and including it. NULL where there is none yet.

    ``bucket`` must be monotone in the order. A task sorts one bucket of one key; what earlier buckets add comes
    from one row per bucket. ``df`` is read twice, so pass a materialised input.
    """
    combine = F.sum if total else F.max
    rows = df.withColumns({"_bucket": bucket, "_value": value})
    inside = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_bucket").agg(combine("_value").alias("_v")).select(
        key, "_bucket", combine("_v").over(before).alias("_carried")
    )
    own = combine("_value").over(inside)
    both = F.coalesce(own + F.col("_carried"), own, "_carried") if total else F.greatest(own, "_carried")
    return rows.join(carried, [key, "_bucket"]).select(*df.columns, both.alias(name))


def nearest_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    accuracy: int = 100_000,
) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per ``keys``: for each name, p in ``quantiles`` the
    smallest value with at least p of the group's values at or below it. Also returns ``n`` and the
    group's ``max``.

    No group is ever sorted whole, so a group holding a third of all rows costs no more than any other:

    1. one pass builds a bounded quantile sketch per group (``percentile_approx``, rank error at most
       n / ``accuracy``) and reads brackets [lo, hi] a few rank errors either side of each target, which
       must contain the exact answer;
    2. a second pass counts, per group and quantile, the values below ``lo`` (map-side combined) and
       the distinct values inside the bracket with their counts, about 8 n / ``accuracy`` of them;
    3. only those bracket values are ranked, and the answer is the first whose running count reaches
       the target rank ceil(p n).
    """
    from tripline.operators.materialize import materialize

    vals = materialize(df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v")))
    margin = 4.0 / accuracy
    names = list(quantiles)
    points = []
    for name in names:
        p = quantiles[name]
        points += [max(0.0, p - margin), min(1.0, p + margin)]
    sketch = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max("_v").alias("max"), F.percentile_approx("_v", points, accuracy).alias("_b")
    )
    per_q = F.array(
        *[
            F.struct(
                F.lit(name).alias("q"),
                F.ceil(F.lit(Decimal(str(quantiles[name]))) * F.col("n")).alias("target"),
                F.col("_b")[2 * i].alias("lo"),
                F.col("_b")[2 * i + 1].alias("hi"),
            )
            for i, name in enumerate(names)
        ]
    )
    brackets = sketch.select(*keys, "n", "max", F.explode(per_q).alias("_q")).select(*keys, "n", "max", "_q.*")
    brackets = materialize(brackets)
    joined = vals.join(brackets, list(keys))
    below = joined.groupBy(*keys, "q").agg(F.count(F.when(F.col("_v") < F.col("lo"), 1)).alias("below"))
    inside = (
        joined.where((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
        .groupBy(*keys, "q", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys, "q").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_cum", F.sum("_c").over(w)).join(below, [*keys, "q"]).join(
        brackets.select(*keys, "q", "target", "n"), [*keys, "q"]
    )
    picked = ranked.join(brackets.select(*keys, "q", "max"), [*keys, "q"]).groupBy(*keys, "q", "n", "max").agg(
        F.min(F.when(F.col("below") + F.col("_cum") >= F.col("target"), F.col("_v"))).alias("_x")
    )
    wide = picked.groupBy(*keys, "n", "max").pivot("q", names).agg(F.first("_x"))
    return wide.select(*keys, "n", "max", *[F.col(name) for name in names])
