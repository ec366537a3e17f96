"""Reports over the cleaned trip table: daily, company, taxi, area and payment views.

Every job starts from ``silver_trips`` over the raw table. Aggregations use Spark's partial (map-side)
aggregation, so hot keys such as the busiest fleet id or company are combined before the shuffle. Ordered
per-taxi work goes through the bucketed helpers in :mod:`tripline.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.functions import company_key, payment_key
from tripline.operators.materialize import materialize
from tripline.operators.ordering import nearest_rank, with_predecessor
from tripline.operators.silver import silver_trips as build_silver
from tripline.operators.typing import typed_trips as build_typed
from tripline.schemas import SILVER_COLUMNS
from tripline.sources.tables import read_table, scratch_dir

# Payment types that get their own column in the monthly pivot, with the column names.
PIVOT_PAYMENTS = {
    "credit card": "credit_card",
    "cash": "cash",
    "mobile": "mobile",
    "prcard": "prcard",
    "unknown": "unknown",
    "no charge": "no_charge",
    "dispute": "dispute",
}

# Trip-duration buckets in seconds: (label, lower bound inclusive, upper bound exclusive).
SECONDS_BUCKETS = (
    ("0-59", 0, 60),
    ("60-299", 60, 300),
    ("300-899", 300, 900),
    ("900-1799", 900, 1800),
    ("1800-3599", 1800, 3600),
    ("3600-86399", 3600, 86400),
    ("86400+", 86400, None),
)

EARTH_RADIUS_MILES = 3958.8


def cleaned(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The cleaned trip table built from the raw table: ``trip_id`` and ``columns``, or every column if none is
    named. Columns left out are neither read nor shuffled."""
    wanted = tuple(dict.fromkeys(("trip_id", *columns))) if columns else SILVER_COLUMNS
    return build_silver(read_table(spark, data_dir, "bronze_trips"), wanted)


def _month(c: str = "trip_start"):
    return F.date_format(c, "yyyy-MM")


# ---------------------------------------------------------------- typed and cleaned tables


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a trip id, projected onto the typed trip record."""
    return build_typed(read_table(spark, data_dir, "bronze_trips"))


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned trip table, write it partitioned by trip start date, and read it back.

    Rows are range-partitioned by (date, trip id) before the write, so each task writes a contiguous run
    of dates (about one file per date instead of one per task and date) and a date with a large share of
    the trips is still split across tasks by trip id.
    """
    path = scratch_dir(spark, "silver_trips") + "/silver"
    table = cleaned(spark, data_dir).withColumn("trip_start_date", F.to_date("trip_start"))
    table = table.repartitionByRange(F.col("trip_start_date"), F.col("trip_id"))
    table.write.mode("overwrite").partitionBy("trip_start_date").parquet(path)
    return spark.read.parquet(path).select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- daily and monthly totals


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip start date: trips, miles, revenue and mean duration; undated trips form one row."""
    s = cleaned(spark, data_dir, "trip_start", "trip_miles", "trip_total", "trip_seconds")
    return s.groupBy(F.to_date("trip_start").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_miles").alias("total_miles"),
        F.sum("trip_total").alias("total_revenue"),
        F.avg("trip_seconds").alias("avg_seconds"),
    )


def company_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and tips per folded company name and trip date; NULL keys are their own groups."""
    s = cleaned(spark, data_dir, "company", "trip_start", "trip_total", "tips")
    return s.groupBy(company_key().alias("company"), F.to_date("trip_start").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_total").alias("revenue"),
        F.sum("tips").alias("tips"),
    )


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each folded payment type among the trips of each start month."""
    s = cleaned(spark, data_dir, "trip_start", "payment_type").where(F.col("trip_start").isNotNull())
    counts = s.groupBy(_month().alias("month"), payment_key().alias("payment")).agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("trips") / month_total)


def payment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trip counts with one column per common payment type, ``other`` and ``total``."""
    s = cleaned(spark, data_dir, "trip_start", "payment_type").where(F.col("trip_start").isNotNull())
    pay = payment_key()
    aggs = [F.count(F.when(pay == label, 1)).alias(col) for label, col in PIVOT_PAYMENTS.items()]
    aggs.append(F.count(F.when(pay.isNull() | ~pay.isin(*PIVOT_PAYMENTS), 1)).alias("other"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return s.groupBy(_month().alias("month")).agg(*aggs)


def trip_seconds_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per duration bucket, every bucket present, with its share of all cleaned trips."""
    s = cleaned(spark, data_dir, "trip_seconds")
    secs = F.col("trip_seconds")
    label = F.when(secs.isNull(), "null").when(secs < 0, "negative")
    for name, lo, hi in SECONDS_BUCKETS:
        label = label.when(secs >= lo, name) if hi is None else label.when((secs >= lo) & (secs < hi), name)
    counts = s.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))
    names = ["null", "negative"] + [b[0] for b in SECONDS_BUCKETS]
    spark_ = s.sparkSession
    buckets = spark_.createDataFrame([(n,) for n in names], "bucket string")
    joined = buckets.join(F.broadcast(counts), "bucket", "left").fillna(0, ["trips"])
    total = F.sum("trips").over(Window.partitionBy())
    return joined.select("bucket", "trips", (F.col("trips") / total).alias("share"))


# ---------------------------------------------------------------- companies


def company_month_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips per month and folded company, with the dense revenue rank within the month."""
    s = cleaned(spark, data_dir, "trip_start", "company", "trip_total").where(F.col("trip_start").isNotNull() & F.col("trip_total").isNotNull())
    keyed = s.select(_month().alias("month"), company_key().alias("company"), "trip_total").where(F.col("company").isNotNull())
    agg = keyed.groupBy("month", "company").agg(F.sum("trip_total").alias("revenue"), F.count(F.lit(1)).alias("trips"))
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy(F.col("revenue").desc()))
    return agg.withColumn("rank", rank.cast("int"))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue over the cube of (company, payment), with flags for the rolled-up sides."""
    s = cleaned(spark, data_dir, "company", "payment_type", "trip_total").select(company_key().alias("company"), payment_key().alias("payment"), "trip_total")
    cube = s.cube("company", "payment").agg(
        F.grouping("company").alias("gc"),
        F.grouping("payment").alias("gp"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_total").alias("revenue"),
    )
    return cube.select(
        "company",
        "payment",
        (F.col("gc") == 1).alias("all_companies"),
        (F.col("gp") == 1).alias("all_payments"),
        "trips",
        "revenue",
    )


def rolling_company_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's revenue per trip date and over the seven calendar days ending on it."""
    s = cleaned(spark, data_dir, "trip_start", "company", "trip_total").where(F.col("trip_start").isNotNull() & F.col("trip_total").isNotNull())
    keyed = s.select(company_key().alias("company"), F.to_date("trip_start").alias("trip_date"), "trip_total")
    daily = keyed.where(F.col("company").isNotNull()).groupBy("company", "trip_date").agg(F.sum("trip_total").alias("revenue"))
    day_no = F.unix_date("trip_date")
    seven = Window.partitionBy("company").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("revenue_7d", F.sum("revenue").over(seven))


def company_name_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folded company key: its distinct spellings, the most common trimmed spelling, and rows."""
    from tripline.functions import strip_ws

    raw = read_table(spark, data_dir, "bronze_trips").select("company")
    keyed = raw.where(strip_ws("company") != "").select(
        "company", company_key().alias("company_key"), strip_ws("company").alias("trimmed")
    )
    by_trimmed = keyed.groupBy("company_key", "trimmed").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("company").alias("texts")
    )
    return by_trimmed.groupBy("company_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("texts")))).alias("spellings"),
        F.min_by("trimmed", F.struct((-F.col("n")).alias("neg"), F.col("trimmed").alias("t"))).alias("display"),
        F.sum("n").alias("rows"),
    )


# ---------------------------------------------------------------- taxis


def _epoch_micros(c: str):
    """Microseconds from 1970-01-01 00:00 to a wall-clock (TIMESTAMP_NTZ) time, independent of zones."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))


def _with_taxi(s: DataFrame) -> DataFrame:
    return s.where(F.col("taxi_id").isNotNull() & (F.col("taxi_id") != ""))


def taxi_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi and trip date: trips, seconds, miles and revenue."""
    s = _with_taxi(cleaned(spark, data_dir, "taxi_id", "trip_start", "trip_seconds", "trip_miles", "trip_total")).where(F.col("trip_start").isNotNull())
    return s.groupBy("taxi_id", F.to_date("trip_start").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_seconds").alias("seconds"),
        F.sum("trip_miles").alias("miles"),
        F.sum("trip_total").alias("revenue"),
    )


def top_taxis_revenue(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` taxis with the highest revenue, ranked; ties ordered by taxi id."""
    s = _with_taxi(cleaned(spark, data_dir, "taxi_id", "trip_total"))
    per_taxi = s.groupBy("taxi_id").agg(F.sum("trip_total").alias("revenue"), F.count(F.lit(1)).alias("trips"))
    top = per_taxi.where(F.col("revenue").isNotNull()).orderBy(F.col("revenue").desc(), "taxi_id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), "taxi_id"))
    return top.select(rank.cast("int").alias("rank"), "taxi_id", "revenue", "trips")


def taxi_first_last_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi: first and last trip start, trips and distinct active days."""
    s = _with_taxi(cleaned(spark, data_dir, "taxi_id", "trip_start")).where(F.col("trip_start").isNotNull())
    return s.groupBy("taxi_id").agg(
        F.min("trip_start").alias("first_start"),
        F.max("trip_start").alias("last_start"),
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct(F.to_date("trip_start")).alias("active_days"),
    )


def taxi_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes each taxi sat between a trip's predecessor (by start, then id) and the trip."""
    s = _with_taxi(cleaned(spark, data_dir, "taxi_id", "trip_start", "trip_end")).where(F.col("trip_start").isNotNull())
    rows = materialize(s.select("taxi_id", "trip_id", "trip_start", "trip_end"))
    prev = with_predecessor(
        rows,
        key="taxi_id",
        order=("trip_start", "trip_id"),
        carry=("trip_end",),
        bucket=F.date_trunc("hour", "trip_start"),
    )
    prev_free = F.coalesce(F.col("prev_trip_end"), F.col("prev_trip_start"))
    gap = F.timestamp_diff("MICROSECOND", prev_free, F.col("trip_start")) / 60e6
    return prev.where(F.col("prev_trip_id").isNotNull()).select(
        "taxi_id", "trip_id", "prev_trip_id", gap.alias("gap_minutes")
    )


# Bucket widths for the overlap band join, each with the longest span it serves (None: any span). A
# trip visits at most about 48 hour buckets, 60 day buckets, or span / 30 days month buckets.
OVERLAP_TIERS = ((3600, 48 * 3600), (86400, 60 * 86400), (30 * 86400, None))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of trips of one taxi whose [start, end) spans overlap, with the shared minutes.

    A band join, not a self-join per taxi: a trip A is matched only with trips B of the same taxi that
    start inside A's span (earlier start, or equal start and smaller id, takes the A role, so each pair
    appears once). Starts are bucketed by time and A visits the buckets its span covers, so work follows
    the number of overlapping pairs, not the square of a taxi's trips. Longer spans use wider buckets,
    which bounds how many buckets one trip can visit.
    """
    s = _with_taxi(cleaned(spark, data_dir, "taxi_id", "trip_start", "trip_end")).where(
        F.col("trip_start").isNotNull() & F.col("trip_end").isNotNull() & (F.col("trip_end") > F.col("trip_start"))
    )
    start_us = _epoch_micros("trip_start")
    end_us = _epoch_micros("trip_end")
    trips = materialize(s.select("taxi_id", "trip_id", start_us.alias("s"), end_us.alias("e")))
    span = F.col("e") - F.col("s")
    pairs = None
    lower = 0
    for width_s, longest_s in OVERLAP_TIERS:
        width = width_s * 1_000_000
        tier = span > lower * 1_000_000
        if longest_s is not None:
            tier = tier & (span <= longest_s * 1_000_000)
        spans = trips.where(tier).select(
            "taxi_id",
            F.col("trip_id").alias("a_id"),
            F.col("s").alias("a_s"),
            F.col("e").alias("a_e"),
            F.explode(F.sequence(F.floor(F.col("s") / width), F.floor((F.col("e") - 1) / width))).alias("bucket"),
        )
        starts = trips.select(
            "taxi_id",
            F.col("trip_id").alias("b_id"),
            F.col("s").alias("b_s"),
            F.col("e").alias("b_e"),
            F.floor(F.col("s") / width).alias("bucket"),
        )
        matched = spans.join(starts, ["taxi_id", "bucket"]).where(
            (F.col("b_s") >= F.col("a_s"))
            & (F.col("b_s") < F.col("a_e"))
            & ((F.col("b_s") > F.col("a_s")) | (F.col("b_id") > F.col("a_id")))
        )
        pairs = matched if pairs is None else pairs.unionByName(matched)
        lower = longest_s if longest_s is not None else lower
    overlap = (F.least("a_e", "b_e") - F.col("b_s")) / 60e6
    return pairs.select(
        "taxi_id",
        F.least("a_id", "b_id").alias("trip_id_a"),
        F.greatest("a_id", "b_id").alias("trip_id_b"),
        overlap.alias("overlap_minutes"),
    )


# ---------------------------------------------------------------- areas


def area_od_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean miles per (pickup area, dropoff area)."""
    s = cleaned(spark, data_dir, "pickup_community_area", "dropoff_community_area", "fare", "trip_miles").where(
        F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull()
    )
    return s.groupBy(
        F.col("pickup_community_area").alias("pickup_area"), F.col("dropoff_community_area").alias("dropoff_area")
    ).agg(F.count(F.lit(1)).alias("trips"), F.avg("fare").alias("avg_fare"), F.avg("trip_miles").alias("avg_miles"))


def hourly_pickups_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup area and start hour, with the hour's share of the area's trips."""
    s = cleaned(spark, data_dir, "trip_start", "pickup_community_area").where(F.col("trip_start").isNotNull() & F.col("pickup_community_area").isNotNull())
    counts = s.groupBy(F.col("pickup_community_area").alias("pickup_area"), F.hour("trip_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    area_total = F.sum("trips").over(Window.partitionBy("pickup_area"))
    return counts.withColumn("share_of_area", F.col("trips") / area_total)


def fare_percentiles_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank fare quartiles per pickup area."""
    s = cleaned(spark, data_dir, "fare", "pickup_community_area").where(F.col("fare").isNotNull() & F.col("pickup_community_area").isNotNull())
    q = nearest_rank(
        s.select(F.col("pickup_community_area").alias("pickup_area"), "fare"),
        ["pickup_area"],
        "fare",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75},
    )
    return q.select("pickup_area", F.col("n").alias("trips"), "p25", "p50", "p75")


def fare_anomalies(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Trips whose fare lies more than ``threshold`` median absolute deviations from their area's median."""
    s = cleaned(spark, data_dir, "fare", "pickup_community_area").where(F.col("fare").isNotNull() & F.col("pickup_community_area").isNotNull())
    fares = materialize(s.select("trip_id", F.col("pickup_community_area").alias("pickup_area"), "fare"))
    med = nearest_rank(fares, ["pickup_area"], "fare", {"area_median": 0.5}).select("pickup_area", "area_median")
    dev = materialize(fares.join(materialize(med), "pickup_area").withColumn("abs_dev", F.abs(F.col("fare") - F.col("area_median"))))
    mad = nearest_rank(dev, ["pickup_area"], "abs_dev", {"area_mad": 0.5}).select("pickup_area", "area_mad")
    scored = dev.join(materialize(mad), "pickup_area")
    out = scored.where((F.col("area_mad") > 0) & (F.col("abs_dev") > threshold * F.col("area_mad")))
    return out.select(
        "trip_id", "pickup_area", "fare", "area_median", "area_mad", (F.col("abs_dev") / F.col("area_mad")).alias("score")
    )


# ---------------------------------------------------------------- payments and money


def tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folded payment type: trips, tipped trips and tips as a share of fares."""
    s = cleaned(spark, data_dir, "fare", "tips", "payment_type").where((F.col("fare") > 0) & F.col("tips").isNotNull())
    return s.groupBy(payment_key().alias("payment")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("tips") > 0, 1)).alias("tipped"),
        (F.sum("tips") / F.sum("fare")).alias("tip_rate"),
    )


def speed_outliers(spark: SparkSession, data_dir: str, max_mph: float = 80.0) -> DataFrame:
    """Trips whose average speed, miles over hours, exceeds ``max_mph``."""
    s = cleaned(spark, data_dir, "taxi_id", "trip_seconds", "trip_miles").where((F.col("trip_seconds") > 0) & F.col("trip_miles").isNotNull())
    mph = F.col("trip_miles") / (F.col("trip_seconds") / 3600.0)
    return s.select("trip_id", "taxi_id", "trip_miles", "trip_seconds", mph.alias("mph")).where(F.col("mph") > max_mph)


def haversine_miles(lat1, lon1, lat2, lon2):
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))


def trip_distance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line centroid distance beside metered miles, flagging trips metered shorter."""
    coords = ["pickup_centroid_latitude", "pickup_centroid_longitude", "dropoff_centroid_latitude", "dropoff_centroid_longitude"]
    s = cleaned(spark, data_dir, *coords, "trip_miles")
    for c in coords:
        s = s.where(F.col(c).isNotNull())
    straight = haversine_miles(*[F.col(c) for c in coords])
    shorter = F.coalesce(F.col("trip_miles") < F.col("straight_miles"), F.lit(False))
    return s.select("trip_id", straight.alias("straight_miles"), "trip_miles").withColumn("shorter_than_straight", shorter)


def trip_validation_flags(s: DataFrame) -> DataFrame:
    """Each cleaned trip with its validity flags, and ``valid`` when none is set."""
    money = ["fare", "tips", "tolls", "extras", "trip_total"]
    any_null = F.lit(False)
    for c in money:
        any_null = any_null | F.col(c).isNull()
    parts = F.col("fare") + F.col("tips") + F.col("tolls") + F.col("extras")
    flags = {
        "missing_taxi": F.col("taxi_id").isNull() | (F.col("taxi_id") == ""),
        "bad_seconds": F.col("trip_seconds").isNull() | (F.col("trip_seconds") < 0),
        "bad_miles": F.col("trip_miles").isNull() | (F.col("trip_miles") < 0),
        "bad_times": F.col("trip_start").isNull()
        | (F.col("trip_end").isNotNull() & (F.col("trip_end") < F.col("trip_start"))),
        "bad_fare": F.col("fare").isNull() | (F.col("fare") < 0),
        "total_mismatch": any_null | (F.abs(F.col("trip_total") - parts) > 0.01),
    }
    out = s.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in flags.items()})
    return out.withColumn("valid", ~F.greatest(*flags))


def trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every cleaned trip; invalid trips are also written whole, with their flags, to a quarantine table."""
    checked = materialize(trip_validation_flags(cleaned(spark, data_dir)), "checked_trips")
    checked.where(~F.col("valid")).write.parquet(scratch_dir(spark, "trip_validation") + "/quarantine")
    return checked.drop(*[c for c in SILVER_COLUMNS if c != "trip_id"])
