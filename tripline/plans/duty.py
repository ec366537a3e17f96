"""What taxis did over time: working shifts, the companies they drove for, and how many were out at once.

A fleet id can hold a large share of all trips, so no job sorts a whole taxi or company in one task: work is done per
hour, and one row per hour carries the running values across.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import company_key
from tripline.operators.materialize import materialize
from tripline.operators.ordering import with_predecessor, with_running
from tripline.plans.trips import cleaned

#: A taxi that stands idle this long ends its shift.
SHIFT_BREAK = "INTERVAL 8 HOURS"


def _hour(time: str) -> Column:
    return F.date_trunc("hour", time)


def _minutes(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / 60e6


def shifts(trips: DataFrame) -> DataFrame:
    """Working shifts from trips (taxi_id, trip_start, trip_end, trip_total; times and ids not null, no trip ends before
    it starts). A trip opens a shift if it starts 8 hours or more after all earlier trips of its taxi ended."""
    columns = ["taxi_id", "trip_start", "trip_end", "trip_total"]
    rows = materialize(trips.select(*columns), "trips_by_taxi")
    order = ["trip_start", "trip_end"]
    seen = with_running(rows, "taxi_id", order, F.col("trip_end"), _hour("trip_start"), "free_since")
    opens = F.col("free_since").isNull() | (F.col("trip_start") >= F.col("free_since") + F.expr(SHIFT_BREAK))
    # A trip adds only the time after all earlier ones ended, so that overlapping time counts once.
    busy = F.greatest(F.lit(0.0), _minutes(F.greatest("trip_start", "free_since"), F.col("trip_end")))
    seen = materialize(seen.select(*columns, busy.alias("busy"), F.when(opens, F.col("trip_start")).alias("opened")), "trips_by_taxi")
    placed = with_running(
        seen, "taxi_id", ["trip_start", F.col("opened").asc_nulls_last()], F.col("opened"), _hour("trip_start"), "shift_start", include_current=True
    )
    return placed.groupBy("taxi_id", "shift_start").agg(
        F.max("trip_end").alias("shift_end"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("busy").alias("busy_minutes"),
        F.sum("trip_total").alias("revenue"),
    )


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working shifts of every taxi: start, end, trips, minutes with a passenger and revenue."""
    s = cleaned(spark, data_dir, "taxi_id", "trip_start", "trip_end", "trip_total")
    return shifts(s.where("taxi_id <> '' and trip_start is not null and trip_end >= trip_start"))


def company_periods(trips: DataFrame) -> DataFrame:
    """Consecutive periods in which a taxi drove for one company, numbered from 1, from trips (taxi_id, trip_id,
    trip_start, company; none null). Trips follow each other by start, then id."""
    order = ("trip_start", "trip_id")
    rows = materialize(trips.select("taxi_id", *order, "company"), "trips_by_taxi")
    hour = _hour("trip_start")
    follows = with_predecessor(rows, key="taxi_id", order=order, carry=("company",), bucket=hour)
    switched = (~F.col("company").eqNullSafe(F.col("prev_company"))).cast("int")
    follows = materialize(follows.select(*rows.columns, switched.alias("switched")), "trips_by_taxi")
    numbered = with_running(follows, "taxi_id", order, F.col("switched"), hour, "period", total=True, include_current=True)
    return numbered.groupBy("taxi_id", F.col("period").cast("int").alias("period")).agg(
        F.first("company").alias("company"),
        F.min("trip_start").alias("first_start"),
        F.max("trip_start").alias("last_start"),
        F.count(F.lit(1)).alias("trips"),
    )


def taxi_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which company each taxi drove for and when. Trips without a company or start time do not count."""
    s = cleaned(spark, data_dir, "taxi_id", "trip_start", "company").withColumn("company", company_key())
    return company_periods(s.where("taxi_id <> '' and trip_start is not null and company is not null"))


def fleet_peaks(trips: DataFrame) -> DataFrame:
    """The most taxis a company had out at one moment of each day, and the first such moment, from trips (company,
    taxi_id, trip_start, trip_end; none null, no trip ends before it starts). Both ends of a trip count as out.

    Overlapping trips of a taxi are one outing first. Then each outing adds a taxi at its start and takes it away just
    after its end; the running total is carried from hour to hour. Days on which no trip starts have no row.
    """
    each = F.struct("company", "taxi_id")
    rows = materialize(trips.select(each.alias("cab"), "trip_start", "trip_end"), "trips_by_cab")
    seen = with_running(rows, "cab", ["trip_start", "trip_end"], F.col("trip_end"), _hour("trip_start"), "free_since")
    # What a trip adds to the time its taxi is out already; nothing if it lies within earlier trips.
    fresh = F.col("free_since").isNull() | (F.col("trip_start") > F.col("free_since"))
    tick = F.expr("INTERVAL 1 MICROSECOND")
    from_ = F.when(fresh, F.col("trip_start")).otherwise(F.col("free_since") + tick)
    out = seen.where(fresh | (F.col("trip_end") > F.col("free_since"))).select("cab.company", from_.alias("start"), (F.col("trip_end") + tick).alias("end"))
    changes = out.select("company", F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))).alias("c"))
    days = rows.select("cab.company", F.to_date("trip_start").alias("trip_date")).distinct()
    midnights = days.select("company", F.col("trip_date").cast("timestamp_ntz").alias("at"), F.lit(0).alias("n"))
    moments = changes.select("company", "c.*").unionByName(midnights).groupBy("company", "at").agg(F.sum("n").alias("n"))
    moments = materialize(moments, "moments")
    counted = with_running(moments, "company", ["at"], F.col("n"), _hour("at"), "taxis", total=True, include_current=True)
    best = F.max(F.struct("taxis", (-_minutes(F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at"))).alias("early"), "at")).alias("best")
    peaks = counted.groupBy("company", F.to_date("at").alias("trip_date")).agg(best)
    return peaks.join(days, ["company", "trip_date"], "left_semi").select(
        "company", "trip_date", F.col("best.taxis").alias("peak_taxis"), F.col("best.at").alias("peak_start")
    )


def fleet_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many taxis each company had occupied at the busiest moment of each day."""
    s = cleaned(spark, data_dir, "company", "taxi_id", "trip_start", "trip_end").withColumn("company", company_key())
    return fleet_peaks(s.where("taxi_id <> '' and company is not null and trip_start is not null and trip_end >= trip_start"))
