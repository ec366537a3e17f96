"""Learned and iterative views of the cleaned trips: fare, tip and duration models, pickup zones,
demand forecasts and area importance.

Models use Spark ML, which trains by distributed aggregation over the partitions; its several passes
read a materialised feature table instead of rebuilding the cleaned trips each time. Rows split by trip
start: everything before 2024-01-01 trains, everything from then on is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions import company_key, payment_key
from tripline.operators.materialize import materialize
from tripline.plans.trips import cleaned

SPLIT_AT = "2024-01-01 00:00:00"
DAMPING = 0.85
#: Columns of the cleaned trips that the model inputs come from.
INPUTS = (
    "trip_start", "trip_miles", "trip_seconds", "pickup_community_area", "dropoff_community_area",
    "pickup_census_tract", "dropoff_census_tract", "fare", "payment_type", "company",
)


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(SPLIT_AT).cast("timestamp_ntz")
    return df.where(F.col("trip_start") < cut), df.where(F.col("trip_start") >= cut)


def _features(df: DataFrame) -> DataFrame:
    """Model inputs shared by the trip models; missing numbers become -1, which trees can split off."""

    def num(c: str):
        return F.coalesce(F.col(c).cast("double"), F.lit(-1.0))

    return df.select(
        "*",
        num("trip_miles").alias("f_miles"),
        num("trip_seconds").alias("f_seconds"),
        num("pickup_community_area").alias("f_pickup"),
        num("dropoff_community_area").alias("f_dropoff"),
        num("fare").alias("f_fare"),
        F.coalesce(F.hour("trip_start").cast("double"), F.lit(-1.0)).alias("f_hour"),
        F.coalesce(F.dayofweek("trip_start").cast("double"), F.lit(-1.0)).alias("f_dow"),
        F.coalesce(F.substring("pickup_census_tract", 6, 6).try_cast("double"), F.lit(-1.0)).alias("f_ptract"),
        F.coalesce(F.substring("dropoff_census_tract", 6, 6).try_cast("double"), F.lit(-1.0)).alias("f_dtract"),
        F.coalesce(payment_key(), F.lit("none")).alias("c_payment"),
        F.coalesce(company_key(), F.lit("none")).alias("c_company"),
    )


def _model(numeric: list[str], categorical: list[str], estimator) -> Pipeline:
    """A category enters as the smoothed mean label of its training rows, so there may be any number of them."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    means = TargetEncoder(
        inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_mean" for c in categorical],
        labelCol="label", targetType="continuous", handleInvalid="keep", smoothing=10.0,
    )
    # The encoder marks its output as categories; a computed copy is a plain number to the forest.
    plain = SQLTransformer(statement="SELECT *, " + ", ".join(f"{c}_mean + 0D AS {c}_value" for c in categorical) + " FROM __THIS__")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_value" for c in categorical], outputCol="features")
    return Pipeline(stages=[*indexers, means, plain, assembler, estimator])


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted trip total for every trip from 2024 on, learned from earlier trips' distance, duration,
    areas, time, payment type and company by a random forest on asinh(total): tips and extras skew
    totals upwards, and this fit tracks the typical total rather than the mean. It is near-logarithmic on both
    sides of 0, so negative and huge recorded totals stay in training without steering it."""
    s = cleaned(spark, data_dir, *INPUTS, "trip_total").where(
        F.col("trip_total").isNotNull() & F.col("trip_miles").isNotNull() & F.col("trip_seconds").isNotNull()
        & F.col("trip_start").isNotNull()
    )
    feats = materialize(_features(s).withColumn("label", F.asinh(F.col("trip_total").cast("double"))))
    train, test = _split(feats)
    forest = RandomForestRegressor(labelCol="label", numTrees=40, maxDepth=8, seed=7, maxBins=64)
    model = _model(
        ["f_miles", "f_seconds", "f_pickup", "f_dropoff", "f_hour", "f_dow"], ["c_payment", "c_company"], forest
    ).fit(train)
    return model.transform(test).select("trip_id", F.sinh("prediction").alias("predicted_total"))


def tip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a trip from 2024 on is tipped, from payment type, fare, distance, company and
    start hour, learned from earlier trips."""
    s = cleaned(spark, data_dir, *INPUTS, "tips").where(F.col("tips").isNotNull() & F.col("trip_start").isNotNull() & (F.col("fare") > 0))
    labelled = materialize(_features(s).withColumn("label", (F.col("tips") > 0).cast("double")))
    train, test = _split(labelled)
    forest = RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=6, seed=7, maxBins=64)
    model = _model(["f_fare", "f_miles", "f_hour", "f_dow"], ["c_payment", "c_company"], forest).fit(train)
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(test).select("trip_id", p.alias("p_tipped"))


def duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted duration in seconds for trips from 2024 on, from distance, areas, tracts, start time and
    company. A random forest fits log-seconds, so errors count relative to the duration."""
    s = cleaned(spark, data_dir, *INPUTS).where(
        (F.col("trip_seconds") > 0) & (F.col("trip_miles") > 0) & F.col("trip_start").isNotNull()
    )
    feats = materialize(_features(s).withColumn("label", F.log(F.col("trip_seconds").cast("double"))))
    train, test = _split(feats)
    forest = RandomForestRegressor(labelCol="label", numTrees=40, maxDepth=8, seed=7, maxBins=64)
    model = _model(
        ["f_miles", "f_pickup", "f_dropoff", "f_ptract", "f_dtract", "f_hour", "f_dow"], ["c_company"], forest
    ).fit(train)
    return model.transform(test).select("trip_id", F.exp("prediction").alias("predicted_seconds"))


def pickup_kmeans(spark: SparkSession, data_dir: str, k: int = 12, seed: int = 11) -> DataFrame:
    """Twelve pickup zones from k-means over pickup centroid coordinates: one row per zone with its
    centre and the number of trips assigned to it."""
    s = cleaned(spark, data_dir, "pickup_centroid_latitude", "pickup_centroid_longitude").where(
        F.col("pickup_centroid_latitude").isNotNull() & F.col("pickup_centroid_longitude").isNotNull()
    )
    points = materialize(
        VectorAssembler(inputCols=["pickup_centroid_latitude", "pickup_centroid_longitude"], outputCol="features").transform(
            s.select("trip_id", "pickup_centroid_latitude", "pickup_centroid_longitude")
        )
    )
    model = KMeans(k=k, seed=seed, maxIter=50).fit(points)
    counts = model.transform(points).groupBy(F.col("prediction").alias("zone")).agg(F.count(F.lit(1)).alias("trips"))
    centers = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "zone int, center_latitude double, center_longitude double",
    )
    return centers.join(counts, "zone", "left").fillna(0, ["trips"])


def demand_forecast(spark: SparkSession, data_dir: str, half_life_weeks: float = 4.0, until: str | None = None) -> DataFrame:
    """Hourly pickups per community area for the 168 hours after the data ends, every area and hour listed.

    The forecast for an area at a weekday and hour is the weighted mean of its counts at that weekday and hour
    over the whole history; a week weighs half as much as one ``half_life_weeks`` later. With ``until`` (a
    wall-clock time) only trips starting before it are used and the forecast covers the week from it, so a past
    week can be held out.
    """
    s = cleaned(spark, data_dir, "trip_start", "pickup_community_area").where(
        F.col("trip_start").isNotNull() & F.col("pickup_community_area").isNotNull()
    )
    if until is not None:
        s = s.where(F.col("trip_start") < F.lit(until).cast("timestamp_ntz"))
    hour = F.date_trunc("hour", "trip_start")
    hourly = materialize(s.groupBy(F.col("pickup_community_area").alias("pickup_area"), hour.alias("h")).agg(F.count(F.lit(1)).alias("n")))
    begin = F.date_trunc("hour", F.lit(until).cast("timestamp_ntz")) if until else F.max("h") + F.expr("INTERVAL 1 HOUR")
    span = hourly.agg(F.min("h").alias("first"), begin.alias("begin")).first()
    if span["first"] is None:
        return spark.createDataFrame([], "pickup_area bigint, hour_start timestamp_ntz, forecast_trips double")
    fade = 0.5 ** (1 / half_life_weeks)
    weeks = (span["begin"] - span["first"]).total_seconds() // (7 * 86400) + 1
    total = (1 - fade**weeks) / (1 - fade)
    start = F.lit(span["begin"]).cast("timestamp_ntz")
    # Hours 1 to 168 before the start are week 0, the 168 before them week 1, and so on.
    ago = F.timestamp_diff("HOUR", F.col("h"), start)
    weight = F.pow(F.lit(fade), F.floor((ago - 1) / 168))
    profile = hourly.groupBy("pickup_area", F.pmod(-ago, F.lit(168)).alias("i")).agg((F.sum(F.col("n") * weight) / total).alias("forecast_trips"))
    hours = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(167).cast("long"))).alias("i")
    future = hourly.select("pickup_area").distinct().select("pickup_area", hours)
    return future.join(profile, ["pickup_area", "i"], "left").select(
        "pickup_area",
        (start + F.make_dt_interval(F.lit(0), F.col("i").cast("int"))).alias("hour_start"),
        F.coalesce("forecast_trips", F.lit(0.0)).alias("forecast_trips"),
    )


def area_pagerank(spark: SparkSession, data_dir: str, tol: float = 1e-15) -> DataFrame:
    """Weighted PageRank of community areas in the trip-flow graph (damping 0.85; the rank of areas
    without out-edges is spread evenly).

    With M[v, u] = w(u, v) / W(u), the ranks solve r = d M r + c 1 for one constant c (the teleport and
    dangling mass, equal for every area), so r is proportional to x = (I - d M)^-1 1 = sum_k d^k M^k 1.
    The series is summed by doubling: S_2K = S_K + (dM)^K S_K and (dM)^2K = (dM)^K (dM)^K, each a join on
    the shared index and an aggregate, so 2^s terms take s steps (eight steps leave less than 1e-15).
    Trips are first reduced to weighted edges, so the steps work on the graph, not the trips; each step
    is written under the session's checkpoint folder and read back to keep lineage short.
    """
    s = cleaned(spark, data_dir, "pickup_community_area", "dropoff_community_area").where(
        F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull()
    )
    edges = s.groupBy(F.col("pickup_community_area").alias("src"), F.col("dropoff_community_area").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    # Entries of d M: row i = destination, column j = source.
    q = edges.join(out, "src").select(
        F.col("dst").alias("i"), F.col("src").alias("j"), (DAMPING * F.col("w") / F.col("out_w")).alias("v")
    )
    q = materialize(q)
    nodes = q.select(F.col("i").alias("area")).union(q.select(F.col("j").alias("area"))).distinct()
    total = materialize(nodes.withColumn("x", F.lit(1.0)))
    if total.isEmpty():
        return spark.createDataFrame([], "area bigint, rank double")
    weight = DAMPING
    while weight > tol:
        qa, qb = q.alias("a"), q.alias("b")
        applied = qa.join(total.alias("t"), F.col("a.j") == F.col("t.area")).groupBy(F.col("a.i").alias("area")).agg(
            F.sum(F.col("a.v") * F.col("t.x")).alias("dx")
        )
        total = materialize(
            total.join(applied, "area", "left").select("area", (F.col("x") + F.coalesce(F.col("dx"), F.lit(0.0))).alias("x"))
        )
        if weight * weight > tol:
            q = materialize(
                qa.join(qb, F.col("a.j") == F.col("b.i"))
                .groupBy(F.col("a.i").alias("i"), F.col("b.j").alias("j"))
                .agg(F.sum(F.col("a.v") * F.col("b.v")).alias("v"))
            )
        weight = weight * weight
    norm = total.agg(F.sum("x")).collect()[0][0]
    return total.select("area", (F.col("x") / F.lit(norm)).alias("rank"))
