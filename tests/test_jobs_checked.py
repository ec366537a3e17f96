"""Jobs without reference SQL, checked against brute force in Python, exact round trips or held-out
quality, on the sf0.01 tables."""

from __future__ import annotations

import csv
import json
import math
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tripline.plans import audits, estimates, landing, models, trips
from tripline.schemas import TEXT_FIELDS, TRIP_FIELDS
from tripline.streaming import monitors


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    """The sf0.01 tables and the odd copy with nulls, repeated rows and repeated keys."""
    import os

    return os.path.join(data_root, request.param)


def python_normalize(name: str) -> str:
    """Header normalisation written with Python's own Unicode-aware regex."""
    return re.sub(r"[^\w]+", "_", name.strip().lower()).strip("_")


def export_files(sf_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{sf_dir}/export_lines.parquet') ORDER BY file_name, line_no"
    ).fetchall()
    files = defaultdict(list)
    for name, no, line in rows:
        files[name].append((no, line))
    return files


def python_records(sf_dir, missing):
    out = []
    for name, lines in export_files(sf_dir).items():
        header = next(csv.reader([lines[0][1]]))
        names = [python_normalize(h) for h in header]
        for no, line in lines[1:]:
            if line == "":
                continue
            cells = next(csv.reader([line]))
            rec = {n: (cells[i] if i < len(cells) else missing) for i, n in enumerate(names)}
            out.append((name, no, rec))
    return out


def test_normalize_headers_matches_python_csv(spark, tables):
    got = {r.file_name: (r.raw_names, r.clean_names, r.ok) for r in landing.normalize_headers(spark, tables).collect()}
    for name, lines in export_files(tables).items():
        raw = next(csv.reader([lines[0][1]]))
        clean = [python_normalize(h) for h in raw]
        ok = all(clean) and len(set(clean)) == len(clean)
        assert got[name] == (raw, clean, ok)


def test_clean_csv_matches_python_csv(spark, tables):
    got = sorted(tuple(r) for r in landing.clean_csv(spark, tables).collect())
    want = sorted((f, n, *[rec.get(c, "") for c in TRIP_FIELDS]) for f, n, rec in python_records(tables, ""))
    assert got == want


def test_publishing_reports_its_count(spark, tables, caplog, monkeypatch):
    exports = landing.clean_records(spark.read.parquet(f"{tables}/export_lines.parquet"), missing=None)
    caplog.set_level("INFO", logger=landing.__name__)
    sent = landing.publish_records(exports.records, exports.columns, landing.scratch_dir(spark, "counted") + "/topic")
    assert sent == exports.records.count() > 0
    assert f"published {sent} messages" in caplog.text
    monkeypatch.setattr(landing, "publish", lambda *args, **options: sent - 1)
    with pytest.raises(RuntimeError, match="published"):
        landing.publish_records(exports.records, exports.columns, "unused")


def test_publish_csv_messages_match_records(spark, tables):
    got = landing.publish_csv(spark, tables)
    rows = got.collect()
    assert all(r.ingestion_timestamp.endswith("+00:00") for r in rows)
    stamps = {r.ingestion_timestamp for r in rows}
    assert len(stamps) == 1
    trip_part = sorted(tuple(r[c] for c in TRIP_FIELDS) for r in rows)
    want = sorted(tuple(rec.get(c) for c in TRIP_FIELDS) for _, _, rec in python_records(tables, None))
    assert trip_part == want


def test_csv_to_bronze_lands_every_record(spark, sf001):
    table = landing.csv_to_bronze(spark, sf001)
    rows = table.collect()
    want = sorted(tuple(rec.get(c) for c in TRIP_FIELDS) for _, _, rec in python_records(sf001, None))
    assert sorted(tuple(r[c] for c in TRIP_FIELDS) for r in rows) == want
    assert all(r.ingestion_date is not None and r.ingestion_year == r.ingestion_date.year for r in rows)


MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
           "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def test_csv_scan_inferred_matches_python(spark, tables):
    got = {r.column_name: (r.inferred_type, r.null_cells) for r in audits.csv_scan_inferred(spark, tables).collect()}
    cells = defaultdict(list)
    for _, _, rec in python_records(tables, None):
        for k, v in rec.items():
            cells[k].append(None if v is None or v in MISSING else v)
    num = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    for col, vals in cells.items():
        present = [v for v in vals if v is not None]
        if not present:
            kind = "string"
        elif all(re.fullmatch(r"[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in present):
            kind = "bigint"
        elif all(num.match(v) for v in present):
            kind = "double"
        elif all(v in ("true", "false") for v in present):
            kind = "boolean"
        else:
            kind = "string"
        assert got[col] == (kind, len(vals) - len(present)), col


def python_reason(value):
    if value is None:
        return "null_value"
    if len(value) == 0:
        return "empty_value"
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    tid = obj.get("trip_id")
    if not isinstance(tid, str) or tid == "":
        return "missing_trip_id"
    return None


def test_quarantine_matches_python(spark, tables):
    got = sorted((r.partition, r.offset, r.reason) for r in audits.quarantine_bad_messages(spark, tables).collect())
    con = duckdb.connect()
    msgs = con.execute(f"SELECT \"partition\", \"offset\", value FROM read_parquet('{tables}/topic_log.parquet')").fetchall()
    want = sorted((p, o, python_reason(v)) for p, o, v in msgs if python_reason(v) is not None)
    assert got == want


def test_stream_dedup_keeps_each_trip_once(spark, tables):
    got = monitors.stream_dedup_trips(spark, tables)
    rows = got.collect()
    ids = [r.trip_id for r in rows]
    assert len(ids) == len(set(ids))
    con = duckdb.connect()
    want = {r[0] for r in con.execute(
        f"SELECT DISTINCT json_extract_string(decode(value), '$.trip_id') FROM read_parquet('{tables}/topic_log.parquet') "
        "WHERE value IS NOT NULL AND CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END"
    ).fetchall() if r[0] is not None}
    assert set(ids) == want


def test_stream_late_drop_counts_at_most_all(spark, sf001):
    rows = monitors.stream_late_drop(spark, sf001).collect()
    assert len({r.day for r in rows}) == len(rows)
    assert sum(r.messages for r in rows) <= spark.read.parquet(f"{sf001}/topic_log.parquet").count()


def test_bronze_compaction_keeps_rows_and_cuts_files(spark, tables):
    out = audits.bronze_compaction(spark, tables)
    raw = spark.read.parquet(f"{tables}/bronze_trips.parquet")
    assert sorted(map(str, out.collect())) == sorted(map(str, raw.collect()))
    files = out.select(F.input_file_name().alias("f")).distinct().count()
    parts = raw.select("ingestion_year", "ingestion_month", "ingestion_day").distinct().count()
    assert files == parts


def test_silver_merge_is_idempotent(spark, tables):
    from tripline.operators.silver import merge_latest, silver_with_record_time

    target = silver_with_record_time(spark.read.parquet(f"{tables}/bronze_trips.parquet"))
    updates = silver_with_record_time(audits.landed_topic(spark, tables, keep=()))
    once = merge_latest(target, updates)
    twice = merge_latest(once, updates)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.count() == once.select("trip_id").distinct().count()


# ---------------------------------------------------------------- estimates


def test_approx_distinct_taxis_within_five_percent(spark, tables):
    s = trips.cleaned(spark, tables).where((F.col("taxi_id") != "") & F.col("trip_start").isNotNull())
    exact = {r.d: r.n for r in s.groupBy(F.to_date("trip_start").alias("d")).agg(F.count_distinct("taxi_id").alias("n")).collect()}
    for r in estimates.approx_distinct_taxis(spark, tables).collect():
        assert abs(r.taxis_est - exact[r.trip_date]) <= 0.05 * exact[r.trip_date]


def test_approx_fare_quantiles_rank_error(spark, tables):
    from tripline.functions import company_key

    s = trips.cleaned(spark, tables).where(F.col("fare").isNotNull()).select(company_key().alias("c"), "fare")
    fares = defaultdict(list)
    for r in s.collect():
        fares[r.c].append(r.fare)
    for r in estimates.approx_fare_quantiles(spark, tables).collect():
        vals = sorted(fares[r.company])
        n = len(vals)
        assert r.trips == n
        for est, p in ((r.p50_est, 0.5), (r.p90_est, 0.9)):
            lo = sum(v < est for v in vals)
            hi = sum(v <= est for v in vals)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_heavy_taxis_bounds(spark, tables):
    landed = audits.landed_topic(spark, tables, keep=()).where((F.col("taxi_id") != ""))
    counts = Counter(r.taxi_id for r in landed.select("taxi_id").collect())
    n = sum(counts.values())
    got = {r.taxi_id: r.est_messages for r in estimates.approx_heavy_taxis(spark, tables).collect()}
    for taxi, c in counts.items():
        if c >= 0.01 * n:
            assert taxi in got
        if c < 0.005 * n:
            assert taxi not in got
    for taxi, est in got.items():
        assert abs(est - counts[taxi]) <= 0.005 * n


def test_sample_trips_by_company_rates(spark, sf001):
    from tripline.functions import company_key

    s = trips.cleaned(spark, sf001)
    sizes = Counter(r.c for r in s.select(company_key().alias("c")).collect())
    sample = estimates.sample_trips_by_company(spark, sf001).collect()
    assert len({r.trip_id for r in sample}) == len(sample)
    kept = Counter(r.company for r in sample)
    for c, n in sizes.items():
        assert abs(kept.get(c, 0) - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1
    silver = {r.trip_id: r.trip_total for r in s.select("trip_id", "trip_total").collect()}
    assert all(silver[r.trip_id] == r.trip_total for r in sample)


# ---------------------------------------------------------------- models


@pytest.fixture(scope="module")
def silver001(spark, sf001):
    return trips.cleaned(spark, sf001).cache()


def test_fare_regression_quality(spark, sf001, silver001):
    pred = models.fare_regression(spark, sf001).join(silver001, "trip_id")
    mad = pred.select(F.median(F.abs(F.col("predicted_total") - F.col("trip_total")))).first()[0]
    assert mad <= 2.5


def test_tip_classifier_quality(spark, sf001, silver001):
    pred = models.tip_classifier(spark, sf001).join(silver001, "trip_id").withColumn("label", (F.col("tips") > 0).cast("double"))
    assert pred.where((F.col("p_tipped") < 0) | (F.col("p_tipped") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_tipped", labelCol="label").evaluate(pred)
    assert auc >= 0.85


def test_duration_regression_quality(spark, sf001, silver001):
    pred = models.duration_regression(spark, sf001).join(silver001, "trip_id")
    rel = pred.select(F.median(F.abs(F.col("predicted_seconds") - F.col("trip_seconds")) / F.col("trip_seconds"))).first()[0]
    assert rel <= 0.40


def test_area_pagerank_solves_its_equation(spark, sf001, silver001):
    ranks = {r.area: r.rank for r in models.area_pagerank(spark, sf001).collect()}
    edges = Counter(
        (r.pickup_community_area, r.dropoff_community_area)
        for r in silver001.where(F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull()).collect()
    )
    nodes = {a for e in edges for a in e}
    assert set(ranks) == nodes
    n = len(nodes)
    out = Counter()
    for (u, _), w in edges.items():
        out[u] += w
    dangling = sum(ranks[d] for d in nodes if out[d] == 0)
    for v in nodes:
        inflow = sum(ranks[u] * w / out[u] for (u, vv), w in edges.items() if vv == v)
        assert abs(ranks[v] - (0.15 / n + 0.85 * (inflow + dangling / n))) < 1e-12
    assert abs(sum(ranks.values()) - 1) < 1e-12


def test_pickup_kmeans_zones(spark, sf001, silver001):
    zones = models.pickup_kmeans(spark, sf001).collect()
    assert len(zones) == 12
    assert sum(z.trips for z in zones) == silver001.where(F.col("pickup_centroid_latitude").isNotNull() & F.col("pickup_centroid_longitude").isNotNull()).count()


def test_demand_forecast_covers_the_next_week(spark, sf001, silver001):
    rows = models.demand_forecast(spark, sf001).collect()
    end = silver001.agg(F.max(F.date_trunc("hour", "trip_start"))).first()[0]
    assert rows and all(0 < (r.hour_start - end).total_seconds() <= 168 * 3600 for r in rows)
    areas = silver001.where(F.col("pickup_community_area").isNotNull() & F.col("trip_start").isNotNull())
    assert len(rows) == 168 * areas.select("pickup_community_area").distinct().count()
    assert all(r.forecast_trips >= 0 for r in rows) and any(r.forecast_trips > 0 for r in rows)


def test_text_fields_constant():
    assert len(TEXT_FIELDS) == 24 and TEXT_FIELDS[-1] == "ingestion_timestamp"


def test_bronze_partition_files_counts_every_landed_row(spark, sf001):
    rows = audits.bronze_partition_files(spark, sf001).collect()
    assert all(r.files >= 1 and r.bytes > 0 for r in rows)
    assert sum(r.rows for r in rows) == spark.read.parquet(f"{sf001}/topic_log.parquet").count()
    keys = [(r.ingestion_year, r.ingestion_month, r.ingestion_day) for r in rows]
    assert len(keys) == len(set(keys))


def test_stream_ingest_progress_accounts_for_every_message(spark, sf001):
    rows = landing.stream_ingest_progress(spark, sf001).collect()
    assert rows and all(r.trigger_ms >= 0 for r in rows)
    assert sum(r.input_rows for r in rows) == spark.read.parquet(f"{sf001}/topic_log.parquet").count()


def test_demand_forecast_beats_a_uniform_split_on_a_held_out_week(spark, data_root):
    import os

    sf01 = os.path.join(data_root, "sf0.1")
    until = "2024-06-01 00:00:00"
    forecast = models.demand_forecast(spark, sf01, until=until)
    per_area = {r.pickup_area: r.f for r in forecast.groupBy("pickup_area").agg(F.sum("forecast_trips").alias("f")).collect()}
    silver = trips.cleaned(spark, sf01).where(F.col("pickup_community_area").isNotNull())
    week = silver.where(
        (F.col("trip_start") >= F.lit(until).cast("timestamp_ntz"))
        & (F.col("trip_start") < F.lit(until).cast("timestamp_ntz") + F.expr("INTERVAL 7 DAYS"))
    )
    actual = {r.pickup_community_area: r.n for r in week.groupBy("pickup_community_area").agg(F.count(F.lit(1)).alias("n")).collect()}
    areas = set(actual) | set(per_area)
    total = sum(actual.values())
    model_error = sum(abs(per_area.get(a, 0.0) - actual.get(a, 0)) for a in areas)
    uniform_error = sum(abs(total / len(areas) - actual.get(a, 0)) for a in areas)
    assert total > 0 and model_error < uniform_error


def test_pickup_kmeans_assigns_nearest_zone_and_cuts_cost(spark, sf001, silver001):
    zones = models.pickup_kmeans(spark, sf001).collect()
    centers = [(z.zone, z.center_latitude, z.center_longitude) for z in zones]
    pts = [
        (r.pickup_centroid_latitude, r.pickup_centroid_longitude)
        for r in silver001.where(F.col("pickup_centroid_latitude").isNotNull() & F.col("pickup_centroid_longitude").isNotNull())
        .select("pickup_centroid_latitude", "pickup_centroid_longitude")
        .collect()
    ]
    assigned = Counter()
    cost = 0.0
    for lat, lon in pts:
        d, zone = min(((lat - c_lat) ** 2 + (lon - c_lon) ** 2, z) for z, c_lat, c_lon in centers)
        assigned[zone] += 1
        cost += d
    assert {z.zone: z.trips for z in zones if z.trips} == dict(assigned)
    mean_lat = sum(p[0] for p in pts) / len(pts)
    mean_lon = sum(p[1] for p in pts) / len(pts)
    one_zone = sum((lat - mean_lat) ** 2 + (lon - mean_lon) ** 2 for lat, lon in pts)
    assert cost < 0.25 * one_zone
