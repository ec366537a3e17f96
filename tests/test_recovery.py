"""Trips recovered from misshapen messages, which are made up for the test."""

from __future__ import annotations

from tripline.plans.recovery import recover_quarantined, recover_until_done, recovered_trips
from tripline.schemas import BRONZE_SCHEMA
from tripline.sources.tables import scratch_dir

PAYLOADS = {
    0: '{"trip_id":"fine"}',
    1: '{"Trip_ID":"a","Fare ($)":12.50,"TAXI id":null,"company":["x","y"]}',
    2: '{"trip_id":["b"],"taxi_id":["t"],"Taxi_ID":"other"}',
    3: ' [{"trip_id":"c"},5,"{\\"trip_id\\":\\"no\\"}",{"fare":"1"},{"Trip ID":"d","tips":{"k":[1]}}]',
    4: '{"trip_id":7,"Trip_ID":"hidden by the exact key"}',
    5: '{"trip_id":["a","b"]}',
    6: '{"trip_id":""}',
    7: "[]",
    8: "not json",
    9: '[[{"trip_id":"too deep"}]]',
    10: '{"trip_id":[]}',
    11: '{"trip-id":["[e"]}',
}


def _messages(spark, keys=tuple(PAYLOADS)):
    rows = [(0, i, bytearray(PAYLOADS[i].encode())) for i in keys] + [(1, 0, None), (1, 1, bytearray())]
    return spark.createDataFrame(rows, "partition int, offset bigint, value binary").selectExpr("*", "TIMESTAMP'2024-07-01 10:00:00' AS timestamp")


def test_readable_trips_are_found(spark):
    got = {(r.offset, r.item): r for r in recovered_trips(_messages(spark)).collect()}
    ids = {place: r.trip_id for place, r in got.items()}
    assert ids == {(1, 1): "a", (2, 1): "b", (3, 1): "c", (3, 5): "d", (11, 1): "[e"}
    first = got[1, 1]
    assert (float(first.fare), first.taxi_id, first.company) == (12.5, None, '["x","y"]')
    assert got[2, 1].taxi_id == "t" and got[3, 5].tips == '{"k":[1]}'


def test_a_second_run_lands_nothing_twice(spark):
    work = scratch_dir(spark, "test-recover")
    paths = [f"{work}/{name}" for name in ("topic", "bronze", "recovered", "quarantine", "checkpoint")]
    _messages(spark).write.parquet(paths[0])
    for more in (False, False, True):
        if more:
            _messages(spark, [3]).where("offset = 3").write.mode("append").parquet(paths[0])
        recover_until_done(spark, *paths)
        assert spark.read.schema(BRONZE_SCHEMA).parquet(paths[1]).count() == (7 if more else 5)
    assert sorted(r.offset for r in spark.read.parquet(paths[3]).where("partition = 0").collect()) == [4, 5, 6, 7, 8, 9, 10]


def test_every_renamed_id_in_the_topic_is_recovered(spark, sf001):
    rows = recover_quarantined(spark, sf001).collect()
    assert rows and all(r.trip_id and r.item >= 1 for r in rows)
    assert len({(r.partition, r.offset, r.item) for r in rows}) == len(rows)
