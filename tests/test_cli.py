"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import os

from tripline.__main__ import main
from tripline.sources.tables import scratch_dir


def test_cli_writes_a_job_result(spark, sf001):
    out = scratch_dir(spark, "test-cli") + "/daily"
    main(["daily_trip_summary", sf001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["trip_date", "trips", "total_miles", "total_revenue", "avg_seconds"]
    assert written.count() > 0


def test_cli_lists_every_job():
    from tripline.plans.catalog import jobs

    names = jobs()
    assert len(names) >= 60
    assert all(callable(f) for f in names.values())
    assert os.path.basename(main.__code__.co_filename) == "__main__.py"


def test_steps_take_paths(spark, tmp_path, capsys):
    (tmp_path / "trips.csv").write_text("Trip ID,Fare\nt1,5\nt2,7\n")
    files, topic, table, checkpoint, clean = (str(tmp_path / name) for name in ("trips.csv", "topic", "table", "checkpoint", "clean"))
    main(["clean", files, clean])
    assert spark.read.option("header", True).csv(f"{clean}/file_name=trips.csv").columns == ["trip_id", "fare"]
    main(["publish", files, topic])
    main(["ingest", topic, table, checkpoint, "--once"])
    main(["sql", table, "SELECT concat('rows: ', count(*)) AS n FROM bronze_trips WHERE fare > 4"])
    printed = capsys.readouterr().out
    assert "published 2 messages" in printed and "rows: 2" in printed
