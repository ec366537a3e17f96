"""Each job with reference SQL returns the same rows as DuckDB running that SQL over the same tables,
on the sf0.01 tables and on the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.conftest import normalized_rows
from tripline.plans.catalog import jobs
from tripline.plans.sql import available, reference_sql

TABLES = ("bronze_trips", "topic_log", "export_lines")
FOLDERS = ("sf0.01", "odd")
_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    result = jobs()[name](spark, path)
    expected = duck(path).sql(reference_sql(name))
    assert result.columns == expected.columns
    got = normalized_rows(result.collect())
    want = normalized_rows(expected.fetchall())
    assert len(got) == len(want)
    assert got == want
