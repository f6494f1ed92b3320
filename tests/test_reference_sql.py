"""Every job with reference SQL returns exactly what DuckDB computes from the same tables."""

import os

import pytest

from tests.support import data_dir, duck_rows, duckdb_views, diff, spark_rows
from utxoflow import jobs
from utxoflow.reference_sql import BY_QUERY

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = spark_rows(df)
    want = duck_rows(duckdb_views(folder), BY_QUERY[name], df.columns)
    assert got == want, diff(got, want)
