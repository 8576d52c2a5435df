"""Each job with a DuckDB statement returns exactly the rows the statement returns.

Runs on the sf0.01 data set and on the small data set with NULLs, repeated
rows and repeated keys, when present.
"""

from __future__ import annotations

import pytest

from lzaudit.catalog import JOBS, duckdb_statements
from tests.rows import diff, duck_connection, duck_rows, spark_rows

SQL = duckdb_statements()
DATA_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATA_SETS)
def data(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} data set")
    return str(path), duck_connection(str(path))


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_duckdb_statements(spark, data, name):
    path, con = data
    got = spark_rows(JOBS[name](spark, path))
    want = duck_rows(con, SQL[name])
    assert got == want, diff(got, want)
