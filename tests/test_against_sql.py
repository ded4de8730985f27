"""Each job with reference SQL returns the same rows as DuckDB running that SQL, on the
small tables and on the tables with nulls, repeats and odd values."""

import pytest

from skygrid.testing.compare import diff, duckdb_result, spark_result
from tests.conftest import tables
from tests.jobs import WITH_SQL


@pytest.mark.parametrize("name", sorted(WITH_SQL))
@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_job_matches_sql(spark, name, data):
    fn, sql = WITH_SQL[name]
    d = tables(data)
    got = spark_result(fn(spark, d))
    assert diff(got, duckdb_result(d, sql)) is None
