"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from scoreloom import jobs
from scoreloom.oracles import reference_sql

from .compare import assert_same_rows, duckdb_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, path).collect()
    want = duckdb_rows(path, reference_sql()[name])
    assert_same_rows(got, want)
