"""Every query that has a DuckDB statement returns the same rows as the statement."""

import pytest

import compare
from portolan.plans.duckdb_sql import statements

STATEMENTS = statements()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, name, scale):
    raw = compare.data_dir(scale)
    df = compare.query_function(name)(spark, raw)
    cols, expected = compare.duckdb_rows(STATEMENTS[name], raw)
    assert df.columns == cols
    assert compare.differences([tuple(r) for r in df.collect()], expected) == []
