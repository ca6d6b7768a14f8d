"""Each query with a plain-SQL statement returns what DuckDB returns for that SQL."""

import pytest

from gustline import queries
from gustline.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_sql(spark, data_dir, tables, name):
    base = f"{data_dir}/{tables}"
    expected = duckdb_rows(reference_sql(name), base)
    actual = spark_rows(getattr(queries, name)(spark, base))
    assert_same_rows(actual, expected, name)
