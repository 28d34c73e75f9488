import duckdb
import pytest

from reckonry.llm import definitions, queries
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "name", ["exact_copies", "repeated_passages", "benchmark_contamination"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        result = connection.sql(getattr(definitions, name.upper()))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)
