"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reckonry.sources.schemas import RAW_TABLES


def run_sql(
    sql: str, data_dir: str, loaded_before: datetime | None = None
) -> list[dict]:
    """Run a query on the raw tables, optionally restricted to rows loaded before a cutoff."""
    with duckdb.connect() as connection:
        for name, columns in RAW_TABLES.items():
            load_col = next(
                (c for c in ("_file_loaded_at", "_loaded_at") if c in columns), None
            )
            where_clause = (
                f"WHERE {load_col} < '{loaded_before}'"
                if load_col and loaded_before
                else ""
            )
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}' {where_clause}")
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
):
    """Assert that columns and rows match, including duplicate counts but ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _to_hashable,
                collect_as_dicts(data) if isinstance(data, DataFrame) else data,
            )
        )
        for data in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {extra[:2]}; "
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )
