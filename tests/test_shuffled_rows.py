"""Whole rows are shuffled only where they must meet others. All rows are made up for the tests."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from reckonry.operators import (
    entities,
    groups,
    movements,
    partner_files,
    partner_history,
)
from reckonry.operators.entities import LOAN
from tests.builders import day, event, line, payment, sendings, values


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written to shuffles that include ``column``."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        children = node.children()
        return rows_written + sum(
            count_in_subtree(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def test_only_the_highest_version_of_a_loan_is_shuffled(raw_tables):
    batches = [[event(f"L{n}", sequence) for n in range(5)] for sequence in (1, 2, 3)]
    events_df = groups.union_by_name(
        *(raw_tables(lending_events=batch).events("lending") for batch in batches)
    )
    loans_df = entities.current_state(LOAN, events_df)
    assert values(loans_df, "sequence") == [3] * 5
    assert count_shuffled_rows(loans_df, "payload") == 5


def test_highest_version_is_kept_when_bloom_filter_is_saturated(
    raw_tables, monkeypatch
):
    monkeypatch.setattr(groups, "_BLOOM_WORDS", 1)
    versions = [event(f"L{n}", sequence) for n in range(100) for sequence in (1, 3, 2)]
    loans_df = entities.current_state(
        LOAN, raw_tables(lending_events=versions).events("lending")
    )
    assert values(loans_df, "sequence") == [3] * 100


def test_only_duplicate_money_events_are_shuffled(raw_tables):
    payments = [payment(f"R{n}", 100, "2025-06-01") for n in range(20)]
    duplicate = payment("R0", 999, "2025-06-01", loaded="2025-06-20 10:00")
    movements_df = movements.money_movements(
        raw_tables(lending_events=[duplicate, *payments]).events("lending")
    )
    assert values(movements_df, "amount_paise") == [100] * 20
    assert count_shuffled_rows(movements_df, "payment_ref") == 1


def test_only_partner_lines_with_duplicate_keys_are_shuffled(raw_tables):
    lines = [*(line(f"T{n}") for n in range(20)), line("T0", "99.00")]
    raw = raw_tables(**sendings(("V1", "2025-06-30", lines)))
    files_df = partner_files.build_snapshot_approval(
        raw["partner_lines"], raw["partner_controls"]
    )
    records_df = partner_history.get_latest_records(raw["partner_lines"], files_df)
    assert values(records_df, "amount_paise") == [1000] * 20
    assert count_shuffled_rows(records_df, "payment_ref") == 1


@pytest.mark.parametrize("name", ["loan_event_history", "money_events"])
def test_monthly_tables_are_loaded_without_a_shuffle(spark, lake, monkeypatch, name):
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer: DataFrameWriter, path: str) -> None:
        shuffle_counts.append(count_shuffled_rows(writer._df, "id"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    df = spark.range(10).selectExpr(
        "id", "make_date(2025, 5 + id % 2, 15) AS business_date"
    )
    df = df.selectExpr("*", "cast(business_date AS timestamp_ntz) AS loaded_at")
    for load in (lake[name].append, lake[name].overwrite):
        load(df)
        june_df = lake[name].read(lambda month: month == day("2025-06-01"))
        assert values(june_df, "id") == [1, 3, 5, 7, 9]
    assert shuffle_counts == [0, 0]
