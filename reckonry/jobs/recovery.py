"""Recovery: rebuild cleaned tables from raw events and compare them with the incremental ones."""

from functools import partial

from pyspark.sql import DataFrame

from reckonry.alerts import fail_on_violations
from reckonry.functions.expressions import literal, named_columns, total
from reckonry.jobs import cleaning
from reckonry.operators import entities, events, movements, schedules
from reckonry.operators.entities import APPLICATION, LOAN
from reckonry.operators.groups import union_by_name
from reckonry.session import run_concurrently
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize

# Maps each rebuilt table to the column used as its control total.
CONTROL_TOTALS = {
    "loan_event_history": "amount_paise",
    "loans_current": "principal_paise",
    "applications_current": "requested_amount_paise",
    "loan_installments": "emi_due_paise",
    "money_movements": "amount_paise",
}
# By default, to_json truncates timestamps to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


def rebuild(lake: Lake, messages: DataFrame) -> None:
    """Run a full refresh of the cleaned lending and money tables from all messages."""

    def rebuild_loans() -> None:
        loans_table = lake[LOAN.table]
        loans_table.overwrite(entities.current_state(LOAN, messages))
        lake["loan_installments"].overwrite(schedules.installments(loans_table.read()))

    run_concurrently(
        lake.spark,
        rebuild_loans,
        lambda: lake["loan_event_history"].overwrite(
            events.loan_event_history(messages)
        ),
        lambda: lake[APPLICATION.table].overwrite(
            entities.current_state(APPLICATION, messages)
        ),
        lambda: lake["money_events"].overwrite(movements.money_events(messages)),
    )


def compare_tables(
    rebuilt: DataFrame, incremental: DataFrame, control_column: str
) -> DataFrame:
    """Compare two tables on every column, treating nulls as equal, and return a one-row summary.

    Rows are hashed with SHA-256 before the shuffle, so its size does not depend on payload size.
    """
    combined = union_by_name(
        rebuilt.selectExpr("*", "1 AS in_rebuilt"),
        incremental.selectExpr("*", "1 AS in_incremental"),
    )
    row_json_expr = f"to_json(struct({', '.join(f'`{c}`' for c in rebuilt.columns)}), {_TIMESTAMP_FORMAT_OPTIONS})"
    return (
        combined.groupBy(
            control_column, *named_columns(_digest=f"unhex(sha2({row_json_expr}, 256))")
        )
        .agg(
            *named_columns(
                in_rebuilt="count(in_rebuilt)", in_incremental="count(in_incremental)"
            )
        )
        .agg(
            *named_columns(
                rebuilt_rows=total("in_rebuilt"),
                incremental_rows=total("in_incremental"),
                differing_rows=total("abs(in_rebuilt - in_incremental)"),
                total_paise=total(f"{control_column} * in_rebuilt"),
            )
        )
    )


def validate_rebuild(rebuilt: Lake, incremental: Lake) -> DataFrame:
    """Run `compare_tables` on each rebuilt table and its incremental counterpart.

    Raises `CheckFailed` on any difference.
    """

    def read_table(lake: Lake, name: str) -> DataFrame:
        return (
            cleaning.read_movements(lake)
            if name == "money_movements"
            else lake[name].read()
        )

    def build_comparison(name: str) -> DataFrame:
        comparison = compare_tables(
            read_table(rebuilt, name),
            read_table(incremental, name),
            CONTROL_TOTALS[name],
        )
        return materialize(comparison.selectExpr(f"{literal(name)} AS table_name", "*"))

    report = union_by_name(
        *run_concurrently(
            rebuilt.spark, *(partial(build_comparison, name) for name in CONTROL_TOTALS)
        )
    )
    fail_on_violations(
        report.filter("differing_rows > 0"),
        "kept tables differ from their rebuild",
        rebuilt,
    )
    return report
