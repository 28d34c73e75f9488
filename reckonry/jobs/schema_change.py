"""Schema evolution: add new optional payload fields to populated loan tables and backfill them."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reckonry.errors import SchemaDrift
from reckonry.operators.entities import LOAN
from reckonry.operators.payload_fields import (
    FieldTypes,
    resolve_column_names,
    with_fields,
)
from reckonry.storage.lake import Lake
from reckonry.storage.table import Table


def map_loan_fields(lake: Lake, fields: FieldTypes) -> None:
    """Add and backfill a column per field in loan history, and per state field in current loans.

    Each table is updated in a single write and records the fields in its metadata so later loads
    populate them too. Fields that are already mapped are skipped, so a failed run is safe to retry.
    """
    history_table = lake["loan_event_history"]

    def backfill_from_latest_event(
        loans_df: DataFrame, new_fields: FieldTypes
    ) -> DataFrame:
        values_df = history_table.read().selectExpr(
            "event_id AS last_event_id", *resolve_column_names(new_fields)
        )
        return loans_df.join(values_df, "last_event_id", "left").select(
            *loans_df.columns, *resolve_column_names(new_fields)
        )

    _add_columns(history_table, fields, with_fields)
    state_fields = {
        path: dtype for path, dtype in fields.items() if path.startswith("state.")
    }
    _add_columns(lake[LOAN.table], state_fields, backfill_from_latest_event)


def _add_columns(
    table: Table,
    fields: FieldTypes,
    backfill: Callable[[DataFrame, FieldTypes], DataFrame],
) -> None:
    df = table.read()
    mapped_fields = table.notes.get("fields", {})
    new_fields = {
        path: dtype
        for path, dtype in fields.items()
        if mapped_fields.get(path) != dtype
    }
    columns = [*df.columns, *resolve_column_names(new_fields)]
    if len(set(columns)) < len(columns):
        raise SchemaDrift(
            f"{table.path}: {sorted(new_fields)} would change a column, not add one"
        )
    if new_fields:
        table.overwrite(
            backfill(df, new_fields),
            {"fields": mapped_fields | new_fields},
            new_columns=resolve_column_names(new_fields),
        )
