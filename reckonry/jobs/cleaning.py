"""Incrementally update the cleaned tables from message batches, which must be in load order.

Each step is idempotent, so messages can be replayed any number of times.
"""

from pyspark.sql import DataFrame

from reckonry.operators import entities, events, movements, schedules
from reckonry.operators.entities import LOAN, Entity
from reckonry.operators.groups import KeySet, anti_join_stored
from reckonry.operators.payload_fields import resolve_column_names, with_fields
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize
from reckonry.storage.table import DatePredicate


def append_history(lake: Lake, messages: DataFrame) -> None:
    """Append new loan events to the history, skipping duplicates however late they arrive."""
    history = lake["loan_event_history"]
    fields = history.notes.get("fields", {})
    history.insert_new(with_fields(events.loan_event_history(messages), fields))


def merge_movements(lake: Lake, messages: DataFrame) -> None:
    """Insert new money events, skipping duplicates; see `read_movements`."""
    lake["money_events"].insert_new(movements.money_events(messages))


def read_movements(lake: Lake, month_filter: DatePredicate | None = None) -> DataFrame:
    """Read the movements stored by `merge_movements`, optionally filtered by business month."""
    return movements.filter_money_movements(lake["money_events"].read(month_filter))


def upsert_state(lake: Lake, entity: Entity, messages: DataFrame) -> None:
    """Upsert the batch's latest records into an entity table, never overwriting a newer version.

    A ledger of processed event IDs filters out later duplicates, even if their payloads differ.
    It is written last, so an interrupted batch is reprocessed on retry.
    """
    new_events = entities.get_candidate_events(entity, messages)
    ledger = lake[entity.ledger]
    if entity.counts_copies:
        lake[entity.table].upsert(entities.build_state_from_events(entity, new_events))
        return
    new_events = materialize(
        anti_join_stored(new_events, ledger.read(), ["event_id"])
        if ledger.exists
        else new_events
    )
    lake[entity.table].upsert(entities.build_state_from_events(entity, new_events))
    ledger.append(new_events.select("event_id"))


def read_current_state(lake: Lake, entity: Entity) -> DataFrame:
    """Read an entity's current state, excluding the internal columns used for version checks."""
    return lake[entity.table].read().selectExpr(*entity.columns)


def apply_history(lake: Lake) -> None:
    """Update the current loans table from unprocessed history batches."""
    history = lake["loan_event_history"]
    loans = lake[LOAN.table]
    metadata = loans.notes
    latest_batch = history.batch
    if metadata.get("history_batch", 0) < latest_batch:
        new_history = history.read(after_batch=metadata.get("history_batch", 0))
        latest_state = entities.build_loan_state_from_history(
            new_history, *resolve_column_names(metadata.get("fields", {}))
        )
        loans.upsert(latest_state, {"history_batch": latest_batch})


def replace_installments(lake: Lake, messages: DataFrame) -> None:
    """Replace the installments of each loan in the batch with its stored schedule, even if empty."""
    loan_messages = messages.filter(LOAN.topic.condition)
    affected_keys = KeySet(
        loan_messages.selectExpr("aggregate_id AS loan_id").distinct()
    )
    loans = lake[LOAN.table].read(keys=affected_keys)
    lake["loan_installments"].replace_keys(schedules.installments(loans), affected_keys)


def update_loans(lake: Lake, messages: DataFrame) -> None:
    """Append history, then derive state from it, so a failure between the steps loses no data."""
    append_history(lake, messages)
    apply_history(lake)


def apply_change_log(lake: Lake, changes: DataFrame) -> None:
    """Upsert legacy changes, keeping tombstones so older changes cannot restore deleted rows."""
    lake["mandate_changes"].upsert(entities.get_latest_changes(changes))
