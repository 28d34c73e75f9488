"""Tables maintained incrementally from event streams.

None of these queries has a watermark, because late events must never be dropped. The target table
serves as their state, and every write is idempotent, so replaying a micro-batch changes nothing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reckonry.functions.expressions import is_in
from reckonry.jobs import cleaning
from reckonry.operators import delivery, entities, events, movements
from reckonry.operators.groups import collect_distinct_dates
from reckonry.storage.lake import Lake
from reckonry.streaming.runtime import start_foreach_batch

DISTINCT_EVENT_COLUMNS = (
    """event_id topic event_type aggregate_id sequence event_time_utc
    customer_id amount_paise""".split()
)


def keep_distinct_events(
    lake: Lake, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events, appending the first delivery of each to ``distinct_events``.

    Spark's built-in streaming deduplication keeps an arbitrary duplicate within a micro-batch.
    Deduplicating the batch explicitly and anti-joining it against the table is deterministic.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = events.distinct_events(events.stage_events(batch_df))
        output_df = deduplicated_df.selectExpr(*DISTINCT_EVENT_COLUMNS, "loaded_at")
        lake["distinct_events"].insert_new(output_df)

    return start_foreach_batch(messages, lake, "distinct_events", every, write_batch)


def keep_latest_state(
    lake: Lake, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the highest version of each entity in each topic into ``latest_state``."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        lake["latest_state"].upsert(entities.latest_statuses(batch_df))

    return start_foreach_batch(messages, lake, "latest_state", every, write_batch)


def latest_state(lake: Lake) -> DataFrame:
    """Read the table written by `keep_latest_state`, without its tie-breaker columns."""
    state_df = (
        lake["latest_state"].read().drop("kafka_offset", "_file_name", "_file_row")
    )
    return state_df.withColumnRenamed("last_event_id", "event_id")


def keep_loans(
    lake: Lake, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain loan history and state. Late events are recorded but never overwrite newer state.

    State is derived from the history, not the batch, so a failure between the writes loses no data.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        cleaning.update_loans(lake, batch_df)

    return start_foreach_batch(messages, lake, "loans", every, write_batch)


def get_loans_with_late_event_counts(lake: Lake) -> DataFrame:
    """Return each loan's state and out-of-order event count from the `keep_loans` tables."""
    state_df = lake[entities.LOAN.table].read()
    return state_df.select(
        "loan_id", "sequence", "status", "outstanding_principal_paise"
    ).join(
        events.count_out_of_order_events(lake["loan_event_history"].read()), "loan_id"
    )


def keep_hourly_counts(
    lake: Lake, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_counts`` by windowed aggregation, with one state row per topic and hour."""

    def write_batch(updated_counts_df: DataFrame, _: int) -> None:
        lake["hourly_counts"].upsert(updated_counts_df)

    return start_foreach_batch(
        delivery.arrivals_per_hour(messages), lake, "hourly_counts", every, write_batch
    )


def keep_money_totals(
    lake: Lake, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count each money event once in ``money_totals``, by business date, however late it is."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        cleaning.merge_movements(lake, batch_df)
        _recompute_affected_days(lake)

    return start_foreach_batch(messages, lake, "money_totals", every, write_batch)


def _recompute_affected_days(lake: Lake) -> None:
    """Recompute totals for days with new events and commit them with the last source batch ID."""
    events_table = lake["money_events"]
    totals_table = lake["money_totals"]
    new_df = movements.filter_money_movements(
        events_table.read(after_batch=totals_table.notes.get("events_batch", 0))
    )
    affected_days = collect_distinct_dates(new_df, "business_date")
    affected_months = {day.replace(day=1) for day in affected_days}
    affected_months_df = cleaning.read_movements(lake, affected_months.__contains__)
    affected_days_df = affected_months_df.filter(is_in("business_date", affected_days))
    commit_metadata = {"events_batch": events_table.batch}
    totals_table.replace_dates(
        movements.compute_daily_totals(affected_days_df), affected_days, commit_metadata
    )
