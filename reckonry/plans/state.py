"""Build event history, current state and money movements from raw events."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reckonry.jobs import cleaning, intraday, raw_events, recovery
from reckonry.operators import delivery, entities, events, schedules
from reckonry.operators.entities import (
    APPLICATION,
    CLAIM,
    LOAN,
    ORDER,
    POLICY,
    PROFILE,
    Entity,
)
from reckonry.operators.movements import MONEY_UNITS
from reckonry.plans.defaults import RUN_DATE
from reckonry.session import run_concurrently
from reckonry.sources.raw import RawTables
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize


def lending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lending events, the input to most reports."""
    return RawTables.in_folder(spark, data_dir).events("lending")


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage parseable lending events as typed rows, keeping the change and state as JSON."""
    return events.stage_events(lending_events(spark, data_dir))


def bad_record_split(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Route all malformed events to the dead-letter table, flagging whether a valid copy exists."""
    lake = lake or Lake.temporary(spark)
    raw_events.route_dead_letters(lake, RawTables.in_folder(spark, data_dir).events())
    return lake["dead_letters"].read()


def loan_event_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build the loan event history, deduplicating redelivered events."""
    lake = lake or Lake.temporary(spark)
    cleaning.append_history(lake, lending_events(spark, data_dir))
    return lake["loan_event_history"].read()


def _load_current_state(
    entity: Entity, spark: SparkSession, data_dir: str, lake: Lake | None
) -> DataFrame:
    lake = lake or Lake.temporary(spark)
    events_df = RawTables.in_folder(spark, data_dir).events(entity.topic.unit)
    cleaning.upsert_state(lake, entity, events_df)
    return cleaning.read_current_state(lake, entity)


def loans_current(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the latest version of each loan, regardless of event arrival order."""
    return _load_current_state(LOAN, spark, data_dir, lake)


def applications_current(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the latest version of each loan application."""
    return _load_current_state(APPLICATION, spark, data_dir, lake)


def policies_current(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the latest version of each insurance policy."""
    return _load_current_state(POLICY, spark, data_dir, lake)


def claims_current(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the latest version of each insurance claim."""
    return _load_current_state(CLAIM, spark, data_dir, lake)


def recharge_orders_current(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the latest version of each recharge order."""
    return _load_current_state(ORDER, spark, data_dir, lake)


def customer_profiles_current(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the latest version of each customer's KYC status and consents."""
    return _load_current_state(PROFILE, spark, data_dir, lake)


def legacy_cdc_state(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rebuild the mandate table from the CDC log of a legacy service that emits no events."""
    lake = lake or Lake.temporary(spark)
    cleaning.apply_change_log(
        lake, RawTables.in_folder(spark, data_dir)["legacy_changes"]
    )
    return entities.get_current_mandates(lake["mandate_changes"].read())


def loan_installments(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return one row per installment in each loan's latest schedule."""
    lake = lake or Lake.temporary(spark)
    events_df = lending_events(spark, data_dir)
    cleaning.upsert_state(lake, LOAN, events_df)
    cleaning.replace_installments(lake, events_df)
    return lake["loan_installments"].read()


def money_movements(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Normalize lending, insurance and recharge money movements to a common schema."""
    lake = lake or Lake.temporary(spark)
    cleaning.merge_movements(
        lake, RawTables.in_folder(spark, data_dir).events(*MONEY_UNITS)
    )
    return cleaning.read_movements(lake)


def loan_book_as_known(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a point-in-time snapshot of the loan book at each month end."""
    return entities.loan_book_as_known(lending_events(spark, data_dir), run_date)


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate repayments to installments and compare the result with the service's figures."""
    events_df = lending_events(spark, data_dir)
    installments_df = schedules.installments(entities.current_state(LOAN, events_df))
    return schedules.allocate_payments(
        installments_df, events.loan_event_history(events_df)
    )


def outbox_state_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each loan's next full-state event, with its nested schedule and next unpaid EMI."""
    loans_df = materialize(
        entities.current_state(LOAN, lending_events(spark, data_dir))
    )
    return schedules.build_next_state_events(loans_df, schedules.installments(loans_df))


def intraday_cycle(
    spark: SparkSession, data_dir: str, batches: int = 3, lake: Lake | None = None
) -> DataFrame:
    """Process all events in incremental batches and return each customer's loan summary."""
    lake = lake or Lake.temporary(spark)
    raw = RawTables.in_folder(spark, data_dir, verify=True)
    for batch_end in delivery.compute_batch_boundaries(raw.envelopes(), batches):
        intraday.run_cycle(lake, raw, batch_end)
    return lake["customer_loan_summary"].read()


def rebuild_from_raw(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate that incrementally loaded tables match a full rebuild despite an interrupted run."""
    raw = RawTables.in_folder(spark, data_dir)
    events_df = raw.events(*MONEY_UNITS)
    rebuilt_lake = lake or Lake.temporary(spark)
    incremental_lake = Lake.temporary(spark)
    first_batch_df, second_batch_df, third_batch_df = delivery.split_into_batches(
        events_df, delivery.compute_batch_boundaries(raw.envelopes(), 3)
    )

    def ingest_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            spark,
            partial(cleaning.update_loans, incremental_lake, batch_df),
            partial(cleaning.upsert_state, incremental_lake, APPLICATION, batch_df),
            partial(cleaning.merge_movements, incremental_lake, batch_df),
        )
        cleaning.replace_installments(incremental_lake, batch_df)

    def ingest_with_interruption() -> None:
        ingest_batch(first_batch_df)
        # Simulate a failure after the history append, leaving that table ahead of all others.
        cleaning.append_history(incremental_lake, second_batch_df)
        ingest_batch(second_batch_df)
        ingest_batch(third_batch_df)

    run_concurrently(
        spark,
        partial(recovery.rebuild, rebuilt_lake, events_df),
        ingest_with_interruption,
    )
    return recovery.validate_rebuild(rebuilt_lake, incremental_lake)
