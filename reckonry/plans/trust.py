"""Data completeness, freshness and validity: delivery checks, quality gates, tests and audits."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reckonry.alerts import alert_on
from reckonry.jobs import lending, monitoring, recovery, table_tests
from reckonry.operators import (
    audits,
    delivery,
    entities,
    events,
    movements,
    quality,
    schedules,
)
from reckonry.operators.entities import APPLICATION, LOAN
from reckonry.plans.defaults import CHECK_TIME, FIRST_GATED_DAY, RUN_DATE
from reckonry.sources.raw import RawTables
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize


def file_ledger(
    spark: SparkSession,
    data_dir: str,
    now: datetime = CHECK_TIME,
    lake: Lake | None = None,
) -> DataFrame:
    """Classify each landed file as loaded, duplicate (by checksum), overdue or pending."""
    lake = lake or Lake.temporary(spark)
    monitoring.update_file_ledger(lake, RawTables.in_folder(spark, data_dir), now)
    return lake["file_ledger"].read()


def offset_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each Kafka partition."""
    return delivery.offset_gaps(RawTables.in_folder(spark, data_dir).envelopes())


def hop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly record counts across landed files, loaded rows and retained events."""
    raw = RawTables.in_folder(spark, data_dir)
    return delivery.hop_counts(raw["landed_files"], raw.events())


def internal_gate(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_GATED_DAY,
    run_date: date = RUN_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Check daily completeness per unit: no offset gaps, matching counts and live heartbeats."""
    lake = lake or Lake.temporary(spark)
    raw = RawTables.in_folder(spark, data_dir)
    return monitoring.check_internal_gate(lake, raw, first_day, run_date)


def partner_gate(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_GATED_DAY,
    run_date: date = RUN_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Check, for each day, whether every expected partner feed arrived and passed validation."""
    lake = lake or Lake.temporary(spark)
    raw = RawTables.in_folder(spark, data_dir)
    return monitoring.check_partner_gate(lake, raw, first_day, run_date)


def publish_status(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_GATED_DAY,
    run_date: date = RUN_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Mark each day as final or provisional for analysts and finance, and list late sources."""
    lake = lake or Lake.temporary(spark)
    raw = RawTables.in_folder(spark, data_dir)
    return monitoring.check_gates(lake, raw, first_day, run_date)


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = CHECK_TIME
) -> DataFrame:
    """Report each unit's latest load as of ``now``, with a warning or error if it is stale."""
    return delivery.freshness(RawTables.in_folder(spark, data_dir).envelopes(), now)


def run_manifest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Record the ID, code version and input range of each 15-minute load as an audit trail."""
    lake = lake or Lake.temporary(spark)
    monitoring.record_runs(lake, RawTables.in_folder(spark, data_dir).envelopes())
    return lake["run_manifest"].read()


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event arrival delay percentiles, up to p99.9, for tuning the allowed lateness."""
    return delivery.lateness_profile(RawTables.in_folder(spark, data_dir).envelopes())


def data_quality_suite(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Run the uniqueness, not-null and accepted-value checks and return the failing records."""
    lake = lake or Lake.temporary(spark)
    raw = RawTables.in_folder(spark, data_dir)
    lending_df = raw.events("lending")
    loans_df = materialize(entities.current_state(LOAN, lending_df))
    checks = quality.build_cleaned_table_checks(
        staged=events.stage_events(lending_df),
        history=events.loan_event_history(lending_df),
        loans=loans_df,
        installments=schedules.installments(loans_df),
        applications=entities.current_state(APPLICATION, lending_df),
        movements=movements.money_movements(raw.events(*movements.MONEY_UNITS)),
    )
    monitoring.run_checks(lake, checks)
    return lake["quality_violations"].read()


def sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with missing or reused versions, which break the version guard's assumption."""
    return audits.find_sequence_violations(
        RawTables.in_folder(spark, data_dir).events()
    )


def late_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were redelivered after more than eight days."""
    return audits.find_late_duplicates(RawTables.in_folder(spark, data_dir).events())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields. Table schema drift raises; undeclared payload fields only warn."""
    raw = RawTables.in_folder(spark, data_dir, verify=True)
    fields_df = materialize(audits.profile_payload_fields(raw.events()))
    alert_on(fields_df.filter("NOT is_declared"), "payloads carry undeclared fields")
    return fields_df


def published_table_checks(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Build the lending tables from raw events, test the stored data and return each result."""
    lake = lake or Lake.temporary(spark)
    raw = RawTables.in_folder(spark, data_dir)
    recovery.rebuild(lake, raw.events(*movements.MONEY_UNITS))
    lending.nightly_build(lake, raw, run_date, lending.LoanBook.from_lake(lake))
    table_tests.run(lake, run_date)
    return lake["quality_report"].read()
