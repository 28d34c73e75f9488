"""Validation reports for partner files, gateway pages and the fee sheet, plus record history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reckonry.functions.expressions import literal
from reckonry.jobs import external, finance, partners
from reckonry.operators import (
    fees,
    gateway,
    partner_files,
    partner_guard,
    partner_history,
)
from reckonry.operators.groups import collect_distinct_dates
from reckonry.plans.defaults import LOOK_BACK_DAY, RUN_DATE
from reckonry.sources.landing import DailyPartnerFiles
from reckonry.sources.raw import RawTables, repartition_small_scan
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize


def stage_partner_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize raw partner lines, adding exact paise amounts, a line key and a content hash."""
    raw = RawTables.in_folder(spark, data_dir)
    return partner_files.stage_lines(
        repartition_small_scan(raw["partner_lines"]), raw["partner_roster"]
    )


def partner_snapshot_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truncation check result for each vendor's daily file."""
    raw = RawTables.in_folder(spark, data_dir)
    files = partner_files.build_snapshot_approval(
        raw["partner_lines"], raw["partner_controls"]
    )
    approval_columns = ["row_count", "previous_rows", "trailer_rows", "is_approved"]
    return files.select(*partner_files.FILE, *approval_columns)


def held_partner_files(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return vendors whose latest file is held as of the run date, and the fallback file served."""
    files = partner_snapshot_approval(spark, data_dir)
    return partner_files.find_held_vendors(
        files.filter(f"snapshot_date <= {literal(run_date)}")
    )


def partner_rejected_lines(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine partner lines that fail validation and return them with rejection reasons."""
    lake = lake or Lake.temporary(spark)
    lines = RawTables.in_folder(spark, data_dir)["partner_lines"]
    partners.quarantine_rejected(
        lake, lines, materialize(partner_files.get_latest_deliveries(lines))
    )
    return lake["partner_quarantine"].read()


def partner_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partner file's row count and total paise against its trailer."""
    raw = RawTables.in_folder(spark, data_dir)
    lines = raw["partner_lines"]
    files = materialize(
        partner_files.summarize_received_files(lines, raw["partner_controls"])
    )
    return partner_files.check_control_totals(
        files, partner_files.find_rejected_lines(lines, files)
    )


def partner_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing landed file headers with each vendor's expected header."""
    raw = RawTables.in_folder(spark, data_dir)
    return partner_files.check_headers(raw["landed_files"], raw["partner_roster"])


def partner_record_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build and store the full version history of partner records from approved snapshots."""
    lake = lake or Lake.temporary(spark)
    history = finance.build_record_history(RawTables.in_folder(spark, data_dir))
    lake["partner_record_journal"].overwrite(
        partner_history.history_to_journal(history)
    )
    return partners.read_partner_history(lake)


def guarded_partner_load(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Validate and load each day in order, reporting each delivery's status and record changes."""
    lake = lake or Lake.temporary(spark)
    raw = RawTables.in_folder(spark, data_dir)
    lines = raw["partner_lines"]
    controls = raw["partner_controls"]

    def get_daily_files(day: date) -> DailyPartnerFiles:
        date_filter = f"snapshot_date = '{day}'"
        return DailyPartnerFiles(
            day, lines.filter(date_filter), controls.filter(date_filter)
        )

    days = collect_distinct_dates(
        partner_files.get_latest_deliveries(lines), "snapshot_date"
    ) or [RUN_DATE]
    partners.ingest_days(
        lake, map(get_daily_files, days), raw["partner_roster"], raw["landed_files"]
    )
    history = partners.read_partner_history(lake)
    return partner_guard.build_delivery_report(lake["partner_sendings"].read(), history)


def partner_records_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each partner record from both files and the gateway."""
    raw = RawTables.in_folder(spark, data_dir)
    return partner_history.get_current_records(
        finance.build_record_history(raw), finance.settlements(raw)
    )


def partner_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, changed or removed by each approved snapshot."""
    raw = RawTables.in_folder(spark, data_dir)
    return partner_history.build_change_log(finance.build_record_history(raw))


def partner_snapshot_as_of(
    spark: SparkSession, data_dir: str, run_date: date = LOOK_BACK_DAY
) -> DataFrame:
    """Rebuild a point-in-time snapshot of partner records from the version history."""
    raw = RawTables.in_folder(spark, data_dir)
    lines = raw["partner_lines"].filter(f"snapshot_date <= '{run_date}'")
    files = partner_files.build_snapshot_approval(lines, raw["partner_controls"])
    history = partner_history.record_history(lines, files, raw["partner_roster"])
    return partner_history.get_records_as_of(history, run_date)


def gateway_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable gateway pages and entries with no ID, for follow-up."""
    pages = RawTables.in_folder(spark, data_dir)["gateway_pages"]
    return gateway.quarantined(
        gateway.explode_page_entries(repartition_small_scan(pages))
    )


def gateway_cursor_audit(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Audit each gateway pull's pagination cursors, reporting completion or the error found."""
    lake = lake or Lake.temporary(spark)
    raw = RawTables.in_folder(spark, data_dir)
    external.audit_cursors(
        lake, repartition_small_scan(raw["gateway_pages"]), raw["gateway_requests"]
    )
    return lake["gateway_pulls"].read()


def fee_sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fee sheet pull, reporting errors, which pull is served and whether to alert."""
    return fees.validate_pulls(RawTables.in_folder(spark, data_dir)["fee_sheet"])
