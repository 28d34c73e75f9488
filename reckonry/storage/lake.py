"""Catalog of the tables that the jobs maintain, and their storage layouts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reckonry.functions.business_days import ist_day, month_of
from reckonry.functions.parsing import iso_date
from reckonry.operators import entities, gateway
from reckonry.sources.raw import RawTables
from reckonry.sources.topics import UNITS
from reckonry.storage.scratch import create_scratch_folder
from reckonry.storage.table import TableLayout, Table


def _unpartitioned_layout(key: str, date_column: str | None = None) -> TableLayout:
    """Build a layout for logs, and for aggregates too small to partition by date."""
    return TableLayout(tuple(key.split()), date_column)


def _upsert_layout(
    key: str, precedence: str = "", on: str | None = None
) -> TableLayout:
    return TableLayout(
        tuple(key.split()), merged_on=tuple((on or key).split()), precedence=precedence
    )


def _daily_layout(
    key: str, date_column: str, derived_from: str | None = None
) -> TableLayout:
    return TableLayout(tuple(key.split()), date_column, True, derived_from)


def _monthly_layout(key: str, date_column: str, derived_from: str) -> TableLayout:
    return TableLayout(
        tuple(key.split()), date_column, True, derived_from, has_few_dates=True
    )


_RAW_ROW_KEY = "_file_name _file_row _loaded_at"
_LOAD_DAY = ist_day("_loaded_at")
_LOAD_MONTH = month_of(ist_day("loaded_at"))

LAYOUTS = {
    # Raw data, as ingested
    **{
        f"{unit}_events": _daily_layout(_RAW_ROW_KEY, "load_date", _LOAD_DAY)
        for unit in UNITS
    },
    "partner_lines": _daily_layout(
        _RAW_ROW_KEY, "file_date", iso_date("snapshot_date")
    ),
    "partner_controls": _daily_layout(
        "_file_name", "file_date", iso_date("snapshot_date")
    ),
    "gateway_pages": _unpartitioned_layout("_file_name _loaded_at"),
    "fee_sheet": _unpartitioned_layout(_RAW_ROW_KEY),
    "loaded_files": _daily_layout("path", "ingest_date"),
    "event_files": _unpartitioned_layout("business_unit file_name"),
    # Quarantine and dead letters
    "readable_events": _unpartitioned_layout(f"business_unit {_RAW_ROW_KEY}"),
    "unreadable_events": _daily_layout(
        f"business_unit {_RAW_ROW_KEY}", "load_date", _LOAD_DAY
    ),
    "damaged_partner_files": _unpartitioned_layout("file_name"),
    "dead_letters": _upsert_layout("business_unit file_name file_row loaded_at"),
    "partner_quarantine": _daily_layout(
        "file_name file_row file_loaded_at", "snapshot_date"
    ),
    "gateway_quarantine": _unpartitioned_layout("file_name loaded_at position"),
    # Cleaned
    "loan_event_history": _monthly_layout("event_id", "load_month", _LOAD_MONTH),
    "money_events": _monthly_layout(
        "item_id", "business_month", month_of("business_date")
    ),
    **{
        entity.table: _upsert_layout(entity.key, entity.precedence)
        for entity in entities.ENTITIES
    },
    **{
        entity.ledger: _unpartitioned_layout("event_id") for entity in entities.ENTITIES
    },
    "loan_installments": _upsert_layout("loan_id schedule_position", on="loan_id"),
    "mandate_changes": _upsert_layout("mandate_id", entities.LOG_ORDER),
    "partner_checksums": _daily_layout("file_name file_loaded_at", "snapshot_date"),
    "partner_sendings": _unpartitioned_layout(
        "vendor snapshot_date file_loaded_at", "snapshot_date"
    ),
    "partner_files": _unpartitioned_layout("vendor snapshot_date", "snapshot_date"),
    "partner_record_journal": _daily_layout(
        "partner_line_id valid_from is_end", "change_date"
    ),
    "gateway_settlements": _upsert_layout("partner_line_id", gateway.NEWEST_COPY_WINS),
    "fee_rules": _unpartitioned_layout("product_code"),
    # Finance
    "reconciliation_items": _daily_layout("item_key", "business_date"),
    "reconciliation_daily": _unpartitioned_layout(
        "business_unit vendor business_date side", "business_date"
    ),
    "reconciliation_breaks": _unpartitioned_layout("item_key business_date"),
    "restatement_log": _unpartitioned_layout("run_date vendor business_date side"),
    "closed_movements": _daily_layout("item_id", "closed_month"),
    "prior_period_adjustments": _unpartitioned_layout("item_id"),
    # Lending
    "loan_daily": _daily_layout("loan_id as_of_date", "as_of_date"),
    "loan_restatements": _unpartitioned_layout("restatement as_of_date loan_id"),
    "portfolio_daily": _unpartitioned_layout(
        "as_of_date lender_id product_code dpd_bucket", "as_of_date"
    ),
    "disbursals_daily": _unpartitioned_layout(
        "disbursal_date lender_id product_code channel", "disbursal_date"
    ),
    "funnel_daily": _unpartitioned_layout(
        "submitted_date product_code channel", "submitted_date"
    ),
    "collections_daily": _unpartitioned_layout(
        "due_date lender_id product_code", "due_date"
    ),
    "loan_milestones": _upsert_layout("loan_id"),
    "vintage_curves": _unpartitioned_layout("cohort_month lender_id product_code mob"),
    "roll_rates": _unpartitioned_layout(
        "as_of_month lender_id product_code from_bucket to_bucket", "as_of_month"
    ),
    # Apps
    "customer_loan_summary": _upsert_layout("customer_id"),
    "app_customer_profile": _upsert_layout("customer_id"),
    "pushed_profiles": _upsert_layout("customer_id"),
    # Operations
    "completeness": _unpartitioned_layout(
        "business_date business_unit", "business_date"
    ),
    "offset_ranges": _unpartitioned_layout(
        "business_unit topic kafka_partition lowest"
    ),
    "gateway_pulls": _unpartitioned_layout("pull_date pull_id", "pull_date"),
    "source_freshness": _unpartitioned_layout("business_unit"),
    "file_ledger": _upsert_layout("path"),
    "run_manifest": _unpartitioned_layout("run_start business_unit"),
    "quality_report": _unpartitioned_layout("check_name"),
    "quality_violations": _unpartitioned_layout("check_name record_id"),
    # Maintained by streaming queries
    "distinct_events": _daily_layout("event_id", "load_month", _LOAD_MONTH),
    "latest_state": _upsert_layout(
        "business_unit topic aggregate_id", entities.FIRST_DELIVERY_WINS
    ),
    "hourly_counts": _upsert_layout("business_unit topic hour_start"),
    "money_totals": _unpartitioned_layout(
        "business_date business_unit vendor movement_type", "business_date"
    ),
}


@dataclass(frozen=True)
class Lake:
    """A root folder with one subfolder per table: ``lake["loans_current"].read()``."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake on shared storage that is deleted on application exit."""
        return cls(spark, create_scratch_folder(spark))

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, self.path(name), LAYOUTS[name])

    def raw_tables(
        self, fallback: RawTables, min_load_date: date = date.min
    ) -> RawTables:
        """Return the raw tables loaded into this lake, using ``fallback`` for missing ones.

        A unit's events include those quarantined as unreadable, since they were still received.
        Event partitions loaded before ``min_load_date`` are pruned.
        """

        def read_table(name: str) -> DataFrame:
            if name not in LAYOUTS or not self[name].exists:
                return fallback[name]
            if not name.endswith("_events"):
                return self[name].read()
            events_df = self[name].read(lambda day: day >= min_load_date)
            quarantine = self["unreadable_events"]
            if not quarantine.exists:
                return events_df
            unit_filter = f"business_unit = '{name.removesuffix('_events')}'"
            unreadable_df = quarantine.read(lambda day: day >= min_load_date).filter(
                unit_filter
            )
            return events_df.union(unreadable_df.select(*events_df.columns))

        return RawTables(self.spark, read_table)

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))
