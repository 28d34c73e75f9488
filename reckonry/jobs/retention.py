"""Daily retention job that deletes expired rows and leaves retained rows unchanged.

The library only deletes directories it wrote in the same run. Expired directories from earlier runs
are listed in each table's ``released.txt`` for the storage owner or a lifecycle rule to delete.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from reckonry.alerts import log
from reckonry.errors import ReckonryError
from reckonry.functions.business_days import (
    DAY,
    is_month_end,
    ist_day,
    month_of,
    subtract_months,
    require_date,
)
from reckonry.functions.expressions import literal, named_columns
from reckonry.jobs import intraday
from reckonry.operators.groups import collect_distinct_dates, union_by_name
from reckonry.operators.partner_files import DELIVERY_KEY
from reckonry.operators.partner_history import get_latest_approved_files
from reckonry.session import run_concurrently
from reckonry.sources.topics import UNITS
from reckonry.storage.folders import Folder
from reckonry.storage.lake import LAYOUTS, Lake
from reckonry.storage.scratch import broadcast_if_small, materialize
from reckonry.storage.table import Table

FEWEST_YEARS, MOST_YEARS = 2, 5


@dataclass(frozen=True)
class PartitionRetention:
    """Retention periods for a table's daily and month-end partitions."""

    days: int = 0
    months: int = 0
    month_end_years: int = 0

    def cutoffs(self, run_date: date) -> tuple[date, date]:
        """Return the inclusive cutoff dates for retaining daily and month-end partitions."""
        daily_cutoff = subtract_months(run_date, self.months) - self.days * DAY
        return daily_cutoff, subtract_months(run_date, 12 * self.month_end_years)

    def keeps(self, day: date, run_date: date) -> bool:
        daily_cutoff, month_end_cutoff = self.cutoffs(run_date)
        return day >= daily_cutoff or (is_month_end(day) and day >= month_end_cutoff)


@dataclass(frozen=True)
class RetentionPolicy:
    """Row retention in years, based on a SQL date expression. Financial records use the maximum."""

    data_date: str
    is_financial_record: bool = False
    years: int = MOST_YEARS


PARTITION_RETENTION_RULES = {
    **{f"{unit}_events": PartitionRetention(days=90) for unit in UNITS},
    "partner_lines": PartitionRetention(days=1),
    "partner_quarantine": PartitionRetention(months=12),
    "loan_daily": PartitionRetention(months=13, month_end_years=5),
}
RETENTION_POLICIES = {
    "money_events": RetentionPolicy("business_date", is_financial_record=True),
    "reconciliation_items": RetentionPolicy("business_date", is_financial_record=True),
    "reconciliation_daily": RetentionPolicy("business_date", is_financial_record=True),
    "closed_movements": RetentionPolicy("business_date", is_financial_record=True),
    "prior_period_adjustments": RetentionPolicy(
        "business_date", is_financial_record=True
    ),
    "run_manifest": RetentionPolicy(ist_day("run_start"), is_financial_record=True),
    "loan_event_history": RetentionPolicy(ist_day("loaded_at")),
    "portfolio_daily": RetentionPolicy("as_of_date"),
    "disbursals_daily": RetentionPolicy("disbursal_date"),
    "funnel_daily": RetentionPolicy("submitted_date"),
    "collections_daily": RetentionPolicy("due_date"),
    "roll_rates": RetentionPolicy("last_day(as_of_month)"),
}


def _get_expired_dates(lake: Lake, table_name: str, run_date: date) -> list[date]:
    return [
        day
        for day in lake[table_name].dates
        if not PARTITION_RETENTION_RULES[table_name].keeps(day, run_date)
    ]


def prune_partner_lines(lake: Lake, run_date: date) -> None:
    """Delete expired raw lines, except those for the date of each vendor's latest merged file."""
    lines_table = lake["partner_lines"]
    expired_dates = _get_expired_dates(lake, "partner_lines", run_date)
    if not expired_dates:
        return
    latest_files_df = get_latest_approved_files(_read_unblocked_files(lake))
    exempt_dates = set(
        collect_distinct_dates(latest_files_df, "snapshot_date")
    ).intersection(expired_dates)
    if not exempt_dates:
        lines_table.drop_dates(expired_dates)
        return
    keys_df = broadcast_if_small(
        latest_files_df.selectExpr("vendor", "string(snapshot_date) snapshot_date")
    )
    retained_df = lines_table.read(lambda day: day in exempt_dates).join(
        keys_df, keys_df.columns, "left_semi"
    )
    lines_table.replace_dates(retained_df, expired_dates)


def _read_unblocked_files(lake: Lake) -> DataFrame:
    """Read partner files, excluding those a guarded load blocked despite a valid row count."""
    files_df = lake["partner_files"].read()
    deliveries_table = lake["partner_sendings"]
    if not deliveries_table.exists:
        return files_df
    return files_df.join(
        deliveries_table.read().filter("status != 'MERGED'"), DELIVERY_KEY, "left_anti"
    )


def prune(lake: Lake, run_date: date | str) -> DataFrame:
    """Apply `PARTITION_RETENTION_RULES` to existing tables; count kept and dropped rows by month."""
    run_date = require_date(run_date)

    def prune_table(name: str) -> DataFrame:
        table = lake[name]
        before_df = materialize(
            _count_rows_by_date(table).selectExpr("*", "false AS is_left")
        )
        if name == "partner_lines":
            prune_partner_lines(lake, run_date)
        else:
            table.drop_dates(
                _get_expired_dates(lake, name, run_date), {"pruned_on": str(run_date)}
            )
        _vacuum_table(table)
        after_df = materialize(
            _count_rows_by_date(table).selectExpr("*", "true AS is_left")
        )
        return before_df.union(after_df).selectExpr(f"'{name}' AS table_name", "*")

    steps = [
        partial(prune_table, name)
        for name in PARTITION_RETENTION_RULES
        if lake[name].exists
    ]
    if not steps:
        raise ReckonryError(f"{lake.root} holds no table with a retention rule")
    return (
        union_by_name(*run_concurrently(lake.spark, *steps))
        .groupBy("table_name", *named_columns(data_month=month_of("day")))
        .agg(
            *named_columns(
                kept_rows="sum(if(is_left, count, 0))",
                dropped_rows="sum(if(is_left, -count, count))",
            )
        )
    )


def _count_rows_by_date(table: Table) -> DataFrame:
    date_expr = table.layout.derived_from or table.layout.date_column
    return (
        table.read(lambda day: day is not None)
        .groupBy(*named_columns(day=date_expr))
        .count()
    )


def retained_days_predicate(lake: Lake) -> str:
    """Return a SQL predicate matching the ``loan_daily`` snapshot dates that were not pruned."""
    if not (pruned_on := lake["loan_daily"].notes.get("pruned_on")):
        return "true"
    daily_cutoff, month_end_cutoff = map(
        literal,
        PARTITION_RETENTION_RULES["loan_daily"].cutoffs(require_date(pruned_on)),
    )
    return f"as_of_date >= if(as_of_date = last_day(as_of_date), {month_end_cutoff}, {daily_cutoff})"


def apply_retention_policies(
    lake: Lake, run_date: date | str, years_by_table: Mapping[str, int] | None = None
) -> DataFrame:
    """Apply `RETENTION_POLICIES` to existing tables, with overrides from ``years_by_table``.

    Nothing is deleted if any setting is out of range. Rows with a null date are retained. Returns
    the kept and dropped row counts and the oldest retained date for each table.
    """
    run_date = require_date(run_date)
    years_by_table = {
        name: policy.years for name, policy in RETENTION_POLICIES.items()
    } | dict(years_by_table or {})
    for name, years in years_by_table.items():
        if name not in RETENTION_POLICIES:
            raise ReckonryError(f"{name} has no retention policy")
        min_years = (
            MOST_YEARS if RETENTION_POLICIES[name].is_financial_record else FEWEST_YEARS
        )
        if not min_years <= years <= MOST_YEARS:
            raise ReckonryError(
                f"{name} must keep {min_years} to {MOST_YEARS} years, not {years}"
            )

    def apply_policy(name: str) -> DataFrame:
        cutoff = subtract_months(run_date, 12 * years_by_table[name])
        counts_df = _delete_expired_rows(
            lake[name], RETENTION_POLICIES[name].data_date, cutoff
        )
        _vacuum_table(lake[name])
        return counts_df.selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(kept), 0) AS kept_rows",
            "coalesce(sum(dropped), 0) AS dropped_rows",
            "min(oldest) AS oldest_kept_date",
        )

    steps = [
        partial(apply_policy, name) for name in RETENTION_POLICIES if lake[name].exists
    ]
    if not steps:
        raise ReckonryError(f"{lake.root} holds no table with a retention policy")
    return union_by_name(*run_concurrently(lake.spark, *steps))


def _delete_expired_rows(table: Table, date_expr: str, cutoff: date) -> DataFrame:
    """Delete rows before the cutoff, rewriting only partly expired partitions; return row counts."""
    layout = table.layout
    is_retained = f"({date_expr} < {literal(cutoff)}) IS NOT TRUE"
    partition_expr = (
        (layout.derived_from or layout.date_column)
        if layout.partitioned
        else "date(NULL)"
    )
    counts = table.read().groupBy(*named_columns(folder=partition_expr))
    counts = materialize(
        counts.agg(
            *named_columns(
                kept=f"count_if({is_retained})",
                dropped=f"count_if(NOT {is_retained})",
                oldest=f"min({date_expr}) FILTER (WHERE {is_retained})",
            )
        )
    )
    retained_counts = dict(
        counts.filter("dropped > 0").select("folder", "kept").collect()
    )
    if retained_counts and layout.partitioned:
        table.replace_dates(
            table.read(lambda day: bool(retained_counts.get(day))).filter(is_retained),
            retained_counts,
        )
    elif retained_counts:
        table.overwrite(table.read().filter(is_retained))
    return counts


def _vacuum_table(table: Table) -> None:
    unused_paths = table.release()
    folder = Folder(table.spark, table.path)
    if unused_paths or folder.has("released.txt"):
        folder.replace_text(
            "released.txt", "".join(f"{path}\n" for path in unused_paths)
        )
    if unused_paths:
        log.warning(
            "%d unused folders are listed in %s/released.txt",
            len(unused_paths),
            table.path,
        )


def fold(lake: Lake) -> None:
    """Compact each table's small intraday batches and vacuum the directories left unused."""

    def compact_table(table: Table) -> None:
        table.fold()
        _vacuum_table(table)

    tables = (lake[name] for name in LAYOUTS.keys() - intraday.get_pending_tables(lake))
    run_concurrently(
        lake.spark, *(partial(compact_table, table) for table in tables if table.exists)
    )
