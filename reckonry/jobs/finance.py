"""Finance jobs for nightly reconciliation and backfills."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, time
from functools import partial

from pyspark.sql import DataFrame

from reckonry.alerts import alert_on, fail_on_violations
from reckonry.functions.business_days import (
    DAY,
    ist_to_utc_datetime,
    require_date,
    trailing_days,
)
from reckonry.functions.expressions import literal, is_in
from reckonry.jobs import cleaning, monitoring, partners
from reckonry.operators import (
    finance,
    gateway,
    matching,
    movements,
    partner_files,
    partner_history,
)
from reckonry.operators.groups import collect_distinct_dates, union_by_name
from reckonry.session import prefetch, run_concurrently
from reckonry.sources.raw import RawTables, repartition_small_scan
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize

NIGHTLY_CUTOFF_IST = time(4, 30)


@dataclass(frozen=True)
class Books:
    """Internal and external records, materialized because matching reads them several times."""

    movements: DataFrame
    partner_history: DataFrame
    settlements: DataFrame

    @classmethod
    def from_lake(cls, lake: Lake, run_date: date) -> "Books":
        """Read the intraday, partner and gateway job outputs for the months the run needs."""
        history = partners.read_partner_history(lake)
        dates = matching.dates_near(matching.covered_dates(history, run_date))
        months = {day.replace(day=1) for day in dates}
        internal_movements = cleaning.read_movements(lake, months.__contains__)
        return cls(internal_movements, history, lake["gateway_settlements"].read())

    @classmethod
    def from_raw(cls, raw: RawTables) -> "Books":
        """Build the reconciliation inputs from the full raw tables."""
        return cls(
            *run_concurrently(
                raw.spark,
                lambda: materialize(_read_movements(raw)),
                lambda: materialize(build_record_history(raw)),
                lambda: materialize(settlements(raw)),
            )
        )

    @property
    def items(self) -> DataFrame:
        external_records = partner_history.get_current_records(
            self.partner_history, self.settlements
        )
        return matching.both_sides(self.movements, external_records)

    def covered_dates(self, run_date: date) -> list[date]:
        return matching.covered_dates(self.partner_history, run_date)


def _read_movements(raw: RawTables) -> DataFrame:
    return movements.money_movements(raw.events(*movements.MONEY_UNITS))


def build_record_history(raw: RawTables) -> DataFrame:
    """Build the full version history of partner records from the raw lines and trailers."""
    lines = raw["partner_lines"]
    files = partner_files.build_snapshot_approval(lines, raw["partner_controls"])
    return partner_history.record_history(lines, files, raw["partner_roster"])


def settlements(raw: RawTables) -> DataFrame:
    """Return the latest version of each gateway settlement from the raw pages."""
    return gateway.settlements(
        gateway.explode_page_entries(repartition_small_scan(raw["gateway_pages"]))
    )


def build_all_items(raw: RawTables) -> DataFrame:
    """Build only `Books.items` for a run over all dates, which needs no change history."""
    lines = raw["partner_lines"]
    files = partner_files.build_snapshot_approval(lines, raw["partner_controls"])
    internal_movements, partner_records, gateway_settlements = run_concurrently(
        raw.spark,
        lambda: materialize(_read_movements(raw)),
        lambda: materialize(partner_history.get_latest_records(lines, files)),
        lambda: materialize(settlements(raw)),
    )
    partner_records = partner_files.with_business_unit(
        partner_records, raw["partner_roster"]
    )
    return matching.both_sides(
        internal_movements, union_by_name(partner_records, gateway_settlements)
    )


def validate_balance(
    books: Books, items: DataFrame, dates: Iterable[date], lake: Lake | None = None
) -> DataFrame:
    """Compare reconciled item totals with source totals. Raise `CheckFailed` on a mismatch."""
    source_items = books.items.filter(is_in("business_date", dates))
    balance = materialize(finance.check_reconciliation_balance(source_items, items))
    fail_on_violations(
        balance.filter("NOT is_balanced"),
        "reconciled items do not equal their sources",
        lake,
    )
    return balance


@dataclass(frozen=True)
class Night:
    """A nightly reconciliation result: the covered dates and their balance-checked items."""

    run_date: date
    dates: list[date]
    items: DataFrame

    @classmethod
    def reconciled(cls, books: Books, run_date: date, lake: Lake) -> "Night":
        dates = books.covered_dates(run_date)
        items = materialize(matching.reconcile(books.items, dates, run_date))
        validate_balance(books, items, dates, lake)
        return cls(run_date, dates, items)


def _publish_items(lake: Lake, night: Night) -> None:
    """Log restatements once per run date before publishing items, so reruns keep prior totals."""
    items_table = lake["reconciliation_items"]
    run_date = night.run_date
    restated_dates = set(night.dates).difference(
        trailing_days(run_date, matching.LOOKBACK_DAYS)
    )
    new_items = night.items.filter(is_in("business_date", sorted(restated_dates)))
    old_items = (
        items_table.read(restated_dates.__contains__)
        if items_table.exists
        else new_items.filter("false")
    )
    restatements = finance.compute_restatements(old_items, new_items)
    lake["restatement_log"].insert_new(
        restatements.selectExpr(f"{literal(run_date)} AS run_date", "*")
    )
    items_table.replace_dates(night.items, night.dates, {"run_date": str(run_date)})


def _publish_breaks(lake: Lake, night: Night) -> None:
    """Publish this run's breaks and carry forward open ones from other dates, updating their age."""
    breaks_table = lake["reconciliation_breaks"]
    items = night.items
    if breaks_table.exists:
        open_breaks = breaks_table.read().filter(
            f"NOT {is_in('business_date', night.dates)}"
        )
        items = items.union(open_breaks.select(*items.columns))
    breaks_table.overwrite(finance.breaks(items, night.run_date))


def run_nightly_build(
    lake: Lake, raw: RawTables, run_date: date | str, books: Books | None = None
) -> None:
    """Run the nightly reconciliation and publish items, daily status and breaks.

    An incomplete day is published as provisional, with an alert listing the late sources.
    If ``books`` is omitted, it is built from the raw tables.
    """
    day = require_date(run_date)
    gate_status, night = run_concurrently(
        lake.spark,
        partial(monitoring.check_gates, lake, raw, day, day),
        lambda: Night.reconciled(books or Books.from_raw(raw), day, lake),
    )
    is_provisional = alert_on(
        gate_status.filter("finance_status != 'FINAL'"), "the day is only provisional"
    )
    daily_status = finance.compute_daily_status(night.items).selectExpr(
        "*", f"{not is_provisional} AS is_final"
    )
    run_concurrently(
        lake.spark,
        partial(_publish_items, lake, night),
        partial(_publish_breaks, lake, night),
    )
    # Write the status last so it never refers to unpublished items.
    lake["reconciliation_daily"].replace_dates(daily_status, night.dates)


def backfill_nightly_builds(
    lake: Lake, raw: RawTables, run_dates: Iterable[date]
) -> None:
    """Backfill nightly runs in date order using point-in-time inputs, skipping completed runs.

    Events are parsed once for all runs, each run diffs only its new files, and matching for one
    run overlaps with writing the previous one.
    """
    last_run_date = lake["reconciliation_items"].notes.get("run_date", "")
    pending_dates = sorted(day for day in run_dates if str(day) > last_run_date)
    if not pending_dates:
        return
    books = prefetch(lake.spark, _iter_point_in_time_books(raw, pending_dates))
    for night in prefetch(
        lake.spark, map(partial(Night.reconciled, lake=lake), books, pending_dates)
    ):
        _publish_items(lake, night)


def _iter_point_in_time_books(raw: RawTables, run_dates: list[date]) -> Iterator[Books]:
    internal_movements = materialize(_read_movements(raw))
    temp_lake = Lake.temporary(raw.spark)
    merged_files = None
    for run_date in run_dates:
        cutoff = ist_to_utc_datetime(run_date + DAY, NIGHTLY_CUTOFF_IST)
        raw_at_cutoff = raw.known_before(cutoff)
        merged_files, gateway_settlements = run_concurrently(
            raw.spark,
            partial(_update_partner_history, temp_lake, raw_at_cutoff, merged_files),
            partial(materialize, settlements(raw_at_cutoff)),
        )
        movements_at_cutoff = internal_movements.filter(
            f"loaded_at < {literal(cutoff)}"
        )
        yield Books(
            movements_at_cutoff,
            partners.read_partner_history(temp_lake),
            gateway_settlements,
        )


def _update_partner_history(
    work: Lake, raw: RawTables, merged: DataFrame | None
) -> DataFrame:
    """Update history from the first date whose files differ from ``merged``. Return all files."""
    lines = raw["partner_lines"]
    files = materialize(
        partner_files.build_snapshot_approval(lines, raw["partner_controls"])
    )
    changed_dates = (
        [date.min]
        if merged is None
        else collect_distinct_dates(files.subtract(merged), "snapshot_date")
    )
    if changed_dates:
        partners.merge_files(
            work, lines, files, raw["partner_roster"], changed_dates[0]
        )
    return files
