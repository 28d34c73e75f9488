"""Exact (paisa-level) reconciliation, month-end close, and partner fee and payout validation."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reckonry.functions.business_days import ist_to_utc_datetime, trailing_days
from reckonry.functions.expressions import literal
from reckonry.jobs import closing
from reckonry.jobs import finance as jobs
from reckonry.jobs.finance import Books
from reckonry.operators import (
    entities,
    fees,
    finance,
    matching,
    movements,
    partner_files,
    partner_history,
)
from reckonry.plans.defaults import (
    CHECK_TIME,
    CLOSING_RUNS,
    LAST_CLOSED_MONTH,
    RUN_DATE,
)
from reckonry.plans.serving import load_all_movements
from reckonry.sources.raw import RawTables
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize

_LEDGER_COLUMNS = (
    """item_id entry_type closed_month booked_month written_on business_unit vendor
    business_date movement_type direction amount_paise""".split()
)


def _load_books(spark: SparkSession, data_dir: str) -> Books:
    return Books.from_raw(RawTables.in_folder(spark, data_dir))


def _reconcile_covered_dates(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    books = _load_books(spark, data_dir)
    return matching.reconcile(books.items, books.covered_dates(run_date), run_date)


def _reconcile_all_dates(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    return matching.reconcile_all(
        jobs.build_all_items(RawTables.in_folder(spark, data_dir)), run_date
    )


def _load_in_scope_items(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    books = _load_books(spark, data_dir)
    return matching.near(books.items, books.covered_dates(run_date))


def restated_dates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the business dates to reconcile again because partners recently restated them."""
    history_df = jobs.build_record_history(RawTables.in_folder(spark, data_dir))
    return matching.restated_dates(history_df, run_date)


def reconciliation_scope(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a nightly run's internal and partner items, ranking duplicate payment references."""
    ranked_df = matching.rank_repeats(_load_in_scope_items(spark, data_dir, run_date))
    return ranked_df.select(*matching.SCOPE_COLUMNS)


def reconciliation_pairs(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Match a nightly run's items by payment reference, then by customer and exact amount."""
    return matching.pairs(
        matching.pair_up(_load_in_scope_items(spark, data_dir, run_date))
    )


def reconciliation_items(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Store each in-scope movement and partner transaction as a match or a classified break."""
    books = _load_books(spark, data_dir)
    table = (lake or Lake.temporary(spark))["reconciliation_items"]
    dates = books.covered_dates(run_date)
    table.replace_dates(matching.reconcile(books.items, dates, run_date), dates)
    return table.read(set(dates).__contains__)


def reconciliation_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute a run's totals, matches and breaks per partner, day and side without publishing."""
    return finance.compute_daily_status(
        _reconcile_covered_dates(spark, data_dir, run_date)
    )


def reconciliation_breaks(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a nightly run's breaks for follow-up, each with its reason, owner and age."""
    return finance.breaks(_reconcile_covered_dates(spark, data_dir, run_date), run_date)


def reconciliation_balance(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Validate that matches plus breaks equal the source totals, and raise if they do not."""
    books = _load_books(spark, data_dir)
    dates = books.covered_dates(run_date)
    return jobs.validate_balance(
        books, matching.reconcile(books.items, dates, run_date), dates
    )


def auto_match_rate(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each vendor's first-pass automatic match rate."""
    return finance.compute_match_rates(
        _reconcile_covered_dates(spark, data_dir, run_date)
    )


def reconciliation_full_history(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Reconcile all business dates in one run, for an initial load or an audit."""
    table = (lake or Lake.temporary(spark))["reconciliation_items"]
    table.overwrite(_reconcile_all_dates(spark, data_dir, run_date))
    return table.read()


def nightly_finance_build(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Run the nightly finance job with its quality gates and return the published daily status."""
    lake = lake or Lake.temporary(spark)
    jobs.run_nightly_build(lake, RawTables.in_folder(spark, data_dir), run_date)
    return lake["reconciliation_daily"].read()


def reconciliation_nightly_replay(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    nights: int = 3,
    lake: Lake | None = None,
) -> DataFrame:
    """Backfill the last ``nights`` runs from point-in-time data and return the item table."""
    lake = lake or Lake.temporary(spark)
    raw = RawTables.in_folder(spark, data_dir)
    jobs.backfill_nightly_builds(lake, raw, trailing_days(run_date, nights - 1))
    return lake["reconciliation_items"].read()


def restatement_log(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    nights: int = 3,
    lake: Lake | None = None,
) -> DataFrame:
    """Backfill ``nights`` runs and return before/after results for dates the last run restated."""
    lake = lake or Lake.temporary(spark)
    raw = RawTables.in_folder(spark, data_dir)
    jobs.backfill_nightly_builds(lake, raw, trailing_days(run_date, nights - 1))
    return (
        lake["restatement_log"]
        .read()
        .filter(f"run_date = {literal(run_date)}")
        .drop("run_date")
    )


def month_close_readiness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report which months have no breaks and can close, and which days block the others."""
    return finance.check_month_close_readiness(
        _reconcile_all_dates(spark, data_dir, run_date)
    )


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    last_month: date = LAST_CLOSED_MONTH,
    now: datetime = CHECK_TIME,
    lake: Lake | None = None,
) -> DataFrame:
    """Snapshot each month's movements as of its close and return the closed totals."""
    lake = lake or Lake.temporary(spark)
    closing.close_months(lake, load_all_movements(spark, data_dir), last_month, now)
    return movements.compute_closed_totals(lake["closed_movements"].read())


def close_ledger_cycle(
    spark: SparkSession,
    data_dir: str,
    run_days: Sequence[date] = CLOSING_RUNS,
    lake: Lake | None = None,
) -> DataFrame:
    """Run the close at the start of each given day and return the closed rows and adjustments."""
    lake = lake or Lake.temporary(spark)
    movements_df = materialize(load_all_movements(spark, data_dir))
    for day in run_days:
        closing.run_close(lake, movements_df, ist_to_utc_datetime(day))
    return closing.read_ledger(lake).select(*_LEDGER_COLUMNS)


def prior_period_adjustments(
    spark: SparkSession, data_dir: str, last_month: date = LAST_CLOSED_MONTH
) -> DataFrame:
    """Return movements that arrived after their month closed, booked in their arrival month."""
    return movements.prior_period_adjustments(
        load_all_movements(spark, data_dir), last_month
    )


def fee_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partner fee against the rule in effect for the loan's product."""
    raw = RawTables.in_folder(spark, data_dir)
    approvals_df = partner_files.build_snapshot_approval(
        raw["partner_lines"], raw["partner_controls"]
    )
    fee_lines_df = raw["partner_lines"].filter("upper(line_type) = 'FEE'")
    return fees.check_fee_lines(
        partner_history.get_latest_records(fee_lines_df, approvals_df),
        entities.current_state(entities.LOAN, raw.events("lending")),
        fees.get_latest_valid_rules(raw["fee_sheet"]),
    )


def net_payout_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each gateway payout, net of fees and tax, to the recharges it settles."""
    raw = RawTables.in_folder(spark, data_dir)
    recharges_df = movements.money_movements(raw.events("recharge"))
    return fees.match_payouts(
        jobs.settlements(raw),
        recharges_df,
        fees.get_latest_valid_rules(raw["fee_sheet"]),
    )
