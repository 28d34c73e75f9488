"""The nightly lending job: the daily loan snapshot and the risk tables built on it."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, time
from functools import partial

from pyspark.sql import DataFrame

from reckonry.alerts import alert_on, fail_on_violations
from reckonry.functions.business_days import (
    DAY,
    is_month_end,
    ist_to_utc_datetime,
    require_date,
    trailing_days,
)
from reckonry.jobs import monitoring
from reckonry.operators import delinquency, entities, portfolio, schedules
from reckonry.operators.entities import APPLICATION, LOAN
from reckonry.session import run_concurrently
from reckonry.sources.raw import RawTables
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize
from reckonry.storage.table import CommitMetadata

NIGHTLY_CUTOFF_IST = time(2, 30)


@dataclass(frozen=True)
class LoanBook:
    """Current loans (with schedules) and applications, materialized because they are read often."""

    loans: DataFrame
    applications: DataFrame

    @classmethod
    def from_lake(cls, lake: Lake) -> "LoanBook":
        """Read the loan book from the tables maintained by the intraday cycle."""
        return cls(lake[LOAN.table].read(), lake[APPLICATION.table].read())

    @classmethod
    def from_raw(cls, raw: RawTables) -> "LoanBook":
        """Rebuild the loan book from all raw lending events."""
        messages = raw.events("lending")
        return cls(
            *run_concurrently(
                raw.spark,
                lambda: materialize(entities.current_state(LOAN, messages)),
                lambda: materialize(entities.current_state(APPLICATION, messages)),
            )
        )


def _read_published_snapshot(lake: Lake, day: date) -> DataFrame | None:
    """Read a day's snapshot, if published. Commit metadata also tracks days built with no loans."""
    table = lake["loan_daily"]
    if day in table.dates or str(day) in table.notes:
        return table.read(lambda partition_date: partition_date == day)
    return None


def build_daily_snapshot(lake: Lake, loans: DataFrame, day: date) -> DataFrame:
    """Build a day's snapshot, carrying NPA status forward if the previous day was published."""
    current = delinquency.build_snapshot_for_day(loans, day)
    previous = _read_published_snapshot(lake, day - DAY)
    return (
        current
        if previous is None
        else delinquency.carry_forward_npa(current, previous)
    )


def publish_snapshot(lake: Lake, snapshot: DataFrame, day: date) -> None:
    """Overwrite one date partition of the snapshot and mark it as built in the commit metadata."""
    lake["loan_daily"].replace_dates(snapshot, [day], {str(day): "built"})


def build_validated_vintage(
    milestones: DataFrame, run_date: date, lake: Lake | None = None
) -> DataFrame:
    """Build and validate the vintage curves.

    A 90+ rate above the 30+ rate is only a warning if backdated schedules explain it.
    """
    curves = materialize(portfolio.vintage_curves(milestones, run_date))
    violations = portfolio.find_vintage_violations(curves)
    if not violations.isEmpty():
        unexplained = portfolio.filter_unexplained_violations(
            violations, milestones, run_date
        )
        fail_on_violations(unexplained, "vintage curves are impossible", lake)
        alert_on(violations, "backdated schedules put 90+ above 30+")
    return curves


def _build_validated_snapshot(
    lake: Lake, loans: DataFrame, day: date
) -> tuple[DataFrame, DataFrame]:
    snapshot = materialize(build_daily_snapshot(lake, loans, day))
    buckets = materialize(portfolio.by_bucket(snapshot))
    _validate_portfolio_totals(lake, snapshot, buckets)
    return snapshot, buckets


def _validate_portfolio_totals(
    lake: Lake, snapshot: DataFrame, buckets: DataFrame
) -> None:
    mismatches = portfolio.reconcile_with_snapshot(snapshot, buckets).filter(
        "NOT is_tied"
    )
    fail_on_violations(mismatches, "the portfolio does not tie to its loans", lake)


def publish_portfolio(
    lake: Lake,
    buckets: DataFrame,
    days: Collection[date],
    metadata: CommitMetadata | None = None,
) -> None:
    """Publish the portfolio for the given days after reconciling it with the stored snapshot."""
    _validate_portfolio_totals(
        lake, lake["loan_daily"].read(set(days).__contains__), buckets
    )
    lake["portfolio_daily"].replace_dates(buckets, days, metadata)


def nightly_build(
    lake: Lake, raw: RawTables, run_date: date | str, book: LoanBook | None = None
) -> None:
    """Build, validate and then publish all lending tables for a day.

    The portfolio is published after its snapshot, so readers never see it without its loans. It is
    marked final only if the day is complete for every business unit. If ``book`` is omitted, it is
    rebuilt from the raw events.
    """
    day = require_date(run_date)
    completeness, book = run_concurrently(
        lake.spark,
        partial(monitoring.check_internal_gate, lake, raw, day, day),
        lambda: book or LoanBook.from_raw(raw),
    )
    (snapshot, buckets), curves, is_final = run_concurrently(
        lake.spark,
        partial(_build_validated_snapshot, lake, book.loans, day),
        lambda: build_validated_vintage(
            delinquency.compute_milestones(book.loans), day, lake
        ),
        completeness.filter("NOT is_complete").isEmpty,
    )

    def publish_snapshot_then_portfolio() -> None:
        publish_snapshot(lake, snapshot, day)
        publish_portfolio(
            lake, buckets.selectExpr("*", f"{is_final} AS is_final"), [day]
        )

    run_concurrently(
        lake.spark,
        publish_snapshot_then_portfolio,
        partial(lake["vintage_curves"].overwrite, curves),
        partial(_merge_milestones, lake, book.loans),
        partial(_publish_roll_rates, lake, book.loans, snapshot, day),
        partial(_publish_recent_days, lake, book, day),
    )


def _merge_milestones(lake: Lake, loans: DataFrame) -> None:
    """Upsert milestones only for loans with new events since their milestones were last stored."""
    table = lake["loan_milestones"]
    join_keys = ["loan_id", "last_event_id"]
    if table.exists:
        loans = loans.join(table.read().select(*join_keys), join_keys, "left_anti")
    table.upsert(delinquency.compute_milestones(loans))


def _publish_roll_rates(
    lake: Lake, loans: DataFrame, snapshot: DataFrame, day: date
) -> None:
    if not is_month_end(day):
        return
    month_start = day.replace(day=1)
    opening_snapshot = _read_published_snapshot(lake, month_start - DAY)
    if opening_snapshot is None:
        opening_snapshot = delinquency.build_snapshot_for_day(loans, month_start - DAY)
    matrix = portfolio.roll_rates(opening_snapshot.unionByName(snapshot), loans, day)
    lake["roll_rates"].replace_dates(matrix, [month_start])


def _publish_recent_days(lake: Lake, book: LoanBook, day: date) -> None:
    def overwrite_partitions(
        table_name: str, lookback_days: int, df: DataFrame
    ) -> None:
        lake[table_name].replace_dates(df, trailing_days(day, lookback_days))

    run_concurrently(
        lake.spark,
        lambda: overwrite_partitions(
            "disbursals_daily",
            portfolio.DISBURSAL_LOOKBACK_DAYS,
            portfolio.aggregate_disbursals(book.loans, book.applications, day),
        ),
        lambda: overwrite_partitions(
            "funnel_daily",
            portfolio.FUNNEL_LOOKBACK_DAYS,
            portfolio.build_application_funnel(book.applications, day),
        ),
        lambda: overwrite_partitions(
            "collections_daily",
            portfolio.COLLECTION_LOOKBACK_DAYS,
            portfolio.aggregate_collections(schedules.installments(book.loans), day),
        ),
    )


def backfill_snapshots(
    lake: Lake, messages: DataFrame, run_dates: Iterable[date]
) -> DataFrame:
    """Publish missing snapshots in date order, using only events that arrived by each cutoff.

    Returns the stored rows for ``run_dates``, flagged where late events have since restated them.
    """
    cutoffs = {
        run_date: ist_to_utc_datetime(run_date + DAY, NIGHTLY_CUTOFF_IST)
        for run_date in sorted(run_dates)
    }
    timeline = materialize(
        entities.build_state_timeline(LOAN, messages, list(cutoffs.values()))
    )
    for run_date, cutoff in cutoffs.items():
        if _read_published_snapshot(lake, run_date) is None:
            loans = entities.known_before(timeline, cutoff)
            publish_snapshot(
                lake, build_daily_snapshot(lake, loans, run_date), run_date
            )
    recomputed = delinquency.build_daily_snapshots(
        entities.known_before(timeline), min(cutoffs), max(cutoffs)
    )
    return delinquency.flag_restated(
        lake["loan_daily"].read(lambda day: day in cutoffs), recomputed
    )
