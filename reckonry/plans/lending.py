"""Lending risk reports: daily loan snapshots, additive aggregates, ratios and default scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reckonry.functions.business_days import DAY, subtract_months, trailing_days
from reckonry.jobs import lending as jobs
from reckonry.jobs.lending import LoanBook
from reckonry.operators import (
    default_risk,
    delinquency,
    entities,
    metrics,
    portfolio,
    schedules,
)
from reckonry.operators.entities import APPLICATION, LOAN
from reckonry.plans.defaults import RUN_DATE
from reckonry.plans.state import lending_events
from reckonry.sources.raw import RawTables
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize


def _load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.current_state(LOAN, lending_events(spark, data_dir))


def _load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return entities.current_state(APPLICATION, lending_events(spark, data_dir))


def loan_daily(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Publish each open loan's end-of-day principal, arrears, days past due and DPD bucket."""
    lake = lake or Lake.temporary(spark)
    jobs.publish_snapshot(
        lake,
        delinquency.build_snapshot_for_day(_load_loans(spark, data_dir), run_date),
        run_date,
    )
    return lake["loan_daily"].read(lambda day: day == run_date)


def loan_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Backfill the snapshot table with one row per loan for each day it was open."""
    table = (lake or Lake.temporary(spark))["loan_daily"]
    table.overwrite(
        delinquency.build_daily_snapshots(_load_loans(spark, data_dir), None, run_date)
    )
    return table.read()


def loan_daily_nightly_replay(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    num_days: int = 7,
    lake: Lake | None = None,
) -> DataFrame:
    """Replay the nightly snapshot builds, flagging rows since restated by late-arriving events."""
    lake = lake or Lake.temporary(spark)
    days = trailing_days(run_date, num_days - 1)
    return jobs.backfill_snapshots(lake, lending_events(spark, data_dir), days)


def portfolio_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the portfolio by lender, product and DPD bucket for each day up to the run date."""
    return portfolio.by_bucket(
        delinquency.build_daily_snapshots(_load_loans(spark, data_dir), None, run_date)
    )


def npa_spells(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each period in which a loan was a non-performing asset (NPA), and how it ended."""
    return delinquency.npa_spells(_load_loans(spark, data_dir), run_date)


def disbursals_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the last eight days of disbursals by lender, product and channel."""
    return portfolio.aggregate_disbursals(
        _load_loans(spark, data_dir), _load_applications(spark, data_dir), run_date
    )


def funnel_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the submission-to-disbursal funnel for the last 31 days by product and channel."""
    return portfolio.build_application_funnel(
        _load_applications(spark, data_dir), run_date
    )


def collections_daily(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate EMIs due, paid on time, collected and bounced for the last 36 days."""
    return portfolio.aggregate_collections(
        schedules.installments(_load_loans(spark, data_dir)), run_date
    )


def loan_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each loan first reached 1, 31, 61 and 91 DPD, and its first-payment default."""
    return delinquency.compute_milestones(_load_loans(spark, data_dir)).drop(
        "last_event_id"
    )


def vintage_curves(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate loans and principal ever 30+ or 90+ DPD by disbursal cohort and month on book."""
    return jobs.build_validated_vintage(loan_milestones(spark, data_dir), run_date)


def _compute_roll_rates(
    loans: DataFrame, start_date: date | None, end_date: date
) -> DataFrame:
    month_end_snapshots = delinquency.build_month_end_snapshots(
        loans, start_date, end_date
    )
    return portfolio.roll_rates(month_end_snapshots, loans, end_date)


def roll_rates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate DPD bucket transitions between consecutive month ends."""
    return _compute_roll_rates(
        materialize(_load_loans(spark, data_dir)), None, run_date
    )


def portfolio_at_risk(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute PAR30 and PAR90 per lender and product, per lender and overall."""
    snapshot = delinquency.build_snapshot_for_day(
        _load_loans(spark, data_dir), run_date
    )
    return metrics.portfolio_at_risk(portfolio.by_bucket(snapshot))


def semantic_metrics(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute lending ratios per lender and overall, each defined once on the additive tables."""
    book = LoanBook.from_raw(RawTables.in_folder(spark, data_dir))
    loans = book.loans
    return metrics.compute_lending_ratios(
        {
            "disbursals_daily": portfolio.aggregate_disbursals(
                loans, book.applications, run_date
            ),
            "collections_daily": portfolio.aggregate_collections(
                schedules.installments(loans), run_date
            ),
            "vintage_curves": portfolio.vintage_curves(
                delinquency.compute_milestones(loans), run_date
            ),
            "roll_rates": _compute_roll_rates(
                loans, run_date.replace(day=1) - DAY, run_date
            ),
        }
    )


def nightly_lending_build(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lake: Lake | None = None,
) -> DataFrame:
    """Run the nightly lending job with its gate and checks, and return the portfolio by bucket."""
    lake = lake or Lake.temporary(spark)
    jobs.nightly_build(lake, RawTables.in_folder(spark, data_dir), run_date)
    return lake["portfolio_daily"].read()


def early_default_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_months: int = 6,
) -> DataFrame:
    """Predict early default probability for recent loans with a model trained on older loans."""
    events = lending_events(spark, data_dir)
    loans = default_risk.build_labelled_loans(
        delinquency.compute_milestones(entities.current_state(LOAN, events)),
        entities.current_state(LOAN, events.filter("event_type = 'LoanDisbursed'")),
        entities.current_state(APPLICATION, events),
        run_date,
    )
    return default_risk.score_new_loans(
        loans, subtract_months(run_date.replace(day=1), lookback_months)
    )
