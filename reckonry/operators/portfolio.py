"""Additive lending aggregates. They contain only counts and sums, so they roll up to any grain."""

from datetime import date

from pyspark.sql import DataFrame

from reckonry.functions.business_days import (
    DAY,
    ist_day,
    minute_boundaries,
    month_boundaries,
    month_of,
)
from reckonry.functions.expressions import between, literal, named_columns, total
from reckonry.operators.groups import join_lookup, union_by_name

# Number of days before the run date to rebuild for each table, to pick up late-arriving changes.
DISBURSAL_LOOKBACK_DAYS = 7
FUNNEL_LOOKBACK_DAYS = 30
COLLECTION_LOOKBACK_DAYS = 35
LAST_MONTH_ON_BOOK = 60

_BOOK = ["lender_id", "product_code"]
_BUCKET_DAY = ["as_of_date", *_BOOK, "dpd_bucket"]
_COHORT = ["cohort_month", *_BOOK]


def _in_lookback_window(column: str, run_date: date, lookback_days: int) -> str:
    return between(column, run_date - lookback_days * DAY, run_date)


def by_bucket(snapshots: DataFrame) -> DataFrame:
    """Aggregate loans, principal outstanding and arrears by day, lender, product and DPD bucket."""
    return snapshots.groupBy(*_BUCKET_DAY).agg(
        *named_columns(
            loans="count(*)",
            pos_paise="sum(pos_paise)",
            overdue_paise="sum(overdue_paise)",
        )
    )


def reconcile_with_snapshot(snapshots: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Reconcile each group in a stored `by_bucket` table against the loan-level snapshot."""
    measures = ("loans", "pos_paise", "overdue_paise")
    sides = ("loan_level", "portfolio")
    combined = union_by_name(
        snapshots.selectExpr("*", "1L AS loans", "'loan_level' AS side"),
        portfolio.selectExpr("*", "'portfolio' AS side"),
    )
    sums = {
        f"{side}_{m}": total(m, f"side = '{side}'") for m in measures for side in sides
    }
    totals_match = " AND ".join(f"loan_level_{m} = portfolio_{m}" for m in measures)
    return (
        combined.groupBy(*_BUCKET_DAY)
        .agg(*named_columns(**sums))
        .selectExpr("*", f"{totals_match} AS is_tied")
    )


def with_channel(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Add each loan's application ``channel``, defaulting to UNKNOWN."""
    channels = applications.select("application_id", "channel")
    return join_lookup(loans, channels, "application_id").fillna("UNKNOWN", ["channel"])


def aggregate_disbursals(
    loans: DataFrame, applications: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate recent disbursals by day, lender, product and channel, including cancellations."""
    recent_loans = loans.filter(
        _in_lookback_window("disbursal_date", run_date, DISBURSAL_LOOKBACK_DAYS)
    )
    return (
        with_channel(recent_loans, applications)
        .groupBy("disbursal_date", *_BOOK, "channel")
        .agg(
            *named_columns(
                loans_disbursed="count(*)",
                principal_paise="sum(principal_paise)",
                processing_fee_paise="sum(processing_fee_paise)",
                net_disbursed_paise="sum(net_disbursed_paise)",
                sum_tenure_months="sum(tenure_months)",
                sum_rate_bps_x_principal_paise="sum(interest_rate_bps * principal_paise)",
                loans_cancelled_cooling_off="count_if(status = 'CANCELLED')",
                principal_cancelled_paise=total(
                    "principal_paise", "status = 'CANCELLED'"
                ),
            )
        )
    )


def build_application_funnel(applications: DataFrame, run_date: date) -> DataFrame:
    """Build the conversion funnel for recent applications by day, product and channel."""
    return (
        applications.filter(
            _in_lookback_window("submitted_date", run_date, FUNNEL_LOOKBACK_DAYS)
        )
        .groupBy("submitted_date", "product_code", "channel")
        .agg(
            *named_columns(
                applications="count(*)",
                approved="count(approved_amount_paise)",
                rejected="count_if(status = 'REJECTED')",
                accepted="count(accepted_at)",
                disbursed="count(disbursed_at)",
                dropped="count_if(status IN ('CANCELLED', 'EXPIRED'))",
                requested_amount_paise="sum(requested_amount_paise)",
                approved_amount_paise="sum(approved_amount_paise)",
                sum_minutes_submit_to_disburse=total(
                    minute_boundaries("submitted_at", "disbursed_at")
                ),
                measured_on=literal(run_date),
            )
        )
    )


def aggregate_collections(installments: DataFrame, run_date: date) -> DataFrame:
    """Aggregate recent due, on-time, collected and bounced EMIs by due date, lender and product."""
    paid_date = ist_day("fully_paid_at")
    return (
        installments.filter(
            _in_lookback_window("due_date", run_date, COLLECTION_LOOKBACK_DAYS)
        )
        .filter("loan_status != 'CANCELLED'")
        .groupBy("due_date", *_BOOK)
        .agg(
            *named_columns(
                installments_due="count(*)",
                emi_due_paise="sum(emi_due_paise)",
                paid_on_time_installments=f"count_if({paid_date} <= due_date)",
                paid_on_time_paise=total("emi_due_paise", f"{paid_date} <= due_date"),
                paid_by_measure_installments=f"count_if({paid_date} <= {literal(run_date)})",
                collected_paise="sum(if(paid_paise < emi_due_paise, paid_paise, emi_due_paise))",
                bounced_installments="count_if(bounce_count > 0)",
                measured_on=literal(run_date),
            )
        )
    )


def vintage_curves(milestones: DataFrame, run_date: date) -> DataFrame:
    """Aggregate loans ever 30+ or 90+ days past due by cohort and month on book (``mob``).

    Loans are pre-aggregated by the months in which they reached each milestone, so only a small
    number of groups is exploded across the months on book.
    """
    run_date_sql = literal(run_date)

    def milestone_mob_expr(date_column: str) -> str:
        months = month_boundaries("cohort_month", date_column)
        return (
            f"if({date_column} BETWEEN cohort_month AND {run_date_sql}, {months}, NULL)"
        )

    milestone_months = named_columns(
        dpd31=milestone_mob_expr("first_dpd31_date"),
        dpd91=milestone_mob_expr("first_dpd91_date"),
        fpd30=milestone_mob_expr("fpd30_date"),
    )
    cohort_age = month_boundaries("cohort_month", run_date_sql)
    return (
        milestones.filter(
            f"NOT is_cancelled_cooling_off AND cohort_month <= {run_date_sql}"
        )
        .groupBy(*_COHORT, *milestone_months)
        .agg(*named_columns(loans="count(*)", principal="sum(principal_paise)"))
        .selectExpr(
            "*",
            f"explode(sequence(0, least({cohort_age}, {LAST_MONTH_ON_BOOK}))) AS mob",
        )
        .groupBy(*_COHORT, "mob")
        .agg(
            *named_columns(
                cohort_loans=total("loans"),
                cohort_principal_paise=total("principal"),
                loans_ever_dpd31=total("loans", "dpd31 <= mob"),
                principal_ever_dpd31_paise=total("principal", "dpd31 <= mob"),
                loans_ever_dpd91=total("loans", "dpd91 <= mob"),
                principal_ever_dpd91_paise=total("principal", "dpd91 <= mob"),
                loans_fpd30=total("loans", "fpd30 <= mob"),
            )
        )
        .selectExpr(
            "*",
            f"mob = {cohort_age} AS is_partial_month",
            f"{run_date_sql} AS as_of_date",
        )
    )


def find_vintage_violations(curves: DataFrame) -> DataFrame:
    """Return the vintage curve points that violate an invariant.

    A point is flagged if a cumulative count decreases (FALLS), delinquent loans exceed the cohort
    size (EXCEEDS_COHORT), or the 90+ count exceeds the 30+ count (NOT_NESTED).
    """
    cohort_window = f"OVER (PARTITION BY {', '.join(_COHORT)} ORDER BY mob)"
    count_columns = (
        "cohort_loans",
        "loans_ever_dpd31",
        "loans_ever_dpd91",
        "loans_fpd30",
    )
    has_decrease = " OR ".join(
        f"{column} < lag({column}) {cohort_window}" for column in count_columns
    )
    violation_expr = f"""CASE WHEN {has_decrease} THEN 'FALLS'
        WHEN greatest(loans_ever_dpd31, loans_ever_dpd91) > cohort_loans THEN 'EXCEEDS_COHORT'
        WHEN loans_ever_dpd91 > loans_ever_dpd31 THEN 'NOT_NESTED' END"""
    excess_expr = "loans_ever_dpd91 - loans_ever_dpd31 AS excess"
    checked_points = curves.selectExpr(
        *_COHORT, "mob", f"{violation_expr} AS fault", excess_expr
    )
    return checked_points.filter("fault IS NOT NULL")


def filter_unexplained_violations(
    violations: DataFrame, milestones: DataFrame, run_date: date
) -> DataFrame:
    """Drop `find_vintage_violations` rows caused by loans that were 30+ before their cohort month.

    Such a loan counts as 90+ without ever counting as 30+.
    """
    backdated_curves = vintage_curves(
        milestones.filter("first_dpd31_date < cohort_month"), run_date
    )
    return (
        union_by_name(
            violations,
            backdated_curves.selectExpr(*_COHORT, "mob", "-loans_ever_dpd91 AS excess"),
        )
        .groupBy(*_COHORT, "mob")
        .agg(*named_columns(fault="max(fault)", excess="sum(excess)"))
        .filter("fault != 'NOT_NESTED' OR excess > 0")
    )


def roll_rates(
    month_end_snapshots: DataFrame, loans: DataFrame, end_date: date
) -> DataFrame:
    """Aggregate month-over-month DPD bucket transitions for months ending by ``end_date``.

    ``month_end_snapshots`` has only month-end rows, so each loan's window partition is bounded
    by the number of months.
    """
    loan_window = "OVER (PARTITION BY loan_id ORDER BY as_of_date)"
    next_snapshot = f"lead(struct(as_of_date, dpd_bucket)) {loan_window}"
    to_bucket = """CASE WHEN following.as_of_date = month_end THEN following.dpd_bucket
                        WHEN written_off_date <= month_end THEN 'WRITTEN_OFF'
                        WHEN closed_date <= month_end THEN 'CLOSED'
                        ELSE 'NOT_IN_SNAPSHOT' END"""
    closure_dates = loans.select("loan_id", "closed_date", "written_off_date")
    return (
        month_end_snapshots.join(closure_dates, "loan_id", "left")
        .selectExpr(
            "*",
            f"{next_snapshot} AS following",
            "last_day(as_of_date + 1) AS month_end",
        )
        .filter(f"month_end <= {literal(end_date)}")
        .groupBy(
            *named_columns(as_of_month=month_of("month_end")),
            *_BOOK,
            *named_columns(from_bucket="dpd_bucket", to_bucket=to_bucket),
        )
        .agg(*named_columns(loans="count(*)", from_pos_paise="sum(pos_paise)"))
    )
