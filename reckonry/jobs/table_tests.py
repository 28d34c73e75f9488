"""Data quality checks on existing tables: keys, accepted values and cross-table consistency."""

from datetime import date

from pyspark.sql import DataFrame

from reckonry.functions.business_days import require_date, trailing_days
from reckonry.functions.expressions import is_in
from reckonry.jobs.monitoring import run_checks
from reckonry.operators import (
    audits,
    delinquency,
    finance,
    matching,
    portfolio,
    quality,
)
from reckonry.storage.lake import LAYOUTS, Lake

RECONCILIATION_DAYS = 7

UNIQUE_KEY_TABLES = (
    "loan_event_history",
    "loans_current",
    "applications_current",
    "loan_installments",
    "money_events",
    "customer_loan_summary",
    "partner_record_journal",
    "reconciliation_items",
    "loan_daily",
    "loan_milestones",
)
ACCEPTED_VALUES = {
    "loans_current": ("status", quality.LOAN_STATUSES),
    "applications_current": ("status", quality.APPLICATION_STATUSES),
    "loan_daily": ("dpd_bucket", delinquency.DPD_BUCKETS),
    "reconciliation_items": (
        "result",
        matching.MATCHED_RESULTS + matching.BREAK_RESULTS,
    ),
    "reconciliation_daily": ("status", finance.DAY_STATUSES),
}
NOT_NULL_COLUMNS = {
    "loans_current": ("loan_id", "sequence"),
    "loan_installments": ("installment_no", "due_date", "emi_due_paise"),
    "loan_daily": ("pos_paise", "dpd"),
    "reconciliation_items": ("item_key", "result"),
}


def build_checks(lake: Lake, run_date: date) -> dict[str, DataFrame]:
    """Return the violating records for each applicable check, keyed by check name."""
    table_names = {
        *UNIQUE_KEY_TABLES,
        *ACCEPTED_VALUES,
        *NOT_NULL_COLUMNS,
        "portfolio_daily",
        "vintage_curves",
    }
    tables = {
        name: lake[name].read() for name in sorted(table_names) if lake[name].exists
    }
    violations = {}
    for name, df in tables.items():
        record_id = quality.record_id(*LAYOUTS[name].key)
        if name in UNIQUE_KEY_TABLES:
            violations[f"{name}.unique"] = quality.unique(df, *LAYOUTS[name].key)
        if name in ACCEPTED_VALUES:
            violations[f"{name}.accepted"] = quality.check_accepted_values(
                df, record_id, *ACCEPTED_VALUES[name]
            )
        if name in NOT_NULL_COLUMNS:
            violations[f"{name}.not_null"] = quality.not_null(
                df, record_id, *NOT_NULL_COLUMNS[name]
            )

    def to_violations(name: str, df: DataFrame) -> DataFrame:
        return quality.count_violations(
            df, quality.record_id(*LAYOUTS[name].key), "true"
        )

    if {"loans_current", "loan_event_history"} <= tables.keys():
        stale_df = audits.find_stale_loans(
            tables["loans_current"], tables["loan_event_history"]
        )
        violations["loans_current.is_latest"] = to_violations("loans_current", stale_df)
    if {"loan_daily", "portfolio_daily"} <= tables.keys():
        is_recent = is_in("as_of_date", trailing_days(run_date, RECONCILIATION_DAYS))
        recent_dfs = (
            tables[name].filter(is_recent) for name in ("loan_daily", "portfolio_daily")
        )
        unreconciled_df = portfolio.reconcile_with_snapshot(*recent_dfs).filter(
            "NOT is_tied"
        )
        violations["portfolio_daily.ties_to_loans"] = to_violations(
            "portfolio_daily", unreconciled_df
        )
    if "vintage_curves" in tables:
        invalid_curves_df = portfolio.find_vintage_violations(tables["vintage_curves"])
        violations["vintage_curves.never_fall"] = to_violations(
            "vintage_curves", invalid_curves_df
        )
    return violations


def run(lake: Lake, run_date: date | str) -> None:
    """Run the checks, store their violations and results, and alert on failures."""
    run_checks(lake, build_checks(lake, require_date(run_date)))
