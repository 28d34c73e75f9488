"""Restate the published daily loan snapshot after late-arriving events, and log the changes."""

from datetime import date

from pyspark.sql import DataFrame

from reckonry.functions.business_days import require_date, trailing_days
from reckonry.functions.expressions import is_in
from reckonry.jobs import lending, retention
from reckonry.operators import delinquency, portfolio
from reckonry.operators.groups import collect_distinct_dates
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize


def restate_loan_days(lake: Lake, loans: DataFrame, run_date: date | str) -> None:
    """Restate the snapshot to match the stored loans, through the run date or any later stored day.

    NPA status carries forward from day to day, so the first changed day is overwritten along with
    all later ones. Earlier days and expired days are left unchanged. The log is written first and
    the portfolio last; an interrupted run is completed by the next one.
    """
    run_date = require_date(run_date)
    snapshot_table = lake["loan_daily"]
    last_day = max([run_date, *snapshot_table.dates])
    _publish_restated_portfolio(lake)

    def recompute_snapshots(first_day: date | None) -> DataFrame:
        return delinquency.build_daily_snapshots(loans, first_day, last_day).filter(
            retention.retained_days_predicate(lake)
        )

    first_day = delinquency.find_first_changed_day(
        snapshot_table.read(), recompute_snapshots(None)
    )
    if first_day is None:
        return
    restatement_id = snapshot_table.notes.get("restatement", 0) + 1
    published = snapshot_table.read(lambda day: day >= first_day)
    restated = recompute_snapshots(first_day)
    changes = delinquency.diff_snapshots(published, restated)
    lake["loan_restatements"].insert_new(
        changes.selectExpr(f"{restatement_id} AS restatement", "*")
    )
    metadata = {
        "restatement": restatement_id,
        "restated_days": [str(first_day), str(last_day)],
    }
    snapshot_table.replace_dates(
        restated, trailing_days(last_day, (last_day - first_day).days), metadata
    )
    _publish_restated_portfolio(lake)


def read_restatement_log(lake: Lake) -> DataFrame:
    """Return all logged changes with their ``restatement`` number; empty if there are none yet."""
    if lake["loan_restatements"].exists:
        return lake["loan_restatements"].read()
    empty_snapshot = lake["loan_daily"].read(lambda day: False)
    return delinquency.diff_snapshots(empty_snapshot, empty_snapshot).selectExpr(
        "0 AS restatement", "*"
    )


def _publish_restated_portfolio(lake: Lake) -> None:
    """Sync the portfolio with the latest snapshot restatement, keeping each day's ``is_final``."""
    metadata = lake["loan_daily"].notes
    table = lake["portfolio_daily"]
    if metadata.get("restatement") == table.notes.get("restatement"):
        return
    first_day, last_day = map(date.fromisoformat, metadata["restated_days"])
    days = trailing_days(last_day, (last_day - first_day).days)
    finalized_dates = (
        collect_distinct_dates(table.read().filter("is_final"), "as_of_date")
        if table.exists
        else []
    )
    buckets = portfolio.by_bucket(lake["loan_daily"].read(set(days).__contains__))
    buckets = materialize(
        buckets.selectExpr("*", f"{is_in('as_of_date', finalized_dates)} AS is_final")
    )
    lending.publish_portfolio(
        lake, buckets, days, {"restatement": metadata["restatement"]}
    )
