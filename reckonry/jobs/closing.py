"""Month-end close: freeze closed months and post adjustments for late-arriving movements."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from reckonry.alerts import fail_on_violations, log
from reckonry.errors import ReckonryError
from reckonry.functions.business_days import (
    to_business_date,
    get_month_close_time,
    last_closed_month,
    require_date,
)
from reckonry.functions.expressions import literal
from reckonry.operators import movements
from reckonry.storage.lake import Lake


def run_close(lake: Lake, movements_df: DataFrame, now: datetime) -> None:
    """Freeze months closed as of ``now`` (UTC) and post each late arrival once as an adjustment.

    Fails unless the resulting ledger matches the loaded movements for every closed month.
    """
    month = last_closed_month(now)
    is_loaded = f"loaded_at < {literal(now)}"
    loaded_movements = movements_df.filter(is_loaded)
    if str(month) > lake["closed_movements"].notes.get("closed_through", ""):
        close_months(lake, loaded_movements, month, now)
    adjustments = movements.get_late_adjustments(loaded_movements, month)
    lake["prior_period_adjustments"].insert_new(_add_written_on(adjustments, now))
    unreconciled = movements.find_unreconciled_months(
        read_ledger(lake).filter(is_loaded), loaded_movements, month
    )
    fail_on_violations(
        unreconciled, "frozen rows and adjustments do not add up to their months", lake
    )


def close_months(
    lake: Lake, movements_df: DataFrame, through_month: date | str, now: datetime
) -> None:
    """Freeze all months through ``through_month`` in one write. Frozen months are immutable.

    A month cannot be frozen before its close time, since movements may still arrive for it.
    """
    month = require_date(through_month).replace(day=1)
    closed_table = lake["closed_movements"]
    if now < get_month_close_time(month):
        raise ReckonryError(
            f"{month:%Y-%m} is open until {get_month_close_time(month)} UTC"
        )
    closed_through = closed_table.notes.get("closed_through", "")
    if str(month) <= closed_through:
        log.warning(
            "refusing to close %s again: the books are closed through %s",
            month,
            closed_through,
        )
        return
    if closed_through:
        movements_df = movements_df.filter(
            f"business_date > last_day(DATE '{closed_through}')"
        )
    closed_movements = _add_written_on(
        movements.get_movements_before_close(movements_df, month), now
    )
    closed_table.append(closed_movements, {"closed_through": str(month)})


def read_ledger(lake: Lake) -> DataFrame:
    """Read all frozen movements and adjustments, distinguished by ``entry_type``."""
    return movements.build_ledger_entries(
        lake["closed_movements"].read(), lake["prior_period_adjustments"].read()
    )


def _add_written_on(df: DataFrame, now: datetime) -> DataFrame:
    return df.selectExpr("*", f"{literal(to_business_date(now))} AS written_on")
