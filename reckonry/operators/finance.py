"""Finance reconciliation reports: daily status, breaks, control totals and month-close readiness."""

from datetime import date

from pyspark.sql import DataFrame

from reckonry.functions.business_days import month_of
from reckonry.functions.expressions import literal, named_columns, is_in, total
from reckonry.operators.groups import union_by_name
from reckonry.operators.matching import MATCHED_RESULTS

DAY_STATUSES = ("RECONCILED", "BREAKS_OPEN")

_IS_MATCHED = is_in("result", MATCHED_RESULTS)
_IS_BREAK = f"NOT {_IS_MATCHED}"
_DAILY_GROUP_KEYS = ["business_unit", "vendor", "business_date", "side"]


def compute_daily_status(items: DataFrame) -> DataFrame:
    """Aggregate totals, matches and breaks per partner, day and side. Offsetting breaks stay open."""
    return (
        items.groupBy(*_DAILY_GROUP_KEYS)
        .agg(
            *named_columns(
                total_items="count(*)",
                total_paise="sum(amount_paise)",
                matched_items=f"count_if({_IS_MATCHED})",
                matched_paise=total("amount_paise", _IS_MATCHED),
                break_items=f"count_if({_IS_BREAK})",
                break_paise=total("amount_paise", _IS_BREAK),
            )
        )
        .selectExpr("*", "if(break_items = 0, 'RECONCILED', 'BREAKS_OPEN') AS status")
    )


def breaks(items: DataFrame, run_date: date) -> DataFrame:
    """Return unmatched items for follow-up, with their owner and age in days."""
    return items.filter(_IS_BREAK).selectExpr(
        "*",
        "'vendor-ops:' || vendor AS owner",
        f"datediff({literal(run_date)}, business_date) AS age_days",
    )


def check_reconciliation_balance(
    source_items: DataFrame, items: DataFrame
) -> DataFrame:
    """Compare input and output control totals to check that matching dropped or duplicated nothing."""
    combined = union_by_name(
        source_items.selectExpr(
            *_DAILY_GROUP_KEYS, "amount_paise", "true AS is_source"
        ),
        items.selectExpr(
            *_DAILY_GROUP_KEYS, "amount_paise", "false AS is_source", "result"
        ),
    )
    totals = combined.groupBy(*_DAILY_GROUP_KEYS).agg(
        *named_columns(
            src_items="count_if(is_source)",
            item_count="count_if(NOT is_source)",
            src_paise=total("amount_paise", "is_source"),
            item_paise=total("amount_paise", "NOT is_source"),
            matched_paise=total("amount_paise", _IS_MATCHED),
            break_paise=total("amount_paise", _IS_BREAK),
        )
    )
    return totals.selectExpr(
        "*",
        "src_items = item_count AND src_paise = item_paise "
        "AND matched_paise + break_paise = item_paise AS is_balanced",
    )


def compute_match_rates(items: DataFrame) -> DataFrame:
    """Compute the automatic match rate for each vendor."""
    return (
        items.groupBy("vendor")
        .agg(
            *named_columns(
                total_items="count(*)",
                exact_items="count_if(result = 'MATCHED_EXACT')",
                secondary_items="count_if(result = 'MATCHED_SECONDARY')",
                break_items=f"count_if({_IS_BREAK})",
            )
        )
        .selectExpr("*", "(exact_items + secondary_items) / total_items AS match_rate")
    )


def check_month_close_readiness(items: DataFrame) -> DataFrame:
    """Report whether each month is free of breaks and can be closed, listing any blocking days."""
    daily_breaks = items.groupBy("business_date").agg(
        *named_columns(
            breaks=f"count_if({_IS_BREAK})", paise=total("amount_paise", _IS_BREAK)
        )
    )
    return daily_breaks.groupBy(
        *named_columns(month_start=month_of("business_date"))
    ).agg(
        *named_columns(
            days_with_items="count(*)",
            reconciled_days="count_if(breaks = 0)",
            break_items="sum(breaks)",
            break_paise="sum(paise)",
            blocking_days="sort_array(collect_list(business_date) FILTER (WHERE breaks > 0))",
            can_close="sum(breaks) = 0",
        )
    )


def compute_restatements(items_before: DataFrame, items_after: DataFrame) -> DataFrame:
    """Compare daily totals before and after a reconciliation rerun."""
    group_keys = ["vendor", "business_date", "side"]
    combined = union_by_name(
        items_before.selectExpr(
            *group_keys, "amount_paise", "result", "true AS is_old"
        ),
        items_after.selectExpr(
            *group_keys, "amount_paise", "result", "false AS is_old"
        ),
    )
    totals = combined.groupBy(*group_keys).agg(
        *named_columns(
            items_before="count_if(is_old)",
            items_after="count_if(NOT is_old)",
            paise_before=total("amount_paise", "is_old"),
            paise_after=total("amount_paise", "NOT is_old"),
            breaks_before=f"count_if(is_old AND {_IS_BREAK})",
            breaks_after=f"count_if(NOT is_old AND {_IS_BREAK})",
        )
    )
    return totals.selectExpr(
        "*",
        "items_before != items_after OR paise_before != paise_after "
        "OR breaks_before != breaks_after AS is_changed",
    )
