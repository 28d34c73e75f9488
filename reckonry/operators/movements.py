"""Money movements: monetary events from all business units, normalized to a common schema."""

from datetime import date

from pyspark.sql import DataFrame

from reckonry.functions.business_days import closing_time, ist_day, month_of
from reckonry.functions.expressions import literal, named_columns, total
from reckonry.functions.parsing import integer
from reckonry.operators.events import LOAD_ORDER, decode
from reckonry.operators.groups import (
    first_per_key,
    split_duplicate_candidates,
    union_by_name,
)
from reckonry.sources import topics

# Maps each event type that moves money to its (movement type, direction).
MOVEMENT_TYPES = {
    "LoanDisbursed": ("DISBURSAL", "OUT"),
    "EmiPaid": ("EMI_REPAYMENT", "IN"),
    "LoanForeclosed": ("FORECLOSURE", "IN"),
    "PremiumPaid": ("PREMIUM", "IN"),
    "RechargeCompleted": ("RECHARGE", "IN"),
    "RefundIssued": ("REFUND", "OUT"),
}
# Payload paths of the counterparty and amount fields for each topic.
MONEY_TOPICS = {
    topics.LOANS: {"vendor": "state.lender_id", "amount": "data.amount_paise"},
    topics.POLICIES: {"vendor": "data.insurer_id", "amount": "data.premium_paise"},
    topics.ORDERS: {"vendor": "data.gateway", "amount": "data.amount_paise"},
}
MONEY_UNITS = tuple(topic.unit for topic in MONEY_TOPICS)

_COMMON_FIELDS = {"customer_id": "customer_id", "payment_ref": "data.payment_ref"}
_LEDGER_GROUP_KEYS = ("business_unit", "vendor", "movement_type")


def _event_type_case_expr(index: int) -> str:
    cases = " ".join(
        f"WHEN '{event_type}' THEN '{movement[index]}'"
        for event_type, movement in MOVEMENT_TYPES.items()
    )
    return f"CASE event_type {cases} END"


def _with_money_fields(messages: DataFrame) -> DataFrame:
    topic_dfs = [
        decode(messages.filter(topic.condition), fields | _COMMON_FIELDS).drop("body")
        for topic, fields in MONEY_TOPICS.items()
    ]
    return union_by_name(*topic_dfs)


def money_events(messages: DataFrame) -> DataFrame:
    """Deduplicate all events on the money topics, keeping the first occurrence of each.

    Incremental tables also store events that move no money, so that a later duplicate cannot
    replace a first occurrence that has no amount. Use `filter_money_movements` to keep only the
    movements. Only possible duplicates are shuffled.
    """
    topic_filter = " OR ".join(topic.condition for topic in MONEY_TOPICS)
    splits = split_duplicate_candidates(messages.filter(topic_filter), ["event_id"])
    unique_events, duplicate_candidates = map(_with_money_fields, splits)
    events = unique_events.union(
        first_per_key(
            duplicate_candidates, ["event_id"], f"{LOAD_ORDER}, business_unit"
        )
    )
    return events.selectExpr(
        "event_id AS item_id",
        "business_unit",
        "vendor",
        f"{ist_day('occurred_at')} AS business_date",
        f"{_event_type_case_expr(0)} AS movement_type",
        f"{_event_type_case_expr(1)} AS direction",
        f"{integer('amount')} AS amount_paise",
        "payment_ref",
        "customer_id",
        "aggregate_id AS entity_id",
        "occurred_at AS event_time_utc",
        "_loaded_at AS loaded_at",
    )


def filter_money_movements(events: DataFrame) -> DataFrame:
    return events.filter("movement_type IS NOT NULL AND amount_paise IS NOT NULL")


def money_movements(messages: DataFrame) -> DataFrame:
    """Return one row per event that moved money: the internal side of reconciliation."""
    return filter_money_movements(money_events(messages))


def compute_daily_totals(movements: DataFrame) -> DataFrame:
    """Aggregate movement count, total amount and latest load time per business day."""
    return movements.groupBy("business_date", *_LEDGER_GROUP_KEYS).agg(
        *named_columns(
            movements="count(*)",
            amount_paise="sum(amount_paise)",
            data_as_of="max(loaded_at)",
        )
    )


def _with_month_close(movements: DataFrame, last_month: date) -> DataFrame:
    month_expr = month_of("business_date")
    return movements.filter(
        f"business_date <= last_day({literal(last_month)})"
    ).selectExpr(
        "*", f"{month_expr} AS closed_month", f"{closing_time(month_expr)} AS closed_at"
    )


def get_movements_before_close(movements: DataFrame, last_month: date) -> DataFrame:
    """Return movements through ``last_month`` that were loaded before their month-end close."""
    return _with_month_close(movements, last_month).filter("loaded_at < closed_at")


def compute_closed_totals(frozen_movements: DataFrame) -> DataFrame:
    """Aggregate `get_movements_before_close` rows into the reported monthly totals."""
    return frozen_movements.groupBy(
        "closed_month", *_LEDGER_GROUP_KEYS, "closed_at"
    ).agg(*named_columns(movements="count(*)", amount_paise="sum(amount_paise)"))


def get_late_adjustments(movements: DataFrame, last_month: date) -> DataFrame:
    """Return movements loaded at or after their month-end close, booked in the month of arrival."""
    late_movements = _with_month_close(movements, last_month).filter(
        "loaded_at >= closed_at"
    )
    return late_movements.selectExpr(
        "*", f"{month_of(ist_day('loaded_at'))} AS booked_month"
    )


def prior_period_adjustments(movements: DataFrame, last_month: date) -> DataFrame:
    """Aggregate the movements that arrived after their month-end close."""
    return (
        get_late_adjustments(movements, last_month)
        .groupBy("closed_month", "booked_month", *_LEDGER_GROUP_KEYS)
        .agg(*named_columns(movements="count(*)", adjustment_paise="sum(amount_paise)"))
    )


def build_ledger_entries(
    frozen_movements: DataFrame, adjustments: DataFrame
) -> DataFrame:
    """Union stored `get_movements_before_close` and `get_late_adjustments` rows into a ledger."""
    return union_by_name(
        frozen_movements.selectExpr(
            "*", "closed_month AS booked_month", "'FROZEN' AS entry_type"
        ),
        adjustments.selectExpr("*", "'ADJUSTMENT' AS entry_type"),
    )


def find_unreconciled_months(
    ledger_entries: DataFrame, movements: DataFrame, last_month: date
) -> DataFrame:
    """Return closed months where `build_ledger_entries` and movements differ in count or amount."""
    combined = union_by_name(
        ledger_entries.selectExpr("business_date", "amount_paise", "true AS is_booked"),
        movements.selectExpr("business_date", "amount_paise", "false AS is_booked"),
    )
    by_month = _with_month_close(combined, last_month).groupBy("closed_month")
    return by_month.agg(
        *named_columns(
            booked_items="count_if(is_booked)",
            seen_items="count_if(NOT is_booked)",
            booked_paise=total("amount_paise", "is_booked"),
            seen_paise=total("amount_paise", "NOT is_booked"),
        )
    ).filter("booked_items != seen_items OR booked_paise != seen_paise")
