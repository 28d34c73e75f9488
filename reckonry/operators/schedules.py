"""Convert repayment schedules between nested arrays on loan rows and flat installment rows.

Each schedule arrives complete in a single event, so the number of installments per loan is bounded.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from reckonry.functions.expressions import named_columns, total
from reckonry.functions.json_text import parse_json_array
from reckonry.operators.groups import first_per_key, with_running_aggregates
from reckonry.sources import topics
from reckonry.storage.scratch import materialize

_ZERO_IF_NULL = ("paid_paise", "bounce_count")
_PUBLISHED_INSTALLMENT_FIELDS = (
    "installment_no",
    "due_date",
    "emi_due_paise",
    "paid_paise",
    "fully_paid_at",
)
_JSON_OPTIONS = (
    "map('ignoreNullFields', 'false', 'timestampNTZFormat', "
    r"'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSS\'Z\'')"
)


def parse_schedule(json_expr: str) -> str:
    """Return SQL that parses schedule JSON into an array of typed installments, keeping order."""

    def field_expr(name: str) -> str:
        value = topics.cast_field(name, f"item.{name}")
        return (
            f"coalesce({value}, 0) AS {name}"
            if name in _ZERO_IF_NULL
            else f"{value} AS {name}"
        )

    string_schema = ",".join(f"{name}:string" for name in topics.INSTALLMENT_FIELDS)
    struct_fields = ", ".join(map(field_expr, topics.INSTALLMENT_FIELDS))
    return f"transform({parse_json_array(json_expr, f'struct<{string_schema}>')}, item -> struct({struct_fields}))"


def installments(loans: DataFrame) -> DataFrame:
    """Explode each loan's latest schedule into one row per installment."""
    # A plain posexplode makes Spark add a size filter, which would parse each schedule again.
    exploded = loans.selectExpr("*", "posexplode_outer(installments) AS (place, item)")
    return exploded.filter("place IS NOT NULL").selectExpr(
        "loan_id",
        "place + 1 AS schedule_position",
        "item.*",
        "customer_id",
        "lender_id",
        "product_code",
        "status AS loan_status",
        "disbursal_date",
        "sequence AS loan_sequence",
        "last_loaded_at AS loan_loaded_at",
    )


def _get_cumulative_repayments(history: DataFrame) -> DataFrame:
    """Return deduplicated EMI payments with a running total per installment."""
    payments = history.filter("event_type = 'EmiPaid' AND amount_paise > 0").selectExpr(
        "loan_id",
        "installment_no",
        "amount_paise",
        "event_time_utc",
        "event_id",
        "coalesce('ref:' || payment_ref, 'event:' || event_id) AS payment",
    )
    order_columns = ["event_time_utc", "event_id"]
    deduplicated = first_per_key(
        payments, ["loan_id", "payment"], ", ".join(order_columns)
    ).drop("payment")
    return with_running_aggregates(
        materialize(deduplicated.filter("installment_no IS NOT NULL")),
        keys=["loan_id", "installment_no"],
        order=order_columns,
        paid_so_far=("sum", "amount_paise"),
    )


def allocate_payments(schedule: DataFrame, history: DataFrame) -> DataFrame:
    """Allocate repayments to installments, returning the amount paid and settlement time of each.

    Overpayments do not carry over, and a later payment never changes the settlement time.
    """
    installment_columns = [
        "loan_id",
        "schedule_position",
        "installment_no",
        "emi_due_paise",
        "paid_paise",
    ]
    installments_due = materialize(schedule.select(*installment_columns))
    matched_payments = _get_cumulative_repayments(history).join(
        installments_due, ["loan_id", "installment_no"]
    )
    return (
        matched_payments.unionByName(installments_due, allowMissingColumns=True)
        .groupBy(*installment_columns)
        .agg(
            *named_columns(
                payments="count(amount_paise)",
                allocated_paise=total("amount_paise"),
                settled_at="min(event_time_utc) FILTER (WHERE paid_so_far >= emi_due_paise)",
            )
        )
        .selectExpr(
            "* EXCEPT (emi_due_paise, paid_paise)",
            "emi_due_paise - least(allocated_paise, emi_due_paise) AS remaining_paise",
            "allocated_paise = paid_paise AS agrees_with_service",
        )
    )


def _project_schedule_fields(schedule_expr: str, fields: Iterable[str]) -> str:
    struct_fields = ", ".join(f"item.{name} AS {name}" for name in fields)
    return f"transform({schedule_expr}, item -> struct({struct_fields}))"


def _event_uuid(*key_columns: str) -> str:
    """Return SQL for a deterministic, name-based UUID so task retries publish the same event."""
    digest = f"md5(to_json(struct({', '.join(key_columns)})))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(...).(...)(.+)', '$1-$2-3$3-8$4-$5')"


def build_next_state_events(loans: DataFrame, schedule: DataFrame) -> DataFrame:
    """Build the next full-state event for each loan from flat loan and installment rows.

    The state contains exactly the declared fields, so no internal column leaks to consumers.
    """
    installment_struct = f"struct({', '.join(topics.INSTALLMENT_FIELDS)}) AS item"
    nested_schedules = schedule.groupBy("loan_id").agg(
        *named_columns(
            schedule="sort_array(collect_list("
            f"struct(installment_no IS NULL, installment_no, schedule_position, {installment_struct}))).item",
            next_emi="min(struct(due_date, schedule_position, emi_due_paise - paid_paise AS owed))"
            " FILTER (WHERE fully_paid_at IS NULL AND due_date IS NOT NULL)",
        )
    )
    state_struct = f"struct({', '.join(topics.LOANS.state)}) AS state"
    return (
        loans.drop("installments", "next_emi_date", "next_emi_paise")
        .join(nested_schedules, "loan_id", "left")
        .selectExpr(
            "*",
            "coalesce(schedule, array()) AS installments",
            "next_emi.due_date AS next_emi_date",
            "next_emi.owed AS next_emi_paise",
        )
        .selectExpr(
            "loan_id AS aggregate_id",
            "sequence + 1 AS sequence",
            "customer_id",
            "next_emi_date",
            "next_emi_paise",
            f"{_project_schedule_fields('installments', _PUBLISHED_INSTALLMENT_FIELDS)} AS installments",
            f"{_event_uuid('loan_id', 'sequence', 'last_event_id')} AS event_id",
            f"to_json(struct(customer_id, struct() AS data, {state_struct}), {_JSON_OPTIONS}) AS payload",
        )
    )
