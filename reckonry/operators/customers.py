"""Per-customer views across business units.

Accounts can be heavily skewed towards one customer, so everything here uses map-side aggregation
first, and window partitions hold at most one row per month for a customer.
"""

from datetime import date

from pyspark.sql import DataFrame

from reckonry.functions.business_days import ist_day, month_of
from reckonry.functions.expressions import literal, named_columns, total
from reckonry.operators.groups import forward_fill_to_month_ends, union_by_name
from reckonry.operators.movements import MONEY_UNITS

RECHARGE_WINDOW_DAYS = 90
_SKETCH_PRECISION = 14

# Allowlist of columns exposed to the app. Others, such as city or phone, never leave the data lake.
PROFILE_VALUE_COLUMNS = (
    "kyc_status",
    "consent_marketing",
    "active_loans",
    "total_outstanding_principal_paise",
    "earliest_unpaid_due_date",
    "amount_due_on_earliest_paise",
    "active_policies",
    "sum_assured_paise",
    "completed_recharges",
)


def build_loan_summary(loans: DataFrame) -> DataFrame:
    """Return each customer's active loan count, outstanding principal and next amount due.

    No column depends on the current time. The app derives days overdue, so it never goes stale.
    """
    unpaid_installments = (
        "filter(if(status = 'ACTIVE', installments, NULL), "
        "item -> item.fully_paid_at IS NULL AND item.due_date IS NOT NULL)"
    )
    is_active_loan_first_row = "status = 'ACTIVE' AND coalesce(place, 0) = 0"
    by_due_date = (
        loans.filter("customer_id IS NOT NULL")
        .selectExpr("*", f"posexplode_outer({unpaid_installments}) AS (place, item)")
        .groupBy("customer_id", "item.due_date")
        .agg(
            *named_columns(
                loans=f"count_if({is_active_loan_first_row})",
                outstanding=total(
                    "outstanding_principal_paise", is_active_loan_first_row
                ),
                owed="sum(item.emi_due_paise - least(item.paid_paise, item.emi_due_paise))",
                loaded_at="max(last_loaded_at)",
            )
        )
    )
    return by_due_date.groupBy("customer_id").agg(
        *named_columns(
            active_loans="sum(loans)",
            total_outstanding_principal_paise="sum(outstanding)",
            earliest_unpaid_due_date="min(due_date)",
            amount_due_on_earliest_paise="min_by(owed, due_date)",
            source_loaded_at="max(loaded_at)",
        )
    )


def app_profiles(
    profiles: DataFrame,
    loan_summaries: DataFrame,
    policies: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Return one row per customer across business units, with only ids, amounts and statuses."""
    common_columns = ("customer_id", "last_loaded_at")
    account_metrics = union_by_name(
        loan_summaries.withColumnRenamed("source_loaded_at", "last_loaded_at"),
        policies.selectExpr(
            *common_columns,
            "bigint(status = 'ACTIVE') AS active_policies",
            "if(status = 'ACTIVE', sum_assured_paise, NULL) AS sum_assured_paise",
        ),
        orders.selectExpr(
            *common_columns, "bigint(status = 'COMPLETED') AS completed_recharges"
        ),
    )
    sum_columns = (
        "active_loans",
        "total_outstanding_principal_paise",
        "active_policies",
        "sum_assured_paise",
        "completed_recharges",
    )
    customer_totals = (
        account_metrics.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                **{name: f"sum({name})" for name in sum_columns},
                earliest_unpaid_due_date="max(earliest_unpaid_due_date)",
                amount_due_on_earliest_paise="max(amount_due_on_earliest_paise)",
                accounts_as_of="max(last_loaded_at)",
            )
        )
    )
    return customer_totals.join(profiles, "customer_id", "full").selectExpr(
        "customer_id",
        *(
            f"coalesce({c}, 0) AS {c}" if c in sum_columns else c
            for c in PROFILE_VALUE_COLUMNS
        ),
        "greatest(accounts_as_of, last_loaded_at) AS data_as_of",
    )


def find_changed_profiles(current: DataFrame, pushed: DataFrame) -> DataFrame:
    """Return profiles that are NEW or CHANGED since the last push, ignoring ``data_as_of``."""
    values_struct = f"struct({', '.join(PROFILE_VALUE_COLUMNS)})"
    return (
        current.join(
            pushed.selectExpr("customer_id", f"{values_struct} AS pushed"),
            "customer_id",
            "left",
        )
        .filter(f"NOT (pushed <=> {values_struct})")
        .selectExpr(
            "customer_id",
            "if(pushed IS NULL, 'NEW', 'CHANGED') AS change_type",
            *PROFILE_VALUE_COLUMNS,
            "data_as_of",
        )
    )


def build_history_features(movements: DataFrame, end_date: date) -> DataFrame:
    """Build point-in-time transaction features for each customer at every month end.

    A movement is added to the running totals at the first month end by which it is known. A
    recharge is subtracted at the first month end at which it is outside the lookback window.
    """
    effective_date = f"last_day(greatest(business_date, {ist_day('loaded_at')}))"
    expiry_date = (
        f"greatest({effective_date}, last_day(business_date + {RECHARGE_WINDOW_DAYS}))"
    )
    signed_movements = (
        movements.filter("customer_id IS NOT NULL")
        .selectExpr(
            "*",
            f"stack(2, {effective_date}, 1, {expiry_date}, -1) AS (month_end, sign)",
        )
        .filter(
            f"(sign = 1 OR movement_type = 'RECHARGE') AND month_end <= {literal(end_date)}"
        )
    )
    sum_aggs = {
        "loans_taken": total("sign", "movement_type = 'DISBURSAL'"),
        "disbursed_paise": total("amount_paise", "movement_type = 'DISBURSAL'"),
        "repaid_paise": total(
            "amount_paise", "movement_type IN ('EMI_REPAYMENT', 'FORECLOSURE')"
        ),
        "premium_paise": total("amount_paise", "movement_type = 'PREMIUM'"),
        "recharges_90d": total("sign", "movement_type = 'RECHARGE'"),
        "recharge_paise_90d": total(
            "sign * amount_paise", "movement_type = 'RECHARGE'"
        ),
    }
    unit_flags = {
        f"uses_{unit}": f"max(bigint(business_unit = '{unit}'))" for unit in MONEY_UNITS
    }
    max_aggs = unit_flags | {"last_movement": "max(business_date)"}
    cumulative_window = (
        "OVER (PARTITION BY customer_id ORDER BY month_end ROWS UNBOUNDED PRECEDING)"
    )
    running_totals = (
        signed_movements.groupBy("customer_id", "month_end")
        .agg(*named_columns(**sum_aggs, **max_aggs))
        .selectExpr(
            "customer_id",
            "month_end",
            *(f"sum({name}) {cumulative_window} AS {name}" for name in sum_aggs),
            *(f"max({name}) {cumulative_window} AS {name}" for name in max_aggs),
        )
    )
    return forward_fill_to_month_ends(
        running_totals, "customer_id", "month_end", end_date
    ).selectExpr(
        "as_of_date",
        "customer_id",
        *sum_aggs,
        f"{' + '.join(unit_flags)} AS business_units",
        "datediff(as_of_date, last_movement) AS days_since_last_movement",
    )


def count_paying_customers(movements: DataFrame) -> DataFrame:
    """Estimate distinct paying customers per month and business unit, with an ``ALL`` rollup.

    The counts come from HyperLogLog sketches with a standard error below 1%. ``ALL`` is the union
    of the units' sketches, so the movements are read once and no customer id is shuffled.
    """
    unit_sketches = (
        movements.filter("direction = 'IN' AND customer_id IS NOT NULL")
        .groupBy(*named_columns(month_start=month_of("business_date")), "business_unit")
        .agg(
            *named_columns(
                movements="count(*)",
                amount_paise="sum(amount_paise)",
                sketch=f"hll_sketch_agg(xxhash64(customer_id), {_SKETCH_PRECISION})",
            )
        )
    )
    return (
        unit_sketches.selectExpr("*", "explode(array(business_unit, 'ALL')) AS scope")
        .groupBy("month_start", *named_columns(business_unit="scope"))
        .agg(
            *named_columns(
                movements="sum(movements)",
                amount_paise="sum(amount_paise)",
                customers="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )
