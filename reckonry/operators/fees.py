"""Parse fee rules from a manually edited sheet and validate partner fees and payouts against them.

Each pull (snapshot) of the sheet is accepted or rejected as a whole, so an invalid edit never
replaces valid rules.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reckonry.functions.expressions import named_columns, total
from reckonry.functions.money import rupees_to_paise, share
from reckonry.functions.parsing import cell, matches_pattern, iso_date
from reckonry.operators import gateway
from reckonry.operators.groups import first_per_key, join_lookup
from reckonry.sources.schemas import FEE_SHEET_COLUMNS

MAX_FEE_BPS = 10_000
GST_BPS = 1_800
GATEWAY_PRODUCT = "RECHARGE"

_VIOLATION_CONDITIONS = {
    "bad_bps": f"(fee_bps <= {MAX_FEE_BPS}) IS NOT TRUE",
    "bad_flat_fee": "has_flat_fee AND (flat_fee_paise >= 0) IS NOT TRUE",
    "bad_dates": (
        "effective_from IS NULL OR (has_end AND (effective_to >= effective_from) IS NOT TRUE)"
    ),
}


def _parse_latest_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Parse the latest load of each pull into typed rows."""
    latest_loads = sheet.groupBy("snapshot_ts").agg(
        *named_columns(_loaded_at="max(_loaded_at)")
    )
    cells = sheet.join(latest_loads, ["snapshot_ts", "_loaded_at"]).selectExpr(
        "snapshot_ts", *(f"{cell(column)} AS {column}" for column in FEE_SHEET_COLUMNS)
    )
    return cells.selectExpr(
        "product_code",
        "fee_type",
        f"if({matches_pattern('fee_bps', '[0-9]+')}, try_cast(fee_bps AS BIGINT), NULL) AS fee_bps",
        f"{rupees_to_paise('flat_fee_inr')} AS flat_fee_paise",
        f"{iso_date('effective_from')} AS effective_from",
        f"{iso_date('effective_to')} AS effective_to",
        "flat_fee_inr IS NOT NULL AS has_flat_fee",
        "effective_to IS NOT NULL AS has_end",
        "snapshot_ts",
    )


def _count_violations_per_pull(sheet: DataFrame) -> DataFrame:
    product_counts = (
        _parse_latest_sheet_rows(sheet)
        .groupBy("snapshot_ts", "product_code")
        .agg(
            *named_columns(
                sharers="count(*)",
                **{
                    name: f"count_if({sql})"
                    for name, sql in _VIOLATION_CONDITIONS.items()
                },
            )
        )
    )
    pull_counts = product_counts.groupBy("snapshot_ts").agg(
        *named_columns(
            sheet_rows="sum(sharers)",
            bad_product=total("sharers", "product_code IS NULL OR sharers > 1"),
            **{name: f"sum({name})" for name in _VIOLATION_CONDITIONS},
        )
    )
    return pull_counts.selectExpr(
        "*", f"bad_product + {' + '.join(_VIOLATION_CONDITIONS)} = 0 AS is_valid"
    )


def validate_pulls(sheet: DataFrame) -> DataFrame:
    """Return each pull's violation counts, whether it is served, and whether to alert the owner."""
    pulls = _count_violations_per_pull(sheet)
    latest_timestamps = pulls.selectExpr(
        "struct(max(snapshot_ts) AS of_all, max(snapshot_ts) FILTER (WHERE is_valid) AS valid)"
    )
    return pulls.withColumn("newest", latest_timestamps.scalar()).selectExpr(
        "* EXCEPT (newest)",
        "snapshot_ts <=> newest.valid AS is_served",
        "snapshot_ts = newest.of_all AND NOT is_valid AS needs_alert",
    )


def get_latest_valid_rules(sheet: DataFrame) -> DataFrame:
    """Return the rules from the latest pull in which every row is valid."""
    latest_valid_ts = (
        _count_violations_per_pull(sheet).filter("is_valid").agg(F.max("snapshot_ts"))
    )
    return (
        _parse_latest_sheet_rows(sheet)
        .filter(col("snapshot_ts") == latest_valid_ts.scalar())
        .drop("has_flat_fee", "has_end")
        .withColumnRenamed("snapshot_ts", "source_snapshot_ts")
    )


def _is_effective_on(date_column: str) -> str:
    return f"({date_column} BETWEEN effective_from AND coalesce(effective_to, {date_column})) IS TRUE"


def check_fee_lines(
    partner_records: DataFrame, loans: DataFrame, rules: DataFrame
) -> DataFrame:
    """Validate each partner fee against the rule for its loan product, requiring an exact match."""
    loan_terms = loans.selectExpr(
        "loan_id AS entity_id", "product_code", "principal_paise", "loan_id"
    )
    fee_expr = f"{share('principal_paise', 'fee_bps')} + coalesce(flat_fee_paise, 0)"
    return (
        join_lookup(
            partner_records.filter("line_type = 'FEE'"), loan_terms, "entity_id"
        )
        .join(rules, "product_code", "left")
        .selectExpr("*", f"{_is_effective_on('business_date')} AS has_rule")
        .selectExpr("*", f"if(has_rule, {fee_expr}, NULL) AS expected_paise")
        .selectExpr(
            "partner_line_id",
            "vendor",
            "business_date",
            "entity_id",
            "product_code",
            "amount_paise",
            "expected_paise",
            """CASE WHEN loan_id IS NULL THEN 'NO_LOAN'
                    WHEN NOT has_rule THEN 'NO_RULE'
                    WHEN amount_paise = expected_paise THEN 'FEE_MATCHES'
                    ELSE 'FEE_DIFFERS' END AS result""",
        )
    )


def _aggregate_payouts(settlements: DataFrame, movements: DataFrame) -> DataFrame:
    """Aggregate each payout's gateway-reported amount and the recharges matched by ``payment_ref``."""
    gateway_movements = movements.filter(
        f"business_unit = 'recharge' AND movement_type = 'RECHARGE' "
        f"AND vendor = '{gateway.VENDOR}' AND payment_ref IS NOT NULL"
    )
    recharges = first_per_key(
        gateway_movements, ["payment_ref"], "event_time_utc, item_id"
    )
    payout_refs = (
        settlements.filter("payout_id IS NOT NULL")
        .groupBy("payout_id", "payment_ref")
        .agg(
            *named_columns(
                entries="count(*)",
                day="max(business_date)",
                net="max(payout_net_paise)",
            )
        )
    )
    return (
        join_lookup(
            payout_refs, recharges.select("payment_ref", "amount_paise"), "payment_ref"
        )
        .groupBy("payout_id")
        .agg(
            *named_columns(
                payout_date="max(day)",
                settlements="sum(entries)",
                movements="count(amount_paise)",
                gross_paise=total("amount_paise"),
                paid_net_paise="max(net)",
            )
        )
    )


def match_payouts(
    settlements: DataFrame, movements: DataFrame, rules: DataFrame
) -> DataFrame:
    """Reconcile each payout against the recharges it settles, net of the gateway fee and its tax.

    Fee (MDR) and tax (GST) are rounded once per payout, not per recharge.
    """
    mdr_expr = f"if({_is_effective_on('payout_date')}, {share('gross_paise', 'fee_bps')}, NULL)"
    gateway_rule = rules.filter(f"product_code = '{GATEWAY_PRODUCT}'").selectExpr(
        "struct(fee_bps, effective_from, effective_to)"
    )
    return (
        _aggregate_payouts(settlements, movements)
        .withColumn("rule", gateway_rule.scalar())
        .selectExpr("*", "rule.*")
        .selectExpr("*", f"{mdr_expr} AS mdr_paise")
        .selectExpr("*", f"{share('mdr_paise', GST_BPS)} AS gst_paise")
        .selectExpr("*", "gross_paise - mdr_paise - gst_paise AS expected_net_paise")
        .selectExpr(
            "payout_id",
            "payout_date",
            "settlements",
            "movements",
            "gross_paise",
            "mdr_paise",
            "gst_paise",
            "expected_net_paise",
            "paid_net_paise",
            """CASE WHEN mdr_paise IS NULL THEN 'NO_RULE'
                    WHEN movements < settlements THEN 'INCOMPLETE'
                    WHEN paid_net_paise = expected_net_paise THEN 'NET_MATCHES'
                    ELSE 'NET_DIFFERS' END AS result""",
        )
    )
