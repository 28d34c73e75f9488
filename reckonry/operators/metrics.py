"""Shared lending ratio definitions. Every grain divides sums rather than aggregating ratios."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reckonry.functions.expressions import literal, named_columns, total
from reckonry.operators.delinquency import DPD_BUCKETS
from reckonry.operators.groups import union_by_name


@dataclass(frozen=True)
class RatioMetric:
    """A metric defined as a ratio of two sums over the filtered rows of an additive table."""

    table: str
    numerator: str
    denominator: str
    where: str = "true"


def _bucket_severity_expr(bucket_column: str) -> str:
    ordered_buckets = ", ".join(map(literal, (*DPD_BUCKETS, "WRITTEN_OFF")))
    return f"array_position(array({ordered_buckets}), {bucket_column})"


_WORSENED_LOANS = f"if({_bucket_severity_expr('to_bucket')} > {_bucket_severity_expr('from_bucket')}, loans, 0)"

METRICS = {
    "AVG_TICKET_PAISE": RatioMetric(
        "disbursals_daily", "principal_paise", "loans_disbursed"
    ),
    "WEIGHTED_RATE_BPS": RatioMetric(
        "disbursals_daily", "sum_rate_bps_x_principal_paise", "principal_paise"
    ),
    "COLLECTION_EFFICIENCY": RatioMetric(
        "collections_daily", "paid_on_time_paise", "emi_due_paise"
    ),
    "BOUNCE_RATE": RatioMetric(
        "collections_daily", "bounced_installments", "installments_due"
    ),
    "VINTAGE_30_RATE": RatioMetric(
        "vintage_curves",
        "principal_ever_dpd31_paise",
        "cohort_principal_paise",
        "mob = 6",
    ),
    "ROLL_RATE": RatioMetric("roll_rates", _WORSENED_LOANS, "loans"),
}


def compute_lending_ratios(
    tables: Mapping[str, DataFrame], group_by: str = "lender_id"
) -> DataFrame:
    """Compute the given tables' `METRICS` per group and overall, scanning each table once."""

    def select_ratio_terms(table: str) -> DataFrame:
        metric_structs = [
            f"struct('{name}' AS metric, {metric.where} AS counts, "
            f"{metric.numerator} AS numerator, {metric.denominator} AS denominator)"
            for name, metric in METRICS.items()
            if metric.table == table
        ]
        return (
            tables[table]
            .selectExpr(group_by, f"inline(array({', '.join(metric_structs)}))")
            .filter("counts")
        )

    return (
        union_by_name(*map(select_ratio_terms, tables))
        .groupingSets([["metric", group_by], ["metric"]], "metric", group_by)
        .agg(
            *named_columns(
                is_total=f"grouping({group_by}) = 1",
                numerator=total("numerator"),
                denominator=total("denominator"),
            )
        )
        .selectExpr(
            "metric",
            "is_total",
            group_by,
            "numerator",
            "denominator",
            "try_divide(numerator, denominator) AS ratio",
        )
    )


def portfolio_at_risk(portfolio: DataFrame) -> DataFrame:
    """Compute one day's PAR30 and PAR90 per lender and product, per lender, and overall."""
    return (
        portfolio.rollup("lender_id", "product_code")
        .agg(
            *named_columns(
                grain="elt(int(bit_count(grouping_id())) + 1, 'PRODUCT', 'LENDER', 'TOTAL')",
                loans="sum(loans)",
                pos_paise="sum(pos_paise)",
                pos_30_paise=total(
                    "pos_paise", "dpd_bucket IN ('SMA_1', 'SMA_2', 'NPA')"
                ),
                pos_90_paise=total("pos_paise", "dpd_bucket = 'NPA'"),
            )
        )
        .selectExpr(
            "grain",
            "* EXCEPT (grain)",
            "try_divide(pos_30_paise, pos_paise) AS par30",
            "try_divide(pos_90_paise, pos_paise) AS par90",
        )
    )
