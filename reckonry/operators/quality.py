"""Data quality checks for the cleaned tables. Each returns its violations; no rows means a pass."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from reckonry.functions.expressions import literal, named_columns, is_in
from reckonry.operators.groups import union_by_name

# Statuses defined by the lending service.
LOAN_STATUSES = ("ACTIVE", "CLOSED", "FORECLOSED", "CANCELLED", "WRITTEN_OFF")
APPLICATION_STATUSES = (
    "SUBMITTED",
    "APPROVED",
    "REJECTED",
    "ACCEPTED",
    "DISBURSED",
    "CANCELLED",
    "EXPIRED",
)


def record_id(*key_columns: str) -> str:
    """Return a SQL expression for the record ID: the key column, or JSON for a composite key."""
    return (
        key_columns[0]
        if len(key_columns) == 1
        else f"to_json(struct({', '.join(key_columns)}))"
    )


def count_violations(df: DataFrame, id_expr: str, condition: str) -> DataFrame:
    """Count the rows matching ``condition`` per record ID, in a ``violations`` column."""
    return (
        df.filter(condition)
        .groupBy(*named_columns(record_id=f"string({id_expr})"))
        .agg(*named_columns(violations="count(*)"))
    )


def unique(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return duplicate key values, treating null as a regular value."""
    return count_violations(df, record_id(*key_columns), "true").filter(
        "violations > 1"
    )


def not_null(df: DataFrame, id_expr: str, *columns: str) -> DataFrame:
    """Return the records with a null in any of the given columns."""
    return count_violations(
        df, id_expr, " OR ".join(f"{column} IS NULL" for column in columns)
    )


def check_accepted_values(
    df: DataFrame, id_expr: str, column: str, accepted_values: Iterable[str]
) -> DataFrame:
    """Return records with a value outside the accepted set. Nulls pass; use `not_null` for them."""
    return count_violations(df, id_expr, f"NOT {is_in(column, accepted_values)}")


def build_cleaned_table_checks(
    staged: DataFrame,
    history: DataFrame,
    loans: DataFrame,
    installments: DataFrame,
    applications: DataFrame,
    movements: DataFrame,
) -> dict[str, DataFrame]:
    """Build the standard checks, keyed by name. The last two report records excluded downstream."""
    payments = history.filter("event_type IN ('LoanDisbursed', 'EmiPaid')")
    return {
        "EVENT_ID_REPEATED": unique(staged, "event_id"),
        "AMOUNT_MISSING": not_null(payments, "event_id", "amount_paise"),
        "LOAN_STATUS_UNKNOWN": check_accepted_values(
            loans, "loan_id", "status", LOAN_STATUSES
        ),
        "APPLICATION_STATUS_UNKNOWN": check_accepted_values(
            applications, "application_id", "status", APPLICATION_STATUSES
        ),
        "INSTALLMENT_INCOMPLETE": not_null(
            installments, "loan_id", "installment_no", "due_date", "emi_due_paise"
        ),
        "NO_SCHEDULE": count_violations(
            loans,
            "loan_id",
            "status = 'ACTIVE' AND (size(installments) > 0) IS NOT TRUE",
        ),
        "VENDOR_MISSING": not_null(movements, "item_id", "vendor"),
    }


def violations(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results of several checks, labelling each row with its ``check_name``."""
    return union_by_name(
        *(
            df.selectExpr(f"{literal(name)} AS check_name", "*")
            for name, df in checks.items()
        )
    )


def summarize_check_results(
    violations_df: DataFrame, check_names: Iterable[str]
) -> DataFrame:
    """Return PASS or FAIL for each named check, given the output of `violations`."""
    names_sql = ", ".join(map(literal, check_names))
    all_checks = violations_df.sparkSession.sql(
        f"SELECT explode(array({names_sql})) AS check_name"
    )
    return (
        union_by_name(all_checks, violations_df)
        .groupBy("check_name")
        .agg(*named_columns(failing_records="count(violations)"))
        .selectExpr("*", "if(failing_records = 0, 'PASS', 'FAIL') AS status")
    )
