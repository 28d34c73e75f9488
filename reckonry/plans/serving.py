"""Customer datasets served to apps, analysts and data scientists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reckonry.operators import access, customers, entities, movements
from reckonry.operators.entities import LOAN, ORDER, POLICY, PROFILE
from reckonry.plans.defaults import RUN_DATE
from reckonry.sources.raw import RawTables

MASKING_SECRET_SETTING = "spark.reckonry.maskingSecret"


def load_all_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the money movements of all business units without persisting them."""
    raw = RawTables.in_folder(spark, data_dir)
    return movements.money_movements(raw.events(*movements.MONEY_UNITS))


def customer_loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active loans, outstanding principal and next amount due per customer in one pass."""
    events_df = RawTables.in_folder(spark, data_dir).events("lending")
    return customers.build_loan_summary(entities.current_state(LOAN, events_df))


def app_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one app profile per customer across all units, with only IDs, amounts and statuses."""
    raw = RawTables.in_folder(spark, data_dir)
    profiles_df, loans_df, policies_df, orders_df = (
        entities.current_state(entity, raw.events(entity.topic.unit))
        for entity in (PROFILE, LOAN, POLICY, ORDER)
    )
    return customers.app_profiles(
        profiles_df, customers.build_loan_summary(loans_df), policies_df, orders_df
    )


def masked_money_view(
    spark: SparkSession, data_dir: str, secret: str = ""
) -> DataFrame:
    """Return movements by role: unmasked for finance, pseudonymized for each unit's analysts.

    The masking secret is required, either as ``secret`` or in the session config.
    """
    secret = secret or spark.conf.get(MASKING_SECRET_SETTING, "")
    return access.movements_by_role(load_all_movements(spark, data_dir), secret)


def customer_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build point-in-time transaction history features for each customer at every month end."""
    return customers.build_history_features(
        load_all_movements(spark, data_dir), run_date
    )


def paying_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct paying customers, per business unit and overall."""
    return customers.count_paying_customers(load_all_movements(spark, data_dir))
