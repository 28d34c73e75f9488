"""Daily ingestion of gateway settlement pages and the fee sheet."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from reckonry.alerts import alert_on
from reckonry.functions.business_days import require_date
from reckonry.operators import cursors, fees, gateway
from reckonry.operators.groups import KeySet
from reckonry.session import run_concurrently
from reckonry.sources.landing import read_fee_sheet, read_gateway_pages
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize


def load_settlements(lake: Lake, landing_dir: str, pull_date: date | str) -> None:
    """Load the settlement pages for a pull date. Loads are idempotent and can run in any order."""
    merge_pages(
        lake, read_gateway_pages(lake.spark, landing_dir, require_date(pull_date))
    )


def backfill_settlements(lake: Lake, landing_dir: str) -> None:
    """Load the settlement pages for all pull dates in one batch; see `load_settlements`."""
    merge_pages(lake, read_gateway_pages(lake.spark, landing_dir, None))


def merge_pages(lake: Lake, pages: DataFrame) -> None:
    """Store the raw pages, quarantine invalid entries, and upsert the settlements."""
    pages = materialize(pages)
    entries = materialize(gateway.explode_page_entries(pages))
    run_concurrently(
        lake.spark,
        partial(lake["gateway_pages"].insert_new, pages),
        partial(lake["gateway_quarantine"].insert_new, gateway.quarantined(entries)),
        partial(lake["gateway_settlements"].upsert, gateway.settlements(entries)),
    )


def audit_cursors(
    lake: Lake, pages: DataFrame, requests: DataFrame, pull_date: date | None = None
) -> None:
    """Audit one or all pull dates, store results for the partner gate, and alert if incomplete."""
    table = lake["gateway_pulls"]
    if pull_date is None:
        pulls = materialize(cursors.audit_pulls(pages, requests))
        table.overwrite(pulls)
    else:
        date_filter = f"string(pull_date) = '{pull_date}'"
        pages = KeySet(requests.filter(date_filter).select("_file_name")).pick(pages)
        pulls = materialize(cursors.audit_pulls(pages, requests).filter(date_filter))
        table.replace_dates(pulls, [pull_date])
    alert_on(pulls.filter("status != 'COMPLETE'"), "gateway pulls are broken")


def load_fee_rules(lake: Lake, landing_dir: str) -> None:
    """Store all fee sheet pulls, publish the latest valid one, and alert if the latest is invalid."""
    fee_sheet_table = lake["fee_sheet"]
    fee_sheet_table.insert_new(read_fee_sheet(lake.spark, landing_dir))
    fee_sheet = fee_sheet_table.read()
    run_concurrently(
        lake.spark,
        lambda: lake["fee_rules"].overwrite(fees.get_latest_valid_rules(fee_sheet)),
        lambda: alert_on(
            fees.validate_pulls(fee_sheet).filter("needs_alert"),
            "the newest fee sheet is not served",
        ),
    )
