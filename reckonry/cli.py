"""Command-line entry points for any scheduler. See ``python -m reckonry COMMAND --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from reckonry import __version__, plans
from reckonry.errors import ReckonryError
from reckonry.functions.business_days import DAY, to_business_date
from reckonry.jobs import (
    cleaning,
    closing,
    external,
    finance,
    intraday,
    lending,
    monitoring,
    partners,
    raw_events,
    recovery,
    restatement,
    retention,
    schema_change,
    table_tests,
)
from reckonry.operators import delivery
from reckonry.operators.movements import MONEY_UNITS
from reckonry.session import build_session
from reckonry.sources.raw import RawTables
from reckonry.sources.topics import UNITS
from reckonry.storage.lake import Lake
from reckonry.streaming import tables
from reckonry.streaming.runtime import read_event_stream, await_queries

STREAMS = {
    "distinct-events": tables.keep_distinct_events,
    "latest-state": tables.keep_latest_state,
    "loans": tables.keep_loans,
    "hourly-counts": tables.keep_hourly_counts,
    "money-totals": tables.keep_money_totals,
}
# CLI options are derived from each command's parameters. Those without a default are required.
OPTIONS = {
    "lake": "root folder of the tables that the jobs keep",
    "raw": "folder of the raw tables, as <name>.parquet, that the lake does not load itself",
    "landing": "folder in which this source's files land",
    "run_date": "the business day, YYYY-MM-DD",
    "now": "the moment that the run stands for, in UTC",
    "fields": "payload fields to map, such as state.share_bps=integer,data.note=text",
    "years": "retention that differs from the declared one, such as funnel_daily=3",
    "code_version": "what the run manifest records as the code version",
    "into": "root folder for the rebuilt tables",
    "keep": "what to keep up to date",
    "every": "an interval such as '5 minutes'; without it the stream ends once it has caught up",
    "name": "the report; the README lists them",
    "out": "new folder for the result as Parquet; without it the first rows are shown",
}


def _assignments(text: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in text.split(","))


_PARSERS = {
    "run_date": date.fromisoformat,
    "now": datetime.fromisoformat,
    "fields": _assignments,
    "years": lambda text: {
        name: int(years) for name, years in _assignments(text).items()
    },
}


def load_events(
    lake: Lake,
    raw: RawTables,
    landing: str,
    run_date: date,
    now: datetime | None = None,
) -> None:
    """Load new event files, quarantine invalid files and rows, and fail if a unit is stale."""
    now = now or raw_events.utc_now()
    raw_events.load_event_files_with_validation(
        lake, landing, raw["landed_files"], run_date, now
    )
    recent_envelopes = lake.raw_tables(raw, to_business_date(now) - DAY).envelopes()
    monitoring.check_freshness(lake, delivery.freshness(recent_envelopes, now))


def cycle(lake: Lake, raw: RawTables, now: datetime) -> None:
    """Update history, current state, movements and app profiles, then fail if a unit is stale."""
    intraday.run_cycle(lake, raw, now)
    monitoring.check_freshness(lake, lake["source_freshness"].read())


def load_legacy(lake: Lake, raw: RawTables) -> None:
    """Merge the change log of the legacy service, which does not publish events."""
    cleaning.apply_change_log(lake, raw["legacy_changes"])


def load_partners(lake: Lake, raw: RawTables, landing: str, run_date: date) -> None:
    """Load, validate and version one day's partner files."""
    partners.load_partner_day(
        lake, landing, raw["partner_roster"], run_date, listing=raw["landed_files"]
    )


def load_gateway(lake: Lake, raw: RawTables, landing: str, run_date: date) -> None:
    """Load the settlement pages for a pull date and check for missing pages."""
    external.load_settlements(lake, landing, run_date)
    external.audit_cursors(
        lake, raw["gateway_pages"], raw["gateway_requests"], run_date
    )


def load_fee_sheet(lake: Lake, landing: str) -> None:
    """Load all fee sheet pulls and publish the latest valid one."""
    external.load_fee_rules(lake, landing)


def build_finance(lake: Lake, raw: RawTables, run_date: date) -> None:
    """Check completeness gates, reconcile, and publish items, breaks and daily status."""
    finance.run_nightly_build(
        lake, raw, run_date, finance.Books.from_lake(lake, run_date)
    )


def build_lending(lake: Lake, raw: RawTables, run_date: date) -> None:
    """Publish the loan-day snapshot and the risk tables."""
    lending.nightly_build(lake, raw, run_date, lending.LoanBook.from_lake(lake))


def restate_lending(lake: Lake, run_date: date) -> None:
    """Restate the loan-day snapshot for dates affected by late-arriving events."""
    restatement.restate_loan_days(
        lake, lending.LoanBook.from_lake(lake).loans, run_date
    )


def close_books(lake: Lake, now: datetime) -> None:
    """Freeze closed months and post late-arriving movements as prior-period adjustments."""
    closing.run_close(lake, cleaning.read_movements(lake), now)


def map_fields(lake: Lake, fields: dict[str, str]) -> None:
    """Add optional payload fields to the loan history and current loans, and backfill them."""
    schema_change.map_loan_fields(lake, fields)


def audit_loads(
    lake: Lake, raw: RawTables, now: datetime, code_version: str = __version__
) -> None:
    """Update the file ledger and record completed loads in the run manifest."""
    monitoring.audit_loads(lake, raw, now, code_version)


def check_tables(lake: Lake, run_date: date) -> None:
    """Run data quality checks on the stored tables and show each result."""
    table_tests.run(lake, run_date)
    lake["quality_report"].read().orderBy("check_name").show(100, truncate=False)


def prune(lake: Lake, run_date: date, years: dict[str, int] | None = None) -> None:
    """Delete expired data and compact the day's small batches."""
    retention.apply_retention_policies(lake, run_date, years).orderBy(
        "table_name"
    ).show(truncate=False)
    retention.prune(lake, run_date).orderBy("table_name", "data_month").show(
        1000, truncate=False
    )
    retention.fold(lake)


def rebuild(lake: Lake, raw: RawTables, into: str) -> None:
    """Rebuild the cleaned tables from all raw events and fail if the existing tables differ."""
    rebuilt_lake = Lake(lake.spark, into)
    recovery.rebuild(rebuilt_lake, raw.events(*MONEY_UNITS))
    recovery.validate_rebuild(rebuilt_lake, lake).show(truncate=False)


def stream(lake: Lake, keep: str, landing: str, every: str | None = None) -> None:
    """Update a table by streaming event files from each unit's landing directory."""
    landing_dirs = {unit: f"{landing}/{unit}" for unit in UNITS}
    await_queries(
        STREAMS[keep](lake, read_event_stream(lake.spark, landing_dirs), every)
    )


def report(
    spark: SparkSession,
    name: str,
    raw: str,
    run_date: date | None = None,
    out: str | None = None,
) -> None:
    """Run a report directly against the raw tables."""
    report_fn = plans.get_report(name)
    if run_date and "run_date" not in inspect.signature(report_fn).parameters:
        raise ReckonryError(f"{name} does not depend on a run date")
    report_df = (
        report_fn(spark, raw, run_date=run_date) if run_date else report_fn(spark, raw)
    )
    if out:
        report_df.write.parquet(out)
    else:
        report_df.show(truncate=False)


COMMANDS = (
    load_events,
    cycle,
    load_legacy,
    load_partners,
    load_gateway,
    load_fee_sheet,
    build_finance,
    build_lending,
    restate_lending,
    close_books,
    map_fields,
    audit_loads,
    check_tables,
    prune,
    rebuild,
    stream,
    report,
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reckonry")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name in OPTIONS:
                subparser.add_argument(
                    "--" + name.replace("_", "-"),
                    type=_PARSERS.get(name, str),
                    choices=STREAMS if name == "keep" else None,
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    help=OPTIONS[name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating a session if needed."""
    options = vars(_parser().parse_args(argv))
    command: Callable[..., None] = options.pop("command")
    spark = SparkSession.getActiveSession() or build_session(
        f"reckonry {command.__name__}"
    )
    if command is report:
        report(spark, **options)
        return
    lake = Lake(spark, options.pop("lake"))
    if "raw" in options:
        options["raw"] = lake.raw_tables(
            RawTables.in_folder(spark, options["raw"], verify=True)
        )
    command(lake, **options)
