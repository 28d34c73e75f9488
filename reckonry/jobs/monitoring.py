"""Monitoring jobs: completeness gates, file ledger, audit trail and data quality checks."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from reckonry import __version__
from reckonry.alerts import alert_on, fail_on_violations
from reckonry.functions.business_days import to_business_date, trailing_days
from reckonry.functions.expressions import between, literal, named_columns
from reckonry.operators import delivery, gates, partner_files, quality
from reckonry.operators.groups import union_by_name
from reckonry.session import run_concurrently
from reckonry.sources.raw import RawTables, union_business_units
from reckonry.sources.topics import UNITS
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize

_LATE_COMMIT_TOLERANCE = timedelta(minutes=30)


def check_internal_gate(
    lake: Lake, raw: RawTables, first_day: date, last_day: date
) -> DataFrame:
    """Check each business unit's days, store the results in ``completeness`` and return them.

    If the lake has its own raw event tables, events loaded before ``first_day`` are not read.
    """
    offset_gaps = None
    if all(lake[f"{unit}_events"].exists for unit in UNITS):
        raw = lake.raw_tables(raw, first_day)
        offset_gaps = delivery.find_gaps_between_ranges(_update_offset_ranges(lake))
    gate_inputs = raw.envelopes(), raw["landed_files"], raw["heartbeat_probes"]
    results = materialize(
        gates.internal_gate(*gate_inputs, first_day, last_day, offset_gaps)
    )
    days = trailing_days(last_day, (last_day - first_day).days)
    lake["completeness"].replace_dates(results, days)
    return results


def _update_offset_ranges(lake: Lake) -> DataFrame:
    """Incrementally update the loaded offset ranges from new batches and return all ranges."""
    ranges_table = lake["offset_ranges"]
    batch_ids = {}

    def read_new_batches(table_name: str) -> DataFrame:
        batch_ids[table_name] = lake[table_name].batch
        return lake[table_name].read(after_batch=ranges_table.notes.get(table_name, 0))

    messages = union_business_units(
        {unit: read_new_batches(f"{unit}_events") for unit in UNITS}
    )
    if lake["unreadable_events"].exists:
        messages = union_by_name(messages, read_new_batches("unreadable_events"))
    if not batch_ids.items() <= ranges_table.notes.items():
        ranges_table.append(delivery.offset_ranges(messages), batch_ids)
    return ranges_table.read()


def check_partner_gate(
    lake: Lake, raw: RawTables, first_day: date, last_day: date
) -> DataFrame:
    """Check each expected vendor's days using partner load results, falling back to raw lines."""
    date_filter = between("snapshot_date", first_day, last_day)
    if lake["partner_files"].exists:
        files = lake["partner_files"].read().filter(date_filter)
        rejected = lake["partner_quarantine"].read(
            lambda day: first_day <= day <= last_day
        )
    else:
        lines = raw["partner_lines"]
        files = partner_files.build_snapshot_approval(lines, raw["partner_controls"])
        files = materialize(files.filter(date_filter))
        lines = lines.filter(between("snapshot_date", str(first_day), str(last_day)))
        rejected = partner_files.find_rejected_lines(lines, files)
    roster = raw["partner_roster"]
    pages = raw["gateway_pages"]
    totals = partner_files.check_control_totals(files, rejected)
    headers = partner_files.check_headers(raw["landed_files"], roster)
    results = gates.partner_gate(
        roster, files, totals, headers, pages, first_day, last_day
    )
    pulls_table = lake["gateway_pulls"]
    return (
        gates.mark_broken_pulls(results, pulls_table.read())
        if pulls_table.exists
        else results
    )


def check_gates(
    lake: Lake, raw: RawTables, first_day: date, last_day: date
) -> DataFrame:
    """Run both gates and return each day's `publish_status`."""
    internal_results, partner_results = run_concurrently(
        lake.spark,
        partial(check_internal_gate, lake, raw, first_day, last_day),
        lambda: materialize(check_partner_gate(lake, raw, first_day, last_day)),
    )
    return gates.publish_status(internal_results, partner_results)


def check_freshness(lake: Lake, freshness: DataFrame) -> None:
    """Alert on business units with freshness status ``WARN``, and fail if any has ``ERROR``."""
    alert_on(freshness.filter("status = 'WARN'"), "events are late")
    fail_on_violations(
        freshness.filter("status = 'ERROR'"), "events have stopped arriving", lake
    )


def audit_loads(lake: Lake, raw: RawTables, now: datetime, code_version: str) -> None:
    """Update the manifest and the file ledger with the data loaded since the last audit."""
    last_audit = lake["file_ledger"].notes.get("checked_at")
    since = (
        datetime.fromisoformat(last_audit) - _LATE_COMMIT_TOLERANCE
        if last_audit
        else datetime.min
    )
    recent_raw = lake.raw_tables(raw, to_business_date(since))
    first_run_start, current_run_start = (
        literal(ts.replace(minute=ts.minute // 15 * 15, second=0, microsecond=0))
        for ts in (since, now)
    )
    completed_loads = recent_raw.envelopes().filter(
        f"_loaded_at >= {first_run_start} AND _loaded_at < {current_run_start}"
    )
    record_runs(lake, completed_loads, code_version)
    update_file_ledger(lake, recent_raw, now)


def update_file_ledger(lake: Lake, raw: RawTables, now: datetime) -> None:
    """Reconcile the storage listing with the loaded files, and alert on overdue files.

    A file marked as loaded keeps that status, and only changed entries are written.
    """
    ledger = lake["file_ledger"]
    loaded_counts = delivery.count_rows_per_file(raw.envelopes(), raw["partner_lines"])
    if ledger.exists:
        all_counts = loaded_counts.union(
            ledger.read_unmerged().select(*loaded_counts.columns)
        )
        loaded_counts = all_counts.groupBy("path").agg(
            *named_columns(loaded_rows="max(loaded_rows)")
        )
    entries = delivery.file_ledger(raw["landed_files"], loaded_counts, now)
    changed = entries.subtract(ledger.read()) if ledger.exists else entries
    ledger.upsert(changed, {"checked_at": now.isoformat()})
    overdue = ledger.read().filter("status = 'OVERDUE'").select("path", "landed_at")
    alert_on(overdue, "landed files were not loaded in time")


def record_runs(
    lake: Lake, messages: DataFrame, code_version: str = __version__
) -> None:
    """Idempotently add the completed runs that loaded these messages to the manifest."""
    lake["run_manifest"].insert_new(delivery.run_manifest(messages, code_version))


def run_checks(lake: Lake, checks: Mapping[str, DataFrame]) -> None:
    """Store all violations and one result per check, and alert on failed checks."""
    violations_table = lake["quality_violations"]
    report_table = lake["quality_report"]
    violations_table.overwrite(quality.violations(checks))
    report_table.overwrite(
        quality.summarize_check_results(violations_table.read(), checks)
    )
    alert_on(report_table.read().filter("status = 'FAIL'"), "data quality checks fail")
