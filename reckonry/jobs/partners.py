"""The nightly partner load: raw lines, file validation, quarantine and versioned records."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from reckonry.alerts import alert_on
from reckonry.errors import ReckonryError
from reckonry.functions.business_days import require_date
from reckonry.functions.expressions import literal
from reckonry.jobs.retention import prune_partner_lines
from reckonry.operators import partner_files, partner_guard, partner_history
from reckonry.operators.groups import collect_distinct_dates
from reckonry.operators.partner_files import DELIVERY_KEY
from reckonry.session import prefetch, run_concurrently
from reckonry.sources.landing import (
    DailyPartnerFiles,
    VendorFormat,
    list_partner_snapshot_dates,
    read_partner_day,
)
from reckonry.storage.lake import Lake
from reckonry.storage.scratch import materialize

# Number of consecutive lines of a file to store together, since adjacent lines compress best.
_LINES_PER_BLOCK = 1000


class _DailyCheckResults(NamedTuple):
    """Results of the validation checks that depend only on a single day's data."""

    sendings: DataFrame
    received: DataFrame
    headers: DataFrame
    rejected: DataFrame


def load_partner_day(
    lake: Lake,
    landing_path: str,
    roster: DataFrame,
    run_date: date | str,
    formats: Mapping[str, VendorFormat] | None = None,
    listing: DataFrame | None = None,
) -> None:
    """Read and ingest the files that have landed for a day (see `ingest_day`).

    A day can be rerun, for example for a late or corrected file. Later days were diffed against
    it, so they are reprocessed as well.
    """
    load_partner_days(lake, landing_path, roster, [run_date], formats, listing)


def load_partner_days(
    lake: Lake,
    landing_path: str,
    roster: DataFrame,
    run_dates: Iterable[date | str],
    formats: Mapping[str, VendorFormat] | None = None,
    listing: DataFrame | None = None,
) -> None:
    """Load one or more days as in `load_partner_day`, oldest first.

    Each day is prefetched while the previous one is merged.
    """
    days = sorted(map(require_date, run_dates))
    reprocess_dates = _get_dates_to_reprocess(lake, days[0])
    if reprocess_dates and (
        missing_dates := set(reprocess_dates).difference(
            list_partner_snapshot_dates(lake.spark, landing_path)
        )
    ):
        raise ReckonryError(
            f"{days[0]} cannot be loaded without the files of {min(missing_dates)}"
        )
    read_day = partial(read_partner_day, lake.spark, landing_path, formats=formats)
    daily_files = prefetch(lake.spark, map(read_day, sorted({*days, *reprocess_dates})))
    ingest_days(lake, daily_files, roster, listing)


def _get_dates_to_reprocess(lake: Lake, day: date) -> list[date]:
    """Return the loaded dates after ``day``, or after an earlier date at which a rerun stopped."""
    files_table = lake["partner_files"]
    valid_through = min(
        str(day), lake["partner_record_journal"].notes.get("merged_from", str(day))
    )
    if files_table.notes.get("run_date", "") <= valid_through:
        return []
    return collect_distinct_dates(
        files_table.read().filter(f"snapshot_date > '{valid_through}'"), "snapshot_date"
    )


def ingest_day(
    lake: Lake,
    sent: DailyPartnerFiles,
    roster: DataFrame,
    listing: DataFrame | None = None,
) -> None:
    """Validate and version a day's vendor deliveries. A bad delivery affects only its own vendor.

    A file's row count must match its trailer and be close to the previous file's. Passing the
    storage ``listing`` enables full validation: deliveries with duplicate checksums are skipped,
    and a file is also held for an invalid header, a control total mismatch (in paise) or more
    than 1% rejected lines.
    """
    ingest_days(lake, [sent], roster, listing)


def ingest_days(
    lake: Lake,
    daily_files: Iterable[DailyPartnerFiles],
    roster: DataFrame,
    listing: DataFrame | None = None,
) -> None:
    """Ingest distinct days, given oldest first, as in `ingest_day`.

    Each day is staged while the previous one is merged.
    """
    staged_days = (_stage_raw_rows(lake, sent, roster, listing) for sent in daily_files)
    staged_day = next(staged_days, None)
    while staged_day:
        sent, checks = staged_day
        merge = partial(_merge, lake, sent, roster, checks)
        _, staged_day = run_concurrently(
            lake.spark, merge, partial(next, staged_days, None)
        )
        # Prune after both tasks finish, since the raw lines table allows only one writer at a time.
        prune_partner_lines(lake, sent.day)


def _stage_raw_rows(
    lake: Lake, sent: DailyPartnerFiles, roster: DataFrame, listing: DataFrame | None
) -> tuple[DailyPartnerFiles, _DailyCheckResults | None]:
    """Store a day's raw rows and, given a ``listing``, run the checks that need no earlier day."""
    day = sent.day
    # Rebalance: every check reads the stored lines, and one large file would limit it to one task.
    blocks = sent.lines.selectExpr("*", f"_file_row div {_LINES_PER_BLOCK} AS _block")
    rebalanced = blocks.hint("rebalance", "_file_name", "_block").drop("_block")
    run_concurrently(
        lake.spark,
        partial(lake["partner_lines"].replace_dates, rebalanced, [day]),
        partial(lake["partner_controls"].replace_dates, sent.controls, [day]),
        partial(_record_corrupt_files, lake, sent),
    )
    sent = sent._replace(
        lines=lake["partner_lines"].read(lambda partition_date: partition_date == day)
    )
    return sent, (
        None if listing is None else _run_daily_checks(lake, sent, roster, listing)
    )


def _merge(
    lake: Lake,
    sent: DailyPartnerFiles,
    roster: DataFrame,
    checks: _DailyCheckResults | None,
) -> None:
    if checks is None:
        files = _merge_approved(lake, sent, roster)
    else:
        files = _merge_with_validation(lake, sent, roster, checks)
    # Commit the validation results last, so the finance gate never counts an unmerged file.
    files_table = lake["partner_files"]
    latest_run_date = max(str(sent.day), files_table.notes.get("run_date", ""))
    files_table.replace_dates(files, [sent.day], {"run_date": latest_run_date})


def _record_corrupt_files(lake: Lake, sent: DailyPartnerFiles) -> None:
    if sent.damaged is not None:
        lake["damaged_partner_files"].insert_new(sent.damaged)
        alert_on(sent.damaged, "partner sendings are held for a damaged file")


def _apply_truncation_guard(lake: Lake, received: DataFrame, day: date) -> DataFrame:
    """Check a day's files for truncation against the files stored for earlier days."""
    if lake["partner_files"].exists:
        previous_files = (
            lake["partner_files"].read().filter(f"snapshot_date < {literal(day)}")
        )
        received = received.union(previous_files.select(*received.columns))
    return materialize(
        partner_files.apply_truncation_guard(received).filter(
            f"snapshot_date = {literal(day)}"
        )
    )


def _merge_approved(
    lake: Lake, sent: DailyPartnerFiles, roster: DataFrame
) -> DataFrame:
    files = _apply_truncation_guard(
        lake,
        partner_files.summarize_received_files(sent.lines, sent.controls),
        sent.day,
    )
    run_concurrently(
        lake.spark,
        partial(merge_files, lake, sent.lines, files, roster, sent.day),
        partial(quarantine_rejected, lake, sent.lines, files, [sent.day]),
        partial(
            alert_on, files.filter("NOT is_approved"), "newest partner files are held"
        ),
    )
    return files


def _run_daily_checks(
    lake: Lake, sent: DailyPartnerFiles, roster: DataFrame, listing: DataFrame
) -> _DailyCheckResults:
    day = sent.day
    lines = sent.lines
    ledger = lake["partner_checksums"]
    compute_checksums = partial(
        partner_guard.file_checksums, lines, sent.controls, listing
    )
    headers = partner_files.check_headers(
        listing.filter(f"contains(path, '{day}')"), roster
    )
    deliveries, headers, _ = run_concurrently(
        lake.spark,
        partial(materialize, partner_files.sendings(lines, sent.controls)),
        partial(materialize, headers),
        lambda: ledger.replace_dates(compute_checksums(), [day]),
    )
    duplicates = partner_guard.find_duplicate_deliveries(
        ledger.read(lambda partition_date: partition_date == day)
    )
    deliveries = materialize(deliveries.join(duplicates, DELIVERY_KEY, "left"))
    received = partner_files.filter_latest_per_vendor_day(
        deliveries.filter("is_known IS NULL").drop("is_known")
    )
    quarantine_rejected(lake, lines, received, [day])
    rejected = lake["partner_quarantine"].read(
        lambda partition_date: partition_date == day
    )
    return _DailyCheckResults(deliveries, received, headers, rejected)


def _merge_with_validation(
    lake: Lake, sent: DailyPartnerFiles, roster: DataFrame, checks: _DailyCheckResults
) -> DataFrame:
    day, lines = sent.day, sent.lines
    files = _apply_truncation_guard(lake, checks.received, day)
    totals = partner_files.check_control_totals(files, checks.rejected)
    statuses = partner_guard.classify_deliveries(
        checks.sendings, files, totals, checks.headers
    )
    if sent.damaged is not None:
        statuses = statuses.union(sent.damaged.selectExpr(*DELIVERY_KEY, "0", "'HELD'"))
    statuses = materialize(statuses)

    approvals = statuses.selectExpr(*DELIVERY_KEY, "status = 'MERGED' AS is_approved")
    held_deliveries = statuses.filter(
        "status NOT IN ('MERGED', 'SKIPPED', 'SUPERSEDED')"
    )
    run_concurrently(
        lake.spark,
        partial(merge_files, lake, lines, approvals, roster, day),
        partial(alert_on, held_deliveries, "partner sendings are held"),
    )
    lake["partner_sendings"].replace_dates(statuses, [day])
    return files


def merge_files(
    lake: Lake, lines: DataFrame, files: DataFrame, roster: DataFrame, since: date
) -> None:
    """Merge approved files from ``since`` onward into the record journal, writing only changes."""
    journal = lake["partner_record_journal"]
    metadata = {"merged_from": str(since)}
    if not journal.exists:
        history = partner_history.record_history(lines, files, roster)
        journal.overwrite(partner_history.history_to_journal(history), metadata)
        return
    entries = partner_history.build_incremental_journal(
        journal.read(), lines, files, roster, since
    )
    journal.replace_dates(
        entries, [day for day in journal.dates if day >= since], metadata
    )


def read_partner_history(lake: Lake) -> DataFrame:
    """Return every version of every partner record merged into the lake."""
    return partner_history.journal_to_history(lake["partner_record_journal"].read())


def quarantine_rejected(
    lake: Lake, lines: DataFrame, files: DataFrame, days: list[date] | None = None
) -> None:
    """Quarantine the files' rejected lines, overwriting the partitions for the same days."""
    days = days or collect_distinct_dates(files, "snapshot_date")
    lake["partner_quarantine"].replace_dates(
        partner_files.find_rejected_lines(lines, files), days
    )
