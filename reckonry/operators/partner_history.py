"""Build an SCD Type 2 history of partner records from successive full snapshots.

A version is valid from the first file that contains it (inclusive) until the vendor's next approved
file that removes or changes it (exclusive). Held and missing files never open or close a version.
"""

from datetime import date

from pyspark.sql import DataFrame

from reckonry.functions.expressions import literal, named_columns, is_in, total
from reckonry.operators.groups import (
    KeySet,
    detect_skewed_keys,
    collect_distinct_dates,
    first_per_key,
    split_duplicate_candidates,
    union_by_name,
)
from reckonry.operators.partner_files import (
    RECORD_CONTENT_EXPR,
    FILE,
    HASH_EXPRS,
    RECORD_KEY_EXPR,
    RECORD_FIELDS,
    DELIVERY_KEY,
    get_file_lines,
    with_business_unit,
)
from reckonry.storage.scratch import broadcast_if_small, materialize

_FILE_ORDER = "file_name, file_row"
_VERSION = ["partner_line_id", "valid_from"]
_DETAILS = (
    """business_unit vendor business_date line_type payment_ref vendor_ref customer_id
    entity_id amount_paise vendor_status""".split()
)
RECORD_COLUMNS = ["partner_line_id", *_DETAILS, "snapshot_date", "row_hash"]


def _get_snapshot_records(
    lines: DataFrame, files: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return the file lines that have a record key, with the date of the vendor's next file.

    Deduplication is deferred to `_versions` to avoid shuffling the largest table twice.
    Only skewed keys, such as placeholder IDs, are deduplicated here.
    """
    next_file_expr = (
        "lead(snapshot_date) OVER (PARTITION BY vendor ORDER BY snapshot_date)"
    )
    files = with_business_unit(
        files.selectExpr(*DELIVERY_KEY, f"{next_file_expr} AS next_file_date"), roster
    )
    lines = lines.filter("vendor_txn_id IS NOT NULL AND line_type IS NOT NULL")
    keyed_lines = get_file_lines(lines, files)
    if skew_condition := detect_skewed_keys(
        lines.selectExpr("vendor_txn_id AS vendor_ref"), ["vendor_ref"]
    ):
        deduplicated = first_per_key(
            keyed_lines.filter(skew_condition),
            [RECORD_KEY_EXPR, "snapshot_date"],
            _FILE_ORDER,
        )
        keyed_lines = keyed_lines.filter(f"NOT {skew_condition}").union(deduplicated)
    return keyed_lines.selectExpr(
        *_DETAILS, "snapshot_date", "next_file_date", "file_name", "file_row"
    )


def _versions(sightings: DataFrame, content: str = RECORD_CONTENT_EXPR) -> DataFrame:
    """Keep each record's first line per file and collapse consecutive unchanged rows into versions.

    All three windows share one shuffle and one sort, and the third processes only the first and
    last row of each version. The ``slot`` hash exists only to speed up the sort, because all of
    a vendor's keys share a prefix.
    """
    line_window = (
        f"OVER (PARTITION BY slot, identity ORDER BY snapshot_date, {_FILE_ORDER})"
    )
    snapshot_window = "OVER (PARTITION BY slot, identity ORDER BY snapshot_date)"
    previous_row = f"lag(struct(content, next_file_date AS day)) {snapshot_window}"
    next_row = f"lead(struct(content, snapshot_date AS day)) {snapshot_window}"
    return (
        sightings.selectExpr(
            "*",
            f"{RECORD_KEY_EXPR} AS identity",
            f"xxhash64({RECORD_KEY_EXPR}) AS slot",
        )
        .selectExpr(
            "*", f"lag(snapshot_date) {line_window} <=> snapshot_date AS is_repeat"
        )
        .filter("NOT is_repeat")
        .selectExpr("*", f"{content} AS content")
        .selectExpr(
            "*",
            f"NOT ({previous_row} <=> struct(content, snapshot_date AS day)) AS opens",
            f"NOT ({next_row} <=> struct(content, next_file_date AS day)) AS ends",
        )
        .filter("opens OR ends")
        .selectExpr(
            "*",
            f"if(ends, next_file_date, lead(next_file_date) {snapshot_window}) AS valid_to",
        )
        .filter("opens")
        .selectExpr(*_DETAILS, *HASH_EXPRS, "snapshot_date AS valid_from", "valid_to")
        .selectExpr(*_VERSION, "valid_to", *_DETAILS, "row_hash")
    )


def record_history(lines: DataFrame, files: DataFrame, roster: DataFrame) -> DataFrame:
    """Build the full version history from all approved files in a single pass."""
    return _versions(_get_snapshot_records(lines, files.filter("is_approved"), roster))


def history_to_journal(history: DataFrame) -> DataFrame:
    """Convert versions to journal entries: a full row on opening and a key-only row on closing.

    Later days never modify existing entries, so each nightly run writes only its own changes.
    """
    unpivot_expr = (
        "stack(2, valid_from, false, valid_to, true) AS (change_date, is_end)"
    )
    detail_exprs = (
        f"if(is_end, NULL, {column}) AS {column}" for column in (*_DETAILS, "row_hash")
    )
    entries = history.selectExpr("*", unpivot_expr).filter("change_date IS NOT NULL")
    return entries.selectExpr(*_VERSION, "change_date", "is_end", *detail_exprs)


def journal_to_history(journal: DataFrame, measure_ends: bool = False) -> DataFrame:
    """Rebuild versions from the entries produced by `history_to_journal`.

    Filters on detail columns are pushed down to the scan. With ``measure_ends``, the keys of
    closed versions are read eagerly and broadcast if small enough.
    """
    end_entries = journal.filter("is_end").selectExpr(
        *_VERSION, "change_date AS valid_to"
    )
    end_entries = (
        broadcast_if_small(end_entries, is_stored=True) if measure_ends else end_entries
    )
    versions = journal.filter("NOT is_end").join(end_entries, _VERSION, "left")
    return versions.selectExpr(*_VERSION, "valid_to", *_DETAILS, "row_hash")


def _filter_changed_records(
    sightings: DataFrame, content: str, start_date: date
) -> DataFrame:
    """Keep snapshot rows for records possibly added, changed or removed from ``start_date`` on.

    Each row is compared with the vendor's next file. A record that is present and unchanged
    throughout opens and closes no version, so it can be skipped. The check shuffles only hashes.
    """
    hashed_rows = sightings.selectExpr("*", f"xxhash64({RECORD_KEY_EXPR}) AS record")
    changed = (
        hashed_rows.selectExpr("*", f"unhex({content}) AS content")
        .selectExpr(
            "*",
            "stack(2, snapshot_date, true, next_file_date, false) AS (day, is_seen)",
        )
        .filter(f"day >= {literal(start_date)}")
        .groupBy("record", "content", "day")
        .agg(*named_columns(is_steady="any(is_seen) AND NOT every(is_seen)"))
        .filter("NOT is_steady")
    )
    return KeySet(changed.select("record")).pick(hashed_rows).drop("record")


def build_incremental_journal(
    journal: DataFrame,
    lines: DataFrame,
    files: DataFrame,
    roster: DataFrame,
    start_date: date,
) -> DataFrame:
    """Build journal entries from ``start_date`` on by diffing approved files against prior state.

    Only the keys and hashes of stored versions are read, and only changed records are versioned.
    Existing entries on or after ``start_date`` are ignored, so a day can be safely reprocessed.
    """
    start_date_sql = literal(start_date)
    files = files.filter(f"is_approved AND snapshot_date >= {start_date_sql}")
    lines = lines.filter(f"snapshot_date >= '{start_date}'")
    first_files = files.groupBy("vendor").agg(
        *named_columns(next_file_date="min(snapshot_date)")
    )
    open_versions = (
        journal_to_history(
            journal.filter(f"change_date < {start_date_sql}"), measure_ends=True
        )
        .filter("valid_to IS NULL")
        .selectExpr(
            "vendor",
            "vendor_ref",
            "line_type",
            "row_hash",
            "valid_from AS snapshot_date",
        )
        .join(broadcast_if_small(first_files), "vendor", "left")
    )
    snapshot_records = union_by_name(
        open_versions, _get_snapshot_records(lines, files, roster)
    )
    content_hash_expr = f"coalesce(row_hash, md5({RECORD_CONTENT_EXPR}))"
    versions = _versions(
        _filter_changed_records(snapshot_records, content_hash_expr, start_date),
        content_hash_expr,
    )
    return history_to_journal(versions).filter(f"change_date >= {start_date_sql}")


def get_records_as_of(history: DataFrame, day: date) -> DataFrame:
    """Return the partner records valid on ``day`` without reading that day's files."""
    day_sql = literal(day)
    return history.filter(
        f"valid_from <= {day_sql} AND (valid_to IS NULL OR valid_to > {day_sql})"
    ).selectExpr("partner_line_id", *_DETAILS, "row_hash", "valid_from")


def get_latest_approved_files(files: DataFrame) -> DataFrame:
    """Return the latest approved file for each vendor."""
    return first_per_key(files.filter("is_approved"), ["vendor"], "snapshot_date DESC")


def get_latest_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return current records from only the latest approved files, without diffing snapshots."""
    latest_files = materialize(get_latest_approved_files(files).select(*DELIVERY_KEY))
    lines = lines.filter(
        is_in(
            "snapshot_date",
            map(str, collect_distinct_dates(latest_files, "snapshot_date")),
        )
    )
    keyed_lines = (
        get_file_lines(lines, latest_files)
        .filter(f"{RECORD_KEY_EXPR} IS NOT NULL")
        .selectExpr("*", *HASH_EXPRS)
    )
    unique_lines, duplicate_candidates = split_duplicate_candidates(
        keyed_lines, ["partner_line_id"]
    )
    records = unique_lines.union(
        first_per_key(duplicate_candidates, ["partner_line_id"], _FILE_ORDER)
    )
    return records.selectExpr("partner_line_id", "vendor", *RECORD_FIELDS)


def get_current_records(history: DataFrame, settlements: DataFrame) -> DataFrame:
    """Union open versions and gateway settlements to form the partner side of reconciliation."""
    open_versions = history.filter("valid_to IS NULL").selectExpr(
        "*", "valid_from AS snapshot_date"
    )
    return open_versions.selectExpr(*RECORD_COLUMNS).union(
        settlements.selectExpr(*RECORD_COLUMNS)
    )


def build_change_log(history: DataFrame) -> DataFrame:
    """Build a log of the NEW, CHANGED and REMOVED records in each snapshot."""
    version_window = "OVER (PARTITION BY partner_line_id ORDER BY valid_from)"
    version_changes = history.selectExpr(
        "*",
        f"if(lag(valid_from) {version_window} IS NULL, 'NEW', 'CHANGED') AS opening",
        f"lag(business_date) {version_window} AS date_before",
        f"nullif(valid_to, lead(valid_from) {version_window}) AS removed_on",
    )
    return (
        version_changes.selectExpr(
            "*",
            "stack(2, valid_from, opening, date_before, removed_on, 'REMOVED', NULL) "
            "AS (change_date, change_type, prior_business_date)",
        )
        .filter("change_date IS NOT NULL")
        .selectExpr(
            "partner_line_id",
            "change_date",
            "change_type",
            "vendor",
            "business_date",
            "prior_business_date",
            "amount_paise",
            "vendor_status",
            "row_hash",
        )
    )


def build_load_report(files: DataFrame, history: DataFrame) -> DataFrame:
    """Report each file's approval status, change counts and the vendor's resulting open records."""
    open_count_deltas = history.selectExpr(
        "vendor", "stack(2, valid_from, 1, valid_to, -1) AS (snapshot_date, opened)"
    )
    combined = union_by_name(
        files.selectExpr(*FILE, "row_count", "is_approved"),
        build_change_log(history).selectExpr(
            "vendor", "change_date AS snapshot_date", "change_type"
        ),
        open_count_deltas.filter("snapshot_date IS NOT NULL"),
    )
    return (
        combined.groupBy(*FILE)
        .agg(
            *named_columns(
                row_count="max(row_count)",
                is_approved="max(is_approved)",
                new_records="count_if(change_type = 'NEW')",
                changed_records="count_if(change_type = 'CHANGED')",
                removed_records="count_if(change_type = 'REMOVED')",
                opened=total("opened"),
            )
        )
        .selectExpr(
            "* EXCEPT (opened)",
            "sum(opened) OVER (PARTITION BY vendor ORDER BY snapshot_date) AS open_records",
        )
    )
