"""Schema normalization and validation for partner snapshot files.

Each vendor sends a daily snapshot of its full history, split into many data files. A vendor's
*file* for a day is its latest *delivery* for that day; earlier deliveries are ignored.
"""

from pyspark.sql import DataFrame

from reckonry.functions.expressions import named_columns, evaluate_once, total
from reckonry.functions.money import rupees_to_paise
from reckonry.functions.parsing import extract_partition_date, iso_date
from reckonry.operators.groups import (
    first_per_key,
    union_by_name,
    with_first_among_duplicates,
)
from reckonry.storage.scratch import broadcast_if_small

FILE = ["vendor", "snapshot_date"]
DELIVERY_KEY = [*FILE, "file_loaded_at"]

SIZE_TOLERANCE_PERCENT = 10
REJECTED_LIMIT_PERCENT = 1

# Fields of the record content hash, in hashing order. File metadata is excluded.
RECORD_FIELDS = (
    "vendor_ref",
    "line_type",
    "payment_ref",
    "customer_id",
    "entity_id",
    "business_date",
    "amount_paise",
    "vendor_status",
)
RECORD_KEY_EXPR = "concat(vendor, '|', vendor_ref, '|', line_type)"
RECORD_CONTENT_EXPR = "concat_ws('|', {})".format(
    ", ".join(f"coalesce(string({field}), '')" for field in RECORD_FIELDS)
)
HASH_EXPRS = (
    f"md5({RECORD_KEY_EXPR}) AS partner_line_id",
    f"md5({RECORD_CONTENT_EXPR}) AS row_hash",
)

_STANDARD_COLUMN_EXPRS = (
    "_file_name AS file_name",
    "_file_row AS file_row",
    "vendor_txn_id AS vendor_ref",
    "our_payment_ref AS payment_ref",
    "our_customer_id AS customer_id",
    "our_loan_id AS entity_id",
    f"{iso_date('txn_date')} AS business_date",
    "upper(line_type) AS line_type",
    "upper(txn_status) AS vendor_status",
    f"{rupees_to_paise('amount_inr')} AS amount_paise",
    "struct(vendor_txn_id, line_type, txn_date, amount_inr) AS as_sent",
)
DELIVERY_KEY_EXPRS = (
    "vendor",
    f"{evaluate_once(iso_date('snapshot_date'))} AS snapshot_date",
    "_file_loaded_at AS file_loaded_at",
)
_STAGED_COLUMNS = (
    """file_name file_row file_loaded_at partner_line_id vendor business_unit
    vendor_ref payment_ref customer_id entity_id business_date snapshot_date line_type
    vendor_status amount_paise row_hash""".split()
)


def with_business_unit(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add each vendor's ``business_unit``; null for a vendor that is not on the roster."""
    return df.join(roster.select("vendor", "business_unit"), "vendor", "left")


def stage_lines(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Map raw lines to the standard schema, with exact paise, a stable key and a content hash."""
    typed = lines.selectExpr(*DELIVERY_KEY_EXPRS, *_STANDARD_COLUMN_EXPRS).filter(
        "snapshot_date IS NOT NULL"
    )
    return with_business_unit(typed.selectExpr("*", *HASH_EXPRS), roster).selectExpr(
        *_STAGED_COLUMNS
    )


def sendings(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Return one row per delivery with its row count, total amount and trailer control totals."""
    return (
        union_by_name(lines.selectExpr("*", "true AS is_line"), controls.distinct())
        .groupBy(*FILE, "_file_loaded_at")
        .agg(
            *named_columns(
                row_count="count(is_line)",
                total_paise=total(rupees_to_paise("amount_inr")),
                trailer_rows="sum(trailer_rows)",
                trailer_paise="sum(trailer_paise)",
            )
        )
        .selectExpr(
            *DELIVERY_KEY_EXPRS,
            "row_count",
            "total_paise",
            "trailer_rows",
            "trailer_paise",
        )
        .filter("snapshot_date IS NOT NULL AND row_count > 0")
    )


def summarize_received_files(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Return the latest delivery per vendor and day, with its actual and trailer totals."""
    return filter_latest_per_vendor_day(sendings(lines, controls))


def filter_latest_per_vendor_day(deliveries: DataFrame) -> DataFrame:
    """Filter the output of `sendings` to the latest delivery per vendor and day."""
    window_clause = "OVER (PARTITION BY vendor ORDER BY snapshot_date, file_loaded_at)"
    next_snapshot_date = f"lead(snapshot_date) {window_clause}"
    return (
        deliveries.selectExpr(
            "*", f"{next_snapshot_date} <=> snapshot_date AS is_superseded"
        )
        .filter("NOT is_superseded")
        .drop("is_superseded")
    )


def get_latest_deliveries(lines: DataFrame) -> DataFrame:
    """Return the latest delivery key per vendor and day, for checks that need no trailer."""
    return (
        lines.groupBy(*FILE)
        .agg(*named_columns(_file_loaded_at="max(_file_loaded_at)"))
        .selectExpr(*DELIVERY_KEY_EXPRS)
        .filter("snapshot_date IS NOT NULL")
    )


def apply_truncation_guard(files: DataFrame) -> DataFrame:
    """Add ``previous_rows`` and ``is_approved`` to the output of `summarize_received_files`.

    A truncated snapshot would look like a mass deletion, so a file's row count must match its
    trailer and be within tolerance of the vendor's previous file, approved or not.
    """
    previous_rows_expr = (
        "lag(row_count) OVER (PARTITION BY vendor ORDER BY snapshot_date)"
    )
    within_tolerance = f"abs(row_count - previous_rows) * 100 <= previous_rows * {SIZE_TOLERANCE_PERCENT}"
    return files.selectExpr("*", f"{previous_rows_expr} AS previous_rows").selectExpr(
        "*",
        f"trailer_rows <=> row_count AND (previous_rows IS NULL OR {within_tolerance}) AS is_approved",
    )


def build_snapshot_approval(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Return each vendor's daily file with its trailer totals and truncation guard result."""
    return apply_truncation_guard(summarize_received_files(lines, controls))


def find_held_vendors(files: DataFrame) -> DataFrame:
    """Return vendors whose latest file is held, with the approved snapshot date served instead."""
    served_date_expr = "max(if(is_approved, snapshot_date, NULL)) OVER (PARTITION BY vendor) AS served_date"
    return (
        first_per_key(
            files.selectExpr("*", served_date_expr), ["vendor"], "snapshot_date DESC"
        )
        .filter("NOT is_approved")
        .select(*FILE, "row_count", "previous_rows", "trailer_rows", "served_date")
    )


def get_file_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the given files' lines in the standard schema, joined with the file-level columns."""
    keyed_files = files.selectExpr(
        "*", "string(snapshot_date) AS _day", "file_loaded_at AS _file_loaded_at"
    )
    return (
        lines.withColumnRenamed("snapshot_date", "_day")
        .join(broadcast_if_small(keyed_files), ["vendor", "_day", "_file_loaded_at"])
        .selectExpr(*files.columns, *_STANDARD_COLUMN_EXPRS)
    )


def find_rejected_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the given files' invalid lines, with the rejection reason and raw vendor values."""
    keyed_lines = get_file_lines(lines, files.select(*DELIVERY_KEY)).selectExpr(
        "*", f"{RECORD_KEY_EXPR} AS identity"
    )
    reason_expr = """CASE
        WHEN identity IS NULL THEN 'NO_KEY'
        WHEN file_name != first_file_name OR file_row != first_file_row THEN 'REPEATED_KEY'
        WHEN business_date IS NULL THEN 'BAD_DATE'
        WHEN amount_paise IS NULL THEN 'BAD_AMOUNT' END AS reason"""
    return (
        with_first_among_duplicates(
            keyed_lines, ["identity", *FILE], ["file_name", "file_row"]
        )
        .selectExpr(
            "file_name", "file_row", "file_loaded_at", *FILE, reason_expr, "as_sent.*"
        )
        .filter("reason IS NOT NULL")
    )


def check_control_totals(files: DataFrame, rejected_lines: DataFrame) -> DataFrame:
    """Mark received files ACCEPTED, HELD or QUARANTINED by trailer totals and rejection rate."""
    return files.join(rejected_lines.groupBy(*FILE).count(), FILE, "left").selectExpr(
        *FILE,
        "row_count - coalesce(count, 0) AS loaded_rows",
        "coalesce(count, 0) AS rejected_rows",
        "total_paise",
        "trailer_rows",
        "trailer_paise",
        f"""CASE WHEN count * 100 > row_count * {REJECTED_LIMIT_PERCENT} THEN 'QUARANTINED'
                 WHEN row_count = trailer_rows AND total_paise = trailer_paise THEN 'ACCEPTED'
                 ELSE 'HELD' END AS status""",
    )


def check_headers(listing: DataFrame, roster: DataFrame) -> DataFrame:
    """Count landed files whose header differs from the expected header, per vendor and day."""
    latest_listing = first_per_key(
        listing.filter("file_kind = 'PARTNER'"), ["path"], "landed_at DESC"
    )
    header_mismatch = "(header_line = expected_header) IS NOT TRUE"
    return (
        latest_listing.selectExpr(
            "source_name AS vendor",
            f"{extract_partition_date('path', 'snapshot_date')} AS snapshot_date",
            "header_line",
        )
        .filter("snapshot_date IS NOT NULL")
        .join(roster, "vendor", "left")
        .groupBy(*FILE)
        .agg(
            *named_columns(
                files="count(*)",
                mismatched_files=f"count_if({header_mismatch})",
                found_header=f"min(header_line) FILTER (WHERE {header_mismatch})",
            )
        )
        .selectExpr("*", "mismatched_files > 0 AS is_held")
    )
