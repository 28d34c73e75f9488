"""Validation checks that a partner delivery must pass before it is merged into record history."""

from pyspark.sql import DataFrame

from reckonry.functions.expressions import named_columns, total
from reckonry.operators.groups import KeySet, first_per_key, union_by_name
from reckonry.operators.partner_files import FILE, DELIVERY_KEY, DELIVERY_KEY_EXPRS
from reckonry.storage.scratch import materialize

_RAW_DELIVERY_KEY = [*FILE, "_file_loaded_at"]


def file_checksums(
    lines: DataFrame, controls: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return each delivery's data files, with the checksum from the listing and ``has_trailer``."""
    files = materialize(lines.select(*_RAW_DELIVERY_KEY, "_file_name").distinct())
    trailers = controls.selectExpr(*_RAW_DELIVERY_KEY, "true AS has_trailer").distinct()
    # The listing contains every file that ever landed, so filter it before deduplicating.
    paths = KeySet(files.selectExpr("_file_name AS path"), is_stored=True)
    latest_listing = first_per_key(paths.pick(listing), ["path"], "landed_at DESC")
    return (
        files.join(
            latest_listing.selectExpr("path AS _file_name", "checksum"),
            "_file_name",
            "left",
        )
        .join(trailers, _RAW_DELIVERY_KEY, "left")
        .selectExpr(
            *DELIVERY_KEY_EXPRS,
            "_file_name AS file_name",
            "checksum",
            "has_trailer IS TRUE has_trailer",
        )
    )


def find_duplicate_deliveries(checksums: DataFrame) -> DataFrame:
    """Return deliveries whose files all appeared in that day's earlier deliveries with a trailer.

    Files first delivered without a trailer were never usable, so resending them is not a duplicate.
    """
    first_usable_at = (
        "min(if(has_trailer, file_loaded_at, NULL)) "
        "OVER (PARTITION BY vendor, snapshot_date, checksum)"
    )
    is_duplicate_expr = f"checksum IS NOT NULL AND ({first_usable_at} < file_loaded_at) IS TRUE AS is_known"
    by_delivery = checksums.selectExpr(*DELIVERY_KEY, is_duplicate_expr).groupBy(
        *DELIVERY_KEY
    )
    return by_delivery.agg(*named_columns(is_known="every(is_known)")).filter(
        "is_known"
    )


def classify_deliveries(
    deliveries: DataFrame,
    files: DataFrame,
    control_totals: DataFrame,
    header_checks: DataFrame,
) -> DataFrame:
    """Assign each delivery a status: its first failed check, or MERGED.

    ``deliveries`` must flag duplicates in ``is_known``. The other arguments are the outputs of
    `apply_truncation_guard`, `check_control_totals` and `check_headers` for the non-duplicates.
    """
    return (
        deliveries.join(
            files.select(*DELIVERY_KEY, "is_approved"), DELIVERY_KEY, "left"
        )
        .join(control_totals.select(*FILE, "status"), FILE, "left")
        .join(header_checks.select(*FILE, "is_held"), FILE, "left")
        .selectExpr(
            *DELIVERY_KEY,
            "row_count",
            """CASE WHEN is_known THEN 'SKIPPED'
                    WHEN is_approved IS NULL THEN 'SUPERSEDED'
                    WHEN is_held THEN 'BAD_HEADER'
                    WHEN status != 'ACCEPTED' THEN status
                    WHEN NOT is_approved THEN 'SIZE_JUMP'
                    ELSE 'MERGED' END AS status""",
        )
    )


def build_delivery_report(
    classified_deliveries: DataFrame, history: DataFrame
) -> DataFrame:
    """Add opened/closed version counts and running vendor totals to `classify_deliveries` rows."""
    version_deltas = history.selectExpr(
        "vendor",
        "amount_paise",
        "stack(2, valid_from, 1, valid_to, -1) AS (snapshot_date, turn)",
    )
    running_window = "OVER (PARTITION BY vendor ORDER BY snapshot_date)"
    daily_totals = (
        union_by_name(
            classified_deliveries.select(*FILE),
            version_deltas.filter("snapshot_date IS NOT NULL"),
        )
        .groupBy(*FILE)
        .agg(
            *named_columns(
                opened="count_if(turn = 1)",
                closed="count_if(turn = -1)",
                paise=total("turn * amount_paise"),
            )
        )
        .selectExpr(
            "*",
            f"sum(opened - closed) {running_window} open_records",
            f"sum(paise) {running_window} open_paise",
        )
    )
    return classified_deliveries.join(daily_totals, FILE).selectExpr(
        *classified_deliveries.columns,
        "if(status = 'MERGED', opened, 0) AS opened_versions",
        "if(status = 'MERGED', closed, 0) AS closed_versions",
        "open_records",
        "open_paise",
    )
