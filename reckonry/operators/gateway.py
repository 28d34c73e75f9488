"""Parse the payment gateway's settlement feed from JSON pages into the partner record schema.

The feed is incremental. A settlement may be resent with updated content, but is never deleted.
"""

from pyspark.sql import DataFrame

from reckonry.functions.json_text import parse_json_array
from reckonry.functions.money import rupees_to_paise
from reckonry.functions.parsing import extract_partition_date, iso_date
from reckonry.operators.events import parse_error_expr, with_json_body
from reckonry.operators.groups import first_per_key
from reckonry.operators.partner_files import HASH_EXPRS
from reckonry.operators.partner_history import RECORD_COLUMNS

VENDOR = "PAYGATE-1"
NEWEST_COPY_WINS = "loaded_at DESC, file_name DESC, position DESC"
SETTLEMENT_COLUMNS = [*RECORD_COLUMNS, "payout_id", "payout_net_paise"]
PULL_DATE = extract_partition_date("_file_name", "ingest_date")

_LINEAGE_COLUMNS = ("file_name", "loaded_at", "position")
_ENTRY_FIELDS = (
    """settlement_id payment_ref customer_id order_id amount status settled_on
    payout_id payout_net""".split()
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages, adding ``pull_date`` and ``is_readable`` (a JSON object with a data array)."""
    return with_json_body(
        pages, "raw", "struct<data:string,next_cursor:string>"
    ).selectExpr(
        "*",
        f"{PULL_DATE} AS pull_date",
        "startswith(body.data, '[') IS TRUE AS is_readable",
    )


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Return one row per ``entry``, numbered from 1. A page with none gets a row at position 0."""
    entry_schema = "struct<{}>".format(
        ",".join(f"{field}:string" for field in _ENTRY_FIELDS)
    )
    explode_expr = f"posexplode_outer({parse_json_array('body.data', entry_schema)}) AS (place, entry)"
    return (
        parse_pages(pages)
        .selectExpr(
            "_file_name AS file_name",
            "_loaded_at AS loaded_at",
            "pull_date",
            "is_readable",
            "if(is_readable, NULL, raw) AS unreadable_text",
            explode_expr,
        )
        .selectExpr("* EXCEPT (place)", "coalesce(place + 1, 0) AS position")
    )


def settlements(entries: DataFrame) -> DataFrame:
    """Return the latest record per settlement from `explode_page_entries`, with lineage columns."""
    entries_with_id = entries.selectExpr(
        *_LINEAGE_COLUMNS, "pull_date", "entry.*"
    ).dropna(subset="settlement_id")
    typed = first_per_key(
        entries_with_id, ["settlement_id"], NEWEST_COPY_WINS
    ).selectExpr(
        *_LINEAGE_COLUMNS,
        "'recharge' AS business_unit",
        f"'{VENDOR}' AS vendor",
        f"{iso_date('settled_on')} AS business_date",
        "'TRANSACTION' AS line_type",
        "payment_ref",
        "settlement_id AS vendor_ref",
        "customer_id",
        "order_id AS entity_id",
        f"{rupees_to_paise('amount')} AS amount_paise",
        "upper(status) AS vendor_status",
        "pull_date AS snapshot_date",
        "payout_id",
        f"{rupees_to_paise('payout_net')} AS payout_net_paise",
    )
    return typed.selectExpr("*", *HASH_EXPRS).selectExpr(
        *SETTLEMENT_COLUMNS, *_LINEAGE_COLUMNS
    )


def quarantined(entries: DataFrame) -> DataFrame:
    """Return malformed pages and entries with no ID from `explode_page_entries`, with a reason."""
    return entries.filter(
        "NOT is_readable OR (position > 0 AND entry.settlement_id IS NULL)"
    ).selectExpr(
        *_LINEAGE_COLUMNS,
        f"if(is_readable, 'NO_ID', {parse_error_expr('unreadable_text')}) AS reason",
        "if(is_readable, to_json(entry), unreadable_text) AS content",
    )
