"""Declared schemas for the raw tables. Reads never rely on schema inference."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from reckonry.errors import SchemaDrift
from reckonry.sources.topics import UNITS

ENVELOPE = {
    "topic": "string",
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_ts": "timestamp_ntz",
    "event_id": "string",
    "event_type": "string",
    "aggregate_id": "string",
    "sequence": "bigint",
    "occurred_at": "timestamp_ntz",
    "payload": "string",
}
LOAD_METADATA = {
    "_file_name": "string",
    "_file_row": "bigint",
    "_loaded_at": "timestamp_ntz",
}
EVENTS = ENVELOPE | LOAD_METADATA

# Positional columns of partner data files and the fee sheet, all read as strings.
PARTNER_FILE_COLUMNS = (
    "vendor_txn_id",
    "our_payment_ref",
    "our_customer_id",
    "our_loan_id",
    "txn_date",
    "amount_inr",
    "line_type",
    "txn_status",
)
FEE_SHEET_COLUMNS = (
    "product_code",
    "fee_type",
    "fee_bps",
    "flat_fee_inr",
    "effective_from",
    "effective_to",
)

RAW_TABLES = {
    **{f"{unit}_events": EVENTS for unit in UNITS},
    "partner_lines": {
        **dict.fromkeys(("vendor", "snapshot_date", *PARTNER_FILE_COLUMNS), "string"),
        **LOAD_METADATA,
        "_file_loaded_at": "timestamp_ntz",
    },
    "partner_controls": {
        "vendor": "string",
        "snapshot_date": "string",
        "trailer_rows": "bigint",
        "trailer_paise": "bigint",
        "_file_name": "string",
        "_file_loaded_at": "timestamp_ntz",
    },
    "partner_roster": dict.fromkeys(
        ("vendor", "business_unit", "feed", "expected_header"), "string"
    ),
    "gateway_pages": {
        "raw": "string",
        "_file_name": "string",
        "_loaded_at": "timestamp_ntz",
    },
    "gateway_requests": {
        "request_id": "bigint",
        "pull_id": "bigint",
        "pull_date": "string",
        "request_cursor": "string",
        "requested_at": "timestamp_ntz",
        "http_status": "int",
        "_file_name": "string",
    },
    "fee_sheet": dict.fromkeys((*FEE_SHEET_COLUMNS, "snapshot_ts"), "string")
    | LOAD_METADATA,
    "landed_files": {
        "path": "string",
        "file_kind": "string",
        "source_name": "string",
        "checksum": "string",
        "size_bytes": "bigint",
        "record_count": "bigint",
        "header_line": "string",
        "landed_at": "timestamp_ntz",
    },
    "legacy_changes": {
        "lsn": "bigint",
        "mandate_id": "bigint",
        "op": "string",
        "changed_at": "timestamp_ntz",
        "row_image": (
            "struct<customer_id:string,bank_code:string,status:string,"
            "debit_day:int,flags:array<string>>"
        ),
        "_loaded_at": "timestamp_ntz",
    },
    "heartbeat_probes": {
        "business_unit": "string",
        "probed_at": "timestamp_ntz",
        "last_beat_at": "timestamp_ntz",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def get_column_types(schema: StructType) -> dict[str, str]:
    """Convert a schema into a mapping of column names to type strings."""
    return {field.name: field.dataType.simpleString() for field in schema}


def validate_schema(
    table: str, schema: StructType, expected: Mapping[str, str]
) -> None:
    """Raise `SchemaDrift` if a column is missing, unexpected or of the wrong type."""
    actual = get_column_types(schema)
    mismatches = [
        f"{name}: expected {expected.get(name, 'no column')}, found {actual.get(name, 'none')}"
        for name in sorted(actual.keys() | expected.keys())
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise SchemaDrift(f"{table}: " + "; ".join(mismatches))
