"""Short ways to spell raw rows and landed files. All ids and amounts are made up for the tests."""

import csv
import gzip
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reckonry.sources.schemas import ENVELOPE, PARTNER_FILE_COLUMNS, RAW_TABLES

HEADER = ",".join(PARTNER_FILE_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    RAW_TABLES["legacy_changes"]["row_image"]: pa.struct(
        {
            **dict.fromkeys(("customer_id", "bank_code", "status"), pa.string()),
            "debit_day": pa.int32(),
            "flags": pa.list_(pa.string()),
        }
    ),
}
_id_counter = count(1)


def at(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or multiple columns as sorted tuples."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in RAW_TABLES[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name in RAW_TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_csv(path: Path, rows: list[list], delimiter: str = ",") -> None:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    content = buffer.getvalue().encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def event(
    aggregate_id: str,
    sequence: int = 1,
    loaded: str | datetime = "2025-06-01 10:00",
    *,
    customer: str | None = "C1",
    data: dict | None = None,
    state: dict | None = None,
    **columns,
) -> dict:
    """Build a raw loan event with a new offset and file name. ``columns`` override the defaults."""
    offset = next(_id_counter)
    return {
        "topic": "lending.loan.events",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_ts": at(loaded) - timedelta(minutes=5),
        "event_id": f"{aggregate_id}-v{sequence}",
        "event_type": "EmiPaid",
        "aggregate_id": aggregate_id,
        "sequence": sequence,
        "occurred_at": at(loaded) - timedelta(minutes=6),
        "payload": json.dumps(
            {"customer_id": customer, "data": data or {}, "state": state or {}}
        ),
        "_file_name": f"file-{offset}.parquet",
        "_file_row": 1,
        "_loaded_at": at(loaded),
        **columns,
    }


def installment(
    due: str | None, paid_at: str | None = None, number: int = 1, **fields
) -> dict:
    return {
        "installment_no": number,
        "due_date": due,
        "principal_due_paise": 10_000,
        "emi_due_paise": 12_000,
        "paid_paise": 12_000 if paid_at else 0,
        "fully_paid_at": paid_at,
        **fields,
    }


def make_loan_state(
    *installments: dict, disbursed: str = "2025-01-15", **fields
) -> dict:
    return {
        "lender_id": "V1",
        "product_code": "P1",
        "status": "ACTIVE",
        "principal_paise": 100_000,
        "outstanding_principal_paise": 50_000,
        "disbursed_at": f"{disbursed}T12:00:00+05:30",
        "installments": list(installments),
        **fields,
    }


def payment(payment_ref: str, paise: int, on: str, loaded: str | None = None) -> dict:
    """Build an EMI payment event for lender V1 at noon IST on the given business date."""
    return event(
        f"L-{payment_ref}",
        loaded=loaded or f"{on} 07:00",
        data={"amount_paise": paise, "payment_ref": payment_ref},
        state={"lender_id": "V1"},
        occurred_at=at(f"{on} 06:30"),
    )


def line(
    txn_id: str | None, rupees: str = "10.00", on: str = "2025-06-01", **overrides
) -> dict:
    """Build a partner transaction line that uses its transaction ID as our payment reference."""
    defaults = (txn_id, txn_id, "C1", "L1", on, rupees, "TRANSACTION", "SUCCESS")
    return dict(zip(PARTNER_FILE_COLUMNS, defaults)) | overrides


def make_roster(*vendors: str) -> list[dict]:
    settings = {"business_unit": "lending", "feed": "FILE", "expected_header": HEADER}
    return [{"vendor": vendor, **settings} for vendor in vendors]


def sendings(*files: tuple[str, str, list[dict]]) -> dict[str, list[dict]]:
    """Build raw lines, valid trailers and a roster for ``(vendor, snapshot date, lines)`` files."""
    lines, controls = [], []
    for vendor, snapshot_date, records in files:
        sent_at = at(f"{snapshot_date} 20:45")
        file_meta = {
            "vendor": vendor,
            "snapshot_date": snapshot_date,
            "_file_name": f"{vendor}/snapshot_date={snapshot_date}/data.csv.gz",
            "_file_loaded_at": sent_at,
        }
        lines += [
            file_meta | r | {"_file_row": n, "_loaded_at": sent_at}
            for n, r in enumerate(records)
        ]
        total_paise = _total_paise(records)
        controls.append(
            file_meta | {"trailer_rows": len(records), "trailer_paise": total_paise}
        )
    roster = make_roster(*dict.fromkeys(vendor for vendor, _, _ in files))
    return {
        "partner_lines": lines,
        "partner_controls": controls,
        "partner_roster": roster,
    }


def land_partner_file(
    landing_dir: Path,
    vendor: str,
    snapshot_date: str,
    records: list[dict],
    sent: str = "204500",
) -> None:
    """Write a partner delivery: one gzipped data file and a control file with matching totals."""
    sent_at = f"{snapshot_date.replace('-', '')}T{sent}"
    partition_path = f"snapshot_date={snapshot_date}/vendor={vendor}/sent_at={sent_at}"
    rows = [PARTNER_FILE_COLUMNS, *(row.values() for row in records)]
    write_csv(landing_dir / "data" / partition_path / "data.csv.gz", rows)
    trailer = [
        ["file", "rows", "paise"],
        ["data.csv.gz", len(records), _total_paise(records)],
    ]
    write_csv(landing_dir / "control" / partition_path / "control.csv", trailer)


def land_gateway_page(
    landing_dir: Path, pulled_at: str, file_name: str, content: str | list[dict]
) -> None:
    """Write a gateway response page from a list of entries or from raw text."""
    folder = (
        landing_dir
        / f"ingest_date={at(pulled_at):%F}"
        / f"pulled_at={at(pulled_at):%Y%m%dT%H%M%S}"
    )
    folder.mkdir(parents=True, exist_ok=True)
    text = (
        content if isinstance(content, str) else json.dumps({"data": content}, indent=1)
    )
    (folder / file_name).write_text(text)


def land_events(
    landing_dir: Path, ingest_date: str, file_name: str, rows: list[dict]
) -> None:
    """Write a raw lending events file containing only the envelope columns."""
    folder = landing_dir / f"lending/topic=any/ingest_date={ingest_date}/ingest_hour=10"
    write_table(folder / file_name, "lending_events", rows)
    pq.write_table(
        pq.ParquetFile(folder / file_name).read(list(ENVELOPE)), folder / file_name
    )


def _total_paise(records: list[dict]) -> int:
    return sum(int(Decimal(row["amount_inr"]) * 100) for row in records)
