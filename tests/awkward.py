"""Small, low-cardinality raw tables with frequent ties, key collisions and invalid values.

Only the ingestion guarantees hold: metadata is never null and uniquely identifies each row.
All data here, including the corrupted payloads, is synthetic.
"""

import json
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from reckonry.operators.movements import MOVEMENT_TYPES
from reckonry.sources.schemas import FEE_SHEET_COLUMNS
from reckonry.sources.topics import TOPICS, UNITS
from tests.builders import HEADER, line, make_roster

RUN_DAY = date(2025, 6, 30)
VENDORS = ("V1", "V 2", "V+3%", "STRANGER")
MALFORMED_JSON = (
    None,
    "",
    "  ",
    '{"data": {',
    "[1]",
    "7",
    "null",
    "{} {}",
    "{'a': 1}",
    "{},{}",
)
INVALID_VALUES = (
    None,
    "",
    "n/a",
    " 12",
    "1.5",
    2.5,
    True,
    "+3",
    "9" * 20,
    "2025-02-30",
    "2025-6-1",
)
VALID_RUPEES = ("5.00", "5", " 5.00 ", "4.995", "+7.5", "-7.505", "100.00")
INVALID_RUPEES = (None, "", "1,000", ".5", "5.", "1e3", "₹5", "1" * 16)
STRING_FIELD_VALUES = {
    "customer_id": ("C1", "C1", "C2", "c1", "C3 ", "ग्राहक", ""),
    "payment_ref": (
        *(f"R{n}" for n in range(25)),
        "r1",
        " R1",
        "",
        None,
        None,
        None,
        None,
    ),
    "lender_id": VENDORS[:2],
    "insurer_id": VENDORS[2:],
    "gateway": ("PAYGATE-1",),
    "product_code": ("P1", "P1", "P2", "p1", 7),
    "application_id": tuple(f"E{n}" for n in range(40)),
    "channel": ("APP", "WEB", "UNKNOWN"),
    "status": ("ACTIVE",) * 6
    + ("CANCELLED", "REJECTED", "EXPIRED", "COMPLETED", "active"),
}


class _RandomDataGenerator(Random):
    def sometimes(self, edge_cases: tuple, default, probability: float = 0.06):
        return self.choice(edge_cases) if self.random() < probability else default

    def day(self, recent_probability: float = 0.6) -> date:
        is_recent = self.random() < recent_probability
        return RUN_DAY - timedelta(
            self.randint(-3, 12) if is_recent else self.randint(0, 420)
        )

    def moment(self, recent_probability: float = 0.6) -> datetime:
        """Return a timestamp at or near midnight IST, 01:00 IST or a nightly cutoff."""
        time_str = self.choice(
            ("18:29:59.999999", "18:30", "19:30", "21:00", "23:00", "02:30:15")
        )
        return datetime.fromisoformat(f"{self.day(recent_probability)} {time_str}")

    def time_text(self, timestamp: datetime) -> str:
        minutes, zone = self.choice(((0, "Z"), (330, "+05:30"), (-240, "-04:00")))
        text = (timestamp + timedelta(minutes=minutes)).isoformat() + zone
        return self.sometimes((*INVALID_VALUES, timestamp.isoformat()), text)

    def field(self, name: str):
        if name == "installments":
            schedule = [self.installment() for _ in range(self.randint(0, 7))]
            return self.sometimes(
                (None, "none", {}, [*schedule, 3, None]), schedule, 0.15
            )
        if name in ("closed_at", "written_off_at") and self.random() < 0.8:
            return None
        if name.endswith("_at"):
            return self.time_text(self.moment(0.3))
        if name.endswith("_date"):
            return self.sometimes(INVALID_VALUES, str(self.day()))
        if name.endswith(("_no", "_count")):
            return self.sometimes(INVALID_VALUES, self.randint(0, 2))
        if name.endswith(("_paise", "_bps", "_months", "_version")):
            return self.sometimes(
                INVALID_VALUES, self.choice((500, 500, "500", 750, 10_000, 0, -751))
            )
        if name.startswith("consent_"):
            return self.choice((True, False, "true", 1, None))
        return self.sometimes(
            (None,), self.choice(STRING_FIELD_VALUES.get(name, ("x", " Y ")))
        )

    def installment(self) -> dict:
        due_date = self.day(0.2)
        delay = timedelta(self.choice((-3, 0, 0, 29, 30, 60, 89, 90, 91, 150)))
        paid_at = datetime.combine(due_date + delay, self.moment().time())
        numeric_fields = (
            "installment_no",
            "principal_due_paise",
            "emi_due_paise",
            "paid_paise",
        )
        return {
            **{name: self.field(name) for name in (*numeric_fields, "bounce_count")},
            "due_date": self.sometimes(INVALID_VALUES, str(due_date)),
            "fully_paid_at": self.sometimes((None,), self.time_text(paid_at), 0.15),
        }

    def section(self, field_names: tuple[str, ...]):
        fields = {
            name: self.field(name) for name in field_names if self.random() < 0.97
        }
        fields |= self.sometimes(({"note": "ü\n\"'"}, {"Status": {"deep": 1}}), {})
        return self.sometimes((None, "text", [1], 4), fields, 0.04)


def _events(rng: _RandomDataGenerator, unit: str) -> list[dict]:
    unit_topics = [topic for topic in TOPICS if topic.unit == unit]
    rows = []
    for n in range(420 if unit == "lending" else 130):
        topic, loaded_at = (
            rng.sometimes(TOPICS, rng.choice(unit_topics), 0.02),
            rng.moment(),
        )
        kafka_ts = loaded_at - timedelta(minutes=rng.choice((0, 5, 90)))
        ist_ts = kafka_ts + timedelta(minutes=330)
        payload = {
            "customer_id": rng.field("customer_id"),
            "data": rng.section(topic.data),
            "state": rng.section(topic.state),
        }
        row = {
            "topic": topic.name,
            "event_id": rng.sometimes(
                ("shared-1", "shared-2"), f"{unit}-{rng.randrange(2000)}"
            ),
            "event_type": rng.choice(
                (*MOVEMENT_TYPES, "EmiPaid", "RechargeCompleted", "Other")
            ),
            "aggregate_id": f"{'C' if unit == 'customer' else 'E'}{rng.randrange(45)}",
            "sequence": rng.sometimes((0, -2, 40), rng.randint(1, 4)),
            "occurred_at": kafka_ts
            - timedelta(hours=rng.choice((0, 0, 1, 2, -1, 900))),
            "payload": json.dumps(payload, ensure_ascii=rng.random() < 0.5),
        }
        row = dict(rng.sometimes(tuple(rows), row, 0.15)) if rows else row
        row |= {
            "payload": rng.sometimes(MALFORMED_JSON, row["payload"]),
            "kafka_partition": rng.randrange(2),
            "kafka_offset": 65_536
            + rng.randint(-9, 9)
            + rng.sometimes((200_000,), 0, 0.01),
            "kafka_ts": kafka_ts,
            "_file_name": f"{unit}/ingest_date={ist_ts:%F}/ingest_hour={ist_ts:%H}/{n % 2}.parquet",
            "_file_row": n,
            "_loaded_at": loaded_at,
        }
        rows.append(row)
    return rows


def _generate_partner_line(rng: _RandomDataGenerator) -> dict:
    return line(
        rng.sometimes((None, "", 'T,"1"\n'), f"T{rng.randrange(300)}", 0.03),
        rng.sometimes(INVALID_RUPEES, rng.choice(VALID_RUPEES)),
        rng.sometimes(
            (None, "01/06/2025", "2025-06-31", " 2025-06-01"), str(rng.day(0.8))
        ),
        our_payment_ref=rng.field("payment_ref"),
        our_customer_id=rng.field("customer_id"),
        our_loan_id=rng.sometimes((None,), f"E{rng.randrange(50)}"),
        line_type=rng.sometimes(
            (None, "Transaction", "fee", "FEE", "FEE"), "TRANSACTION", 0.25
        ),
        txn_status=rng.choice(("SUCCESS", "success", "Failed", "REVERSED", "", None)),
    )


def _paise(rupees: str | None) -> int:
    return (
        int((Decimal(rupees) * 100).quantize(1, ROUND_HALF_UP))
        if rupees in VALID_RUPEES
        else 0
    )


def _generate_partner_files(rng: _RandomDataGenerator) -> tuple[list[dict], list[dict]]:
    lines, controls = [], []
    dates = [
        *(f"2025-06-{n}" for n in (21, 22, 24, 27, 28, 29, 30)),
        "2025-07-01",
        "soon",
    ]
    for vendor in VENDORS:
        is_clean = vendor == VENDORS[2]
        ledger = [
            line(f"T{n}") if is_clean else _generate_partner_line(rng)
            for n in range(40)
        ]
        for snapshot_date in dates:
            for delivery in range(rng.sometimes((0, 2, 2), 1, 0.3)):
                if not is_clean:
                    update_index = rng.randrange(len(ledger))
                    txn_key = {"vendor_txn_id": ledger[update_index]["vendor_txn_id"]}
                    ledger[update_index] = _generate_partner_line(rng) | txn_key
                snapshot = rng.sample(
                    ledger, rng.sometimes((20, 35), rng.randint(37, 40), 0.1)
                )
                sent_at = datetime.fromisoformat(
                    f"{min(snapshot_date, dates[-2])} 20:45:00.5"
                )
                sent_at += timedelta(hours=rng.choice((1, 30)) * delivery)
                for part in range(2):
                    file_meta = {
                        "vendor": vendor,
                        "snapshot_date": snapshot_date,
                        "_file_name": f"{vendor}/snapshot_date={snapshot_date}/{9 + part}.csv.gz",
                        "_file_loaded_at": sent_at,
                    }
                    part_rows = snapshot[part::2]
                    lines += [
                        file_meta | row | {"_file_row": n, "_loaded_at": sent_at}
                        for n, row in enumerate(part_rows)
                    ]
                    total_paise = sum(_paise(row["amount_inr"]) for row in part_rows)
                    trailer = {
                        "trailer_rows": rng.sometimes((None, 3), len(part_rows), 0.03),
                        "trailer_paise": rng.sometimes((None, 1), total_paise),
                    }
                    controls += [file_meta | trailer] * rng.sometimes((0, 2, 2), 1)
    return lines, controls


def _make_page_cursor(page: int) -> str | None:
    """Return a page's cursor, which may be null, empty or reused. Page n links to page n + 3."""
    return {0: None, 1: "", 2: None, 17: "c8", 19: "", 21: None}.get(page, f"c{page}")


def _generate_gateway_requests(
    rng: _RandomDataGenerator, pages: list[dict]
) -> list[dict]:
    return [
        {
            "request_id": 2 * n + attempt,
            "pull_id": rng.sometimes((7,), n % 3),
            "pull_date": rng.sometimes(
                ("someday",), str(RUN_DAY - timedelta(n % 3 // 2)), 0.03
            ),
            "request_cursor": _make_page_cursor(n),
            "requested_at": page["_loaded_at"],
            "http_status": rng.sometimes((None, 429), 200, 0.2),
            "_file_name": page["_file_name"],
        }
        for n, page in enumerate(pages)
        for attempt in range(2)
    ]


def _generate_gateway_pages(rng: _RandomDataGenerator) -> list[dict]:
    def generate_entry() -> dict:
        partner_line = _generate_partner_line(rng)
        return {
            "settlement_id": rng.sometimes((None, 12), f"S{rng.randrange(70)}"),
            "payment_ref": partner_line["our_payment_ref"],
            "customer_id": partner_line["our_customer_id"],
            "amount": partner_line["amount_inr"],
            "status": partner_line["txn_status"],
            "settled_on": partner_line["txn_date"],
            "payout_id": rng.sometimes((None,), f"U{rng.randrange(40)}"),
            "payout_net": rng.choice(("4.88", "7.32", None)),
        }

    pages = []
    for n in range(24):
        entries = [
            rng.sometimes((None, 3), generate_entry(), 0.03)
            for _ in range(rng.randint(0, 9))
        ]
        pull_date = RUN_DAY - timedelta(rng.randint(-1, 9))
        page = json.dumps({"data": entries, "next_cursor": _make_page_cursor(n + 3)})
        non_list_pages = (
            '{"data": null}',
            '{"data": {"settlement_id": "S1"}}',
            '{"data": "[]"}',
            "{}",
        )
        pages.append(
            {
                "raw": rng.sometimes(MALFORMED_JSON + non_list_pages * 2, page, 0.3),
                "_file_name": f"api/ingest_date={pull_date}/page_{n}.json",
                "_loaded_at": datetime.fromisoformat(
                    f"{pull_date} {rng.choice((20, 23))}:00"
                ),
            }
        )
    return pages


def _generate_fee_sheet(rng: _RandomDataGenerator) -> list[dict]:
    valid_rows = [
        (" P1 ", "PROCESSING", "500", None, "2024-01-01", "2025-06-27"),
        ("P2", None, "10000", "2.505", "2025-06-01", " "),
        ("RECHARGE", "MDR", "0200", "", "2025-06-20", None),
    ]
    bad_values = (None, "P2", "10001", "1.5", "-1", "free", "2023-12-31", "31/12/2025")
    rows = []
    for pull in range(9):
        for load in range(rng.randint(1, 2)):
            for n, cells in enumerate(valid_rows):
                cells = [
                    rng.sometimes(bad_values, cell, 0.1 * (pull > 0)) for cell in cells
                ]
                metadata = {
                    "snapshot_ts": f"2025062{pull}T200000",
                    "_file_name": f"sheet-{pull}.csv",
                    "_file_row": n,
                    "_loaded_at": datetime(2025, 6, 20 + pull, 20 + load),
                }
                rows.append(dict(zip(FEE_SHEET_COLUMNS, cells)) | metadata)
    return rows


def _generate_file_listing(
    rng: _RandomDataGenerator, tables: dict[str, list[dict]]
) -> list[dict]:
    files = {"x/ingest_date=2025-06-25/ingest_hour=24/a": ["EVENTS", "lending", 1]}
    files |= {f"never-loaded-{n}": ["EVENTS", "other", 1] for n in range(6)}
    for table_name in (*(f"{unit}_events" for unit in UNITS), "partner_lines"):
        for row in tables[table_name]:
            kind = "PARTNER" if "vendor" in row else "EVENTS"
            source = row.get("vendor", table_name.removesuffix("_events"))
            files.setdefault(row["_file_name"], [kind, source, 0])[2] += 1
    rows = []
    for path, (kind, source, record_count) in files.items():
        for minute in rng.sample((0, 29, 30, 31), rng.sometimes((0, 2), 1, 0.03)):
            entry = {
                "path": path,
                "file_kind": kind,
                "source_name": source,
                "checksum": rng.sometimes(("empty", "same"), path),
                "size_bytes": 1,
                "record_count": rng.sometimes((None, 99), record_count, 0.02),
                "header_line": rng.sometimes(
                    (None, HEADER.upper(), f"{HEADER} "), HEADER
                ),
                "landed_at": datetime(2025, 7, 1, 17, minute),
            }
            rows += [entry] * rng.sometimes((2,), 1)
    return rows


def _generate_legacy_changes(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for lsn in range(60):
        row_image = {
            "customer_id": rng.field("customer_id"),
            "debit_day": lsn,
            "flags": ["a", None],
        }
        change = {
            "lsn": lsn,
            "mandate_id": rng.randrange(15),
            "op": rng.choice("rcud"),
            "changed_at": rng.sometimes((None,), rng.moment()),
            "row_image": rng.sometimes((None,), row_image, 0.2),
        }
        for _ in range(rng.randint(1, 2)):
            rows += [change | {"_loaded_at": rng.moment()}] * rng.randint(1, 2)
    return rows


def _generate_probes(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for unit in (*UNITS, "other"):
        for probed_at in sorted({rng.moment(1) for _ in range(25)}):
            lag = timedelta(seconds=rng.sometimes((60.001, 900), rng.choice((5, 60))))
            heartbeat = rng.sometimes((None,), probed_at - lag, 0.03)
            rows.append(
                {
                    "business_unit": unit,
                    "probed_at": probed_at,
                    "last_beat_at": heartbeat,
                }
            )
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    tables = {f"{unit}_events": _events(rng, unit) for unit in UNITS}
    tables["partner_lines"], tables["partner_controls"] = _generate_partner_files(rng)
    gateway = {"vendor": "PAYGATE-1", "business_unit": "recharge", "feed": "API"}
    tables |= {
        "partner_roster": [*make_roster(*VENDORS[:-1], "SILENT"), gateway],
        "gateway_pages": _generate_gateway_pages(rng),
        "fee_sheet": _generate_fee_sheet(rng),
        "landed_files": _generate_file_listing(rng, tables),
        "legacy_changes": _generate_legacy_changes(rng),
        "heartbeat_probes": _generate_probes(rng),
    }
    return tables | {
        "gateway_requests": _generate_gateway_requests(rng, tables["gateway_pages"])
    }
