"""Tests for ingesting event files, gateway pages and the fee sheet, and for data retention."""

import json
from pathlib import Path

import pytest

from reckonry.errors import ReckonryError
from reckonry.jobs import cleaning, external, monitoring, raw_events, retention
from reckonry.sources.schemas import FEE_SHEET_COLUMNS
from tests.builders import (
    at,
    day,
    event,
    land_events,
    land_gateway_page,
    payment,
    values,
    write_csv,
)
from tests.faults import stopped_before_publishing


def test_event_files_in_two_day_window_are_loaded_exactly_once(lake, tmp_path):
    def load(load_time: str) -> None:
        raw_events.load_event_files(
            lake, str(tmp_path), "2025-06-30", at(f"2025-06-30 {load_time}")
        )

    land_events(tmp_path, "2025-06-28", "old.parquet", [event("too early")])
    land_events(
        tmp_path, "2025-06-29", "a.parquet", [event("A"), event("B", payload=None)]
    )
    land_events(tmp_path, "2025-06-30", "b.parquet.tmp", [event("unfinished")])
    with stopped_before_publishing("loaded_files"):
        load("10:00")
    land_events(tmp_path, "2025-06-30", "b+1.parquet", [event("A")])
    load("10:15")
    version = lake["lending_events"].batch
    load("10:30")

    assert lake["lending_events"].batch == version
    loaded_df = raw_events.read_loaded_events(lake).selectExpr(
        "substring_index(file_name, '/', -1)",
        "file_row",
        "aggregate_id",
        "minute(loaded_at)",
    )
    expected = [
        ("a.parquet", 1, "A", 0),
        ("a.parquet", 2, "B", 0),
        ("b+1.parquet", 1, "A", 15),
    ]
    assert sorted(loaded_df.collect()) == expected


def test_invalid_files_and_rows_are_quarantined_without_blocking_load(
    lake, tmp_path, raw_tables, caplog
):
    def load() -> None:
        now = at("2025-06-30 10:00")
        raw_events.load_event_files_with_validation(
            lake, str(tmp_path), manifest_df, now.date(), now
        )

    # All file and row corruption in this test is synthetic.
    rows = [event("good"), event("bad", payload='{"a":1},null]} junk')]
    for name in ("sound", "cut off", "empty", "scrambled", "short"):
        land_events(tmp_path, "2025-06-30", f"{name}.parquet", rows)
    files = {path.stem: path for path in tmp_path.rglob("*.parquet")}
    content = files["sound"].read_bytes()
    files["cut off"].write_bytes(content[:-9])
    files["empty"].write_bytes(b"")
    files["scrambled"].write_bytes(content[:4] + b"\xff" * 300 + content[304:])
    entry = {
        "path": f"file:{files['short']}",
        "file_kind": "EVENTS",
        "source_name": "lending",
    }
    manifest_df = raw_tables(landed_files=[entry | {"record_count": 3}])["landed_files"]
    with stopped_before_publishing("event_files"):
        load()
    load()

    results = lake["event_files"].read().collect()
    assert {
        Path(row.file_name).stem: (row.status, bool(row.error)) for row in results
    } == {
        "sound": ("LOADED", False),
        "short": ("COUNT_DIFFERS", False),
        **dict.fromkeys(("cut off", "empty", "scrambled"), ("UNREADABLE", True)),
    }
    assert values(lake["lending_events"].read(), "aggregate_id") == ["good"]
    assert values(lake["unreadable_events"].read(), "reason") == ["MALFORMED"]
    assert "quarantined" in caplog.text and "unreadable rows" in caplog.text


def test_missing_page_in_long_cursor_chain_fails_partner_gate(lake, raw_tables):
    pages, requests = [], []
    for pull_date, missing_page in (("2025-06-29", None), ("2025-06-30", 70)):
        for n in set(range(100)) - {missing_page}:
            metadata = {
                "_file_name": f"ingest_date={pull_date}/page_{n}.json",
                "_loaded_at": at(pull_date),
            }
            page = {"data": [], "next_cursor": f"c{n + 1}" if n < 99 else None}
            pages.append(metadata | {"raw": json.dumps(page)})
            request = {
                "pull_id": 1,
                "pull_date": pull_date,
                "request_cursor": f"c{n}" if n else None,
            }
            requests.append(metadata | request | {"http_status": 200})
    feeds = [{"vendor": "PAYGATE-1", "feed": "API"}]
    raw = raw_tables(
        gateway_pages=pages, gateway_requests=requests, partner_roster=feeds
    )
    external.audit_cursors(lake, raw["gateway_pages"], raw["gateway_requests"])
    actual = values(
        lake["gateway_pulls"].read(), "status", "reached_pages", "missing_cursor"
    )
    assert actual == [("COMPLETE", 100, None), ("LOST_PAGE", 70, "c70")]
    gate_df = monitoring.check_partner_gate(
        lake, raw, day("2025-06-29"), day("2025-06-30")
    )
    assert values(gate_df, "gate_state") == ["BROKEN", "READY"]


def test_latest_settlement_is_kept_regardless_of_load_order(lake, tmp_path):
    settlement = {"settlement_id": "S1", "amount": "12.345", "status": "success"}
    # The truncated page is synthetic.
    truncated_page = '{"data": [{"settlement_id": "S3"'
    land_gateway_page(
        tmp_path,
        "2025-06-01 20:00",
        "page_1.json",
        [settlement, {"settlement_id": "S2"}, {}],
    )
    land_gateway_page(tmp_path, "2025-06-01 20:00", "page_2.json", truncated_page)
    land_gateway_page(
        tmp_path,
        "2025-06-02 20:00",
        "page_1.json",
        [settlement | {"status": "reversed"}],
    )
    for pull_date in ("2025-06-02", "2025-06-01", "2025-06-01", "2025-06-03"):
        external.load_settlements(lake, str(tmp_path), pull_date)

    settlements_df = lake["gateway_settlements"].read()
    actual = values(settlements_df, "vendor_ref", "amount_paise", "vendor_status")
    assert actual == [("S1", 1235, "REVERSED"), ("S2", None, None)]
    quarantined = values(
        lake["gateway_quarantine"].read(), "reason", "position", "content"
    )
    assert quarantined == [("MALFORMED", 0, truncated_page), ("NO_ID", 3, "{}")]
    assert values(lake["gateway_pages"].read(), "raw") == sorted(
        page.read_text() for page in tmp_path.glob("ingest_date=*/*/*.json")
    )


def test_invalid_snapshot_does_not_replace_valid_fee_rules(lake, tmp_path, caplog):
    def load_snapshot(snapshot_ts: str, *rules: tuple[str, str]) -> list[tuple]:
        rows = [
            [product, "PROCESSING", bps, "", "2024-01-01", ""] for product, bps in rules
        ]
        path = (
            tmp_path
            / f"snapshot_ts={snapshot_ts}"
            / f"pulled_at={snapshot_ts}"
            / "fees.csv"
        )
        write_csv(path, [FEE_SHEET_COLUMNS, *rows])
        external.load_fee_rules(lake, str(tmp_path))
        return values(lake["fee_rules"].read(), "product_code", "fee_bps")

    assert load_snapshot("20250601T200000", ("P1", "150")) == [("P1", 150)]
    assert not caplog.text
    assert load_snapshot("20250602T200000", ("P1", "160"), ("P2", "10001")) == [
        ("P1", 150)
    ]
    assert "20250602T200000" in caplog.text
    assert load_snapshot("20250603T200000", ("P2", "10000")) == [("P2", 10_000)]
    assert lake["fee_sheet"].read().count() == 4


def test_prune_drops_only_expired_dates_and_is_idempotent(lake, raw_tables):
    table = lake["lending_events"]
    events = [event("old", 1, "2025-03-31 18:29"), event("kept", 1, "2025-03-31 18:30")]
    table.append(raw_tables(lending_events=events)["lending_events"])
    original_files = set(table.read().inputFiles())
    first, second = (
        values(
            retention.prune(lake, "2025-06-30"),
            "data_month",
            "kept_rows",
            "dropped_rows",
        )
        for _ in range(2)
    )
    assert first == [(day("2025-03-01"), 0, 1), *second] and second == [
        (day("2025-04-01"), 1, 0)
    ]
    assert values(table.read(), "aggregate_id") == ["kept"]
    assert set(table.read().inputFiles()) < original_files
    assert values(read_table_files(table), "aggregate_id") == ["kept"]


def read_table_files(table):
    return table.spark.read.parquet(*map(str, Path(table.path).rglob("*.parquet")))


def test_retention_purges_rows_from_partially_expired_month(lake, raw_tables):
    dates = ("2025-05-31", "2025-06-24", "2025-06-25")
    raw = raw_tables(lending_events=[payment(date, 1, date) for date in dates])
    cleaning.merge_movements(lake, raw.events("lending"))
    monitoring.record_runs(lake, raw.envelopes())
    for expected_dropped in (2, 0):
        report_df = retention.apply_retention_policies(lake, "2030-06-25")
        counts = values(report_df, "kept_rows", "dropped_rows", "oldest_kept_date")
        assert counts == [(1, expected_dropped, day("2025-06-25"))] * 2
    assert (
        read_table_files(lake["money_events"]).count()
        == read_table_files(lake["run_manifest"]).count()
        == 1
    )
    assert raw["lending_events"].count() == 3


@pytest.mark.parametrize(
    "years",
    [{"money_events": 4}, {"funnel_daily": 1}, {"roll_rates": 6}, {"unknown": 5}],
)
def test_invalid_retention_override_is_rejected(lake, years):
    with pytest.raises(ReckonryError, match=next(iter(years))):
        retention.apply_retention_policies(lake, "2030-06-25", years)


def test_old_loan_daily_partitions_are_retained_only_for_month_ends():
    dates = ["2020-05-31", "2020-06-30", "2024-04-30", "2024-05-29", "2024-05-30"]
    retained = [
        retention.PARTITION_RETENTION_RULES["loan_daily"].keeps(
            day(d), day("2025-06-30")
        )
        for d in dates
    ]
    assert retained == [False, True, True, False, True]
