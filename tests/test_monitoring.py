"""Tests for completeness gates, the file ledger and the audit trail."""

from datetime import timedelta

import pytest

from reckonry.jobs import monitoring
from reckonry.operators import delivery, gates
from reckonry.sources.raw import RawTables
from reckonry.sources.topics import UNITS
from tests.builders import at, day, event, values
from tests.oracle import assert_same_rows

NOON = at("2025-06-30 06:30")
NOON_FILE = "lending/ingest_date=2025-06-30/ingest_hour=12/a.parquet"


def make_listing_entry(
    path: str = NOON_FILE, records: int = 2, landed=NOON, **overrides
) -> dict:
    source = {"file_kind": "EVENTS", "source_name": "lending", "checksum": path}
    return {
        "path": path,
        "record_count": records,
        "landed_at": landed,
        **source,
        **overrides,
    }


def make_events_at_offsets(*offsets: int) -> list[dict]:
    metadata = {"kafka_ts": NOON, "_file_name": NOON_FILE}
    return [
        event("L1", 1, NOON, kafka_offset=n, _file_row=n, **metadata) for n in offsets
    ]


def make_probe(last_heartbeat) -> dict:
    return {
        "business_unit": "lending",
        "probed_at": NOON,
        "last_beat_at": last_heartbeat,
    }


@pytest.mark.parametrize(
    "fault",
    [
        {},
        {"lending_events": make_events_at_offsets(1, 3)},
        {"landed_files": [make_listing_entry(records=3)]},
        {"heartbeat_probes": [make_probe(at("2025-06-30 06:28:59"))]},
        {"heartbeat_probes": []},
    ],
    ids=["none", "lost offset", "partly loaded file", "stale beat", "no probe"],
)
def test_internal_gate_fails_on_any_single_fault(lake, raw_tables, fault):
    valid_tables = {
        "lending_events": make_events_at_offsets(1, 2),
        "landed_files": [make_listing_entry()],
        "heartbeat_probes": [make_probe(at("2025-06-30 06:29"))],
    }
    monitoring.check_internal_gate(
        lake, raw_tables(**valid_tables | fault), *[day("2025-06-30")] * 2
    )
    complete_units = values(
        lake["completeness"].read().filter("is_complete"), "business_unit"
    )
    assert complete_units == ([] if fault else ["lending"])


@pytest.mark.parametrize(
    "start, end", [("2025-06-29", "2025-06-30"), ("2024-06-01", "2025-01-01")]
)
def test_offset_gaps_in_period_match_full_history_scan(spark, awkward_dir, start, end):
    messages = (
        RawTables.in_folder(spark, awkward_dir).envelopes().filter("_file_row % 3 = 0")
    )
    actual = delivery.find_offset_gaps_in_period(messages, at(start), at(end))
    expected = delivery.offset_gaps(messages).filter(
        f"resumed_at BETWEEN '{start}' AND '{end}'"
    )
    assert not expected.isEmpty()
    assert_same_rows(actual, expected.select(*actual.columns))


def test_internal_gate_prunes_older_load_date_partitions(lake, raw_tables, monkeypatch):
    def internal_gate_spy(messages, *args):
        scanned_partitions.update(path.split("/")[-2] for path in messages.inputFiles())
        return original_gate(messages, *args)

    offsets = [*range(89), 95]
    events = [
        event("L", n, NOON - timedelta(89 - n), kafka_offset=o)
        for n, o in enumerate(offsets)
    ]
    raw = raw_tables(lending_events=events)
    today = NOON.date()
    scanned_partitions = set()
    original_gate = gates.internal_gate
    expected = original_gate(
        raw.envelopes(), raw["landed_files"], raw["heartbeat_probes"], today, today
    )
    for unit in UNITS:
        lake[f"{unit}_events"].append(raw[f"{unit}_events"].filter("sequence < 89"))
    monitoring.check_internal_gate(lake, raw, today, today)
    lake["lending_events"].append(raw["lending_events"].filter("sequence = 89"))
    monkeypatch.setattr(gates, "internal_gate", internal_gate_spy)

    assert_same_rows(monitoring.check_internal_gate(lake, raw, today, today), expected)
    assert values(expected, "offset_gaps") == [0, 0, 0, 1]
    assert scanned_partitions == {f"load_date={today}"}
    assert values(lake["offset_ranges"].read(), "lowest", "highest") == [
        (0, 88),
        (95, 95),
    ]


def test_audit_processes_only_new_loads_and_writes_only_changes(lake, raw_tables):
    old_event = event("L1", 1, "2025-06-01 10:00", _file_name="old")
    raw = raw_tables(landed_files=[make_listing_entry("old"), make_listing_entry()])
    for rows, now in (
        ([old_event], at("2025-06-29 00:00")),
        (make_events_at_offsets(1, 2), at("2025-06-30 07:00")),
    ):
        lake["lending_events"].append(raw_tables(lending_events=rows)["lending_events"])
        monitoring.audit_loads(lake, raw, now, "v1")
    assert values(lake["file_ledger"].read(), "loaded_rows") == [1, 2]
    assert values(lake["file_ledger"].read(after_batch=1), "path") == [NOON_FILE]
    assert values(lake["run_manifest"].read(), "input_rows") == [1, 2]


def test_ledger_alerts_on_overdue_files_and_keeps_status_after_rows_expire(
    lake, raw_tables, caplog
):
    files = [
        make_listing_entry(),
        make_listing_entry("second upload", checksum=NOON_FILE),
        make_listing_entry("forgotten"),
        make_listing_entry("just landed", landed=at("2025-06-30 07:00")),
    ]
    for retained_events in (make_events_at_offsets(1, 2), []):
        raw = raw_tables(landed_files=files, lending_events=retained_events)
        monitoring.update_file_ledger(lake, raw, at("2025-06-30 07:30"))
        assert dict(values(lake["file_ledger"].read(), "path", "status")) == {
            NOON_FILE: "LOADED",
            "second upload": "DUPLICATE",
            "forgotten": "OVERDUE",
            "just landed": "PENDING",
        }
    assert "forgotten" in caplog.text


def test_record_runs_skips_already_recorded_runs(lake, raw_tables):
    initial_events = make_events_at_offsets(1, 2)
    monitoring.record_runs(
        lake, raw_tables(lending_events=initial_events).envelopes(), "v1"
    )
    all_events = [*initial_events, event("L2", 1, "2025-06-30 06:45")]
    monitoring.record_runs(
        lake, raw_tables(lending_events=all_events).envelopes(), "v2"
    )
    recorded_runs = values(lake["run_manifest"].read(), "code_version", "input_rows")
    assert recorded_runs == [("v1", 2), ("v2", 1)]


def test_freshness_warns_after_30_minutes_and_errors_after_60(raw_tables):
    messages = raw_tables(lending_events=make_events_at_offsets(1)).envelopes()
    expected = {
        "06:29": "ERROR",
        "07:00:00.9": "PASS",
        "07:00:01": "WARN",
        "07:30:01": "ERROR",
    }
    for check_time, status in expected.items():
        report = delivery.freshness(messages, at(f"2025-06-30 {check_time}"))
        assert values(report.filter("business_unit = 'lending'"), "status") == [status]
