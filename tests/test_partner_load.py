"""Tests for the nightly partner job, from gzipped files to versioned records."""

import pytest

from reckonry.functions.business_days import trailing_days
from reckonry.jobs import partners
from reckonry.operators import partner_files, partner_guard, partner_history
from reckonry.operators.groups import CROWD_SETTING
from reckonry.plans.definitions import load_sql_definition
from reckonry.plans.partners import guarded_partner_load, partner_record_history
from reckonry.sources.landing import VendorFormat, read_partner_day
from reckonry.sources.raw import RawTables
from tests.builders import (
    HEADER,
    at,
    day,
    land_partner_file,
    line,
    make_roster,
    sendings,
    values,
    write_csv,
    write_tables,
)
from tests.faults import stopped_before_publishing
from tests.oracle import assert_same_rows, collect_as_dicts, run_sql
from tests.traffic import measure_shuffle

BASELINE_LINES = [line(f"T{n}") for n in range(10)]


@pytest.fixture
def load(lake, tmp_path, raw_tables):
    vendors_df = raw_tables(partner_roster=make_roster("V1", "V2"))["partner_roster"]
    return lambda run_date: partners.load_partner_day(
        lake, str(tmp_path), vendors_df, run_date
    )


def read_changes(lake, change_date: str) -> list[tuple]:
    changes_df = partner_history.build_change_log(partners.read_partner_history(lake))
    return values(
        changes_df.filter(f"change_date = '{change_date}'"),
        "vendor",
        "change_type",
        "amount_paise",
    )


def test_truncated_file_is_held_without_deleting_records_or_blocking_others(
    lake, tmp_path, load, caplog
):
    for vendor in ("V1", "V2"):
        land_partner_file(tmp_path, vendor, "2025-06-01", BASELINE_LINES)
    land_partner_file(tmp_path, "V1", "2025-06-03", BASELINE_LINES[:5])
    land_partner_file(
        tmp_path,
        "V2",
        "2025-06-03",
        [*BASELINE_LINES[:8], line("T8", "11.00"), line(None)],
    )
    load("2025-06-01")
    with stopped_before_publishing("partner_files"):
        load("2025-06-03")
    load("2025-06-03")

    assert read_changes(lake, "2025-06-03") == [
        ("V2", "CHANGED", 1100),
        ("V2", "REMOVED", 1000),
    ]
    assert values(lake["partner_quarantine"].read(), "file_row", "reason") == [
        (10, "NO_KEY")
    ]
    assert "held" in caplog.text and '"vendor":"V1"' in caplog.text
    retained_file_vendors = values(
        lake["partner_lines"].read().select(*partner_files.FILE).distinct(), "vendor"
    )
    assert retained_file_vendors == ["V1", "V1", "V2"]


def test_redelivered_file_applies_only_differences(lake, tmp_path, load):
    land_partner_file(tmp_path, "V1", "2025-06-01", BASELINE_LINES)
    land_partner_file(
        tmp_path, "V1", "2025-06-02", [line("T0", "99.00"), *BASELINE_LINES[1:]]
    )
    load("2025-06-01")
    initial_history = collect_as_dicts(partners.read_partner_history(lake))
    load("2025-06-02")
    assert read_changes(lake, "2025-06-02") == [("V1", "CHANGED", 9900)]

    land_partner_file(tmp_path, "V1", "2025-06-02", BASELINE_LINES, sent="230000")
    load("2025-06-02")
    assert_same_rows(partners.read_partner_history(lake), initial_history)


def test_nightly_load_writes_only_changed_records(lake, tmp_path, load):
    snapshot = [line(f"T{n}") for n in range(200)]
    land_partner_file(tmp_path, "V1", "2025-06-01", snapshot)
    land_partner_file(
        tmp_path, "V1", "2025-06-02", [line("T0", "99.00"), *snapshot[2:], line("new")]
    )
    load("2025-06-01")
    journal = lake["partner_record_journal"]
    first_batch = journal.batch
    load("2025-06-02")

    written_df = journal.read(after_batch=first_batch)
    assert values(written_df.filter("NOT is_end"), "vendor_ref") == ["T0", "new"]
    assert written_df.count() == 4
    closed_df = partners.read_partner_history(lake).filter("valid_to = '2025-06-02'")
    assert values(closed_df, "vendor_ref", "amount_paise") == [
        ("T0", 1000),
        ("T1", 1000),
    ]


def test_late_arriving_file_is_merged_in_snapshot_order(lake, tmp_path, load):
    land_partner_file(tmp_path, "V1", "2025-06-02", BASELINE_LINES)
    load("2025-06-02")
    land_partner_file(
        tmp_path, "V1", "2025-06-01", [line("T0", "99.00"), *BASELINE_LINES[1:]]
    )
    load("2025-06-01")
    assert read_changes(lake, "2025-06-02") == [("V1", "CHANGED", 1000)]
    assert values(lake["partner_files"].read(), "is_approved") == [True, True]


def test_corrupt_archive_is_reported_and_skipped_without_blocking_others(
    lake, tmp_path, raw_tables
):
    land_partner_file(
        tmp_path, "V 1", "2025-06-01", [line(f"T{n}") for n in range(30_000)]
    )
    land_partner_file(tmp_path, "V2", "2025-06-01", BASELINE_LINES)
    # Truncate the archive to simulate an interrupted upload.
    (archive,) = tmp_path.glob("data/*/vendor=V 1/*/*.gz")
    archive.write_bytes(archive.read_bytes()[:-3000])
    raw = raw_tables(partner_roster=make_roster("V 1", "V2"))
    vendors_df = raw["partner_roster"]
    listing_df = raw["landed_files"]
    partners.load_partner_day(
        lake, str(tmp_path), vendors_df, "2025-06-01", listing=listing_df
    )

    (corrupt_file,) = lake["damaged_partner_files"].read().collect()
    assert (
        corrupt_file.file_name.endswith(str(archive))
        and "end of" in corrupt_file.error.lower()
    )
    statuses = values(lake["partner_sendings"].read(), "vendor", "status")
    assert statuses == [("V 1", "HELD"), ("V2", "MERGED")]
    for table in ("partner_lines", "partner_record_journal"):
        assert values(lake[table].read(), "vendor") == ["V2"] * len(BASELINE_LINES)


def test_only_deliveries_passing_all_checks_update_history(spark, lake, tmp_path):
    snapshots = dict.fromkeys(("again", "header", "paise"), BASELINE_LINES) | {
        "rejects": [*BASELINE_LINES, line(None)]
    }
    tables = sendings(
        *((vendor, "2025-06-01", snapshot) for vendor, snapshot in snapshots.items())
    )
    tables["partner_controls"][2]["trailer_paise"] += 1
    duplicate_metadata = {
        "_file_name": "snapshot_date=2025-06-01/copy",
        "_file_loaded_at": at("2025-06-02"),
    }
    tables["partner_lines"] += [
        row | duplicate_metadata
        for row in tables["partner_lines"][: len(BASELINE_LINES)]
    ]
    listing = [
        {
            "path": path,
            "file_kind": "PARTNER",
            "source_name": vendor,
            "checksum": vendor,
            "header_line": "swapped" if vendor == "header" else HEADER,
        }
        for path, vendor in {
            (row["_file_name"], row["vendor"]) for row in tables["partner_lines"]
        }
    ]
    report_df = guarded_partner_load(
        spark, write_tables(tmp_path, landed_files=listing, **tables), lake
    )
    assert values(report_df, "vendor", "status", "opened_versions", "open_paise") == [
        ("again", "MERGED", 10, 10_000),
        ("again", "SKIPPED", 0, 10_000),
        ("header", "BAD_HEADER", 0, 0),
        ("paise", "HELD", 0, 0),
        ("rejects", "QUARANTINED", 0, 0),
    ]
    assert set(values(partners.read_partner_history(lake), "vendor")) == {"again"}


def test_file_held_for_control_total_mismatch_does_not_expire_merged_file(
    spark, lake, tmp_path
):
    tables = sendings(
        ("V1", "2025-06-01", BASELINE_LINES), ("V1", "2025-06-05", BASELINE_LINES)
    )
    tables["partner_controls"][1]["trailer_paise"] += 1
    report_df = guarded_partner_load(spark, write_tables(tmp_path, **tables), lake)
    assert values(report_df, "status") == ["HELD", "MERGED"]
    assert lake["partner_lines"].dates == [day("2025-06-01"), day("2025-06-05")]


def test_unordered_run_dates_are_loaded_oldest_first(lake, tmp_path, raw_tables):
    land_partner_file(tmp_path, "V1", "2025-06-01", BASELINE_LINES)
    land_partner_file(
        tmp_path, "V1", "2025-06-02", [line("T0", "99.00"), *BASELINE_LINES[1:]]
    )
    vendors_df = raw_tables(partner_roster=make_roster("V1"))["partner_roster"]
    partners.load_partner_days(
        lake, str(tmp_path), vendors_df, ["2025-06-02", "2025-06-01"]
    )
    assert read_changes(lake, "2025-06-02") == [("V1", "CHANGED", 9900)]


def test_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    for vendor in ("V1", "V2"):
        land_partner_file(tmp_path, vendor, "2025-06-01", BASELINE_LINES[:2])
    lines_df = read_partner_day(spark, str(tmp_path), day("2025-06-01")).lines
    assert (
        values(lines_df, "_file_row", "vendor_txn_id")
        == [(1, "T0")] * 2 + [(2, "T1")] * 2
    )
    assert (
        "hashpartitioning"
        not in lines_df._jdf.queryExecution().executedPlan().toString()
    )


def test_nightly_load_requires_run_date(load):
    with pytest.raises(ValueError):
        load(None)


def test_custom_vendor_format_is_mapped_to_standard_schema(spark, tmp_path):
    land_partner_file(tmp_path, "V1", "2025-06-01", [line('quoted, "odd"\nid')])
    folder = (
        tmp_path / "data/snapshot_date=2025-06-01/vendor=V2/sent_at=20250601T204500"
    )
    write_csv(
        folder / "own.csv.gz",
        [["Amt", "Dt", "Id"], ["1,499.50", "31/05/2025", "X1"]],
        ";",
    )
    mapping = dict.fromkeys(
        ("our_payment_ref", "our_customer_id", "our_loan_id"), "NULL"
    ) | {
        "amount_inr": "replace(amount, ',', '')",
        "txn_date": "try_to_date(dated, 'dd/MM/yyyy')",
        "line_type": "'TRANSACTION'",
        "txn_status": "'SUCCESS'",
    }
    formats = {"V2": VendorFormat(("amount", "dated", "vendor_txn_id"), mapping, ";")}
    lines_df = read_partner_day(spark, str(tmp_path), day("2025-06-01"), formats).lines
    assert values(lines_df, "vendor", "vendor_txn_id", "txn_date", "amount_inr") == [
        ("V1", 'quoted, "odd"\nid', "2025-06-01", "10.00"),
        ("V2", "X1", "2025-05-31", "1499.50"),
    ]


def test_incremental_merge_matches_full_load(spark, lake, awkward_dir):
    raw = RawTables.in_folder(spark, awkward_dir)
    files_df = partner_files.build_snapshot_approval(
        raw["partner_lines"], raw["partner_controls"]
    )
    for start_date in trailing_days(day("2025-06-29"), 8)[::4]:
        batch_df = files_df.filter(
            f"datediff(snapshot_date, '{start_date}') BETWEEN 0 AND 3"
        )
        partners.merge_files(
            lake, raw["partner_lines"], batch_df, raw["partner_roster"], start_date
        )
    expected = run_sql(load_sql_definition("partner_record_history"), awkward_dir)
    assert_same_rows(partners.read_partner_history(lake), expected)


def test_skewed_key_handling_preserves_history(spark, awkward_dir, setting):
    setting(CROWD_SETTING, 12)
    expected = run_sql(load_sql_definition("partner_record_history"), awkward_dir)
    assert_same_rows(partner_record_history(spark, awkward_dir), expected)


def test_checksum_lookup_ranks_only_listings_for_loaded_files(spark, raw_tables):
    tables = sendings(("V1", "2025-06-01", BASELINE_LINES))
    path = tables["partner_lines"][0]["_file_name"]
    listing = [{"path": f"other-{n}", "checksum": "other"} for n in range(2000)]
    listing += [
        {"path": path, "checksum": n, "landed_at": at(f"2025-06-0{n}")} for n in "12"
    ]
    raw = raw_tables(landed_files=listing, **tables)
    checksums = []
    input_dfs = raw["partner_lines"], raw["partner_controls"], raw["landed_files"]

    def collect_checksums() -> None:
        checksums.extend(values(partner_guard.file_checksums(*input_dfs), "checksum"))

    assert measure_shuffle(spark, collect_checksums).rows < 100
    assert checksums == ["2"]


def test_only_changed_records_are_versioned(lake, raw_tables, monkeypatch):
    updated_lines = [
        line("T0", "99.00"),
        *BASELINE_LINES[2:],
        line("new"),
        line("T2", "1.00"),
    ]
    raw = raw_tables(
        **sendings(
            ("V1", "2025-06-01", BASELINE_LINES), ("V1", "2025-06-02", updated_lines)
        )
    )
    lines_df = raw["partner_lines"]
    vendors_df = raw["partner_roster"]
    files_df = partner_files.build_snapshot_approval(lines_df, raw["partner_controls"])
    first_file_df = files_df.filter("snapshot_date = '2025-06-01'")
    partners.merge_files(lake, lines_df, first_file_df, vendors_df, day("2025-06-01"))
    versioned_refs = set()
    original_versions = partner_history._versions

    def spy_on_versions(observations_df, content):
        versioned_refs.update(values(observations_df, "vendor_ref"))
        return original_versions(observations_df, content)

    monkeypatch.setattr(partner_history, "_versions", spy_on_versions)
    partners.merge_files(lake, lines_df, files_df, vendors_df, day("2025-06-02"))
    assert versioned_refs == {"T0", "T1", "T2", "new"}
    assert read_changes(lake, "2025-06-02") == [
        ("V1", "CHANGED", 9900),
        ("V1", "NEW", 1000),
        ("V1", "REMOVED", 1000),
    ]


def test_large_file_is_split_for_parallel_reads(spark, lake, tmp_path):
    tables = sendings(("V1", "2025-06-01", [line(f"T{n}") for n in range(20_000)]))
    report_df = guarded_partner_load(spark, write_tables(tmp_path, **tables), lake)
    assert values(report_df, "status", "open_records") == [("MERGED", 20_000)]
    assert len(lake["partner_lines"].read().inputFiles()) > 1


def test_staged_snapshot_is_not_merged_after_earlier_merge_fails(spark, lake, tmp_path):
    updated_lines = [line("T0", "99.00"), *BASELINE_LINES[1:]]
    tables = sendings(
        ("V1", "2025-06-01", BASELINE_LINES), ("V1", "2025-06-02", updated_lines)
    )
    data_dir = write_tables(tmp_path, **tables)
    with stopped_before_publishing("partner_record_journal"):
        guarded_partner_load(spark, data_dir, lake)
    assert len(lake["partner_lines"].dates) == 2 and not lake["partner_files"].exists
    report_df = guarded_partner_load(spark, data_dir, lake)
    assert values(report_df, "opened_versions", "closed_versions") == [(1, 1), (10, 0)]
