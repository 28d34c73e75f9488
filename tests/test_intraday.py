"""Tests for the 15-minute intraday cycle and the full rebuild that validates its output."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reckonry.errors import CheckFailed, SchemaDrift
from reckonry.jobs import intraday, recovery, retention
from reckonry.plans.state import intraday_cycle
from reckonry.storage.lake import Lake
from tests.builders import at, event, installment, make_loan_state, values, write_tables
from tests.faults import stopped_before_publishing

ACTIVE = make_loan_state(installment("2025-07-15"))
FIRST_RUN = at("2025-06-01 10:00")
SECOND_RUN = at("2025-06-01 12:00")


def read_exported_rows(lake: Lake) -> list[tuple]:
    exports = lake.spark.read.json(lake.path("exports", "app_profiles"))
    return values(exports, "customer_id", "change_type", "active_loans")


@pytest.mark.parametrize("unpublished", ["loans_current", "customer_loan_summary"])
def test_next_cycle_recovers_from_interrupted_run(
    lake, raw_tables, caplog, unpublished
):
    initial_events = [
        event("handed over", 1, "2025-06-01 08:00", customer="former", state=ACTIVE),
        event("unchanged", 1, "2025-06-01 08:00", customer="same", state=ACTIVE),
        event("repaid", 1, FIRST_RUN, customer="payer", state=ACTIVE),
    ]
    new_events = [
        event("slow to commit", 1, "2025-06-01 09:45", customer="slow", state=ACTIVE),
        event("handed over", 2, SECOND_RUN, customer="heir", state=ACTIVE),
        event("unchanged", 2, SECOND_RUN, customer="same", state=ACTIVE),
        event("repaid", 2, SECOND_RUN, customer="payer", occurred_at=at("2020-01-01")),
    ]
    intraday.run_cycle(lake, raw_tables(lending_events=initial_events), FIRST_RUN)
    raw = raw_tables(lending_events=initial_events + new_events)
    with stopped_before_publishing(unpublished):
        intraday.run_cycle(lake, raw, SECOND_RUN)
    retention.fold(lake)
    intraday.run_cycle(lake, raw, SECOND_RUN)

    expected_counts = [("heir", 1), ("payer", 0), ("same", 1), ("slow", 1)]
    for table in ("customer_loan_summary", "app_customer_profile"):
        assert (
            values(lake[table].read(), "customer_id", "active_loans") == expected_counts
        )
    assert lake["loan_event_history"].read().count() == 7
    assert lake["loan_installments"].read().count() == 3
    first_pushes = [
        (name, "NEW", 1) for name in ("former", "heir", "payer", "same", "slow")
    ]
    assert read_exported_rows(lake) == sorted([*first_pushes, ("payer", "CHANGED", 0)])
    freshness = dict(values(lake["source_freshness"].read(), "business_unit", "status"))
    assert (freshness["lending"], freshness["recharge"]) == ("PASS", "ERROR")
    assert "no recent events" in caplog.text


def test_push_is_not_recorded_when_export_fails(lake, raw_tables):
    raw = raw_tables(lending_events=[event("L1", state=ACTIVE)])
    blocking_file = Path(lake.path("exports"))
    blocking_file.parent.mkdir()
    blocking_file.write_text("a file where the export folder should be")
    with pytest.raises(Exception, match="exports"):
        intraday.run_cycle(lake, raw, FIRST_RUN)
    assert not lake["pushed_profiles"].exists and not lake["source_freshness"].exists


def test_unrecorded_push_is_corrected_by_next_cycle(lake, raw_tables):
    events = [event("L1", 1, FIRST_RUN, state=ACTIVE), event("L1", 2, SECOND_RUN)]
    raw = raw_tables(lending_events=events)
    with stopped_before_publishing("pushed_profiles"):
        intraday.run_cycle(lake, raw, FIRST_RUN)
    intraday.run_cycle(lake, raw, SECOND_RUN)
    pushes = lake.spark.read.json(lake.path("exports", "app_profiles"))
    actual = values(pushes, "push", "customer_id", "change_type", "active_loans")
    assert actual == [(1, "C1", "NEW", 1), (2, "C1", "CHANGED", 0)]


def test_schema_drift_in_raw_table_fails_run(spark, tmp_path):
    data_dir = write_tables(tmp_path, lending_events=[event("L1")])
    path = tmp_path / "lending_events.parquet"
    pq.write_table(pq.read_table(path).drop_columns("sequence"), path)
    with pytest.raises(SchemaDrift, match="sequence"):
        intraday_cycle(spark, data_dir)


def test_rebuild_validation_detects_table_mismatch(spark, lake, raw_tables):
    existing_lake = Lake.temporary(spark)
    for target, status in ((lake, "ACTIVE"), (existing_lake, "CLOSED")):
        raw = raw_tables(
            lending_events=[event("L1", state={"status": status}, kafka_offset=1)]
        )
        recovery.rebuild(target, raw.events("lending"))
    with pytest.raises(CheckFailed, match="loans_current"):
        recovery.validate_rebuild(lake, existing_lake)
