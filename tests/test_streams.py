"""Tests that streaming output matches batch output, even after a failure between two writes."""

from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from reckonry.jobs import raw_events
from reckonry.operators import delivery, entities, events, movements
from reckonry.sources.raw import RawTables
from reckonry.streaming import raw_sink, tables
from reckonry.streaming.runtime import read_event_stream, await_queries
from tests.builders import at, day, event, values, write_table
from tests.faults import stopped_before_publishing
from tests.oracle import assert_same_rows


def first_copies(messages):
    deduplicated_df = events.distinct_events(events.stage_events(messages))
    return deduplicated_df.select(*tables.DISTINCT_EVENT_COLUMNS, "loaded_at")


STREAM_BATCH_PAIRS = {
    "distinct_events": (tables.keep_distinct_events, first_copies),
    "latest_state": (tables.keep_latest_state, entities.latest_statuses),
    "loans_current": (
        tables.keep_loans,
        partial(entities.current_state, entities.LOAN),
    ),
    "hourly_counts": (tables.keep_hourly_counts, delivery.arrivals_per_hour),
    "money_totals": (
        tables.keep_money_totals,
        lambda messages: movements.compute_daily_totals(
            movements.money_movements(messages)
        ),
    ),
}


@pytest.mark.parametrize("table", STREAM_BATCH_PAIRS)
def test_stream_matches_batch_after_failure_recovery(
    spark, lake, tmp_path, awkward_dir, table
):
    start_query, batch_transform = STREAM_BATCH_PAIRS[table]
    rows = pq.read_table(f"{awkward_dir}/lending_events.parquet").to_pylist()
    cutoff = at("2025-06-22")
    input_dir = tmp_path / "inbox"

    def run_stream() -> None:
        await_queries(
            start_query(lake, read_event_stream(spark, {"lending": str(input_dir)}))
        )

    earlier_rows = [row for row in rows if row["_loaded_at"] < cutoff]
    write_table(input_dir / "1.parquet", "lending_events", earlier_rows)
    run_stream()
    later_rows = [row for row in rows if row["_loaded_at"] >= cutoff]
    write_table(input_dir / "2.parquet", "lending_events", later_rows)
    with stopped_before_publishing(table):
        run_stream()
    run_stream()
    all_events_df = RawTables.in_folder(spark, awkward_dir).events("lending")
    assert_same_rows(lake[table].read(), batch_transform(all_events_df))


def test_latest_state_is_independent_of_arrival_order(
    spark, lake, tmp_path, awkward_dir
):
    rows = pq.read_table(f"{awkward_dir}/lending_events.parquet").to_pylist()
    rows += rows[::5]
    Random(7).shuffle(rows)
    for n in range(3):
        write_table(tmp_path / "inbox" / f"{n}.parquet", "lending_events", rows[n::3])
    stream = read_event_stream(
        spark, {"lending": str(tmp_path / "inbox")}, maxFilesPerTrigger="1"
    )
    await_queries(tables.keep_latest_state(lake, stream))
    all_events_df = RawTables.in_folder(spark, awkward_dir).events("lending")
    assert lake["latest_state"].batch == 3
    assert_same_rows(
        lake["latest_state"].read(), entities.latest_statuses(all_events_df)
    )


def test_landing_sink_partitions_by_arrival_time_and_feeds_raw_load(
    spark, lake, tmp_path
):
    def land_messages(file_name: str, *rows: dict) -> None:
        write_table(tmp_path / "inbox" / file_name, "lending_events", list(rows))
        stream = read_event_stream(spark, {"lending": str(tmp_path / "inbox")})
        await_queries(*raw_sink.start_landing_sinks(lake, "lending", stream))

    late_arrival = {"kafka_ts": at("2025-06-29 18:40"), "occurred_at": at("2025-01-01")}
    land_messages(
        "1.parquet",
        event("L1", **late_arrival),
        event("L2", payload=" ", **late_arrival),
    )
    land_messages("2.parquet", event("L1", **late_arrival))
    hourly_counts_df = raw_sink.count_landed_per_hour(lake, "lending")
    assert hourly_counts_df.collect() == [
        ("lending.loan.events", day("2025-06-30"), 0, 2, 1, 1)
    ]

    partition_dir = next(Path(lake.path("landing")).glob("*/*/*/ingest_hour=0"))
    (partition_dir / "left-by-a-lost-task.parquet").write_text("made up: half a file")
    raw_events.load_event_files(lake, lake.path("landing"), "2025-06-30")
    assert (
        values(raw_events.read_loaded_events(lake), "topic")
        == ["lending.loan.events"] * 2
    )
