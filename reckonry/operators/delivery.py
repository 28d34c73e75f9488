"""Ingestion completeness and latency checks on files, Kafka offsets and load times."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from reckonry.functions.business_days import (
    ist_day,
    utc_to_ist,
    floor_to_quarter_hour,
    seconds_between,
)
from reckonry.functions.expressions import between, literal, named_columns, total
from reckonry.functions.parsing import (
    extract_partition_date,
    extract_partition_value,
    matches_pattern,
)
from reckonry.operators.events import first_copies, with_readable_flag
from reckonry.operators.groups import (
    first_per_key,
    union_by_name,
    with_first_among_duplicates,
)
from reckonry.sources.topics import UNITS
from reckonry.storage.scratch import broadcast_if_small, materialize

LOAD_DEADLINE = timedelta(minutes=30)
ALLOWED_LATENESS_SECONDS = 3600
FRESHNESS_WARN_SECONDS = 1800
FRESHNESS_ERROR_SECONDS = 3600

_OFFSETS_PER_BLOCK = 65_536
_QUANTILE_ACCURACY = 10_000
_KAFKA_PARTITION_KEY = ["business_unit", "topic", "kafka_partition"]
_UNIT_HOUR_KEY = ["business_unit", "ingest_date", "ingest_hour"]


def build_unit_spine(spark: SparkSession) -> DataFrame:
    """Return one row per business unit, so units with no data are still reported."""
    units = ", ".join(map(literal, UNITS))
    return spark.sql(f"SELECT explode(array({units})) AS business_unit")


def _get_latest_listings(listing: DataFrame) -> DataFrame:
    return first_per_key(listing, ["path"], "landed_at DESC")


def count_rows_per_file(*tables: DataFrame) -> DataFrame:
    """Count ``loaded_rows`` per source file ``path`` across the raw tables."""
    paths = union_by_name(*(df.selectExpr("_file_name AS path") for df in tables))
    return paths.groupBy("path").agg(*named_columns(loaded_rows="count(*)"))


def file_ledger(listing: DataFrame, row_counts: DataFrame, now: datetime) -> DataFrame:
    """Classify each landed file as DUPLICATE, LOADED, OVERDUE or PENDING.

    ``row_counts`` is the output of `count_rows_per_file`.
    """
    latest_listings = materialize(_get_latest_listings(listing).drop("header_line"))
    files = with_first_among_duplicates(
        latest_listings, ["checksum"], ["landed_at", "path"]
    )
    return files.join(row_counts, "path", "left").selectExpr(
        "path",
        "file_kind",
        "source_name",
        "checksum",
        "landed_at",
        "coalesce(loaded_rows, 0) AS loaded_rows",
        "nullif(first_path, path) AS duplicate_of",
        f"""CASE WHEN first_path != path THEN 'DUPLICATE'
                 WHEN loaded_rows > 0 THEN 'LOADED'
                 WHEN landed_at < {literal(now - LOAD_DEADLINE)} THEN 'OVERDUE'
                 ELSE 'PENDING' END AS status""",
    )


def classify_file_outcomes(
    messages: DataFrame, corrupt_files: DataFrame, listing: DataFrame
) -> DataFrame:
    """Classify each event file as UNREADABLE, COUNT_DIFFERS or LOADED, with its row counts.

    COUNT_DIFFERS means the record count does not match the listing. ``messages`` must include
    ``is_readable``; ``corrupt_files`` has ``business_unit``, ``file_name`` and ``error``.
    """
    file_keys = ["business_unit", "file_name"]
    actual_counts = messages.groupBy(
        "business_unit", *named_columns(file_name="_file_name")
    ).agg(*named_columns(records="count(*)", readable="count_if(is_readable)"))
    listed_counts = (
        _get_latest_listings(listing)
        .filter("file_kind = 'EVENTS'")
        .selectExpr("source_name AS business_unit", "path AS file_name", "record_count")
    )
    status_expr = """CASE WHEN records IS NULL THEN 'UNREADABLE'
                     WHEN records != record_count THEN 'COUNT_DIFFERS' ELSE 'LOADED' END"""
    return (
        union_by_name(actual_counts, corrupt_files)
        .join(listed_counts, file_keys, "left")
        .selectExpr(
            *file_keys,
            "record_count AS listed_records",
            f"{status_expr} AS status",
            "if(status = 'LOADED', readable, 0) AS loaded_rows",
            "if(status = 'LOADED', records - readable, 0) AS dead_letters",
            "error",
        )
    )


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Return contiguous offset ranges (``lowest`` to ``highest``) and when each first offset arrived.

    A Kafka partition is too large for one task, so ranges are split at fixed block boundaries.
    """
    block_expr = f"kafka_offset div {_OFFSETS_PER_BLOCK}"
    block_window = (
        f"PARTITION BY {', '.join(_KAFKA_PARTITION_KEY)}, block ORDER BY kafka_offset"
    )
    return (
        messages.groupBy(
            *_KAFKA_PARTITION_KEY, "kafka_offset", *named_columns(block=block_expr)
        )
        .agg(*named_columns(arrival="min(kafka_ts)"))
        .selectExpr("*", f"kafka_offset - row_number() OVER ({block_window}) AS run")
        .groupBy(*_KAFKA_PARTITION_KEY, "block", "run")
        .agg(
            *named_columns(
                lowest="min(kafka_offset)",
                highest="max(kafka_offset)",
                arrival="min_by(arrival, kafka_offset)",
            )
        )
        .drop("block", "run")
    )


def find_gaps_between_ranges(ranges: DataFrame) -> DataFrame:
    """Find the gaps between ranges from `offset_ranges`. Input ranges may overlap."""
    prev_max_offset = (
        f"max(highest) OVER (PARTITION BY {', '.join(_KAFKA_PARTITION_KEY)} ORDER BY lowest, arrival "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        ranges.selectExpr("*", f"{prev_max_offset} + 1 AS first_missing")
        .filter("first_missing < lowest")
        .selectExpr(
            *_KAFKA_PARTITION_KEY,
            "first_missing",
            "lowest - 1 AS last_missing",
            "lowest - first_missing AS missing_offsets",
            "arrival AS resumed_at",
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find all offset gaps, which indicate messages lost between the broker and the data lake."""
    return find_gaps_between_ranges(offset_ranges(messages))


def find_offset_gaps_in_period(
    messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return ``resumed_at`` for the `offset_gaps` in a period, without shuffling other periods.

    A gap ends at an offset if and only if the previous offset is missing and a lower one exists.
    Besides the period's own range, only the preceding offset and the partition minimum are needed.
    """
    period_filter = f"FILTER (WHERE {between('kafka_ts', start, end)})"
    offset_bounds = messages.groupBy(*_KAFKA_PARTITION_KEY).agg(
        *named_columns(
            lowest_ever="min(kafka_offset)",
            first_needed=f"min(kafka_offset) {period_filter} - 1",
            last_needed=f"max(kafka_offset) {period_filter}",
        )
    )
    relevant_messages = messages.join(
        broadcast_if_small(offset_bounds), _KAFKA_PARTITION_KEY
    ).filter(
        "kafka_offset = lowest_ever OR kafka_offset BETWEEN first_needed AND last_needed"
    )
    gaps = offset_gaps(relevant_messages).filter(between("resumed_at", start, end))
    return gaps.select(*_KAFKA_PARTITION_KEY, "resumed_at")


def _select_with_ingest_hour(messages: DataFrame, *measures: str) -> DataFrame:
    return messages.selectExpr(
        "business_unit",
        f"{ist_day('kafka_ts')} AS ingest_date",
        f"hour({utc_to_ist('kafka_ts')}) AS ingest_hour",
        *measures,
    )


def _aggregate_hourly_counts(
    listing: DataFrame, messages: DataFrame, *extra_counts: DataFrame
) -> DataFrame:
    hour_expr = extract_partition_value("path", "ingest_hour")
    listed_counts = (
        _get_latest_listings(listing)
        .filter(
            f"file_kind = 'EVENTS' AND {matches_pattern(hour_expr, '[01]?[0-9]|2[0-3]')}"
        )
        .selectExpr(
            "source_name AS business_unit",
            f"{extract_partition_date('path', 'ingest_date')} AS ingest_date",
            f"try_cast({hour_expr} AS INT) AS ingest_hour",
            "record_count AS listed_records",
        )
    )
    counts = union_by_name(
        listed_counts,
        _select_with_ingest_hour(messages, "1L AS loaded_rows"),
        *extra_counts,
    )
    return (
        counts.groupBy(*_UNIT_HOUR_KEY)
        .agg(
            *named_columns(
                **{
                    name: total(name)
                    for name in counts.columns
                    if name not in _UNIT_HOUR_KEY
                }
            )
        )
        .filter("ingest_date IS NOT NULL")
        .selectExpr("*", "listed_records = loaded_rows AS is_match")
    )


def reconcile_load_counts(listing: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare landed record counts with loaded row counts per business unit and ingest hour."""
    return _aggregate_hourly_counts(listing, messages)


def hop_counts(listing: DataFrame, messages: DataFrame) -> DataFrame:
    """Extend `reconcile_load_counts` with counts of unreadable, duplicate and retained rows."""
    # Give each unreadable row a unique key, so a single deduplication pass retains all of them
    # along with the first copy of each event.
    unreadable_key = "if(is_readable, NULL, concat_ws('|', _loaded_at, _file_row, _file_name)) AS flaw"
    deduplicated = first_copies(
        with_readable_flag(messages).selectExpr("*", unreadable_key),
        ["business_unit", "flaw"],
    )
    outcome_counts = _select_with_ingest_hour(
        deduplicated,
        "bigint(flaw IS NOT NULL) AS unreadable_rows",
        "bigint(flaw IS NULL) AS kept_events",
    )
    return _aggregate_hourly_counts(listing, messages, outcome_counts).selectExpr(
        "* EXCEPT (kept_events, is_match)",
        "loaded_rows - unreadable_rows - kept_events AS repeated_rows",
        "kept_events",
        "is_match",
    )


def arrivals_per_hour(messages: DataFrame) -> DataFrame:
    """Count total and late messages per topic and IST arrival hour. Also supports streaming."""
    is_late = f"kafka_ts > occurred_at + INTERVAL {ALLOWED_LATENESS_SECONDS} SECONDS"
    hourly_window = window("kafka_ts", "1 hour", startTime="30 minutes")
    return (
        messages.groupBy("business_unit", "topic", hourly_window)
        .agg(*named_columns(messages="count(*)", late_messages=f"count_if({is_late})"))
        .selectExpr(
            "business_unit",
            "topic",
            "window.start AS hour_start",
            "messages",
            "late_messages",
        )
    )


def freshness(messages: DataFrame, now: datetime) -> DataFrame:
    """Rate each unit's data freshness as of ``now`` as PASS, WARN or ERROR to detect stalled loads."""
    loaded_messages = messages.filter(f"_loaded_at <= {literal(now)}")
    return (
        union_by_name(build_unit_spine(messages.sparkSession), loaded_messages)
        .groupBy("business_unit")
        .agg(
            *named_columns(data_as_of="max(_loaded_at)", newest_arrival="max(kafka_ts)")
        )
        .selectExpr(
            "*", f"bigint({seconds_between('data_as_of', literal(now))}) AS age_seconds"
        )
        .selectExpr(
            "*",
            f"""CASE WHEN age_seconds <= {FRESHNESS_WARN_SECONDS} THEN 'PASS'
                     WHEN age_seconds <= {FRESHNESS_ERROR_SECONDS} THEN 'WARN'
                     ELSE 'ERROR' END AS status""",
        )
    )


def run_manifest(messages: DataFrame, code_version: str) -> DataFrame:
    """Summarize the input range of each 15-minute load per business unit."""
    return (
        messages.groupBy(
            *named_columns(run_start=floor_to_quarter_hour("_loaded_at")),
            "business_unit",
        )
        .agg(
            *named_columns(
                input_files="count(DISTINCT _file_name)",
                input_rows="count(*)",
                first_arrival="min(kafka_ts)",
                last_arrival="max(kafka_ts)",
                data_as_of="max(_loaded_at)",
            )
        )
        .selectExpr(
            "*",
            "'load-' || replace(string(run_start), ' ', 'T') || 'Z' AS run_id",
            f"{literal(code_version)} AS code_version",
        )
    )


def lateness_profile(messages: DataFrame) -> DataFrame:
    """Summarize latency from event time to first arrival per topic. Quantiles are approximate."""
    latency_ms_expr = (
        f"bigint(floor({seconds_between('occurred_at', 'kafka_ts')} * 1000))"
    )
    quantiles = (
        f"percentile_approx(late_ms, array(0.5, 0.99, 0.999), {_QUANTILE_ACCURACY})"
    )
    return (
        first_per_key(
            messages, ["event_id", "business_unit", "topic"], "kafka_ts, occurred_at"
        )
        .selectExpr("*", f"{latency_ms_expr} AS late_ms")
        .groupBy("business_unit", "topic")
        .agg(
            *named_columns(
                events="count(*)",
                events_over_1h=f"count_if(late_ms > {ALLOWED_LATENESS_SECONDS * 1000})",
                max_ms="max(late_ms)",
                p50_ms=f"{quantiles}[0]",
                p99_ms=f"{quantiles}[1]",
                p999_ms=f"{quantiles}[2]",
            )
        )
    )


def compute_batch_boundaries(messages: DataFrame, num_batches: int) -> list[datetime]:
    """Return load times that split messages into roughly equal batches, ending at the latest load."""
    percentiles = ", ".join(f"{n / num_batches}D" for n in range(1, num_batches + 1))
    boundaries, max_loaded_at = messages.selectExpr(
        f"percentile_approx(_loaded_at, array({percentiles}), 100)", "max(_loaded_at)"
    ).first()
    return (
        [*boundaries[:-1], max_loaded_at]
        if max_loaded_at
        else [datetime(1970, 1, 1)] * num_batches
    )


def filter_by_load_time(
    messages: DataFrame, after: datetime, until: datetime
) -> DataFrame:
    """Return messages loaded between ``after`` (exclusive) and ``until`` (inclusive)."""
    return messages.filter(
        f"_loaded_at > {literal(after)} AND _loaded_at <= {literal(until)}"
    )


def split_into_batches(
    messages: DataFrame, boundaries: Sequence[datetime]
) -> list[DataFrame]:
    """Split messages at the load times from `compute_batch_boundaries`, oldest batch first."""
    return [
        filter_by_load_time(messages, *interval)
        for interval in pairwise([datetime.min, *boundaries])
    ]
