"""Append-only Parquet landing sinks for a business unit's event stream.

Data is partitioned by ingestion time, never by event time. A late event therefore lands in a
partition that the next load reads, and completed hourly partitions are immutable.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reckonry.functions.business_days import ist_day, utc_to_ist
from reckonry.functions.expressions import named_columns
from reckonry.operators.events import filter_readable, unreadable, parse_error_expr
from reckonry.operators.groups import union_by_name
from reckonry.sources.schemas import ENVELOPE, to_ddl
from reckonry.storage.lake import Lake
from reckonry.streaming.runtime import build_checkpointed_writer

_PARTITION_COLUMNS = ["topic", "ingest_date", "ingest_hour"]
_LANDING_SCHEMA = ENVELOPE | {"ingest_date": "date", "ingest_hour": "int"}


def start_landing_sinks(
    lake: Lake, unit: str, messages: DataFrame, trigger_interval: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the unit's two exactly-once file sinks: ``landing`` and ``landing_dead_letters``."""
    landing_df = messages.selectExpr(
        *ENVELOPE,
        f"{ist_day('kafka_ts')} AS ingest_date",
        f"hour({utc_to_ist('kafka_ts')}) AS ingest_hour",
    )
    num_partitions = int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning keeps a low-volume hour in one file and splits a busy one across tasks.
    valid_df = filter_readable(
        landing_df.repartitionByRange(
            num_partitions, "topic", "kafka_ts", "kafka_offset"
        )
    )
    dead_letters_df = unreadable(landing_df).selectExpr(
        "*", f"{parse_error_expr('payload')} AS error"
    )
    return (
        build_checkpointed_writer(valid_df, lake, f"landing_{unit}", trigger_interval)
        .partitionBy(*_PARTITION_COLUMNS)
        .start(lake.path("landing", unit), "parquet"),
        build_checkpointed_writer(
            dead_letters_df, lake, f"landing_dead_letters_{unit}", trigger_interval
        ).start(lake.path("landing_dead_letters", unit), "parquet"),
    )


def count_landed_per_hour(lake: Lake, unit: str) -> DataFrame:
    """Count the unit's landed records, events and dead letters per topic and ingestion hour."""
    reader = lake.spark.read.schema(to_ddl(_LANDING_SCHEMA))
    landed_df = union_by_name(
        reader.parquet(lake.path("landing", unit)).select(
            *_PARTITION_COLUMNS, "event_id"
        ),
        reader.parquet(lake.path("landing_dead_letters", unit)).selectExpr(
            *_PARTITION_COLUMNS, "1 AS dead"
        ),
    )
    return landed_df.groupBy(*_PARTITION_COLUMNS).agg(
        *named_columns(
            records="count_if(dead IS NULL)",
            events="count(DISTINCT event_id)",
            dead_letters="count(dead)",
        )
    )
