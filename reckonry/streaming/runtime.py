"""Helpers for reading event streams and running checkpointed, restartable queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reckonry.sources.raw import union_business_units
from reckonry.sources.schemas import EVENTS, to_ddl
from reckonry.storage.lake import Lake


def read_event_stream(
    spark: SparkSession, paths_by_unit: Mapping[str, str], **options: str
) -> DataFrame:
    """Stream messages from each unit's folder of Parquet files, oldest file first."""
    reader = spark.readStream.schema(to_ddl(EVENTS)).options(
        recursiveFileLookup="true", **options
    )
    return union_business_units(
        {unit: reader.parquet(path) for unit, path in paths_by_unit.items()}
    )


def build_checkpointed_writer(
    df: DataFrame, lake: Lake, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints to the lake under ``name``.

    It triggers on an interval such as ``"5 minutes"``, or uses ``availableNow`` if none is given.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = lake.path("checkpoints", name)
    return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def start_foreach_batch(
    df: DataFrame,
    lake: Lake,
    name: str,
    trigger_interval: str | None,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per micro-batch, replaying any interrupted one."""
    return (
        build_checkpointed_writer(df, lake, name, trigger_interval)
        .outputMode("update")
        .foreachBatch(write_batch)
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, the others are stopped too."""
    try:
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
