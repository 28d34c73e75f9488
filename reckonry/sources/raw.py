"""Raw tables: unmodified source rows with their file name and load timestamp."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession

from reckonry.functions.expressions import literal
from reckonry.sources.schemas import RAW_TABLES, to_ddl, validate_schema
from reckonry.sources.topics import UNITS

_ARRIVAL_TIME_COLUMNS = (
    "_file_loaded_at",
    "_loaded_at",
    "landed_at",
    "probed_at",
    "requested_at",
)


def union_business_units(events_by_unit: Mapping[str, DataFrame]) -> DataFrame:
    """Union the events of several business units, adding a ``business_unit`` column."""
    tagged_dfs = [
        df.selectExpr(f"'{unit}' AS business_unit", "*")
        for unit, df in events_by_unit.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan only if it would leave most cores idle.

    Spark sizes tasks by bytes on disk, but JSON compresses tenfold and is costly to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


@dataclass(frozen=True)
class RawTables:
    """Access raw tables by name from any source. ``RawTables(spark, spark.table)`` uses a catalog."""

    spark: SparkSession
    read: Callable[[str], DataFrame]

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, verify: bool = False
    ) -> "RawTables":
        """Read tables from ``<folder>/<name>.parquet``, which may be a file or a directory.

        A declared schema alone would read a dropped column as nulls and ignore an added one. With
        ``verify``, the file schemas are validated against it first and schema drift raises.
        """

        def read(name: str) -> DataFrame:
            path = f"{folder}/{name}.parquet"
            columns = RAW_TABLES[name]
            if verify:
                validate_schema(
                    name, spark.read.parquet(path, mergeSchema=True).schema, columns
                )
            return spark.read.schema(to_ddl(columns)).parquet(path)

        return cls(spark, cache(read))

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def events(self, *units: str) -> DataFrame:
        """Return events for the given units (all by default), with a ``business_unit`` column."""
        return union_business_units(
            {
                unit: repartition_small_scan(self[f"{unit}_events"])
                for unit in units or UNITS
            }
        )

    def envelopes(self) -> DataFrame:
        """Return the events of all business units without payloads, for delivery checks."""
        return union_business_units(
            {unit: self[f"{unit}_events"] for unit in UNITS}
        ).drop("payload")

    def known_before(self, cutoff: datetime) -> "RawTables":
        """Return a point-in-time view that excludes rows arriving at or after ``cutoff``."""

        def read(name: str) -> DataFrame:
            arrival_column = next(
                (c for c in _ARRIVAL_TIME_COLUMNS if c in RAW_TABLES[name]), None
            )
            df = self[name]
            return (
                df.filter(f"{arrival_column} < {literal(cutoff)}")
                if arrival_column
                else df
            )

        return RawTables(self.spark, read)
