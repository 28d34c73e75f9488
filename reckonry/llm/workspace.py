"""Intermediate tables stored in the cluster's shared directory so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from typing import Self

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reckonry.storage.folders import TemporaryFolder
from reckonry.storage.scratch import broadcast_if_small, get_checkpoint_dir

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 4_000_000


class Workspace:
    """Context manager that stores an operator's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        self._numbers = count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, truncating its lineage."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        with _limit_arrow_batch_size(rows.sparkSession):
            rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Materialize the smaller side of a join and broadcast it if its measured size allows.

        Otherwise it feeds the join directly from its own shuffle, so Spark can split skewed keys.
        """
        return broadcast_if_small(self.store(rows), is_stored=True)


def persist_for_application(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for the application's lifetime, so lazy results can read it."""
    return Workspace(rows.sparkSession).store(rows)


def persist_lookup_for_application(rows: DataFrame) -> DataFrame:
    """Like ``Workspace.lookup``, but retain the data so an operator's lazy result can read it."""
    return Workspace(rows.sparkSession).lookup(rows)


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on executor disks for the duration of a ``with`` block.

    This is cheaper than Parquet for arrays. Lineage is kept, so Spark can recompute partitions
    after an executor is lost.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at a few megabytes, unless the session already sets a limit.

    The JVM and Python each hold several copies of a batch, which can reach 64 MB by default.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_SETTING)
