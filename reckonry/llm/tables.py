"""Readers for the corpus tables in a folder: documents, labels, benchmark and conversations."""

from pyspark.sql import DataFrame, SparkSession

from reckonry.storage.folders import Folder

HOLDOUT_PREDICATE = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)"
_SMALL_FILE_BYTES = 64 * 1024 * 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, repartitioning a single small file to use all cores."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    size = Folder(spark, folder).file_size(f"{name}.parquet")
    is_small_file = size is not None and size < _SMALL_FILE_BYTES
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_small_file else df
    )


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels as ``doc_id`` and ``label``, excluding the 20% holdout set."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return labels.filter(f"NOT {HOLDOUT_PREDICATE}").selectExpr(
        "doc_id", "quality AS label"
    )
