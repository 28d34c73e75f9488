"""Intermediate results, checkpointed to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from reckonry.errors import ReckonryError
from reckonry.storage.folders import TemporaryFolder

BROADCAST_LIMIT_SETTING = "spark.reckonry.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ReckonryError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reckonry-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted on application exit."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint to avoid recomputing it on reuse."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame, is_stored: bool = False) -> DataFrame:
    """Add a broadcast hint to the usually small side of a join if it fits the size limit.

    Otherwise the join shuffles as usual. Unless ``is_stored``, the input is materialized first.
    """
    rows = rows if is_stored else materialize(rows)
    return broadcast(rows) if fits_broadcast_limit(rows) else rows


def fits_broadcast_limit(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast limit. This scans the data."""
    row_size_expr = " + ".join(
        _estimated_size_expr(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    size_bytes = rows.selectExpr(f"coalesce(sum({row_size_expr}), 0)").first()[0]
    limit = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return size_bytes <= int(limit)


def _estimated_size_expr(column: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimated_size_expr(f"{column}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size = _estimated_size_expr("element", data_type.elementType)
        return f"coalesce(aggregate({column}, 16L, (total, element) -> total + {element_size}), 8)"
    return "8L"
