"""Sharding by extendible hashing, using only built-in Spark expressions.

A bucket holds the rows whose hash starts with its ``prefix`` of ``depth`` bits. A bucket splits on
the next bit only if it exceeds the byte limit, so as the corpus grows, only rows in overflowing
shards are reassigned. Each pass builds one directory page, which resolves several more hash bits.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from reckonry.functions.expressions import named_columns
from reckonry.llm.corpus import text_or_empty, unpack_rows
from reckonry.llm.workspace import Workspace, persist_lookup_for_application

SHARD_BYTES = 64 * 1024 * 1024
_HASH_BITS = 62
_MAX_BITS_PER_PAGE = 12


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Hash documents on ``key_columns`` into shards of at most ``max_bytes`` of text.

    Adds ``n_bytes``, ``key_hash``, and the shard's ``depth``, ``prefix``, ``shard_bytes`` and
    ``shard_id``, which is the prefix with a leading 1 bit.

    Null text counts as 0 bytes, and null is a valid key. Rows with the same key, including
    duplicates, share a shard. If a single key exceeds the limit, as one very long text may, it
    gets its own shard, flagged ``oversized``. Other columns pass through unless their names collide
    with the added columns. Empty input produces an empty result.
    """
    if max_bytes < 1:
        raise ValueError("a shard needs room for at least one byte")
    rows = docs.select(
        struct("*").alias("row"),
        shiftrightunsigned(xxhash64(*key_columns), 64 - _HASH_BITS).alias("key_hash"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        lit(None).alias("shard"),
    )
    for depth, page in _build_directory(rows.select("key_hash", "n_bytes"), max_bytes):
        entries = page.filter("bucket IS NOT NULL").select("cell", "bucket")
        rows = (
            rows.withColumn("cell", _hash_prefix(depth))
            .join(entries, "cell", "left")
            .withColumn("shard", coalesce("shard", "bucket"))
            .drop("cell", "bucket")
        )
    return unpack_rows(
        rows,
        n_bytes="n_bytes",
        key_hash="key_hash",
        shard_id="shiftleft(1L, shard.depth) + shard.prefix",
        depth="shard.depth",
        prefix="shard.prefix",
        shard_bytes="shard.n_bytes",
        oversized=f"shard.n_bytes > {max_bytes}",
    )


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = SHARD_BYTES,
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write ``assign_shards`` output as one Parquet file per shard and return the written rows.

    The path must not exist. Each shard is a ``shard_id=N`` partition sorted by key hash. The
    ``_directory`` table lists the shards and is written last, so it is also a completion marker.
    """
    spark = docs.sparkSession
    assigned = assign_shards(docs, max_bytes, key_columns)
    by_shard = assigned.repartition("shard_id").sortWithinPartitions(
        "shard_id", "key_hash"
    )
    by_shard.write.partitionBy("shard_id").parquet(path)
    written = spark.read.schema(assigned.schema).parquet(path)
    shards = written.groupBy("shard_id", "depth", "prefix", "shard_bytes", "oversized")
    shards.agg(count("*").alias("n_documents")).write.parquet(f"{path}/_directory")
    return written


def _hash_prefix(depth: int) -> Column:
    return shiftright("key_hash", _HASH_BITS - depth)


def _build_directory(sizes: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Return the directory pages, each paired with the number of hash bits that index it."""
    pages, depth = [], 0
    with Workspace(sizes.sparkSession) as workspace:
        sizes = workspace.store(sizes)
        largest_cell_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
        while largest_cell_bytes is not None:
            page_bits = min(
                (largest_cell_bytes // max_bytes).bit_length() + 1, _MAX_BITS_PER_PAGE
            )
            prev_depth, depth = depth, min(depth + page_bits, _HASH_BITS)
            sizes = sizes.withColumn("cell", _hash_prefix(depth))
            page = persist_lookup_for_application(
                _build_directory_page(sizes, prev_depth, depth, max_bytes)
            )
            pages.append((depth, page))
            overflow_cells = page.filter("bucket IS NULL")
            largest_cell_bytes = overflow_cells.agg(F.max("cell_bytes")).first()[0]
            sizes = sizes.join(overflow_cells, "cell", "left_semi")
    return pages


def _build_directory_page(
    sizes: DataFrame, prev_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each ``depth``-bit prefix (cell) to its shallowest bucket that needs no split, if any.

    Each task pre-aggregates rows per cell, and a bucket spans a bounded number of cells.
    """
    cells = sizes.groupBy("cell").agg(
        *named_columns(
            cell_bytes="sum(n_bytes)", lowest="min(key_hash)", highest="max(key_hash)"
        )
    )
    ancestors = cells.selectExpr(
        "*", f"explode(sequence({prev_depth}, {depth})) AS depth"
    ).withColumn("prefix", expr(f"shiftright(cell, {depth} - depth)"))
    bucket_window = Window.partitionBy("depth", "prefix")
    n_bytes = F.sum("cell_bytes").over(bucket_window)
    has_one_key = F.min("lowest").over(bucket_window) == F.max("highest").over(
        bucket_window
    )
    leaf_bucket = when(
        (n_bytes <= max_bytes) | has_one_key,
        struct("depth", "prefix", n_bytes.alias("n_bytes")),
    )
    return (
        ancestors.withColumn("bucket", leaf_bucket)
        .groupBy("cell", "cell_bytes")
        .agg(F.min("bucket").alias("bucket"))
    )
