"""Skew-tolerant deduplication, joins and windows. A single key may hold a third of all rows."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from reckonry.functions.business_days import month_ends
from reckonry.functions.expressions import literal, named_columns, is_in
from reckonry.storage.scratch import (
    broadcast_if_small,
    fits_broadcast_limit,
    materialize,
)

CROWD_SETTING = "spark.reckonry.crowdedKeyRows"
_DEFAULT_CROWD = 50_000
_KEY_SLOTS = 4096
# Bloom filter size in 64-bit words, giving a 1% false positive rate at 12 million keys.
_BLOOM_WORDS = 2**21

Measure = tuple[Literal["sum", "min"], str]
_WITH_EARLIER_RANGES = {
    "sum": "{0} + coalesce(_earlier_{0}, 0)",
    "min": "least({0}, _earlier_{0})",
}


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row for each key according to a SQL sort order.

    Spark also applies this top-1 limit before the shuffle, so each map task emits only one row
    per key, regardless of skew.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a unique key and possible duplicates, without shuffling either.

    Only key hashes are counted, and duplicate hashes are broadcast as a bounded-size Bloom filter.
    False positives may put unique keys among the candidates. The input is scanned three times.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    duplicate_hashes = (
        df.groupBy(*named_columns(_digest=hash_expr))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    bloom = broadcast(_build_bloom_filter(duplicate_hashes))
    might_contain = _bloom_might_contain([hash_expr])
    return df.join(bloom, might_contain, "left_anti"), df.join(
        bloom, might_contain, "left_semi"
    )


def prefilter_max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Prefilter to rows with the maximum ``column`` per key, without sorting or shuffling them.

    Only keys and values are aggregated, and the maxima are broadcast as a bounded-size Bloom
    filter, so the result may include a few false positives. The input is scanned twice.
    """
    max_per_key = df.groupBy(*keys).agg(F.max(column).alias(column))
    bloom = broadcast(materialize(_build_bloom_filter(max_per_key)))
    return df.join(bloom, _bloom_might_contain(max_per_key.columns), "left_semi")


def with_first_among_duplicates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep all rows, annotating duplicates with the sort values of their key's first row.

    Adds ``first_<column>`` for each ``order`` column, null where the key is unique or null.
    Duplicate keys are aggregated and joined back to avoid gathering a key's rows in one task.
    """
    _, candidates = split_duplicate_candidates(df.dropna(subset=list(keys)), keys)
    duplicate_keys = (
        candidates.groupBy(*keys)
        .agg(
            *named_columns(sharers="count(*)", first=f"min(struct({', '.join(order)}))")
        )
        .filter("sharers > 1")
        .selectExpr(*keys, *(f"first.{column} AS first_{column}" for column in order))
    )
    return df.join(broadcast_if_small(duplicate_keys), list(keys), "left")


def join_lookup(df: DataFrame, lookup: DataFrame, *key: str) -> DataFrame:
    """Left-join a lookup table with one row per key to a DataFrame whose join key may be skewed.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A lookup that was just aggregated by the join key would not, so it is materialized first.
    """
    return df.join(broadcast_if_small(lookup), list(key), "left")


class KeySet:
    """A batch's keys, used to filter a table that is too large to shuffle.

    Small key sets are broadcast. For large ones, a bounded-size Bloom filter is broadcast instead
    to prefilter the table before the exact join.
    """

    def __init__(self, keys: DataFrame, is_stored: bool = False):
        self.rows = keys if is_stored else materialize(keys)
        self._bloom = (
            None
            if fits_broadcast_limit(self.rows)
            else materialize(_build_bloom_filter(self.rows))
        )

    def pick(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return the rows matching a key on ``columns``, which default to the key set's columns."""
        join_columns = list(columns or self.rows.columns)
        keys = self.rows.toDF(*join_columns)
        if self._bloom is None:
            return df.join(broadcast(keys), join_columns, "left_semi")
        candidates = df.join(
            broadcast(self._bloom), _bloom_might_contain(join_columns), "left_semi"
        )
        # Use an inner join: the optimizer would move a second semi join ahead of the Bloom filter.
        return candidates.join(keys.distinct(), join_columns).select(*df.columns)


def _bloom_hash_exprs(columns: Sequence[str]) -> tuple[str, str]:
    """Return SQL for a key's Bloom filter word index and the mask of the four bits it sets."""
    hash_expr = f"xxhash64({', '.join(columns)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (32, 38, 44, 50)
    )
    return f"pmod({hash_expr}, {_BLOOM_WORDS})", " | ".join(bit_exprs)


def _build_bloom_filter(keys: DataFrame) -> DataFrame:
    word_index, bitmask = _bloom_hash_exprs(keys.columns)
    return keys.groupBy(*named_columns(_word=word_index)).agg(
        *named_columns(_bits=f"bit_or({bitmask})")
    )


def _bloom_might_contain(columns: Sequence[str]) -> Column:
    word_index, bitmask = _bloom_hash_exprs(columns)
    return F.expr(f"_word = {word_index} AND ({bitmask}) & ~_bits = 0")


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys are absent from a much larger stored table.

    A plain anti join would shuffle the table, so it is first filtered to the batch's keys.
    """
    batch, keys = materialize(batch), list(keys)
    existing_keys = KeySet(batch.selectExpr(*keys), is_stored=True).pick(
        stored.selectExpr(*keys)
    )
    return batch.join(broadcast_if_small(existing_keys), keys, "left_anti").selectExpr(
        *batch.columns
    )


def detect_skewed_keys(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching keys too large for one task, or None if there is no skew.

    Rows are counted in a fixed number of hash buckets, so detection costs one narrow scan and a
    minimal shuffle. Non-skewed keys that share a bucket with a skewed key also match.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {_KEY_SLOTS})"
    bucket_counts = dict(df.groupBy(F.expr(bucket_expr)).count().collect())
    skew_threshold = int(df.sparkSession.conf.get(CROWD_SETTING, str(_DEFAULT_CROWD)))
    bucket_limit = skew_threshold + 2 * sum(bucket_counts.values()) / _KEY_SLOTS
    skewed_buckets = sorted(
        bucket for bucket, count in bucket_counts.items() if count > bucket_limit
    )
    return is_in(bucket_expr, skewed_buckets) if skewed_buckets else None


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **measures: Measure,
) -> DataFrame:
    """Add running sums or minimums per key, specified as ``name=("sum", "SQL")``.

    Non-skewed keys use a window, which sorts each key in a single task. Skewed keys are
    range-partitioned by the sort order, and only subtotals are combined across partitions.
    The input is scanned more than once. Keys and values must not be null.
    """
    skew_predicate = detect_skewed_keys(df, keys)
    if not skew_predicate:
        return _aggregate_over_window(df, keys, order, measures)
    return _aggregate_over_window(
        df.filter(f"NOT {skew_predicate}"), keys, order, measures
    ).unionByName(
        _aggregate_over_range_partitions(
            df.filter(skew_predicate), keys, order, measures
        )
    )


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    measures: Mapping[str, Measure],
    last_row: int = Window.currentRow,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, last_row)
    return df.withColumns(
        {
            name: F.expr(f"{agg_func}({expr})").over(window)
            for name, (agg_func, expr) in measures.items()
        }
    )


def _aggregate_over_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    measures: Mapping[str, Measure],
) -> DataFrame:
    range_keys = [*keys, "_range"]
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(num_partitions, *keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*range_keys).agg(
        *named_columns(
            **{
                name: f"{agg_func}({expr})"
                for name, (agg_func, expr) in measures.items()
            }
        )
    )
    prefix_measures = {
        f"_earlier_{name}": (agg_func, name) for name, (agg_func, _) in measures.items()
    }
    prefix_aggregates = (
        _aggregate_over_window(
            subtotals, keys, ["_range"], prefix_measures, last_row=-1
        )
        .drop(*measures)
        .dropna()
    )
    combined_columns = {
        name: F.expr(_WITH_EARLIER_RANGES[agg_func].format(name))
        for name, (agg_func, _) in measures.items()
    }
    return (
        _aggregate_over_window(partitioned, range_keys, order, measures)
        .join(prefix_aggregates, range_keys, "left")
        .withColumns(combined_columns)
        .drop("_range", *prefix_measures)
    )


def forward_fill_to_month_ends(
    changes: DataFrame, key: str, start_column: str, last_day: date
) -> DataFrame:
    """Forward-fill each row to every month end (``as_of_date``) before the key's next change.

    Each key must have at most one row per month, which bounds the size of its window partition.
    """
    next_change = (
        f"lead({start_column}) OVER (PARTITION BY {key} ORDER BY {start_column})"
    )
    return (
        changes.selectExpr(
            "*", f"least({next_change} - 1, {literal(last_day)}) AS _until"
        )
        .selectExpr(f"explode({month_ends(start_column, '_until')}) AS as_of_date", "*")
        .drop("_until", start_column)
    )


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect distinct non-null dates, ascending. Size is bounded by date range, not row count."""
    return sorted(day for (day,) in df.select(column).distinct().collect() if day)
