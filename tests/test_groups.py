from itertools import accumulate, groupby
from random import Random

import pytest

from reckonry.operators import groups
from reckonry.storage.scratch import BROADCAST_LIMIT_SETTING, broadcast_if_small
from tests.builders import values


@pytest.fixture
def lopsided(spark):
    """Return skewed rows as a list and a DataFrame, with about half sharing one hot key."""
    rng = Random(5)
    rows = [
        (rng.choice(("hot", f"k{rng.randrange(60)}")), position, rng.randint(-50, 50))
        for position in range(400)
    ]
    return rows, spark.createDataFrame(rows, "key string, place int, amount int")


@pytest.mark.parametrize("crowd", [20, 1_000_000], ids=["split", "whole"])
def test_running_aggregates_match_python_reference(lopsided, setting, crowd):
    setting(groups.CROWD_SETTING, crowd)
    rows, df = lopsided
    expected = []
    for _, group_rows in groupby(sorted(rows), lambda row: row[0]):
        _, positions, amounts = zip(*group_rows)
        expected += zip(positions, accumulate(amounts), accumulate(amounts, min))
    aggregates = {"total": ("sum", "amount"), "low": ("min", "amount")}
    actual = groups.with_running_aggregates(df, ["key"], ["place"], **aggregates)
    assert values(actual, "place", "total", "low") == sorted(expected)


def test_skew_detection_flags_only_hot_key(lopsided, setting):
    _, df = lopsided
    assert groups.detect_skewed_keys(df, ["key"]) is None
    setting(groups.CROWD_SETTING, 20)
    assert set(values(df.filter(groups.detect_skewed_keys(df, ["key"])), "key")) == {
        "hot"
    }


def test_duplicate_key_rows_are_annotated_with_first_occurrence(spark):
    df = spark.sql(
        "FROM VALUES ('a', 2), ('a', 1), ('b', 3), (NULL, 4), (NULL, 5) t(key, place)"
    )
    actual = groups.with_first_among_duplicates(df, ["key"], ["place"])
    assert dict(values(actual, "place", "first_place")) == {
        1: 1,
        2: 1,
        3: None,
        4: None,
        5: None,
    }
    assert actual.count() == 5


@pytest.mark.parametrize("limit, is_broadcast", [(800, True), (799, False)])
def test_broadcasts_only_within_size_limit(spark, setting, limit, is_broadcast):
    setting(BROADCAST_LIMIT_SETTING, limit)
    plan = (
        broadcast_if_small(spark.range(100))._jdf.queryExecution().analyzed().toString()
    )
    assert ("strategy=broadcast" in plan) == is_broadcast
    assert values(
        groups.anti_join_stored(spark.range(100), spark.range(2, 1000), ["id"]), "id"
    ) == [0, 1]


def test_large_key_set_prefilters_table_before_shuffle(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    filtered = groups.KeySet(spark.range(0, 50_000, 100)).pick(
        spark.range(20_000).toDF("k"), "k"
    )
    assert values(filtered, "k") == list(range(0, 20_000, 100))
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning(k") < plan.index("BroadcastHashJoin")


def test_splits_out_all_duplicate_key_rows_without_data_loss(spark):
    key_expr = "CASE WHEN id < 2 THEN NULL WHEN id < 12 THEN id % 2 ELSE id END AS key"
    unique, duplicates = groups.split_duplicate_candidates(
        spark.range(500).selectExpr("id", key_expr), ["key"]
    )
    assert values(duplicates, "id") == list(range(12))
    assert values(unique, "id") == list(range(12, 500))


def test_prefilter_keeps_max_per_key_including_ties_and_nulls(spark):
    df = spark.sql(
        """FROM VALUES (1, 'a', 1), (2, 'a', 2), (3, 'a', 2), (4, 'a', NULL), (5, 'b', 1),
        (6, 'c', NULL), (7, NULL, 3), (8, NULL, 4) t(id, key, version)"""
    )
    assert values(groups.prefilter_max_per_key(df, ["key"], "version"), "id") == [
        2,
        3,
        5,
        6,
        8,
    ]
