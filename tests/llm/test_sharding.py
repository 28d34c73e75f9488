import random

import pytest
from pyspark.errors import AnalysisException

from reckonry.llm.sharding import assign_shards, write_shards
from tests.llm.texts import documents, collect_by_doc_id


def split_shards_reference(
    rows: list, limit: int, depth: int = 0, prefix: int = 0
) -> dict:
    if (
        sum(row.n_bytes for row in rows) <= limit
        or len({row.key_hash for row in rows}) == 1
    ):
        return {
            row.doc_id: (depth, prefix, sum(r.n_bytes for r in rows)) for row in rows
        }
    shards = {}
    for child_prefix in (2 * prefix, 2 * prefix + 1):
        child_rows = [
            row for row in rows if row.key_hash >> (61 - depth) == child_prefix
        ]
        shards |= split_shards_reference(child_rows, limit, depth + 1, child_prefix)
    return shards


@pytest.mark.parametrize("limit", [120, 3000, 10**6])
def test_shards_match_recursive_split_reference(spark, limit):
    rng = random.Random(2)
    texts = [None, "x" * 5000, *("é" * rng.randrange(60) for _ in range(400))]
    rows = assign_shards(documents(spark, texts), limit).collect()
    actual = {row.doc_id: (row.depth, row.prefix, row.shard_bytes) for row in rows}
    assert len(rows) == len(texts) and actual == split_shards_reference(rows, limit)
    assert [row.doc_id for row in rows if row.oversized] == [1] * (limit < 5000)


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        collect_by_doc_id(
            assign_shards(documents(spark, ["x" * 10] * n), 300), "depth", "prefix"
        )
        for n in (200, 260)
    )
    assert all(p2 >> (d2 - d1) == p1 for (d1, p1), (d2, p2) in zip(before, after))
    assert any(old == new for old, new in zip(before, after))


def test_rows_with_same_key_share_a_shard(spark):
    rows = assign_shards(
        documents(spark, ["x" * 6] * 5, [7, 7, 7, None, 8]), 10
    ).collect()
    assert {(r.doc_id, r.shard_bytes, r.oversized) for r in rows} == {
        (7, 18, True),
        (None, 6, False),
        (8, 6, False),
    }


def test_writes_one_file_per_shard_and_rejects_overwrite(spark, tmp_path):
    texts = [f"text {n}" for n in range(100)]
    path = tmp_path / "shards"
    written = write_shards(documents(spark, texts), str(path), 200)
    assert collect_by_doc_id(written, "text") == texts
    manifest = spark.read.parquet(
        *map(str, path.glob("_directory/*.parquet"))
    ).collect()
    assert len(list(path.glob("shard_id=*/*.parquet"))) == len(manifest) > 3
    assert sum(shard.n_documents for shard in manifest) == 100
    with pytest.raises(AnalysisException):
        write_shards(documents(spark, texts), str(path), 200)
