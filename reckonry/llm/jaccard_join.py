"""Jaccard similarity join on word n-grams, using MinHash LSH and exact verification.

Duplicates are first collapsed to one representative. Representatives that share a band hash form a
bucket. Buckets with the same minimum key (the leader) form a group, so each text is shuffled once
per group rather than once per band. Groups are verified in tiles of bounded size. Each tile returns
one row per document, so even a very large cluster is never materialized as one row per pair.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit

from reckonry.functions.expressions import named_columns, total
from reckonry.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    to_list_array,
    lengths_to_indices,
)
from reckonry.llm.components import connected_components
from reckonry.llm.corpus import Corpus, unpack_rows
from reckonry.llm.words import (
    HASH_BASE,
    WHITESPACE_DELIMITED,
    RollingHash,
    Words,
    hash_words,
)
from reckonry.llm.workspace import (
    Workspace,
    persist_for_application,
    persist_lookup_for_application,
)

_SKETCH = "key long, n_bytes long, wording binary, bands array<long>"
_LINKS = "leader long, node long, root long, n_links long"
_BLOCK_BYTES = 2 * 1024 * 1024
_MATRIX_CELLS = 4 * 1024 * 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by the Jaccard similarity of their ``ngram``-word shingles.

    Documents match if their similarity is at least ``threshold``. A pair at the threshold is found
    with probability ``recall``, and more similar pairs with higher probability. Signatures use at
    most ``max_hashes`` MinHash values. A tile holds two blocks of about ``block_documents`` each.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_documents: int = 256

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that meets the target recall."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of the similarity graph.

    Texts are lowercased and split on ASCII whitespace. Adds ``class_id`` (the doc_id of the
    cluster's first document), ``n_links`` (the number of other documents similar to this one,
    including duplicates) and ``kept``, which is true only for that first document.

    A text shorter than one n-gram is treated as a single n-gram, so all texts without words,
    including nulls, are duplicates of each other. Identical rows are also duplicates. Task memory
    grows only with the longest texts, but counting edges compares all distinct texts in a cluster
    pairwise. See ``corpus`` for other edge cases.
    """
    corpus = Corpus(docs)
    return unpack_rows(
        corpus.beside(_assign_clusters(corpus, similarity, _find_all_edges)),
        class_id="if(kept IS NULL, row.doc_id, class_id)",
        n_links="coalesce(n_links, 0L)",
        kept="coalesce(kept, true)",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with only the input columns.

    Edges are not counted, so large clusters do not need a full pairwise comparison.
    """
    corpus = Corpus(docs)
    clusters = _assign_clusters(corpus, similarity, _find_spanning_edges)
    return unpack_rows(corpus.beside(clusters).filter("coalesce(kept, true)"))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar document pairs as ``left_id``, ``right_id``, ``jaccard`` and ``is_copy``.

    ``right_id`` is the later document. Among documents with the same words, the first is the
    representative and the others are paired only with it. Edge cases are handled as in
    ``find_near_duplicates``.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        keys, jaccard, _, is_owned = _verify_candidates(tile, similarity)
        left, right = np.nonzero(np.triu(is_owned))
        return pa.table(
            {
                "left_id": keys[left],
                "right_id": keys[right],
                "jaccard": jaccard[left, right],
            }
        )

    corpus = Corpus(docs)
    with Workspace(corpus.spark) as work:
        sketches = _sketches(corpus, similarity, work)
        tiles = _tiles(
            corpus, _build_candidate_groups(sketches, work), similarity, work
        )
        edges = tiles.applyInArrow(
            find_tile_pairs, "left_id long, right_id long, jaccard double"
        )
        duplicates = sketches.filter("key != original").selectExpr(
            "original", "key", "1D", "true"
        )
        pairs = persist_for_application(
            edges.withColumn("is_copy", lit(False)).union(duplicates)
        )
    pairs = corpus.as_doc_ids(corpus.as_doc_ids(pairs, "left_id"), "right_id")
    return pairs.select("left_id", "right_id", "jaccard", "is_copy")


def _assign_clusters(
    corpus: Corpus, similarity: SimilarityConfig, find_edges: Callable[..., DataFrame]
) -> DataFrame:
    """Return the cluster and the number of edges found for every document with a match."""
    with Workspace(corpus.spark) as work:
        sketches = _sketches(corpus, similarity, work)
        edges = find_edges(
            corpus, _build_candidate_groups(sketches, work), similarity, work
        )
        matched_nodes = (
            edges.drop("root")
            .unionByName(connected_components(edges, work), allowMissingColumns=True)
            .groupBy(col("node").alias("original"))
            .agg(*named_columns(root="min(root)", n_links="sum(n_links)"))
        )
        clusters = sketches.join(
            work.lookup(matched_nodes), "original", "left"
        ).selectExpr(
            "key",
            "coalesce(root, original) AS class_id",
            "coalesce(root, original) = key AS kept",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        clusters = clusters.filter("n_links > 0 OR NOT kept")
        return persist_lookup_for_application(corpus.as_doc_ids(clusters, "class_id"))


def _find_all_edges(
    corpus: Corpus,
    members: DataFrame,
    rule: SimilarityConfig,
    work: Workspace,
    settled: str = "false",
) -> DataFrame:
    """Return the edge count and local component root of each matched member in each tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("key")
        keys, _, adjacency, is_owned = _verify_candidates(tile, rule)
        columns = {
            "leader": tile["leader"],
            "node": keys,
            "root": keys[_find_component_roots(adjacency)],
            "n_links": is_owned @ tile["copies"].to_numpy(),
        }
        return pa.table(columns).filter(adjacency.any(axis=1))

    tiles = _tiles(corpus, members, rule, work, settled)
    return work.store(tiles.applyInArrow(find_tile_edges, _LINKS))


def _find_spanning_edges(
    corpus: Corpus, members: DataFrame, rule: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Find enough edges to connect every cluster.

    Each block in a group is first tiled only with the leader. Members connected to the leader this
    way are not compared with each other again, so a cluster of near duplicates takes linear time.
    """
    edges = _find_all_edges(corpus, members, rule, work, settled="key != leader")
    large_groups = members.groupBy("leader").agg(
        *named_columns(n_blocks=_block_count_expr(rule, "key != leader"))
    )
    large_groups = work.lookup(large_groups.filter("n_blocks > 1"))
    if large_groups.isEmpty():
        return edges
    connected = (
        edges.filter("root = leader")
        .selectExpr("leader", "node AS key", "root")
        .distinct()
    )
    members = members.join(large_groups, "leader", "left_semi").join(
        connected, ["leader", "key"], "left"
    )
    return edges.union(
        _find_all_edges(corpus, work.store(members), rule, work, "root IS NOT NULL")
    )


def _sketches(
    corpus: Corpus, similarity: SimilarityConfig, work: Workspace
) -> DataFrame:
    """Return each document's band hashes, representative (``original``) and duplicate count."""
    similarity.banding()
    sketches = work.store(
        corpus.texts.mapInArrow(
            partial(_compute_minhash_sketches, rule=similarity), _SKETCH
        )
    )
    duplicate_groups = (
        sketches.groupBy("wording")
        .agg(*named_columns(original="min(key)", copies="count(*)"))
        .filter("copies > 1")
    )
    return sketches.join(work.lookup(duplicate_groups), "wording", "left").withColumns(
        {
            "original": coalesce("original", "key"),
            "copies": expr("coalesce(copies, 1L)"),
        }
    )


def _build_candidate_groups(sketches: DataFrame, work: Workspace) -> DataFrame:
    """Return one row per (leader, candidate), with the bands where the candidate has that leader."""
    representatives = sketches.filter("key = original")
    banded = representatives.selectExpr(
        "key", "n_bytes", "posexplode(bands) AS (band, band_hash)"
    )
    buckets = (
        banded.groupBy("band_hash")
        .agg(*named_columns(leader="min(key)", n_members="count(*)"))
        .filter("n_members > 1")
    )
    members = (
        banded.join(work.lookup(buckets), "band_hash")
        .groupBy("leader", "key")
        .agg(collect_list("band").alias("led_bands"))
    )
    return work.store(
        representatives.select("key", "n_bytes", "bands", "copies").join(members, "key")
    )


def _block_count_expr(rule: SimilarityConfig, condition: str) -> str:
    """Build a SQL aggregate for the number of blocks needed by members matching ``condition``."""
    n_docs = f"count_if({condition})"
    n_bytes = total("n_bytes", condition)
    fractional_blocks = (
        f"greatest({n_docs} / {rule.block_documents}, {n_bytes} / {_BLOCK_BYTES})"
    )
    return f"least(ceil({fractional_blocks}), {n_docs})"


def _tiles(
    corpus: Corpus,
    members: DataFrame,
    rule: SimilarityConfig,
    work: Workspace,
    settled: str = "false",
) -> GroupedData:
    """Join members to their texts and group them into tiles.

    Any two members of a group share a tile, unless both match the ``settled`` predicate.
    """
    is_unresolved = f"NOT ({settled})"
    block_counts = members.groupBy("leader").agg(
        *named_columns(
            n_open=_block_count_expr(rule, is_unresolved),
            n_settled=_block_count_expr(rule, settled),
            has_open_pairs=f"count_if({is_unresolved}) > 1",
        )
    )
    key_hash = "xxhash64(key)"
    assignments = members.join(work.lookup(block_counts), "leader").selectExpr(
        *"key leader bands led_bands copies has_open_pairs".split(),
        f"if({is_unresolved}, pmod({key_hash}, n_open), n_open + pmod({key_hash}, n_settled)) AS block",
        f"n_open + if({is_unresolved}, n_settled, 0) AS n_partners",
    )
    return (
        corpus.texts.join(work.lookup(assignments.filter("n_partners > 0")), "key")
        .selectExpr("*", "explode(sequence(0, n_partners - 1)) AS other")
        .filter("has_open_pairs OR other != block")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .groupBy("leader", "low", "high")
    )


def _hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened 64-bit n-gram hashes of all texts and the n-gram count per text."""
    words = Words(pc.utf8_lower(texts), WHITESPACE_DELIMITED)
    lengths = np.minimum(words.counts, n)
    counts = words.counts - lengths + 1
    text_idx, position = lengths_to_indices(counts)
    rolling_hash = RollingHash(hash_words(words.spellings()))
    return rolling_hash.of(words.first[text_idx] + position, lengths[text_idx]), counts


def _compute_minhash_sketches(
    batches: Iterator[pa.RecordBatch], rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    n_bands, n_rows = rule.banding()
    for batch in rebatch_by_bytes(batches):
        ngrams, counts = _hash_ngrams(batch["text"], rule.ngram)
        starts = lengths_to_offsets(counts)[:-1]
        mixed_hashes = ((ngrams ^ (ngrams >> 32)) * np.uint64(HASH_BASE) >> 32).astype(
            np.uint32
        )
        bands = np.tile(np.arange(n_bands, dtype=np.uint64), (len(batch), 1))
        for hash_idx in range(n_bands * n_rows):
            permutation = np.uint32(xxhash.xxh32_intdigest(str(hash_idx)) | 1)
            band = bands[:, hash_idx // n_rows]
            band *= np.uint64(HASH_BASE)
            band += np.minimum.reduceat(mixed_hashes * permutation, starts)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "wording": [
                    xxhash.xxh3_128_digest(doc_ngrams)
                    for doc_ngrams in np.split(ngrams, starts[1:])
                ],
                "bands": to_list_array(
                    bands.view(np.int64).ravel(), np.full(len(batch), n_bands)
                ),
            }
        )


class _TileComparison(NamedTuple):
    """A tile's sorted keys and pairwise matrices. ``is_own`` marks the edges this tile reports."""

    keys: np.ndarray
    jaccard: np.ndarray
    is_linked: np.ndarray
    is_own: np.ndarray


def _verify_candidates(tile: pa.Table, rule: SimilarityConfig) -> _TileComparison:
    """Verify a tile's candidates. Each pair is owned by the group of its first matching band."""
    (tile,) = tile.sort_by("key").combine_chunks().to_batches()
    n_docs = len(tile)
    bands = tile["bands"].flatten().to_numpy().reshape(n_docs, -1)
    is_group_band = np.zeros(bands.shape, bool)
    is_group_band[
        tile["led_bands"].value_parent_indices(), tile["led_bands"].flatten()
    ] = True
    is_candidate, is_owned = np.zeros((2, n_docs, n_docs), bool)
    for hashes, in_group in zip(bands.T, is_group_band.T):
        is_equal = hashes[:, None] == hashes
        is_owned |= is_equal & in_group & ~is_candidate
        is_candidate |= is_equal
    if tile["low"][0] != tile["high"][0]:
        blocks = tile["block"].to_numpy()
        is_owned &= blocks[:, None] != blocks
    jaccard = _jaccard_matrix(tile["text"], rule.ngram)
    adjacency = is_candidate & (jaccard >= rule.threshold) & ~np.eye(n_docs, dtype=bool)
    return _TileComparison(
        tile["key"].to_numpy(), jaccard, adjacency, is_owned & adjacency
    )


def _jaccard_matrix(texts: pa.Array, n: int) -> np.ndarray:
    """Compute pairwise Jaccard similarity of the full n-gram sets using matrix multiplication.

    Only off-diagonal entries are meaningful.
    """
    n_texts = len(texts)
    ngrams, counts = _hash_ngrams(texts, n)
    ngram_ids = np.unique(ngrams, return_inverse=True)[1]
    cells = np.sort(ngram_ids * n_texts + np.repeat(np.arange(n_texts), counts))
    ngram_idx, text_idx = np.divmod(cells[np.diff(cells, prepend=-1) > 0], n_texts)
    set_sizes = np.bincount(text_idx)

    is_shared = np.bincount(ngram_idx) > 1
    column_idx = (np.cumsum(is_shared) - 1)[ngram_idx][is_shared[ngram_idx]]
    text_idx = text_idx[is_shared[ngram_idx]]
    n_columns = int(is_shared.sum())
    width = max(1, min(n_columns, math.ceil(_MATRIX_CELLS / n_texts)))
    overlap = np.zeros((n_texts, n_texts))
    for start in range(0, n_columns, width):
        chunk = slice(*np.searchsorted(column_idx, [start, start + width]))
        incidence = np.zeros((n_texts, width), np.float32)
        incidence[text_idx[chunk], column_idx[chunk] - start] = 1
        overlap += incidence @ incidence.T
    return overlap / (set_sizes[:, None] + set_sizes - overlap)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each tile row's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
