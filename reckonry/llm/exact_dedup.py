"""Exact text deduplication using most-significant-digit (MSD) radix partitioning, without digests.

All documents start in one group. Each pass splits every group by the next chunk of text bytes.
Singleton groups are unique and are pruned; groups whose texts are fully consumed are duplicates.
"""

from pyspark.sql import DataFrame

from reckonry.functions.expressions import named_columns
from reckonry.llm.corpus import Corpus, unpack_rows
from reckonry.llm.workspace import Workspace, persist_lookup_for_application
from reckonry.operators.groups import union_by_name

# Most texts differ early, so start with a small chunk and grow it to limit the number of passes.
_INITIAL_CHUNK_BYTES = 256
_CHUNK_GROWTH_FACTOR = 8
_MAX_CHUNK_BYTES = 8 * 1024 * 1024


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with byte-identical texts and mark the last one in each group as kept.

    Adds ``keep_id`` (the doc_id of the retained document), ``group_size`` and ``kept``.

    Null and empty texts form one group. Identical rows count as duplicates, and exactly one row
    per group is kept. The number of passes is logarithmic in the length of the longest common
    prefix. See ``corpus`` for other edge cases.
    """
    corpus = Corpus(docs)
    return unpack_rows(
        corpus.beside(_find_duplicate_groups(corpus)),
        keep_id="if(group_size IS NULL, row.doc_id, keep_id)",
        group_size="coalesce(group_size, 1L)",
        kept="coalesce(kept, true)",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with only the input columns."""
    corpus = Corpus(docs)
    return unpack_rows(
        corpus.beside(_find_duplicate_groups(corpus)).filter("coalesce(kept, true)")
    )


def _find_duplicate_groups(corpus: Corpus) -> DataFrame:
    """Return the members of every group of two or more identical texts."""
    remaining = corpus.texts.selectExpr(
        "key", "0L AS group", "CAST(text AS binary) AS rest"
    )
    chunk_bytes, resolved = _INITIAL_CHUNK_BYTES, []
    with Workspace(corpus.spark) as work:
        while True:
            members = _refine_groups(remaining, chunk_bytes, work)
            resolved.append(members.filter("has_ended"))
            unresolved = members.filter("NOT has_ended").select("key", "group")
            if unresolved.isEmpty():
                break
            suffixes = remaining.selectExpr(
                "key", f"substring(rest, {chunk_bytes + 1}) AS rest"
            )
            remaining = work.store(suffixes.join(unresolved, "key"))
            chunk_bytes = min(chunk_bytes * _CHUNK_GROWTH_FACTOR, _MAX_CHUNK_BYTES)
        duplicates = union_by_name(*resolved).selectExpr(
            "key", "group AS keep_id", "group_size", "key = group AS kept"
        )
        return persist_lookup_for_application(corpus.as_doc_ids(duplicates, "keep_id"))


def _refine_groups(
    remaining: DataFrame, chunk_bytes: int, work: Workspace
) -> DataFrame:
    """Split each group by its next chunk and return the members of non-singleton subgroups.

    A group's ID is its maximum key. Groups are partially aggregated before the shuffle and
    joined back, so a group's members never have to be collected in one task.
    """
    chunks = remaining.selectExpr(
        "key", "group AS parent", f"substring(rest, 1, {chunk_bytes}) AS digit"
    )
    groups = (
        chunks.groupBy("parent", "digit")
        .agg(*named_columns(group="max(key)", group_size="count(*)"))
        .filter("group_size > 1")
    )
    members = chunks.join(work.lookup(groups), ["parent", "digit"])
    return work.lookup(
        members.selectExpr(
            "key", "group", "group_size", f"length(digit) < {chunk_bytes} AS has_ended"
        )
    )
