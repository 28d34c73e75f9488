"""Near-duplicate line removal using an exact set-similarity join written with Spark built-ins.

Each line's words are sorted by ascending frequency. Two similar lines must then share one of their
first few words (the prefix), so only prefixes are joined. Length, positional and bitmap filters
prune candidates without false negatives, and the remaining pairs are verified on the actual words.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    col,
    collect_set,
    expr,
    lit,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from reckonry.functions.expressions import named_columns
from reckonry.llm.corpus import Corpus, unpack_with_new_text
from reckonry.llm.workspace import (
    Workspace,
    cached_on_disk,
    persist_lookup_for_application,
)
from reckonry.operators.groups import union_by_name

_LINE_KEY = ["key", "line_no"]
_INDEX_ENTRY_COLUMNS = [*_LINE_KEY, "size", "rest", "bits", "more_bits"]
_SPLIT_LINES_EXPR = r"split(text, '\n')"
# Lines per word are counted in a fixed number of hash slots. Any fixed order keeps the join exact.
_SLOT_BITS = 20
_SLOT_EXPR = f"shiftrightunsigned(hash, {64 - _SLOT_BITS})"
# A token stores the word's hash in these low bits and 2 * log2(slot count) in the bits above.
_HASH_BITS = 56
# Lines with more distinct words than this would saturate one bitmap, so they get a second.
_WORDS_PER_BITMAP = 80
# A token is hot if it is in the prefix head of at least this many same-size lines in a 1/8 sample.
# This affects performance only, not the result.
_CROWD_SIGHTINGS = 4


def find_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose word set has Jaccard similarity >= ``threshold`` with an earlier line's.

    Lines are split on line feeds. Words are split on ASCII whitespace and are not normalized.
    An earlier line is one in an earlier document or earlier in the same document, based on the
    original input. Returns all documents with their remaining ``text``, and adds ``n_lines`` and
    ``removed_lines`` (the zero-based numbers of the removed lines).

    Lines without words are always kept, so null and empty texts are unchanged. If two rows are
    identical, only one keeps its lines. Lines are compared in full regardless of length. See
    ``corpus`` for other edge cases.
    """
    newline_count = r"octet_length(text) - octet_length(replace(text, '\n'))"
    return unpack_with_new_text(
        _deduplicate_lines(docs, threshold),
        n_lines=f"if(text = '', 0L, {newline_count} + 1)",
        removed_lines="coalesce(removed, array())",
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove the same lines as ``find_repeated_lines``, returning only the input columns."""
    return unpack_with_new_text(_deduplicate_lines(docs, threshold))


def _deduplicate_lines(docs: DataFrame, threshold: float) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    corpus = Corpus(docs)
    with Workspace(corpus.spark) as work:
        duplicates = _LineSimilarityJoin(corpus.texts, threshold, work).repeats()
        removed_lines = persist_lookup_for_application(
            duplicates.groupBy("key").agg(
                sort_array(collect_set("line_no")).alias("removed")
            )
        )
    kept_lines_expr = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    return (
        corpus.beside(removed_lines)
        .withColumn("lines", expr(f"if(removed IS NULL, NULL, {_SPLIT_LINES_EXPR})"))
        .withColumn("new_text", array_join(expr(kept_lines_expr), "\n"))
    )


class _LineSimilarityJoin:
    """Similarity self-join over all lines in a corpus, using exact integer arithmetic."""

    def __init__(self, texts: DataFrame, threshold: float, work: Workspace):
        self._texts, self._work = texts, work
        self._p, self._q = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def repeats(self) -> DataFrame:
        """Find the lines that match an earlier line, in three steps that avoid quadratic work.

        Lines with identical word sets are deduplicated by aggregation. Lines sharing a hot token
        are then compared with that token's leader, which resolves most of a large cluster. Only
        unresolved lines probe the full join, although they can still match resolved lines.
        """
        lines = self._sketches()
        representatives = lines.filter("NOT is_copy")
        resolved = self._work.lookup(
            self._verified(self._pairs_with_leaders(representatives))
        )
        unresolved_entries = self._entries(
            representatives.join(resolved, _LINE_KEY, "left_anti")
        )
        resolved_entries = self._entries(
            representatives.join(resolved, _LINE_KEY, "left_semi")
        )
        heads = unresolved_entries.filter(self._is_head)
        tails = unresolved_entries.filter(f"NOT ({self._is_head})")
        candidates = union_by_name(
            self._candidates(heads, heads).filter("is_later"),
            self._candidates(heads, tails),
            self._candidates(
                unresolved_entries, self._work.lookup(resolved_entries)
            ).filter("is_later"),
        )
        duplicates = lines.filter("is_copy").select(*_LINE_KEY)
        return union_by_name(
            duplicates, resolved.distinct(), self._verified(candidates)
        )

    def _suffices(self, overlap: str, total_size: str) -> str:
        """Build a SQL predicate for whether two sets' overlap and total size meet the threshold."""
        return f"{self._p + self._q}L * {overlap} >= {self._p}L * ({total_size})"

    @property
    def _is_head(self) -> str:
        """SQL predicate selecting the head of a line's prefix.

        The head contains the first token shared with any matching line of equal or greater size.
        """
        return self._suffices("rest", "2 * size")

    def _sketches(self) -> DataFrame:
        """Return the set size, prefix, bitmaps and ``is_copy`` flag of every line with words."""
        min_overlap = f"({self._p}L * size(tokens) + {self._q - 1}) DIV {self._q}"
        flip_bit_expr = "bits ^ shiftleft(1L, int(t & 63))"
        second_bitmap_expr = (
            f"aggregate(tokens, 0L, (bits, t) -> if(t & 64 = 0, bits, {flip_bit_expr}))"
        )
        with cached_on_disk(_hash_line_words(self._texts)) as lines:
            sketches = self._work.store(
                _sort_tokens_by_frequency(lines).selectExpr(
                    *_LINE_KEY,
                    "xxhash64(tokens) AS digest",
                    "xxhash64(1, tokens) AS second_digest",
                    "size(tokens) AS size",
                    f"slice(tokens, 1, CAST(size(tokens) - {min_overlap} + 1 AS int)) AS prefix",
                    f"aggregate(tokens, 0L, (bits, t) -> {flip_bit_expr}) AS bits",
                    f"if(size(tokens) > {_WORDS_PER_BITMAP}, {second_bitmap_expr}, NULL) AS more_bits",
                )
            ).filter("size > 0")
        duplicate_groups = (
            sketches.groupBy("digest")
            .agg(
                *named_columns(
                    first="min(struct(key, line_no, second_digest))", copies="count(*)"
                )
            )
            .filter("copies > 1")
        )
        is_not_first = "first.key != key OR first.line_no != line_no"
        is_duplicate = (
            f"(first.second_digest = second_digest AND ({is_not_first})) IS TRUE"
        )
        return sketches.join(
            self._work.lookup(duplicate_groups), "digest", "left"
        ).withColumns(
            {"is_copy": expr(is_duplicate), "copies": expr("coalesce(copies, 1)")}
        )

    @staticmethod
    def _entries(lines: DataFrame) -> DataFrame:
        """Explode prefixes to one row per token. ``rest`` counts that token and all later ones."""
        return (
            lines.selectExpr("*", "posexplode(prefix) AS (position, token)")
            .withColumn("rest", expr("size - position"))
            .select("token", *_INDEX_ENTRY_COLUMNS, "copies")
        )

    def _pairs_with_leaders(self, lines: DataFrame) -> DataFrame:
        """Pair each hot token's leader (its most duplicated line) with the token's later lines."""
        sampled_heads = self._entries(lines.filter("digest & 7 = 0")).filter(
            self._is_head
        )
        hot_groups = (
            sampled_heads.groupBy("token", "size")
            .count()
            .filter(f"count >= {_CROWD_SIGHTINGS}")
        )
        hot_tokens = hot_groups.select("token")
        heads = self._entries(lines).filter(self._is_head)
        entries = self._work.store(
            heads.join(self._work.lookup(hot_tokens), "token", "left_semi")
        )
        leaders = (
            entries.groupBy("token")
            .agg(
                *named_columns(
                    leader=f"min(struct(-copies, {', '.join(_INDEX_ENTRY_COLUMNS)}))"
                )
            )
            .select("token", *(f"leader.{column}" for column in _INDEX_ENTRY_COLUMNS))
        )
        return self._candidates(entries, self._work.lookup(leaders)).filter("is_later")

    def _candidates(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return line pairs that share a token and pass the length, positional and bitmap filters.

        ``is_later`` is true if the left line comes after the right one.

        Each word flips one bit of its line's bitmap, so the Hamming distance between two bitmaps
        is a lower bound on the number of differing words. Half of the words also flip a bit in
        ``more_bits``, which lets them be counted separately.
        """
        total_size = "a.size + b.size"
        second_bitmap_xor = "coalesce(a.more_bits ^ b.more_bits, 0L)"
        hamming_distance = f"bit_count({second_bitmap_xor}) + bit_count(a.bits ^ b.bits ^ {second_bitmap_xor})"
        conditions = [
            "a.token = b.token",
            f"{self._q}L * least(a.size, b.size) >= {self._p}L * greatest(a.size, b.size)",
            self._suffices("least(a.rest, b.rest)", total_size),
            f"{self._p + self._q}L * ({hamming_distance}) <= {self._q - self._p}L * ({total_size})",
        ]
        left_key = "struct(a.key, a.line_no)"
        right_key = "struct(b.key, b.line_no)"
        return (
            left.alias("a")
            .join(right.alias("b"), expr(" AND ".join(conditions)))
            .selectExpr(
                f"greatest({left_key}, {right_key}) AS later",
                f"least({left_key}, {right_key}) AS earlier",
                "if(a.key = b.key, a.line_no > b.line_no, a.key > b.key) AS is_later",
            )
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs on their actual words and return the later line of each match."""
        pairs = self._work.store(candidates.select("later", "earlier").distinct())
        line_numbers = (
            pairs.selectExpr("inline(array(later, earlier))")
            .groupBy("key")
            .agg(collect_set("line_no").alias("numbers"))
        )
        select_lines_expr = (
            "lines -> transform(numbers, i -> struct(i AS line_no, lines[i] AS line))"
        )
        lines = self._work.store(
            self._texts.join(self._work.lookup(line_numbers), "key")
            .selectExpr(
                "key",
                f"inline(transform(array({_SPLIT_LINES_EXPR}), {select_lines_expr})[0])",
            )
            .withColumn("line", _normalize_whitespace(col("line")))
            .select(
                struct(*_LINE_KEY),
                "line",
                size(array_distinct(_split_words(col("line")))),
            )
            .toDF("place", "line", "size")
        )
        for side in ("earlier", "later"):
            pairs = pairs.join(lines.toDF(side, f"{side}_line", f"{side}_size"), side)
        shared_words = array_intersect(
            _split_words(col("earlier_line")), _split_words(col("later_line"))
        )
        return (
            pairs.withColumn("overlap", size(shared_words))
            .filter(self._suffices("overlap", "earlier_size + later_size"))
            .select("later.*")
            .distinct()
        )


def _normalize_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace other than line feeds with spaces, which are fastest to split on."""
    whitespace_chars = "\t\v\f\r"
    needs_normalizing = reduce(
        or_, (text.cast("binary").contains(lit(c.encode())) for c in whitespace_chars)
    )
    return when(
        needs_normalizing,
        translate(text, whitespace_chars, " " * len(whitespace_chars)),
    ).otherwise(text)


def _split_words(normalized_line: Column) -> Column:
    return array_remove(split(normalized_line, " "), "")


def _hash_line_words(texts: DataFrame) -> DataFrame:
    """Return one row per line with the ``hashes`` of its distinct words."""
    hashes_expr = "array_distinct(transform(split(line, ' '), word -> xxhash64(word)))"
    return (
        texts.withColumn("text", _normalize_whitespace(col("text")))
        .selectExpr("key", f"posexplode({_SPLIT_LINES_EXPR}) AS (line_no, line)")
        .selectExpr(*_LINE_KEY, f"array_remove({hashes_expr}, xxhash64('')) AS hashes")
    )


def _sort_tokens_by_frequency(lines: DataFrame) -> DataFrame:
    """Encode each line's distinct words as integer ``tokens``, sorted by ascending frequency."""
    mask_expr = f"coalesce(bigint(grades[{_SLOT_EXPR}]), 0L)"
    tokens_expr = (
        f"transform(hashes, hash -> hash ^ shiftleft({mask_expr}, {_HASH_BITS}))"
    )
    lines_with_lookup = lines.withColumn("grades", _build_frequency_lookup(lines))
    return lines_with_lookup.selectExpr(
        *_LINE_KEY, f"sort_array({tokens_expr}) AS tokens"
    )


def _build_frequency_lookup(lines: DataFrame) -> Column:
    """Build a fixed-size array with one XOR mask per hash slot.

    Applying a mask replaces the top byte of a hash with its slot's log-scaled frequency.
    """
    slots = lines.selectExpr("explode(hashes) AS hash").selectExpr(
        f"{_SLOT_EXPR} AS slot"
    )
    all_slots = lines.sparkSession.range(2**_SLOT_BITS).toDF("slot")
    counts = all_slots.join(slots.groupBy("slot").count(), "slot", "left").fillna(1)
    top_byte = f"shiftright(slot, {_SLOT_BITS - 8})"
    masks_by_slot = (
        f"sort_array(collect_list(256 * slot + (int(2 * log2(count)) ^ {top_byte})))"
    )
    return counts.selectExpr(
        f"transform({masks_by_slot}, n -> tinyint((n + 128) % 256 - 128))"
    ).scalar()
