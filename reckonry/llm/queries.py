"""Queries that run each operator with its production settings on the full tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, regexp_replace, sha2, trim

from reckonry.llm.corpus import text_or_empty
from reckonry.llm.decontamination import find_contamination
from reckonry.llm.exact_dedup import find_exact_duplicates
from reckonry.llm.jaccard_join import find_near_duplicates
from reckonry.llm.line_dedup import find_repeated_lines
from reckonry.llm.packing import tokenize_and_chunk, pack_chunks
from reckonry.llm.quality import score_quality
from reckonry.llm.sharding import write_shards
from reckonry.llm.substring_dedup import remove_repeated_passages
from reckonry.llm.tables import HOLDOUT_PREDICATE, read_table, read_training_labels
from reckonry.llm.token_counts import count_tokens
from reckonry.storage.scratch import create_scratch_folder

COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, its link count, and whether it is kept."""
    clusters = find_near_duplicates(_texts(spark, sf_dir))
    return clusters.select("doc_id", "class_id", "n_links", "kept")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as shards to a scratch folder and return their shard assignments."""
    docs = read_table(spark, sf_dir, "documents")
    return write_shards(docs, f"{create_scratch_folder(spark)}/shards").select(
        "doc_id",
        "shard_id",
        "depth",
        "prefix",
        "key_hash",
        "n_bytes",
        "shard_bytes",
        "oversized",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return word counts and a digest of each remaining text."""
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeated_passages(_texts(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, training without the holdout labels."""
    scored = score_quality(_texts(spark, sf_dir), read_training_labels(spark, sf_dir))
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(accepted) AS predicted",
        "strength",
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_tokens(_texts(spark, sf_dir), COUNTING_TOKENIZER)
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near duplicates of earlier lines, and its text with them removed."""
    return find_repeated_lines(_texts(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "text",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the highest doc_id is kept."""
    docs = _texts(spark, sf_dir).withColumn("text_sha256", sha2(text_or_empty(), 256))
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matching items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(_texts(spark, sf_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token id checksum and position in a packed sequence."""
    docs = _texts(spark, sf_dir)
    chunks = tokenize_and_chunk(
        docs, PACKING_TOKENIZER, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
