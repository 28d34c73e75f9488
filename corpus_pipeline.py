"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the labels and the benchmark.
All stages but the last preserve the input schema and update ``n_chars`` when the text changes.
Null text is treated as empty, rows with a null or duplicate doc_id are separate documents, and
empty input produces empty output. See ``reckonry.llm.corpus`` for details.
"""

from pyspark.sql import DataFrame, SparkSession

from reckonry.llm.decontamination import decontaminate
from reckonry.llm.jaccard_join import drop_near_duplicates
from reckonry.llm.line_dedup import drop_repeated_lines
from reckonry.llm.packing import tokenize_and_chunk, pack_chunks
from reckonry.llm.quality import drop_low_quality
from reckonry.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SEQUENCE_TOKENS
from reckonry.llm.tables import read_table, read_training_labels
from reckonry.llm.workspace import Workspace, persist_for_application


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents. Keep all documents if there are no usable labels."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines. A document may be left with empty text."""
    return drop_repeated_lines(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove isolated benchmark passages from the rest."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs and position in a packed sequence."""
    chunks = tokenize_and_chunk(
        docs, PACKING_TOKENIZER, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", remove_benchmark_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return persist_for_application(last_stage(spark, docs, sf_dir))
