"""Token counting with an Arrow UDF that returns only the counts to Spark."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from reckonry.llm.arrays import slice_by_bytes
from reckonry.llm.corpus import text_or_empty
from reckonry.llm.tokenizing import Encoder, read_vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each document's full text, without a shuffle.

    No special tokens are added. Special-token strings within a text follow the tokenizer
    library's default handling.

    Both counts are 0 for null and empty texts. Long texts are split only at boundaries that do not
    affect tokenization. Rows are processed independently, so doc_id may be null or duplicated.
    Other columns pass through unless their names collide with the added columns. Empty input
    produces an empty result.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or Encoder(vocabulary)
            lengths = np.zeros(len(texts), np.int64)
            for chunk in slice_by_bytes(texts):
                lengths[chunk] = encoder.lengths(texts[chunk])
            yield pa.array(lengths)

    text = text_or_empty()
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": n_tokens(text)}
    )
