import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.test_token_counts import load_reference_encoder


def test_packed_output_reflects_every_stage(spark, sample_dir, sample_texts, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    high_quality_ids = [row["doc_id"] for row in labels if row["quality"] == 1]
    low_quality_ids = [row["doc_id"] for row in labels if row["quality"] == 0]
    words = " ".join(sample_texts[doc_id] for doc_id in high_quality_ids).split()[::-7]
    clean_text, unique_line, prefix = (
        " ".join(words[start : start + 120]) for start in (0, 200, 400)
    )
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    injected_docs = {
        -4: clean_text,
        -3: f"{unique_line}\n{clean_text}",
        -2: "\n".join([" ".join(words[:60]), " ".join(words[60:120])]),
        -1: " ".join([prefix, *benchmark_text.split()]),
    }
    texts = injected_docs | sample_texts
    table = pa.table({"doc_id": list(texts), "text": list(texts.values())})
    pq.write_table(table, tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")

    doc_tokens = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        doc_tokens.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    encode = load_reference_encoder("byte_bpe_50k.json")
    assert (doc_tokens[-4], doc_tokens[-3]) == (
        [*encode(clean_text), 2],
        [*encode(unique_line), 2],
    )
    assert -2 not in doc_tokens and -1 not in doc_tokens
    assert np.mean([doc_id in doc_tokens for doc_id in low_quality_ids]) < 0.05
    assert np.mean([doc_id in doc_tokens for doc_id in high_quality_ids]) > 0.8
