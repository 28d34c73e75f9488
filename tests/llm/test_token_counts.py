import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reckonry.llm import queries
from reckonry.llm.arrays import slice_by_bytes
from reckonry.llm.token_counts import count_tokens
from reckonry.llm.tokenizing import Encoder, Vocabulary, read_vocabulary
from tests.llm.texts import documents, collect_by_doc_id, generate_text

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2028\u3000\u180e\u200b\u2581\u0301\0",
    *[
        "  ",
        "a",
        "Word",
        "'s",
        "'",
        "12",
        "é",
        "Σ",
        "世",
        "😀",
        "!",
        "<|endoftext|>",
        "<s>",
    ],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text()


def load_reference_encoder(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_encoding_matches_reference_tokenizer(name):
    encoder = Encoder(read_vocabulary(name))
    reference = load_reference_encoder(name)
    assert encoder.cuts

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_matches_reference(texts):
        ids, offsets = encoder.ids(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
            map(reference, texts)
        )

    assert_matches_reference()


def test_encodes_full_text_when_tokenizer_does_not_support_chunking():
    content = read_vocabulary("byte_bpe_50k.json").content
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.pre_tokenizer.add_prefix_space = True
    encoder = Encoder(Vocabulary(".json", tokenizer.to_str().encode()))
    text = "one\ntwo\nthree"
    assert not encoder.cuts
    assert encoder.ids(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids


def test_sample_token_counts_match_reference_tokenizer(spark, sample_dir, sample_texts):
    counts = [
        len(ids)
        for ids in map(
            load_reference_encoder("word_bpe_49k.json"), sample_texts.values()
        )
    ]
    expected = [
        (len(t.encode()), n, n > 2048) for t, n in zip(sample_texts.values(), counts)
    ]
    actual = queries.token_counts(spark, sample_dir)
    assert collect_by_doc_id(actual, "n_bytes", "n_tokens", "over_limit") == expected


def test_counts_tokens_in_null_empty_and_very_long_texts(spark):
    texts = [None, "", generate_text(1, 400_000, vocabulary=900), "x" * 20_000]
    reference = load_reference_encoder("byte_bpe_50k.json")
    actual = collect_by_doc_id(
        count_tokens(documents(spark, texts), "byte_bpe_50k.json"), "n_tokens"
    )
    assert actual == [len(reference(text or "")) for text in texts]


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["aa", "b", "", "c" * 9, "dd", "ee"])
    assert list(slice_by_bytes(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
