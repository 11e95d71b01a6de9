import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.llm import byte_bpe, jobs

TEXTS = [
    "It's the  first\n\n text, isn't it?  ",
    None,
    "",
    "   ",
    "a\x1cb\u0085c d e\x0bf",
    "naïve 日本語 ½ ² ١٢٣ 🙂🙂 'll 'LL",
    "<|endoftext|> is ordinary text",
    "word " * 30_000,
    "x" * 50_000,
    "It's the  first\n\n text, isn't it?  ",
]


@pytest.fixture(scope="module")
def ranks(corpus_spark):
    return byte_bpe.read_ranks(corpus_spark, byte_bpe.default_ranks_path())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("block_chars", [1, 8 << 20])
def test_ids_equal_the_library_and_decode_to_the_text(corpus_spark, ranks, library, monkeypatch, block_chars):
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", block_chars)
    rows = [(i, text, "x", "y") for i, text in enumerate(TEXTS)]
    docs = corpus_spark.createDataFrame(rows, "doc_id long, text string, ids string, block string")
    encoded = byte_bpe.encode_texts(docs, ranks)
    tokens = byte_bpe.decode_ids(encoded.withColumn("numbers", byte_bpe.ids_as_array(encoded.ids)), ranks).collect()
    assert sorted(row.doc_id for row in tokens) == list(range(len(TEXTS)))
    for row in tokens:
        text = TEXTS[row.doc_id] or ""
        assert row.numbers == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


@settings(deadline=None, max_examples=300)
@given(st.text(max_size=60))
def test_words_of_any_text_equal_those_of_the_library(text):
    ranks = {bytes([b]): b for b in range(256)}
    merged = tiktoken.Encoding("bytes", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert "".join(byte_bpe._split_pattern().findall(text)) == text
    assert merged.decode_bytes(merged.encode_ordinary(text)).decode() == text


def test_empty_table(corpus_spark, ranks):
    docs = corpus_spark.createDataFrame([], "doc_id string, text string")
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks).collect() == []


def test_job_equals_the_library(corpus_spark, library):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in corpus_spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in jobs.documents_as_tokens(corpus_spark, folder).collect():
        ids = np.array(library.encode_ordinary(texts[row.doc_id]), dtype="<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts.pop(row.doc_id).encode()).hexdigest()
    assert not texts
