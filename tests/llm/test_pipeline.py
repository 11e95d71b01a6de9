import os

import numpy as np
import tiktoken

import corpus_pipeline
from vitrine.llm import byte_bpe


def test_stages_keep_clean_documents(corpus_spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = corpus_spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = corpus_pipeline.run(corpus_spark, folder).collect()
    assert 0.6 * len(texts) < len(rows) < len(texts)
    ranks = byte_bpe.read_ranks(corpus_spark, byte_bpe.default_ranks_path())
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in rows:  # repeated lines may have gone; all others are there, in their order
        lines = iter((texts[row.doc_id] or "").split("\n"))
        assert all(line in lines for line in encoding.decode(np.frombuffer(row.ids, dtype="<u4").tolist()).split("\n"))
