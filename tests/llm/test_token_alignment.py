import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from types import SimpleNamespace

import pytest
import sentencepiece
from tokenizers import Tokenizer

from vitrine.llm import jobs, token_alignment
from vitrine.llm.token_alignment import align_tokenizers, read_vocabularies, weigh_links


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def by_hand(tokenizers, texts):
    """The expected numbers and groups of each text, from whole texts and every pair of ends."""
    first, second = tokenizers
    shown = {c: b for b in range(256) for c in [chr(b)] if c.isprintable() and b not in (32, 173)}
    hidden = [b for b in range(256) if b not in shown.values()]
    shown |= {chr(256 + i): b for i, b in enumerate(hidden)}
    rows, counts = [], Counter()
    for text in texts:
        a_ids = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = second.encode(text) if text else []
        a = [bytes(shown[c] for c in first.id_to_token(i)) for i in a_ids]
        b = [second.id_to_piece(i) for i in b_ids]
        b = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode() for p in b]
        if not text or not b"".join(a) == b"".join(b) == (" " + text).encode():
            rows.append((0, 0, [], []))
            continue
        ends = [[sum(map(len, side[: i + 1])) for i in range(len(side))] if len(side) < 500 else None for side in (a, b)]
        for n, side in enumerate((a, b)):
            if ends[n] is None:
                ends[n], total = [], 0
                for token in side:
                    total += len(token)
                    ends[n].append(total)
        where = {end: j for j, end in enumerate(ends[1])}
        links = [(i, where[end]) for i, end in enumerate(ends[0]) if end in where]
        groups, i, j = [], 0, 0
        for x, y in links:
            groups.append(",".join(map(str, a_ids[i : x + 1])) + "|" + ",".join(map(str, b_ids[j : y + 1])))
            i, j = x + 1, y + 1
        pairs = [(a_ids[x], b_ids[y]) for x, y in links]
        counts.update(pairs)
        rows.append((len(a_ids), len(b_ids), groups, pairs))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (n_a, n_b, ";".join(groups), len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs))
        for n_a, n_b, groups, pairs in rows
    ]


def test_odd_texts(corpus_spark, tokenizers):
    rng = random.Random(4)
    texts = [None, "", " ", "  two  spaces ", "a", "▁", "one ▁ mark", "<|endoftext|> <s> <unk> <0x41>", "你好世界 \U0001f600"]
    texts += ["don't  stop\n\n\tnow  then", "word " * 300, "é İ \x00 \x7f", "x" * 3000, " " * 3000]
    texts += ["".join(rng.choice("ab \n'1.é世") for _ in range(400)) for _ in range(20)]
    docs = corpus_spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id int, links string")
    vocabularies = read_vocabularies(corpus_spark)
    aligned = weigh_links(align_tokenizers(docs, vocabularies), vocabularies)
    got = [tuple(r) for r in aligned.orderBy("doc_id").drop("doc_id", "links").collect()]
    assert got == by_hand(tokenizers, texts)


def test_long_texts_are_cut_without_effect(tokenizers, corpus_spark, monkeypatch):
    texts = ["It's  a long_text, with 12 34 numbers été мир мир and more. " * 5]
    whole = by_hand(tokenizers, texts)[0]
    aligner = token_alignment._Aligner(*read_vocabularies(corpus_spark))
    monkeypatch.setattr(token_alignment, "PART_CHARS", 7)
    assert tuple(aligner.align(texts[0]).values())[:3] == whole[:3]


def test_words_are_tokenised_once(corpus_spark):
    aligner = token_alignment._Aligner(*read_vocabularies(corpus_spark))
    encode, sent = aligner.b_model.encode, []
    aligner.b_model = SimpleNamespace(encode=lambda text: encode(sent.append(text) or text))
    first = aligner.align("the cat and the dog " * 100 + "sleep")
    assert first["n_a"] == 501 and sent == ["the cat and dog sleep"]
    assert aligner.align("dog and cat sleep")["n_b"] == 4 and len(sent) == 1


def test_empty_table(corpus_spark):
    vocabularies = read_vocabularies(corpus_spark)
    docs = corpus_spark.createDataFrame([], "doc_id string, text string")
    assert weigh_links(align_tokenizers(docs, vocabularies), vocabularies).collect() == []


def test_job_on_all_documents(corpus_spark, tokenizers):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = corpus_spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    got = [tuple(r) for r in jobs.document_token_links(corpus_spark, folder).orderBy("doc_id").collect()]
    want = []
    for doc, (n_a, n_b, groups, n_links, n_best, total) in zip(docs, by_hand(tokenizers, [d.text for d in docs]), strict=True):
        digest = sha256(groups.encode()).hexdigest() if n_a else ""
        want.append((doc.doc_id, n_a, n_b, n_links, n_links, n_best, total, digest))
    assert got == want
