import os
import random
import re

import pytest

from vitrine.llm import jobs
from vitrine.llm.decontamination import _common_length, find_leaks


def test_common_length_equals_the_table_of_all_prefixes():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert _common_length(a, b) == table[-1][-1]


def test_copies_and_paraphrases_are_found(corpus_spark):
    rng = random.Random(2)
    text = lambda n: [f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(n)]
    items = [text(rng.randrange(12, 150)) for _ in range(30)]
    docs = [(i, " ".join(text(400))) for i in range(300)] + [(900, None), (901, ""), (902, "x " * 100_000)]
    want = set()
    for i, item in enumerate(items[:20]):
        reworded = [w if rng.random() < 0.85 else f"new{rng.randrange(99)}" for w in item] if i % 2 else item
        docs.append((1000 + i, " ".join(text(rng.randrange(200)) + reworded + text(50))))
        want.add((1000 + i, i))
    docs.append(docs[-1])
    docs = corpus_spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item long")
    items = [(i, ", ".join(item).upper()) for i, item in enumerate(items)] + [(98, None), (99, "")]
    found = find_leaks(docs, corpus_spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_empty_tables(corpus_spark):
    none = corpus_spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = corpus_spark.createDataFrame([(1, 1, "a b c d e f g h")], none.schema)
    assert find_leaks(none, some).collect() == find_leaks(some, none).collect() == []


def test_item_in_a_third_of_all_texts_is_found_in_each(corpus_spark):
    rng = random.Random(3)
    text = lambda n: [f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(n)]
    items, docs, want = [text(40) for _ in range(10)], [], set()
    for i in range(300):
        copy = [w if i % 2 or rng.random() < 0.9 else "new" for w in items[0]] if i % 3 == 0 else []
        docs.append((i, " ".join(text(200) + copy + text(200))))
        want |= {(i, 0)} if copy else set()
    docs = corpus_spark.createDataFrame(docs, "doc_id long, text string")
    items = corpus_spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == want


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_job_finds_all_exact_copies(corpus_spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    words = lambda text: " " + " ".join(re.findall(r"[^\W_]+", (text or "").lower())) + " "
    items = {r.item_id: words(r.text) for r in corpus_spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    docs = {r.doc_id: words(r.text) for r in corpus_spark.read.parquet(f"{folder}/documents.parquet").collect()}
    want = {doc_id for doc_id, text in docs.items() if any(item in text for item in items.values())}
    found = {r.doc_id for r in jobs.leaked_benchmark_items(corpus_spark, folder).collect()}
    assert want and want <= found and len(found - want) <= 1
