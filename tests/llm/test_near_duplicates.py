import os
import random

import numpy as np
import pytest

from vitrine.llm import jobs, near_duplicates
from vitrine.llm.near_duplicates import MISSED, ROWS, _registers, bands_for, connected_components, estimated_similarity, near_duplicate_groups


def shingles(text, size):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in lower.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_comparing_all(rows, size, percent):
    """Groups from every pair of texts."""
    sets = [(key, shingles(text, size)) for key, text in rows]
    groups = {i: {i} for i in range(len(rows))}
    where = {}
    for i, (_, s) in enumerate(sets):
        for shingle in s:
            where.setdefault(shingle, []).append(i)
    for i, (_, s) in enumerate(sets):
        for j in {j for shingle in s for j in where[shingle] if j > i}:
            shared = len(s & sets[j][1])
            if 100 * shared >= percent * (len(s) + len(sets[j][1]) - shared) and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
    least = [min(rows[k][0] for k in groups[i]) for i in range(len(rows))]
    return sorted((key, len(s), least[i], least[i] == key) for i, (key, s) in enumerate(sets))


def test_small_table(corpus_spark):
    rng = random.Random(3)
    rows = [(90, None), (91, ""), (92, " \t"), (93, "one"), (94, "ONE "), (95, "one two"), (96, "É x y"), (97, "é x y")]
    for group in range(12):
        words = [f"w{rng.randrange(10_000)}" for _ in range(rng.choice([6, 40, 300]))]
        for _ in range(12):
            words = list(words)  # each copy differs a little from the one before
            words[rng.randrange(len(words))] = f"v{rng.randrange(10_000)}"
            rows.append((100 + len(rows), " ".join(words)))
    rows.append((7, "long " * 100_000))
    docs = corpus_spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, class string")
    got = near_duplicate_groups(docs, similarity=0.85, shingle_words=3).collect()
    assert sorted(map(tuple, got)) == by_comparing_all(rows, 3, 85)


def test_many_texts_around_the_limit_in_small_blocks(corpus_spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for key in range(150):
        changed = rng.sample(range(120), rng.choice([2, 3, 4]))
        rows.append((key, " ".join(f"v{key}" if i in changed else w for i, w in enumerate(words))))
    docs = corpus_spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicate_groups(docs, similarity=0.85, shingle_words=3).collect()))
    assert got == by_comparing_all(rows, 3, 85)
    assert len({component for _, _, component, _ in got}) > 10


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.85, 1.0])
def test_bands_miss_few_pairs_at_the_limit(similarity):
    assert (1 - similarity**ROWS) ** bands_for(similarity) <= MISSED


def test_empty_table(corpus_spark):
    assert near_duplicate_groups(corpus_spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_estimate_is_close():
    rng = np.random.default_rng(5)
    for shared in (0, 500, 900):
        parts = rng.integers(0, 1 << 63, 2000 - shared, dtype=np.uint64)
        a, b = parts[:1000], parts[1000 - shared :]
        got = estimated_similarity(_registers(a), _registers(b), 1000, 1000)
        assert abs(got - shared / (2000 - shared)) < 0.2


def test_components_of_a_long_chain(corpus_spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 300), (300, 201)]
    found = connected_components(corpus_spark.createDataFrame(links, "a long, b long"))
    want = [(i, 0) for i in range(101)] + [(200, 200), (201, 200), (300, 200)]
    assert sorted(map(tuple, found.collect())) == want


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_job_equals_comparing_all(corpus_spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.doc_id, r.text) for r in corpus_spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, jobs.document_groups(corpus_spark, folder).collect())) == by_comparing_all(rows, 3, 85)
