import os
import random
import re

import xxhash

from vitrine.llm import fingerprints, jobs
from vitrine.llm.fingerprints import close_fingerprints, fingerprint_groups, text_fingerprint


def plain_fingerprint(text, size=3):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def by_comparing_all(prints):
    """The smallest key that each key reaches, from all pairs of (key, fingerprint)."""
    points = sorted({p for _, p in prints})
    group = {p: p for p in points}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(points):
        for b in points[:i]:
            if (a ^ b).bit_count() <= 2:
                group[top(a)] = top(b)
    least = {}
    for key, p in prints:
        least[top(p)] = min(key, least.get(top(p), key))
    return {key: least[top(p)] for key, p in prints}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprint_of_odd_texts(monkeypatch):
    monkeypatch.setattr(fingerprints, "_WORDS_AT_ONCE", 5)
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "ONE two", "É\x0bé x", "a b c d", "a b c d e ", "a b c d e f"]
    texts += [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (4, 9, 10, 11, 50)]
    assert [text_fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_groups_of_a_small_table(corpus_spark):
    base = [f"word{i}" for i in range(200)]
    rng = random.Random(2)
    rows = [(5, None, "x"), (3, "", None), (9, "lonely", "x")]
    for i in range(150):
        words = list(base)
        words[rng.randrange(200)] = f"other{i % 100}"
        rows.append((10 + i, " ".join(words), "x"))
    docs = corpus_spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = {r.doc_id: r.component_id for r in fingerprint_groups(docs).collect()}
    assert got == by_comparing_all([(key, plain_fingerprint(text)) for key, text, _ in rows])


def test_empty_table(corpus_spark):
    assert fingerprint_groups(corpus_spark.createDataFrame([], "doc_id string, text string")).collect() == []


def test_crowded_halves_lose_no_link(corpus_spark):
    rng = random.Random(3)
    points = {0, (1 << 64) - 1}
    for _ in range(4):
        centre = rng.getrandbits(64)
        for _ in range(300):  # hundreds that share a half, some of them close to each other
            points.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.choice([1, 2, 3, 6]))}))
    near = close_fingerprints(corpus_spark.createDataFrame([(signed(p),) for p in points], "point long"))
    links = near.collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 2 for r in links)
    group = {signed(p): {signed(p)} for p in points}
    for r in links:
        if group[r.a] is not group[r.b]:
            group[r.a] |= group[r.b]
            for p in group[r.b]:
                group[p] = group[r.a]
    got = {p: min(members) for p, members in group.items()}
    assert got == by_comparing_all([(signed(p), p) for p in points])


def test_job_equals_comparing_all(corpus_spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = corpus_spark.read.parquet(f"{folder}/documents.parquet").collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs}
    groups = by_comparing_all(list(prints.items()))
    got = jobs.documents_by_fingerprint(corpus_spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted((key, f"{p:016x}", groups[key]) for key, p in prints.items())
