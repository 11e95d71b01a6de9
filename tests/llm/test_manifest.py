import os
import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from vitrine.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The root of `nodes` and, for each of them, its runs on the way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for path, i in zip(paths, at, strict=True):
            path.append((runs[i // 3], i % 3))
        at = [i // 3 for i in at]
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], paths


def by_hand(rows):
    """The expected rows from (doc_id, text, lang, source, n_chars), each with all hashes computed anew."""
    listed = lambda r, text: digest("".join(map(field, (r[0], r[3], r[2], r[4], text))))
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, out = {}, []
    for source in sources:
        held = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0], listed(r, r[1])))
        trees[source] = held, *climb([listed(r, r[1]) for r in held])
    root, upper = climb([trees[s][1] for s in sources])
    for source, above in zip(sources, upper, strict=True):
        held, subroot, paths = trees[source]
        for row, path in zip(held, paths, strict=True):
            leaf = node = listed(row, row[1])
            if zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[1] is not None:
                node = listed(row, row[1].replace("\n", ""))
            siblings = []
            for run, slot in path + above:
                siblings += run[:slot] + run[slot + 1 :]
                node = digest("".join([*run[:slot], node, *run[slot + 1 :]]))
            out.append((row[0], leaf, subroot, root, digest("".join(siblings)), node, node == root))
    return sorted(out)


def verified(rows):
    """`rows` with their digests as listed and after a made-up fault: half of them lost their line breaks."""
    lost = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    digests = [manifest.fields_digest("doc_id", "source", "lang", "n_chars", text) for text in (F.col("text"), lost)]
    listed = rows.select("*", digests[0].alias("listed"), digests[1].alias("now"))
    return sorted(map(tuple, manifest.verify_rows(listed, "doc_id", "source", "listed", "now").collect()))


def test_small_table(corpus_spark):
    rows = [(i, f"line {i}\nend", "en", "large", i) for i in range(800)]  # three blocks and a run of one
    rows += [(1000 + i, "\n" * (i % 3), "de", "middle", None) for i in range(244)]
    rows += [(2000 + i, None if i % 2 else "é\n", None, None, 3) for i in range(4)]
    rows += [(3000, "alone\n", "en", "", 6), (3001, "alone", "en", "é", 5), (3002, "alone", "en", "z", 5)]
    rows += [(4000, "twice\n", "en", "z", 5), (4000, "twice\n", "en", "z", 5), (4000, "other", "en", "z", 5)]
    got = verified(corpus_spark.createDataFrame([(*r, "x") for r in rows], f"{SCHEMA}, root string"))
    assert got == by_hand(rows)
    assert {r[-1] for r in got} == {True, False}


def test_one_row_and_no_rows(corpus_spark):
    row = (1, "a", "en", "s", 1)
    assert verified(corpus_spark.createDataFrame([row], SCHEMA)) == by_hand([row])
    assert verified(corpus_spark.createDataFrame([], SCHEMA)) == []


def test_all_documents(corpus_spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = corpus_spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    assert verified(docs) == by_hand([tuple(r) for r in docs.collect()])
