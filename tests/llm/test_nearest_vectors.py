import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import jobs
from vitrine.llm.nearest_vectors import hilbert_keys, nearest_vectors


def by_brute_force(vectors, queries, neighbours):
    out = {}
    for q in queries:
        scores = [(-float((np.array(v) * vectors[q]).sum()), i) for i, v in vectors.items() if i != q]
        out[q] = [i for _, i in sorted(scores)[:neighbours]]
    return out


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_small_table_with_odd_vectors(corpus_spark):
    rows = [(i, [float(i % 7), 1.0, float(i % 3)], "x") for i in range(40)]
    odd = [(100, None, "x"), (101, [0.0] * 3, "x"), (102, [1.0, None, 2.0], "x"), (103, [float("nan")] * 3, "x"), (104, [1.0], "x")]
    table = corpus_spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id string")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 4 == 0, neighbours=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == by_brute_force({i: v for i, v, _ in rows}, range(0, 40, 4), 5)
    assert nearest_vectors(table.where("vec_id > 99"), F.lit(True)).where("vec_id <> 104").collect() == []


@pytest.mark.parametrize("block_rows", [128, 4096])
def test_recall(corpus_spark, block_rows):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = corpus_spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in table.collect()}
    rows = nearest_vectors(table, F.col("vec_id") % 20 == 0, block_rows=block_rows).collect()
    best = by_brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert len(rows) == 20 * len(best)
    assert np.mean([r.vec_id in best[r.query_id] for r in rows]) >= 0.9
    assert all(abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-12 for r in rows)


def test_recall_by_id_with_a_third_of_the_vectors_equal(corpus_spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=8) for i in range(3000)}
    vectors = {i: v / np.linalg.norm(v) for i, v in vectors.items()}
    vectors |= {i: vectors[0] for i in range(0, 3000, 3)}
    table = corpus_spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0, block_rows=64).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    best = by_brute_force(vectors, range(0, 3000, 50), 20)
    assert np.mean([len(set(found[q]) & set(best[q])) / 20 for q in best]) >= 0.9
    assert all(found[q] == best[q] for q in best if q % 3 == 0)
