"""Nearest neighbours of vectors by largest inner product, searched along shifted Hilbert curves.

Vectors near each other are mostly near on a space-filling curve as well, though any one curve separates some of them.
So several curves are used, each through its own random projection of the vectors and with its own shift. Spark sorts the
vectors along every curve and cuts it into blocks of equal numbers of rows. Each query is compared with all vectors in a
window of blocks around its own, and the best of all windows are ranked by their exact inner products.

Equal vectors are searched as one, which carries the smallest ids among them: however many there are, a query meets those
that win the tie.

The wider the windows, the higher the recall. Vectors without low-dimensional structure need wide ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.ranking import global_rank
from vitrine.session import fresh_folder

DIMENSIONS, BITS = 4, 12  # of the space that each curve fills
_SHARES = 64  # in which the ids of one vector are sorted out


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of points with coordinates from 0 to 2**bits - 1, one row per point.

    Follows Skilling's transform: per bit, the axes are exchanged or inverted as the curve turns; the bits of the results,
    in Gray code, are the position.
    """
    axes = [column.copy() for column in points.T.astype(np.uint64)]
    for bit in range(bits - 1, 0, -1):
        high, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for axis in axes:
            inverted = (axis & high) != 0
            exchanged = np.where(inverted, np.uint64(0), (axes[0] ^ axis) & low)
            axes[0] ^= np.where(inverted, low, exchanged)
            if axis is not axes[0]:
                axis ^= exchanged
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> np.uint64(bit)) & np.uint64(1) > 0, np.uint64((1 << bit) - 1), np.uint64(0))
    keys = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << np.uint64(1)) | (((axis ^ turned) >> np.uint64(bit)) & np.uint64(1))
    return keys.astype(np.int64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _distinct(rows: DataFrame, most: int) -> DataFrame:
    """Each different vector `v` once, with its `most` smallest ids, its smallest as `id`, its rows and if any is a query."""
    share = F.pmod(F.xxhash64("id"), F.lit(_SHARES))
    order = Window.partitionBy("v", "share").orderBy("id")
    smallest = rows.select("v", "id", share.alias("share")).withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    ids = smallest.groupBy("v", "share").agg(F.collect_list("id").alias("ids")).groupBy("v")
    ids = ids.agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, most).alias("ids"))
    counts = rows.groupBy("v").agg(F.count(F.lit(1)).alias("n"), F.max("is_query").alias("is_query"))
    return ids.join(counts, "v").select(F.element_at("ids", 1).alias("id"), "v", "ids", "n", "is_query")


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    curves: int = 8,
    window: float = 0.1,
    block_rows: int = 4096,
) -> DataFrame:
    """The `neighbours` nearest vectors found for each row that fulfils `is_query`, other than itself.

    Columns: query_id, rank (from 1), vec_id, score (the inner product in double precision); equal scores go by key.
    `window` is the share of each curve searched on either side of a query, at least one block. Vectors that are null,
    zero or of an unusual length, or that hold null or non-finite components, take no part. Keys must be unique.
    """
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(key).alias("id"), is_query.alias("is_query"), values.alias("v"))
    rows = rows.where(finite & F.exists("v", lambda x: x != 0))
    folder = fresh_folder(vectors.sparkSession, "distinct-vectors")  # read by several joins
    distinct = _distinct(rows, neighbours + 1)
    distinct.write.parquet(folder)
    distinct = vectors.sparkSession.read.schema(distinct.schema).parquet(folder)
    sizes = distinct.groupBy(F.size("v").alias("size")).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("different"),
        F.max(F.aggregate("v", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x)))).alias("most"),
    )
    usual = sizes.orderBy(F.desc("n"), "size").first()
    size, _, total, most = usual or (1, 0, 0, 1.0)
    distinct = distinct.where(F.size("v") == size)

    random = np.random.default_rng(7)
    axes = [np.linalg.qr(random.normal(size=(size, min(size, DIMENSIONS))))[0] for _ in range(curves)]
    shifts = random.random((curves, min(size, DIMENSIONS)))
    reach = most * size**0.5  # no projection is longer than the vector

    @F.pandas_udf("array<long>")
    def positions(column: pd.Series) -> pd.Series:
        points = np.stack(column.to_list()) / reach
        places = [(points @ a + 1) / 3 + s / 3 for a, s in zip(axes, shifts, strict=True)]
        scaled = [np.clip(p * (1 << BITS), 0, (1 << BITS) - 1) for p in places]
        return pd.Series(list(np.stack([hilbert_keys(p, BITS) for p in scaled], axis=1)))

    placed = distinct.select("id", "is_query", F.posexplode(positions("v")).alias("curve", "position"))
    ranked = global_rank(placed, [F.col("curve"), F.col("position"), F.col("id")], "place")
    block = F.floor((F.col("place") - 1 - F.col("curve") * total) / block_rows)
    ranked = ranked.select("id", "is_query", "curve", block.alias("block"))
    blocks = -(-total // block_rows)
    reach_blocks = max(1, round(window * blocks))
    around = F.sequence(F.greatest(F.col("block") - reach_blocks, F.lit(0)), F.least(F.col("block") + reach_blocks, F.lit(blocks - 1)))
    asked = ranked.where("is_query").select("id", "curve", F.explode(around).alias("block"))
    wanted = neighbours + 1  # a query's own row is left out at the end
    by_id = distinct.select("id", "v")

    def search(queries: pa.Table, others: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(others):
            asked, held = _matrix(queries["v"]), _matrix(others["v"])
            query_ids, ids = (t["id"].to_numpy() for t in (queries, others))
            for start in range(0, len(asked), 256):
                products = asked[start : start + 256] @ held.T
                for query_id, query, row in zip(query_ids[start:], asked[start:], products, strict=False):
                    last = np.partition(row, -wanted)[-wanted] if len(row) > wanted else -np.inf
                    near = np.flatnonzero(row >= last - 1e-9 * reach**2)
                    exact = (held[near] * query).sum(axis=1)  # unlike a matrix product, equal for equal vectors
                    best = np.lexsort((ids[near], -exact))[:wanted]
                    found["query_id"].append(np.full(len(best), query_id))
                    found["vec_id"].append(ids[near][best])
                    found["score"].append(exact[best])
        joined = {name: np.concatenate(parts) if parts else [] for name, parts in found.items()}
        return pa.table(joined, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    columns = ["curve", "block", "id", "v"]  # toDF keeps Spark from confusing both sides, which share their origin
    queries, others = (side.join(by_id, "id").select(columns).toDF(*columns) for side in (asked, ranked))
    found = queries.groupBy("curve", "block").cogroup(others.groupBy("curve", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda pairs: pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).drop("rank")
    ids = distinct.select(F.col("id").alias("vec_id"), "ids")
    pairs = best(found.dropDuplicates(["query_id", "vec_id"])).join(ids, "vec_id")
    pairs = best(pairs.select("query_id", "score", F.explode("ids").alias("vec_id")))
    near = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id", "score"))).alias("near")
    lists = pairs.groupBy(F.col("query_id").alias("id")).agg(near).join(by_id, "id").select("v", "near")
    asking = rows.where("is_query").select(F.col("id").alias("query_id"), "v").join(lists, "v")
    others = F.slice(F.filter("near", lambda pair: pair.vec_id != F.col("query_id")), 1, neighbours)
    ranks = asking.select("query_id", F.posexplode(others).alias("place", "pair"))
    return ranks.select("query_id", (F.col("place") + 1).alias("rank"), "pair.vec_id", "pair.score")
