"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row that it belongs to them.

The rows of each part of the dataset, say of a source, are the leaves of a tree, in the order of their keys. Runs of three
nodes are hashed into one until a single digest is left for the part, and the digests of the parts make one for the dataset
in the same way.

A parent keeps a copy of its hash's state before each child. To see what the digest of the dataset would be with another
leaf, the hash goes on from the state before that leaf, with the new digest and the siblings on the right only, and so on
up the tree.

Trees are cut into blocks of a few levels, so that no task holds a large part: the tops of all blocks are the nodes of the
next, much smaller table. The parents above a block go to it as a short path, and its rows are folded where they lie.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.ranking import global_rank
from vitrine.session import cut_lineage

ARITY = 3
LEVELS = 5  # of a block
BLOCK = ARITY**LEVELS
_PATH = T.ArrayType(T.StructType().add("slot", T.IntegerType()).add("nodes", T.ArrayType(T.StringType())))
_CHECK = T.StructType().add("proof", T.StringType()).add("folded", T.StringType())


class _Parent:
    """The digest of a run of nodes, with the state of its hash before each of them."""

    def __init__(self, nodes: list[str]):
        self.nodes, self.states = nodes, []
        state = sha256()
        for node in nodes:
            self.states.append(state.copy())
            state.update(node.encode())
        self.digest = state.hexdigest()

    def folded(self, slot: int, node: str) -> str:
        """The digest with `node` in place of the one in `slot`."""
        state = self.states[slot].copy()
        state.update("".join([node, *self.nodes[slot + 1 :]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> str:
        return "".join(self.nodes[:slot] + self.nodes[slot + 1 :])


def _levels(nodes: list[str], of: int) -> list[list[_Parent]]:
    """The parents above the nodes of a block, level by level; `of` is the number of nodes in the whole tree."""
    levels: list[list[_Parent]] = []
    while len(levels) < LEVELS if of > BLOCK else len(nodes) > 1:
        levels.append([_Parent(nodes[i : i + ARITY]) for i in range(0, len(nodes), ARITY)])
        nodes = [parent.digest for parent in levels[-1]]
    return levels


@F.udf(T.StringType(), useArrow=True)
def _top(nodes: list[str], of: int) -> str:
    levels = _levels(list(nodes), of)
    return levels[-1][0].digest if levels else nodes[0]


@F.udf(T.ArrayType(_PATH), useArrow=True)
def _paths(nodes: list[str], of: int) -> list[list[dict]]:
    """For each node of a block, the runs of nodes that it and its parents stand in, up to the top of the block."""
    levels, paths = _levels(list(nodes), of), []
    for i in range(len(nodes)):
        steps = []
        for parents in levels:
            i, slot = divmod(i, ARITY)
            steps.append({"slot": slot, "nodes": parents[i].nodes})
        paths.append(steps)
    return paths


@F.udf(T.ArrayType(_CHECK), useArrow=True)
def _folded(leaves: list[str], found: list[str], of: int, above: list) -> list[dict]:
    """For each leaf of a block, the digest of its siblings up to the root and the root with the digest found instead."""
    levels, results = _levels(list(leaves), of), []
    upper = [(_Parent(list(step["nodes"])), step["slot"]) for step in above]
    upper_siblings = "".join(parent.siblings(slot) for parent, slot in upper).encode()
    for i, node in enumerate(found):
        proof = sha256()
        for parents in levels:
            i, slot = divmod(i, ARITY)
            proof.update(parents[i].siblings(slot).encode())
            node = parents[i].folded(slot, node)
        proof.update(upper_siblings)
        for parent, slot in upper:
            node = parent.folded(slot, node)
        results.append({"proof": proof.hexdigest(), "folded": node})
    return results


def fields_digest(*values: Column | str) -> Column:
    """SHA-256 of some values of a row: each as its number of UTF-8 bytes, a colon and its text; a null as `-`."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _blocks(nodes: DataFrame, *fields: str) -> DataFrame:
    """`nodes` (tree, place in it, number of nodes there, digest) by block, in the order of their places."""
    block = F.floor(F.col("place") / BLOCK).alias("place")
    held = F.array_sort(F.collect_list(F.struct("place", "digest", *fields))).alias("nodes")
    return cut_lineage(nodes.groupBy("tree", block, "of").agg(held))


def _under_roots(blocks: DataFrame, largest: int) -> DataFrame:
    """`blocks` with the root of their tree and the path from the block to it; `largest` is the size of the largest tree."""
    tops = blocks.select("tree", "place", F.ceil(F.col("of") / BLOCK).alias("of"), _top("nodes.digest", "of").alias("digest"))
    if largest > BLOCK:
        upper = _nodes_under_roots(tops, -(-largest // BLOCK))
    else:
        upper = tops.select("tree", "place", F.col("digest").alias("root"), F.array().cast(_PATH).alias("path"))
    return blocks.join(upper, ["tree", "place"])


def _nodes_under_roots(nodes: DataFrame, largest: int) -> DataFrame:
    """The root of each node's tree and the path from the node to it."""
    blocks = _under_roots(_blocks(nodes), largest)
    each = F.explode(F.arrays_zip(F.col("nodes.place").alias("place"), _paths("nodes.digest", "of").alias("own")))
    found = blocks.select("tree", "root", "path", each.alias("node"))
    return found.select("tree", F.col("node.place").alias("place"), "root", F.concat("node.own", "path").alias("path"))


def verify_rows(rows: DataFrame, key: str, part: str, leaf: str = "leaf", found: str = "found") -> DataFrame:
    """Build the manifest of `rows` and check each row against it.

    `leaf` is the digest of each row as it was listed, `found` that of the row as it is now. Returns for each row `key`,
    `leaf`, `subroot` (of its part), `root`, `proof_sha256` (the digest of all siblings on the way to the root),
    `folded_root` (what the root would be with `found` in place of the leaf) and `verified`, whether that is the root.
    Parts are ordered by name and rows by key, nulls first in both; rows with equal keys by their leaf. Without rows there is
    no manifest.
    """
    named = rows.select(F.col(part).alias("part"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.col(found).alias("found"))
    order = [F.col(c).asc_nulls_first() for c in ("part", "key", "digest", "found")]
    ranked = global_rank(named, order, "rank")
    parts = ranked.groupBy("part").agg(F.min("rank").alias("tree"), F.count("rank").alias("of"))
    parts = cut_lineage(global_rank(parts, [F.col("tree")], "number", "parts"))
    of_parts = parts.select(F.col("part").alias("of_part"), "tree", "of")
    placed = ranked.join(of_parts, F.col("part").eqNullSafe(F.col("of_part")))
    leaves = _blocks(placed.withColumn("place", F.col("rank") - F.col("tree")), "key", "found")
    sizes = parts.agg(F.max("of"), F.count("of")).first()
    under = _under_roots(leaves, sizes[0] or 0).withColumnRenamed("root", "subroot")

    subroots = under.where("place = 0").select("tree", F.col("subroot").alias("digest")).join(parts, "tree")
    top_nodes = subroots.select(F.lit(0).alias("tree"), (F.col("number") - 1).alias("place"), F.col("parts").alias("of"), "digest")
    top = _nodes_under_roots(top_nodes, sizes[1]).select("place", "root", F.col("path").alias("last_steps"))
    top = top.join(parts.select("tree", (F.col("number") - 1).alias("place")), "place").drop("place")
    folded = _folded("nodes.digest", "nodes.found", "of", F.concat("path", "last_steps"))
    each = F.explode(F.arrays_zip(F.col("nodes").alias("row"), folded.alias("check"))).alias("of_row")
    checked = under.join(top, "tree").select("subroot", "root", each)
    return checked.select(
        F.col("of_row.row.key").alias(key),
        F.col("of_row.row.digest").alias("leaf"),
        "subroot",
        "root",
        F.col("of_row.check.proof").alias("proof_sha256"),
        F.col("of_row.check.folded").alias("folded_root"),
        (F.col("of_row.check.folded") == F.col("root")).alias("verified"),
    )
