"""Groups near-duplicate texts with HyperMinHash sketches and exact checks.

A text is the set of its word shingles. Texts with equal sets form a class, and only classes are compared. The sketch of
a class has a register for each of many hash functions: the smallest hash, kept as its number of leading zeros and the
first bits behind them, 16 bits in all. Classes that agree in a band of registers are candidates. Their similarity is
estimated from the registers, corrected for registers that agree by chance, and then checked on the full sets.

A band shared by many classes never yields all their pairs. Each is compared with one hub, the smallest; classes that are
still in different components after that are compared with a second hub. What is left over is compared in blocks that hold the
sketches and the full sets, inside the tasks, so that only links that join two components become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hashing import in_slices, mix, separators, word_hashes
from vitrine.session import cut_lineage, fresh_folder

ROWS = 5  # registers in a band
MISSED = 1e-5  # share of the pairs exactly as similar as wanted that may agree in no band
MANTISSA_BITS = 10
BLOCK = 2048  # classes that a task compares with each other or with as many others
BLOCK_SHINGLES = 1 << 20  # and their shingles, 8 MiB
_SLOTS = 1 << 26  # of the filter that finds the texts to be checked: 8 MiB


def bands_for(similarity: float) -> int:
    """How many bands two texts of this similarity need to share one in all but `MISSED` of the cases."""
    return math.ceil(math.log(MISSED) / math.log(1 - min(similarity, 0.99) ** ROWS))


@cache
def _multipliers(count: int) -> np.ndarray:
    return np.random.default_rng(4).integers(1, 1 << 63, (count, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of the distinct shingles of each text; a text of fewer words has one shingle, the whole."""
    for _, part in in_slices(texts):
        words, bounds = word_hashes(part, separators(keep_marks=True))
        shingles = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
        for i in range(size):
            shingles = mix(shingles + words[i : len(words) - size + 1 + i] + np.uint64(i))
        for start, stop in zip(bounds, bounds[1:], strict=False):
            if stop - start >= size:
                yield np.unique(shingles[start : stop - size + 1])
            else:
                whole = np.full(min(1, stop - start), stop - start, dtype=np.uint64)
                for word in words[start:stop]:
                    whole = mix(whole + word)
                yield whole


def _registers(shingles: np.ndarray, count: int = 100) -> np.ndarray:
    """For each hash function, the binary logarithm of the smallest hash and the bits behind its leading one."""
    least = np.full(count, (1 << 64) - 1, dtype=np.uint64)
    for start in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[start : start + 2048] * _multipliers(count)).min(axis=1), out=least)
    bits = (np.maximum(least >> np.uint64(1), 1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return (bits - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)


def _sketch(shingles: np.ndarray, n_bands: int) -> dict:
    registers = _registers(shingles, n_bands * ROWS)
    bands = np.arange(n_bands, dtype=np.uint64)
    for row in registers.reshape(n_bands, ROWS).T:
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + row)
    digest = np.array([len(shingles), len(shingles)], dtype=np.uint64)
    digest += np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5555555555555555)).sum()], dtype=np.uint64)
    return {"class": digest.tobytes(), "registers": registers.tobytes(), "bands": bands.view(np.int64).tolist()}


def estimated_similarity(registers: np.ndarray, others: np.ndarray, size, other_size) -> np.ndarray:
    """The Jaccard similarity of sets, from one row of registers each and their sizes.

    Registers of unrelated sets of n and m elements agree by chance with probability 0.72 * n * m / (n + m) ** 2 in 2 **
    MANTISSA_BITS: the mean width of a register's cell, weighted by how both minima are distributed.
    """
    agree = (registers == others).mean(axis=-1)
    chance = 0.7213 * size * other_size / (size + other_size) ** 2 / (1 << MANTISSA_BITS)
    return np.clip((agree - chance) / (1 - chance), 0, 1)


def _shared(shingles: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many shingles a sorted set shares with each of some others. No set is empty."""
    joined = np.concatenate(others)
    at = np.minimum(np.searchsorted(shingles, joined), len(shingles) - 1)
    starts = np.cumsum([0, *map(len, others[:-1])])
    return np.add.reduceat((shingles[at] == joined).astype(np.int64), starts)


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, its smallest reachable node, for every node in `links` (columns a and b).

    Alternates two steps until every node points to one node that points nowhere: every node points its larger
    neighbours, then its smaller ones, to its smallest neighbour. Nodes with very many neighbours are aggregated before the
    shuffle and joined as skewed keys.
    """

    def point(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = both.join(least, "a")
        moved = moved.where(F.col("b") > F.col("a")) if larger else moved.union(least.select("a", "a", "least"))
        return moved.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))

    def settled(edges: DataFrame) -> bool:
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("parents"), F.lit(0).alias("children"))
        ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
        nodes = ends.groupBy("node").agg(F.sum("parents").alias("parents"), F.max("children").alias("children"))
        return nodes.agg(F.count_if((F.col("parents") > 0) & (F.col("parents") + F.col("children") > 1))).first()[0] == 0

    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not settled(edges):
        edges = cut_lineage(point(point(edges, True), False).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct().toDF("node", "component")
    )


class _Checker:
    """Checks pairs of classes on their full shingle sets."""

    def __init__(self, texts: DataFrame, size: int, similarity: float, classes: DataFrame):
        self.texts, self.size, self.similarity, self.classes = texts, size, similarity, classes
        self.least = similarity - 5 * (similarity * (1 - similarity) / (bands_for(similarity) * ROWS)) ** 0.5

    def likely(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose estimate is at most five standard errors below the wanted similarity."""
        least = self.least

        @F.pandas_udf("boolean")
        def is_likely(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
            registers = [np.frombuffer(b"".join(x), dtype=np.uint16).reshape(len(x), -1) for x in (a, b)]
            return pd.Series(estimated_similarity(*registers, size_a.to_numpy(float), size_b.to_numpy(float)) >= least)

        def side(name: str) -> DataFrame:
            return self.classes.select(F.col("class").alias(name), F.struct("registers", "shingles").alias(f"s{name}"))

        both = pairs.distinct().join(side("a"), "a").join(side("b"), "b")
        likely = both.where(is_likely("sa.registers", "sb.registers", "sa.shingles", "sb.shingles"))
        return likely.select("a", "b", F.xxhash64("a").alias("place"))

    def links_in_bands(self, members: DataFrame) -> DataFrame:
        """Links that join groups, among `members` (number, band, class, group) that share a band but not a group.

        The members of a band are dealt into blocks, and each pair of blocks is compared by one task. It estimates the
        similarity of pairs of different groups, checks the likely ones on their sets, and counts linked groups as one
        from then on. Pairs that share several bands are compared in the first of them.
        """
        least, similarity, percent = self.least, self.similarity, round(self.similarity * 100)
        sets = _stored(self._sets(members.select("class")).dropDuplicates(["class"]), "shingle-sets")
        sizes = members.join(self.classes.select("class", "registers", "shingles"), "class")
        filled = F.greatest(F.count("class") / BLOCK, F.sum("shingles") / BLOCK_SHINGLES)
        dealt = sizes.join(sizes.groupBy("band").agg(F.ceil(filled).alias("blocks")), "band").join(sets, "class")
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")))
        dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
        compared = F.collect_list(F.struct("class", "group", "block", "registers", "set")).alias("members")
        blocks = dealt.groupBy("number", "band", *pair).agg(compared, F.min("group").alias("g"), F.max("group").alias("h"))

        def joining(members: pa.StructArray, number: int, one_block: bool) -> Iterator[tuple[bytes, bytes]]:
            classes = members.field("class").to_pylist()
            _, groups = np.unique(np.array(members.field("group").to_pylist(), dtype="S16"), return_inverse=True)
            block = members.field("block").to_numpy()
            registers = np.frombuffer(b"".join(members.field("registers").to_pylist()), dtype=np.uint16).reshape(len(block), -1)
            sets = [np.frombuffer(s, dtype=np.uint64) for s in members.field("set").to_pylist()]
            sizes = np.array([len(s) for s in sets])
            for i in range(len(sets) - 1):
                apart = groups[i + 1 :] != groups[i]
                apart &= np.minimum(sizes[i + 1 :], sizes[i]) >= (similarity - 1e-9) * np.maximum(sizes[i + 1 :], sizes[i])
                if not one_block:
                    apart &= block[i + 1 :] != block[i]
                others = i + 1 + np.flatnonzero(apart)
                likely = estimated_similarity(registers[others], registers[i], sizes[others], sizes[i]) >= least
                others = others[likely]
                earlier = (registers[others, : number * ROWS] == registers[i, : number * ROWS]).reshape(len(others), number, ROWS)
                others = others[~earlier.all(axis=2).any(axis=1)]
                if len(others):
                    shared = _shared(sets[i], [sets[j] for j in others])
                    for j in others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]:
                        if groups[j] != groups[i]:
                            groups[groups == groups[j]] = groups[i]
                            yield classes[i], classes[j]

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, one_block, members in zip(*batch.columns, strict=True):
                    found = [{"a": a, "b": b} for a, b in joining(members.values, number.as_py(), one_block.as_py())]
                    yield pa.RecordBatch.from_pylist(found, pa.schema([("a", pa.binary()), ("b", pa.binary())]))

        blocks = blocks.where("g < h").select("number", F.expr("low = high"), "members")
        return _stored(blocks.mapInArrow(compare, "a binary, b binary"), "links")

    def _sets(self, wanted: DataFrame) -> DataFrame:
        """The shingle sets of the classes in `wanted`: one text of each is found with a filter of fixed size."""
        slot = F.pmod(F.xxhash64("row"), F.lit(_SLOTS))
        wanted = _stored(self.classes.select("class", "row").join(wanted, "class", "left_semi"), "wanted")
        slots = wanted.select(slot.alias("slot"))
        bitmaps = slots.groupBy(F.floor(F.col("slot") / 32768).cast("int").alias("part"))
        bits = np.zeros((_SLOTS // 32768, 4096), dtype=np.uint8)
        for part, bitmap in bitmaps.agg(F.bitmap_construct_agg(F.col("slot") % 32768)).collect():
            bits[part] = np.frombuffer(bitmap, dtype=np.uint8)
        sent, size = self.texts.sparkSession.sparkContext.broadcast(bits.ravel()), self.size

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = batch.column(1).to_numpy(zero_copy_only=False)
                held = sent.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 > 0
                rows = batch.filter(pa.array(held))
                found = list(_shingle_sets(rows.column(0), size))
                yield pa.RecordBatch.from_pydict(
                    {"row": rows.column(2), "set": pa.array([s.tobytes() for s in found], pa.binary())}
                )

        found = self.texts.select("text", slot, "row").mapInArrow(sets, "row long, set binary")
        return found.join(wanted, "row").select("class", "set")

    def links(self, likely: DataFrame) -> DataFrame:
        """Those of the `likely` pairs (columns a, b and place) that are similar enough.

        Pairs of one `place` are checked together, so that each shingle set is sent there once.
        """
        pairs = _stored(likely, "pairs")
        needed = pairs.select("place", F.col("a").alias("class")).union(pairs.select("place", "b")).distinct()
        sets = _stored(self._sets(needed.select("class")).dropDuplicates(["class"]), "shingle-sets")
        rows = needed.join(sets, "class").select("place", F.col("class").alias("a"), F.lit(None).cast("binary").alias("b"), "set")
        rows = rows.union(pairs.select("place", "a", "b", F.lit(None).cast("binary")))
        similarity = round(self.similarity * 100)

        def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            here, sets = None, {}
            for batch in batches:
                found = []
                for place, a, b, shingles in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    if place != here:
                        here, sets = place, {}
                    if b is None:
                        sets[a] = np.frombuffer(shingles, dtype=np.uint64)
                        continue
                    shared = _shared(sets[a], [sets[b]])[0]
                    if 100 * shared >= similarity * (len(sets[a]) + len(sets[b]) - shared):
                        found.append({"a": a, "b": b})
                yield pa.RecordBatch.from_pylist(found, pa.schema([("a", pa.binary()), ("b", pa.binary())]))

        sorted_rows = rows.repartition("place").sortWithinPartitions("place", F.col("b").asc_nulls_first())
        return _stored(sorted_rows.mapInArrow(similar, "a binary, b binary"), "links")


def _stored(table: DataFrame, name: str) -> DataFrame:
    """`table`, written to a new folder under the checkpoint folder and read again."""
    folder = fresh_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Which near-duplicate group each text belongs to.

    One row per row of `docs`: `key`, `n_shingles`, `component_id` and `kept`. Two texts are linked if the Jaccard
    similarity of their shingle sets is at least `similarity` (in whole hundredths); groups are whatever links connect.
    `component_id` is the smallest key of the group, and `kept` is true for the row that has it. Words are runs without
    white space, with A-Z in lower case. Texts that are null or have no words belong to no group but their own.
    """
    key_type = docs.schema[key].dataType.simpleString()
    n_bands = bands_for(similarity)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _shingle_sets(batch.column(1), shingle_words)
            empty = {"class": None, "registers": None, "bands": None}
            rows = [{"shingles": len(s)} | (_sketch(s, n_bands) if len(s) else empty) for s in sets]
            columns = pa.RecordBatch.from_pylist(rows, sketch_schema).columns
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], ["key", "row", *sketch_schema.names])

    sketch_schema = pa.schema(
        [("shingles", pa.int64()), ("class", pa.binary()), ("registers", pa.binary()), ("bands", pa.list_(pa.int64()))]
    )
    schema = f"key {key_type}, row long, shingles long, class binary, registers binary, bands array<long>"
    sketched = _stored(texts.mapInArrow(sketches, schema), "sketches")
    sketch = F.struct("row", "shingles", "registers", "bands")
    classes = sketched.where("class IS NOT NULL").groupBy("class").agg(F.min_by(sketch, "row").alias("s"))
    classes = _stored(classes.select("class", "s.*"), "sketch-classes")
    groups = _groups(classes, _Checker(texts, shingle_words, similarity, classes))
    rows = sketched.select("key", "shingles", "class").join(groups, "class", "left")
    group = F.coalesce("group", "class")
    least = rows.where("class IS NOT NULL").groupBy(group.alias("of")).agg(F.min("key").alias("least"), F.count("key").alias("n"))
    rows = rows.withColumn("of", group).join(least.where("n > 1"), "of", "left")
    component = F.coalesce("least", "key")
    return rows.select(
        F.col("key").alias(key), F.col("shingles").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("key")).alias("kept"),
    )


def _groups(classes: DataFrame, checker: _Checker) -> DataFrame:
    """`class` and `group` of all classes that any chain of similar candidates connects with others."""
    members = classes.select("class", F.posexplode("bands").alias("number", "band"))
    shared = members.groupBy("band").agg(F.min("class").alias("hub"), F.max("class").alias("last"))
    shared = shared.where(F.col("hub") < F.col("last"))
    pairs = members.join(shared, "band").where(F.col("class") > F.col("hub"))
    links = checker.links(checker.likely(pairs.select(F.col("class").alias("a"), F.col("hub").alias("b"))))
    groups = connected_components(links).toDF("class", "group")

    def joined(links: DataFrame) -> DataFrame:
        """The groups once `links` connect some of them."""
        return connected_components(groups.where("class != group").toDF("a", "b").union(links)).toDF("class", "group")

    def apart() -> tuple[DataFrame, DataFrame]:
        """Members of bands that hold more than one group, and those bands with their last class."""
        placed = members.join(shared.select("band"), "band").join(groups, "class", "left")
        placed = cut_lineage(placed.withColumn("group", F.coalesce("group", "class")))
        bands = placed.groupBy("band").agg(F.min("group").alias("g"), F.max("group").alias("h"), F.max("class").alias("last"))
        return placed, bands.where(F.col("g") < F.col("h")).select("band", "last")

    placed, bands = apart()
    pairs = placed.join(bands, "band").where(F.col("class") < F.col("last"))
    groups = joined(checker.links(checker.likely(pairs.select(F.col("class").alias("a"), F.col("last").alias("b")))))
    placed, bands = apart()
    return joined(checker.links_in_bands(placed.join(bands.select("band"), "band")))
