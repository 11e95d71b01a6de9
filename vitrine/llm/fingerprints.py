"""Groups texts whose SimHash fingerprints differ in at most two bits.

The fingerprint of a text has 64 bits, each the majority among the hashes of its word shingles, so texts that share most
shingles share most bits. Comparing all fingerprints is avoided by multi-index hashing: fingerprints are listed under their
upper and under their lower half. If two differ in two bits or fewer, their lower halves are equal or their upper halves
differ in one bit at most. So each fingerprint looks up its own halves and all upper halves that differ from its own in one
bit, and only what it finds there is compared in full.

A half that very many fingerprints share would give pairs without end. What meets there is linked in another way, which
is exact too: of two fingerprints that differ in two bits, one bit each leads to the same number between them. Each number
is one bit away from 64 fingerprints at most, whatever the size of the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vitrine.llm.near_duplicates import connected_components
from vitrine.session import cut_lineage

SEED = 42
MOST_LISTED = 64  # fingerprints with one half in common that are compared in pairs
_WORDS_AT_ONCE = 1 << 16


def _runs_of_words(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """The words of a text, some at a time; each run begins with the words that shingles share with the last one."""
    kept: list[bytes] = []
    while text:
        words = text.split(None, _WORDS_AT_ONCE)
        text = words.pop() if len(words) > _WORDS_AT_ONCE else b""
        if words:
            yield kept + words
            kept = (kept + words)[1 - shingle_words :] if shingle_words > 1 else []


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint: a bit is 1 if it is 1 in more than half of the shingles' hashes, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case. A text of fewer words is one shingle; without words
    the fingerprint is 0.
    """
    ones, total = np.zeros(64, dtype=np.int64), 0
    for words in _runs_of_words((text or "").encode().lower(), shingle_words):
        if len(words) < shingle_words:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """`text_fingerprint` of a column, as a long with the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def _upper(point: Column) -> Column:
    return F.shiftrightunsigned(point, 32)


def _lower(point: Column) -> Column:
    """The lower half, marked by bit 32 so that no upper half equals it."""
    return point.bitwiseAND(F.lit((1 << 32) - 1)).bitwiseOR(F.lit(1 << 32))


def close_fingerprints(points: DataFrame) -> DataFrame:
    """Links (columns a and b) that connect whatever chains of fingerprints, each two bits or fewer from the next, connect.

    `points` has one column, `point`, without repeats. Not every close pair is listed where very many are close.
    """
    point = F.col("point")
    listed = points.select("point", F.explode(F.array(_upper(point), _lower(point))).alias("half"))
    # Only bits that are 0 are changed: the fingerprint on the other side has a 1 there and needn't look back.
    changed = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: _upper(point).bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    wanted = F.array_distinct(F.concat(F.array(_upper(point), _lower(point)), changed))
    lookups = points.select("point", F.explode(wanted).alias("half"))
    sizes = listed.groupBy("half").agg(F.count("point").alias("size"), F.min("point").alias("first"))
    found = cut_lineage(lookups.join(sizes, "half").where((F.col("size") > 1) | (F.col("first") != point)))

    few = found.where(F.col("size") <= MOST_LISTED).select(point.alias("a"), "half").join(listed.withColumnRenamed("point", "b"), "half")
    pairs = few.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)).select("a", "b")

    crowded = found.where(F.col("size") > MOST_LISTED).select("point").distinct()
    one_bit = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: point.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    between = crowded.select("point", F.explode(F.concat(F.array(point), one_bit)).alias("between"))
    around = between.groupBy("between").agg(F.min("point").alias("a"), F.collect_list("point").alias("others"))
    stars = around.where(F.size("others") > 1).select("a", F.explode("others").alias("b")).where("a != b")
    return pairs.union(stars)


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """The fingerprint of each text and the group of close fingerprints that it belongs to.

    One row per row of `docs`: `key`, `fingerprint` (a long) and `component_id`, the smallest key that can be reached over
    fingerprints that differ in two bits or fewer. Texts that are null or have no words have fingerprint 0 and are linked like
    any other.
    """
    prints = cut_lineage(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("point")))
    points = prints.groupBy("point").agg(F.min("key").alias("least"))
    groups = connected_components(close_fingerprints(points.select("point"))).toDF("point", "group")
    points = cut_lineage(points.join(groups, "point", "left").withColumn("group", F.coalesce("group", "point")))
    least = points.groupBy("group").agg(F.min("least").alias("component_id"))
    named = points.join(least, "group").select("point", "component_id")
    return prints.join(named, "point").select(F.col("key").alias(key), F.col("point").alias("fingerprint"), "component_id")
