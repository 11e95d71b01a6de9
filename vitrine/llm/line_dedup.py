"""Removes lines that many documents share, such as notices, licence texts and copied passages.

Most lines of a corpus occur once, so only lines that may repeat should be shuffled. Two Bloom filters find them: the
first holds the hashes seen once, and a hash that it holds already enters the second. The filters are cut into
segments by hash, each built by one task from all documents. Only lines that the second filter holds are counted
exactly, by a 128-bit digest. A false positive of the filter costs a shuffled row and never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hashing import SPACES
from vitrine.session import cut_lineage

SEGMENT_BITS = 20  # slots of a filter segment, as a power of two: 128 KiB when packed
SEGMENTS = 64  # so a packed filter has 8 MiB, whatever the size of the corpus
BROADCAST_LINES = 200_000  # repeated lines up to this number are sent to every task; more are joined


def _digests(text: str | None, min_length: int) -> list[bytes | None]:
    """The digest of each line's key; None for lines too short to be compared.

    Keys ignore white space at both ends and the case of A-Z (`bytes.lower` changes nothing else).
    """
    keys = [line.strip(SPACES).lower() for line in (text or "").encode().split(b"\n")]
    return [
        xxhash.xxh3_128_digest(key) if len(key) >= min_length and len(key.decode()) >= min_length else None
        for key in keys
    ]


def _distinct_digests(texts: pa.Array, min_length: int) -> np.ndarray:
    """Digests of the lines of each text, once per text, as rows of two unsigned 64-bit numbers."""
    found = [b"".join({d for d in _digests(text.as_py(), min_length) if d}) for text in texts]
    return np.frombuffer(b"".join(found), dtype="<u8").reshape(-1, 2)


def _segments_and_slots(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter segment of each digest and its two slots in it, packed into one number."""
    return (digests[:, 0] % SEGMENTS).astype(np.int32), digests[:, 1] & np.uint64((1 << 2 * SEGMENT_BITS) - 1)


def _add_to_filters(once: np.ndarray, twice: np.ndarray, slots: np.ndarray) -> None:
    """Enter hashes into the once-seen filter, and those that it held or that repeat here into the twice-seen one."""
    slots, counts = np.unique(slots, return_counts=True)
    a, b = slots >> np.uint64(SEGMENT_BITS), slots & np.uint64((1 << SEGMENT_BITS) - 1)
    again = (counts > 1) | (once[a] & once[b])
    twice[a[again]] = twice[b[again]] = True
    once[a] = once[b] = True


def twice_seen_filter(docs: DataFrame, text: str, min_length: int) -> np.ndarray:
    """The second Bloom filter over all lines of `docs`: an array of `SEGMENTS` rows of packed bits."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments, slots = _segments_and_slots(_distinct_digests(batch.column(0), min_length))
            order = np.argsort(segments, kind="stable")
            bounds = np.searchsorted(segments[order], np.arange(SEGMENTS + 1))
            parts = [slots[order[a:b]].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_pydict(
                {"segment": pa.array(range(SEGMENTS), pa.int32()), "slots": pa.array(parts, pa.binary())}
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, slots in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if segment not in filters:
                    filters[segment] = np.zeros(1 << SEGMENT_BITS, bool), np.zeros(1 << SEGMENT_BITS, bool)
                _add_to_filters(*filters[segment], np.frombuffer(slots.as_py(), dtype="<u8"))
        if filters:
            packed = [np.packbits(twice).tobytes() for _, twice in filters.values()]
            yield pa.RecordBatch.from_pydict(
                {"segment": pa.array(list(filters), pa.int32()), "bits": pa.array(packed, pa.binary())}
            )

    slots = docs.select(text).mapInArrow(hashes, "segment int, slots binary")
    merged = slots.repartition("segment").mapInArrow(merge, "segment int, bits binary")
    bits = np.zeros((SEGMENTS, (1 << SEGMENT_BITS) // 8), dtype=np.uint8)
    for segment, packed in merged.collect():
        bits[segment] = np.frombuffer(packed, dtype=np.uint8)
    return bits


def _in_filter(bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    segments, slots = _segments_and_slots(digests)
    held = np.ones(len(digests), dtype=bool)
    for slot in (slots >> np.uint64(SEGMENT_BITS), slots & np.uint64((1 << SEGMENT_BITS) - 1)):
        held &= (bits[segments, slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8)) & 1 > 0
    return held


def repeated_lines(docs: DataFrame, text: str = "text", min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """The digests of lines found in at least `min_documents` rows of `docs`, with that number.

    Columns: line (16 bytes), documents. A line that repeats within one text counts once for it.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(twice_seen_filter(docs, text, min_length))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = _distinct_digests(batch.column(0), min_length)
            digests = digests[_in_filter(sent.value, digests)]
            lines, counts = np.unique(digests, axis=0, return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {"line": pa.array([row.tobytes() for row in lines], pa.binary()), "n": pa.array(counts, pa.int64())}
            )

    counted = docs.select(text).mapInArrow(suspects, "line binary, n long").groupBy("line")
    return counted.agg(F.sum("n").alias("documents")).where(F.col("documents") >= min_documents)


def drop_repeated_lines(
    docs: DataFrame,
    text: str = "text",
    order_by: str = "doc_id",
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False,
    broadcast_lines: int = BROADCAST_LINES,
) -> DataFrame:
    """`docs` without the lines that at least `min_documents` rows share.

    All columns stay as they are, and one is added, `line_dedup`: a struct of `text` (the lines left, joined by line
    feeds), `n_lines` and `n_dropped`. With `keep_first`, a repeated line stays once: in the row with the smallest
    `order_by` value, where it stands first. Lines shorter than `min_length` characters without outer white space are
    never dropped. A null or empty text is one empty line. Rows with the same `order_by` value and text are treated
    alike. If `docs` has a column named `line_dedup`, it is replaced.
    """
    lines = cut_lineage(repeated_lines(docs, text, min_documents, min_length).select("line"))
    row = F.xxhash64(F.col(order_by), F.col(text))
    places = None
    few = lines.count() <= broadcast_lines
    if keep_first or not few:
        places = _places(docs, lines, text, order_by, min_length, few)
    if not few:
        return _drop_by_join(docs, places, text, row, keep_first)
    if keep_first:
        first = places.groupBy("line").agg(F.min(F.struct("place", "row", "number")).alias("first"))
        kept = {bytes(r[0]): (r[1], r[2]) for r in first.select("line", "first.row", "first.number").collect()}
    else:
        kept = {bytes(r[0]): None for r in lines.collect()}
    sent = docs.sparkSession.sparkContext.broadcast(kept)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without_repeats(texts: pd.Series, rows: pd.Series) -> pd.DataFrame:
        repeated, out = sent.value, []
        for value, this in zip(texts, rows, strict=True):
            lines = (value or "").split("\n")
            left = [
                line
                for i, (line, digest) in enumerate(zip(lines, _digests(value, min_length), strict=True))
                if digest not in repeated or repeated[digest] == (this, i)
            ]
            out.append(("\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return docs.withColumn("line_dedup", without_repeats(F.col(text), row))


def _places(docs: DataFrame, lines: DataFrame, text: str, order_by: str, min_length: int, few: bool) -> DataFrame:
    """Where each of `lines` stands: line, place (the row's `order_by` value), row (its hash), number (from 0)."""
    known = docs.sparkSession.sparkContext.broadcast({bytes(r[0]) for r in lines.collect()}) if few else None

    @F.pandas_udf("array<struct<number: int, line: binary>>")
    def digests(texts: pd.Series) -> pd.Series:
        wanted = (lambda d: d in known.value) if known else (lambda d: d is not None)
        return texts.map(
            lambda t: [{"number": i, "line": d} for i, d in enumerate(_digests(t, min_length)) if wanted(d)],
            na_action=None,
        )

    rows = docs.select(F.col(order_by).alias("place"), F.xxhash64(order_by, text).alias("row"), F.col(text).alias("t"))
    found = rows.select("place", "row", F.explode(digests("t")).alias("at")).select("place", "row", "at.*")
    return found if few else found.join(lines, "line", "left_semi")


def _drop_by_join(docs: DataFrame, places: DataFrame, text: str, row, keep_first: bool) -> DataFrame:
    """As `drop_repeated_lines`, for any number of repeated lines: their numbers in each row are joined to the row."""
    if keep_first:
        first = places.groupBy("line").agg(F.min(F.struct("place", "row", "number")).alias("f"))
        first = first.select("line", F.col("f.row").alias("row"), F.col("f.number").alias("number"))
        places = places.join(first, ["line", "row", "number"], "left_anti")
    dropped = places.groupBy("row").agg(F.collect_set("number").alias("dropped"))
    dropped = dropped.select(F.col("row").alias("line_dedup_row"), F.col("dropped").alias("line_dedup_numbers"))
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    numbers = F.coalesce(F.col("line_dedup_numbers"), F.array().cast("array<int>"))
    left = F.filter(lines, lambda _, i: ~F.array_contains(numbers, i))
    result = F.struct(
        F.array_join(left, "\n").alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(numbers).cast("long").alias("n_dropped"),
    )
    joined = docs.withColumn("line_dedup", row).join(dropped, F.col("line_dedup") == F.col("line_dedup_row"), "left")
    return joined.withColumn("line_dedup", result).drop("line_dedup_row", "line_dedup_numbers")
