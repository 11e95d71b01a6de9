"""Byte-level BPE encoding and decoding in which every distinct word of the corpus is encoded once.

A corpus repeats its words, so merging byte pairs anew at each occurrence is wasted work. Texts are cut into pre-tokens
("words"), and each block of texts is stored as its distinct words and the places where they stand. The words of all
blocks are shuffled by hash, so that equal words meet in one task, which encodes each of them once. The ids go back to
the blocks and are put together by position.

The blocks are written to shared storage before the words are encoded: positions refer to the order of words in a
block, and a block that was computed again after the loss of an executor could have another order. They are stored in
buckets by block number, so that the positions, the larger part of the data, need no shuffle when the ids come back.
"""

from __future__ import annotations

import base64
import io
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.session import fresh_folder

#: The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_CHARS = 8 << 20  # texts of a block, together; a longer text has a block of its own
MOST_REMEMBERED = 200_000  # encoded words that a task keeps at once


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a `.tiktoken` file: token bytes and their ids."""
    lines = (row[0].split() for row in spark.read.text(path).collect())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return f"file://{os.environ['TOKENIZER_DIR']}/{RANKS_FILE}"


@lru_cache(maxsize=1)
def _split_pattern() -> regex.Pattern:
    return regex.compile(PATTERN)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers; equal bytes of all numbers stand together, since the upper ones are mostly zero."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 3)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _pack_words(words: list[bytes]) -> dict[str, bytes]:
    lengths = np.fromiter(map(len, words), dtype=np.uint32, count=len(words))
    return {"lengths": _pack(lengths), "bytes": zstandard.compress(b"".join(words), 3)}


def _unpack_words(lengths: bytes, joined: bytes) -> Iterator[str]:
    joined, start = zstandard.decompress(joined), 0
    for length in _unpack(lengths).tolist():
        yield joined[start : start + length].decode()
        start += length


def _block(number: int, keys: list, texts: list[str | None], parts: int) -> dict:
    """A block: how many words each text has, the places of all words one after another, and the distinct words.

    A place is the position of the word in the block's list of words, which is divided into `parts` by hash.
    """
    index: defaultdict[str, int] = defaultdict(count().__next__)
    split, lengths, places = _split_pattern().findall, [], [np.zeros(0, dtype=np.uint32)]
    for text in texts:
        words = split(text or "")
        lengths.append(len(words))
        places.append(np.fromiter(map(index.__getitem__, words), dtype=np.uint32, count=len(words)))
    words = [word.encode() for word in index]
    part_of = np.fromiter((zlib.crc32(word) % parts for word in words), dtype=np.int64, count=len(words))
    order = np.argsort(part_of, kind="stable")
    moved = np.empty(len(order), dtype=np.uint32)
    moved[order] = np.arange(len(order), dtype=np.uint32)
    bounds = np.searchsorted(part_of[order], np.arange(parts + 1))
    packed = [_pack_words([words[i] for i in order[a:b]]) for a, b in zip(bounds, bounds[1:], strict=False)]
    places = moved[np.concatenate(places)] if len(moved) else np.zeros(0, dtype=np.uint32)
    return {"block": number, "keys": keys, "lengths": lengths, "places": _pack(places), "words": packed}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text, as the tiktoken library's `encode_ordinary` gives them.

    One row per row of `docs`, with `key` as it is and `ids`: the ids as little-endian unsigned 32-bit integers, one
    after another (`ids_as_array` makes an array of them). A null text is encoded like an empty one and has no ids.
    Repeated keys are kept. The blocks stay in the session's catalog as a table `bpe_blocks_*`, in a folder of their own
    under the checkpoint folder, for as long as the result is read. Only `key` and `text` are read, so other columns can have any names.
    """
    spark = docs.sparkSession
    key_type = docs.schema[key].dataType
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = (
        f"block long, keys array<{key_type.simpleString()}>, lengths array<int>, places binary, "
        "words array<struct<lengths: binary, bytes: binary>>"
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        arrow_schema = None
        keys, texts, size = [], [], 0
        for batch in batches:
            arrow_schema = pa.schema(
                [
                    ("block", pa.int64()),
                    ("keys", pa.list_(batch.schema.field(0).type)),
                    ("lengths", pa.list_(pa.int32())),
                    ("places", pa.binary()),
                    ("words", pa.list_(pa.struct([("lengths", pa.binary()), ("bytes", pa.binary())]))),
                ]
            )
            for doc_key, doc_text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                value = doc_text.as_py()
                if texts and size + len(value or "") > BLOCK_CHARS:
                    yield pa.RecordBatch.from_pylist([_block(next(numbers), keys, texts, partitions)], arrow_schema)
                    keys, texts, size = [], [], 0
                keys.append(doc_key)
                texts.append(value)
                size += len(value or "")
        if texts:
            yield pa.RecordBatch.from_pylist([_block(next(numbers), keys, texts, partitions)], arrow_schema)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        known: dict[str, list[int]] = {}
        current = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != current or len(known) > MOST_REMEMBERED:
                    current = row["part"]
                    known.clear()
                ids = []
                for word in _unpack_words(row["lengths"], row["bytes"]):
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word)
                    ids.append(known[word])
                counts = np.fromiter(map(len, ids), dtype=np.uint32, count=len(ids))
                joined = np.fromiter((i for word_ids in ids for i in word_ids), dtype=np.uint32, count=counts.sum())
                out = {"block": row["block"], "part": row["part"], "counts": _pack(counts), "ids": _pack(joined)}
                yield pa.RecordBatch.from_pylist([out], encoded_schema)

    def put_together(stored: pa.Table, words: pa.Table) -> pa.Table:
        block = stored.to_pylist()[0]
        parts = sorted(words.to_pylist(), key=lambda part: part["part"])
        counts = np.concatenate([_unpack(part["counts"]) for part in parts]).astype(np.int64)
        ids = np.concatenate([_unpack(part["ids"]) for part in parts])
        starts = np.cumsum(counts) - counts
        places, done, out = _unpack(block["places"]), 0, []
        for length in block["lengths"]:
            here = places[done : done + length]
            done += length
            ends = np.cumsum(counts[here])
            shift = np.repeat(starts[here] - ends + counts[here], counts[here])
            out.append(ids[np.arange(len(shift)) + shift].tobytes())
        keys = stored.column("keys").combine_chunks().flatten()
        return pa.table({key: keys, "ids": pa.array(out, pa.binary())})

    encoded_schema = pa.schema(
        [("block", pa.int64()), ("part", pa.int32()), ("counts", pa.binary()), ("ids", pa.binary())]
    )
    vocabulary = spark.sparkContext.broadcast(ranks)
    folder = fresh_folder(spark, "bpe-blocks")
    table = f"bpe_blocks_{folder[-12:]}"
    writer = docs.select(key, text).mapInArrow(blocks, schema).write.bucketBy(partitions, "block")
    writer.options(compression="zstd", path=folder).saveAsTable(table)
    stored = spark.table(table)
    words = stored.select("block", F.posexplode("words").alias("part", "packed")).select("block", "part", "packed.*")
    sorted_words = words.repartition("part").sortWithinPartitions("part")
    encoded = sorted_words.mapInArrow(encode_words, "block long, part int, counts binary, ids binary")
    result = T.StructType().add(key, key_type).add("ids", "binary")
    both = stored.select("block", "keys", "lengths", "places").groupBy("block").cogroup(encoded.groupBy("block"))
    return both.applyInArrow(put_together, result)


def ids_as_array(ids: Column) -> Column:
    """The packed ids of `encode_texts` as an array of integers."""

    @F.pandas_udf("array<int>")
    def unpacked(column: pd.Series) -> pd.Series:
        return column.map(lambda packed: np.frombuffer(packed, dtype="<u4").astype(np.int32), na_action="ignore")

    return unpacked(ids)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """`encoded` with the column `decoded`: the bytes of its packed ids, looked up in the table of token bytes.

    The table has a fixed size, so every task gets all of it. Null ids give null.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    sent = encoded.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        token, joined, ends = sent.value.__getitem__, io.BytesIO(), [0]
        for packed in column:  # one at a time: a batch can hold long texts
            joined.write(b"".join(map(token, np.frombuffer(packed.as_py() or b"", dtype="<u4").tolist())))
            ends.append(joined.tell())
        valid = pa.array(column.is_valid().to_pylist(), pa.bool_()).buffers()[1]
        offsets = pa.py_buffer(np.array(ends, dtype=np.int32))
        return pa.Array.from_buffers(pa.binary(), len(column), [valid, offsets, pa.py_buffer(joined.getbuffer())])

    return encoded.withColumn("decoded", decoded(F.col(ids)))
