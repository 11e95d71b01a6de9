"""Aligns the tokens that two tokenizers make of the same texts: a byte-level BPE and a SentencePiece model.

Both cut a text into runs of bytes. Where a token of each ends at the same byte, the tokens up to there form a group, and
the two last ones are linked. How often each pair of ids is linked in the whole corpus tells which tokens stand for each
other, for instance to carry embeddings or predictions over from one model to another.

No token of either goes on behind a single space between two words, so texts are split there. The corpus repeats its words, so
a word is tokenised and aligned once and remembered, together with the marks that stand next to it.

Linked tokens end in the same bytes, so one of them ends with the other. The number of different pairs is therefore bounded
by the vocabularies, whatever the size of the corpus, and the counts of all pairs can go to every task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.byte_bpe import PATTERN
from vitrine.llm.hashing import in_slices

BYTE_BPE_FILE, PIECES_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE_MARK = "▁"
MOST_REMEMBERED = 200_000  # aligned words that a task keeps at once
LONG_WORD = 64  # characters; longer ones hardly come again
PART_CHARS = 1 << 16  # of the new words of a text that are tokenised at a time
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_WORD_GAP = re.compile(r" (?<=[\w!-~] )(?=[\w!-~])")  # begins with the space, which is found fast


def read_vocabularies(spark: SparkSession, folder: str | None = None) -> tuple[str, bytes]:
    """The files of both tokenizers in `folder`, by default the one that the environment variable TOKENIZER_DIR names."""
    folder = folder or f"file://{os.environ['TOKENIZER_DIR']}"
    byte_bpe = spark.read.text(f"{folder}/{BYTE_BPE_FILE}", wholetext=True).first()[0]
    return byte_bpe, bytes(spark.read.format("binaryFile").load(f"{folder}/{PIECES_FILE}").select("content").first()[0])


class _Vocabulary:
    """The bytes of each token id and their number."""

    def __init__(self, tokens: dict[int, bytes]):
        self.bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(token) for token in self.bytes])


def _byte_bpe(source: str) -> tuple[tiktoken.Encoding, _Vocabulary]:
    """The encoder and tokens of a tokenizer file. Its ids ascend in the order of the merges, so they serve as ranks."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in token names
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    model = json.loads(source)
    special = {token["content"] for token in model["added_tokens"]}
    ranks = {bytes(map(byte_of.get, name)): i for name, i in model["model"]["vocab"].items() if name not in special}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding, _Vocabulary({i: token for token, i in ranks.items()})


def _pieces(source: bytes) -> tuple[sentencepiece.SentencePieceProcessor, _Vocabulary]:
    model = sentencepiece.SentencePieceProcessor(model_proto=source)
    names = {i: model.id_to_piece(i) for i in range(model.get_piece_size())}
    single = {i: _BYTE.fullmatch(name) for i, name in names.items()}
    as_bytes = lambda i: bytes([int(single[i][1], 16)]) if single[i] else names[i].replace(SPACE_MARK, " ").encode()
    return model, _Vocabulary({i: as_bytes(i) for i in names})


class _Aligner:
    def __init__(self, byte_bpe: str, pieces: bytes):
        self.a_model, self.a = _byte_bpe(byte_bpe)
        self.b_model, self.b = _pieces(pieces)
        if len(self.a.bytes) * len(self.b.bytes) >= 1 << 31:
            raise ValueError("the vocabularies are too large for pairs of ids in 32 bits")
        self.known: dict[str, tuple[str, bytes, int, int]] = {}
        marks = ((self.a, ",|"), (self.b, ",;"))  # behind an id that goes on with its group, and behind the last one
        self.names = [f"{i}{mark}" for v, both in marks for i in range(len(v.bytes)) for mark in both]

    def _align(self, words: list[str]) -> list[tuple[str, bytes, int, int]] | None:
        """The groups of each word as text, each with a mark behind it, the last two ids of each as one number, and how many
        tokens of each kind the word has. None if the second tokenizer does not keep the bytes; the first always does.

        The words are tokenised together, with a space before each.
        """
        text = " ".join(words)
        pieces = self.b_model.encode(text)
        text = " " + text
        if b"".join(map(self.b.bytes.__getitem__, pieces)) != text.encode():
            return None
        ids = [np.array(own, dtype=np.int32) for own in (self.a_model.encode_ordinary(text), pieces)]
        ends = [np.cumsum(v.sizes[own]) for v, own in zip((self.a, self.b), ids, strict=True)]
        _, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        group = [np.searchsorted(at, np.arange(len(own))) for at, own in zip(last, ids, strict=True)]
        codes = [2 * ids[0], 2 * (ids[1] + len(self.a.bytes))]
        for own, at in zip(codes, last, strict=True):
            own[at] += 1
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        names = list(map(self.names.__getitem__, np.concatenate(codes)[order].tolist()))
        links = (ids[0][last[0]] * np.int32(len(self.b.bytes)) + ids[1][last[1]]).tobytes()
        behind = np.cumsum([len(word.encode()) + 1 for word in words])
        stops = [np.searchsorted(e, behind) + 1 for e in ends]
        link_stops = 4 * np.searchsorted(last[0], stops[0])
        bounds = zip(pairwise([0, *(stops[0] + stops[1]).tolist()]), pairwise([0, *link_stops.tolist()]), strict=True)
        numbers = (np.diff(own, prepend=0).tolist() for own in stops)
        return [("".join(names[slice(*own)]), links[slice(*linked)], *n) for (own, linked), *n in zip(bounds, *numbers, strict=True)]

    def align(self, text: str | None) -> dict:
        """The number of tokens of each kind, all groups as text, and the links."""
        words = _WORD_GAP.split(text) if text else []
        new = [word for word in dict.fromkeys(words) if word not in self.known]
        part_of = dict(zip(new, accumulate(map(len, new)), strict=True))
        aligned: dict[str, tuple[str, bytes, int, int]] = {}
        for _, part in groupby(new, key=lambda word: part_of[word] // PART_CHARS):
            some = list(part)
            aligned.update(zip(some, self._align(some) or [], strict=False))
        if not words or len(aligned) < len(new):
            return {"n_a": 0, "n_b": 0, "groups": "", "links": b""}
        found = [self.known.get(word) or aligned[word] for word in words]
        if len(self.known) > MOST_REMEMBERED:
            self.known.clear()
        self.known.update((word, own) for word, own in aligned.items() if len(word) <= LONG_WORD)
        groups, links, n_a, n_b = zip(*found, strict=True)
        return {"n_a": sum(n_a), "n_b": sum(n_b), "groups": "".join(groups)[:-1], "links": b"".join(links)}


def align_tokenizers(
    docs: DataFrame, vocabularies: tuple[str, bytes], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """How the tokens of both tokenizers correspond in each text.

    `vocabularies` comes from `read_vocabularies`. One row per row of `docs`: `key`; `n_a` and `n_b`, the numbers of tokens;
    `groups`, the ids of all groups as `a1,a2|b1;a3|b2,b3`; and `links`, for `weigh_links`. The byte-level tokenizer gets each
    text with a space before it, since the other one adds that itself. Texts that are null or empty, or that one of the
    tokenizers changes, have no tokens.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(*sent.value)
        schema = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.binary())])
        for batch in batches:
            for start, texts in in_slices(batch.column(1), most_bytes=1 << 20):
                rows = pa.RecordBatch.from_pylist([aligner.align(t) for t in texts.to_pylist()], schema)
                keys = batch.column(0).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([keys, *rows.columns], ["key", *schema.names])

    key_type = docs.schema[key].dataType.simpleString()
    found = docs.select(key, text).mapInArrow(aligned, f"key {key_type}, n_a long, n_b long, groups string, links binary")
    return found.withColumnRenamed("key", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all rows: `pair` (the id of one times the size of the other vocabulary, plus
    the other id) and `count`."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, total = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        for batch in batches:
            new, number = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.int32), return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            total = np.bincount(at, weights=np.concatenate([total, number]), minlength=len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total)], ["pair", "count"])

    return aligned.select("links").mapInArrow(counts, "pair int, count long").groupBy("pair").agg(F.sum("count").alias("count"))


def weigh_links(aligned: DataFrame, vocabularies: tuple[str, bytes]) -> DataFrame:
    """`aligned` with the links of each row weighed by all rows; it is read twice, so store it first.

    Adds `n_links`, `n_best` (links whose pair is the most frequent one of its second id, ties included) and `count_sum` (the
    sum of the counts of all links).
    """
    n_b = len(_pieces(vocabularies[1])[1].bytes)
    counted = link_counts(aligned).orderBy("pair").toArrow()
    pairs, counts = (counted.column(name).to_numpy() for name in ("pair", "count"))
    most = np.zeros(n_b, dtype=np.int64)
    np.maximum.at(most, pairs % n_b, counts)
    sent = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == most[pairs % n_b]))

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def weighed(links: pa.Array) -> pa.Array:
        pairs, counts, best = sent.value
        found = [np.searchsorted(pairs, np.frombuffer(row, dtype=np.int32)) for row in links.to_pylist()]
        sums = [(len(at), int(best[at].sum()), int(counts[at].sum())) for at in found]
        columns = [pa.array(column, pa.int64()) for column in zip(*sums, strict=True)] if sums else [pa.array([], pa.int64())] * 3
        return pa.StructArray.from_arrays(columns, ["n_links", "n_best", "count_sum"])

    return aligned.withColumn("weights", weighed("links")).select(*aligned.columns, "weights.*")
