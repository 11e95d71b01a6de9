"""Finds passages of benchmarks in a corpus, also when they were reworded.

An item of the benchmark is looked for wherever most of its answer, its rarest words, stands close together. Latent
semantic retrieval compares it with the passages there: the corpus is weighted by TF-IDF over the words of the benchmark,
and a randomised singular value decomposition, computed where the data lie, gives the directions in which its passages
vary most. A passage not much longer than the item has to point the same way as the item in that space. The item's words
must also stand in the text in the same order, up to a share that may be missing. A copy that misses no word counts
whatever its direction.

The benchmark is the query set: all of it goes to every task, and the whole corpus is searched for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import comb, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hashing import in_slices, separators, word_hashes

STEP = 16  # words; passages begin at every step and are some steps long
NEAR = 8  # steps around an answer in which the words of its item are looked for; they begin at every other step
PART_WORDS = 64  # longer items are cut
DIMENSIONS = 64
ANSWER_WORDS = 6
_ROWS = 64  # of the matrices that tasks add up, in one row of a DataFrame


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """`word_hashes` of the texts in lower case, letters with accents too."""
    return word_hashes(pc.utf8_lower(texts), separators(keep_marks=False))


@dataclass
class _Terms:
    """The words of a run of texts, and which of them are terms, by step."""

    words: np.ndarray
    bounds: np.ndarray
    first_step: np.ndarray  # of each text
    step: np.ndarray  # of each term found, in ascending order
    term: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> _Terms:
        words, bounds = _words(texts)
        first = np.concatenate([[0], np.cumsum(-(-np.diff(bounds) // STEP) + 1)])  # an empty step ends each text
        near = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        at = np.flatnonzero(vocabulary[near] == words)
        text = np.searchsorted(bounds, at, side="right") - 1
        return cls(words, bounds, first, first[text] + (at - bounds[text]) // STEP, near[at])

    def sums(self, weighted: np.ndarray, of_steps: np.ndarray | None = None) -> np.ndarray:
        """For each step the sum of the rows of `weighted` for its terms; zero where `of_steps` is false."""
        step, term = (self.step, self.term) if of_steps is None else (x[of_steps[self.step]] for x in (self.step, self.term))
        total = np.zeros((self.first_step[-1], weighted.shape[1]), dtype=weighted.dtype)
        if len(step):
            used, start = np.unique(step, return_index=True)
            total[used] = np.add.reduceat(weighted[term], start, axis=0)
        return total


@dataclass
class _Answers:
    """The rarest words of each part of an item, ordered by term; `bit` tells those of one part from each other."""

    term: np.ndarray
    part: np.ndarray
    bit: np.ndarray
    sizes: np.ndarray  # the number of words of each part

    @classmethod
    def of(cls, parts: list[np.ndarray], vocabulary: np.ndarray, rarity: np.ndarray) -> _Answers:
        rows = []
        for part, words in enumerate(parts):
            terms = np.searchsorted(vocabulary, list(dict.fromkeys(words.tolist())))
            rarest = terms[np.argsort(-rarity[terms], kind="stable")][:ANSWER_WORDS]
            rows += [(term, part, 1 << i) for i, term in enumerate(rarest.tolist())]
        term, part, bit = np.array(sorted(rows)).T
        return cls(term, part, bit.astype(np.uint8), np.bincount(part))

    def stretches(self, found: _Terms, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where at least the share `least` of an answer stands within `NEAR` steps: text, first step, part and words held."""
        first = np.searchsorted(self.term, found.term)
        number = np.searchsorted(self.term, found.term, side="right") - first
        at = np.repeat(np.arange(len(number)), number)
        answer = np.arange(len(at)) - np.repeat(np.cumsum(number) - number, number) + first[at]
        text = np.searchsorted(found.first_step, found.step[at], side="right") - 1
        begin = found.first_step[text]
        pair = (found.step[at] - begin) // 2
        starts = np.concatenate([begin + 2 * np.maximum(pair - i, 0) for i in range(NEAR // 2)])
        keys = starts * len(self.sizes) + np.tile(self.part[answer], NEAR // 2)
        order = np.argsort(keys, kind="stable")
        keys, from_ = np.unique(keys[order], return_index=True)
        if not len(keys):
            return keys, keys, keys, keys
        held = np.bitwise_count(np.bitwise_or.reduceat(np.tile(self.bit[answer], NEAR // 2)[order], from_))
        start, part = np.divmod(keys, len(self.sizes))
        enough = held >= least * self.sizes[part]
        start, part, held = start[enough], part[enough], held[enough]
        return np.searchsorted(found.first_step, start, side="right") - 1, start, part, held


def _add_up(docs: DataFrame, text: str, shape: tuple[int, int], part: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum over all texts of the matrices that `part` makes of runs of texts. Tasks exchange them in pieces."""
    rows = -(-shape[0] // _ROWS)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows * _ROWS, shape[1]))
        for batch in batches:
            for _, texts in in_slices(batch.column(0)):
                total[: shape[0]] += part(texts)
        pieces = [piece.tobytes() for piece in total.reshape(rows, -1)]
        yield pa.RecordBatch.from_pydict({"piece": pa.array(range(rows), pa.int32()), "sum": pa.array(pieces, pa.binary())})

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[piece] = total.get(piece, 0) + np.frombuffer(values)
        values = pa.array([v.tobytes() for v in total.values()], pa.binary())
        yield pa.RecordBatch.from_pydict({"piece": pa.array(list(total), pa.int32()), "sum": values})

    schema = "piece int, sum binary"
    added = docs.select(text).mapInArrow(parts, schema).repartition("piece").mapInArrow(sums, schema).collect()
    total = np.zeros((rows, _ROWS * shape[1]))
    for piece, values in added:
        total[piece] = np.frombuffer(values)
    return total.reshape(-1, shape[1])[: shape[0]]


def _common_length(item: list[int], words: list[int]) -> int:
    """The length of the longest common subsequence, with a bit for each word of `item`."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in words:
        if match := row & masks.get(word, 0):
            row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def _stretches(item: list[int], words: list[int]) -> list[list[int]]:
    """Overlapping stretches of `words`, half as long again as `item`."""
    width = len(item) * 3 // 2
    starts = range(0, max(1, len(words) - width + width // 6), max(1, width // 6))
    return [words[start : start + width] for start in starts]


def _share_in_order(item: list[int], words: list[int]) -> float:
    """The share of `item` that stands in order in any stretch of `words` half as long again."""
    return max(_common_length(item, stretch) for stretch in _stretches(item, words)) / len(item)


def _rarity_in_order(item: list[int], words: list[int], rare: dict[int, float]) -> float:
    """The largest summed rarity of words of `item` that stand in order in any such stretch."""
    hashes, rarities, most = np.array(item, dtype=np.uint64), np.array([rare[word] for word in item]), 0.0
    for stretch in _stretches(item, words):
        row = np.zeros(len(item) + 1)
        for word in stretch:
            if word in rare:
                row[1:] = np.maximum(row[1:], (row[:-1] + rarities) * (hashes == np.uint64(word)))
                row = np.maximum.accumulate(row)
        most = max(most, float(row[-1]))
    return most


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_cosine: float = 0.5,
    min_in_order: float = 0.7,
    min_answer: float = 0.5,
) -> DataFrame:
    """Pairs of a text and a benchmark item that it contains: `key`, `item_key`, `cosine` and `in_order`.

    `in_order` is the share of the item's words found in the same order, at least `min_in_order`; `cosine` that of the
    best passage there in latent space, at least `min_cosine`. The words in order must also be too rare to be expected
    anywhere in the corpus by chance. A copy that misses no word counts whatever its cosine and however common its words.
    At least `min_answer` of the item's rarest words, and no fewer than one, must be there too. Items of up to 64 words
    are compared as a whole, longer ones in equal parts of which one is enough; those of fewer than five words are left
    out. Null and empty texts and items have no pairs.
    """
    items = benchmark.select(item_key, item_text).dropna().toArrow()
    item_words, bounds = _words(items.column(1).combine_chunks())
    parts = []
    for i, (start, stop) in enumerate(zip(bounds, bounds[1:], strict=False)):
        equal = np.array_split(item_words[start:stop], max(1, -(-(stop - start) // PART_WORDS)))
        parts += [(i, words) for words in equal if len(words) >= 5]
    result = f"{key} {docs.schema[key].dataType.simpleString()}, item long, cosine double, in_order double"
    vocabulary = np.unique(item_words)
    if not parts:
        return _named(docs.sparkSession.createDataFrame([], result), items, benchmark, item_key)

    def frequencies(texts: pa.Array) -> np.ndarray:
        terms = _Terms.of(texts, vocabulary)
        once = np.unique(terms.step * len(vocabulary) + terms.term) % len(vocabulary)
        counts = np.bincount(once, minlength=len(vocabulary) + 1)
        counts[-1] = terms.first_step[-1]
        return counts[:, None].astype(float)

    counts = _add_up(docs, text, (len(vocabulary) + 1, 1), frequencies)[:, 0]
    steps, counts = max(counts[-1], 1.0), counts[:-1]
    rarity = np.log((steps + 1) / (counts + 0.5))
    weights = rarity[:, None].astype(np.float32)
    random = np.random.default_rng(11).normal(size=(len(vocabulary), min(DIMENSIONS, len(vocabulary)))).astype(np.float32) * weights

    def seen_from_passages(texts: pa.Array) -> np.ndarray:
        """The transposed matrix of passages of two steps times that matrix times random vectors, for these texts."""
        found, out = _Terms.of(texts, vocabulary), np.zeros(random.shape)
        sums = found.sums(random)
        seen = 2 * sums
        seen[1:] += sums[:-1]
        seen[:-1] += sums[1:]
        if len(found.term):
            order = np.argsort(found.term, kind="stable")
            used, start = np.unique(found.term[order], return_index=True)
            out[used] = np.add.reduceat(seen[found.step[order]], start, axis=0) * weights[used]
        return out

    latent = np.linalg.qr(_add_up(docs, text, random.shape, seen_from_passages))[0]
    projection = (latent * weights).astype(np.float32)
    unit = lambda rows: rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)
    queries = unit(np.stack([projection[np.searchsorted(vocabulary, words)].sum(axis=0) for _, words in parts]))
    lengths = np.array([-(-len(words) // STEP) + 1 for _, words in parts])  # in steps, to hold the part wherever it begins
    answers = _Answers.of([words for _, words in parts], vocabulary, rarity)
    rare = dict(zip(vocabulary.tolist(), rarity.tolist(), strict=True))
    item_lists = [(i, words.tolist()) for i, words in parts]

    def best_cosines(found: _Terms, row: np.ndarray, start: np.ndarray, part: np.ndarray) -> np.ndarray:
        """The cosine of each part and the passage most like it in the `NEAR` steps from `start`."""
        steps = start[:, None] + np.arange(NEAR)
        inside = steps < found.first_step[row + 1][:, None]
        wanted = np.zeros(found.first_step[-1], dtype=bool)
        wanted[steps[inside]] = True
        sums, cosines = found.sums(projection, wanted), np.zeros(len(start))
        for length in np.unique(lengths[part]):
            same = np.flatnonzero(lengths[part] == length)
            for some in np.array_split(same, -(-len(same) // 2048)):
                near = sums[np.where(inside[some], steps[some], 0)] * inside[some][:, :, None]
                passages = sum(near[:, i : NEAR - length + 1 + i] for i in range(length))
                cosines[some] = np.einsum("ijk,ik->ij", unit(passages), queries[part[some]]).max(axis=1)
        return cosines

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for offset, texts in in_slices(batch.column(1), 1 << 20):
                found = _Terms.of(texts, vocabulary)
                rows, starts, near_parts, held = answers.stretches(found, min_answer)
                cosines = best_cosines(found, rows, starts, near_parts)
                likely = (cosines >= min_cosine) | (held == answers.sizes[near_parts])
                for row, start, part, cosine in zip(*(x[likely].tolist() for x in (rows, starts, near_parts, cosines)), strict=True):
                    first = found.bounds[row] + (start - found.first_step[row]) * STEP
                    near = found.words[first : min(first + NEAR * STEP, found.bounds[row + 1])].tolist()
                    item, words = item_lists[part]
                    in_order = _share_in_order(words, near)
                    is_near = in_order >= min_in_order and cosine >= min_cosine
                    ways = comb(len(words), round(in_order * len(words)))  # to leave out as many words
                    if in_order == 1 or (is_near and _rarity_in_order(words, near, rare) >= log(steps * ways)):
                        pair, now = (offset + row, item), (in_order, cosine)
                        best[pair] = max(now, best.get(pair, now))
            rows, values = [row for row, _ in best], list(best.values())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array([item for _, item in best], pa.int64()),
                    pa.array([cosine for _, cosine in values], pa.float64()),
                    pa.array([in_order for in_order, _ in values], pa.float64()),
                ],
                [key, "item", "cosine", "in_order"],
            )

    return _named(docs.select(key, text).mapInArrow(search, result), items, benchmark, item_key)


def _named(found: DataFrame, items: pa.Table, benchmark: DataFrame, item_key: str) -> DataFrame:
    """`found` with the keys of the items instead of their numbers."""
    schema = f"item long, item_key {benchmark.schema[item_key].dataType.simpleString()}"
    keys = found.sparkSession.createDataFrame(list(enumerate(items.column(0).to_pylist())), schema)
    named = found.join(F.broadcast(keys), "item")
    return named.select(found.columns[0], F.col("item_key").alias(item_key), "cosine", "in_order")
