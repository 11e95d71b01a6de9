"""Language identification by unigram models over the pieces of a fixed vocabulary.

Each language has a probability for every piece. The probability of a word is the sum over all ways to cut it into
pieces, which a forward pass along its letters gives without listing them; that of a text is the product over its words.
The piece probabilities are fitted by expectation maximisation on a bounded sample of labelled texts per language, one
task for each language. Words are scored in numpy, many at once and once per run of texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hashing import in_slices, mix

LONGEST_PIECE = 8
LEAST = 1e-7  # probability of a letter that is no piece, and floor of all others
UNKNOWN = "und"
_BYTES_AT_ONCE = 8 << 20
_WORDS_AT_ONCE = 1 << 14  # a lattice takes some hundred bytes for each letter of its words
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Runs of letters. Longer runs than 32 are scored as several words, which keeps the products above the smallest float.
_WORD = re.compile(r"[^\W\d_]{1,32}")


def letter_pieces(vocabulary: Iterable[bytes]) -> list[str]:
    """The lower-case pieces of a byte-level vocabulary: letters, after a space if they begin a word."""
    texts = {token.decode(errors="replace").lower() for token in vocabulary}
    return sorted(t for t in texts if t.removeprefix(" ").isalpha() and len(t) <= LONGEST_PIECE)


class _Lattice:
    """For a list of words, which piece ends at each letter with each length.

    `found[k, i]` is the piece of k + 1 letters that ends at letter i of the joined words: a position in the sorted
    `keys`, len(keys) if there is none, or len(keys) + 1 for a single letter that is no piece.
    """

    def __init__(self, words: list[str], keys: np.ndarray):
        words = sorted((f" {word}" for word in words), key=len, reverse=True)
        self.words = words
        self.lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        place = np.arange(len(codes)) - np.repeat(self.starts, self.lengths)
        self.found = np.full((LONGEST_PIECE, len(codes)), len(keys), dtype=np.int32)
        letters, hashes, power = mix(codes + np.uint64(1)), np.zeros(len(codes), dtype=np.uint64), np.uint64(1)
        for k in range(min(LONGEST_PIECE, int(self.lengths.max(initial=0)))):
            hashes[k:] += letters[: len(codes) - k] * power
            power = np.uint64(int(power) * int(_BASE) % (1 << 64))
            at = np.flatnonzero(place >= k)
            near = np.minimum(np.searchsorted(keys, hashes[at]), len(keys) - 1)
            self.found[k, at] = np.where(keys[near] == hashes[at], near, len(keys) + (k == 0))

    def steps(self) -> Iterator[np.ndarray]:
        """The first letters of all words, then the second ones of those that have two, and so on."""
        for j in range(int(self.lengths.max(initial=0))):
            yield self.starts[: np.searchsorted(-self.lengths, -j, side="left")] + j

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """The probability of each word up to each letter, summed over all segmentations; one column per language."""
        reached = np.zeros((self.found.shape[1], chances.shape[1]))
        for j, letters in enumerate(self.steps()):
            for k in range(min(j + 1, LONGEST_PIECE)):
                before = reached[letters - k - 1] if j > k else 1.0
                reached[letters] += chances[self.found[k, letters]] * before
        return reached

    def expected_counts(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability; `times` counts the words."""
        reached = self.forward(chances)[:, 0]
        last = self.starts + self.lengths - 1
        weight = np.repeat(times / reached[last], self.lengths)
        ahead = np.zeros(len(reached))  # the probability of the rest of the word after each letter
        ahead[last] = 1.0
        used = np.zeros(len(chances))
        for j, letters in reversed(list(enumerate(self.steps()))):
            for k in range(min(j + 1, LONGEST_PIECE)):
                pieces = self.found[k, letters]
                chance = chances[pieces, 0] * ahead[letters]
                before = reached[letters - k - 1] if j > k else 1.0
                used += np.bincount(pieces, weights=chance * before * weight[letters], minlength=len(used))
                if j > k:
                    ahead[letters - k - 1] += chance
        return used


def _lattices(words: list[str], keys: np.ndarray) -> Iterator[_Lattice]:
    """All words, so many at once that the probabilities along their letters take little memory."""
    for start in range(0, len(words), _WORDS_AT_ONCE):
        yield _Lattice(words[start : start + _WORDS_AT_ONCE], keys)


def _piece_keys(pieces: list[str]) -> np.ndarray:
    keys = []
    for piece in pieces:
        letters = mix(np.array([ord(c) + 1 for c in reversed(piece)], dtype=np.uint64)).tolist()
        keys.append(sum(letter * pow(int(_BASE), k, 1 << 64) for k, letter in enumerate(letters)) % (1 << 64))
    return np.array(sorted(keys), dtype=np.uint64)


def _fit(texts: Iterable[str], keys: np.ndarray, rounds: int) -> np.ndarray:
    """Piece probabilities of one language. The last two places are no pieces: see `_Lattice.found`."""
    words: Counter[str] = Counter()
    for text in texts:
        words.update(_WORD.findall(text.lower()))
    chances = np.full((len(keys) + 2, 1), 1 / max(len(keys), 1))
    chances[-2:, 0] = 0, LEAST
    if not words:
        return chances[:, 0]
    lattices = list(_lattices(list(words), keys))
    times = [np.array([words[word[1:]] for word in lattice.words], dtype=float) for lattice in lattices]
    for _ in range(rounds):
        used = np.zeros(len(keys))
        for lattice, own in zip(lattices, times, strict=True):
            used += lattice.expected_counts(chances, own)[:-2]
        chances[:-2, 0] = np.maximum(used / used.sum(), LEAST) if used.sum() else LEAST
    return chances[:, 0]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    keys: np.ndarray
    chances: np.ndarray  # a row per piece, a column per language


def fit_languages(
    labelled: DataFrame,
    pieces: list[str],
    text: str = "text",
    language: str = "lang",
    texts_per_language: int = 2000,
    rounds: int = 4,
) -> LanguageModel:
    """Fit a model for every value of `language` on about `texts_per_language` of its texts, chosen by their hash.

    Rows without a text or a language are left out. With no rows left, the model knows no language.
    """
    keys = _piece_keys(pieces)
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()
    chosen = F.lit(False)
    for lang, n in rows.groupBy("lang").count().collect():  # a row per language, as in the model itself
        place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
        chosen |= (F.col("lang") == lang) & (place < F.lit((texts_per_language << 30) // n))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        chances = _fit(group["text"], keys, rounds)
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "chances": [chances]})

    fitted = rows.where(chosen).groupBy("lang")
    models = sorted(fitted.applyInPandas(fit, "lang string, chances array<double>").collect())
    chances = np.array([row.chances for row in models]).reshape(len(models), len(keys) + 2).T
    return LanguageModel([row.lang for row in models], keys, np.ascontiguousarray(chances))


def _log_chances(texts: list[str], model: LanguageModel) -> np.ndarray:
    """The log probability of each text in each language; NaN for texts without letters."""
    index: defaultdict[str, int] = defaultdict(count().__next__)
    places, has_letters = [], np.zeros(len(texts), dtype=bool)
    for i, text in enumerate(texts):
        words = _WORD.findall(text.lower())
        has_letters[i] = any(letter.isalpha() for word in words for letter in word)
        places.append(np.fromiter(map(index.__getitem__, words), dtype=np.int64, count=len(words)))
    words, scores = list(index), np.zeros((len(index), len(model.languages)))
    for lattice in _lattices(words, model.keys):
        order = np.fromiter(map(index.__getitem__, (word[1:] for word in lattice.words)), dtype=np.int64, count=len(lattice.words))
        scores[order] = np.log(lattice.forward(model.chances)[lattice.starts + lattice.lengths - 1])
    totals = np.array([scores[words].sum(axis=0) for words in places]).reshape(len(texts), -1)
    totals[~has_letters] = np.nan
    return totals


def identify_language(text: Column, model: LanguageModel) -> Column:
    """The most probable language of each text and its posterior probability, all languages being equally likely before.

    A struct of `language` and `score`. A text that is null or has no letter gets "und" and 0; so does any text if the
    model knows no language. Equal probabilities go to the first language in alphabetical order.
    """

    def result(languages: Iterable[str], scores: Iterable[float]) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

    @F.arrow_udf("language string, score double")
    def identified(column: pa.Array) -> pa.Array:
        if not len(column) or not model.languages:
            return result([UNKNOWN] * len(column), [0.0] * len(column))
        slices = in_slices(column, most_bytes=_BYTES_AT_ONCE)
        totals = np.concatenate([_log_chances([text or "" for text in texts.to_pylist()], model) for _, texts in slices])
        known = ~np.isnan(totals[:, 0])
        totals = np.where(known[:, None], totals, 0.0)
        best = totals.argmax(axis=1)
        score = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.where(known, np.array(model.languages, dtype=object)[best], UNKNOWN)
        return result(names, np.where(known, score, 0.0))

    return identified(text)
