"""Grades the toxicity of texts by ordinal regression on their words.

A cumulative-link model gives each text one score, the sum of the weights of its distinct words, and compares it with
ordered thresholds, one between each two neighbouring grades. All thresholds share the weights, so even a rare grade
profits from the examples of the others. An L1 penalty leaves most words without weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.hashing import in_slices, separators, word_hashes


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct words of each text, as hashes: runs of letters and digits, whatever their case in ASCII."""
    for _, part in in_slices(texts):
        words, bounds = word_hashes(part, separators(keep_marks=False))
        for start, stop in zip(bounds, bounds[1:], strict=False):
            yield np.unique(words[start:stop])


@dataclass(frozen=True)
class SeverityModel:
    words: np.ndarray  # sorted hashes of the words that have a weight
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one less than there are grades


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fit(texts: list[np.ndarray], grades: np.ndarray, least: int, most: float, penalty: float, rounds: int) -> SeverityModel:
    """Accelerated proximal gradient descent on the mean log loss plus `penalty` times the sum of absolute weights."""
    n, levels = len(texts), int(grades.max(initial=0))
    thresholds = np.array([np.log((grades < k).sum() + 0.5) - np.log((grades >= k).sum() + 0.5) for k in range(1, levels + 1)])
    words, counts = np.unique(np.concatenate(texts or [np.zeros(0, np.uint64)]), return_counts=True)
    words = words[(counts >= least) & (counts <= max(least, most * n))]
    if not len(words) or not levels:
        return SeverityModel(words[:0], np.zeros(0), thresholds)
    columns, rows = [], []
    for i, text in enumerate(texts):
        at = np.minimum(np.searchsorted(words, text), len(words) - 1)
        columns.append(at[words[at] == text])
        rows.append(np.full(len(columns[-1]), i))
    columns, rows = np.concatenate(columns), np.concatenate(rows)
    scale = 1 / np.sqrt(np.bincount(columns, minlength=len(words)) / n)  # so that rare and frequent words learn alike
    score = lambda w: np.bincount(rows, weights=(w * scale)[columns], minlength=n)
    back = lambda r: np.bincount(columns, weights=r[rows], minlength=len(words)) * scale
    guess = np.ones(len(words))
    for _ in range(15):  # power iteration for the largest curvature
        guess = back(score(guess / np.linalg.norm(guess))) / n
    step = 4 / np.linalg.norm(guess)
    weights = ahead = np.zeros(len(words))
    momentum = 1.0
    for _ in range(rounds):
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        s = score(ahead)
        above, below = _sigmoid(edges[grades + 1] - s), _sigmoid(edges[grades] - s)
        moved = ahead + step / n * back(above + below - 1)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        chance = np.maximum(above - below, 1e-12)
        for k in range(levels):
            up, down = grades == k, grades == k + 1
            slope = (above * (1 - above) / chance)[up].sum() - (below * (1 - below) / chance)[down].sum()
            thresholds[k] += slope / n
        thresholds = np.maximum.accumulate(thresholds)
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - weights)
        weights, momentum = new, faster
    used = weights != 0
    return SeverityModel(words[used], (weights * scale)[used], thresholds)


def some_labels(labels: DataFrame, key: str = "doc_id", most_texts: int = 20_000) -> DataFrame:
    """About `most_texts` rows of `labels` at most, chosen by the hash of their key, to be sent to where the texts are.

    Texts that are joined with these need no shuffle.
    """
    share = most_texts / max(most_texts, labels.count())
    return F.broadcast(labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))))


def fit_severity(
    labelled: DataFrame,
    text: str = "text",
    grade: str = "grade",
    most_texts: int = 20_000,
    min_texts: int = 5,
    max_share: float = 0.2,
    penalty: float = 0.002,
    rounds: int = 300,
) -> SeverityModel:
    """Fit the model on at most about `most_texts` different texts with a grade from 0 up, chosen by their hash.

    Words in fewer than `min_texts` of them or in more than `max_share` get no weight. Rows without a text or a grade are
    left out; of equal texts, one is used. Without rows, or with one grade only, every text gets the lowest severity.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(grade).cast("int").alias("grade")).dropna()
    share = most_texts / max(most_texts, rows.count())
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) <= F.lit(int(share * (1 << 30))))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array([w.tobytes() for w in _words(batch.column(0))], pa.binary())
            yield pa.RecordBatch.from_arrays([words, batch.column(1)], ["words", "grade"])

    chosen = rows.mapInArrow(features, "words binary, grade int").groupBy("words").agg(F.max("grade").alias("grade"))
    chosen = chosen.orderBy("words").toArrow()
    texts = [np.frombuffer(words.as_buffer(), dtype=np.uint64) for words in chosen["words"]]
    return _fit(texts, chosen["grade"].to_numpy(), min_texts, max_share, penalty, rounds)


def expected_severity(text: Column, model: SeverityModel) -> Column:
    """The mean of the grades of each text, weighted by their probabilities. A null text counts as empty."""

    @F.arrow_udf("double")
    def severity(texts: pa.Array) -> pa.Array:
        out = []
        for words in _words(texts):
            at = np.minimum(np.searchsorted(model.words, words), max(len(model.words) - 1, 0))
            score = model.weights[at[model.words[at] == words]].sum() if len(model.words) else 0.0
            out.append(float(_sigmoid(score - model.thresholds).sum()))
        return pa.array(out, pa.float64())

    return severity(text)
