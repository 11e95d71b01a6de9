"""Hashes of all words of a column of texts at once, computed on the UTF-8 bytes with numpy.

Looping over words in Python costs far more than hashing them. Here the bytes of many texts are hashed by prefix sums
of a polynomial, so that the hash of any word is the difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_U64 = (1 << 64) - 1
_BYTES_AT_ONCE = 1 << 18  # the sums take eight times the memory of the text, so few bytes are summed at a time
_random = np.random.default_rng(20)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]  # A-Z count as a-z


def separators(keep_marks: bool) -> np.ndarray:
    """Which bytes end a word: ASCII white space only, or also ASCII punctuation and control characters."""
    ends = np.zeros(256, dtype=bool)
    if keep_marks:
        ends[list(SPACES)] = True
    else:
        ends[:128] = [not chr(b).isalnum() for b in range(128)]
    return ends


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the polynomial's base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _U64, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def word_hashes(texts: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word in `texts`, in order, and where each text's words start and end in that array.

    `ends` is the result of `separators`. A null text has no words.
    """
    texts = pc.fill_null(pa.array(texts, pa.large_string()) if not isinstance(texts, pa.Array) else texts, "")
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    if first == last:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    text_bytes = np.frombuffer(data, dtype=np.uint8)[first:last]
    offsets = offsets - first
    inside = np.concatenate([[False], ~ends[text_bytes], [False]])
    edges = np.zeros(len(text_bytes) + 1, dtype=bool)
    edges[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edges))
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | edges))
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        last = max(done + 1, int(np.searchsorted(stops, begin + _BYTES_AT_ONCE, side="right")))
        here = text_bytes[begin : stops[last - 1]]
        up, down = _power_table(len(here))
        sums = np.zeros(len(here) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[here] * up, out=sums[1:])
        first, behind = starts[done:last] - begin, stops[done:last] - begin
        hashes[done:last] = mix((sums[behind] - sums[first]) * down[first])
        done = last
    return hashes, np.searchsorted(starts, offsets)


def in_slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """`texts` in runs of about `most_bytes`, each with the position of its first text, to bound working memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + most_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop
