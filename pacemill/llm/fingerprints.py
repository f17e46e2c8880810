"""64-bit word and shingle hashes, MinHash signatures, and winnowing."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from pacemill.llm.texts import (
    Texts,
    Words,
    lengths_to_offsets,
    make_text_udf,
    run_starts,
)

# Hashing makes many passes over each slice, so keep its arrays small enough for the CPU cache.
HASHING_SLICE_BYTES = 256 << 10


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which permutes the 64-bit integers."""
    return mix64(mix64(np.arange(1, count + 1, dtype=np.uint64))) | np.uint64(1)


def hash_words(words: Words) -> np.ndarray:
    """Hash each word by its length and first and last 8 bytes, or with XXH3 if over 16 bytes."""
    octets = words.texts.octets()
    starts = words.starts
    ends = words.ends
    lengths = (ends - starts).astype(np.uint64)
    prefix = octets[starts] << (8 * (8 - np.minimum(lengths, 8)))
    suffix = octets[np.maximum(ends - 8, starts)] * (lengths > 8)
    hashes = mix64(mix64(mix64(prefix) ^ suffix) + lengths)
    long_idx = np.flatnonzero(lengths > 16)
    data = memoryview(words.texts.data)
    spans = zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    hashes[long_idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in spans), np.uint64
    )
    return hashes


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` hashes, indexed by start position."""
    return _rolling_reduce(hashes, width, lambda left, right: mix64(left) + right)


def shingle_sets(texts: Texts, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's lowercased ``width``-word shingles.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    words = Words.of(texts.lower_case())
    hashes = hash_words(words)
    shingles = rolling_hashes(hashes, width)
    sets = []
    for start, num_words in zip(
        words.offsets.tolist(), np.diff(words.offsets).tolist()
    ):
        if num_words < width:
            sets.append(rolling_hashes(hashes[start : start + num_words], num_words))
        else:
            text_shingles = np.sort(shingles[start : start + num_words - width + 1])
            sets.append(text_shingles[run_starts(text_shingles)])
    return sets


def shingles_column(text: Column | str, width: int) -> Column:
    """Return :func:`shingle_sets` as an array column."""

    def compute_shingles(texts: Texts) -> dict[str, pa.Array]:
        sets = shingle_sets(texts, width)
        offsets = lengths_to_offsets([len(text_shingles) for text_shingles in sets])
        return {
            "shingles": pa.ListArray.from_arrays(
                offsets, np.concatenate(sets).view(np.int64)
            )
        }

    return make_text_udf(compute_shingles, "shingles array<long>")(text)["shingles"]


def minhash_signatures(
    shingles: np.ndarray, starts: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute ``num_hashes`` MinHash values (rows) per non-empty set (columns) at ``starts``."""
    return np.stack(
        [
            np.minimum.reduceat(shingles * m, starts)
            for m in hash_multipliers(num_hashes)
        ]
    )


class WindowRuns(NamedTuple):
    """Runs of ``count`` consecutive windows within one ``text``, beginning at ``start``."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray


def winnow(
    ngram_hashes: np.ndarray, ngram_size: int, width: int, offsets: np.ndarray
) -> WindowRuns:
    """Group consecutive windows of ``width`` tokens into runs by their minimum n-gram hash.

    The key depends only on a window's content, so identical windows belong to runs with the
    same key (Schleimer, Wilkerson and Aiken, 2003). A run with a unique key therefore contains
    no duplicate windows.

    Args:
        ngram_hashes: Hash of each n-gram of ``ngram_size`` tokens, indexed by start position.
        offsets: Start offset of each text's tokens. Windows never cross text boundaries.
    """
    minima = _rolling_reduce(ngram_hashes, width - ngram_size + 1, np.minimum)
    starts = np.sort(
        np.concatenate([run_starts(minima), offsets[offsets < len(minima)]])
    )
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(minima))[1:], offsets[text_idx + 1] - width + 1
    )
    non_empty = ends > starts
    starts = starts[non_empty]
    return WindowRuns(
        text_idx[non_empty], starts, ends[non_empty] - starts, mix64(minima[starts])
    )
