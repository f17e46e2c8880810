"""Exact word, character and repetition counts for texts."""

import numpy as np

from pacemill.llm.texts import Texts, Words, factorize, segment_ids, segment_sums

# Markup and formatting characters that are rare in prose.
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
# In UTF-8 these bytes continue a character; every other byte begins one.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def byte_histograms(texts: Texts) -> np.ndarray:
    """Return a frequency matrix with one row per text and one column per byte value."""
    byte_arrays = np.split(texts.data, texts.offsets[1:-1])
    return np.stack([np.bincount(array, minlength=256) for array in byte_arrays])


def count_bytes(histograms: np.ndarray, values: bytes) -> np.ndarray:
    """Count the bytes in each text that match any of ``values``."""
    return histograms[:, list(values)].sum(axis=1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_trigram(term_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    bigram_ids, _ = factorize(term_ids[:-2] * len(term_ids) + term_ids[1:-1])
    trigram_ids, _ = factorize(bigram_ids * len(term_ids) + term_ids[2:])
    starts = np.flatnonzero(
        (np.bincount(trigram_ids)[trigram_ids] > 1) & (text_ids[:-2] == text_ids[2:])
    )
    covered = np.zeros(len(term_ids), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return covered


def compute_text_counts(texts: Texts, histograms: np.ndarray) -> dict[str, np.ndarray]:
    """Compute per-text counts, keyed by metric name.

    The metrics are ``n_words``, ``n_distinct_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in any trigram that occurs more than once).
    """
    words = Words.of(texts)
    text_ids = segment_ids(words.offsets)
    word_ids, _ = factorize(words.to_arrow())
    # A term is a (word, text) pair, so the counts below never match across texts.
    term_ids, unique_terms = factorize(word_ids * len(texts) + text_ids)
    return {
        "n_words": np.diff(words.offsets),
        "n_distinct_words": np.bincount(
            unique_terms.to_numpy() % len(texts), minlength=len(texts)
        ),
        "word_chars": texts.lengths
        - count_bytes(histograms, WHITE_SPACE + UTF8_CONTINUATION_BYTES),
        "n_symbols": count_bytes(histograms, SYMBOLS),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in texts]),
        "n_repeat_words": segment_sums(
            _in_repeated_trigram(term_ids, text_ids), words.offsets
        ),
    }
