"""Compression-based quality rules that flag highly repetitive or incompressible text.

The compression ratio is Zstandard's output size divided by the input size. Longer prose compresses
better, so the acceptable range depends on length. Fixed-size chunks are also checked, because a
repetitive section and an incompressible section can average out to a normal ratio.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pacemill.llm.statistics import byte_histograms, compute_text_counts
from pacemill.llm.texts import Texts, lengths_to_offsets, make_text_udf, segment_sums


class RatioBounds(NamedTuple):
    """Minimum and maximum acceptable compression ratio for a text of ``n_bytes``."""

    n_bytes: int
    low: float
    high: float


# Bounds for Latin-script prose at compression level 3.
PROSE_RATIO_BOUNDS = (
    RatioBounds(64, 0.60, 1.25),
    RatioBounds(256, 0.48, 0.92),
    RatioBounds(1 << 10, 0.43, 0.73),
    RatioBounds(1 << 12, 0.38, 0.64),
    RatioBounds(1 << 14, 0.34, 0.58),
    RatioBounds(1 << 16, 0.30, 0.55),
    RatioBounds(1 << 20, 0.24, 0.52),
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, low double, high double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class CompressionRules:
    """Quality thresholds that a text must meet.

    Attributes:
        bands: Ratio bounds sorted by length, interpolated on log length and clamped at both ends.
        chunk_bytes: Chunk size. The last chunk is aligned to the end of the text and may overlap.
        max_bad_chunk_share: Maximum fraction of chunks outside the ratio bounds for their size.
        min_words, max_repeat_percent: Base rule thresholds for ``n_words`` and ``n_repeat_words``.
    """

    bands: Sequence[RatioBounds] = PROSE_RATIO_BOUNDS
    level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable ratio for each length."""
        lengths, lows, highs = zip(*self.bands)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        log_lengths = np.log(lengths)
        return np.interp(log_bytes, log_lengths, lows), np.interp(
            log_bytes, log_lengths, highs
        )

    def chunks(self, text: bytes) -> list[bytes]:
        """Return equal-sized chunks covering the text, or an empty list if it fits in one chunk."""
        last_start = len(text) - self.chunk_bytes
        starts = (
            [*range(0, last_start, self.chunk_bytes), last_start]
            if last_start > 0
            else []
        )
        return [text[start : start + self.chunk_bytes] for start in starts]

    def measure(self, texts: Texts) -> dict[str, np.ndarray]:
        compress = zstandard.ZstdCompressor(
            self.level, write_content_size=False
        ).compress
        sizes = np.array([len(compress(text)) for text in texts])
        chunks = [self.chunks(text) for text in texts]
        offsets = lengths_to_offsets([len(group) for group in chunks])
        ratios = np.array(
            [len(compress(chunk)) / len(chunk) for group in chunks for chunk in group]
        )
        low, high = self.limits(texts.lengths)
        chunk_low, chunk_high = self.limits(self.chunk_bytes)
        return compute_text_counts(texts, byte_histograms(texts)) | {
            "ratio": np.ma.array(
                sizes / np.maximum(texts.lengths, 1), mask=texts.lengths == 0
            ),
            "low": low,
            "high": high,
            "n_chunks": np.diff(offsets),
            "n_repetitive_chunks": segment_sums(ratios < chunk_low, offsets),
            "n_incompressible_chunks": segment_sums(ratios > chunk_high, offsets),
        }


def evaluate_compression_rules(
    docs: DataFrame, rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``kept`` flag, without a shuffle.

    ``reason`` is the first rule that fails: ``too_short`` or ``repeated_words`` (both set
    ``base_failed``), ``repetitive``, ``incompressible`` or ``bad_chunks``. Ratio bounds are
    inclusive. Null or empty text has zero counts and a null ratio, and fails as ``too_short``.
    Texts are never truncated. Rows are processed independently, so null and duplicate IDs pass
    through. Other columns are ignored, and empty input produces empty output.
    """
    metrics = make_text_udf(rules.measure, _METRICS_SCHEMA)("text")
    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    bad_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(col("ratio") < col("low"), "repetitive")
        .when(col("ratio") > col("high"), "incompressible")
        .when(bad_chunks > rules.max_bad_chunk_share * col("n_chunks"), "bad_chunks")
    )
    results = {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
    }
    metrics_df = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )
    return metrics_df.withColumns(results)
