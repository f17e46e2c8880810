"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A text's code length is the number of bits an arithmetic
coder would need under that tree, using escape method C with exclusions (Moffat, 1990) and static
counts. The predicted language is the one with the shortest code length.

With static counts, a byte's cost depends only on its n-gram: the byte and the ``order`` bytes
before it. Training therefore counts n-grams, and inference scores each distinct n-gram once per
slice of texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pacemill.llm.tables import broadcast_if_small, materialize
from pacemill.llm.texts import Batches, Texts, factorize, make_text_udf, segment_sums

UNDETERMINED_LANGUAGE = "und"
BYTE_VALUES = 256


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _extract_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Pack each byte's n-gram big-endian, left-padding each text with 0xFF (invalid in UTF-8)."""
    ngram_mask = _low_bytes_mask(order + 1)
    ngrams = texts.octets(">", back=7).astype(np.int64) & ngram_mask
    for position in range(order):
        pad_idx = texts.offsets[:-1][texts.lengths > position] + position
        ngrams[pad_idx] |= ngram_mask ^ _low_bytes_mask(position + 1)
    return ngrams


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray
) -> np.ndarray:
    """Look up ``values`` along their last axis by sorted ``keys``, returning 0 for missing keys."""
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return values[..., indices] * (keys[indices] == lookup_keys)


@dataclass(frozen=True)
class _ContextTreeLevel:
    """The nodes of a context tree at one depth.

    Attributes:
        grams, counts: How often each byte followed each context.
        contexts, figures: Per-context statistics: total count, number of distinct bytes, and
            the count of those bytes in the parent context, which is excluded after an escape.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    figures: np.ndarray


class ContextTree:
    """PPM context tree for one language, with context lengths from 0 to ``order``."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextTreeLevel] = []
        for depth in range(order + 1):
            suffixes, inverse = np.unique(
                ngrams & _low_bytes_mask(depth + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            parent_counts = np.zeros(len(suffixes))
            if depth:
                parent = self.levels[-1]
                parent_counts = _lookup_sorted(
                    parent.grams, parent.counts, suffixes & _low_bytes_mask(depth)
                )
            contexts, node = np.unique(suffixes >> 8, return_inverse=True)
            stats = np.stack(
                [np.bincount(node, w) for w in (suffix_counts, None, parent_counts)]
            )
            self.levels.append(
                _ContextTreeLevel(suffixes, suffix_counts, contexts, stats)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte."""
        probs = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_bytes = excluded_count = np.zeros(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & _low_bytes_mask(depth + 1)
            count = _lookup_sorted(level.grams, level.counts, suffixes)
            total, distinct, parent_counts = _lookup_sorted(
                level.contexts, level.figures, suffixes >> 8
            )
            escape_count = distinct - excluded_bytes
            # A context with no new bytes is skipped at no cost: both terms of the ratio are 1.
            weight = np.maximum(np.where(count > 0, count, escape_count), 1)
            probs[pending] *= weight / np.maximum(
                total - excluded_count + escape_count, 1
            )
            escaped = count == 0
            pending = pending[escaped]
            excluded_bytes = distinct[escaped]
            excluded_count = parent_counts[escaped]
        probs[pending] /= BYTE_VALUES - excluded_bytes
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the total code length in bits for each language (rows) and text (columns)."""
        indices, ngrams = factorize(_extract_ngrams(texts, self.order))
        ngrams, rank = np.unique(ngrams.to_numpy(), return_inverse=True)
        costs = (tree.bits(ngrams)[rank].take(indices) for tree in self.trees.values())
        return np.stack([segment_sums(bits, texts.offsets) for bits in costs])

    def predict(self, texts: Texts) -> dict[str, np.ndarray]:
        """Compute the prediction columns of :func:`identify_language` for a slice of texts."""
        labels = np.array([*self.trees, UNDETERMINED_LANGUAGE], object)
        bits = self.code_lengths(texts) if self.trees else np.zeros((1, len(texts)))
        has_letters = pc.match_substring_regex(
            texts.to_arrow().view(pa.large_string()), r"\pL"
        )
        is_scorable = has_letters.to_numpy(zero_copy_only=False) & bool(self.trees)
        min_bits = bits.min(axis=0)
        return {
            "lang_pred": labels[np.where(is_scorable, bits.argmin(axis=0), -1)],
            "score": is_scorable / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": np.ma.array(
                min_bits / np.maximum(texts.lengths, 1), mask=~is_scorable
            ),
        }


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count each ``gram`` per ``lang``, pre-aggregating in each partition before the shuffle."""

    def count_partition_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for _, texts in Texts.of(lang_texts).slices(4 << 20):
                    ngrams, counts = np.unique(
                        _extract_ngrams(texts, order), return_counts=True
                    )
                    langs = pa.repeat(lang, len(ngrams))
                    yield pa.record_batch(
                        {"lang": langs, "gram": ngrams, "count": counts}
                    )

    return (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_partition_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )


def train_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 1_000_000
) -> LanguageModel:
    """Train on the full text of every row with non-null ``text`` and ``lang``.

    Rows are not deduplicated. If no rows qualify, the model contains no languages.

    Args:
        order: Maximum context length, from 0 to 6 bytes.
        max_grams: Limits model size, since every task holds a copy. Above this limit, the n-grams
            with the lowest relative frequency in their language are pruned and handled by escapes.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    counts = materialize(count_ngrams(docs, order))
    totals = broadcast_if_small(
        counts.groupBy("lang").agg(F.sum("count").alias("total"))
    )
    top_ngrams = (
        counts.join(totals, "lang")
        .orderBy((col("count") / col("total")).desc(), "lang", "gram")
        .limit(max_grams)
        .toArrow()
    )
    trees = {}
    for lang in sorted(top_ngrams["lang"].unique().to_pylist()):
        ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], lang))
        trees[lang] = ContextTree(
            ngrams["gram"].to_numpy(), ngrams["count"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the prediction columns described in :func:`identify_language`."""
    return make_text_udf(
        model.predict, "lang_pred string, score double, bits_per_byte double"
    )(text)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each row.

    The score is the predicted language's posterior under a uniform prior; ties go to the first
    language by name. Text that is null or has no letters is labeled ``und`` with score 0 and null
    ``bits_per_byte``, as is all text if the model has no languages. Texts are never truncated.
    Rows are processed independently, so null and duplicate IDs pass through. Other columns are
    ignored, and empty input produces empty output.
    """
    predictions = docs.select("doc_id", predict_language("text", model).alias("found"))
    return predictions.select("doc_id", "found.*")


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows, unchanged, that are confidently classified as one of the model's languages.

    A row is dropped if its text is ``und``, is ambiguous between languages, or does not compress
    even under the best-matching tree, as happens with an unknown script.
    """

    def check_confidence(texts: Texts) -> dict[str, np.ndarray]:
        predictions = model.predict(texts)
        is_compressible = (
            predictions["bits_per_byte"].filled(np.inf) <= max_bits_per_byte
        )
        return {"accepted": is_compressible & (predictions["score"] >= min_score)}

    return docs.filter(
        make_text_udf(check_confidence, "accepted boolean")("text")["accepted"]
    )
