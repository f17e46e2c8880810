"""A quality classifier using gradient-boosted trees on document-level text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from pacemill.llm.boosting import GradientBoostingTrainer, TreeEnsemble
from pacemill.llm.statistics import (
    SYMBOLS,
    WHITE_SPACE,
    byte_histograms,
    count_bytes,
    compute_text_counts,
)
from pacemill.llm.texts import Texts, make_text_udf

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITE_SPACE,
    "line_breaks": b"\n",
    "punctuation": string.punctuation.encode(),
    "symbols": SYMBOLS,
    "full_stops": b".",
    "commas": b",",
    "exclamations": b"!?",
    "non_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *BYTE_CLASSES,
    "words",
    "word_length",
    "distinct_words",
    "repeated_words",
    "repeated_lines",
    "byte_entropy",
)


def _compute_features(texts: Texts) -> dict[str, np.ndarray]:
    histograms = byte_histograms(texts)
    counts = compute_text_counts(texts, histograms)
    byte_fractions = histograms / np.maximum(texts.lengths, 1)[:, None]
    word_counts = np.maximum(counts["n_words"], 1)
    return {
        name: count_bytes(byte_fractions, byte_values)
        for name, byte_values in BYTE_CLASSES.items()
    } | {
        "words": np.log1p(counts["n_words"]),
        "word_length": counts["word_chars"] / word_counts,
        "distinct_words": counts["n_distinct_words"] / word_counts,
        "repeated_words": counts["n_repeat_words"] / word_counts,
        "repeated_lines": counts["n_dup_lines"] / (count_bytes(histograms, b"\n") + 1),
        "byte_entropy": -(
            byte_fractions * np.log2(np.where(byte_fractions > 0, byte_fractions, 1))
        ).sum(axis=1),
    }


def _to_feature_matrix(features: pa.StructArray) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in features.flatten()])


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and a ``features`` struct computed from its text alone.

    Texts are never truncated, and all features are 0 for a null or empty text. Null and duplicate
    ids pass through, and other columns are ignored.
    """
    schema = ", ".join(f"{name} double" for name in FEATURES)
    return docs.select(
        "doc_id", make_text_udf(_compute_features, schema)("text").alias("features")
    )


def train_quality_model(
    features: DataFrame,
    labels: DataFrame,
    trainer: GradientBoostingTrainer = GradientBoostingTrainer(),
    max_examples: int = 100_000,
) -> TreeEnsemble:
    """Train a tree ensemble on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Other labels and null ids are ignored, and duplicate labels count once. With no labels, the
    model scores every document 0.5. Ties between splits go to the first feature.

    Args:
        features: The output of :func:`extract_document_features`.
        max_examples: Maximum number of rows for single-process training. Above this limit, the
            rows with the smallest id hashes are sampled, regardless of partitioning.
    """
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    sample = (
        features.join(valid_labels, "doc_id")
        .orderBy(xxhash64("doc_id"), "quality", "features")
        .limit(max_examples)
        .toArrow()
    )
    return trainer.fit(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["quality"].to_numpy(),
    )


def score_quality(features: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and ``predicted`` label.

    Every row is scored, including empty texts, and empty input gives empty output. A score of 0.5
    or higher predicts 1.
    """

    @arrow_udf("double")
    def predict_proba(feature_batch: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(feature_batch)))

    scored = features.select("doc_id", predict_proba("features").alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
