"""Deduplicate paragraphs with MinHash LSH.

A paragraph is a line with at least ``min_words`` words. Its signature is split into bands, and
paragraphs that match on a whole band are candidates. Candidates are verified by exact Jaccard
similarity, the verified pairs form connected components, and only the first paragraph of each
component is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    length,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from pacemill.llm.collisions import find_collisions, postings
from pacemill.llm.fingerprints import (
    HASHING_SLICE_BYTES,
    minhash_signatures,
    mix64,
    shingles_column,
    rolling_hashes,
    hash_words,
)
from pacemill.llm.linking import (
    JaccardThreshold,
    cluster_similar_nodes,
    find_shared_keys,
)
from pacemill.llm.passages import pasted_passages
from pacemill.llm.spans import extract_excerpts, encode_span, remove_spans
from pacemill.llm.tables import (
    text_digest,
    deduplicate_by_id,
    aggregate_by_key,
    materialize,
    stored_result,
)
from pacemill.llm.texts import (
    Batches,
    Words,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
)

# Typical word length, including the trailing space. Only used to size shuffles.
BYTES_PER_WORD = 6


def tune_lsh_bands(
    threshold_percent: int, recall: float, max_hashes: int
) -> tuple[int, int]:
    """Return ``(bands, rows)`` that achieve at least ``recall`` for pairs at the threshold.

    Chooses the most rows per band possible within ``max_hashes``, to minimize false positives.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - (1 - (threshold_percent / 100) ** rows) ** bands >= recall:
                return bands, rows
    raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Settings for detecting duplicate paragraphs and passages.

    Attributes:
        min_words: Shorter lines, such as headings and greetings, are not treated as paragraphs.
        recall, max_hashes: See :func:`tune_lsh_bands`.
        passage_words: Also remove any run of this many words that occurs in an earlier document,
            regardless of line boundaries. None disables this.
    """

    similarity: JaccardThreshold = JaccardThreshold()
    min_words: int = 20
    recall: float = 0.995
    max_hashes: int = 64
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if self.min_words < self.similarity.shingle_words:
            raise ValueError("a paragraph must have at least the words of one shingle")

    @property
    def banding(self) -> tuple[int, int]:
        return tune_lsh_bands(self.similarity.percent, self.recall, self.max_hashes)

    def post(self, batches: Batches) -> Iterator[np.ndarray]:
        """Emit one posting per band of each paragraph. Spans include the trailing line break."""
        (bands, rows_per_band), width = self.banding, self.similarity.shingle_words
        for rows, texts in iter_text_slices(batches, HASHING_SLICE_BYTES):
            words = Words.of(texts.lower_case())
            line_offsets = np.union1d(
                np.flatnonzero(texts.data == ord("\n")) + 1, texts.offsets
            )
            word_offsets = np.searchsorted(words.starts, line_offsets)
            paragraph_idx = np.flatnonzero(np.diff(word_offsets) >= self.min_words)
            sizes = np.diff(word_offsets)[paragraph_idx] - width + 1
            shingles = rolling_hashes(hash_words(words), width)[
                concat_ranges(word_offsets[paragraph_idx], sizes)
            ]
            minhashes = minhash_signatures(
                shingles, lengths_to_offsets(sizes)[:-1], bands * rows_per_band
            )
            band_keys = (
                mix64(minhashes)
                .reshape(bands, rows_per_band, len(paragraph_idx))
                .sum(axis=1)
            )
            row_idx = (
                np.searchsorted(texts.offsets, line_offsets[paragraph_idx], "right") - 1
            )
            spans = encode_span(
                line_offsets[paragraph_idx] - texts.offsets[row_idx],
                np.diff(line_offsets)[paragraph_idx],
            )
            yield postings(
                band_keys.T, rows["doc_id"].to_numpy()[row_idx, None], spans[:, None]
            )


@stored_result
def similar_paragraphs(
    docs: DataFrame, rules: ParagraphDedupConfig, corpus_words: int
) -> DataFrame:
    """Return ``doc_id`` and ``place`` for each paragraph that is not ``first`` in its component.

    Args:
        corpus_words: Approximate total word count of the documents.
    """
    collisions = find_collisions(
        docs, rules.post, corpus_words // rules.min_words * rules.banding[0]
    )
    band_keys = materialize(
        collisions.groupBy("doc_id", "place").agg(collect_list("key").alias("keys"))
    )
    candidates = materialize(
        extract_excerpts(docs, band_keys).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    # Collapse exact duplicates into one node before generating pairs.
    digests = candidates.select(
        "doc_id", "place", "node", text_digest("excerpt").alias("digest")
    )
    canonical = materialize(digests.groupBy("digest").agg(F.min("node").alias("node")))
    nodes = materialize(
        find_shared_keys(candidates.join(canonical, "node", "left_semi"))
    )
    shingles = shingles_column("excerpt", rules.similarity.shingle_words).alias(
        "shingles"
    )
    node_shingles = materialize(
        candidates.join(nodes, "node", "left_semi").select("node", shingles)
    )
    members = materialize(
        digests.drop("node")
        .join(
            canonical.join(
                cluster_similar_nodes(nodes, node_shingles, rules.similarity),
                "node",
                "left",
            ),
            "digest",
        )
        .select("doc_id", "place", coalesce("root", "node").alias("root"))
    )
    paragraph_key = struct("doc_id", "place")
    first_occurrences = aggregate_by_key(
        members, "root", F.min(paragraph_key).alias("first")
    )
    return (
        members.join(first_occurrences, "root")
        .filter(paragraph_key != col("first"))
        .drop("root")
    )


def remove_repeated_paragraphs(
    docs: DataFrame, rules: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Remove duplicate paragraphs and passages. The output schema is that of :func:`remove_spans`.

    Among similar paragraphs, including those in the same document, the one with the smallest id
    and then the earliest position is kept. Matching ignores ASCII case and the type of whitespace.
    All duplicates are detected on the original input, and only whole words are removed, so
    ``kept`` is valid UTF-8. Nothing is removed from null or empty texts, and long texts are
    processed in full. Ids are handled as in :func:`deduplicate_by_id`, other columns are preserved
    in ``doc``, and empty input gives empty output.
    """
    docs = deduplicate_by_id(docs)
    texts = docs.select(col("doc_id").cast("long"), "text")
    corpus_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // BYTES_PER_WORD
    spans = similar_paragraphs(texts, rules, corpus_words).drop("first")
    if rules.passage_words:
        spans = spans.unionByName(
            pasted_passages(texts, rules.passage_words, corpus_words)
        )
    return remove_spans(docs, spans)


def drop_repeated_paragraphs(
    docs: DataFrame, rules: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated by :func:`remove_repeated_paragraphs`.

    Documents that have all their words removed are dropped. ``n_chars``, if present, is recomputed
    for modified texts.
    """
    text = col("kept").cast("string")
    is_modified = col("n_removed") > 0
    updated_doc = col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return (
        remove_repeated_paragraphs(docs, rules)
        .filter(~is_modified | text.rlike(r"\S"))
        .select(when(is_modified, updated_doc).otherwise(col("doc")).alias("doc"))
        .select("doc.*")
    )
