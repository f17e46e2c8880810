"""Detect passages copied verbatim into otherwise different paragraphs.

Paragraph-level deduplication misses these because the paragraphs as a whole are not similar.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from pacemill.llm.collisions import find_collisions, postings
from pacemill.llm.fingerprints import (
    HASHING_SLICE_BYTES,
    rolling_hashes,
    winnow,
    hash_words,
)
from pacemill.llm.spans import encode_span, list_parent_indices, decode_spans
from pacemill.llm.tables import materialize, stored_result
from pacemill.llm.texts import Batches, Words, concat_ranges, iter_text_slices


@stored_result
def pasted_passages(docs: DataFrame, width: int, corpus_words: int) -> DataFrame:
    """Return the ``doc_id`` and ``place`` of each duplicate n-gram of ``width`` words.

    An n-gram is a duplicate if it also occurs in a document with a smaller id. Winnowing prunes
    most of the corpus first, and only the remaining n-grams are fingerprinted.

    Args:
        corpus_words: Approximate total word count of the documents.
    """
    anchor_width = (2 * width + 4) // 5
    ngrams_per_range = (width - anchor_width) // 2 + 1

    def emit_range_postings(batches: Batches) -> Iterator[np.ndarray]:
        for rows, texts in iter_text_slices(batches, HASHING_SLICE_BYTES):
            words = Words.of(texts.lower_case())
            ranges = winnow(
                rolling_hashes(hash_words(words), anchor_width),
                anchor_width,
                width,
                words.offsets,
            )
            spans = encode_span(ranges.start - words.offsets[ranges.text], ranges.count)
            yield postings(ranges.key, rows["doc_id"].to_numpy()[ranges.text], spans)

    def emit_ngram_postings(batches: Batches) -> Iterator[np.ndarray]:
        for rows, texts in iter_text_slices(batches, HASHING_SLICE_BYTES):
            words = Words.of(texts.lower_case())
            starts, counts = decode_spans(rows["stretches"].flatten())
            row_idx = np.repeat(list_parent_indices(rows["stretches"]), counts)
            first_word_idx = words.offsets[row_idx] + concat_ranges(starts, counts)
            start = words.starts[first_word_idx]
            end = words.ends[first_word_idx + width - 1]
            keys = rolling_hashes(hash_words(words), width)[first_word_idx]
            spans = encode_span(start - texts.offsets[row_idx], end - start)
            yield postings(keys, rows["doc_id"].to_numpy()[row_idx], spans)

    candidates = materialize(
        find_collisions(
            docs, emit_range_postings, corpus_words // ngrams_per_range
        ).drop("key")
    )
    doc_ranges = candidates.groupBy("doc_id").agg(
        collect_list("place").alias("stretches")
    )
    expected_postings = candidates.count() * ngrams_per_range
    duplicates = find_collisions(
        doc_ranges.join(docs, "doc_id"),
        emit_ngram_postings,
        expected_postings,
        later_only=True,
    )
    return duplicates.drop("key")
