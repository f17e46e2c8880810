"""Extract and remove byte spans from documents.

A span is encoded as one integer (``place``): start in the high 32 bits, length in the low 32 bits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    shiftright,
    size,
    struct,
    when,
)

from pacemill.functions.measures import zero_if_null
from pacemill.llm.tables import row_as_struct
from pacemill.llm.texts import (
    Batches,
    Texts,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    segment_sums,
    iter_text_slices,
)

_SPAN_START_MULTIPLIER = 1 << 32
_EXCERPTS_PER_BATCH = 4096
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def encode_span(
    start: np.ndarray | Column, length: np.ndarray | Column
) -> np.ndarray | Column:
    return start * _SPAN_START_MULTIPLIER + length


def decode_spans(encoded_spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(encoded_spans.to_numpy(), _SPAN_START_MULTIPLIER)


def span_start(encoded_span: Column | str) -> Column:
    return shiftright(encoded_span, 32)


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in a list column."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def extract_excerpts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add an ``excerpt`` column to ``spans`` with the bytes at each ``doc_id`` and ``place``.

    Spans are grouped by document before the join, so each text is shuffled once, not per span.
    """
    fields = [name for name in spans.columns if name != "doc_id"]

    def extract_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, 256 << 10):
            flattened = batch["wanted"].flatten(), list_parent_indices(batch["wanted"])
            for i in range(0, len(flattened[0]), _EXCERPTS_PER_BATCH):
                span_chunk, row_idx = (
                    array[i : i + _EXCERPTS_PER_BATCH] for array in flattened
                )
                starts, lengths = decode_spans(span_chunk.field("place"))
                data = texts.data[
                    concat_ranges(texts.offsets[row_idx] + starts, lengths)
                ]
                excerpts = (
                    Texts(data, lengths_to_offsets(lengths))
                    .to_arrow()
                    .cast(pa.binary())
                )
                columns = [
                    batch["doc_id"].take(row_idx),
                    *span_chunk.flatten(),
                    excerpts,
                ]
                yield pa.record_batch(columns, ["doc_id", *fields, "excerpt"])

    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("wanted")
    )
    schema = spans.select(
        "doc_id", *fields, lit(None).cast("binary").alias("excerpt")
    ).schema
    return spans_by_doc.join(docs.select("doc_id", "text"), "doc_id").mapInArrow(
        extract_batches, schema
    )


def _strip_spans(texts: Texts, span_lists: pa.Array) -> pa.StructArray:
    row_idx = list_parent_indices(span_lists)
    starts, lengths = decode_spans(span_lists.flatten())
    # Pad each text by one position so that spans from adjacent texts are never merged.
    base_offsets = texts.offsets[:-1] + np.arange(len(texts))
    order = np.argsort(base_offsets[row_idx] + starts)
    starts = (base_offsets[row_idx] + starts)[order]
    max_ends = np.maximum.accumulate(starts + lengths[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    row_idx = row_idx[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]] - base_offsets[row_idx]
    ends = max_ends[is_boundary[1:]] - base_offsets[row_idx]

    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[concat_ranges(texts.offsets[row_idx] + starts, ends - starts)] = False
    span_offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(texts)))
    stripped_offsets = lengths_to_offsets(
        texts.lengths - segment_sums(ends - starts, span_offsets)
    )
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    stripped_texts = (
        Texts(texts.data[keep_mask], stripped_offsets).to_arrow().cast(pa.binary())
    )
    columns = [stripped_texts, pa.ListArray.from_arrays(span_offsets, merged_spans)]
    return pa.StructArray.from_arrays(columns, ["kept", "spans"])


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove possibly overlapping byte spans from documents.

    Returns each document's ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``spans`` (the merged
    removed spans), ``kept`` (the remaining bytes, empty for null text) and ``doc`` (the input row).
    """

    @arrow_udf(f"kept binary, spans {_SPANS_SCHEMA}")
    def strip_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            slices = Texts.of(texts).slices()
            yield pa.concat_arrays(
                [_strip_spans(chunk, span_lists[rows]) for rows, chunk in slices]
            )
        release_memory()

    text = col("doc.text").cast("binary")
    affected_text = when(col("places").isNotNull(), text)
    stripped_text = coalesce(when(col("places").isNull(), text), "cut.kept")
    n_bytes = zero_if_null(octet_length("doc.text")).cast("long")
    spans_by_doc = spans.groupBy("doc_id").agg(collect_list("place").alias("places"))
    return (
        docs.select("doc_id", row_as_struct(docs).alias("doc"))
        .join(spans_by_doc, "doc_id", "left")
        .withColumn(
            "cut", strip_spans_udf.asNondeterministic()(affected_text, "places")
        )
        .select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            (n_bytes - octet_length(stripped_text)).alias("n_removed"),
            size("cut.spans").cast("long").alias("n_spans"),
            "cut.spans",
            stripped_text.alias("kept"),
            "doc",
        )
    )
