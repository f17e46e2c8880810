"""Texts stored in a contiguous byte buffer for vectorized processing with NumPy."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Tasks process texts in slices of up to this many bytes. A longer text gets its own slice.
SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return the integer codes and the unique values."""
    encoded = (
        pa.array(values) if isinstance(values, np.ndarray) else values
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield ``(row_slice, texts)`` chunks of up to ``max_bytes``, never splitting a text."""
        start_row = 0
        while start_row < len(self):
            start_byte = self.offsets[start_row]
            end_row = max(
                start_row + 1,
                np.searchsorted(self.offsets, start_byte + max_bytes, "right") - 1,
            )
            offsets = self.offsets[start_row : end_row + 1]
            yield slice(start_row, end_row), Texts(
                self.data[start_byte : offsets[-1]], offsets - start_byte
            )
            start_row = end_row

    def lower_case(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def octets(self, byte_order: str = "<", back: int = 0) -> np.ndarray:
        """Return the 8-byte window starting ``back`` bytes before each position, as a uint64."""
        padded = np.concatenate(
            [np.zeros(back, np.uint8), self.data, np.zeros(8, np.uint8)]
        )
        return np.ndarray(len(self.data), f"{byte_order}u8", padded, strides=(1,))


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space or 0x09-0x0D)."""
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)


@dataclass(frozen=True)
class Words:
    """Word spans in a batch of texts, delimited by ASCII whitespace.

    Attributes:
        starts, ends: Byte offsets of each word in ``texts.data``.
        offsets: Text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``.
        inside: Mask of the bytes that belong to a word.
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    inside: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        in_word = non_whitespace_mask(texts.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets), in_word)

    def to_arrow(self) -> pa.Array:
        return Texts(
            self.texts.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()


def iter_text_slices(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield size-bounded slices of the record batches, each with a view of its ``text`` column."""
    for batch in batches:
        for row_slice, texts in Texts.of(batch["text"]).slices(max_bytes):
            yield batch[row_slice], texts


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Spark reuses Python workers across jobs. Their allocators would otherwise retain the peak
    memory of any task, even during later jobs that run only in the JVM.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def make_text_udf(
    compute_metrics: Callable[[Texts], Mapping],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps a text column to a struct matching ``schema_ddl``.

    ``compute_metrics`` must return the values of each struct field, keyed by field name.
    """
    return_type = DataType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(return_type))

    def measure_texts(column: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_fields))]
        for _, texts in Texts.of(column).slices(slice_bytes):
            metrics = compute_metrics(texts)
            arrays = [
                pa.array(metrics[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in filters on its result.
    return arrow_udf(measure_texts, return_type).asNondeterministic()
