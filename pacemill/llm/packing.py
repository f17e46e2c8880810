"""Pack tokenized documents into training sequences with online, bounded-space bin packing.

Each task tokenizes its documents and keeps a fixed number of sequence buffers open. Each piece
goes to the best-fit buffer. If it fits none, the fullest buffer is flushed and a new one opened
(Csirik and Johnson, 2001). Only the buffers still open at the end of a task are shuffled, to be
merged with the leftovers of other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    floor,
    lit,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pacemill.llm.tables import materialize
from pacemill.llm.texts import Batches, Texts, concat_ranges, iter_text_slices
from pacemill.llm.tokens import ENCODING_SLICE_BYTES, Encoder, Vocabulary

TOKEN_DTYPE = np.dtype("<u4")
WINDOWS_PER_BATCH = 256
# Number of packing tasks whose leftovers are merged by a single task.
MERGE_FAN_IN = 4
# A sequence id stores the partition id above this many bits and a per-task counter below.
_TASK_SHIFT = 32
_FIRST_MERGED_ID = 1 << (_TASK_SHIFT - 1)

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PACKED_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INTEGER_COLUMNS),
        ("ids", pa.binary()),
        ("leftover", pa.bool_()),
    ]
)


class DocumentPiece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


@dataclass
class SequenceBuffer:
    """A sequence being filled, where ``room`` is the remaining capacity in tokens."""

    room: int
    pieces: list[DocumentPiece] = field(default_factory=list)

    def take(self, piece: DocumentPiece) -> DocumentPiece:
        """Append as much of ``piece`` as fits and return the remainder."""
        head = piece.ids[: self.room]
        remainder = piece.ids[self.room :]
        self.pieces.append(piece._replace(ids=head.copy()))
        self.room -= len(head)
        return piece._replace(start=piece.start + len(head), ids=remainder)


@dataclass(frozen=True)
class SequencePacker:
    """Best-fit packer with a bounded number of open sequence buffers.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        open_windows: Maximum number of buffers a task keeps open at a time.
        max_padding: A buffer with more free space than this is filled, before it is flushed, with
            the head of the piece that fit no buffer. When set to ``capacity``, documents are split
            only if they are longer than a sequence.
    """

    capacity: int = 4096
    open_windows: int = 64
    max_padding: int = 32

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_windows) < 1 or self.max_padding < 0:
            raise ValueError(
                "capacity and open_windows must be positive, max_padding at least 0"
            )

    def pack(
        self, pieces: Iterable[DocumentPiece]
    ) -> Iterator[tuple[SequenceBuffer, bool]]:
        """Yield ``(buffer, is_leftover)`` in flush order. Leftovers were still open at end of input."""
        free_space = attrgetter("room")
        buffers: list[SequenceBuffer] = []
        for piece in pieces:
            while len(piece.ids):
                best_fit_index = bisect_left(buffers, len(piece.ids), key=free_space)
                fits = best_fit_index < len(buffers)
                stays_open = len(piece.ids) < self.capacity
                if not fits and stays_open and len(buffers) == self.open_windows:
                    fullest = buffers.pop(0)
                    if fullest.room > self.max_padding:
                        piece = fullest.take(piece)
                    yield fullest, False
                    continue
                buffer = (
                    buffers.pop(best_fit_index)
                    if fits
                    else SequenceBuffer(self.capacity)
                )
                piece = buffer.take(piece)
                if buffer.room:
                    insort(buffers, buffer, key=free_space)
                else:
                    yield buffer, False
        yield from ((buffer, True) for buffer in buffers)


def _to_record_batches(
    buffers: Iterable[tuple[SequenceBuffer, bool]], id_offset: int
) -> Iterator[pa.RecordBatch]:
    numbered_buffers = enumerate(
        buffers, (TaskContext.get().partitionId() << _TASK_SHIFT) + id_offset
    )
    while batch := list(islice(numbered_buffers, WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, (buffer, is_leftover) in batch:
            offset = 0
            for doc_id, doc_tokens, start, token_ids in buffer.pieces:
                integer_values = (
                    doc_id,
                    start,
                    len(token_ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                )
                rows.append((*integer_values, token_ids.tobytes(), is_leftover))
                offset += len(token_ids)
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_PACKED_SCHEMA
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    packer: SequencePacker = SequencePacker(),
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` within the sequence,
    and the token ``ids`` as little-endian 32-bit integers.

    A null or empty text produces only the EOS token. A long text spans as many sequences as it
    needs. Best-fit ties go to the buffer that has had that much free space the longest. Every row
    is treated as a document, even with a null or duplicate id. Other columns are ignored, and
    empty input gives empty output.
    """

    def tokenize_documents(batches: Batches) -> Iterator[DocumentPiece]:
        encoder = Encoder(vocabulary)
        for rows, texts in iter_text_slices(batches, ENCODING_SLICE_BYTES):
            encoded = encoder.encode(texts)
            ends = encoded.offsets.to_numpy()[1:]
            token_ids = np.insert(
                encoded.flatten().to_numpy().astype(TOKEN_DTYPE), ends, eos_id
            )
            token_ids_per_doc = np.split(token_ids, ends + np.arange(1, len(ends) + 1))
            for doc_id, doc_token_ids in zip(
                rows["doc_id"].to_pylist(), token_ids_per_doc
            ):
                yield DocumentPiece(doc_id, len(doc_token_ids), 0, doc_token_ids)

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(packer.pack(tokenize_documents(batches)), 0)

    def merge_leftovers(batches: Batches) -> Iterator[pa.RecordBatch]:
        pieces = (
            DocumentPiece(
                row["doc_id"],
                row["doc_tokens"],
                row["start"],
                np.frombuffer(row["ids"], TOKEN_DTYPE),
            )
            for batch in batches
            for row in batch.to_pylist()
        )
        return _to_record_batches(
            replace(packer, open_windows=1).pack(pieces), _FIRST_MERGED_ID
        )

    schema = from_arrow_schema(_PACKED_SCHEMA)
    packed = materialize(
        docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            pack_partition, schema
        )
    )
    merged = materialize(
        packed.where("leftover")
        .repartition(floor(shiftright("sequence_id", _TASK_SHIFT) / MERGE_FAN_IN))
        .sortWithinPartitions("sequence_id", "offset")
        .mapInArrow(merge_leftovers, schema)
    )
    return packed.where("NOT leftover").unionByName(merged).drop("leftover")


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return ``input_ids``, padded to ``capacity``, and ``piece_lengths`` per ``sequence_id``."""

    @arrow_udf("array<int>")
    def pad_sequences(token_bytes: pa.Array) -> pa.Array:
        sequences = Texts.of(token_bytes)
        starts = np.arange(len(sequences) + 1, dtype=np.int32) * capacity
        ids = np.full(starts[-1], pad_id, np.int32)
        ids[concat_ranges(starts[:-1], sequences.lengths // TOKEN_DTYPE.itemsize)] = (
            sequences.data.view(TOKEN_DTYPE)
        )
        return pa.ListArray.from_arrays(starts, ids)

    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    lengths = col("pieces.length").alias("piece_lengths")
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", pad_sequences(token_bytes).alias("input_ids"), lengths
    )
