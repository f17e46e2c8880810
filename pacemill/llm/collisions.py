"""Find the small fraction of postings that have a duplicate key.

A posting is three integers: a hashed ``key``, a ``doc_id`` and a position in the document
(``place``). A corpus has one for every few words, so postings are shuffled as compressed blocks,
one per hash bucket, and only collisions are expanded into rows.

Keys that repeat within a block are resolved map-side. One posting still goes to the key's bucket
and the rest are partitioned by document, so hot keys do not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pacemill.llm.fingerprints import mix64
from pacemill.llm.texts import Batches, run_starts

POSTINGS_PER_BLOCK = 500_000
POSTINGS_PER_BUCKET = 500_000
_POSTING_COLUMNS = ["key", "doc_id", "place"]


def postings(
    key: np.ndarray, doc_id: np.ndarray, position: np.ndarray | int = 0
) -> np.ndarray:
    """Build a matrix with one column per posting, applying NumPy broadcasting to the arguments."""
    return np.stack(np.broadcast_arrays(key.view(np.int64), doc_id, position)).reshape(
        3, -1
    )


def _iter_blocks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += part.shape[1]
        if size >= POSTINGS_PER_BLOCK:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def _find_block_collisions(
    block: np.ndarray, later_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the collisions within a block and the index of one posting per key."""
    order = np.argsort(block[0])
    starts = run_starts(block[0, order])
    sizes = np.diff(starts, append=len(order))
    is_collision = np.empty(len(order), bool)
    if later_only:
        doc_ids = block[1, order]
        is_collision[order] = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, starts), sizes
        )
    else:
        is_collision[order] = np.repeat(sizes > 1, sizes)
    return is_collision, order[starts]


def find_collisions(
    df: DataFrame,
    make_postings: Callable[[Batches], Iterable[np.ndarray]],
    estimated_postings: int,
    later_only: bool = False,
) -> DataFrame:
    """Return the ``key``, ``doc_id`` and ``place`` of every posting with a duplicate key.

    Args:
        make_postings: Converts a partition's record batches into :func:`postings`.
        estimated_postings: Approximate posting count, used only to choose the number of buckets.
        later_only: Return only postings whose key also occurs with a smaller ``doc_id``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(estimated_postings // POSTINGS_PER_BUCKET + 1, 4 * parallelism)

    def partition_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(1).compress
        for block in _iter_blocks(make_postings(batches)):
            is_collision, representatives = _find_block_collisions(block, later_only)
            keys, doc_ids = block[:2].view(np.uint64)
            partition_keys = keys.copy()
            partition_keys[is_collision] = mix64(doc_ids[is_collision])
            partition_keys[representatives] = keys[representatives]
            bucket = (partition_keys % num_buckets).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket, kind="stable")
            starts = run_starts(bucket[order])
            parts = np.hsplit(
                np.vstack([block, is_collision]).take(order, axis=1), starts[1:]
            )
            compressed = [compress(part.tobytes()) for part in parts]
            yield pa.record_batch(
                {"bucket": bucket[order[starts]].tolist(), "part": compressed}
            )

    def find_bucket_collisions(batches: Batches) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, group in groupby(rows, itemgetter(0)):
            parts = [
                np.frombuffer(decompress(part), np.int64).reshape(4, -1)
                for _, part in group
            ]
            block = np.hstack(parts)
            is_collision = _find_block_collisions(block, later_only)[0] | (block[3] > 0)
            yield pa.record_batch(
                [column[is_collision] for column in block[:3]], _POSTING_COLUMNS
            )

    return (
        df.mapInArrow(partition_postings, "bucket long, part binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_bucket_collisions, "key long, doc_id long, place long")
    )
