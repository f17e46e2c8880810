"""Contiguous sharding that minimizes the largest shard without splitting any group.

Rows are sorted by group key, and shard boundaries (cuts) may fall only on group end offsets. The
minimum feasible capacity is found by binary search, filling the shards greedily at each step.

There are too many groups to collect, so the search runs on *radix buckets* of byte offsets, each
storing only its first and last group end offset. Relaxing the problem to allow cuts anywhere in a
bucket can only lower the capacity. Buckets that contain a cut are split until every cut is a known
group end offset. That capacity is both feasible and a lower bound, so it is optimal.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
)

from pacemill.llm.tables import text_digest, materialize
from pacemill.operators.ordered import with_range_partitioned_window

# Each refinement pass splits a bucket into at most 2 ** ZOOM_BITS sub-buckets.
ZOOM_BITS = 10


class _RadixBucket(NamedTuple):
    """The range of group end offsets that share all but their lowest ``shift`` bits."""

    first: int
    last: int
    shift: int


def _find_bucket(buckets: Sequence[_RadixBucket], position: int) -> _RadixBucket:
    return buckets[bisect_right(buckets, position, key=attrgetter("first")) - 1]


def _greedy_cuts(
    buckets: Sequence[_RadixBucket], capacity: int, shards: int
) -> list[int]:
    cuts = [0]
    for _ in range(shards):
        max_end = cuts[-1] + capacity
        cuts.append(min(max_end, _find_bucket(buckets, max_end).last))
    return cuts[1:]


def _split_buckets(
    group_ends: DataFrame, buckets: set[_RadixBucket]
) -> list[_RadixBucket]:
    """Split the given buckets into sub-buckets in one pass over the group end offsets."""
    prefixes_by_shift = defaultdict(list)
    for bucket in buckets:
        prefixes_by_shift[bucket.shift].append(bucket.first >> bucket.shift)
    refined_shifts = (
        when(shiftright("end", shift).isin(prefixes), max(shift - ZOOM_BITS, 0))
        for shift, prefixes in prefixes_by_shift.items()
    )
    sub_buckets = (
        group_ends.withColumn("shift", coalesce(*refined_shifts))
        .dropna()
        .groupBy("shift", expr("shiftright(end, shift)"))
        .agg(F.min("end").alias("first"), F.max("end").alias("last"))
    )
    return [
        _RadixBucket(*row)
        for row in sub_buckets.select(*_RadixBucket._fields).collect()
    ]


def minimax_cuts(group_ends: DataFrame, shards: int) -> list[int]:
    """Return each shard's end offset, given the cumulative size at the ``end`` of each group."""
    first_end, total_size = group_ends.agg(F.min("end"), F.max("end")).first()
    if total_size is None:
        return [0] * shards
    buckets = [
        _RadixBucket(0, 0, 0),
        _RadixBucket(first_end, total_size, total_size.bit_length()),
    ]

    def is_feasible(capacity: int) -> bool:
        return _greedy_cuts(buckets, capacity, shards)[-1] == total_size

    while True:
        capacity = bisect_left(range(total_size + 1), True, key=is_feasible)
        cuts = _greedy_cuts(buckets, capacity, shards)
        cut_buckets = ((cut, _find_bucket(buckets, cut)) for cut in cuts)
        unresolved = {
            bucket for cut, bucket in cut_buckets if bucket.first < cut < bucket.last
        }
        if not unresolved:
            return cuts
        buckets = sorted(
            [*set(buckets) - unresolved, *_split_buckets(group_ends, unresolved)]
        )


def assign_shards(
    df: DataFrame,
    shards: int,
    group_key: Column,
    size: Column,
    keep_cols: Sequence[Column | str],
) -> DataFrame:
    """Return each row's ``keep_cols``, ``size``, ``shard`` and ``slot`` (index within the shard).

    Shards and slots are numbered consecutively from 0, ordered by group key and then ``keep_cols``.
    Null keys form one group, which sorts first. A size that is null or below 1 is treated as 1.
    Duplicate rows each get a slot. Shards are filled in order, so a skewed group or too few groups
    leaves trailing shards empty. Groups may be of any size because row numbering is distributed
    across tasks. Other columns are dropped, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    size = greatest(size.cast("long"), lit(1)).alias("size")
    sized = materialize(
        df.select(group_key.alias("group"), struct(*keep_cols).alias("row"), size)
    )
    totals = {"end": col("size"), "rank": lit(1)}
    ranked = materialize(
        with_range_partitioned_window(
            sized, [], ["group", "row", "size"], totals=totals
        )
    )
    group_ends = materialize(
        ranked.groupBy("group").agg(F.max("end").alias("end")).select("end")
    )
    cuts = minimax_cuts(group_ends, shards)

    rank_by_cut = dict(
        ranked.filter(col("end").isin(cuts)).select("end", "rank").collect()
    )
    first_ranks = lit([rank_by_cut.get(cut, 0) + 1 for cut in [0, *cuts]])
    shard = F.size(F.filter(lit(cuts), lambda cut: cut < col("end")))
    slot = col("rank") - first_ranks[col("shard")]
    return ranked.withColumn("shard", shard).select(
        "row.*", "size", "shard", slot.alias("slot")
    )


def shard_documents(
    docs: DataFrame, shards: int, keep_cols: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Shard documents by byte size with :func:`assign_shards`, grouped and ordered by text hash.

    A document's size is its UTF-8 length plus one separator byte. Null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    return assign_shards(
        docs, shards, text_digest(text), octet_length(text) + 1, keep_cols
    )
