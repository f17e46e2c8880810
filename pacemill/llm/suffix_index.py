"""Exact substring deduplication using a log-structured index of suffix arrays.

The index is a list of levels of geometrically decreasing size (Bentley and Saxe, 1980). Each new
batch gets a suffix array, which is matched against every level to find previously seen substrings.
Its new suffixes form a level, and levels of similar size are merged. A suffix is therefore
rewritten only a logarithmic number of times, and no level is ever re-sorted.

All levels use the same sharding, and a task processes one shard across all levels at a time.
Suffixes are sharded by winnowing key. Adjacent suffixes usually share a key, so they are shuffled
together as a *snippet* of text. Snippets are deduplicated before the shuffle. A shard that is still
oversized, e.g. from boilerplate skew, is hash-partitioned by suffix into *parts*.
"""

import zlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    ceil,
    col,
    collect_list,
    crc32,
    explode,
    greatest,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pacemill.llm.collisions import find_collisions, postings
from pacemill.llm.fingerprints import hash_multipliers, winnow
from pacemill.llm.spans import extract_excerpts, encode_span, remove_spans, span_start
from pacemill.llm.suffix_array import SuffixArray, prefixes_at
from pacemill.llm.tables import (
    text_digest,
    broadcast_if_small,
    new_scratch_path,
    deduplicate_by_id,
    eager_shuffle_cleanup,
    materialize,
    stored_result,
    with_first_doc_id,
)
from pacemill.llm.texts import (
    Batches,
    Texts,
    concat_ranges,
    run_starts,
    iter_text_slices,
)
from pacemill.operators.joins import BroadcastKeySet, union_all
from pacemill.sources.warehouse import Warehouse

MIN_MATCH_BYTES = 50
SUFFIXES_PER_SNIPPET = 64
SUFFIXES_PER_PART = 500_000
# A level is merged into the next newer one unless it is more than this many times as large.
LEVEL_RATIO = 1.5

_PARTITION_KEY = ["shard", "part", "parts"]
# Each row holds either a partition's suffix array or a previously seen span of a snippet.
_SCAN_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in (*_PARTITION_KEY, "size", "snippet_id", "offset", "length")
    }
    | {"text": pa.binary(), "suffixes": pa.binary()}
)


def _iter_snippet_postings(depth: int, batches: Batches) -> Iterator[np.ndarray]:
    """Yield a posting per snippet. Each suffix of at least ``depth`` bytes starts in exactly one."""
    weights = hash_multipliers(max(depth // 16, 1))
    anchor_bytes = 8 * len(weights)
    for batch, texts in iter_text_slices(batches, 64 << 10):
        octets, count = texts.octets().copy(), max(
            len(texts.data) - anchor_bytes + 1, 0
        )
        anchor_hashes = sum(
            octets[8 * i :][:count] * weight for i, weight in enumerate(weights)
        )
        fingerprints = winnow(anchor_hashes, anchor_bytes, depth, texts.offsets)
        snippet_counts = -(-fingerprints.count // SUFFIXES_PER_SNIPPET)
        snippet_offsets = (
            concat_ranges(np.zeros_like(snippet_counts), snippet_counts)
            * SUFFIXES_PER_SNIPPET
        )
        row_idx, start, count, key = (
            np.repeat(column, snippet_counts) for column in fingerprints
        )
        length = np.minimum(count - snippet_offsets, SUFFIXES_PER_SNIPPET) + depth - 1
        spans = encode_span(start + snippet_offsets - texts.offsets[row_idx], length)
        yield postings(key, batch["doc_id"].to_numpy()[row_idx], spans)


def _load_level_partition(
    row: dict, part: int, num_parts: int, depth: int
) -> SuffixArray:
    """Load a stored suffix array, filtering it to ``part`` if its shard was split further since."""
    array = SuffixArray.unpack(row["text"], row["suffixes"], depth)
    if row["stored_parts"] == num_parts:
        return array
    hashes = [zlib.crc32(array.text[start : start + depth]) for start in array.suffixes]
    return array.select(np.array(hashes, np.int64) % num_parts == part)


def _scan_partition(
    depth: int, partition_key: dict[str, int], table: pa.Table
) -> pa.Table:
    """Sort a partition's new suffixes, match them against each level, and merge flagged levels."""
    snippets = table.filter(pc.is_valid(table["snippet_id"]))
    texts = Texts.of(snippets["text"].combine_chunks())
    counts = texts.lengths - depth + 1
    starts = concat_ranges(texts.offsets[:-1], counts)
    snippet_idx = np.repeat(np.arange(len(texts)), counts)

    prefixes = prefixes_at(texts.data, starts, depth)
    order = np.argsort(prefixes)
    run_offsets = run_starts(prefixes[order])
    run_ids = np.empty(len(order), np.int64)
    run_ids[order] = np.repeat(
        np.arange(len(run_offsets)), np.diff(run_offsets, append=len(order))
    )
    batch_array = SuffixArray(texts.data, starts[order[run_offsets]], depth)

    is_indexed = np.zeros(len(run_offsets), bool)
    levels_to_merge = []
    for row in table.filter(pc.is_null(table["snippet_id"])).to_pylist():
        level = _load_level_partition(
            row, partition_key["part"], partition_key["parts"], depth
        )
        is_indexed |= level.holds(batch_array.prefixes)
        if row["merges"]:
            levels_to_merge.append(level)
    merged = reduce(SuffixArray.merge, levels_to_merge, batch_array.select(~is_indexed))
    array_rows = (
        [partition_key | merged.pack() | {"size": len(merged.suffixes)}]
        if merged.suffixes.size
        else []
    )

    doc_ids = snippets["doc_id"].to_numpy()[snippet_idx]
    is_duplicate = is_indexed[run_ids] | (
        doc_ids > np.minimum.reduceat(doc_ids[order], run_offsets)[run_ids]
    )
    starts = starts[is_duplicate]
    snippet_idx = snippet_idx[is_duplicate]
    match_start_idx = run_starts(starts - np.arange(len(starts)))
    matches = {
        "snippet_id": snippets["snippet_id"].take(snippet_idx[match_start_idx]),
        "offset": starts[match_start_idx] - texts.offsets[snippet_idx[match_start_idx]],
        "length": np.diff(match_start_idx, append=len(starts)) + depth - 1,
    }
    outputs = [pa.Table.from_pylist(array_rows, _SCAN_SCHEMA), pa.table(matches)]
    return pa.concat_tables(outputs, promote_options="default")


class SuffixIndex:
    """Substring index of all added batches, stored under ``root``. Supports one writer at a time.

    Args:
        shards, min_bytes: Fixed at creation; an existing index keeps its stored values. Oversized
            shards are split, but one shard per 250 KB of distinct text is most efficient.
        part_size: Approximate maximum number of suffixes that a task holds in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        shards: int,
        min_bytes: int = MIN_MATCH_BYTES,
        part_size: int = SUFFIXES_PER_PART,
    ):
        if shards < 1 or min_bytes < 8:
            raise ValueError("shards must be at least 1, and min_bytes at least 8")
        self._tables = Warehouse(spark, root)
        self._part_size = part_size
        initial_state = {
            "shards": shards,
            "min_bytes": min_bytes,
            "levels": [],
            "batches": [],
        }
        self._state = self._tables.notes.setdefault("suffix_index", initial_state)
        self.min_bytes: int = self._state["min_bytes"]

    @property
    def level_sizes(self) -> list[int]:
        """The number of input suffixes for each level, oldest first."""
        return list(self._state["levels"])

    def add(self, batch_id: str, docs: DataFrame) -> DataFrame:
        """Index a batch and return it deduplicated, as in :func:`remove_repeated_substrings`.

        Previously added batches take precedence over this one. The new level and the batch's matches
        are committed atomically, so re-adding a ``batch_id`` is idempotent and reuses those matches.
        """
        docs = deduplicate_by_id(docs)
        batch_ids = self._state["batches"]
        if batch_id not in batch_ids:
            iter_postings = partial(_iter_snippet_postings, self.min_bytes)

            def iter_posting_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
                for columns in iter_postings(batches):
                    yield pa.record_batch(list(columns), ["key", "doc_id", "place"])

            texts = docs.select(col("doc_id").cast("long"), "text")
            snippets = materialize(
                texts.mapInArrow(
                    iter_posting_batches, "key long, doc_id long, place long"
                )
            )
            self._tables.write(
                f"repeats_{len(batch_ids)}", self.insert(texts, snippets)
            )
            batch_ids.append(batch_id)
            self._tables.commit()
        return remove_spans(docs, self._tables[f"repeats_{batch_ids.index(batch_id)}"])

    def insert(
        self, docs: DataFrame, snippets: DataFrame, batches: int = 1
    ) -> DataFrame:
        """Index snippets in ``batches`` ordered by ascending ``doc_id``, without committing.

        Returns the ``doc_id`` and ``place`` of each previously seen span in the snippets.
        """
        shard = pmod("key", lit(self._state["shards"])).alias("shard")
        excerpts = materialize(
            extract_excerpts(docs, snippets.select("doc_id", "place", shard))
        )
        splits = broadcast_if_small(self._splits(excerpts))
        routed = self._routed(excerpts, splits)
        distinct_snippets = materialize(
            routed.groupBy(*_PARTITION_KEY, "text")
            .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"))
            .withColumn("snippet_id", monotonically_increasing_id())
        )
        quantiles = [i / batches for i in range(1, batches)]
        bounds = (
            [
                int(bound)
                for bound in distinct_snippets.approxQuantile("doc_id", quantiles, 0.01)
            ]
            if quantiles
            else []
        )
        matches = []
        for low, high in pairwise([None, *bounds, None]):
            batch = (
                distinct_snippets
                if low is None
                else distinct_snippets.where(f"doc_id >= {low}")
            )
            batch = batch if high is None else batch.where(f"doc_id < {high}")
            matches.append(self._add_level(batch.drop("last_id"), splits))

        matched_spans = collect_list(struct("offset", "length")).alias("seen")
        # Join back to each snippet's occurrences on two 64-bit hashes instead of the full text.
        hashes = [xxhash64(lit(half), "text").alias(half) for half in ("high", "low")]
        duplicate_snippets = (
            distinct_snippets.select(
                "snippet_id", *hashes, col("doc_id").alias("first_id"), "last_id"
            )
            .join(
                union_all(matches).groupBy("snippet_id").agg(matched_spans),
                "snippet_id",
                "left",
            )
            .where("first_id < last_id OR seen IS NOT NULL")
        )
        full_span = F.array(struct(lit(0).cast("long").alias("offset"), "length"))
        duplicate_spans = when(col("doc_id") > col("first_id"), full_span).otherwise(
            col("seen")
        )
        length = octet_length("text").cast("long").alias("length")
        return (
            routed.select("doc_id", "start", length, *hashes)
            .join(duplicate_snippets, ["high", "low"])
            .select("doc_id", "start", inline(duplicate_spans))
            .withColumn(
                "place", encode_span(col("start") + col("offset"), col("length"))
            )
            .select("doc_id", "place")
        )

    def _level(self, level: int) -> DataFrame:
        arrays = self._tables[f"level_{level}"].where(col("size").isNotNull())
        return arrays.select(*_PARTITION_KEY, "size", "text", "suffixes")

    def _splits(self, snippets: DataFrame) -> DataFrame:
        """Return the shards to split and their ``parts``, a power of two that never decreases."""
        avg_suffixes = avg(octet_length("excerpt") - self.min_bytes + 1)
        new_size = (approx_count_distinct("excerpt", 0.1) * avg_suffixes).cast("long")
        shard_sizes = [
            self._level(n).select("shard", "parts", "size") for n in self._level_numbers
        ]
        shard_sizes.append(
            snippets.groupBy("shard").agg(lit(1).alias("parts"), new_size.alias("size"))
        )
        required_parts = F.pow(2, ceil(log2(F.sum("size") / self._part_size))).cast(
            "long"
        )
        num_parts = greatest(required_parts, F.max("parts")).alias("parts")
        return union_all(shard_sizes).groupBy("shard").agg(num_parts).where("parts > 1")

    @property
    def _level_numbers(self) -> range:
        return range(len(self._state["levels"]))

    def _routed(self, snippets: DataFrame, splits: DataFrame) -> DataFrame:
        """Assign snippets to partitions, exploding them to one per suffix in split shards."""
        is_split = col("parts") > 1
        depth = self.min_bytes
        last_offset = when(is_split, octet_length("excerpt") - depth).otherwise(0)
        prefix = substring("excerpt", col("offset") + 1, depth)
        return (
            snippets.join(splits, "shard", "left")
            .fillna({"parts": 1})
            .withColumn("offset", explode(sequence(lit(0), last_offset)))
            .select(
                "doc_id",
                (span_start("place") + col("offset")).alias("start"),
                "shard",
                when(is_split, crc32(prefix) % col("parts")).otherwise(0).alias("part"),
                "parts",
                when(is_split, prefix).otherwise(col("excerpt")).alias("text"),
            )
        )

    def _add_level(self, batch: DataFrame, splits: DataFrame) -> DataFrame:
        """Scan a batch of distinct snippets, write it as the newest level and return its matches."""
        suffix_count = F.sum(octet_length("text") - self.min_bytes + 1)
        sizes = self.level_sizes
        new_size = batch.agg(suffix_count).first()[0] or 0
        while sizes and sizes[-1] <= LEVEL_RATIO * new_size:
            new_size += sizes.pop()
        child_parts = explode(sequence("part", col("parts") - 1, "stored_parts"))
        levels = [
            self._level(level)
            .withColumnRenamed("parts", "stored_parts")
            .join(splits, "shard", "left")
            .fillna({"parts": 1})
            .withColumns({"part": child_parts, "merges": lit(level >= len(sizes))})
            for level in self._level_numbers
        ]
        depth = self.min_bytes

        def scan_group(key: tuple, table: pa.Table) -> pa.Table:
            return _scan_partition(
                depth,
                {name: value.as_py() for name, value in zip(_PARTITION_KEY, key)},
                table,
            )

        partitions = union_all([batch, *levels]).groupBy(*_PARTITION_KEY)
        table_name = f"level_{len(sizes)}"
        with eager_shuffle_cleanup(batch.sparkSession):
            self._tables.write(
                table_name,
                partitions.applyInArrow(scan_group, from_arrow_schema(_SCAN_SCHEMA)),
            )
        for level in self._level_numbers[len(sizes) + 1 :]:
            self._tables.clear(f"level_{level}", self._tables[table_name].schema)
        self._state["levels"] = [*sizes, new_size]
        return (
            self._tables[table_name].select("snippet_id", "offset", "length").dropna()
        )


@stored_result
def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, batches: int, part_size: int
) -> DataFrame:
    spark = docs.sparkSession
    n_bytes = octet_length("text").cast("long")
    texts = docs.select(col("doc_id").cast("long"), "text").where(n_bytes >= min_bytes)
    digest = text_digest("text").alias("digest")
    sizes = materialize(texts.select("doc_id", n_bytes.alias("n_bytes"), digest))
    exact_duplicates = materialize(with_first_doc_id(sizes).where("doc_id > first_id"))
    texts = BroadcastKeySet(exact_duplicates.select("doc_id")).outside(texts)

    bytes_per_snippet = min_bytes // 4
    expected_postings = (
        sizes.agg(F.sum("n_bytes")).first()[0] or 0
    ) // bytes_per_snippet
    snippets = materialize(
        find_collisions(
            texts, partial(_iter_snippet_postings, min_bytes), expected_postings
        )
    )
    shards = (
        snippets.count() * bytes_per_snippet // part_size
        + 4 * spark.sparkContext.defaultParallelism
    )
    index = SuffixIndex(spark, new_scratch_path(spark), shards, min_bytes, part_size)
    full_text_spans = exact_duplicates.select(
        "doc_id", encode_span(lit(0), col("n_bytes")).alias("place")
    )
    return index.insert(texts, snippets, batches).unionByName(full_text_spans)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_MATCH_BYTES,
    batches: int = 3,
    part_size: int = SUFFIXES_PER_PART,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    The output schema is that of :func:`remove_spans`. Matches are found in the original input, may
    overlap and never cross document boundaries; repeats within a single document are kept. Removal
    is byte-level, so it can split a multi-byte character. Null text is treated as empty, and long
    texts are not truncated. Ids are handled by :func:`deduplicate_by_id`, other columns are
    preserved in ``doc``, and empty input produces empty output.

    Since no further batches will be added, the index omits data that cannot produce new matches:
    later exact duplicates of a text, and snippets whose key occurs only once.
    """
    docs = deduplicate_by_id(docs)
    return remove_spans(docs, _find_repeated_spans(docs, min_bytes, batches, part_size))
