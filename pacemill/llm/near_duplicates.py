"""Detect near-duplicate documents with an inverted-index join on MinHash signature coordinates.

Each document is indexed under every (coordinate, value) pair of its signature. Two documents
collide on a coordinate with probability equal to their Jaccard similarity, so similar documents
share at least ``min_matches`` posting lists. These pairs are found as in DivideSkip (Li, Lu and
Lu, 2008):

* Prefix: with each document's posting lists sorted by length, a matching pair must share one of
  the shortest. Only these are merged.
* Skip: the ``min_matches - 1`` longest lists, which hold the boilerplate, are never scanned. They
  are probed for each candidate pair to complete its collision count.

Pairs with enough collisions are then verified against their full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, coalesce, col, collect_list, size

from pacemill.llm.collisions import find_collisions, postings
from pacemill.llm.fingerprints import (
    HASHING_SLICE_BYTES,
    minhash_signatures,
    mix64,
    hash_multipliers,
    shingle_sets,
    shingles_column,
)
from pacemill.llm.linking import (
    JaccardThreshold,
    cluster_similar_nodes,
    find_shared_keys,
    join_pair_attributes,
)
from pacemill.llm.tables import (
    deduplicate_by_id,
    materialize,
    stored_result,
    with_first_doc_id,
)
from pacemill.llm.texts import Batches, Texts, lengths_to_offsets, make_text_udf
from pacemill.operators.joins import BroadcastKeySet


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for computing and matching MinHash signatures.

    Attributes:
        miss_chance: Acceptable false negative probability for a pair exactly at the threshold.
    """

    similarity: JaccardThreshold = JaccardThreshold()
    coordinates: int = 128
    miss_chance: float = 1e-6

    @property
    def min_matches(self) -> int:
        """The highest collision count that can be required without exceeding ``miss_chance``."""
        n = self.coordinates
        p = self.similarity.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(
            1, sum(probability <= self.miss_chance for probability in binomial_cdf)
        )

    def sign(self, texts: Texts) -> dict:
        doc_shingles = shingle_sets(texts, self.similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in doc_shingles])
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        minhashes = np.zeros((len(doc_shingles), self.coordinates), np.uint64)
        minhashes[sizes > 0] = minhash_signatures(
            np.concatenate(doc_shingles), starts, self.coordinates
        ).T
        return {
            "n_shingles": sizes,
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in doc_shingles
            ],
            "signature": [signature.tobytes() for signature in minhashes],
        }

    def post(self, batches: Batches) -> Iterator[np.ndarray]:
        coordinate_salts = hash_multipliers(self.coordinates)
        for batch in batches:
            for rows, signatures in Texts.of(batch["signature"]).slices():
                minhashes = signatures.data.view(np.uint64).reshape(
                    -1, self.coordinates
                )
                yield postings(
                    mix64(minhashes + coordinate_salts),
                    batch["doc_id"][rows].to_numpy()[:, None],
                )


def _find_component_roots(
    docs: DataFrame, signature_df: DataFrame, signatures: MinHashConfig
) -> DataFrame:
    """Find connected components among documents already deduplicated by shingle set."""
    min_matches = signatures.min_matches
    has_enough_keys = size("keys") >= min_matches
    collisions = find_collisions(
        signature_df, signatures.post, signature_df.count() * signatures.coordinates
    )
    by_document = collisions.groupBy(col("doc_id").alias("node"))
    candidates = materialize(
        by_document.agg(collect_list("key").alias("keys")).filter(has_enough_keys)
    )
    nodes = materialize(find_shared_keys(candidates).filter(has_enough_keys))

    def filter_by_collision_count(pairs: DataFrame) -> DataFrame:
        collision_count = size(array_intersect("keys", "other_keys"))
        pairs_with_keys = join_pair_attributes(pairs, nodes.select("node", "keys"))
        return pairs_with_keys.filter(collision_count >= min_matches).select(
            *pairs.columns
        )

    shingles = shingles_column("text", signatures.similarity.shingle_words).alias(
        "shingles"
    )
    candidate_docs = BroadcastKeySet(nodes.select(col("node").alias("doc_id"))).inside(
        docs
    )
    node_shingles = materialize(
        candidate_docs.select(col("doc_id").alias("node"), shingles)
    )
    prefixes = nodes.withColumn(
        "keys", F.slice("keys", 1, size("keys") - min_matches + 1)
    )
    return cluster_similar_nodes(
        prefixes, node_shingles, signatures.similarity, filter_by_collision_count
    )


@stored_result
def _groups(docs: DataFrame, signatures: MinHashConfig) -> DataFrame:
    docs = docs.select(col("doc_id").cast("long"), "text")
    schema = "n_shingles long, digest binary, signature binary"
    signature_udf = make_text_udf(signatures.sign, schema, HASHING_SLICE_BYTES)
    signature_df = materialize(
        docs.select("doc_id", signature_udf("text").alias("signed")).select(
            "doc_id", "signed.*"
        )
    )
    exact_groups = materialize(with_first_doc_id(signature_df.drop("signature")))
    duplicate_ids = BroadcastKeySet(
        exact_groups.filter("doc_id > first_id").select("doc_id")
    )
    deduplicated = duplicate_ids.outside(signature_df.filter("n_shingles > 0")).select(
        "doc_id", "signature"
    )
    roots = _find_component_roots(docs, deduplicated, signatures).withColumnRenamed(
        "node", "first_id"
    )
    return (
        exact_groups.join(roots, "first_id", "left")
        .select(
            "doc_id", "n_shingles", coalesce("root", "first_id").alias("component_id")
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def find_near_duplicate_groups(
    docs: DataFrame, signatures: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and that document is kept. The
    similarity threshold is inclusive. Identical shingle sets are deduplicated before the join, so
    any number of copies costs one posting per coordinate. Texts that are null or have no words
    never match, and long texts are shingled in full. Ids are handled as in
    :func:`deduplicate_by_id`, other columns are ignored, and empty input gives empty output.
    """
    return _groups(deduplicate_by_id(docs), signatures)


def drop_near_duplicates(
    docs: DataFrame, signatures: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as ``kept``, unchanged."""
    docs = deduplicate_by_id(docs)
    return BroadcastKeySet(
        _groups(docs, signatures).filter("NOT kept").select("doc_id")
    ).outside(docs)
