"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

Each task indexes its own documents and writes their postings sorted by term. Building the index
therefore needs no shuffle, and the posting list of a very common word is spread across all files.

A phrase search starts from the rarest term: subtracting its offset in the phrase from its posting
positions gives the candidate starts. Intersecting these with the posting list of the second rarest
term removes most false positives. Long posting lists are read only for the remaining documents.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    struct,
    transform,
    translate,
    when,
)

from pacemill.llm.tables import broadcast_if_small, deduplicate_by_id, materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel term indexed after a document's last word, so its position equals the word count.
END_OF_TEXT = ""


def _words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    ascii_lowered = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(F.length(word) == octet_length(word), lower(word)).otherwise(
        ascii_lowered
    )


def extract_terms(text: Column | str) -> Column:
    """Tokenize a text into normalized index terms. A null text gives an empty array."""
    return transform(_words(text), _normalize_term)


@dataclass(frozen=True)
class PhraseIndex:
    """Materialized ``postings``: the ``term`` and ``term_hash`` per ``doc_id`` and ``position``."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PhraseIndex":
        """Index every word of every text and write to a new ``path`` (scratch space by default).

        A null or empty text has no words. Ids are handled as in :func:`deduplicate_by_id`, and
        other columns are ignored.
        """
        words = concat(_words("text"), array(lit(END_OF_TEXT)))
        postings = (
            deduplicate_by_id(docs)
            .select("doc_id", posexplode_outer(words).alias("position", "word"))
            .select("doc_id", "position", _normalize_term(col("word")).alias("term"))
            .withColumn("term_hash", F.hash("term"))
        )
        return cls(materialize(postings.sortWithinPartitions("term_hash"), path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def word_counts(self) -> DataFrame:
        """Return ``n_words`` for each ``doc_id``."""
        sentinel = lit(END_OF_TEXT)
        end_postings = self.postings.filter(
            (col("term_hash") == F.hash(sentinel)) & (col("term") == sentinel)
        )
        return end_postings.select(
            "doc_id", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each given as a unique ``phrase_id`` and ``terms``.

        Each result has ``phrase_id``, ``doc_id``, the positions of the ``first`` and ``last``
        matched words, and the ``distance``, which is 0 for an exact match. Matches may overlap. A
        phrase with no terms never matches.

        Args:
            slop: Maximum distance of each term from its expected position relative to the rarest
                term. The nearest occurrence is used, with ties going to the earlier one;
                ``distance`` is the largest shift.
        """
        ranked_terms = materialize(self._rarest_first(phrases))
        rarest_terms = broadcast_if_small(ranked_terms.filter("rank = 1"))
        position = col("position")
        matches = self.postings.join(rarest_terms, ["term_hash", "term"]).select(
            "phrase_id",
            "doc_id",
            "length",
            (position - col("offset")).alias("start"),
            position.alias("first"),
            position.alias("last"),
            lit(0).alias("distance"),
        )
        matches = self._intersect(
            materialize(matches), ranked_terms.filter("rank = 2"), 1, lit(2), slop
        )
        matches = self._intersect(
            materialize(matches),
            ranked_terms.filter("rank > 2"),
            2,
            col("length"),
            slop,
        )
        return matches.drop("length", "start")

    def _lists(self, terms: DataFrame) -> DataFrame:
        term_hashes = broadcast_if_small(terms.select("term_hash").distinct())
        return self.postings.join(term_hashes, "term_hash", "left_semi")

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each term with its ``offset`` in the phrase and ``rank`` by ascending frequency."""
        length = size("terms").alias("length")
        exploded_terms = posexplode("terms").alias("offset", "term")
        terms = phrases.select("phrase_id", length, exploded_terms).withColumn(
            "term_hash", F.hash("term")
        )
        term_counts = terms.join(
            self._lists(terms).groupBy("term_hash").count(), "term_hash", "left"
        )
        frequency_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        return term_counts.withColumn("rank", row_number().over(frequency_window)).drop(
            "count"
        )

    def _intersect(
        self,
        candidates: DataFrame,
        terms: DataFrame,
        num_matched: int,
        max_rank: Column,
        slop: int,
    ) -> DataFrame:
        """Keep the candidates that also match ``terms`` up to ``max_rank``.

        Candidates have already matched their ``num_matched`` rarest terms.
        """
        partial_matches = candidates.filter(col("length") > num_matched)
        doc_ids = broadcast_if_small(partial_matches.select("doc_id").distinct())
        posting_lists = self._lists(terms).join(doc_ids, "doc_id", "left_semi")
        group_keys = ["phrase_id", "doc_id", "length", "start"]
        nearest = F.min(struct(F.abs("shift").alias("distance"), "position")).alias(
            "nearest"
        )
        verified = (
            partial_matches.join(
                terms.select("phrase_id", "offset", "term"), "phrase_id"
            )
            .withColumn("shift", explode(lit(list(range(-slop, slop + 1)))))
            .withColumn("position", col("start") + col("offset") + col("shift"))
            .join(posting_lists, ["doc_id", "position", "term"])
            .groupBy(*candidates.columns, "offset")
            .agg(nearest)
            .groupBy(*group_keys)
            .agg(
                F.min(least("first", "nearest.position")).alias("first"),
                F.max(greatest("last", "nearest.position")).alias("last"),
                F.max(greatest("distance", "nearest.distance")).alias("distance"),
                (num_matched + count("*")).alias("matched"),
            )
            .filter(col("matched") == max_rank)
        )
        return candidates.filter(col("length") <= num_matched).unionByName(
            verified.drop("matched")
        )
