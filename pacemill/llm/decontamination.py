"""Detect benchmark contamination in a training corpus using its positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
)

from pacemill.llm.phrase_index import PhraseIndex, extract_terms
from pacemill.llm.tables import deduplicate_by_id, materialize, stored_result
from pacemill.operators.joins import BroadcastKeySet

NGRAM_WORDS = 10


def extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``item_id`` and ``terms`` per word n-gram. Shorter items yield all their words."""
    last_start = greatest(size("words") - ngram_size + 1, lit(1))
    return (
        benchmark.select("item_id", extract_terms("text").alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select("item_id", F.slice("words", col("start"), ngram_size).alias("terms"))
    )


def _search_ngrams(
    index: PhraseIndex, windows: DataFrame, slop: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct n-grams with phrase IDs, and their matches in the index."""
    unique_ngrams = windows.select("terms").distinct()
    phrases = materialize(
        unique_ngrams.withColumn("phrase_id", monotonically_increasing_id())
    )
    return phrases, index.search(phrases, slop)


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    The output columns are ``doc_id``, ``n_words``, ``n_hit`` (words covered by any n-gram match),
    ``item_ids`` (as sorted strings) and ``contaminated``. Items without words match nothing, and
    duplicate items count once. An item with a null ID counts toward ``n_hit`` but is not listed.
    An empty benchmark flags no documents, and other columns are ignored.

    Args:
        slop: See :meth:`PhraseIndex.search`. Values above 0 also match lightly edited items.
    """
    ngrams = extract_benchmark_ngrams(benchmark, ngram_size)
    phrases, matches = _search_ngrams(index, ngrams, slop)
    matches = materialize(matches)
    hit_words = matches.select(
        "doc_id", explode(sequence("first", "last")).alias("position")
    )
    hit_counts = hit_words.groupBy("doc_id").agg(
        count_distinct("position").alias("n_hit")
    )
    item_id = col("item_id").cast("string")
    matched_items = (
        matches.select("doc_id", "phrase_id")
        .distinct()
        .join(ngrams.join(phrases, "terms").select("phrase_id", item_id), "phrase_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return (
        index.word_counts()
        .join(hit_counts.join(matched_items, "doc_id"), "doc_id", "left")
        .fillna({"n_hit": 0})
        .withColumn("item_ids", coalesce("item_ids", array().cast("array<string>")))
        .withColumn("contaminated", col("n_hit") > 0)
    )


@stored_result
def _find_contaminated_ids(docs: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    _, matches = _search_ngrams(PhraseIndex.build(docs), windows, slop)
    return matches.select("doc_id")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_WORDS, slop: int = 0
) -> DataFrame:
    """Deduplicate by ID and drop the rows that :func:`measure_contamination` would flag."""
    return BroadcastKeySet(
        _find_contaminated_ids(
            docs, extract_benchmark_ngrams(benchmark, ngram_size), slop
        )
    ).outside(deduplicate_by_id(docs))
