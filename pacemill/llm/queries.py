"""Queries that run the corpus operators with production settings on a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    when,
)

from pacemill.llm.compression import evaluate_compression_rules
from pacemill.llm.decontamination import measure_contamination
from pacemill.llm.language import identify_language, train_language_model
from pacemill.llm.near_duplicates import find_near_duplicate_groups
from pacemill.llm.packing import pack_documents
from pacemill.llm.paragraphs import remove_repeated_paragraphs
from pacemill.llm.phrase_index import PhraseIndex
from pacemill.llm.quality import (
    extract_document_features,
    score_quality,
    train_quality_model,
)
from pacemill.llm.sharding import shard_documents
from pacemill.llm.suffix_index import remove_repeated_substrings
from pacemill.llm.tables import materialize
from pacemill.llm.tokens import Vocabulary

NUM_SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``labels`` Parquet table."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the test split: the third of the documents excluded from all model training."""
    return (crc32(col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def _move_columns_first(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*names, *(name for name in df.columns if name not in names))


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs = read_table(spark, input_dir, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "bits_per_byte"
    )


def repeated_strings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and an output digest."""
    deduplicated = remove_repeated_substrings(read_table(spark, input_dir, "documents"))
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", "n_spans", digest)


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, with a checksum of each text."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    sharded = shard_documents(
        read_table(spark, input_dir, "documents"), NUM_SHARDS, ["doc_id", checksum]
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def compression_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's counts, compression ratios and whether it passes the filter rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = evaluate_compression_rules(read_table(spark, input_dir, "documents"))
    return _move_columns_first(evaluated, "doc_id", *count_cols, "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matching items."""
    index = PhraseIndex.build(read_table(spark, input_dir, "documents"))
    return measure_contamination(
        index, read_table(spark, input_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_paragraphs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated paragraphs and passages; return the remaining text and removal counts."""
    deduplicated = remove_repeated_paragraphs(read_table(spark, input_dir, "documents"))
    text = when(col("doc.text").isNotNull(), col("kept").cast("string"))
    return deduplicated.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", text.alias("text")
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained representative."""
    return find_near_duplicate_groups(read_table(spark, input_dir, "documents"))


def describe_pieces(chunks: DataFrame) -> DataFrame:
    """Return packed chunks with a checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each chunk's position."""
    docs = read_table(spark, input_dir, "documents")
    chunks = pack_documents(docs, Vocabulary.load(TOKENIZER_FILE), EOS_TOKEN_ID)
    return describe_pieces(chunks).drop("ids")


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, as defined by the labels."""
    features = materialize(
        extract_document_features(read_table(spark, input_dir, "documents"))
    )
    model = train_quality_model(
        features, read_table(spark, input_dir, "labels").filter(~held_out())
    )
    return score_quality(features, model).select(
        "doc_id", held_out(), "score", "predicted"
    )
