"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but
the last preserve the input columns, including extra ones, and empty input produces empty output.
From the second stage on, ``doc_id`` is non-null and unique.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pacemill.llm.decontamination import drop_contaminated
from pacemill.llm.language import filter_by_language_confidence, train_language_model
from pacemill.llm.near_duplicates import drop_near_duplicates
from pacemill.llm.packing import pack_documents
from pacemill.llm.paragraphs import drop_repeated_paragraphs
from pacemill.llm.queries import (
    EOS_TOKEN_ID,
    TOKENIZER_FILE,
    describe_pieces,
    read_table,
)
from pacemill.llm.tables import materialize
from pacemill.llm.tokens import Vocabulary
from pacemill.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labeled rows and keep confidently classified documents.

    Drops texts that are null, empty or have no letters. If no row is labeled, all are dropped.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate paragraphs and passages, dropping documents that lose all their words."""
    return drop_repeated_paragraphs(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table. Texts without words are always kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the chunks with their token ids."""
    return describe_pieces(
        pack_documents(docs, Vocabulary.load(TOKENIZER_FILE), EOS_TOKEN_ID)
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", merge_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out, compression="zstd")


if __name__ == "__main__":
    main()
