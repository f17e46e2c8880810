"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, min_by, struct, unix_micros


def deduplicate_by_rank(
    df: DataFrame, key: Sequence[str], rank: Column, value_columns: Sequence[str]
) -> DataFrame:
    """Return each key's lowest-ranked ``value_columns``, with its row count as ``copies``.

    Uses an aggregate instead of a ranking window, so any number of duplicates is combined before
    the shuffle, and Catalyst can prune the step for queries that only check which keys exist.
    """
    return (
        df.groupBy(*key)
        .agg(
            min_by(struct(*value_columns), rank).alias("best"),
            count("*").alias("copies"),
        )
        .select(*key, "best.*", "copies")
    )


def newest_first(timestamp_column: str) -> Column:
    """Return a sort key that orders timestamps descending, with nulls last."""
    negated_micros = -unix_micros(timestamp_column)
    return struct(negated_micros.isNull().alias("unknown"), negated_micros.alias("age"))
