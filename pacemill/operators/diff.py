"""Diffs and change detection between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, struct, when

from pacemill.operators.joins import join_null_safe


def symmetric_difference(
    left: DataFrame, right: DataFrame, side_labels: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return distinct rows found in only one input, labelled by ``side``. Nulls compare equal."""
    tagged_df = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    side = when(bool_and("_left"), side_labels[0]).when(
        ~bool_or("_left"), side_labels[1]
    )
    return (
        tagged_df.groupBy(*left.columns)
        .agg(side.alias("side"))
        .filter(col("side").isNotNull())
        .select("side", *left.columns)
    )


def diff_by_grain(left: DataFrame, right: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Compare two versions with a full outer join on ``grain``, which must be unique in each.

    Non-key columns are returned in the ``left`` and ``right`` structs, which are null if that side
    has no row. ``status`` is ``left_only``, ``right_only``, ``equal`` or ``changed``.
    """
    values = struct(*[name for name in left.columns if name not in grain])
    joined_df = join_null_safe(
        left.select(*grain, values.alias("left")),
        right.select(*grain, values.alias("right")),
        grain,
        "full",
    )
    return joined_df.withColumn(
        "status",
        when(col("right").isNull(), "left_only")
        .when(col("left").isNull(), "right_only")
        .when(col("left").eqNullSafe(col("right")), "equal")
        .otherwise("changed"),
    )


def detect_changes(
    old_df: DataFrame, new_df: DataFrame, value_column: str
) -> DataFrame:
    """Return inserted, deleted and updated rows, keyed by every column except ``value_column``.

    Adds ``change_type`` (``inserted``, ``deleted`` or ``updated``), ``old_<value_column>`` and
    ``new_<value_column>``.
    """
    grain = [name for name in old_df.columns if name != value_column]
    status = col("status")
    change_type = (
        when(status == "right_only", "inserted")
        .when(status == "left_only", "deleted")
        .otherwise("updated")
    )
    return (
        diff_by_grain(old_df, new_df, grain)
        .filter(status != "equal")
        .select(
            *grain,
            change_type.alias("change_type"),
            col("left")[value_column].alias(f"old_{value_column}"),
            col("right")[value_column].alias(f"new_{value_column}"),
        )
    )
