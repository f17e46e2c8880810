"""Running totals, lag and lead for groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from pacemill.functions.measures import zero_if_null
from pacemill.operators.joins import join_null_safe
from pacemill.session import materialize


def with_range_partitioned_window(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column],
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add windowed ``sum``, ``lag`` and ``lead`` columns without forcing a group into one task.

    Rows are range-partitioned by key and sort order, so a hot key spans many partitions. Each
    partition is processed independently, then corrected with aggregates from the group's others.

    Args:
        key: The grouping columns.
        order_by: Ascending sort columns. Must be unique within a group if lag or lead is requested.
        totals: Running sums to add, including the current row; 0 if there are no values.
        previous: Lag columns to add, holding a value from the previous row.
        following: Lead columns to add, holding a value from the next row.
    """
    # Range boundaries are sampled, so materialize the rows to keep partition IDs stable.
    partitioned_df = materialize(
        df.repartitionByRange(*key, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    local_window = Window.partitionBy(*key, "_slice").orderBy(*order_by)
    group_window = Window.partitionBy(*key).orderBy("_slice")
    sort_key = struct(*order_by)

    carry_exprs, output_columns = [], {}
    for name, value in totals.items():
        offset = F.sum(F.sum(value)).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        running_sum = F.sum(value).over(
            local_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        carry_exprs.append(offset.alias(name))
        output_columns[name] = zero_if_null(running_sum) + zero_if_null(
            f"_carried.{name}"
        )
    for columns, shift_fn, boundary_fn in (
        (previous, lag, max_by),
        (following, lead, min_by),
    ):
        for name, value in (columns or {}).items():
            # Wrap in a struct to distinguish a null value from a missing adjacent row.
            wrapped = struct(value.alias("value"))
            carry_exprs.append(
                shift_fn(boundary_fn(wrapped, sort_key)).over(group_window).alias(name)
            )
            output_columns[name] = coalesce(
                shift_fn(wrapped).over(local_window), f"_carried.{name}"
            )["value"]

    # Only a partition's first and last groups can span other partitions, which limits the
    # broadcast to two rows per shuffle partition.
    spans_partitions = count("*").over(Window.partitionBy(*key)) > 1
    corrections_df = (
        partitioned_df.groupBy(*key, "_slice")
        .agg(
            struct(*carry_exprs).alias("_carried"), spans_partitions.alias("_is_split")
        )
        .filter("_is_split")
    )
    return (
        join_null_safe(
            partitioned_df, broadcast(corrections_df), [*key, "_slice"], "left"
        )
        .withColumns(output_columns)
        .drop("_slice", "_carried", "_is_split")
    )
