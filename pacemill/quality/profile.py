"""Column profiling across all subjects, used to calibrate quality rule thresholds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from pacemill.functions.measures import zero_if_null
from pacemill.operators.joins import union_all
from pacemill.operators.ordered import with_range_partitioned_window
from pacemill.operators.series import create_literal_df
from pacemill.session import materialize

COLUMN_KEY = ("table", "column_name")
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# HyperLogLog with 2**14 buckets has a standard error below 1%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def _cast_to_double(field: StructField) -> Column:
    return (col(field.name) if _is_numeric(field) else lit(None)).cast("double")


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``occurrences`` of each value per column, including null, in one scan per table.

    Values are returned as ``value_text``, and also as ``number`` for numeric columns.
    """

    def unpivot(name: str, df: DataFrame) -> DataFrame:
        value_structs = [
            struct(
                lit(field.name).alias("column_name"),
                col(field.name).cast("string").alias("value_text"),
                _cast_to_double(field).alias("number"),
            )
            for field in df.schema
        ]
        return df.select(lit(name).alias("table"), inline(array(*value_structs)))

    return materialize(
        union_all(unpivot(name, df) for name, df in tables.items())
        .groupBy(*COLUMN_KEY, "value_text", "number")
        .agg(count("*").alias("occurrences"))
    )


def _with_non_null_count(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each column's non-null count as ``filled``. The broadcast has one row per column."""
    non_null_counts = counts.groupBy(*COLUMN_KEY).agg(
        F.sum("occurrences").alias("filled")
    )
    return df.join(broadcast(non_null_counts), list(COLUMN_KEY))


def _compute_quartiles(counts: DataFrame) -> DataFrame:
    """Compute exact quartiles as the first value whose cumulative count reaches each fraction."""
    numeric_counts = counts.filter(col("number").isNotNull()).drop("value_text")
    ranked = with_range_partitioned_window(
        numeric_counts, COLUMN_KEY, ["number"], totals={"position": col("occurrences")}
    )
    quartiles = [
        F.min(when(col("position") >= fraction * col("filled"), col("number"))).alias(
            name
        )
        for name, fraction in QUARTILES.items()
    ]
    return (
        _with_non_null_count(ranked, numeric_counts)
        .groupBy(*COLUMN_KEY)
        .agg(*quartiles)
    )


def compute_exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with null and distinct ratios, min, max, mean and quartiles.

    The distinct ratio is null for floating-point columns, as it would depend on summation order.
    """
    counts = value_counts(tables)
    occurrences = col("occurrences")
    number = col("number")
    mean = F.sum(number * occurrences) / F.sum(when(number.isNotNull(), occurrences))
    column_stats = counts.groupBy(*COLUMN_KEY).agg(
        F.sum(occurrences).alias("rows"),
        zero_if_null(F.sum(when(col("value_text").isNull(), occurrences))).alias(
            "nulls"
        ),
        count("value_text").alias("distinct"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        mean.alias("mean_value"),
    )
    column_metadata = [
        (name, field.name, _is_floating(field))
        for name, df in tables.items()
        for field in df.schema
    ]
    distinct_ratio = when(~col("is_floating"), col("distinct") / col("rows"))
    return (
        create_literal_df(
            counts.sparkSession, [*COLUMN_KEY, "is_floating"], column_metadata
        )
        .join(column_stats, list(COLUMN_KEY), "left")
        .join(_compute_quartiles(counts), list(COLUMN_KEY), "left")
        .select(
            *COLUMN_KEY,
            zero_if_null("rows").alias("row_count"),
            (col("nulls") / col("rows")).alias("null_ratio"),
            distinct_ratio.alias("distinct_ratio"),
            "min_value",
            "max_value",
            "mean_value",
            *QUARTILES,
        )
    )


def get_top_values(tables: Mapping[str, DataFrame], top_n: int = 10) -> DataFrame:
    """Return the most frequent non-null values per column, breaking ties by ascending text.

    Spark limits each task to ``top_n`` values per column before shuffling them for ranking.
    """
    counts = value_counts(tables).filter(col("value_text").isNotNull())
    rank_window = Window.partitionBy(*COLUMN_KEY).orderBy(
        desc("occurrences"), "value_text"
    )
    top_values = counts.withColumn("value_rank", row_number().over(rank_window)).filter(
        col("value_rank") <= top_n
    )
    share = col("occurrences") / col("filled")
    return _with_non_null_count(top_values, counts).select(
        *COLUMN_KEY, "value_rank", "value_text", "occurrences", share.alias("share")
    )


def compute_approximate_profile(df: DataFrame) -> DataFrame:
    """Return one profile row per column, in a single pass that shuffles only fixed-size sketches."""
    fractions = {**QUARTILES, "p99": 0.99}

    def profile_column(field: StructField) -> Column:
        value = col(field.name)
        number = _cast_to_double(field)
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        quantiles = percentile_approx(
            number, list(fractions.values()), QUANTILE_ACCURACY
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            *[quantiles[index].alias(name) for index, name in enumerate(fractions)],
        )

    return df.agg(array(*map(profile_column, df.schema)).alias("lines")).select(
        inline("lines")
    )
