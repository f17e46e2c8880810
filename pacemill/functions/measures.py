"""Overflow-safe sums, rounding and acute:chronic workload ratio (ACWR) zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, signum, when

# Ratios within this tolerance of a threshold or rounding midpoint are treated as equal to it, so
# floating-point error never changes the zone.
TOLERANCE = 1e-9

# ACWR zone thresholds.
OPTIMAL_ACWR_MIN = 0.8
OPTIMAL_ACWR_MAX = 1.3
OVERLOAD_ACWR_THRESHOLD = 1.5


def decimal_sum(amount: Column | str) -> Column:
    """Sum non-null integers as a decimal to avoid overflow regardless of row order."""
    return F.sum(
        (col(amount) if isinstance(amount, str) else amount).cast("decimal(38, 0)")
    )


def total(amount: Column | str) -> Column:
    """Sum non-null integers, returning null if there are none.

    Also returns null on 64-bit overflow, so the audits block only the affected subject instead
    of an error failing the whole job.
    """
    return decimal_sum(amount).try_cast("bigint")


def sum_partial_totals(partial_total: Column | str) -> Column:
    """Sum partial results of :func:`total`, returning null if any of them overflowed to null."""
    return when(count(partial_total) == count("*"), total(partial_total))


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def total_or_zero(amount: Column | str) -> Column:
    """Like :func:`total`, but return 0 if there are no non-null values. Overflow is still null."""
    return zero_if_null(decimal_sum(amount)).try_cast("bigint")


def last_non_null(value: Column, order_by: str = "activity_date") -> Column:
    """Return the last non-null ``value`` in the group, ordered by ``order_by``."""
    return max_by(value, when(value.isNotNull(), col(order_by)))


def round_half_up(value: Column, scale: int) -> Column:
    """Round half away from zero, treating values within ``TOLERANCE`` of a midpoint as ties."""
    return F.round(value + signum(value) * TOLERANCE, scale)


def acwr_zone(ratio: Column) -> Column:
    """Classify a ratio as ``under``, ``optimal``, ``elevated`` or ``over``. Null stays null."""
    return (
        when(ratio < OPTIMAL_ACWR_MIN - TOLERANCE, "under")
        .when(ratio <= OPTIMAL_ACWR_MAX + TOLERANCE, "optimal")
        .when(ratio <= OVERLOAD_ACWR_THRESHOLD + TOLERANCE, "elevated")
        .when(ratio.isNotNull(), "over")
    )
