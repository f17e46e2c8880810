"""Null-safe joins and size-aware broadcasting of key sets."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from pacemill.functions.dates import in_dates
from pacemill.functions.measures import zero_if_null
from pacemill.session import materialize

BROADCAST_LIMIT_BYTES = 32 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` using null-safe equality. As with ``USING``, key columns appear once."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [col(name).eqNullSafe(col(right_aliases[name])) for name in key]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined_df = joined_df.withColumns(
            {name: coalesce(name, right_aliases[name]) for name in key}
        )
    return joined_df.drop(*right_aliases.values())


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating a flat DataFrame's size: 8 bytes per field plus strings."""
    string_sizes = [
        zero_if_null(octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return F.sum(sum(string_sizes, lit(8 * (len(df.columns) + 1))))


class BroadcastKeySet:
    """The materialized distinct rows of a flat DataFrame, used as keys to filter large tables.

    The size is estimated on construction, and as much of the set as fits the limit is broadcast.
    With a ``date_column`` this is decided per day: a few late-arriving keys spread across the
    history need no shuffle, and only rows on days beyond the limit are shuffled. Because the keys
    are unique, adaptive execution can split a hot key in the table across any number of tasks.

    Attributes:
        rows: The distinct keys.
        days: The distinct values of ``date_column``, bounded by the number of calendar days.
    """

    def __init__(self, keys_df: DataFrame, date_column: str | None = None):
        self.rows = materialize(keys_df.distinct())
        self.date_column = date_column
        keys_by_day = self.rows.groupBy(date_column or lit(None).cast("date"))
        day_sizes = sorted(
            keys_by_day.agg(size_in_bytes(self.rows)).collect(), key=itemgetter(1)
        )
        self.days: list[date | None] = [day for day, _ in day_sizes]
        cumulative_sizes = zip(self.days, accumulate(size for _, size in day_sizes))
        self._crowded_days = [
            day for day, size in cumulative_sizes if size > BROADCAST_LIMIT_BYTES
        ]

    def __bool__(self) -> bool:
        return bool(self.days)

    def join(self, df: DataFrame, key: Sequence[str], how: str) -> DataFrame:
        """Join ``df`` to the key set on ``key`` using null-safe equality."""
        if not self._crowded_days:
            return join_null_safe(df, broadcast(self.rows), key, how)
        if self.date_column not in key:
            return join_null_safe(df, self.rows, key, how)
        exceeds_limit = in_dates(self.date_column, self._crowded_days)
        can_broadcast = ~coalesce(exceeds_limit, lit(False))
        shuffle_joined_df = join_null_safe(
            df.filter(exceeds_limit), self.rows.filter(exceeds_limit), key, how
        )
        broadcast_joined_df = join_null_safe(
            df.filter(can_broadcast),
            broadcast(self.rows.filter(can_broadcast)),
            key,
            how,
        )
        return shuffle_joined_df.unionByName(broadcast_joined_df)

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the set (semi join)."""
        if self.date_column:
            df = df.filter(in_dates(self.date_column, self.days))
        return self.join(df, self.rows.columns, "left_semi")

    def around(self, df: DataFrame) -> DataFrame:
        """Return the rows :meth:`inside` a dated set, plus all rows on days too large to broadcast.

        This avoids a shuffle. Use it to prefilter wide rows that are reduced before the exact join.
        """
        if not self._crowded_days:
            return self.inside(df)
        exceeds_limit = in_dates(self.date_column, self._crowded_days)
        can_broadcast = ~coalesce(exceeds_limit, lit(False))
        keys_df = broadcast(self.rows.filter(can_broadcast))
        matched_df = join_null_safe(
            df.filter(can_broadcast), keys_df, self.rows.columns, "left_semi"
        )
        return df.filter(exceeds_limit).unionByName(matched_df)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the set (anti join)."""
        return self.join(df, self.rows.columns, "left_anti")
