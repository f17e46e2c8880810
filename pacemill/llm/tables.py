"""Helpers for intermediate tables, size-aware broadcasts and deduplication by document id."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from pacemill.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    BroadcastKeySet,
    size_in_bytes,
)
from pacemill.session import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep Arrow batches small: each is buffered several times, and tasks use small slices anyway.
BATCH_BYTES = 4 << 20
# Scratch directories created by the innermost active ``stored_result`` function.
_intermediate_paths: ContextVar[list[str]] = ContextVar("intermediate")


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files as soon as each write finishes."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path in the shared scratch space for an intermediate result."""
    path = scratch_folder(spark, "corpus")
    _intermediate_paths.get([]).append(path)
    return path


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, by default in shared scratch space, and read it back.

    Like a checkpoint, the result survives executor loss, but it is compressed and columnar.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with eager_shuffle_cleanup(spark), _override_conf(
        spark, _ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES)
    ):
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def stored_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then delete its scratch directories."""

    @wraps(compute)
    def wrapper(*args) -> DataFrame:
        scratch_paths: list[str] = []
        token = _intermediate_paths.set(scratch_paths)
        try:
            df = compute(*args)
        finally:
            _intermediate_paths.reset(token)
        df, spark = materialize(df), df.sparkSession
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scratch_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return df

    return wrapper


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a flat-schema ``df`` and add a broadcast hint if it is within the size limit."""
    df = materialize(df)
    size = df.agg(size_in_bytes(df)).first()[0] or 0
    return broadcast(df) if size <= BROADCAST_LIMIT_BYTES else df


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of a text, used in place of the text for equality comparisons."""
    return unhex(sha2(text, 256))


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to rows with skewed keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Also grouping by the key's hash forces the join to reshuffle the small aggregated side.
    """
    return df.groupBy(key, F.hash(key).alias("_hash")).agg(*aggregates).drop("_hash")


def with_first_doc_id(df: DataFrame) -> DataFrame:
    """Add ``first_id``, the smallest ``doc_id`` with the same ``digest``. Nulls never match."""
    first_ids = aggregate_by_key(df, "digest", F.min("doc_id").alias("first_id"))
    joined = df.join(first_ids, "digest", "left").drop("digest")
    return joined.withColumn("first_id", coalesce("first_id", "doc_id"))


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct so their names cannot collide with intermediate columns."""
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in df.columns))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that reference documents by id.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept, with
    the other columns as tiebreakers. Only rows with duplicate ids are shuffled for this step.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = BroadcastKeySet(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids:
        return docs
    row = row_as_struct(docs)
    max_row = max_by(row, struct("text", to_json(row)))
    deduplicated = (
        duplicate_ids.inside(docs)
        .groupBy("doc_id")
        .agg(max_row.alias("row"))
        .select("row.*")
    )
    return duplicate_ids.outside(docs).union(deduplicated)
