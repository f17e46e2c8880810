"""Read and write batches of raw rows as newline-delimited JSON files."""

from pyspark.sql import DataFrame, SparkSession

from pacemill.sources.inputs import RAW_SCHEMA

# Spark's default timestamp format only has millisecond precision.
MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_batch(raw_df: DataFrame, path: str) -> None:
    """Write raw rows to a new directory for a lossless round trip with :func:`read_batch`.

    The files are gzipped because uncompressed output is about ten times larger. Each file is
    written by a single task and read by a single task.
    """
    output_df = raw_df.select("subject_id", "name", "raw", "loaded_at")
    writer = output_df.write.option("timeZone", "UTC").option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.json(path, compression="gzip", timestampFormat=MICROSECOND_TIMESTAMP_FORMAT)


def read_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read raw rows from a file or directory of plain or gzipped JSON.

    Payloads may contain arbitrary text, but a malformed line fails the read to prevent silent
    data loss.
    """
    return spark.read.json(path, schema=RAW_SCHEMA, mode="FAILFAST")
