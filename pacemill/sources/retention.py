"""Find data directories that a warehouse no longer references, without deleting them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_extract,
    split,
    substring_index,
)

from pacemill.sources.warehouse import Warehouse

# Captures a data file's directory relative to the root: table, write ID and optional partition.
_DATA_FOLDER_PATTERN = r"/([^/]+/write=\w+(?:/[^/]+=[^/]+)?)/[^/]+$"


def find_superseded_folders(warehouse: Warehouse) -> DataFrame:
    """Return each data ``folder`` not referenced by the warehouse's version, with its size.

    These were superseded by a later commit or orphaned by an interrupted job. Uncommitted writes
    from running jobs also appear, and readers may still be using an earlier version, so check
    ``written_at`` and delete folders only when no job is running. No data files are opened.
    """
    reader = warehouse.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    live_paths = [
        path[len(warehouse.root) + 1 :]
        for paths in warehouse.paths().values()
        for path in paths
    ]
    live_df = warehouse.spark.tvf.explode(split(lit("\n".join(live_paths)), "\n")).toDF(
        "folder"
    )
    return (
        reader.load(warehouse.root, pathGlobFilter="*.parquet")
        .groupBy(regexp_extract("path", _DATA_FOLDER_PATTERN, 1).alias("folder"))
        .agg(
            count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("written_at"),
        )
        .filter(col("folder") != "")
        .join(live_df, "folder", "left_anti")
        .select(substring_index("folder", "/", 1).alias("table_name"), "*")
    )
