"""Test Arrow batch size limits and temporary storage cleanup for intermediate tables."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pacemill.llm.tables import BATCH_BYTES, materialize, stored_result


def folder_of(rows) -> Path:
    return Path(urlsplit(rows.inputFiles()[0]).path).parent


def test_materialize_limits_batch_size_and_preserves_session_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    texts_df = spark.range(0, 2000, 1, 1).select(lit("x" * 10_000))
    max_batch_bytes = (
        materialize(texts_df.toDF("text").mapInArrow(get_batch_sizes, "size long"))
        .agg(F.max("size"))
        .first()[0]
    )
    assert (
        max_batch_bytes < 1.1 * BATCH_BYTES
        and spark.conf.get(config_key) == original_value
    )


def test_stored_result_removes_only_its_own_temporary_tables(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    table_dirs = []

    @stored_result
    def duplicate_rows(rows):
        temp_df = materialize(rows)
        named_df = materialize(rows, str(tmp_path / "named"))
        table_dirs.extend(map(folder_of, (rows, temp_df, named_df)))
        return temp_df.union(named_df)

    assert duplicate_rows(existing_df).count() == 6
    assert [table_dir.exists() for table_dir in table_dirs] == [True, False, True]
