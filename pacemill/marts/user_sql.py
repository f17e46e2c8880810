"""Run user-supplied SQL queries."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from pacemill.sources.inputs import Tables


def run_sql(
    spark: SparkSession,
    sql: str,
    parameters: Mapping,
    tables: Tables,
    table_names: Iterable[str],
) -> DataFrame:
    """Run a Spark SQL query, resolving ``table_names`` from ``tables``.

    ``parameters`` are bound to the ``:name`` markers as typed values, never interpolated into the
    SQL. Tables are exposed as CTEs, so the session's existing views are unaffected and non-query
    statements fail to parse.
    """
    referenced_tables = sorted(
        set(re.findall(r"\w+", sql.lower())).intersection(table_names)
    )
    query = f"(\n{sql.strip().removesuffix(';')}\n)"
    if referenced_tables:
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
        )
        query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        query,
        args=dict(parameters),
        **{name: tables[name] for name in referenced_tables},
    )
