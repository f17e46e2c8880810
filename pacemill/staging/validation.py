"""Validate stored payloads without failing the job on invalid records."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    split,
    struct,
    when,
)

from pacemill.operators.documents import (
    build_string_schema,
    with_column_no_pushdown,
    with_parsed_json,
)
from pacemill.operators.joins import union_all
from pacemill.sources.inputs import Tables
from pacemill.sources.payloads import (
    DATA_TYPES,
    EXERCISE,
    STEPS,
    ZONE_MINUTES,
    DataType,
)
from pacemill.sources.warehouse import Warehouse

QUARANTINE = "quarantine"

# Per data type: the field staging requires to identify a point, and the point's numeric measures.
KEY_FIELD = {EXERCISE: "point_name", STEPS: "platform", ZONE_MINUTES: "heart_rate_zone"}
AMOUNT_FIELDS = {
    EXERCISE: ("calories_kcal", "distance_mm", "steps", "active_zone_minutes"),
    STEPS: ("steps",),
    ZONE_MINUTES: ("value",),
}


def find_invalid_rows(raw: DataFrame, data_type: DataType) -> DataFrame:
    """Return the invalid raw rows unchanged, plus a ``problems`` array of their failed checks."""
    field_names = (
        "start_time",
        "end_time",
        "civil_date",
        KEY_FIELD[data_type],
        *AMOUNT_FIELDS[data_type],
    )
    paths = [path for name in field_names for path in data_type.fields[name].paths]
    typed_struct = struct(
        *[data_type.fields[name].of("point").alias(name) for name in field_names]
    )
    value = col("value")

    def is_invalid_amount(field_name: str) -> Column:
        is_null_or_negative = coalesce(value[field_name] < 0, lit(True))
        if data_type is not EXERCISE:
            return is_null_or_negative
        # Session measures are optional: strength training has no distance, for example.
        return (
            is_null_or_negative
            & col(f"point.{data_type.fields[field_name].paths[0]}").isNotNull()
        )

    checks = {
        "bad_start": value["start_time"].isNull(),
        "bad_end": value["end_time"].isNull(),
        "end_not_after_start": value["end_time"] <= value["start_time"],
        "bad_civil_date": value["civil_date"].isNull(),
        "bad_amount": reduce(or_, map(is_invalid_amount, AMOUNT_FIELDS[data_type])),
        "missing_key": value[KEY_FIELD[data_type]].isNull(),
    }
    failed_checks = concat_ws(
        ",", *[when(failed, problem) for problem, failed in checks.items()]
    )
    problems = when(col("point").isNull(), "invalid_json").otherwise(failed_checks)
    parsed_df = with_parsed_json(raw, "raw", build_string_schema(paths), "point")
    return (
        with_column_no_pushdown(parsed_df, "value", typed_struct)
        .filter(problems != "")
        .select(*raw.columns, split(problems, ",").alias("problems"))
    )


def validate_payloads(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Write invalid rows from all raw tables to the quarantine table and count validation errors.

    Returns ``raw_rows`` per data type, subject and ``problem``; valid rows count as ``none``.
    Payloads are parsed only once, as the valid count is the total minus the quarantined rows.
    """
    keys = ("data_type", "subject_id")
    invalid_df = union_all(
        data_type.tagged(find_invalid_rows(tables[data_type.table], data_type))
        for data_type in DATA_TYPES
    )
    warehouse.write(QUARANTINE, invalid_df.hint("rebalance"))
    warehouse.commit()

    quarantine_df = warehouse[QUARANTINE]
    valid_label = lit("none").alias("problem")
    increment = lit(1).alias("rows")
    count_deltas = [
        *[
            data_type.tagged(tables[data_type.table]).select(
                *keys, valid_label, increment
            )
            for data_type in DATA_TYPES
        ],
        quarantine_df.select(*keys, valid_label, lit(-1).alias("rows")),
        quarantine_df.select(*keys, explode("problems").alias("problem"), increment),
    ]
    return (
        union_all(count_deltas)
        .groupBy(*keys, "problem")
        .agg(F.sum("rows").alias("raw_rows"))
        .filter(col("raw_rows") > 0)
    )
