"""Strict parsing of JSON columns without repeated evaluation."""

import secrets
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    struct,
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "stumbled",
}

# Marks the end of the document wrapper. Randomized per job so that a payload cannot forge it.
_SENTINEL = secrets.randbits(62)


def build_string_schema(paths: Iterable[str]) -> str:
    """Build a DDL struct type with a string field at each dotted path.

    Leaf fields are read as strings because producers quote numbers inconsistently, and a numeric
    field would silently turn ``"12"`` into null.
    """
    children = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        children[name].extend([subpath] if subpath else [])
    fields = (
        f"`{name}`: {build_string_schema(subpaths) if subpaths else 'string'}"
        for name, subpaths in children.items()
    )
    return f"struct<{', '.join(fields)}>"


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating it.

    Predicate pushdown inlines a projected expression into each filter that references it.
    Catalyst cannot do that with the output of a generator.
    """
    return df.select("*", inline(array(struct(value.alias(name)))))


def with_parsed_json(
    df: DataFrame, json_column: str, struct_type: str, output_column: str
) -> DataFrame:
    """Parse ``json_column`` into the struct ``output_column``, or null if not a valid JSON object.

    ``from_json`` alone is too permissive in two ways. It ignores trailing content, so the input is
    wrapped with a closing sentinel that the parser must reach. It also returns partial results
    after an error, which is acceptable for type mismatches but not for malformed JSON, so the few
    rows flagged as corrupt records are revalidated.
    """
    wrapped_json = concat(
        lit('{"documents":['), col(json_column), lit(f'],"seal":{_SENTINEL}}}')
    )
    schema = f"documents array<{struct_type}>, seal bigint, stumbled string"
    document = expr(
        f"""CASE WHEN _parsed.seal = {_SENTINEL} AND array_size(_parsed.documents) = 1
                 AND (_parsed.stumbled IS NULL OR try_parse_json(_parsed.stumbled) IS NOT NULL)
                THEN _parsed.documents[0] END"""
    )
    parsed_df = with_column_no_pushdown(
        df, "_parsed", from_json(wrapped_json, schema, STRICT_JSON_OPTIONS)
    )
    return with_column_no_pushdown(parsed_df, output_column, document).drop("_parsed")
