"""Profile the fields in stored payloads to detect API schema drift.

Each payload is first masked to a *skeleton*: the same text with every string value emptied and
every number replaced by 0. A skeleton is valid JSON if and only if its payload is, and has the
same leaf fields. Only the distinct skeletons, of which there are few, are parsed.
"""

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, regexp_replace, udf

_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_TOKEN_PATTERN = re.compile(
    rf'("{_STRING_BODY_PATTERN}"){_WHITESPACE_PATTERN}:|""|true|false|null|[^ \t\n\r]'
)

JSON_TYPES = {
    '""': "string",
    "0": "number",
    "true": "boolean",
    "false": "boolean",
    "null": "null",
}
_VALUE_START_TOKENS = {"{", "[", *JSON_TYPES}


def _mask_json_values(json_column: str) -> Column:
    # Keep keys, empty string values, and truncate after the opening quote of a malformed string.
    string_pattern = rf'("{_STRING_BODY_PATTERN}"{_WHITESPACE_PATTERN}:)|(")(?:{_STRING_BODY_PATTERN}(")|(?s:.*+))'
    masked = regexp_replace(json_column, string_pattern, "$1$2$3")
    return regexp_replace(
        masked,
        rf'\G((?:"{_STRING_BODY_PATTERN}"|[^"\d-]++)*+){_NUMBER_PATTERN}',
        "$1 0",
    )


def _extract_leaf_paths(skeleton: str) -> list[tuple[str, str]]:
    """Return distinct (leaf path, JSON type) pairs, or an empty list if not a valid JSON object.

    Open containers are tracked on an explicit stack, so nesting depth is unlimited. If an object
    has duplicate keys, all of their values are included.
    """
    leaves = set()
    stack = []
    expected_tokens = {"{"}
    path = ""
    for token in _TOKEN_PATTERN.finditer(skeleton):
        token_type = "name" if token[1] else token[0]
        if token_type not in expected_tokens:
            return []
        if token_type == "name":
            key = json.loads(token[1]).encode(errors="replace").decode()
            path = stack[-1][1] + key
            expected_tokens = _VALUE_START_TOKENS
        elif token_type == "{":
            stack.append(("}", f"{path}." if stack else ""))
            expected_tokens = {"name", "}"}
        elif token_type == "[":
            path = f"{path}[]"
            expected_tokens = {*_VALUE_START_TOKENS, "]"}
            stack.append(("]", path))
        elif token_type == ",":
            closing_token, path = stack[-1]
            expected_tokens = {"name"} if closing_token == "}" else _VALUE_START_TOKENS
        else:
            if token_type in JSON_TYPES:
                leaves.add((path, JSON_TYPES[token_type]))
            else:
                stack.pop()
            expected_tokens = {",", stack[-1][0]} if stack else set()
    return [] if stack else list(leaves)


def profile_json_fields(raw: DataFrame) -> DataFrame:
    """Return row counts and first and last load times per data type, field path and JSON type."""
    leaf_paths_udf = udf(
        _extract_leaf_paths,
        "array<struct<field_path: string, json_type: string>>",
        useArrow=False,
    )
    first, last = "first_loaded_at", "last_loaded_at"
    return (
        raw.dropna(subset="raw")
        .groupBy("data_type", _mask_json_values("raw").alias("skeleton"))
        .agg(
            count("*").alias("rows"),
            F.min("loaded_at").alias(first),
            F.max("loaded_at").alias(last),
        )
        .select("*", inline(leaf_paths_udf("skeleton")))
        .groupBy("data_type", "field_path", "json_type")
        .agg(
            F.sum("rows").alias("raw_rows"),
            F.min(first).alias(first),
            F.max(last).alias(last),
        )
    )


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
