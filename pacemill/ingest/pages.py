"""Reconstruct each window's pagination chain from the response log."""

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    struct,
    to_json,
    try_element_at,
    udf,
    when,
)

from pacemill.functions.measures import zero_if_null, total
from pacemill.functions.parsing import to_integer
from pacemill.ingest.windows import WINDOW_KEY
from pacemill.operators.documents import with_column_no_pushdown, with_parsed_json
from pacemill.operators.series import join_to_grid_preserving_nulls
from pacemill.session import materialize
from pacemill.sources import api

PAGE_BODY_SCHEMA = "struct<dataPoints: array<string>, nextPageToken: string>"

# Sentinel for a day's first page. No page can link to it, since an empty token ends pagination.
FIRST_PAGE_TOKEN = ""

# Matches through the next number with a fraction or exponent, skipping string literals.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)


def get_requested_pages(windows: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per requested page, with the window's columns and the page's final response.

    ``ok`` is false for a page with no recorded attempts, and for a page revisited within the same
    window, which terminates token cycles. Response bodies are read once and never shuffled.
    """
    final_responses = materialize(_get_final_responses(responses))
    edges = final_responses.filter(col("next_token").isNotNull()).select(
        *WINDOW_KEY, col("token").alias("src"), col("next_token").alias("dst")
    )
    # Build the chains from the responses alone, so the windows only need a single join.
    metric_cols = ["tries", "wait_seconds"]
    first_pages = final_responses.filter(col("token") == FIRST_PAGE_TOKEN).withColumn(
        "page_no", lit(1)
    )
    later_pages = join_to_grid_preserving_nulls(
        _follow_page_tokens(edges), final_responses, [*WINDOW_KEY, "token"], metric_cols
    )
    chains = first_pages.unionByName(later_pages).withColumn(
        "is_loop", col("token").isNull()
    )
    return (
        join_to_grid_preserving_nulls(windows, chains, WINDOW_KEY, metric_cols)
        .fillna({"page_no": 1, "ok": False, "points": 0, "is_loop": False})
        .drop("token", "next_token")
    )


def _retry_delay() -> Column:
    """Return the seconds to wait before retrying, or null if the response is final."""
    status = col("status_code")
    throttle_delay = coalesce("retry_after", lit(api.THROTTLED_WAIT_SECONDS))
    backoff = try_element_at(lit(list(api.SERVER_ERROR_BACKOFF_SECONDS)), col("tries"))
    return when(status == api.THROTTLED, throttle_delay).when(
        status.isin(*api.SERVER_ERRORS), backoff
    )


def _get_final_responses(responses: DataFrame) -> DataFrame:
    """Return each recorded page's final attempt, with the attempt count and total wait time."""
    status = col("status_code")
    is_ok = coalesce(status.between(200, 299) & col("page").isNotNull(), lit(False))
    next_token = col("page.nextPageToken")
    has_valid_token = ~col("page_token").eqNullSafe(FIRST_PAGE_TOKEN)
    attempts = (
        with_parsed_json(
            responses.filter(has_valid_token), "body", PAGE_BODY_SCHEMA, "page"
        )
        .select(
            *WINDOW_KEY,
            coalesce("page_token", lit(FIRST_PAGE_TOKEN)).alias("token"),
            "attempt",
            "response_id",
            "status_code",
            to_integer(col("retry_after")).alias("retry_after"),
            is_ok.alias("ok"),
            when(is_ok & (next_token != ""), next_token).alias("next_token"),
            array_size("page.dataPoints").alias("points"),
        )
        .distinct()
    )
    window_spec = Window.partitionBy(*WINDOW_KEY, "token").orderBy(
        "attempt", "response_id"
    )
    delay = _retry_delay()
    prior_final_count = count_if(delay.isNull()).over(
        window_spec.rowsBetween(-api.MAX_ATTEMPTS, -1)
    )
    attempt_struct = struct(
        "tries", "response_id", "status_code", "ok", "next_token", "points"
    )
    return (
        attempts.withColumn("tries", row_number().over(window_spec))
        .filter(col("tries") <= api.MAX_ATTEMPTS)
        .withColumn("is_used", prior_final_count == 0)
        .filter("is_used")
        .groupBy(*WINDOW_KEY, "token")
        .agg(
            max_by(attempt_struct, "tries").alias("last"),
            total(zero_if_null(delay)).alias("wait_seconds"),
        )
        .select(*WINDOW_KEY, "token", "last.*", "wait_seconds")
    )


def _follow_page_tokens(edges: DataFrame) -> DataFrame:
    """Return ``page_no`` and ``token`` from page 2 onward. A repeated token (cycle) becomes null.

    Each chain was fetched sequentially by a single task, so its tokens fit in one row.
    """

    @udf("array<string>", useArrow=True)
    def traverse_chain(sources: list[str], targets: list[str]) -> list[str | None]:
        next_tokens = dict(zip(sources, targets))
        visited = {}
        token = FIRST_PAGE_TOKEN
        while token := next_tokens.pop(token, None):
            if token in visited:
                return [*visited, None]
            visited[token] = True
        return list(visited)

    tokens = traverse_chain("links.src", "links.dst")
    return (
        edges.groupBy(*WINDOW_KEY)
        .agg(collect_list(struct("src", "dst")).alias("links"))
        .select(*WINDOW_KEY, posexplode(tokens).alias("position", "token"))
        .select(*WINDOW_KEY, (col("position") + 2).alias("page_no"), "token")
    )


def unnest_points(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Explode pages into one row per data point, adding ``point_no`` and its JSON as ``raw``."""
    response_key = [*WINDOW_KEY, "response_id"]
    bodies = (
        responses.filter(col("status_code").between(200, 299))
        .select(*response_key, "body")
        .dropDuplicates(response_key)
    )
    # The JSON parser reads floats as doubles, so quote them with a sentinel to preserve precision.
    sentinel = f"n{secrets.token_hex(8)}"
    escaped_body = regexp_replace(
        "sent", _NEXT_FLOAT_PATTERN, f'$1"{sentinel}$2{sentinel}"'
    )
    non_empty_pages = pages.filter(col("points") > 0).join(bodies, response_key)
    non_empty_pages = with_column_no_pushdown(
        non_empty_pages.withColumnRenamed("body", "sent"), "body", escaped_body
    )
    # Parsing elements as strings keeps objects as JSON, but unquotes strings and loses nulls.
    point_variant = expr(
        "try_variant_get(try_parse_json(body), concat('$.dataPoints[', position, ']'))"
    )
    raw_json = when(col("point").startswith("{"), col("point")).otherwise(
        coalesce(to_json(point_variant), "point", lit("null"))
    )
    raw_json = replace(replace(raw_json, lit(f'"{sentinel}')), lit(f'{sentinel}"'))
    return (
        with_parsed_json(non_empty_pages, "body", PAGE_BODY_SCHEMA, "page")
        .select("*", posexplode("page.dataPoints").alias("position", "point"))
        .select(
            *pages.columns,
            (col("position") + 1).alias("point_no"),
            raw_json.alias("raw"),
        )
    )
