"""API results for a set of ingest runs: pages, window outcomes, data points and run status."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    max_by,
    struct,
    substring,
    when,
)

from pacemill.functions.dates import local_date
from pacemill.functions.measures import sum_partial_totals
from pacemill.ingest.pages import get_requested_pages, unnest_points
from pacemill.ingest.windows import WINDOW_KEY, fetch_windows, is_valid_run
from pacemill.operators.documents import build_string_schema, with_parsed_json
from pacemill.operators.joins import BroadcastKeySet, union_all
from pacemill.operators.series import join_to_grid_preserving_nulls
from pacemill.session import materialize
from pacemill.settings import Settings
from pacemill.sources.api import FORBIDDEN, SERVER_ERRORS, THROTTLED
from pacemill.sources.inputs import Tables

RESPONSE_LOG_TABLE = "api_responses"
MAX_DETAIL_CHARS = 500


def first_start(runs: DataFrame) -> date:
    """Return the UTC start date of the earliest run, or ``date.max`` if there is none."""
    return runs.agg(F.min(local_date("started_at", "UTC"))).first()[0] or date.max


class Pull:
    """Ingest runs and their API response log, processed the same way whether live or recorded."""

    def __init__(self, runs: DataFrame, responses: DataFrame, settings: Settings):
        self.runs = runs
        self.responses = responses
        self.settings = settings
        self.windows = fetch_windows(runs, settings)

    @classmethod
    def recorded(cls, tables: Tables, settings: Settings) -> "Pull":
        """Build a pull from ``ingest_runs`` and ``api_responses``, without API calls or waits."""
        return cls(tables["ingest_runs"], tables[RESPONSE_LOG_TABLE], settings)

    @classmethod
    def replayed(
        cls, runs: DataFrame, responses: DataFrame, settings: Settings
    ) -> "Pull":
        """Build a pull for ``runs``, filtering out other runs' responses to avoid parsing them."""
        return cls(
            runs, BroadcastKeySet(runs.select("run_id")).inside(responses), settings
        )

    def answering(self, runs: DataFrame) -> "Pull":
        """Build a pull for other runs, reusing the responses from this pull's latest load of each day."""
        day_key = ["subject_id", "data_type", "civil_day"]
        latest_run_id = max_by("run_id", struct("started_at", "run_id")).alias("run_id")
        requested = fetch_windows(runs, self.settings).select(
            *day_key, col("run_id").alias("asking")
        )
        run_mapping = requested.join(
            self.loaded.groupBy(*day_key).agg(latest_run_id), day_key
        )
        responses = self.responses.join(run_mapping, list(WINDOW_KEY)).withColumn(
            "run_id", col("asking")
        )
        return Pull(
            runs, materialize(responses.select(*self.responses.columns)), self.settings
        )

    @cached_property
    def first_start(self) -> date:
        return first_start(self.runs)

    @cached_property
    def pages(self) -> DataFrame:
        """All requested pages, assuming no run stopped early."""
        return materialize(get_requested_pages(self.windows, self.responses))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Each window's ``outcome``, determined by its last page.

        The outcome is ``load`` if that page is ok, ``skip`` if a skippable day was forbidden, and
        ``fail`` otherwise. A failure stops its run, and the run's later windows are ``unreached``.
        """
        return self._judge(self.pages).drop("page_no", "response_id", "is_loop")

    @property
    def finished(self) -> DataFrame:
        """The loaded and skipped windows.

        A window with no response always fails, so it is filtered out before the shuffle. The
        resulting gap in ``window_no`` identifies the run's later windows as unreached.
        """
        responded_pages = self.pages.filter("response_id IS NOT NULL OR page_no > 1")
        position = dense_rank().over(Window.partitionBy("run_id").orderBy("window_no"))
        return (
            self._judge(responded_pages)
            .withColumn("position", position)
            .filter("position = window_no AND outcome IN ('load', 'skip')")
            .select(*self.outcomes.columns)
        )

    def _judge(self, pages: DataFrame) -> DataFrame:
        """Compute each window's outcome and last page, using a single shuffle on ``run_id``."""
        last_page_columns = ("ok", "status_code", "response_id", "is_loop")
        pages_by_run = pages.repartition("run_id")
        window_stats = pages_by_run.groupBy(*self.windows.columns).agg(
            *[max_by(name, "page_no").alias(name) for name in last_page_columns],
            F.max("page_no").alias("page_no"),
            F.sum("points").alias("points"),
            F.sum("tries").alias("requests"),
            sum_partial_totals("wait_seconds").alias("wait_seconds"),
        )
        base_outcome = (
            when(col("ok"), "load")
            .when(col("skippable") & (col("status_code") == FORBIDDEN), "skip")
            .otherwise("fail")
        )
        window_no = col("window_no")
        first_failed_no = F.min(when(base_outcome == "fail", window_no)).over(
            Window.partitionBy("run_id")
        )
        outcome = col("outcome")
        null_if_unreached = {
            name: when(outcome != "unreached", col(name))
            for name in ("status_code", "requests", "wait_seconds")
        }
        return (
            window_stats.withColumn(
                "outcome",
                when(window_no > first_failed_no, "unreached").otherwise(base_outcome),
            )
            .withColumns(null_if_unreached)
            .withColumn("points", when(outcome == "load", col("points")).otherwise(0))
            .drop("ok")
        )

    @property
    def loaded(self) -> DataFrame:
        """The windows with outcome ``load``, whose points overwrite the stored rows for their day."""
        return self.outcomes.filter(col("outcome") == "load")

    def points(self, windows: DataFrame) -> DataFrame:
        """Return one row per data point in the loaded ``windows``, including duplicates."""
        return unnest_points(
            self.pages.join(windows, list(WINDOW_KEY), "left_semi"), self.responses
        )

    def failures(self) -> DataFrame:
        """Return each skipped or failed window with its failing page, reason and API error message."""
        status = col("status_code")
        response_key = [*WINDOW_KEY, "response_id"]
        reason = (
            when(col("is_loop"), "token_loop")
            .when(status.isNull(), "no_answer")
            .when(status.between(200, 299), "invalid_body")
            .when(status.isin(THROTTLED, *SERVER_ERRORS), "gave_up")
            .otherwise("refused")
        )
        error_keys = BroadcastKeySet(
            self.pages.filter("NOT ok").select(*response_key).dropna()
        )
        error_responses = error_keys.inside(self.responses)
        errors = with_parsed_json(
            error_responses, "body", build_string_schema(["error.message"]), "said"
        ).select(
            *response_key,
            col("said.error.message").alias("api_message"),
            substring("body", 1, MAX_DETAIL_CHARS).alias("detail"),
        )
        page_columns = (
            "subject_id",
            "outcome",
            "page_no",
            "response_id",
            "status_code",
        )
        unsuccessful = self._judge(self.pages).filter("outcome IN ('skip', 'fail')")
        # During an outage most windows have no response, so keep those out of the join's shuffle.
        has_response = col("response_id").isNotNull()
        with_errors = unsuccessful.filter(has_response).join(
            errors.distinct(), response_key, "left"
        )
        return union_all([with_errors, unsuccessful.filter(~has_response)]).select(
            *WINDOW_KEY, *page_columns, reason.alias("reason"), "api_message", "detail"
        )

    def run_status(self) -> DataFrame:
        """Return each run's status (``rejected``, ``failed`` or ``complete``) and metrics."""
        outcome = col("outcome")
        count_aggs = {
            "planned_windows": count("*"),
            "loaded_windows": count_if(outcome == "load"),
            "skipped_windows": count_if(outcome == "skip"),
        }
        failure_aggs = {
            "failed_type": F.max(when(outcome == "fail", col("data_type"))),
            "failed_day": F.max(when(outcome == "fail", col("civil_day"))),
        }
        wait_seconds = when(outcome == "unreached", 0).otherwise(col("wait_seconds"))
        cost_aggs = {
            "requests": F.sum("requests"),
            "wait_seconds": sum_partial_totals(wait_seconds),
        }
        metrics = count_aggs | failure_aggs | cost_aggs
        per_run = self.outcomes.groupBy("run_id").agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        status = (
            when(~is_valid_run(self.settings), "rejected")
            .when(col("failed_day").isNotNull(), "failed")
            .otherwise("complete")
        )
        return join_to_grid_preserving_nulls(
            self.runs, per_run, ["run_id"], [*count_aggs, *cost_aggs]
        ).select("run_id", "subject_id", status.alias("status"), *metrics, "started_at")
