"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime
from functools import partial
from importlib import import_module
from pathlib import Path
from typing import get_args
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame, SparkSession

from pacemill.ingest.jobs import backfill, pull_days
from pacemill.ingest.live import LiveFetch
from pacemill.ingest.pull import Pull
from pacemill.ingest.raw_tables import summarize_raw_tables, load_files
from pacemill.ingest.windows import ALL_TYPES, TYPE_NAMES, plan_runs
from pacemill.marts.catalog import MARTS, VIEWS
from pacemill.marts.user_sql import run_sql
from pacemill.operators.diff import diff_by_grain
from pacemill.plans.build import AUDIT_RESULTS, build_marts
from pacemill.plans.daily import Folders, run_daily_pipeline
from pacemill.plans.export import export_dashboard
from pacemill.plans.publish import audit_and_publish, deploy_change
from pacemill.plans.refresh import refresh_range
from pacemill.plans.repair import repair_gaps
from pacemill.quality import history, profile, rules
from pacemill.quality.audits import AuditFailure, CustomAudit, run_custom_audits
from pacemill.quality.freshness import check_freshness
from pacemill.session import build_session
from pacemill.settings import Settings
from pacemill.sources.api import RateLimit
from pacemill.sources.inputs import Inputs
from pacemill.sources.payloads import DATA_TYPES
from pacemill.sources.retention import find_superseded_folders
from pacemill.sources.warehouse import DEFAULT_GRAIN, Grain, Warehouse
from pacemill.streaming import monitors, points, runs, sessions
from pacemill.streaming.runner import Feed

log = logging.getLogger(__name__)

PACKAGES = (
    "ingest",
    "staging",
    "marts",
    "plans",
    "reports",
    "quality",
    "lineage",
    "learning",
)
STREAMS = {
    points.UNIQUE_POINTS: points.stream_unique_points,
    points.DAILY_TOTALS: points.stream_daily_totals,
    points.LIVE_TOTALS: points.stream_live_totals,
    sessions.CATEGORY_MINUTES: sessions.stream_category_minutes,
    monitors.DAY_STATUS: monitors.stream_day_status,
    monitors.OVERLOAD_ALERTS: monitors.stream_overload_alerts,
    "ingest_runs": runs.stream_runs,
}


@dataclass(frozen=True)
class Call:
    """One invocation. As a source of tables it prefers the warehouse's own to the inputs."""

    args: argparse.Namespace
    spark: SparkSession
    settings: Settings
    inputs: Inputs
    warehouse: Warehouse

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.warehouse:
            return self.warehouse[name]
        model = VIEWS.get(name) or MARTS.get(name)
        return model.build(self, self.settings) if model else self.inputs[name]

    @property
    def date_range(self) -> tuple[date, date]:
        start, end = self.args.start, self.args.end
        return start or self.settings.history_start, end or self.settings.yesterday

    @property
    def rate_limit(self) -> RateLimit:
        return RateLimit(self.args.requests_per_second, self.args.connections)

    def emit(self, rows: DataFrame, failed: str | None = None) -> int:
        """Write a result to ``--out``, or show its start. Returns 1 if any row has ``failed``."""
        if self.args.out:
            rows.write.parquet(self.args.out)
        else:
            rows.show(truncate=False)
        return int(failed is not None and not rows.filter(failed).isEmpty())


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of each package's ``queries`` module."""
    modules = [import_module(f"pacemill.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _daily(call: Call) -> int:
    """Run the whole day: ingest, gate, marts, audits, publishing, quality scan and export."""
    folders = Folders.under(call.args.root)
    pull = None
    if call.args.transport:
        planned = plan_runs(
            call["subjects"], call.args.started_at, end=call.settings.run_date
        )
        work = call.inputs.warehouse(folders.work)
        pull = LiveFetch(work, planned, call.settings).finish(
            call.args.transport, call.rate_limit
        )
    return call.emit(run_daily_pipeline(call.inputs, folders, call.settings, pull))


def _ingest(call: Call) -> int:
    """Fetch days from the API and replace them in the raw tables. Exits with 1 if a run failed."""
    args = call.args
    statuses = pull_days(
        call.warehouse,
        call["subjects"],
        args.transport,
        call.settings,
        args.started_at,
        data_type=args.data_type,
        start=args.start,
        end=args.end or call.settings.run_date,
        lookback_days=call.settings.lookback_days,
        limit=call.rate_limit,
    )
    return call.emit(statuses, failed="status = 'failed'")


def _repair(call: Call) -> int:
    """Fetch the days that fail the freshness gate again, and refresh the marts."""
    args = call.args
    warehouse = call.warehouse
    settings = call.settings

    def fetch(planned: DataFrame) -> Pull:
        return LiveFetch(warehouse, planned, settings).finish(
            args.transport, call.rate_limit
        )

    return call.emit(
        repair_gaps(warehouse, call["subjects"], fetch, settings, args.started_at)
    )


def _superseded(call: Call) -> int:
    """List the folders that a warehouse no longer refers to, with their sizes."""
    return call.emit(find_superseded_folders(call.warehouse))


def _replay(call: Call) -> int:
    """Apply the recorded runs and responses to the raw tables, resuming where it last stopped."""
    pull = Pull.recorded(call.inputs, call.settings)
    backfill(call.warehouse, pull, call.args.days_per_step)
    return call.emit(pull.run_status())


def _load(call: Call) -> int:
    """Append a batch of newline-delimited JSON to a raw table, and count what is stored."""
    kind = DATA_TYPES[TYPE_NAMES.index(call.args.data_type)]
    load_files(call.warehouse, {kind: call.args.path}, call.settings)
    return call.emit(summarize_raw_tables(call.warehouse))


def _freshness(call: Call) -> int:
    """List the subjects for whom a day has not arrived. Exits with 1 if there are any."""
    verdicts = check_freshness(
        call["subjects"], call, call.settings, call.args.expected_date
    )
    return call.emit(verdicts.filter("NOT passed"), failed="true")


def _build(call: Call) -> int:
    """Build and audit all ten marts over the whole history."""
    build_marts(call.warehouse, call, call.settings)
    return call.emit(call.warehouse[AUDIT_RESULTS])


def _refresh(call: Call) -> None:
    """Recompute an inclusive date range of the five daily marts."""
    refresh_range(call.warehouse, call, *call.date_range, call.settings)


def _publish(call: Call) -> int:
    """Publish the marts of the subjects who pass the blocking audits."""
    published = call.inputs.warehouse(call.args.to)
    return call.emit(
        audit_and_publish(call.warehouse, published, call["subjects"], *call.date_range)
    )


def _diff(call: Call) -> int:
    """Preview a deployment: the rows in which a rebuilt mart would differ from the stored one."""
    mart = MARTS[call.args.mart]
    both = diff_by_grain(
        call.warehouse[mart.name], mart.build(call, call.settings), mart.grain
    )
    return call.emit(both.filter("status != 'equal'"))


def _deploy(call: Call) -> None:
    """Rebuild a changed model and its dependants, keeping all other marts."""
    changed = deploy_change(call.warehouse, call.args.model, call, call.settings)
    log.info("replaced: %s", ", ".join(changed) or "nothing")


def _export(call: Call) -> None:
    """Copy the marts to a reporting folder and precompute the pages' data."""
    export_dashboard(call.warehouse, call.inputs.warehouse(call.args.to), call.settings)


def _scan(call: Call) -> int:
    """Check quality rules and store the results. A failed rule never fails the command."""
    path = call.args.rules
    checks = (
        rules.parse_rules(path.read_text("utf-8"))
        if path
        else rules.load_ruleset("daily_steps")
    )
    results = rules.scan(call["subjects"], call, checks, call.settings)
    stored = history.record(
        call.warehouse, history.SCAN_HISTORY, results, call.settings
    )
    return call.emit(rules.build_scorecard(stored))


def _profile(call: Call) -> int:
    """Profile every column of the given tables and store the profile."""
    lines = profile.compute_exact_profile(
        {name: call[name] for name in call.args.tables}
    )
    return call.emit(
        history.record(call.warehouse, history.PROFILE_HISTORY, lines, call.settings)
    )


def _audit(call: Call) -> int:
    """Run audits from SQL files against a model. Exits with 1 on a blocking violation."""
    audits = [
        CustomAudit(
            path.stem, path.read_text("utf-8"), blocking=not call.args.warn_only
        )
        for path in call.args.files
    ]
    found = run_custom_audits(call[call.args.model], audits, *call.date_range)
    return call.emit(found, failed="blocking")


def _sql(call: Call) -> int:
    """Run Spark SQL over the marts and staging views, with the dates :start and :end."""
    dates = dict(zip(("start", "end"), call.date_range))
    return call.emit(run_sql(call.spark, call.args.text, dates, call, [*MARTS, *VIEWS]))


def _stream(call: Call) -> None:
    """Keep a table current from the files in a landing folder."""
    args, start = call.args, STREAMS[call.args.name]
    if start is runs.stream_runs:
        responses = call.inputs["api_responses"]
        start = partial(
            start, fetch=lambda batch: Pull.replayed(batch, responses, call.settings)
        )
    today = None if args.run_date else partial(_today, args.time_zone)
    feed = Feed(args.landing, every=args.every, today=today)
    start(feed, call.warehouse, call.settings).awaitTermination()


def _query(call: Call) -> int:
    """Run a named query over the input tables. Some can keep what they store in a warehouse."""
    query = discover_queries()[call.args.name]
    accepted = inspect.signature(query).parameters
    if call.args.warehouse and "root" not in accepted:
        raise SystemExit(f"{call.args.name} does not take --warehouse")
    offered = {"settings": call.settings, "root": call.args.warehouse}
    options = {name: value for name, value in offered.items() if name in accepted}
    return call.emit(query(call.spark, call.args.data, **options))


def _today(zone: str) -> date:
    return datetime.now(ZoneInfo(zone)).date()


def _add_date_range_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--start", type=date.fromisoformat, help="default: the history's start"
    )
    command.add_argument(
        "--end", type=date.fromisoformat, help="inclusive; default: yesterday"
    )


def _add_api_args(command: argparse.ArgumentParser, required: bool) -> None:
    command.add_argument(
        "--transport",
        type=pkgutil.resolve_name,
        required=required,
        metavar="MODULE:CALLABLE",
    )
    command.add_argument(
        "--requests-per-second", type=float, default=RateLimit.requests_per_second
    )
    command.add_argument("--connections", type=int, default=RateLimit.connections)
    command.add_argument(
        "--started-at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="give an interrupted run's value again to resume it",
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="the folder of input tables")
    common.add_argument("--out", help="a new folder to write the result to, as Parquet")
    common.add_argument(
        "--partition-by",
        choices=get_args(Grain),
        default=DEFAULT_GRAIN,
        help="for new tables; month is faster while the raw data is below a few GB",
    )
    common.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    for setting in fields(Settings)[1:]:
        read = date.fromisoformat if setting.type is date else setting.type
        flag = "--" + setting.name.replace("_", "-")
        common.add_argument(
            flag, type=read, default=setting.default, help="default: %(default)s"
        )

    parser = argparse.ArgumentParser(
        prog="pacemill", description="Wearable activity analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        job: Callable, needs_warehouse: bool | None = True
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        about = job.__doc__
        command = commands.add_parser(
            name, parents=[common], help=about, description=about
        )
        command.set_defaults(job=job, warehouse=None)
        if needs_warehouse is not None:
            command.add_argument("--warehouse", required=needs_warehouse)
        return command

    command = add(_daily, needs_warehouse=None)
    command.add_argument(
        "--root", required=True, help="holds work/, published/ and report/"
    )
    _add_api_args(command, required=False)

    command = add(_ingest)
    command.add_argument(
        "--data-type", choices=[ALL_TYPES, *TYPE_NAMES], default=ALL_TYPES
    )
    command.add_argument(
        "--start", type=date.fromisoformat, help="default: by --lookback-days"
    )
    command.add_argument(
        "--end", type=date.fromisoformat, help="exclusive; default: the run date"
    )
    _add_api_args(command, required=True)

    _add_api_args(add(_repair), required=True)
    add(_superseded)
    add(_replay).add_argument("--days-per-step", type=int, default=31)

    command = add(_load)
    command.add_argument("data_type", choices=TYPE_NAMES)
    command.add_argument("path")

    command = add(_freshness, needs_warehouse=False)
    command.add_argument(
        "--expected-date", type=date.fromisoformat, help="default: yesterday"
    )

    add(_build)
    _add_date_range_args(add(_refresh))

    command = add(_publish)
    command.add_argument("--to", required=True, help="the published warehouse")
    _add_date_range_args(command)

    add(_diff).add_argument("mart", choices=MARTS, metavar="MART")
    add(_deploy).add_argument("model", choices=[*MARTS, *VIEWS], metavar="MODEL")
    add(_export).add_argument("--to", required=True, help="the reporting folder")
    add(_scan).add_argument(
        "--rules", type=Path, help="a JSON file; default: daily steps"
    )
    add(_profile).add_argument("tables", nargs="+")

    command = add(_audit, needs_warehouse=False)
    command.add_argument("model", choices=[*MARTS, *VIEWS], metavar="MODEL")
    command.add_argument("files", nargs="+", type=Path)
    command.add_argument("--warn-only", action="store_true")
    _add_date_range_args(command)

    command = add(_sql, needs_warehouse=False)
    command.add_argument("text")
    _add_date_range_args(command)

    command = add(_stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument("--landing", required=True)
    command.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )

    command = add(_query, needs_warehouse=False)
    command.add_argument("name", choices=discover_queries(), metavar="NAME")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    chosen = {setting.name: getattr(args, setting.name) for setting in fields(Settings)}
    try:
        settings = Settings(
            **chosen | {"run_date": args.run_date or _today(args.time_zone)}
        )
    except (ValueError, ZoneInfoNotFoundError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pacemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    inputs = Inputs(spark, args.data, args.partition_by)
    try:
        return (
            args.job(
                Call(args, spark, settings, inputs, inputs.warehouse(args.warehouse))
            )
            or 0
        )
    except AuditFailure as failure:
        log.error("%s", failure)
        return 1
