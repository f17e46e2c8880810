"""Builders for test input rows. All data is synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pacemill.sources.inputs import SCHEMAS

EARLY_ARRIVAL = datetime(2026, 10, 1, tzinfo=UTC)
LATE_ARRIVAL = datetime(2026, 11, 5, tzinfo=UTC)
TODAY_ARRIVAL = datetime(2026, 11, 6, 18, tzinfo=UTC)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ids = count(1)


def day(month_day: str) -> date:
    return date.fromisoformat(f"2026-{month_day}")


def tokyo_noon(local_date: date | str) -> str:
    """Return the UTC timestamp string for noon in Tokyo on the given date."""
    return f"{day(local_date) if isinstance(local_date, str) else local_date}T03:00:00Z"


def interval(start: str, seconds: float = 60) -> dict:
    start_time = datetime.fromisoformat(start)
    local_start = start_time.astimezone(ZoneInfo("Asia/Tokyo"))
    return {
        "startTime": start,
        "endTime": (start_time + timedelta(seconds=seconds)).isoformat(),
        "civilStartTime": {
            "date": {
                "year": local_start.year,
                "month": local_start.month,
                "day": local_start.day,
            }
        },
    }


def step(start: str, amount=100, platform="FITBIT") -> dict:
    body = {"interval": interval(start), "count": amount}
    return {"dataSource": {"platform": platform}, "steps": body}


def zone(start: str, amount=10, name="MODERATE") -> dict:
    body = {
        "interval": interval(start),
        "heartRateZone": name,
        "activeZoneMinutes": amount,
    }
    return {"activeZoneMinutes": body}


def session(
    start: str,
    kind="WALKING",
    seconds=1800,
    *,
    name=None,
    edited=None,
    active=None,
    **metrics,
) -> dict:
    body = {
        "interval": interval(start, seconds),
        "exerciseType": kind,
        "displayName": kind and kind.title(),
        "activeDuration": active,
        "metricsSummary": metrics,
        "updateTime": edited,
    }
    return {"name": name or f"exercise/{next(_ids)}", "exercise": body}


def raw(
    point: dict | str, subject: int = 1, loaded_at: datetime = EARLY_ARRIVAL
) -> tuple:
    payload = point if isinstance(point, str) else json.dumps(point, ensure_ascii=False)
    return subject, None, payload, loaded_at


def subjects(*ids: int) -> list[tuple]:
    return [
        (subject, "Asia/Tokyo", datetime(2026, 3, 1, tzinfo=UTC)) for subject in ids
    ]


def make_ingest_run(
    run_id: int,
    subject=1,
    data_type="steps",
    start=None,
    end=None,
    lookback=None,
    at=TODAY_ARRIVAL,
) -> tuple:
    return run_id, subject, at, data_type, start, end, lookback


def response(
    run_id: int,
    civil_day: date,
    *points,
    data_type="steps",
    token=None,
    next_token=None,
    attempt=1,
    status=200,
    retry_after=None,
    body=None,
) -> tuple:
    page = {
        "dataPoints": points,
        **({} if next_token is None else {"nextPageToken": next_token}),
    }
    payload = json.dumps(page, ensure_ascii=False) if body is None else body
    return (
        next(_ids),
        run_id,
        data_type,
        civil_day,
        token,
        attempt,
        status,
        retry_after,
        payload,
    )


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[sql_type])
            for index, (name, sql_type) in enumerate(columns)
        }
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, list(rows)))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_landing_files(landing_dir: Path, **tables: list[tuple]) -> None:
    """Write one new Parquet file per table to a stream's landing directory."""
    for name, rows in tables.items():
        (landing_dir / name).mkdir(parents=True, exist_ok=True)
        # Use a temporary name that Spark ignores, so a running stream never reads a partial file.
        temp_path = landing_dir / name / "_landing"
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), temp_path)
        temp_path.rename(temp_path.with_name(f"{next(_ids)}.parquet"))
