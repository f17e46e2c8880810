"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, and much of the text is deliberately corrupted.
"""

import json
from datetime import UTC, date, datetime, time, timedelta, timezone
from itertools import pairwise
from random import Random

from tests.made_up import (
    TODAY_ARRIVAL,
    day,
    raw,
    response,
    make_ingest_run,
    session,
    step,
    zone,
)

# Subject 6 has no data, and subject 9 has data but no account.
HOME_ZONES = {
    1: "Asia/Tokyo",
    2: "America/New_York",
    3: None,
    4: "asia/kathmandu",
    6: "UTC",
}
HOME_ZONES |= {5: "Pacific/Chatham"}
SUBJECT_IDS = (1, 1, 1, 2, 3, 4, 5, 9)

EDGE_CASE_AMOUNTS = (
    None,
    "",
    "n/a",
    "NaN",
    "1,204",
    " 12",
    "12\n",
    "1e2",
    12.5,
    -40,
    "-3",
    2**63,
    True,
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "2026-10-30",
    "2026-02-30T10:00:00Z",
    "2026-10-30T24:00:00Z",
    "2026-10-30T10:00:00",
    "2026-10-30 10:00:00Z",
    "1970-01-01T00:00:05Z",
    "2036-02-07T06:28:16Z",
)
EDGE_CASE_CIVIL_DATES = (
    {},
    {"year": 2026, "month": 2, "day": 30},
    {"year": 0, "month": 1, "day": 1},
    {"year": 10_000, "month": 1, "day": 1},
    {"year": 2026, "month": 2**40, "day": 1},
    {"year": "2026", "month": "11", "day": "05"},
    {"year": 2026, "month": 11, "day": 4},
)
PAYLOAD_ROOTS = {
    "exercise": "exercise",
    "steps": "steps",
    "active_zone_minutes": "activeZoneMinutes",
}
BOUNDARY_DAYS = (
    "03-31",
    "04-01",
    "05-10",
    "08-08",
    "08-09",
    "10-07",
    "10-08",
    "11-06",
    "11-07",
)


def _random_day(rng: Random) -> date:
    if rng.random() < 0.1:
        return day(rng.choice(BOUNDARY_DAYS))
    return day("11-07") - timedelta(int(rng.triangular(0, 70, 0)))


def _start(rng: Random, activity_date: date) -> str:
    """Pick one of a few times in a Tokyo day, so keys often collide, with a random UTC offset."""
    midnight = datetime.combine(activity_date, time(), timezone(timedelta(hours=9)))
    seconds = rng.choice([0, 36_000, 36_001, 36_001.000001, 37_800, 86_399.5])
    offset = timezone(timedelta(hours=rng.choice([0, 0, 0, 0, 9, -12, 14])))
    timestamp = (midnight + timedelta(seconds=seconds)).astimezone(offset)
    return timestamp.isoformat().replace("+00:00", "Z").replace(".500000", ".500000999")


def _make_session(rng: Random, start: str) -> dict:
    exercise_types = (
        ["STRENGTH_TRAINING"] * 5 + ["WALKING"] * 3 + ["RUNNING", "walking", None]
    )
    metrics = {
        "caloriesKcal": rng.choice([80, 171.5, "210", 1e3]),
        "distanceMillimeters": rng.choice([None, 2_500_000]),
        "steps": rng.choice([None, "2654"]),
        "activeZoneMinutes": rng.choice([None, 0, 1, "12", 14, 15]),
    }
    if rng.random() < 0.2:
        metrics[rng.choice(list(metrics))] = rng.choice(EDGE_CASE_AMOUNTS[:-2])
    update_times = [
        None,
        "soon",
        "2026-11-01T10:00:00Z",
        "2026-11-01T19:00:00+09:00",
        start,
    ]
    point = session(
        start,
        rng.choice(exercise_types),
        rng.choice([90, 1800, 1800, 2700, 0, -90, 200_000]),
        name=f"exercise/{rng.randrange(120)}",
        edited=rng.choice(update_times),
        active=rng.choice([None, "1800s", "1800s", "95.500s", "0s", "s"]),
        **metrics,
    )
    point["exercise"]["displayName"] = rng.choice(
        ["Walk", "walk", "Walk ", "", "さんぽ", "ｚ", "🏃"]
    )
    point["exercise"]["notes"] = rng.choice([None, 'said "ouch"\n\\ 😅'])
    return point


def _point(
    rng: Random, data_type: str, activity_date: date, is_dirty: bool = True
) -> dict:
    start = _start(rng, activity_date)
    amount = (
        rng.choice(EDGE_CASE_AMOUNTS)
        if is_dirty and rng.random() < 0.15
        else rng.randrange(40)
    )
    if data_type == "exercise":
        point = _make_session(rng, start)
    elif data_type == "steps":
        platform = rng.choice(["FITBIT"] * 7 + ["PHONE", "fitbit", None])
        point = step(start, amount * 400 if amount in range(40) else amount, platform)
    else:
        point = zone(
            start, amount, rng.choice(["MODERATE", "MODERATE", "moderate", None])
        )
    body = point[PAYLOAD_ROOTS[data_type]]
    mutations = [
        (body["interval"], "startTime", rng.choice(EDGE_CASE_TIMESTAMPS)),
        (body["interval"], "endTime", rng.choice(EDGE_CASE_TIMESTAMPS)),
        (
            body["interval"],
            "civilStartTime",
            {"date": rng.choice(EDGE_CASE_CIVIL_DATES)},
        ),
        (body["interval"], "civilStartTime", "today"),
        (body, "displayName", None),
        (body, "laps", [{"n": 1}, {"n": "2", "ok": [True, None, []]}, {}]),
        (point, "name", None),
    ]
    if is_dirty and rng.random() < 0.3:
        target, field, value = rng.choice(mutations)
        target[field] = value
    return point


def _corrupt_payload(rng: Random, point: dict) -> str:
    payload = json.dumps(point)
    return rng.choice(
        [
            payload[: rng.randrange(len(payload))],
            payload[:-1],
            payload + "}",
            payload + payload,
            f"[{payload}]",
            payload.replace('"', "'"),
            "null",
            f" {payload}\n",
            payload.replace("FITBIT", r"\u0046ITBIT").replace("2026-", r"202\u0036-"),
        ]
    )


def _make_raw_table(rng: Random, data_type: str, num_points: int) -> list[tuple]:
    rows = []
    for _ in range(num_points):
        activity_date = _random_day(rng)
        subject_id = rng.choice(SUBJECT_IDS)
        point = _point(rng, data_type, activity_date, is_dirty=subject_id not in (2, 3))
        arrived_at = datetime.combine(activity_date, time(), UTC) + timedelta(
            rng.choice([0, 1, 1, 2, 6, 40])
        )
        row = raw(
            _corrupt_payload(rng, point) if rng.random() < 0.08 else point,
            subject_id,
            arrived_at,
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _make_window_responses(
    rng: Random, run_id: int, data_type: str, window_date: date
) -> list[tuple]:
    tokens = [None, *[f"p{page}" for page in range(rng.choice([0, 0, 0, 1, 3]))]]
    last_token = rng.choices([None, "", "unrecorded", tokens[-1]], [70, 27, 1, 2])[0]
    rows = []
    for token, next_token in [
        *pairwise([*tokens, last_token]),
        (rng.choice(["", "stray"]), "p0"),
    ]:
        retries = rng.choices([0, 1, 4, 5], [80, 16, 3, 1])[0]
        statuses = rng.choices([429, 500, 502, 503, 504], k=retries)
        statuses += rng.choices([200, 204, 403, 404, None], [180, 10, 6, 1, 1])
        statuses += [200] * rng.choice([0, 0, 1])
        for attempt, status in enumerate(statuses, 1):
            days = [
                window_date - timedelta(rng.choice([0, 0, 0, 1]))
                for _ in range(rng.randrange(4))
            ]
            points = [_point(rng, data_type, d, is_dirty=run_id % 2 == 1) for d in days]
            points += rng.choices([[], points[:1], [None, 7, "text", [1]]], [16, 3, 1])[
                0
            ]
            body_overrides = [
                None,
                "{}",
                '{"dataPoints": {"a": 1}}',
                "<html>",
                '{"dataPoints": ["',
            ]
            row = response(
                run_id,
                window_date,
                *points,
                data_type=data_type,
                token=token,
                next_token=next_token,
                attempt=attempt - (attempt == 3),
                status=status,
                retry_after=rng.choice([None, "7", "soon", "1.5"]),
                body=rng.choices(body_overrides, [300, 10, 5, 1, 1])[0],
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _make_ingest_tables(rng: Random) -> dict[str, list[tuple]]:
    run_configs = [
        *[{"data_type": rng.choice([None, "all", *PAYLOAD_ROOTS])} for _ in range(16)],
        *[{"data_type": "all", "start": day("11-03"), "end": day("11-06")}] * 4,
        {"data_type": "exercise", "start": day("10-20"), "end": day("11-02")},
        {"start": day("11-05"), "end": day("11-05")},
        {"start": day("11-05"), "end": day("11-01")},
        {"start": day("11-04"), "lookback": 0},
        {"end": day("11-03"), "lookback": 1},
        {"data_type": "Steps"},
    ]
    runs, responses = [], []
    for run_id, config in zip(rng.sample(range(1, 100), len(run_configs)), run_configs):
        subject_id = rng.choice([1, 1, 4, 9] if run_id % 2 else [1, 2, 3])
        runs.append(
            make_ingest_run(
                run_id,
                subject_id,
                at=TODAY_ARRIVAL - timedelta(rng.randrange(3)),
                **config,
            )
        )
        start = config.get("start", day("11-02"))
        end = config.get("end", day("11-07"))
        for data_type in PAYLOAD_ROOTS:
            for offset in range((end - start).days):
                responses += _make_window_responses(
                    rng, run_id, data_type, start + timedelta(offset)
                )
    rng.shuffle(responses)
    return {"ingest_runs": runs, "api_responses": responses}


def _make_scan_jobs(rng: Random) -> list[tuple]:
    rules = [
        {"passed": True},
        {"passed": "true", "rule": {"column": "steps"}},
        {"passed": False, "passRatio": "0.5", "passedCount": 1, "evaluatedCount": "2"},
        {
            "rule": {"dimension": "VALIDITY", "column": "", "description": "範囲"},
            "passRatio": 0.9,
        },
        {"rule": "gone", "passRatio": "NaN", "passedCount": "1.5"},
        {},
        None,
        3,
    ]
    rows = []
    for job_id in range(90):
        result = {
            "passed": rng.choice([True, True, "true", False, None, 1]),
            "score": rng.choice([100, "75.5", "n/a", None]),
            "rules": rng.choice(
                [rng.choices(rules, k=4), rng.choices(rules, k=2), [], "none"]
            ),
        }
        job_json = json.dumps(
            {
                "state": rng.choice(
                    ["SUCCEEDED"] * 6 + ["succeeded", "CANCELLED", None]
                ),
                "dataQualityResult": rng.choice([result] * 8 + [{}, None, [], ""]),
            }
        )
        started_at = TODAY_ARRIVAL - timedelta(
            rng.randrange(-1, 16), hours=rng.choice([0, 3, 4])
        )
        payload = rng.choice([job_json] * 12 + [None, job_json[:-1], job_json + "x"])
        rows += [(job_id, rng.choice(SUBJECT_IDS), started_at, payload)] * rng.choice(
            [1, 1, 2]
        )
    return rows


def _make_lineage_tables(rng: Random) -> dict[str, list[tuple]]:
    def format_table_name(node: int) -> str:
        return rng.choice(['"db"."t{}"', "`db`.`t{}`", "db.t{}"]).format(node)

    chain = list(pairwise(range(40, 80)))
    cycles = [(20, 21), (21, 22), (22, 20), (33, 33), (90, 91), (91, 90)]
    forward_edges = [sorted(rng.sample(range(40), 2)) for _ in range(45)]
    edges = [*chain, (40, 60), (0, 40), *cycles, *forward_edges, *forward_edges[:5]]
    nodes = [node for node in range(4, 95) if node % 7]
    models = [
        (f'"db"."t{n}"', "FULL", rng.choice([f"{n // 2}.sql"] * 8 + [None]))
        for n in nodes
    ]
    paths = [f"{i}.sql" for i in range(50)] + ["model.py", "README.md"]
    return {
        "dag_models": [
            *models,
            ("db.t5", "VIEW", "49.sql"),
            ('"db"."t7"', "FULL", "model.py"),
        ],
        "dag_edges": [
            (format_table_name(src), format_table_name(dst)) for src, dst in edges
        ],
        "dag_changes": [(rng.randrange(15), rng.choice(paths)) for _ in range(30)],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    weeks = [None, day("11-01"), day("10-25"), day("10-28"), day("09-06"), day("01-04")]
    enrollment_times = [
        TODAY_ARRIVAL - timedelta(days) for days in (300, 300, 40, 1, 0)
    ]
    return {
        "subjects": [
            (subject_id, tz, rng.choice(enrollment_times))
            for subject_id, tz in HOME_ZONES.items()
        ],
        "raw_exercise": _make_raw_table(rng, "exercise", 700),
        "raw_steps": _make_raw_table(rng, "steps", 1500),
        "raw_zone_minutes": _make_raw_table(rng, "active_zone_minutes", 600),
        "week_picks": [
            (
                pick_id,
                rng.choice([*SUBJECT_IDS, 6]),
                rng.choice(weeks),
                rng.choice(weeks),
            )
            for pick_id in range(25)
        ],
        "scan_jobs": _make_scan_jobs(rng),
        **_make_ingest_tables(rng),
        **_make_lineage_tables(rng),
    }
