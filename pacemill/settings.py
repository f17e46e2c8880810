"""Configuration shared by all jobs."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError


@dataclass(frozen=True)
class Settings:
    """The run date and metric definitions for a job.

    Transformations never read the wall clock, so any past run is reproducible.

    Attributes:
        run_date: Logical run date. The marts cover ``history_start`` through the previous day.
        history_start: First date covered by the marts.
        time_zone: Time zone that defines calendar days in the marts.
        platform: The only platform whose steps are counted; others report duplicates.
        lookback_days: Default number of days that an ingest run re-fetches.
        power_walk_intensity: Power walk threshold, in zone minutes per active minute.
        strength_target: Strength sessions per week required to maintain a streak.
        step_goal: Steps required to meet the daily goal.
    """

    run_date: date
    history_start: date = date(2026, 4, 1)
    time_zone: str = "Asia/Tokyo"
    platform: str = "FITBIT"
    lookback_days: int = 3
    power_walk_intensity: float = 0.5
    strength_target: int = 3
    step_goal: int = 10_000

    def __post_init__(self):
        if self.lookback_days < 1:
            raise ValueError(f"lookback must be at least 1 day: {self.lookback_days}")
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"unknown time zone: {self.time_zone}") from None

    def days_ago(self, days: int) -> date:
        return self.run_date - timedelta(days)

    @property
    def yesterday(self) -> date:
        """The last complete day, which ends the history range."""
        return self.days_ago(1)

    @property
    def run_start(self) -> datetime:
        """Midnight on the run date in the configured time zone."""
        return datetime.combine(self.run_date, time(), ZoneInfo(self.time_zone))

    @property
    def latest_week(self) -> date:
        """The Sunday that starts the week containing yesterday."""
        return self.yesterday - timedelta(self.yesterday.isoweekday() % 7)

    @property
    def week_cutoff(self) -> datetime:
        """Midnight UTC on the latest week's Sunday. Rows loaded since count as new that week."""
        return datetime.combine(self.latest_week, time(), UTC)

    def covering(self, start: date, end: date) -> "Settings":
        """Return a copy with the history restricted to ``start`` through ``end``, inclusive."""
        return replace(
            self,
            history_start=max(start, self.history_start),
            run_date=min(end + timedelta(1), self.run_date),
        )


# Default settings for the named queries. The run date is pinned for reproducibility;
# scheduled jobs pass their own.
DEFAULT_SETTINGS = Settings(run_date=date(2026, 11, 7))
