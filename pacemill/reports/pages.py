"""Registry of dashboard page datasets and their source marts."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pacemill.reports import trends, weekly
from pacemill.settings import Settings
from pacemill.sources.inputs import Tables

# The datasets that an export precomputes. ``strength_streak`` has exactly one row per subject,
# so it serves as the subject list and the pages depend only on marts.
PAGES: dict[str, Callable[[Tables, Settings], DataFrame]] = {
    "week_kpi": lambda marts, settings: weekly.week_kpi(
        marts["strength_streak"], marts["exercise_daily_categorized"], settings
    ),
    "week_load": lambda marts, settings: weekly.week_load(
        marts["strength_streak"], marts["acwr_daily"], settings
    ),
    "week_category_grid": lambda marts, settings: weekly.week_category_grid(
        marts["strength_streak"],
        marts["exercise_daily_categorized"],
        settings.latest_week,
    ),
    "week_summary": lambda marts, settings: weekly.week_summary(
        marts["strength_streak"],
        marts["exercise_daily_categorized"],
        marts["acwr_daily"],
        settings.latest_week,
    ),
    "acwr_trend": lambda marts, settings: trends.acwr_trend(
        marts["acwr_daily"], settings
    ),
    "exercise_trend": lambda marts, settings: trends.exercise_trend(
        marts["exercise_daily"],
        marts["exercise_weekly"],
        marts["exercise_monthly"],
        settings,
    ),
    "steps_trend": lambda marts, settings: trends.steps_trend(
        marts["steps_daily"], settings
    ),
    "strength_overview": lambda marts, settings: trends.strength_overview(
        marts["strength_streak"], marts["strength_daily"], settings
    ),
}
