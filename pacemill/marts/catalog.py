"""Model registry, with each model's dependencies and each mart's audit constraints."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pacemill.marts import daily, rollups, strength, workload
from pacemill.session import run_in_parallel, materialize
from pacemill.settings import Settings
from pacemill.sources.inputs import Inputs, Tables
from pacemill.staging import points


@dataclass(frozen=True)
class Model:
    """A named transformation.

    Attributes:
        define: The transformation function. Called with the ``inputs`` in order, followed by the
            settings if ``takes_settings`` is true.
    """

    define: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    takes_settings: bool = False

    @property
    def name(self) -> str:
        return self.define.__name__

    def build(self, tables: Tables, settings: Settings) -> DataFrame:
        input_dfs = [tables[name] for name in self.inputs]
        return (
            self.define(*input_dfs, settings)
            if self.takes_settings
            else self.define(*input_dfs)
        )


@dataclass(frozen=True, kw_only=True)
class Mart(Model):
    """A model that is stored, audited and published.

    Attributes:
        amount: The primary measure column.
        date_column: The column holding a row's day or period, used to partition the stored mart.
        label: The dimension column that distinguishes rows with the same subject and date. If
            unset, dates must be unique per subject.
        required: The non-nullable measure columns. The date and label are also non-nullable.
    """

    amount: str
    required: tuple[str, ...]
    date_column: str | None = "activity_date"
    label: str | None = None

    @property
    def grain(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return list(filter(None, ("subject_id", self.date_column, self.label)))

    @property
    def not_null(self) -> list[str]:
        return sorted(filter(None, (self.date_column, self.label, *self.required)))

    @property
    def has_unique_dates(self) -> bool:
        return self.date_column is not None and self.label is None

    def period(self) -> Column:
        return col(self.date_column) if self.date_column else lit(None).cast("date")

    def label_value(self) -> Column:
        return col(self.label) if self.label else lit(None).cast("string")


def _index_by_name(*models: Model) -> dict:
    return {model.name: model for model in models}


_SYNCED = ("load_daily", "steps_daily", "exercise_daily")
_DURATION_MART_OPTIONS = {
    "amount": "duration_minutes",
    "required": ("duration_minutes",),
}

VIEWS: dict[str, Model] = _index_by_name(
    Model(points.stage_exercise, ("raw_exercise",), takes_settings=True),
    Model(points.stage_steps, ("raw_steps",), takes_settings=True),
    Model(points.stage_zone_minutes, ("raw_zone_minutes",), takes_settings=True),
    Model(points.dated_sessions, ("raw_exercise",), takes_settings=True),
    Model(points.dated_steps, ("raw_steps",), takes_settings=True),
    Model(points.dated_zone_minutes, ("raw_zone_minutes",), takes_settings=True),
    Model(workload.observed_days, _SYNCED),
)

# Listed in dependency order: each mart follows its upstream marts.
MARTS: dict[str, Mart] = _index_by_name(
    Mart(daily.steps_daily, ("dated_steps",), amount="steps", required=("steps",)),
    Mart(daily.load_daily, ("dated_zone_minutes",), amount="load", required=("load",)),
    Mart(
        daily.exercise_daily,
        ("dated_sessions",),
        label="activity_name",
        **_DURATION_MART_OPTIONS,
    ),
    Mart(
        daily.exercise_daily_categorized,
        ("dated_sessions",),
        label="category",
        **_DURATION_MART_OPTIONS,
    ),
    Mart(
        daily.strength_daily,
        ("dated_sessions",),
        amount="duration_minutes",
        required=("session_count", "duration_minutes"),
    ),
    Mart(
        rollups.exercise_weekly,
        ("exercise_daily",),
        date_column="week_start",
        label="activity_name",
        **_DURATION_MART_OPTIONS,
    ),
    Mart(
        rollups.exercise_monthly,
        ("exercise_daily",),
        date_column="month_start",
        label="activity_name",
        **_DURATION_MART_OPTIONS,
    ),
    Mart(
        strength.strength_weekly,
        ("strength_daily", "exercise_daily"),
        takes_settings=True,
        date_column="week_start",
        amount="duration_minutes",
        required=("sessions",),
    ),
    Mart(workload.acwr_daily, _SYNCED, amount="load", required=("load",)),
    Mart(
        strength.strength_streak,
        ("subjects", "strength_weekly"),
        date_column=None,
        amount="best_streak_weeks",
        required=strength.STREAK_COLUMNS,
    ),
)

# Marts aggregated directly from data points, so each day can be computed independently.
DAILY_MARTS = tuple(name for name, mart in MARTS.items() if mart.inputs[0] in VIEWS)

# The date column of each mart that has one.
DATED_MARTS = {
    name: mart.date_column for name, mart in MARTS.items() if mart.date_column
}


def with_dependants(names: Iterable[str]) -> list[str]:
    """Return the marts in ``names`` and all marts downstream of those tables, in build order."""
    affected = set(names)
    for name, model in (VIEWS | MARTS).items():
        if affected.intersection(model.inputs):
            affected.add(name)
    return [name for name in MARTS if name in affected]


class Models:
    """Provides views and marts as lazy DataFrames, falling back to the source for other names."""

    def __init__(self, source: Tables, settings: Settings):
        self._source, self._settings = source, settings
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, settings: Settings) -> "Models":
        """Create the models from the input tables in ``data_dir``."""
        return cls(Inputs(spark, data_dir), settings)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            model = VIEWS.get(name) or MARTS.get(name)
            self._frames[name] = (
                model.build(self, self._settings) if model else self._source[name]
            )
        return self._frames[name]

    def __setitem__(self, name: str, df: DataFrame) -> None:
        """Override table ``name`` with ``df`` for models built after this call."""
        self._frames[name] = df

    def pin(self, *names: str) -> "Models":
        """Materialize the named models so that their consumers do not each re-parse the raw rows."""
        dfs = [self[name] for name in names]
        materialized = run_in_parallel(
            dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
        )
        self._frames.update(zip(names, materialized))
        return self

    def together(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Return the named marts, first materializing any view that more than one of them reads."""
        consumer_counts = Counter(
            dep for name in names for dep in MARTS[name].inputs if dep in VIEWS
        )
        for view in (view for view, count in consumer_counts.items() if count > 1):
            self.pin(view)
        return {name: self[name] for name in names}
