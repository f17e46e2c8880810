"""Declarative data quality rules, evaluated per subject. A failing rule never stops a job."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from pacemill.functions.measures import TOLERANCE, zero_if_null
from pacemill.settings import Settings
from pacemill.sources.inputs import Tables

# Supported check types and the rule fields that each one requires.
REQUIRED_FIELDS_BY_CHECK = {
    "not_null": ("column",),
    "unique": ("column",),
    "range": ("column",),
    "in_set": ("column", "values"),
    "row_condition": ("condition",),
    "table_condition": ("condition",),
}


@dataclass(frozen=True)
class Rule:
    """A data quality expectation on a table, evaluated per subject.

    A row-level rule passes if no row fails it; a null result counts as a failure. A
    ``table_condition`` is an aggregate over all the subject's rows, and fails if there are none.

    Attributes:
        check: The check type, a key of ``REQUIRED_FIELDS_BY_CHECK``.
        condition: A Spark SQL expression over the table's columns and ``run_date``.
        ignore_null: Do not evaluate rows whose ``column`` is null.
    """

    name: str
    dimension: str
    table: str
    check: str
    column: str | None = None
    minimum: float | None = None
    maximum: float | None = None
    values: Sequence | None = None
    condition: str | None = None
    ignore_null: bool = False

    def __post_init__(self):
        if self.check not in REQUIRED_FIELDS_BY_CHECK:
            raise ValueError(
                f"rule {self.name}: check must be one of {list(REQUIRED_FIELDS_BY_CHECK)}"
            )
        required_fields = (
            *REQUIRED_FIELDS_BY_CHECK[self.check],
            *(["column"] if self.ignore_null else []),
        )
        if missing := [
            field for field in required_fields if getattr(self, field) is None
        ]:
            raise ValueError(f"rule {self.name}: {missing[0]} is missing")

    def evaluates(self) -> Column:
        return col(self.column).isNotNull() if self.ignore_null else lit(True)

    def accepts(self) -> Column:
        """Return the predicate that a row must satisfy to pass a row-level rule."""
        if self.check == "row_condition":
            return expr(self.condition)
        value = col(self.column)
        is_valid = (
            value.isin(*self.values) if self.check == "in_set" else value.isNotNull()
        )
        if self.minimum is not None:
            is_valid &= value >= self.minimum - TOLERANCE
        if self.maximum is not None:
            is_valid &= value <= self.maximum + TOLERANCE
        return is_valid


def parse_rules(text: str) -> list[Rule]:
    """Parse rules from a JSON array of objects with the fields of :class:`Rule`."""
    return [Rule(**fields) for fields in json.loads(text)]


def load_ruleset(name: str) -> list[Rule]:
    """Load a ruleset bundled with the package."""
    return parse_rules(
        (files(__package__) / "rulesets" / f"{name}.json").read_text("utf-8")
    )


def _build_rule_counts(rule: Rule, is_valid: Column, weight: Column) -> Column:
    return struct(
        F.sum(when(rule.evaluates(), weight)).alias("evaluated"),
        F.sum(when(rule.evaluates() & is_valid, weight)).alias("accepted"),
    )


def _compute_rule_metrics(
    df: DataFrame, rules_by_alias: dict[str, Rule]
) -> list[DataFrame]:
    """Return per-subject DataFrames with one metric column per rule.

    All rules except uniqueness checks share a single aggregation pass.
    """
    metric_dfs, shared_aggs = [], []
    for alias, rule in rules_by_alias.items():
        if rule.check == "unique":
            value_counts = df.groupBy("subject_id", rule.column).agg(
                count("*").alias("_times")
            )
            rule_counts = _build_rule_counts(rule, col("_times") == 1, col("_times"))
            metric_dfs.append(
                value_counts.groupBy("subject_id").agg(rule_counts.alias(alias))
            )
        elif rule.check == "table_condition":
            shared_aggs.append(expr(rule.condition).alias(alias))
        else:
            shared_aggs.append(
                _build_rule_counts(rule, rule.accepts(), lit(1)).alias(alias)
            )
    if shared_aggs:
        metric_dfs.append(
            df.groupBy("subject_id", "run_date").agg(*shared_aggs).drop("run_date")
        )
    return metric_dfs


def _build_rule_result(rule: Rule, metric: Column) -> Column:
    if rule.check == "table_condition":
        evaluated_rows = passed_rows = lit(None).cast("bigint")
        passed = coalesce(metric, lit(False))
    else:
        evaluated_rows = zero_if_null(metric["evaluated"])
        passed_rows = zero_if_null(metric["accepted"])
        passed = passed_rows == evaluated_rows
    return struct(
        lit(rule.name).alias("rule_name"),
        lit(rule.dimension).alias("dimension"),
        evaluated_rows.alias("evaluated_rows"),
        passed_rows.alias("passed_rows"),
        try_divide(passed_rows, evaluated_rows).alias("pass_ratio"),
        passed.alias("passed"),
    )


def scan(
    subjects: DataFrame, tables: Tables, rules: Sequence[Rule], settings: Settings
) -> DataFrame:
    """Evaluate rules and return one row per subject and rule, including subjects with no data."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError(
            "a scan needs at least one rule, and each rule a name of its own"
        )
    rules_by_alias = {f"rule_{index}": rule for index, rule in enumerate(rules)}
    subject_metrics = subjects.select("subject_id")
    for table in dict.fromkeys(rule.table for rule in rules):
        df = tables[table].withColumn("run_date", lit(settings.run_date))
        table_rules = {
            alias: rule for alias, rule in rules_by_alias.items() if rule.table == table
        }
        for metric_df in _compute_rule_metrics(df, table_rules):
            subject_metrics = subject_metrics.join(metric_df, "subject_id", "left")
    results = [
        _build_rule_result(rule, col(alias)) for alias, rule in rules_by_alias.items()
    ]
    return subject_metrics.select("subject_id", inline(array(*results)))


def build_scorecard(results: DataFrame) -> DataFrame:
    """Compute each subject's percentage of passed rules, per dimension and overall (``ALL``)."""
    dimension = when(grouping("dimension") == 1, "ALL").otherwise(col("dimension"))
    group_keys = ["subject_id", "dimension"]
    return (
        results.groupingSets([group_keys, ["subject_id"]], *group_keys)
        .agg(
            dimension.alias("scope"),
            count("*").alias("rule_count"),
            count_if("passed").alias("passed_rules"),
        )
        .select(
            "subject_id",
            col("scope").alias("dimension"),
            "rule_count",
            "passed_rules",
            (100 * col("passed_rules") / col("rule_count")).alias("score"),
            (col("passed_rules") == col("rule_count")).alias("passed"),
        )
    )
