"""Full-history builds of the stored marts."""

from collections import ChainMap, defaultdict
from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pacemill.functions.dates import in_dates
from pacemill.marts.catalog import DATED_MARTS, MARTS, Models
from pacemill.operators.joins import union_all
from pacemill.quality.audits import audit_results, find_mart_violations
from pacemill.session import run_in_parallel
from pacemill.settings import Settings
from pacemill.sources.inputs import Tables
from pacemill.sources.warehouse import Warehouse

AUDIT_VIOLATIONS = "audit_violations"
AUDIT_RESULTS = "audit_results"


def write_marts(
    warehouse: Warehouse,
    source: Tables,
    settings: Settings,
    mart_names: Iterable[str] = MARTS,
) -> None:
    """Fully overwrite the named marts. The caller is responsible for committing.

    Downstream marts read their upstream marts from the warehouse, so each raw table is parsed
    only once. Independent marts are written in parallel.
    """

    def write_mart(name: str, df: DataFrame) -> None:
        warehouse.write(name, df, MARTS[name].date_column)

    def write_mart_group(inputs: tuple[str, ...], names: list[str]) -> None:
        models = Models(source, settings)
        for name in MARTS.keys() & inputs:
            models[name] = warehouse[name]
        marts = models.together(names)
        run_in_parallel(
            warehouse.spark, [partial(write_mart, *mart) for mart in marts.items()]
        )

    pending = list(mart_names)
    while pending:
        ready_by_inputs = defaultdict(list)
        for name in pending:
            if set(MARTS[name].inputs).isdisjoint(pending):
                ready_by_inputs[MARTS[name].inputs].append(name)
        run_in_parallel(
            warehouse.spark,
            [partial(write_mart_group, *group) for group in ready_by_inputs.items()],
        )
        pending = [
            name for name in pending if MARTS[name].inputs not in ready_by_inputs
        ]


def audit_and_commit(warehouse: Warehouse) -> DataFrame:
    """Audit the ten stored marts, commit them with the audit results and return the violations.

    Partitions unchanged since the last audit keep their previous results and are not read.
    """
    audited_snapshot = warehouse.reopen(at=warehouse.notes.get("audited_version", 0))
    changed_days = {
        name: warehouse.changed_days(name, audited_snapshot) for name in DATED_MARTS
    }
    readers = [
        partial(warehouse.read_days, name, days) for name, days in changed_days.items()
    ]
    changed_partitions = dict(
        zip(changed_days, run_in_parallel(warehouse.spark, readers))
    )
    fully_dated = [name for name, days in changed_days.items() if None not in days]
    violations_df = find_mart_violations(
        ChainMap(changed_partitions, warehouse), fully_dated=fully_dated
    )
    if AUDIT_VIOLATIONS in audited_snapshot:
        unchanged_filters = [
            (col("mart") == name) & ~in_dates("period_start", days).eqNullSafe(True)
            for name, days in changed_days.items()
        ]
        retained_violations_df = audited_snapshot[AUDIT_VIOLATIONS].filter(
            reduce(or_, unchanged_filters)
        )
        violations_df = violations_df.unionByName(retained_violations_df)
    warehouse.write(AUDIT_VIOLATIONS, violations_df.hint("rebalance"))
    warehouse.write(AUDIT_RESULTS, audit_results(warehouse[AUDIT_VIOLATIONS]))
    warehouse.notes["audited_version"] = warehouse.version + 1
    warehouse.commit()
    return warehouse[AUDIT_VIOLATIONS]


def build_marts(warehouse: Warehouse, source: Tables, settings: Settings) -> None:
    """Build all ten marts from the history start up to the run date, and commit them atomically.

    Audit results are recorded but remove no rows; the publish step controls what becomes visible.
    """
    write_marts(warehouse, source, settings)
    audit_and_commit(warehouse)


def union_mart_amounts(marts: Tables, mart_names: Iterable[str]) -> DataFrame:
    """Union marts into a common schema: ``mart``, subject, date, ``label`` and main ``amount``."""
    return union_all(
        marts[name].select(
            lit(name).alias("mart"),
            "subject_id",
            MARTS[name].period().alias("activity_date"),
            MARTS[name].label_value().alias("label"),
            col(MARTS[name].amount).alias("amount"),
        )
        for name in mart_names
    )
