"""Dashboard export: a copy of the marts and the page data computed from that copy."""

from functools import partial

from pacemill.marts.catalog import MARTS
from pacemill.reports.pages import PAGES
from pacemill.session import run_in_parallel
from pacemill.settings import Settings
from pacemill.sources.inputs import Tables
from pacemill.sources.warehouse import Warehouse


def export_dashboard(marts: Tables, report: Warehouse, settings: Settings) -> None:
    """Overwrite all marts and page data in ``report`` in a single commit.

    Each mart and page is written to a new directory of plain Parquet, so no stale rows remain from
    earlier exports. ``report.paths()`` returns these directories for the dashboard.
    """

    def copy_mart(name: str) -> None:
        report.write(name, marts[name])

    def precompute_page(name: str) -> None:
        report.write(name, PAGES[name](report, settings))

    run_in_parallel(report.spark, [partial(copy_mart, name) for name in MARTS])
    run_in_parallel(report.spark, [partial(precompute_page, name) for name in PAGES])
    report.notes["run_date"] = str(settings.run_date)
    report.commit()
