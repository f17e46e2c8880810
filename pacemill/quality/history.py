"""Date-partitioned history of monitoring results for trend analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pacemill.settings import Settings
from pacemill.sources.warehouse import Warehouse

SCAN_HISTORY = "quality_history"
PROFILE_HISTORY = "profile_history"


def record(
    warehouse: Warehouse, history: str, results: DataFrame, settings: Settings
) -> DataFrame:
    """Overwrite the run date's partition with ``results``, commit and return the stored rows."""
    partition_dates = [settings.run_date]
    dated_df = results.withColumn("scan_date", lit(settings.run_date))
    warehouse.replace_dates(history, dated_df, "scan_date", partition_dates)
    warehouse.commit()
    return warehouse.read_days(history, partition_dates).drop("scan_date")
