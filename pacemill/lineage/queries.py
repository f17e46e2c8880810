"""Named model lineage queries. Each takes a SparkSession and the input table directory."""

from pyspark.sql import DataFrame, SparkSession

from pacemill.lineage.graph import LineageGraph
from pacemill.sources.inputs import Inputs


def _build_lineage_graph(inputs: Inputs) -> LineageGraph:
    return LineageGraph(inputs["dag_models"], inputs["dag_edges"])


def change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modified, upstream and downstream models for each proposed change."""
    inputs = Inputs(spark, data_dir)
    return _build_lineage_graph(inputs).change_impact(inputs["dag_changes"])


def model_lineage_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's depth, downstream model count, and whether it is part of a cycle."""
    return _build_lineage_graph(Inputs(spark, data_dir)).model_depths()


def model_source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's external sources, to show which models a broken feed affects."""
    return _build_lineage_graph(Inputs(spark, data_dir)).model_sources()
