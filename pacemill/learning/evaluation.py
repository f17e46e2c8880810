"""Evaluate a model against a baseline on held-out data."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from pacemill.session import materialize

log = logging.getLogger(__name__)


class PredictionResult(NamedTuple):
    """Predictions with their held-out errors, which are None if no rows could be evaluated."""

    rows: DataFrame
    error: float | None
    baseline_error: float | None


def evaluated(
    metric_name: str,
    predictions: DataFrame,
    error_fn: Callable[[Column], Column],
    *,
    model: Column,
    baseline: Column,
) -> PredictionResult:
    """Compute and log the aggregate ``error_fn`` for both the model and baseline predictions."""
    predictions = materialize(predictions)
    error, baseline_error = predictions.agg(error_fn(model), error_fn(baseline)).first()
    log.info("held-out %s: %s (baseline %s)", metric_name, error, baseline_error)
    return PredictionResult(predictions, error, baseline_error)
