"""Models that predict a session's exercise type and calories from its metrics.

Both models train on sessions before a cutoff date and predict the rest, so their error is
measured on held-out data.
"""

from datetime import date
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import (
    FeatureHasher,
    IndexToString,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exp,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    try_divide,
    when,
)

from pacemill.learning.evaluation import PredictionResult, evaluated
from pacemill.session import materialize
from pacemill.staging.sessions import SESSION_KEY

EXAMPLES_PER_TASK = 100_000

# Sentinel for missing features. It is below every valid value, so a tree can split on it.
MISSING_VALUE = -1.0

# Number of hash buckets for exercise types. Hashing handles unseen and null types automatically.
TYPE_SLOTS = 256

# Caps the log-scale prediction so that extreme outliers still give a finite estimate.
MAX_LOG_KCAL = 20.0


def _log_scale(value: Column) -> Column:
    """Apply log1p to dampen outliers. Null, negative and non-finite values become null."""
    return when((value >= 0) & (value < float("inf")), log1p(value))


def _session_minutes() -> Column:
    """Return active minutes, falling back to elapsed minutes if null or not positive."""
    durations = [col("active_duration_sec") / 60, col("duration_minutes")]
    return coalesce(*[when(minutes > 0, minutes) for minutes in durations])


def _train_test_split(
    sessions: DataFrame, features: dict[str, Column], is_training: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize the sessions with their features and split them into training and test sets."""
    training_flag = coalesce(is_training, lit(False)).alias("is_training")
    columns = (*SESSION_KEY, "exercise_type", "calories_kcal", *features, training_flag)
    features_df = materialize(sessions.withColumns(features).select(*columns))
    return features_df.filter("is_training"), features_df.filter("NOT is_training")


def _fit_and_reload(stages: list, train_df: DataFrame, path: str) -> PipelineModel:
    """Fit a pipeline, save it to ``path`` (which must not exist), and return the reloaded model."""
    Pipeline(stages=stages).fit(train_df).save(path)
    return PipelineModel.load(path)


def type_features() -> dict[str, Column]:
    """Build the duration, pace, cadence and intensity features for the exercise type classifier."""
    rates = {
        "metres_per_minute": col("distance_km") * 1000 / _session_minutes(),
        "steps_per_minute": col("steps") / _session_minutes(),
        "kcal_per_minute": col("calories_kcal") / _session_minutes(),
        "azm_per_minute": col("active_zone_minutes") / _session_minutes(),
        "metres_per_step": try_divide(col("distance_km") * 1000, col("steps")),
        "minutes": _session_minutes(),
    }
    return {
        name: coalesce(_log_scale(rate), lit(MISSING_VALUE))
        for name, rate in rates.items()
    }


def _get_most_common_types(sessions: DataFrame, limit: int) -> list[str]:
    counts = sessions.groupBy("exercise_type").count()
    return [
        name for name, _ in counts.orderBy(desc("count"), "exercise_type").take(limit)
    ]


def predict_exercise_types(
    sessions: DataFrame, cutoff: date, model_path: str, max_classes: int = 256
) -> PredictionResult:
    """Predict the exercise type of sessions that are unlabeled or dated on or after ``cutoff``.

    The metric is the misclassification rate. The baseline always predicts the most common type.

    Args:
        max_classes: Limits model size, since types are free text. The most common types each get
            a class. Rarer types stay in the training set and are merged into the last class.
    """
    features = type_features()
    actual = col("exercise_type")
    is_training = (col("activity_date") < cutoff) & actual.isNotNull()
    train_df, test_df = _train_test_split(sessions, features, is_training)
    num_examples = train_df.count()
    if not num_examples:
        majority_class = None
        predictions = test_df.withColumn("predicted_type", lit(None).cast("string"))
    else:
        classes = _get_most_common_types(train_df, max_classes)
        majority_class = classes[0]
        class_name = when(actual.isin(classes), actual).otherwise(classes[-1])
        train_df = train_df.withColumn("class_name", class_name)
        indexer = StringIndexerModel.from_labels(classes, "class_name", "label")
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            DecisionTreeClassifier(
                maxDepth=8, maxBins=64, minInstancesPerNode=3, seed=0
            ),
            IndexToString(
                inputCol="prediction", outputCol="predicted_type", labels=classes
            ),
        ]
        # The tree samples rows by position to choose bins, so partition and sort deterministically.
        num_partitions = ceil(num_examples / EXAMPLES_PER_TASK)
        sorted_df = train_df.repartition(
            num_partitions, *SESSION_KEY
        ).sortWithinPartitions(*SESSION_KEY)
        model = _fit_and_reload(stages, indexer.transform(sorted_df), model_path)
        predictions = model.transform(test_df)
    return evaluated(
        "exercise type, share wrong",
        predictions.select(*SESSION_KEY, actual, "predicted_type"),
        lambda predicted: avg((predicted != actual).cast("double")),
        model=col("predicted_type"),
        baseline=lit(majority_class).cast("string"),
    )


def calorie_features() -> dict[str, Column]:
    """Build log-scaled features, so effects are multiplicative, with missing-value indicators."""
    metrics = {
        "minutes": _session_minutes(),
        "pace": col("distance_km") * 1000 / _session_minutes(),
        "cadence": col("steps") / _session_minutes(),
        "effort": col("active_zone_minutes") / _session_minutes(),
    }
    features = {}
    for name, metric in metrics.items():
        features[f"log_{name}"] = coalesce(_log_scale(metric), lit(0.0))
        features[f"lacks_{name}"] = _log_scale(metric).isNull().cast("double")
    return features


def predict_calories(
    sessions: DataFrame, cutoff: date, model_path: str
) -> PredictionResult:
    """Predict calories for sessions that have none recorded or are dated on or after ``cutoff``.

    The metric is the median absolute error. The baseline always predicts the training median.
    """
    features = calorie_features()
    actual = col("calories_kcal")
    is_training = (col("activity_date") < cutoff) & (actual > 0)
    train_df, test_df = _train_test_split(sessions, features, is_training)
    (median,) = train_df.agg(percentile_approx(actual, 0.5)).first()
    if median is None:
        predictions = test_df.withColumn("predicted_kcal", lit(None).cast("double"))
    else:
        stages = [
            FeatureHasher(
                inputCols=["exercise_type"], outputCol="type", numFeatures=TYPE_SLOTS
            ),
            VectorAssembler(inputCols=["type", *features], outputCol="features"),
            LinearRegression(solver="normal", regParam=1e-3),
        ]
        model = _fit_and_reload(
            stages, train_df.withColumn("label", log(actual)), model_path
        )
        kcal = F.round(exp(least("prediction", lit(MAX_LOG_KCAL))), 1)
        predictions = model.transform(test_df).withColumn("predicted_kcal", kcal)
    return evaluated(
        "calories, median absolute error",
        predictions.select(*SESSION_KEY, actual, "predicted_kcal"),
        lambda predicted: percentile_approx(
            when(actual > 0, F.abs(predicted - actual)), 0.5
        ),
        model=col("predicted_kcal"),
        baseline=lit(median).cast("double"),
    )
