"""Tests that models beat their baselines on holdout data, with no leakage into training."""

from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pacemill.learning import queries
from pacemill.learning.clusters import CLUSTER_CENTRES_TABLE, cluster_subjects
from pacemill.learning.forecast import forecast_steps
from pacemill.learning.sessions import predict_calories, predict_exercise_types
from pacemill.marts.catalog import Models
from pacemill.settings import DEFAULT_SETTINGS
from tests.comparing import assert_rows, rows_of
from tests.made_up import day, tokyo_noon, raw, session

CUTOFF, FORECAST_FROM = day("10-01"), day("10-31")


@pytest.fixture(scope="module")
def models(spark, medium_dir) -> Models:
    return Models.over(spark, medium_dir, DEFAULT_SETTINGS).pin(
        "dated_sessions", "steps_daily"
    )


def overwrite_holdout(df, column: str, value, cutoff):
    is_holdout = col("activity_date") >= cutoff
    return df.withColumn(column, when(is_holdout, value).otherwise(col(column)))


def test_exercise_type_model_beats_baseline_without_leakage(models, tmp_path):
    sessions_df = models["dated_sessions"]
    predictions = predict_exercise_types(sessions_df, CUTOFF, str(tmp_path / "model"))
    rows = predictions.rows.collect()
    scoring_df = sessions_df.filter(
        (col("activity_date") >= CUTOFF) | col("exercise_type").isNull()
    )
    assert len(rows) == scoring_df.count() and all(row.predicted_type for row in rows)

    error_rate = mean(
        row.predicted_type != row.exercise_type for row in rows if row.exercise_type
    )
    assert (
        predictions.error == pytest.approx(error_rate)
        and error_rate <= predictions.baseline_error / 2
    )

    relabelled_df = overwrite_holdout(sessions_df, "exercise_type", "CURLING", CUTOFF)
    refit_predictions = predict_exercise_types(
        relabelled_df, CUTOFF, str(tmp_path / "again")
    )
    assert_rows(
        refit_predictions.rows.drop("exercise_type"),
        predictions.rows.drop("exercise_type"),
    )


def test_exercise_types_beyond_class_limit_share_last_class(spark, given, tmp_path):
    training_samples = (
        [("YOGA", 600)] * 6
        + [("BIKING", 3600)] * 5
        + [(f"RARE_{n}", 60) for n in range(4)]
    )
    points = [
        session(tokyo_noon("05-01"), exercise_type, seconds)
        for exercise_type, seconds in training_samples
    ]
    points += [
        session(tokyo_noon("10-05"), None, seconds, name=str(seconds))
        for seconds in (60, 600)
    ]
    tables = Models.over(
        spark, given(raw_exercise=[*map(raw, points)]).folder, DEFAULT_SETTINGS
    )
    predictions = predict_exercise_types(
        tables["dated_sessions"], CUTOFF, str(tmp_path / "model"), 2
    )
    predicted_df = predictions.rows.select("point_name", "predicted_type")
    assert_rows(predicted_df, [("60", "BIKING"), ("600", "YOGA")])


def test_calorie_model_beats_baseline_without_leakage(models, tmp_path):
    sessions_df = models["dated_sessions"]
    predictions = predict_calories(sessions_df, CUTOFF, str(tmp_path / "model"))
    eval_rows = rows_of(
        predictions.rows.filter("calories_kcal > 0"), "calories_kcal", "predicted_kcal"
    )
    median_abs_error = median(
        abs(actual - predicted) for actual, predicted in eval_rows
    )
    assert predictions.error == pytest.approx(median_abs_error, rel=0.02)
    assert median_abs_error <= 0.7 * predictions.baseline_error

    inflated_df = overwrite_holdout(sessions_df, "calories_kcal", 9999.0, CUTOFF)
    refit_predictions = predict_calories(inflated_df, CUTOFF, str(tmp_path / "again"))
    assert_rows(
        refit_predictions.rows.drop("calories_kcal"),
        predictions.rows.drop("calories_kcal"),
    )


def test_steps_forecast_beats_baseline_without_leakage(models):
    daily_df = models["steps_daily"]
    predictions = forecast_steps(daily_df, FORECAST_FROM)
    history_df = daily_df.filter("steps BETWEEN 0 AND 100000").filter(
        col("activity_date") < FORECAST_FROM
    )
    latest_steps = {
        subject: steps for subject, _, steps in sorted(history_df.collect())
    }
    assert_rows(
        predictions.rows.select("subject_id", "last_steps"), [*latest_steps.items()] * 7
    )

    eval_rows = rows_of(predictions.rows.dropna(), "actual_steps", "predicted_steps")
    assert predictions.error == pytest.approx(mean(abs(a - p) for a, p in eval_rows))
    assert predictions.error < predictions.baseline_error

    refit_predictions = forecast_steps(
        overwrite_holdout(daily_df, "steps", 1, FORECAST_FROM), FORECAST_FROM
    )
    assert_rows(
        refit_predictions.rows.drop("actual_steps"),
        predictions.rows.drop("actual_steps"),
    )


def test_clusters_are_compact_and_match_stored_centres(models, warehouse):
    assignments = np.array(
        cluster_subjects(models["exercise_daily_categorized"], warehouse).collect()
    )
    shares = assignments[:, 1:5]
    labels = assignments[:, 5].astype(int)
    centres = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((shares[:, None] - centres) ** 2).sum(axis=2)

    assert np.allclose(shares.sum(axis=1), 1)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[range(len(labels)), labels].mean()
        <= 0.55 * shares.var(axis=0).sum()
    )
    expected = [(n, *centres[n].tolist(), int((labels == n).sum())) for n in range(4)]
    assert_rows(warehouse.reopen()[CLUSTER_CENTRES_TABLE], expected)


@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (queries.exercise_type_model, "predicted_type IS NOT NULL"),
        (queries.calorie_model, "predicted_kcal BETWEEN 0 AND 1e9"),
        (queries.steps_forecast, "predicted_steps BETWEEN 0 AND 100000"),
        (queries.activity_clusters, "cluster_id BETWEEN 0 AND 3"),
    ],
)
def test_edge_case_inputs_produce_valid_predictions(
    spark, awkward_dir, query, is_sound
):
    assert_rows(query(spark, awkward_dir).selectExpr(is_sound).distinct(), [(True,)])


@pytest.mark.parametrize(
    ("trained", "kind", "kcal"), [(0, None, None), (1, "YOGA", 80.0)]
)
def test_models_handle_zero_or_one_training_row(spark, given, trained, kind, kcal):
    training_rows = [
        raw(session(tokyo_noon("05-01"), "YOGA", caloriesKcal=80))
    ] * trained
    input_dir = given(
        raw_exercise=[*training_rows, raw(session(tokyo_noon("10-05"), "BIKING", 600))]
    ).folder
    assert_rows(
        queries.exercise_type_model(spark, input_dir).select("predicted_type"),
        [(kind,)],
    )
    assert_rows(
        queries.calorie_model(spark, input_dir).select("predicted_kcal"), [(kcal,)]
    )
    assert_rows(
        queries.activity_clusters(spark, input_dir), [(1, 0.0, 0.0, 0.0, 1.0, 0)]
    )
