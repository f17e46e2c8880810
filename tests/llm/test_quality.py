"""Test boosted tree accuracy, and check vectorized inference against per-tree traversal."""

import numpy as np
import pytest

from pacemill.llm.boosting import GradientBoostingTrainer
from pacemill.llm.quality import (
    extract_document_features,
    score_quality,
    train_quality_model,
)
from pacemill.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
)
from tests.made_up import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_model_learns_feature_interaction_and_matches_per_tree_traversal():
    examples = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((examples[:, 0] > 0.3) ^ (examples[:, 2] > -0.2)).astype(int)
    model = GradientBoostingTrainer(trees=30).fit(examples[:2000], labels[:2000])
    probabilities = model.probabilities(examples[2000:])
    assert np.mean((probabilities >= 0.5) == labels[2000:]) > 0.97

    for example, probability in zip(examples[2000:2020], probabilities):
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if example[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    rows = [
        (n, generate_text(n, 60).replace(" ", " " if n % 2 else "### "))
        for n in range(40)
    ]
    rows += make_edge_case_rows()
    labels = [(n, n % 2) for n in range(30)] + [
        (1, 1),
        (31, None),
        (33, 7),
        (None, 0),
        (5000, 0),
    ]
    features_df = extract_document_features(documents(spark, rows))
    model = train_quality_model(
        features_df, make_df(spark, LABELS_SCHEMA, labels), max_examples=20
    )
    scored_rows = collect_records(score_quality(features_df, model))
    assert [row["doc_id"] for row in scored_rows] == [doc_id for doc_id, _ in rows]
    assert [row["predicted"] for row in scored_rows[:40]] == [0, 1] * 20
    assert all(0 <= row["score"] <= 1 for row in scored_rows)


def test_score_defaults_to_one_half_without_labels(spark, no_documents):
    model = train_quality_model(
        extract_document_features(no_documents), make_df(spark, LABELS_SCHEMA, [])
    )
    scored_df = score_quality(
        extract_document_features(documents(spark, [(1, "text")])), model
    )
    assert collect_records(scored_df) == [{"doc_id": 1, "score": 0.5, "predicted": 1}]
    assert not collect_records(
        score_quality(extract_document_features(no_documents), model)
    )


def test_held_out_labels_are_predicted(spark, medium_dir):
    scored_df = quality_scores(spark, medium_dir).filter("held_out")
    rows = collect_records(
        scored_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    )
    assert (
        len(rows) > 100
        and np.mean([row["predicted"] == row["quality"] for row in rows]) > 0.96
    )
