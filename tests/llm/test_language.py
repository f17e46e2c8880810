"""Test PPM code lengths against a byte-by-byte reference coder, and accuracy on held-out texts."""

from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest

from pacemill.llm.language import (
    identify_language,
    filter_by_language_confidence,
    train_language_model,
)
from pacemill.llm.queries import document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    as_texts,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
)

NGRAM_ORDER = 3
TRAINING_ROWS = [
    (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(6)
]


def iter_byte_contexts(text: str):
    """Yield each byte with its preceding contexts, longest first."""
    padded = b"\xff" * NGRAM_ORDER + text.encode()
    for i in range(NGRAM_ORDER, len(padded)):
        yield padded[i], [padded[i - depth : i] for depth in range(NGRAM_ORDER, -1, -1)]


def compute_code_length(training_texts: list[str], text: str) -> float:
    context_counts = defaultdict(Counter)
    for byte, contexts in (
        pair for sample in training_texts for pair in iter_byte_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for context in contexts:
            counts = {
                symbol: n
                for symbol, n in context_counts[context].items()
                if symbol not in excluded
            }
            if counts:
                bits -= log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "xx"), (91, "", "yy"), (92, "no language", None)]
    return train_language_model(
        documents(spark, TRAINING_ROWS + invalid_rows), NGRAM_ORDER
    )


def test_code_lengths_match_reference_coder(model):
    texts = [
        generate_text(70, 30),
        generate_text(71, 30, "de"),
        "",
        "t",
        "Ω unseen",
        "thé eauing",
    ]
    assert list(model.trees) == ["de", "en", "fr"]
    for lang, lengths in zip(model.trees, model.code_lengths(as_texts(texts))):
        training_texts = [text for _, text, label in TRAINING_ROWS if label == lang]
        assert lengths == pytest.approx(
            [compute_code_length(training_texts, text) for text in texts]
        )


def test_pruned_tree_is_bounded_and_probabilities_sum_to_one(spark):
    trees = train_language_model(
        documents(spark, TRAINING_ROWS), NGRAM_ORDER, max_grams=90
    ).trees
    assert sum(len(tree.levels[-1].grams) for tree in trees.values()) == 90
    for context in (b"tio", b"\xff\xff\xff", b"zzt", b"zzz"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-trees["en"].bits(ngrams)).sum() == pytest.approx(1)


def test_returns_prediction_for_each_edge_case_row(spark, model):
    rows = make_edge_case_rows()
    predictions = collect_records(identify_language(documents(spark, rows), model))
    assert [row["doc_id"] for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in SYLLABLES and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["bits_per_byte"]) == (
                "und",
                0,
                None,
            )


def test_filter_keeps_only_known_languages(spark, model):
    rows = [
        (1, generate_text(1, 40, "fr")),
        (2, "Это совсем другой язык"),
        *enumerate(EDGE_CASE_TEXTS[:4], 3),
    ]
    docs_df = documents(spark, rows)
    assert (
        collect_records(filter_by_language_confidence(docs_df, model))
        == collect_records(docs_df)[:1]
    )


def test_breaks_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "same", "b"), (2, "same", "a")])
    prediction = identify_language(docs_df, train_language_model(docs_df)).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_empty_model_predicts_undetermined(spark, no_documents):
    empty_model = train_language_model(no_documents)
    assert (
        identify_language(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert not collect_records(identify_language(no_documents, empty_model))


def test_identifies_language_of_held_out_documents(spark, small_dir):
    predictions_df = document_languages(spark, small_dir).filter("held_out")
    rows = collect_records(
        predictions_df.join(read_table(spark, small_dir, "documents"), "doc_id")
    )
    assert (
        len(rows) > 50
        and np.mean([row["lang_pred"] == row["lang"] for row in rows]) > 0.97
    )
