"""Test phrase search, and check contamination against a brute-force reference."""

import re
from random import Random

import pytest

from pacemill.llm.decontamination import measure_contamination
from pacemill.llm.phrase_index import PhraseIndex, extract_terms
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    get_texts_by_id,
    documents,
    split_index_words,
    make_edge_case_rows,
    generate_text,
    collect_records,
)
from tests.made_up import make_df

ITEMS_SCHEMA = "item_id bigint, text string, terms string"
QUESTION = generate_text(1, 30).split()
SMALL_VOCABULARY_TEXTS = [" ".join(Random(n).choices("xy", k=60)) for n in range(8)]
ROWS = [
    (1, "Before: " + ", ".join(QUESTION).upper() + "!"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:19] * 2)),
    (4, "ÉTÉ chaud"),
    (5, "été_CHAUD"),
    (6, "the rare old big dog barks; the rare dog barks"),
    *enumerate(SMALL_VOCABULARY_TEXTS[1:], 10),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory) -> PhraseIndex:
    path = str(tmp_path_factory.mktemp("index") / "postings")
    PhraseIndex.build(documents(spark, ROWS), path)
    return PhraseIndex.open(spark, path)


def brute_force_contamination(text: str, items: list[tuple]) -> tuple:
    item_ids_by_ngram = {}
    for item_id, item_words in (
        (item_id, split_index_words(item_text)) for item_id, item_text in items
    ):
        for i in range(max(len(item_words) - 10, 0) + 1 if item_words else 0):
            item_ids_by_ngram.setdefault(tuple(item_words[i : i + 10]), set()).add(
                item_id
            )
    words = split_index_words(text)
    matched_positions = set()
    matched_ids = set()
    for width in set(map(len, item_ids_by_ngram)):
        for i in range(len(words) - width + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[i : i + width])):
                matched_positions.update(range(i, i + width))
                matched_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


def test_contamination_matches_brute_force(spark, index):
    items = [
        *[(10, " ".join(QUESTION))] * 2,
        (9, " ".join(QUESTION[5:20])),
        (11, "été chaud"),
        (12, "ONE"),
        (13, None),
        (14, "?!"),
        (None, "la " * 12),
        (15, SMALL_VOCABULARY_TEXTS[0]),
        (16, LONG_TEXT[-300:]),
        (17, "rare absent"),
    ]
    result_df = measure_contamination(
        index, make_df(spark, ITEMS_SCHEMA, [(*item, "extra") for item in items])
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    assert_rows(
        result_df,
        [
            (doc_id, *brute_force_contamination(text, items))
            for doc_id, text in get_texts_by_id(ROWS).items()
        ],
    )


def test_proximity_search_allows_intervening_words(spark, index):
    phrases_df = make_df(
        spark, "phrase_id bigint, text string", [(1, "The rare dog barks")]
    )
    matches_df = index.search(
        phrases_df.select("phrase_id", extract_terms("text").alias("terms")), slop=2
    )
    assert_rows(matches_df, [(1, 6, 0, 5, 2), (1, 6, 6, 9, 0)])


def test_handles_empty_tables(spark, index, no_documents):
    results = collect_records(
        measure_contamination(index, make_df(spark, ITEMS_SCHEMA, []))
    )
    assert len(results) == len(get_texts_by_id(ROWS)) and not any(
        row["contaminated"] for row in results
    )
    items_df = make_df(spark, ITEMS_SCHEMA, [(1, "word", None)])
    assert not collect_records(
        measure_contamination(PhraseIndex.build(no_documents), items_df)
    )
