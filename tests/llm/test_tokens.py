"""Test that encoder optimizations preserve token IDs and ledger totals match a full recount."""

import json
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pacemill.llm.token_ledger import TokenLedger
from pacemill.llm.tokens import Encoder, Vocabulary
from tests.comparing import assert_rows
from tests.llm.corpus import (
    as_texts,
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"aJIsßÉéİŉſªµΣ1'.,<|€×😅さ\0\x1c\x85\n\t  　̸́̇̌",
    *[" ", " ", " ", "the", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"],
]


def unsplit() -> Vocabulary:
    """Build a synthetic BPE vocabulary that merges across spaces."""
    model = {
        "type": "BPE",
        "vocab": {"e": 0, " ": 1, "e ": 2, "a": 3},
        "merges": [["e", " "]],
    }
    return Vocabulary("unsplit", json.dumps({"version": "1.0", "model": model}))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", None])
def test_token_ids_match_reference_tokenizer(name):
    vocabulary = Vocabulary.load(name) if name else unsplit()
    encoder = Encoder(vocabulary)
    tokenizer = Tokenizer.from_str(vocabulary.definition)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(as_texts(texts)).to_pylist() == expected

    assert_ids_match()


def compute_expected_token_counts(
    rows: list[tuple], vocabulary: Vocabulary
) -> list[tuple]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    totals = defaultdict(int)
    for _, text, lang, source in rows:
        tokens = tokenizer.encode(text or "", add_special_tokens=False)
        totals[source, lang] += np.array([1, len((text or "").encode()), len(tokens)])
    return [(*key, vocabulary.version, *sums.tolist()) for key, sums in totals.items()]


def test_totals_reflect_inserts_updates_and_deletes(
    spark, tmp_path, vocabulary, stop_at_commit
):
    ledger = TokenLedger(spark, str(tmp_path))
    byte_vocabulary = Vocabulary.load("byte_bpe_50k.json")
    rows = [
        (n, generate_text(n, 20), "en" if n % 2 else None, "web" if n else "rare")
        for n in range(8)
    ]
    assert ledger.commit("first", vocabulary, documents(spark, rows))
    assert ledger.commit("second tokenizer", byte_vocabulary, documents(spark, rows))
    initial_totals = compute_expected_token_counts(
        rows, vocabulary
    ) + compute_expected_token_counts(rows, byte_vocabulary)
    assert_rows(ledger.totals(), initial_totals)

    upserts = [
        (1, None, "en", "web"),
        (2, rows[2][1], "web", None),
        rows[3],
        (9, "new", "de", "web"),
    ]
    deletes = [(0, None), (0, None), (9, None), (77, None), (None, None)]
    commit_args = (
        "change",
        vocabulary,
        documents(spark, upserts),
        documents(spark, deletes),
    )
    with pytest.raises(stop_at_commit(1)):
        ledger.commit(*commit_args)
    assert_rows(ledger.totals(), initial_totals)
    assert [ledger.commit(*commit_args) for _ in range(2)] == [True, False]
    assert_rows(
        ledger.totals(),
        compute_expected_token_counts(upserts + rows[4:], vocabulary)
        + compute_expected_token_counts(rows[3:], byte_vocabulary),
    )


def test_ledger_handles_edge_case_rows_and_empty_batches(
    spark, tmp_path, vocabulary, no_documents
):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.commit("nothing", vocabulary, no_documents, no_documents)
    assert_rows(ledger.totals(), [])
    ledger.commit("odd", vocabulary, documents(spark, make_edge_case_rows()))
    counted_rows = [
        (*row, None, None) for row in get_texts_by_id(make_edge_case_rows()).items()
    ]
    assert_rows(
        ledger.totals(), compute_expected_token_counts(counted_rows, vocabulary)
    )
