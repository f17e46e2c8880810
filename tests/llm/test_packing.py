"""Test that sequence packing preserves all tokens, uses best-fit placement and limits padding."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pacemill.llm.packing import (
    SequencePacker,
    DocumentPiece,
    assemble_sequences,
    pack_documents,
)
from pacemill.llm.queries import packed_pieces
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
)


def pack_lengths(
    packer: SequencePacker, lengths: list[int]
) -> list[list[DocumentPiece]]:
    pieces = [
        DocumentPiece(n, length, 0, np.arange(length))
        for n, length in enumerate(lengths)
    ]
    return [window.pieces for window, _ in packer.pack(pieces)]


def get_piece_lengths(windows: list[list[DocumentPiece]]) -> list[list[int]]:
    return [[len(piece.ids) for piece in window] for window in windows]


def test_packer_uses_best_fit_and_flushes_fullest_window_when_none_fits():
    lengths = [5, 7, 2, 6, 4, 23]
    padding_packer, splitting_packer = (
        SequencePacker(10, open_windows=2, max_padding=limit) for limit in (10, 0)
    )
    assert get_piece_lengths(pack_lengths(padding_packer, lengths)) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
        [5, 3],
    ]
    assert get_piece_lengths(pack_lengths(splitting_packer, lengths)) == [
        [7, 2, 1],
        [5, 5],
        [10],
        [10],
        [4, 3],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.integers(1, 4), st.integers(0, 32))
def test_underfilled_window_count_is_bounded_by_open_windows(
    lengths, open_windows, max_padding
):
    windows = pack_lengths(SequencePacker(32, open_windows, max_padding), lengths)
    token_counts = list(map(sum, get_piece_lengths(windows)))
    assert sum(token_counts) == sum(lengths) and all(
        0 < count <= 32 for count in token_counts
    )
    assert sum(count < 32 - max_padding for count in token_counts) <= open_windows
    assert all(piece.ids[0] == piece.start for window in windows for piece in window)


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    rows = [(n, generate_text(n, 7 * n)) for n in range(60)] + make_edge_case_rows()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )

    pieces_df = pack_documents(
        documents(spark, rows), vocabulary, 2, SequencePacker(512, open_windows=4)
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(pieces_df, 512, -1))
    }
    actual = Counter()
    lengths_by_sequence = defaultdict(list)
    for row in sorted(collect_records(pieces_df), key=lambda row: row["offset"]):
        assert row["offset"] == sum(lengths_by_sequence[row["sequence_id"]])
        lengths_by_sequence[row["sequence_id"]].append(row["length"])
        ids = sequences[row["sequence_id"]]["input_ids"][row["offset"] :][
            : row["length"]
        ]
        doc_key = row["doc_id"], row["doc_tokens"]
        actual.update(
            (*doc_key, *indexed_token) for indexed_token in enumerate(ids, row["start"])
        )
    assert actual == expected
    for sequence_id, lengths in lengths_by_sequence.items():
        assert sequences[sequence_id]["piece_lengths"] == lengths
        assert sequences[sequence_id]["input_ids"][sum(lengths) :] == [-1] * (
            512 - sum(lengths)
        )


def test_packed_corpus_has_under_one_percent_padding(spark, medium_dir):
    pieces = collect_records(packed_pieces(spark, medium_dir))
    capacity = 4096 * len({row["sequence_id"] for row in pieces})
    assert sum(row["length"] for row in pieces) > 0.99 * capacity


def test_empty_input_returns_no_rows(no_documents, vocabulary):
    assert not collect_records(
        assemble_sequences(pack_documents(no_documents, vocabulary, 2), 4096, 0)
    )
