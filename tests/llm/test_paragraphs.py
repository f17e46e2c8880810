"""Test paragraph and passage deduplication against brute-force pairwise and n-gram matching."""

import re

import pytest

from pacemill.llm.paragraphs import remove_repeated_paragraphs, tune_lsh_bands
from tests.comparing import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    get_texts_by_id,
    brute_force_components,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    collect_records,
    summarize_removal,
    shingles,
)


def brute_force_duplicates(texts: dict[int, bytes]) -> dict[int, set[int]]:
    removed_offsets = {doc_id: set() for doc_id in texts}
    paragraph_shingles = {
        (doc_id, *line.span()): set(map(hash, shingles(line[0].decode())))
        for doc_id, text in texts.items()
        for line in re.finditer(rb"[^\n]*\n?", text)
        if len(line[0].split()) >= 20
    }
    roots = brute_force_components(
        paragraph_shingles, lambda a, b: 7 * len(a & b) >= 3 * (len(a) + len(b))
    )
    for doc_id, start, end in (
        paragraph for paragraph, root in roots.items() if paragraph != root
    ):
        removed_offsets[doc_id].update(range(start, end))
    first_doc_by_ngram = {}
    for doc_id, text in texts.items():
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        words = text.lower().split()
        for i in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(hash(tuple(words[i : i + 50])), doc_id)
                < doc_id
            ):
                removed_offsets[doc_id].update(
                    range(word_spans[i][0], word_spans[i + 49][1])
                )
    return removed_offsets


def test_paragraph_removal_matches_brute_force(spark):
    paragraph = generate_text(1, 90, "fr")
    passage = generate_text(2, 50)
    heading = generate_text(3, 19)
    rows = [
        (
            1,
            f"{heading}\n{paragraph}\n{generate_text(11, 40)} {passage} {generate_text(12, 40)}",
        ),
        (2, f"{heading}\n{edited(paragraph, 45)}\n{generate_text(13, 30)}"),
        (3, edited(edited(paragraph, 45), 20, 70)),
        (
            4,
            f"{generate_text(14, 60)} {passage.upper().replace(' ', chr(10), 3)} {generate_text(15, 60)}",
        ),
        (5, f"{generate_text(16, 60)} {generate_text(2, 49)} {generate_text(17, 60)}"),
        (6, f"{generate_text(18, 25)}\nbetween\n{generate_text(18, 25)}"),
        *[
            (doc_id, f"{generate_text(doc_id, 25)}\n{generate_text(19, 20)}\n")
            for doc_id in range(100, 160)
        ],
        (990, LONG_TEXT[-9000:]),
        *make_edge_case_rows(),
    ]
    texts = {doc_id: text.encode() for doc_id, text in get_texts_by_id(rows).items()}
    removed_offsets = brute_force_duplicates(texts)
    assert [n for n in (*range(1, 7), 100, 101) if removed_offsets[n]] == [
        2,
        3,
        4,
        6,
        101,
    ]
    deduplicated_df = remove_repeated_paragraphs(documents(spark, rows))
    assert_rows(
        deduplicated_df.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept"),
        [
            (doc_id, *summarize_removal(text, removed_offsets[doc_id]))
            for doc_id, text in texts.items()
        ],
    )


def test_lsh_tuning_selects_longest_bands_meeting_target_recall():
    assert tune_lsh_bands(75, 0.995, 64) == (14, 4)
    assert tune_lsh_bands(75, 0.995, 128) == (20, 5)
    with pytest.raises(ValueError):
        tune_lsh_bands(10, 0.999, 8)


def test_empty_input_returns_no_rows(no_documents):
    assert not collect_records(remove_repeated_paragraphs(no_documents))
