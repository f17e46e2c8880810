"""Test substring deduplication against a brute-force lookup of all byte windows."""

from random import Random

import pytest

from pacemill.llm.suffix_index import SuffixIndex, remove_repeated_substrings
from tests.comparing import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    get_texts_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_records,
    summarize_removal,
)

COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def brute_force_span_removal(
    texts: dict[int, str], window_size: int = 50
) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in texts.items():
        data = text.encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_starts = [
            start for start, window in enumerate(windows) if window in seen
        ]
        rows.append(
            (
                doc_id,
                *summarize_removal(
                    data,
                    {
                        start + n
                        for start in duplicate_starts
                        for n in range(window_size)
                    },
                ),
            )
        )
        seen.update(windows)
    return rows


def make_overlapping_texts(count: int) -> list[tuple]:
    """Generate texts with random excerpts of earlier ones. All but the first share a footer."""
    rng = Random(3)
    texts = [generate_text(0, 120, "fr")]
    for doc_id in range(1, count):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.choice([30, 49, 60, 200])]
        body = generate_text(doc_id, 12) + excerpt + generate_text(-doc_id, 5, "de")
        texts.append(f"{body}\n{generate_text(500, 9)}{doc_id}")
    return list(enumerate(texts))


def test_substring_removal_matches_brute_force(spark):
    base_text = generate_text(600, 60)
    rows = [
        *make_overlapping_texts(40),
        (100, base_text),
        (101, f"<{base_text[:49]}>"),
        (102, f"<{base_text[:50]}>"),
        (103, base_text[100:150] + base_text[:50]),
        (104, base_text[-25:] + f"<{base_text[:24]}"),
        (105, generate_text(601, 20) * 2),
        *[(doc_id, base_text) for doc_id in range(110, 140)],
        (140, "short"),
        (141, "short"),
        (990, "la " * 90 + LONG_TEXT[-5000:]),
        *make_edge_case_rows(),
    ]
    # A small part_size forces the shards containing the shared footer to split.
    deduplicated_df = remove_repeated_substrings(documents(spark, rows), part_size=300)
    assert_rows(
        deduplicated_df.select(*COLUMNS),
        brute_force_span_removal(get_texts_by_id(rows)),
    )


def test_index_deduplicates_across_levels_compacts_and_recovers_from_failed_commit(
    spark, tmp_path, stop_at_commit
):
    rows = make_overlapping_texts(40)
    expected = brute_force_span_removal(dict(rows), 24)
    batches = [documents(spark, rows[start : start + 10]) for start in range(0, 40, 10)]

    def open_index() -> SuffixIndex:
        return SuffixIndex(spark, str(tmp_path), shards=3, min_bytes=24, part_size=1500)

    level_counts = []
    for batch_id, batch_df in enumerate(batches):
        if batch_id == 1:
            with pytest.raises(stop_at_commit(1)):
                open_index().add("1", batch_df)
        deduplicated_df = open_index().add(str(batch_id), batch_df)
        assert_rows(
            deduplicated_df.select(*COLUMNS),
            expected[10 * batch_id : 10 * batch_id + 10],
        )
        level_counts.append(len(open_index().level_sizes))

    assert level_counts == [1, 1, 2, 1]
    assert_rows(open_index().add("0", batches[0]).select(*COLUMNS), expected[:10])


def test_empty_input_returns_no_rows(no_documents):
    assert not collect_records(remove_repeated_substrings(no_documents))
