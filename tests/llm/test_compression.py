"""Test counts against a Python reference, and rejection reasons on texts with known defects."""

import base64
from collections import Counter
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from pacemill.llm.compression import CompressionRules, evaluate_compression_rules
from pacemill.llm.queries import compression_verdicts, read_table
from tests.llm.corpus import as_texts, documents, make_edge_case_rows, collect_records

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    line_counts = Counter(line for line in data.split(b"\n") if line.split())
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(byte in b"#*$%&|<>" for byte in data),
        line_counts.total() - len(line_counts),
        len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAé#  \n\t", max_size=40), min_size=1, max_size=5))
def test_counts_match_python_reference(texts):
    metrics = CompressionRules().measure(as_texts(texts))
    assert list(zip(*(metrics[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_computes_counts_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    results = collect_records(evaluate_compression_rules(documents(spark, rows)))
    assert [(row["doc_id"], *map(row.get, COUNT_COLUMNS)) for row in results] == [
        (doc_id, *plain_counts(text)) for doc_id, text in rows
    ]
    for row in results[:2]:
        assert (row["ratio"], row["base_failed"], row["kept"]) == (None, True, False)


def test_reports_rejection_reason_for_each_defect(spark, small_dir):
    high_quality_df = read_table(spark, small_dir, "labels").filter("quality = 1")
    sample_df = (
        read_table(spark, small_dir, "documents")
        .join(high_quality_df, "doc_id")
        .filter("n_chars > 4000")
    )
    clean_text = sample_df.orderBy("doc_id").first().text
    rng = Random(1)

    # The low-quality text is synthetic.
    def make_noise(num_words: int) -> str:
        return " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(num_words)
        )

    def make_boilerplate(num_lines: int) -> str:
        return "\n".join(
            f"click-here-to-buy-the-very-best-offer-of-today-{n}"
            for n in range(num_lines)
        )

    texts_by_reason = {
        None: clean_text,
        "too_short": " ".join(clean_text.split()[:49]),
        "repeated_words": "buy it now " * 30,
        "repetitive": make_boilerplate(80),
        "incompressible": make_noise(300),
        "bad_chunks": make_noise(400) + make_boilerplate(60),
    }
    results = collect_records(
        evaluate_compression_rules(
            documents(spark, enumerate(texts_by_reason.values()))
        )
    )
    assert [(row["reason"], row["kept"]) for row in results] == [
        (reason, not reason) for reason in texts_by_reason
    ]


def test_keeps_high_quality_documents_that_pass_base_rules(spark, medium_dir):
    high_quality_df = read_table(spark, medium_dir, "labels").filter("quality = 1")
    results = collect_records(
        compression_verdicts(spark, medium_dir).join(high_quality_df, "doc_id")
    )
    assert len(results) > 300 and all(
        row["kept"] != row["base_failed"] for row in results
    )


def test_empty_input_returns_no_rows(no_documents):
    assert not collect_records(evaluate_compression_rules(no_documents))
