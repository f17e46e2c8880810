"""Test that each corpus pipeline stage removes exactly the expected content."""

from tokenizers import Tokenizer

import corpus_pipeline
from pacemill.llm.tables import materialize
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    collect_records,
)
from tests.made_up import make_df


def write_inputs(docs_df, benchmark_rows: list[tuple], data_dir) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_df(
        docs_df.sparkSession, "item_id bigint, text string", benchmark_rows
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path, vocabulary):
    passage = generate_text(100, 60)
    question = generate_text(101, 25)
    texts = {
        **{n: generate_text(n, 200) for n in range(6)},
        10: "12 + 34",
        20: generate_text(0, 200),
        21: edited(generate_text(1, 200), 100),
        30: f"{generate_text(30, 90)} {passage} {generate_text(31, 90)}",
        31: f"{generate_text(32, 90)} {passage} {generate_text(33, 90)}",
        32: f"{generate_text(2, 200)}\n{generate_text(3, 200)}",
        40: f"{generate_text(40, 90)} {question} {generate_text(41, 90)}",
    }
    docs_df = documents(
        spark, [(*row, "en", "web") for row in texts.items()] + make_edge_case_rows()
    )
    data_dir = write_inputs(docs_df, [(1, question), (None, None)], tmp_path)

    input_dtypes, remaining_ids = docs_df.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10}, {20, 21}, {32}, {40}]
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        docs_by_id = {row["doc_id"]: row for row in collect_records(docs_df)}
        assert (
            docs_df.dtypes == input_dtypes
            and docs_by_id.keys() & texts.keys() == remaining_ids
        )

    texts[31] = texts[31].replace(passage, "")
    assert all(
        (docs_by_id[n]["text"], docs_by_id[n]["n_chars"]) == (texts[n], len(texts[n]))
        for n in remaining_ids
    )
    assert {908, 950} <= docs_by_id.keys() and not {
        None,
        900,
        901,
        2**63 - 1,
    } & docs_by_id.keys()
    assert docs_df.count() == len(docs_by_id) and all(
        row["kept"] == "extra" for row in docs_by_id.values()
    )

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    pieces = collect_records(corpus_pipeline.pack(spark, docs_df, data_dir))
    token_counts = {row["doc_id"]: row["doc_tokens"] for row in pieces}
    assert (
        token_counts.keys() == docs_by_id.keys()
        and token_counts[31] == len(tokenizer.encode(texts[31])) + 1
    )
    assert sum(row["length"] for row in pieces) == sum(token_counts.values())


def test_empty_input_returns_no_pieces(spark, tmp_path, no_documents):
    assert not collect_records(
        corpus_pipeline.run(spark, write_inputs(no_documents, [], tmp_path))
    )
