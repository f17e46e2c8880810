"""Test near-duplicate grouping and its underlying steps against brute-force pairwise comparison."""

from collections import Counter
from random import Random

from pyspark.sql.functions import col, from_json, lit

from pacemill.llm import collisions, linking
from pacemill.llm.collisions import postings
from pacemill.llm.components import connected_components
from pacemill.llm.near_duplicates import MinHashConfig, find_near_duplicate_groups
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
    shingles,
)
from tests.made_up import make_df


def test_groups_match_brute_force(spark):
    rng = Random(2)
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    rows = [
        *[(n, edited(base_text, *rng.sample(range(150), n % 7))) for n in range(70)],
        *[(100 + n, " ".join(chain_words[10 * n : 10 * n + 100])) for n in range(25)],
        *[
            (200 + n, f"{generate_text(3, 60)} {generate_text(200 + n, n)}")
            for n in range(40)
        ],
        (300, generate_text(4, 79)),
        (301, generate_text(4, 104)),
        (302, generate_text(5, 79)),
        (303, generate_text(5, 105)),
        (304, "ONE\n"),
        (305, "é"),
        (306, "É"),
        (307, ""),
        (990, LONG_TEXT[2000:]),
        *make_edge_case_rows(),
    ]
    shingles_by_id = {
        doc_id: shingles(text) for doc_id, text in get_texts_by_id(rows).items()
    }
    roots = brute_force_components(
        shingles_by_id, lambda a, b: a and 7 * len(a & b) >= 3 * (len(a) + len(b))
    )
    assert [roots[n] for n in (124, 301, 303, 306, 904, 990)] == [
        100,
        300,
        303,
        306,
        304,
        908,
    ]
    assert_rows(
        find_near_duplicate_groups(documents(spark, rows)),
        [
            (doc_id, len(shingles_by_id[doc_id]), root, doc_id == root)
            for doc_id, root in roots.items()
        ],
    )


def test_empty_input_returns_no_rows(no_documents):
    assert not collect_records(find_near_duplicate_groups(no_documents))


def test_lower_miss_chance_requires_fewer_matches():
    assert [
        MinHashConfig(miss_chance=probability).min_matches
        for probability in (1e-6, 0.5)
    ] == [71, 96]


def test_clustering_finds_edges_between_non_leader_nodes(spark, monkeypatch):
    monkeypatch.setattr(linking, "MEMBERS_PER_BLOCK", 7)
    rng = Random(4)
    shingles_by_node = {
        node: set(rng.sample(range(13), rng.randint(5, 8))) for node in range(60)
    }
    rows = [
        (node, str(sorted(shingle_set)))
        for node, shingle_set in shingles_by_node.items()
    ]
    shingles_col = from_json("own", "array<long>").alias("shingles")
    shingles_df = make_df(spark, "node bigint, own string", rows).select(
        "node", shingles_col
    )
    nodes_df = shingles_df.select(
        "node", lit([1]).alias("keys"), col("node").alias("centrality")
    )
    expected = [
        (node, root)
        for node, root in brute_force_components(shingles_by_node).items()
        if node != root
    ]
    assert len({root for _, root in expected}) > 3
    assert_rows(
        linking.cluster_similar_nodes(
            nodes_df, shingles_df, linking.JaccardThreshold()
        ),
        expected,
    )


def test_connected_components_merge_across_tasks(spark):
    rng = Random(5)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, n) for n in range(100, 140)],
        (7, 7),
        (900, 900),
    ]
    rng.shuffle(edges)
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges * 2), edges_per_task=45
    )
    expected = [(n, -40) for n in range(-39, 40)] + [
        (n, 100) for n in (*range(101, 140), 500)
    ]
    assert_rows(components_df, expected)


def test_collisions_are_found_within_and_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(collisions, "POSTINGS_PER_BLOCK", 20)
    rng = Random(6)
    rows = [
        (rng.randrange(-400, 400) if n % 3 else 0, rng.randrange(30), n)
        for n in range(600)
    ]
    df = make_df(spark, "key bigint, doc_id bigint, place bigint", rows)

    def emit_postings(batches):
        for chunk in (
            batch[start : start + 10]
            for batch in batches
            for start in range(0, len(batch), 10)
        ):
            yield postings(*(column.to_numpy() for column in chunk.columns))

    key_counts = Counter(key for key, _, _ in rows)
    min_doc_id_by_key = {key: doc_id for key, doc_id, _ in sorted(rows, reverse=True)}
    assert_rows(
        collisions.find_collisions(df, emit_postings, 600),
        [row for row in rows if key_counts[row[0]] > 1],
    )
    later_df = collisions.find_collisions(df, emit_postings, 600, later_only=True)
    assert_rows(later_df, [row for row in rows if row[1] > min_doc_id_by_key[row[0]]])
