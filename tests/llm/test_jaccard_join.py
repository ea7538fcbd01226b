"""Tests that the Jaccard join matches a brute-force all-pairs comparison regardless of partitioning."""

import random
from itertools import combinations

import pytest

from skyledger.llm import queries, shingles, sql
from skyledger.llm.components import find_component_roots
from skyledger.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_classes,
)
from skyledger.operators import joins
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    split_lowercase_words,
    generate_text,
)


def brute_force_jaccard_join(rows) -> list[tuple]:
    shingle_sets = []
    for _, text, _ in rows:
        words = split_lowercase_words(text)
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    ids = [row[0] for row in rows]
    min_ids = [
        min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        )
        for component in components
    ]
    return list(zip(ids, map(len, shingle_sets), min_ids, link_counts))


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "typo", f"new{rng.random()}"]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled():
    """Return input and expected rows: near-threshold clusters, a chain, duplicates, shared passages, ties and edge cases."""
    rng = random.Random(1)
    chain = generate_text(30, 400).split()
    footer = generate_text(31, 60)
    texts = [
        apply_random_edits(generate_text(20, 90).split(), rng.randrange(5), rng)
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(seed, 150).split(), rng.randrange(6), rng)
        for seed in range(21, 27)
        for _ in range(5)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(100 + length, length)} {footer}" for length in range(0, 40)
    ]
    texts += [generate_text(40, 30).upper()] * 20 + [
        generate_text(40, 30),
        generate_text(41, 44),
        generate_text(41, 54),
        generate_text(42, 43),
        generate_text(42, 54),
    ]
    rng.shuffle(texts)
    rows = (
        EDGE_CASE_DOCS
        + [(100 + index, text, "a") for index, text in enumerate(texts)]
        + [(99, generate_text(7, 29_000), "a")]
    )
    return rows, brute_force_jaccard_join(rows)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(max_holders=1, block_sets=16),
        SimilarityConfig(max_holders=4),
    ],
)
def test_classes_and_link_counts_match_brute_force(spark, tangled, similarity):
    rows, expected = tangled
    assert sorted_rows(
        similarity_classes(documents(spark, rows), similarity).collect()
    ) == sorted_rows(expected)


def test_components_are_exact_when_connected_blocks_are_not_compared(spark, tangled):
    rows, expected = tangled
    actual = similarity_classes(
        documents(spark, rows),
        SimilarityConfig(max_holders=2, block_sets=8),
        count_links=False,
    )
    assert sorted_rows(actual.collect()) == sorted_rows(row[:3] for row in expected)


def test_shard_overflow_does_not_change_index(spark, settings, tangled, monkeypatch):
    def build_index() -> tuple[list, set]:
        rows = shingles.find_shared_shingles(
            documents(spark, tangled[0]).repartition(6), 5, 4, 2
        ).collect()
        frequent = {
            (row.set_id, item)
            for row in rows
            if row.set_id is not None
            for item in row["items"]
        }
        return sorted(row["items"] for row in rows if row.set_id is None), frequent

    expected = build_index()
    monkeypatch.setattr(shingles, "SHARD_POSTINGS", 100)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    assert build_index() == expected


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_deduplication_keeps_one_row_per_component(
    spark, settings, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "_BROADCAST_KEYS", broadcast_keys)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = documents(
        spark,
        [
            *EDGE_CASE_DOCS,
            (None, generate_text(10, 49), "a"),
            (20, generate_text(12, 31), "a"),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        EDGE_CASE_DOCS[index] for index in (0, 1, 2, 3, 5, 6, 7, 8, 10, 11, 13, 14)
    ] + [(20, generate_text(12, 31), "a")]
    assert sorted_rows(row[:3] for row in deduplicated.collect()) == sorted_rows(
        expected
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated = drop_near_duplicates(
        documents(
            spark,
            [(doc_id, generate_text(doc_id // 2, 30), "a") for doc_id in range(8)],
        )
    )
    assert (
        "Exchange hashpartitioning"
        not in deduplicated._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2, 4, 6]


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).count() == 0


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (70, 71), (72, 72)], "a long, b long"
    )
    assert dict(find_component_roots(edges).collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | {71: 70}


def test_query_matches_sql(spark, feed):
    expected = run_sql(feed, sql.NEAR_DUPLICATE_CLASSES, ["documents"])
    assert_same_rows(queries.near_duplicate_classes(spark, feed), expected)
