"""Tests for per-source targets, shard allocation and the mixed output."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from skyledger.llm import queries
from skyledger.llm.source_mix import (
    MixConfig,
    compute_capped_targets,
    mix,
    plan_mix,
    compute_shard_draws,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_text,
    split_words,
)

ROWS = EDGE_CASE_DOCS + [
    (100 + n, generate_text(n, 5 + n % 40), ["a", "a", "a", "b", "c", None][n % 6])
    for n in range(600)
]
RECIPE = MixConfig(
    {"a": 1, "b": 1, "c": 9, None: 1, "Z": 1}, share=0.6, block_words=50, min_shards=8
)


def test_redistributes_excess_until_no_source_exceeds_cap():
    targets = compute_capped_targets(
        np.array([10, 100, 1000, 0, 90]), np.array([3.0, 3, 1, 2, 0]), 1200, 3
    )
    assert targets.tolist() == [30, 300, 870, 0, 0]


def test_shard_draws_are_balanced_disjoint_and_sum_to_quotas():
    quotas = np.array([1000, 0, 7, 333, 10**8])
    offsets, counts = map(
        np.array,
        zip(*(compute_shard_draws(quotas, 13, shard, seed=5) for shard in range(13))),
    )
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_draws_match_hypergeometric_mean_and_variance():
    counts = [
        compute_shard_draws(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.5)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_each_source_is_within_half_a_document_of_target(spark, many_tasks):
    rows_by_source = defaultdict(list)
    for row in plan_mix(documents(spark, ROWS), RECIPE).collect():
        rows_by_source[row.source].append(row)
    assert (
        rows_by_source["c"][0].target == 3 * rows_by_source["c"][0].source_size
        and rows_by_source["é"][0].target == 0
    )
    for source, rows in rows_by_source.items():
        sizes = [
            len(split_words(text))
            for _, text, doc_source in ROWS
            if doc_source == source
        ]
        assert sorted(row.size for row in rows if row.epoch == 0) == sorted(sizes)
        sampled_rows = [row for row in rows if row.shard is not None]
        assert (
            abs(sum(row.size for row in sampled_rows) - rows[0].target)
            <= max(sizes) / 2
        )
        counts = Counter(row.row_id for row in sampled_rows)
        assert (
            np.ptp([counts[row.row_id] for row in rows if row.size]) <= 1
            and max(counts.values(), default=0) <= 3
        )


def test_mixed_rows_match_plan_regardless_of_partitioning(spark):
    docs_df = documents(spark, ROWS).withColumn("tags", create_map(lit("k"), "source"))
    planned_rows = (
        plan_mix(docs_df, RECIPE)
        .dropna(subset="shard")
        .select("doc_id", "source", "shard")
        .collect()
    )
    mixed_df = mix(docs_df.repartition(5, "text"), RECIPE, shard_column="shard")
    assert mixed_df.columns == [*docs_df.columns, "shard"]
    rows = mixed_df.select("doc_id", "source", "shard").collect()
    assert sorted_rows(rows) == sorted_rows(planned_rows)
    assert (
        sum(row.shard != next_row.shard for row, next_row in zip(rows, rows[1:])) == 7
    )
    assert (
        sum(row.source != next_row.source for row, next_row in zip(rows, rows[1:]))
        > len(rows) / 2
    )


def test_empty_input_returns_no_rows(spark):
    assert mix(documents(spark, []), RECIPE).count() == 0


def test_query_assigns_source_weights_round_robin(spark, feed):
    rows = queries.mixed_sources(spark, feed).collect()
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == spark.read.parquet(f"{feed}/documents.parquet").count()
    )
    targets = [
        target for _, target in sorted({(row.source, row.target) for row in rows})
    ]
    assert sum(targets) == pytest.approx(sum(row.size for row in rows))
    assert targets[:4] == pytest.approx(
        [targets[0] * weight for weight in (1, 2, 3, 1)]
    )
    assert sum(row.taken for row in rows) == pytest.approx(sum(targets), rel=0.02)
