"""Tests for length pattern enumeration, histogram fitting and sequence packing."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.length_patterns import (
    fit_repeats,
    enumerate_full_patterns,
    plan_layouts,
)
from skyledger.llm.pattern_packing import assemble, pack
from skyledger.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_text,
    token_ids,
)


def split_token_chunks(text: str | None, capacity: int) -> list[tuple[int, list[int]]]:
    ids = [*token_ids(text), 0]
    return [
        (start, ids[start : start + capacity]) for start in range(0, len(ids), capacity)
    ]


def test_patterns_are_integer_partitions_of_capacity():
    expected = [
        [2, 2, 2],
        [3, 2, 1],
        [3, 3, 0],
        [4, 1, 1],
        [4, 2, 0],
        [5, 1, 0],
        [6, 0, 0],
    ]
    assert enumerate_full_patterns(6, 3).tolist() == expected


def test_fit_reproduces_histogram_generated_from_patterns():
    patterns = enumerate_full_patterns(40, 3)
    rng = np.random.default_rng(0)
    histogram = np.bincount(
        patterns[rng.integers(len(patterns), size=500)].ravel(), minlength=41
    )
    pattern_indices, repeats = fit_repeats(patterns, histogram)
    assert repeats.min() >= 0 and len(pattern_indices) <= 40
    assert np.allclose(
        np.bincount(patterns[pattern_indices].ravel(), np.repeat(repeats, 3), 41)[1:],
        histogram[1:],
        atol=0.01,
    )


def test_pattern_packing_beats_greedy_on_adversarial_input():
    # Best-fit decreasing needs 11,000 sequences for this histogram.
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert sum(layout.count for layout in plan_layouts(histogram)) == 9000


@pytest.mark.parametrize(
    "lengths, repeats, slack",
    [
        (
            np.random.default_rng(0).lognormal(6.3, 0.8, 50_000).astype(int) % 2048 + 1,
            1,
            1.003,
        ),
        (np.random.default_rng(1).integers(1, 2049, 5000), 10**8, 1.02),
        (np.random.default_rng(2).integers(1, 30, 5000), 1, 1.0),
        (np.array([1]), 10**10, 1.0),
        (np.array([1025]), 7, 2.0),
        (np.array([2048]), 3, 1.0),
        (np.array([], int), 1, 1.0),
    ],
)
def test_layouts_match_histogram_with_bounded_sequence_count(lengths, repeats, slack):
    histogram = np.bincount(lengths, minlength=2049) * repeats
    layouts = plan_layouts(histogram)
    packed_counts = np.zeros_like(histogram)
    for layout in layouts:
        assert 0 < layout.tokens <= 2048
        for length, chunks_per_sequence in layout.runs:
            packed_counts[length] += chunks_per_sequence * layout.count
    assert packed_counts.tolist() == histogram.tolist()
    assert sum(layout.count for layout in layouts) <= slack * math.ceil(
        lengths.sum() * repeats / 2048
    )


def test_sequences_contain_each_chunk_exactly_once(spark, many_tasks):
    rows = EDGE_CASE_DOCS + [
        (100 + n, generate_text(n, n % 25), None) for n in range(200)
    ]
    packed = pack(
        documents(spark, rows), get_tokenizer_path(queries.TOKENIZER), 0, capacity=64
    )
    sequences, actual = assemble(packed).collect(), []
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u2")
        assert len(ids) == row.n_tokens <= 64
        actual += zip(
            row.doc_ids,
            row.starts,
            (chunk_ids.tolist() for chunk_ids in np.split(ids, np.cumsum(row.lengths))),
        )
    expected = [
        (doc_id, *chunk)
        for doc_id, text, _ in rows
        for chunk in split_token_chunks(text, 64)
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))


def test_token_id_overflow_raises(spark):
    with pytest.raises(Exception, match="does not fit"):
        pack(
            documents(spark, EDGE_CASE_DOCS[:4]),
            get_tokenizer_path(queries.TOKENIZER),
            70_000,
        )


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble(
            pack(documents(spark, []), get_tokenizer_path(queries.TOKENIZER), 0)
        ).count()
        == 0
    )


def test_query_packs_chunks_contiguously(spark, feed):
    actual = queries.packed_pieces(spark, feed).collect()
    sequence_lengths = Counter()
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 2048
    )
    assert sorted(row[:5] for row in actual) == sorted(
        (
            row["doc_id"],
            start // 2048,
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        for row in pq.read_table(f"{feed}/documents.parquet").to_pylist()
        for start, ids in split_token_chunks(row["text"], 2048)
    )
