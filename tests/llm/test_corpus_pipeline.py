"""Tests for the pipeline from raw documents to packed sequences. The credential is a fake test value."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from skyledger.storage.scratch import materialise_to_parquet
from tests.llm.corpus import EDGE_CASE_DOCS, documents, generate_text, token_ids

CLEAN_DOCS = [(100 + n, generate_text(100 + n, 80), "abc"[n % 3]) for n in range(60)]
INJECTED_DOCS = [
    (200, "buy now " * 50, "a"),
    (201, CLEAN_DOCS[0][1], "b"),
    (202, f"{CLEAN_DOCS[1][1]} postscript", "c"),
    (203, f"{generate_text(203, 80)} password=k8Zq3wXv7 end.", "c"),
]


def run_pipeline_stages(spark, rows, output_dir):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise_to_parquet(
            stage(spark, docs, "unused"), str(output_dir / name)
        )
        results[name] = docs.collect()
    return results


def test_every_stage_takes_effect(spark, tmp_path):
    filtered, deduplicated, redacted, mixed, packed = run_pipeline_stages(
        spark, EDGE_CASE_DOCS + CLEAN_DOCS + INJECTED_DOCS, tmp_path
    ).values()
    retained_ids = {*range(100, 160), 7, 9, 10, None, -(2**63), 203}
    assert {row.doc_id for row in filtered} == retained_ids | {201, 202, 2**63 - 1}
    assert (
        Counter(row.doc_id for row in deduplicated)
        == Counter(row.doc_id for row in redacted)
        == Counter([*retained_ids, 10])
    )

    assert {row.text for row in redacted} - {row.text for row in deduplicated} == {
        f"{generate_text(203, 80)} password=[SECRET] end."
    }
    assert all(row.n_chars == len(row.text) for row in redacted)

    sample_counts = Counter(map(tuple, mixed))
    assert (
        set(sample_counts) < set(map(tuple, redacted))
        and max(sample_counts.values()) == 3
    )

    token_counts = Counter(
        token for row in packed for token in np.frombuffer(row.ids, "<u2").tolist()
    )
    assert token_counts == Counter(
        token for row in mixed for token in [*token_ids(row.text), 0]
    )


def test_every_stage_handles_empty_input(spark, tmp_path):
    assert not any(run_pipeline_stages(spark, [], tmp_path).values())


def test_run_packs_sequences_near_capacity(spark, feed):
    sequence_lengths = [
        row.n_tokens for row in corpus_pipeline.run(spark, feed).collect()
    ]
    assert max(sequence_lengths) == 2048 and np.mean(sequence_lengths) == pytest.approx(
        2048, rel=0.02
    )
