"""Tests for I-Match lexicons, fingerprints and fingerprint similarity."""

import math
from collections import Counter

import pytest
import regex
from pyspark.sql.functions import avg, col

from skyledger.llm import imatch
from skyledger.llm.imatch import (
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_text,
    uses_python_udf,
)

ROWS = EDGE_CASE_DOCS + [
    (100 + n, f"the {generate_text(n, 150, 3000)} of serial{n}", None)
    for n in range(200)
]
IDF_RANGE = (math.log(2), math.log(80))


def extract_terms(text: str | None) -> set[str]:
    return set(regex.findall(imatch.TERM, (text or "").lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, ROWS), IDF_RANGE)


def test_first_signatures_match_iff_terms_in_idf_range_match(spark, lexicon):
    doc_freqs = Counter(term for _, text, _ in ROWS for term in extract_terms(text))
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if IDF_RANGE[0] <= math.log(len(ROWS) / count) <= IDF_RANGE[1]
    }
    assert lexicon.size == len(lexicon_terms) and "the" not in lexicon_terms

    base = generate_text(3, 150, 3000)
    variants = [
        base,
        base.upper(),
        " ".join(sorted(base.split()) * 2),
        f"the typo, {base}",
        base[: len(base) // 2],
    ]
    rows = [*ROWS, *((0, text, None) for text in variants)]
    fingerprints = compute_fingerprints(
        documents(spark, rows), lexicon, keep=["doc_id", "text"]
    )
    assert not uses_python_udf(fingerprints)
    actual = fingerprints.collect()
    assert sorted_rows(row[:3] for row in actual) == sorted_rows(
        (doc_id, text, len(extract_terms(text) & lexicon_terms))
        for doc_id, text, _ in rows
    )
    pairs = {
        (
            frozenset(extract_terms(row.text) & lexicon_terms) or row.text or "",
            row.fingerprint.split("-")[0],
        )
        for row in actual
    }
    assert len(pairs) == len(dict(pairs)) == len({signature for _, signature in pairs})


def test_similarity_decreases_with_edit_size(spark, lexicon):
    rows = [
        (
            seed,
            f"{generate_text(seed, 150 - n_changed, 3000)} {generate_text(seed + 900, n_changed, 3000)}",
            str(n_changed),
        )
        for seed in range(40)
        for n_changed in (0, 1, 10, 75, 150)
    ]
    fingerprints = compute_fingerprints(
        documents(spark, rows), lexicon, keep=["doc_id", "source"]
    )
    originals = fingerprints.filter(col("source") == "0").select(
        "doc_id", col("fingerprint").alias("original")
    )
    avg_similarity = avg(fingerprint_similarity(col("fingerprint"), col("original")))
    means = dict(
        fingerprints.join(originals, "doc_id")
        .groupBy("source")
        .agg(avg_similarity)
        .collect()
    )
    assert 1 == means["0"] > means["1"] > 0.6 > means["10"] > means["75"] > means["150"]
    assert means["150"] < 0.01


def test_fingerprints_match_with_and_without_broadcast(
    spark, lexicon, settings, monkeypatch
):
    docs = documents(spark, ROWS)
    expected = sorted_rows(compute_fingerprints(docs, lexicon).collect())
    monkeypatch.setattr(imatch, "_BROADCAST_TERMS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert sorted_rows(compute_fingerprints(docs, lexicon).collect()) == expected


def test_duplicates_across_partitions_are_preserved_with_same_fingerprint(
    spark, lexicon
):
    single_result = compute_fingerprints(documents(spark, ROWS[-1:]), lexicon).collect()
    assert (
        compute_fingerprints(
            documents(spark, ROWS[-1:] * 3000).repartition(7), lexicon
        ).collect()
        == single_result * 3000
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert compute_fingerprints(docs, build_lexicon(docs)).count() == 0
