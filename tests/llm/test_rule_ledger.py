"""Tests for quality rule metrics, policies and ablations."""

import random
from collections import Counter

import pytest

from skyledger.llm import queries, sql
from skyledger.llm.rule_ledger import (
    CURRENT,
    POLICIES,
    Rule,
    compute_ablations,
    apply_policy,
    build_rule_results,
    filter_documents,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_text,
    uses_python_udf,
    split_words,
)

CLEAN_TEXT = generate_text(1, 90)
FAILING_TEXT_BY_RULE = {
    Rule.TOO_SHORT: "Just five words are here.",
    Rule.REPEATED_WINDOWS: f"{CLEAN_TEXT} {CLEAN_TEXT[:150]}.",
    Rule.WORD_LENGTH: " ".join(word * 4 for word in CLEAN_TEXT.split()),
    Rule.SYMBOLS: CLEAN_TEXT.replace(" ", "# "),
    Rule.DUPLICATE_LINES: "\nMenu.\nHome.\nBack.\n".join(
        generate_text(seed, 9) for seed in range(6)
    ),
    Rule.FEW_LETTERS: " ".join(str(1000 + number) for number in range(40)) + ".",
    Rule.SHOUTING: CLEAN_TEXT.upper(),
    Rule.STUTTERING: " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    Rule.INSULTS: f"You Stupid, stupid (idiot)! {CLEAN_TEXT}",
    Rule.UNFINISHED_LINES: CLEAN_TEXT.replace(". ", "\n"),
}


def compute_base_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_indices = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        (0, CLEAN_TEXT, None),
        *((int(rule), text, None) for rule, text in FAILING_TEXT_BY_RULE.items()),
    ]
    rows.append((int(Rule.TOO_SHORT | Rule.SHOUTING), "STOP THAT NOW.", None))
    return build_rule_results(documents(spark, rows)).checkpoint()


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", " ", " ", "\n", "\r\n", "a b a b a ", "#", "😀", "\u00a0"]
    rows = EDGE_CASE_DOCS + [
        (100 + n, "".join(rng.choices(fragments, k=n)), None) for n in range(120)
    ]
    results_df = build_rule_results(documents(spark, rows))
    assert not uses_python_udf(results_df)
    assert sorted_rows(row[:6] for row in results_df.collect()) == sorted_rows(
        (doc_id, *compute_base_metrics(text)) for doc_id, text, _ in rows
    )


def test_each_rule_sets_its_own_bit(ledger):
    assert [
        (row.doc_id, row.failed) for row in ledger.collect() if row.failed != row.doc_id
    ] == []


def test_policies_reuse_same_rule_results(ledger):
    assert [
        apply_policy(ledger, policy).filter("kept").count() for policy in POLICIES
    ] == [9, 5, 2]


def test_ablations_match_toggling_each_rule(ledger):
    results = ledger.collect()
    masks = {policy.version: policy.enforced for policy in POLICIES}
    ablations = compute_ablations(ledger).collect()
    assert len(ablations) == len(POLICIES) * len(Rule)
    for row in ablations:
        mask, rule = masks[row.policy], Rule[row.rule]
        flipped = [
            result
            for result in results
            if bool(result.failed & mask) != bool(result.failed & (mask ^ rule))
        ]
        assert (row.decided_docs, row.decided_words) == (
            len(flipped),
            sum(result.n_words for result in flipped),
        )
        assert row.kept_docs == sum(not result.failed & mask for result in results)
        assert (row.enforced, row.always_with) == (rule in mask, rule)


def test_filter_documents_returns_rows_passing_policy(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    filtered_df = filter_documents(docs_df, CURRENT)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [7, 9, 9, 10, 10, None, -(2**63), 2**63 - 1]
    )


def test_empty_input_returns_no_rows(spark):
    results_df = build_rule_results(documents(spark, []))
    assert results_df.count() == compute_ablations(results_df).count() == 0


def test_query_matches_sql(spark, feed):
    assert_same_rows(
        queries.rule_verdicts(spark, feed),
        run_sql(feed, sql.RULE_VERDICTS, ["documents"]),
    )
