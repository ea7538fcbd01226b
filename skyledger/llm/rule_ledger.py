"""Rule-based quality filtering: compute text metrics once, store a bitmask of failed rules, and apply policies later.

Text is only read when the rules are evaluated. The results form a narrow table that ``write_rule_results`` persists.
Policies are named, versioned sets of enforced rules, so applying one is a bitwise AND, and the impact of any rule or
policy change is an aggregation over the bitmask. Only built-in Spark expressions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import IntFlag

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    btrim,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.text import WORD_PATTERN, text_or_empty, words
from skyledger.storage.scratch import materialise_to_parquet

# Word n-gram size used to measure repetition.
WINDOW = 5

SYMBOLS = "[#*$%&|<>]"

# Common English insults. Other abusive terms and languages are left to the quality classifier.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)


class Rule(IntFlag):
    """Bit flag for each rule. Persisted results depend on these values, so a new or changed rule needs a new bit."""

    TOO_SHORT = 1 << 0
    REPEATED_WINDOWS = 1 << 1
    WORD_LENGTH = 1 << 2
    SYMBOLS = 1 << 3
    DUPLICATE_LINES = 1 << 4
    FEW_LETTERS = 1 << 5
    SHOUTING = 1 << 6
    STUTTERING = 1 << 7
    INSULTS = 1 << 8
    UNFINISHED_LINES = 1 << 9


@dataclass(frozen=True)
class Policy:
    """A versioned filter policy that keeps documents passing all ``enforced`` rules."""

    version: str
    enforced: Rule

    def keeps(self, failure_mask: Column) -> Column:
        """Return a boolean column that is true where no enforced rule is set in ``failure_mask``."""
        return failure_mask.bitwiseAND(int(self.enforced)) == 0


MINIMAL = Policy("v1", Rule.TOO_SHORT | Rule.REPEATED_WINDOWS)
WELL_FORMED = Policy(
    "v2",
    MINIMAL.enforced
    | Rule.WORD_LENGTH
    | Rule.SYMBOLS
    | Rule.DUPLICATE_LINES
    | Rule.FEW_LETTERS,
)
CURRENT = Policy(
    "v3", WELL_FORMED.enforced | Rule.SHOUTING | Rule.STUTTERING | Rule.INSULTS
)
POLICIES = (MINIMAL, WELL_FORMED, CURRENT)


def build_rule_results(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, text metrics and ``failed``, the bitmask of rules that it fails.

    ====================  ============================================================================
    ``n_words``           runs of characters other than ASCII whitespace
    ``word_chars``        code points in those words
    ``n_symbols``         characters matching ``SYMBOLS``
    ``n_dup_lines``       non-blank lines that duplicate an earlier line
    ``n_repeat_words``    words covered by a repeated 5-gram, including its first occurrence
    ``n_lines``           non-blank lines
    ``n_open_lines``      non-blank lines without terminal punctuation
    ``n_letters``         Unicode letters and marks in any script
    ``n_capitals``        uppercase letters
    ``n_stutters``        words identical to the previous word
    ``n_insults``         words in ``INSULTS``, matched case-insensitively
    ====================  ============================================================================

    Null or empty text has all-zero metrics and fails only ``TOO_SHORT``. No shuffle is required.
    """
    return docs.select("doc_id", inline(array(_evaluate_rules(text_or_empty()))))


def write_rule_results(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the documents' rule results to a new Parquet directory and return a DataFrame that reads from it."""
    return materialise_to_parquet(build_rule_results(docs), output_dir)


def apply_policy(rule_results: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version to the rule results."""
    return rule_results.withColumns(
        {"kept": policy.keeps(col("failed")), "policy": lit(policy.version)}
    )


def filter_documents(docs: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Rules are evaluated inline to avoid a join."""
    return docs.filter(policy.keeps(_evaluate_rules(text_or_empty())["failed"]))


def compute_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule under each policy, using only the rule results.

    Returns one row per ``policy`` and ``rule``: whether the rule is ``enforced``, its ``failing_docs``, the policy's
    ``kept_docs``, and the ``decided_docs`` and ``decided_words`` whose outcome would change if only this rule were
    toggled. ``always_with`` is the bitwise AND of the failing documents' bitmasks, which reveals redundant rules; it
    is null if no document fails.
    """
    counts_by_mask = rule_results.groupBy("failed").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rule_pairs = [
        struct(*map(lit, (policy.version, rule.name, int(policy.enforced), int(rule))))
        for policy in policies
        for rule in Rule
    ]
    failure_mask = col("failed")
    policy_mask = col("mask")
    rule_bit = col("bit")
    fails_rule = failure_mask.bitwiseAND(rule_bit) != 0
    is_sole_failure = (
        failure_mask.bitwiseAND(policy_mask.bitwiseOR(rule_bit)) == rule_bit
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        counts_by_mask.select(
            "*",
            inline(array(*policy_rule_pairs)).alias("policy", "rule", "mask", "bit"),
        )
        .groupBy(
            "policy", "rule", (policy_mask.bitwiseAND(rule_bit) != 0).alias("enforced")
        )
        .agg(
            sum_if("docs", fails_rule).alias("failing_docs"),
            sum_if("docs", failure_mask.bitwiseAND(policy_mask) == 0).alias(
                "kept_docs"
            ),
            sum_if("docs", is_sole_failure).alias("decided_docs"),
            sum_if("words", is_sole_failure).alias("decided_words"),
            bit_and(when(fails_rule, failure_mask)).alias("always_with"),
        )
    )


def _failure_bits(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    failure_conditions = {
        Rule.TOO_SHORT: n_words < 10,
        Rule.REPEATED_WINDOWS: 100 * metrics["n_repeat_words"] > 20 * n_words,
        Rule.WORD_LENGTH: (word_chars < 2 * n_words) | (word_chars > 15 * n_words),
        Rule.SYMBOLS: 100 * metrics["n_symbols"] > 10 * n_words,
        Rule.DUPLICATE_LINES: 100 * metrics["n_dup_lines"] > 50 * metrics["n_lines"],
        Rule.FEW_LETTERS: 100 * metrics["n_letters"] < 50 * word_chars,
        Rule.SHOUTING: 100 * metrics["n_capitals"] > 50 * metrics["n_letters"],
        Rule.STUTTERING: 100 * metrics["n_stutters"] > 30 * n_words,
        Rule.INSULTS: (metrics["n_insults"] >= 2)
        & (100 * metrics["n_insults"] >= n_words),
        Rule.UNFINISHED_LINES: 100 * metrics["n_open_lines"] > 80 * metrics["n_lines"],
    }
    return sum(
        when(condition, int(rule)).otherwise(0)
        for rule, condition in failure_conditions.items()
    ).cast("long")


def _evaluate_rules(text: Column) -> Column:
    """Return a struct of the text metrics and the ``failed`` bitmask."""
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = _evaluate_once(
        words(text),
        lambda bound_words: _evaluate_once(
            lines,
            lambda bound_lines: _compute_text_metrics(text, bound_words, bound_lines),
        ),
    )
    return _evaluate_once(
        metrics,
        lambda bound_metrics: bound_metrics.withField(
            "failed", _failure_bits(bound_metrics)
        ),
    )


def _compute_text_metrics(text: Column, text_words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    word_chars = length(array_join(text_words, ""))
    normalised_words = transform(
        text_words, lambda word: lower(btrim(word, lit(".,;:!?\"'()")))
    )
    counts = {
        "n_words": size(text_words),
        "word_chars": word_chars,
        "n_symbols": count_matches(SYMBOLS),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(text_words),
        "n_lines": size(lines),
        "n_open_lines": size(F.filter(lines, lambda line: ~_ends_sentence(line))),
        "n_letters": word_chars - count_matches(r"[^\x20\x09-\x0D\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_stutters": size(
            F.filter(text_words, lambda word, i: word == get(text_words, i - 1))
        ),
        "n_insults": size(F.filter(normalised_words, lambda word: word.isin(*INSULTS))),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_sentence(line: Column) -> Column:
    return right(rtrim(line, lit(" \t\r")), lit(1)).isin(*".!?\"'”»)。")


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts have no repeated n-grams, which a cheap hash check confirms. For the rest, the n-grams themselves are
    sorted so that duplicates are adjacent.
    """
    n_ngrams = size(text_words) - (WINDOW - 1)
    starts = sequence(lit(0), n_ngrams - 1)

    def get_ngram_items(items: Column, start: Column) -> list[Column]:
        return [get(items, start + offset) for offset in range(WINDOW)]

    def hash_ngrams(word_hashes: Column) -> Column:
        return transform(
            starts, lambda start: xxhash64(*get_ngram_items(word_hashes, start))
        )

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram_items(text_words, start)).alias("words"),
            start.alias("start"),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, i - 1)["words"], get(ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, i: least(lit(WINDOW), start - get(duplicate_starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngram_hashes = _evaluate_once(
        transform(text_words, lambda word: xxhash64(word)), hash_ngrams
    )
    exact_count = _evaluate_once(
        _evaluate_once(
            sort_array(transform(starts, build_ngram)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(ngram_hashes)) == n_ngrams, 0)
        .otherwise(exact_count)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row.

    Spark otherwise inlines a column expression at every use, even inside a lambda that runs for every word.
    """
    return get(transform(array(value), lambda bound: func(bound)), 0)
