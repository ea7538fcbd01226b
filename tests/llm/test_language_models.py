"""Tests for the context-mixing model and the unigram baseline."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import context_mixing, queries
from skyledger.llm.bit_mixer import (
    Context,
    Slots,
    Texts,
    grams_to_cells,
    compute_code_lengths,
    counts_to_log_odds,
    build_initial_state,
    cells_to_slots,
)
from skyledger.llm.context_counts import count_slots
from skyledger.llm.unigram import count_tokens, unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    split_lowercase_words,
    generate_text,
)

CONTEXTS = (Context(1, 12), Context(2, 12), Context(4, 14))
TRAINING_DOCS = [(100 + n, generate_text(n, 200, 300), None) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.train(documents(spark, TRAINING_DOCS), CONTEXTS)


def bits(
    model: context_mixing.MixingModel,
    texts: list[str | bytes],
    state: np.ndarray | None = None,
) -> np.ndarray:
    prepared = Texts.of(pa.array(texts, pa.binary()).view(pa.string()))
    return compute_code_lengths(
        prepared,
        model.contexts,
        model.evidence.value,
        model.state if state is None else state,
    )[0]


def test_next_byte_probabilities_sum_to_one(model):
    prefix = np.frombuffer(bytes(7) + generate_text(1000, 30, 300).encode(), np.uint8)
    data = np.column_stack(
        [np.tile(prefix, (256, 1)), np.arange(256, dtype=np.uint8)]
    ).ravel()
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts = np.arange(256) * (len(prefix) + 1)
    prefix_bits, extended_bits = (
        compute_code_lengths(
            Texts(windows, starts, np.full(256, length)),
            CONTEXTS,
            model.evidence.value,
            model.state,
        )[0]
        for length in (len(prefix) - 7, len(prefix) - 6)
    )
    assert np.exp2(prefix_bits - extended_bits).sum() == pytest.approx(1, abs=1e-3)


def test_unseen_in_domain_text_compresses_better_than_shuffled_text(model):
    text = generate_text(1000, 300, 300)
    in_domain, shuffled = bits(
        model, [text, "".join(random.Random(0).sample(text, len(text)))]
    ) / len(text)
    assert in_domain < 1.6 and shuffled > 4


def test_mixer_learns_from_corpus_and_adapts_online(model):
    assert bits(model, [generate_text(1000, 8, 300)]) < bits(
        model, [generate_text(1000, 8, 300)], build_initial_state(len(CONTEXTS))
    )
    short_bits, long_bits = bits(
        model, ["quite foreign syllables " * repeats for repeats in (10, 100)]
    )
    assert long_bits < 9.5 * short_bits


def test_score_is_independent_of_other_rows_case_and_whitespace(spark, model):
    actual = context_mixing.score(documents(spark, EDGE_CASE_DOCS), model).collect()
    for row, (_, text, _) in zip(actual, EDGE_CASE_DOCS):
        normalised = "".join(f"{word} " for word in split_lowercase_words(text))
        assert row.score == pytest.approx(
            -bits(model, [normalised])[0] * math.log10(2), rel=1e-4
        )
        assert row.bits_per_byte == pytest.approx(
            -row.score / math.log10(2) / (len(normalised.encode()) + 1)
        )


def test_untrained_model_uses_eight_bits_per_byte(spark):
    empty_docs = documents(spark, [])
    model = context_mixing.train(empty_docs, CONTEXTS)
    assert bits(model, ["", "two words"]) == pytest.approx([8, 88], rel=1e-4)
    assert context_mixing.score(empty_docs, model).count() == 0


def test_unseen_contexts_do_not_collide_with_trained_contexts(spark):
    # Synthetic random letters produce far more contexts than fit in the in-memory table.
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=50_000))
    saturated_model = context_mixing.train(
        documents(spark, [(1, noise, None)]), [Context(6, 12)]
    )
    digits = "".join(random.Random(1).choices("0123456789", k=300))
    docs = documents(spark, [(1, digits[:100], None), (2, digits, None)])
    short_row, long_row = sorted(context_mixing.score(docs, saturated_model).collect())
    assert (short_row.score - long_row.score) / math.log10(2) == pytest.approx(
        8 * 200, rel=1e-4
    )


def test_scores_match_when_slots_exceed_broadcast_limit(spark, model):
    join_model = context_mixing.train(
        documents(spark, TRAINING_DOCS),
        [Context(context.order, 6) for context in CONTEXTS],
    )
    assert (
        model.rare is None
        and 0 < len(join_model.evidence.value.keys) <= 3 * 64 < join_model.rare.count()
    )
    expected, actual = (
        context_mixing.score(documents(spark, EDGE_CASE_DOCS), scoring_model).collect()
        for scoring_model in (model, join_model)
    )
    assert sorted(row.score for row in actual) == pytest.approx(
        sorted(row.score for row in expected), rel=1e-5
    )


def test_slot_lookup_handles_duplicate_keys_and_partial_histories():
    rng = random.Random(0)
    cells = np.arange(-20 * 256, 20 * 256)
    unique_keys = {
        256 * history + n
        for history in range(-18, 18)
        for n in rng.sample(range(17), history % 18)
    }
    keys = list(unique_keys) * 3
    slots = Slots.of(
        [
            pa.record_batch(
                {"key": keys, "evidence": [bytes([key % 100 + 1] * 15) for key in keys]}
            )
        ]
    )
    lookup_keys, (found, indices) = cells_to_slots(cells)[0], slots.find(cells)
    assert np.array_equal(found, np.isin(lookup_keys, keys)) and np.array_equal(
        slots.keys[indices[found]], lookup_keys[found]
    )
    assert np.array_equal(
        abs(slots.odds(cells).view(np.int8)),
        ((lookup_keys % 100 + 1) * found).T.repeat(4),
    )


def test_cache_avoids_most_repeat_ngram_lookups(model, monkeypatch):
    slots = Slots(model.evidence.value.keys, model.evidence.value.evidence)
    lookup_counts = []
    original_find = Slots.find
    monkeypatch.setattr(
        Slots,
        "find",
        lambda self, cells: lookup_counts.append(len(cells))
        or original_find(self, cells),
    )
    texts = Texts.of(pa.array([generate_text(1000, 100, 300)]))
    expected = compute_code_lengths(texts, CONTEXTS, slots, model.state)[0]
    cold_lookups = sum(lookup_counts)
    assert compute_code_lengths(texts, CONTEXTS, slots, model.state)[0] == expected
    assert sum(lookup_counts) - cold_lookups < cold_lookups / 4


@pytest.mark.parametrize("contexts", [CONTEXTS, CONTEXTS[::-1]])
@pytest.mark.parametrize("every", [1, 100])
def test_cached_odds_match_direct_lookup_despite_hash_collisions(
    model, contexts, every
):
    slots = Slots(
        model.evidence.value.keys[::every], model.evidence.value.evidence[::every]
    )
    for seed in (1000, 1001, 1000):
        windows = Texts.of(
            pa.array([generate_text(seed, 3000, 300), "\0" * 9, ""])
        ).windows
        expected = [
            slots.odds(grams_to_cells(context.grams(windows))) for context in contexts
        ]
        assert np.any(expected) and np.array_equal(
            slots.odds_by_context(windows, contexts), expected
        )


@pytest.mark.parametrize("contexts", [CONTEXTS[:1], CONTEXTS[:2]])
def test_one_byte_context_skips_slot_lookup_for_new_ngrams(
    model, monkeypatch, contexts
):
    slots = Slots(model.evidence.value.keys, model.evidence.value.evidence)
    queried_cells = []
    original_find = Slots.find
    windows = Texts.of(pa.array([generate_text(1000, 300, 300)])).windows
    expected = [
        slots.odds(grams_to_cells(context.grams(windows))) for context in contexts
    ]
    slots.odds_by_context(windows[:1], contexts)
    monkeypatch.setattr(
        Slots,
        "find",
        lambda self, cells: queried_cells.extend(cells) or original_find(self, cells),
    )
    assert np.array_equal(slots.odds_by_context(windows, contexts), expected)
    assert set(grams_to_cells(contexts[0].grams(windows))).isdisjoint(queried_cells)


def reference_code_length(
    model: context_mixing.MixingModel, text: str, state: np.ndarray
) -> float:
    windows = Texts.of(pa.array([text])).windows
    odds = np.array(
        [
            model.evidence.value.odds(grams_to_cells(context.grams(windows)))
            for context in CONTEXTS
        ]
    )
    inputs = odds.view(np.int8).reshape(len(CONTEXTS), -1, 8) / 12
    state = state.astype(float)
    squared_gradient_sum = 100.0
    offset = 0
    nats = 0.0
    while offset < len(windows):
        batch_size = min(max(offset // 6, 32), 2048)
        gradients = np.zeros_like(state)
        for pos, bit in product(
            range(offset, min(offset + batch_size, len(windows))), range(8)
        ):
            gate = (int(windows[pos]) >> 48 & 255 == 0x20) + 2 * (
                inputs[-1, pos, 0] != 0
            )
            weight_indices = np.arange(len(CONTEXTS)) * 32 + gate * 8 + bit
            logit = state[weight_indices] @ inputs[:, pos, bit]
            correction_index = min(int(2 * abs(logit)), 23) - 24
            error_logit = min(-logit - np.sign(logit) * state[correction_index], 40)
            error = 1 - 1 / (1 + math.exp(error_logit))
            nats += math.log1p(math.exp(error_logit))
            gradients[weight_indices] += error * inputs[:, pos, bit]
            gradients[correction_index] += error * np.sign(logit)
        squared_gradient_sum += gradients**2
        state += 0.1 * gradients / np.sqrt(squared_gradient_sum)
        offset += batch_size
    return nats / math.log(2)


@pytest.mark.parametrize("trust", [1, -20])
def test_code_lengths_match_bit_by_bit_reference(model, trust):
    texts = [
        generate_text(1000, 300, 300),
        "",
        "quite foreign syllables " * 9,
        generate_text(1001, 7, 300),
    ]
    state = trust * model.state
    assert bits(model, texts, state) == pytest.approx(
        [reference_code_length(model, text, state) for text in texts], rel=1e-4
    )


def test_training_does_not_collect_evidence_as_single_table(spark, monkeypatch):
    docs = documents(spark, TRAINING_DOCS)
    collected_columns = set()
    original_to_arrow = type(docs).toArrow
    monkeypatch.setattr(
        type(docs),
        "toArrow",
        lambda df: collected_columns.update(df.columns) or original_to_arrow(df),
    )
    actual = context_mixing.train(docs, CONTEXTS).evidence.value
    assert "evidence" not in collected_columns
    expected = Slots.of(
        count_slots(docs.selectExpr("text", "0 AS fold"), CONTEXTS, 1)
        .toArrow()
        .to_batches()
    )
    assert np.array_equal(actual.keys, expected.keys) and np.array_equal(
        actual.evidence, expected.evidence
    )


def test_skipping_code_lengths_does_not_change_mixer_state(model):
    args = (
        Texts.of(pa.array([generate_text(1000, 300, 300), ""])),
        CONTEXTS,
        model.evidence.value,
        model.state,
    )
    code_lengths, states = compute_code_lengths(*args, with_bits=False)
    assert code_lengths is None and np.array_equal(
        states, compute_code_lengths(*args)[1]
    )


def test_single_document_affects_trained_mixer_state(spark):
    rows = TRAINING_DOCS[:6]
    states = [
        context_mixing.train(documents(spark, training_rows), CONTEXTS).state
        for training_rows in (rows, rows[1:])
    ]
    assert not np.allclose(states[0], states[1], atol=1e-4)
    assert not np.allclose(states[0], build_initial_state(len(CONTEXTS)), atol=1e-4)


def test_slot_counts_match_reference(spark):
    rows = [
        (text or "", index % 2) for index, (_, text, _) in enumerate(EDGE_CASE_DOCS)
    ]
    nibble_counts = defaultdict(lambda: np.zeros((2, 16), np.int64))
    for text, fold in rows:
        data = (
            b"\xfe" * 7
            + "".join(f"{word} " for word in split_lowercase_words(text)).encode()
            + b"\xff"
        )
        for pos, order in product(range(7, len(data)), (1, 7)):
            high, low = divmod(data[pos], 16)
            nibble_counts[data[pos - order : pos], None][fold, high] += 1
            nibble_counts[data[pos - order : pos], high][fold, low] += 1
    fold_counts = np.array(list(nibble_counts.values()))
    log_odds = [
        map(bytes, counts_to_log_odds(counts))
        for counts in (fold_counts.sum(axis=1), fold_counts[:, 1], fold_counts[:, 0])
    ]
    slots = count_slots(
        spark.createDataFrame(rows, "text string, fold int"),
        [Context(1, 0), Context(7, 0)],
        2,
    )
    assert Counter(row[1:] for row in slots.collect()) == Counter(
        zip(fold_counts.sum(axis=(1, 2)).tolist(), *log_odds)
    )


@pytest.mark.parametrize(
    "training, common_tokens",
    [
        (TRAINING_DOCS + EDGE_CASE_DOCS[:6], 10**6),
        (TRAINING_DOCS + EDGE_CASE_DOCS[:6], 310),
        ([], 10),
    ],
)
def test_unigram_scores_match_reference(spark, training, common_tokens):
    counts = Counter(
        token
        for _, text, _ in training
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text, _ in EDGE_CASE_DOCS:
        token_freqs = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = math.fsum(math.log10((count + 0.5) / total) for count in token_freqs)
        expected.append(
            (
                doc_id,
                len(token_freqs),
                sum(map(bool, token_freqs)),
                round(score, 4) + 0.0,
            )
        )
    vocabulary = count_tokens(documents(spark, training))
    actual = unigram_scores(
        documents(spark, EDGE_CASE_DOCS), vocabulary, common_tokens=common_tokens
    ).collect()
    assert sorted_rows(
        (*row[:3], round(row.base_score, 4) + 0.0) for row in actual
    ) == sorted_rows(expected)


def test_query_generalises_to_twenty_percent_holdout(spark, feed):
    rows = queries.language_model_scores(spark, feed).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_known for row in rows if not row.held_out)
    }
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.8
