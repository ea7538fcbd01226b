"""A quality classifier for ordinal ratings: the cumulative-link, or proportional-odds, model (McCullagh, 1980).

One weight vector over hashed text features scores each text, and ordered thresholds map the score to a grade:
P(grade above the k-th) = sigmoid(score - threshold k). Because all grades share the weights, the cumulative
probabilities are always monotonic, and a rare grade borrows strength from its neighbours.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from skyledger.llm.text import (
    to_list_array,
    lengths_to_offsets,
    select_id_and_text,
    slice_batches,
    segment_sums,
)
from skyledger.llm.text_features import FEATURE_BITS, extract_hashed_features
from skyledger.storage.scratch import temporary_folder, materialise_to_parquet

# Smoothing pseudo-count: a feature is treated as neutral until it appears in roughly this many documents.
_PRIOR_DOC_FREQUENCY = 30
# A feature is selected only if its documents skew to one side of a threshold by over this many standard deviations.
_MIN_FEATURE_SKEW = 3

_CHUNK_EXAMPLES = 500


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The model is fitted on a bounded sample, chosen by a hash of ``doc_id``: at most ``max_examples`` ratings, and fewer
    if their texts have more than ``max_features`` features (eight bytes each) in total. ``penalty`` is the ridge
    penalty on the weights. Training runs ``fits`` rounds of up to ``iterations`` optimiser steps each.
    """

    max_examples: int = 10_000
    max_features: int = 8_000_000
    penalty: float = 0.01
    fits: int = 3
    iterations: int = 60


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the observed ``grades`` (ascending), the ``thresholds`` between them and the feature ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return, for each text and grade, the probability of that grade or higher."""
        features, values, offsets = extract_hashed_features(texts)
        scores = segment_sums(self.weights[features] * values, offsets)
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel:
    """Fit the model to ``ratings``, which have ``doc_id`` and an integer ``grade``.

    Ratings with a null or no matching document are ignored, and duplicate ratings count once. Conflicting grades for a
    document are all used. If several documents share an ID, the lexicographically greatest text is used.
    """
    examples = _sample_examples(docs, ratings, config)
    grades, ranks = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), weights)

    chunks = [
        _Chunk.of(batch, grades) for batch in examples.to_batches(_CHUNK_EXAMPLES)
    ]
    n_thresholds, scales = len(grades) - 1, _compute_feature_scales(
        chunks, np.bincount(ranks)
    )
    # Adaptive ridge: each round scales the features by the previous weights, so only the most predictive ones remain.
    for _ in range(config.fits):
        active_features = np.flatnonzero(scales)
        loss_fn = _build_loss_function(
            [chunk.scaled(scales, active_features) for chunk in chunks],
            n_thresholds,
            config.penalty,
        )
        params = _minimise(
            loss_fn, np.zeros(n_thresholds + len(active_features)), config.iterations
        )
        weights[active_features] = params[n_thresholds:] * scales[active_features]
        scales = np.abs(weights).astype(np.float32)
    return OrdinalModel(grades, _params_to_thresholds(params[:n_thresholds]), weights)


def grade(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Score each document, returning ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is P(grade >= ``min_grade``), and a document is kept if it is at least ``min_probability``. A
    model fitted on no ratings returns nulls and keeps every document. The weights (8 MB) are broadcast, and no shuffle
    is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = OrdinalModel(**broadcast_model.value)
        grades = local_model.grades
        for batch in slice_batches(batches):
            expected = tail_probs = pa.nulls(batch.num_rows, pa.float64())
            if len(grades):
                probs = -np.diff(local_model.tails(batch["text"]), append=0, axis=1)
                expected = probs @ grades
                tail_probs = probs[:, grades >= min_grade].sum(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "expected_grade": expected,
                    "tail_probability": tail_probs,
                }
            )

    predictions = select_id_and_text(docs).mapInArrow(
        predict, "doc_id long, expected_grade double, tail_probability double"
    )
    return predictions.withColumn(
        "kept", coalesce(col("tail_probability") >= min_probability, lit(True))
    )


def _sample_examples(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample training examples and return their ``grade``, ``features`` and ``values`` in a deterministic order."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features, values, offsets = extract_hashed_features(batch["text"])
            list_columns = {
                "features": to_list_array(features, offsets),
                "values": to_list_array(values, offsets),
            }
            yield pa.record_batch(
                {
                    "lot": batch["lot"],
                    "grade": batch["grade"],
                    "size": np.diff(offsets),
                    **list_columns,
                }
            )

    texts = select_id_and_text(docs)
    labels = (
        ratings.select(col("doc_id").cast("long"), col("grade").cast("long"))
        .dropna()
        .distinct()
    )
    labels = labels.join(texts, "doc_id", "left_semi").withColumn(
        "lot", xxhash64("doc_id", "grade")
    )
    sampled = texts.join(
        broadcast(labels.orderBy("lot").limit(config.max_examples)), "doc_id"
    )
    sampled = sampled.groupBy("lot", "grade").agg(F.max("text").alias("text"))
    with temporary_folder(docs.sparkSession) as temp_dir:
        schema = (
            "lot long, grade long, size long, features array<int>, values array<float>"
        )
        examples = materialise_to_parquet(
            sampled.mapInArrow(featurise, schema), temp_dir
        )
        running_totals = examples.select(
            "lot", F.sum("size").over(Window.orderBy("lot")).alias("so_far")
        )
        within_budget = running_totals.filter(col("so_far") <= config.max_features)
        return (
            examples.join(broadcast(within_budget), "lot", "left_semi")
            .toArrow()
            .sort_by("lot")
        )


@dataclass(frozen=True)
class _Chunk:
    """A batch of examples stored as a sparse CSR matrix, with the ``ranks`` of their grades."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def of(examples: pa.RecordBatch, grades: np.ndarray) -> "_Chunk":
        columns, values = (
            examples[name].flatten().to_numpy() for name in ("features", "values")
        )
        return _Chunk(
            columns,
            values,
            lengths_to_offsets(examples["size"]),
            np.searchsorted(grades, examples["grade"]),
        )

    def scaled(self, scales: np.ndarray, active_features: np.ndarray) -> "_Chunk":
        """Return a chunk with only ``active_features``, scaled and reindexed from 0."""
        feature_to_column = np.full(len(scales), -1, np.int32)
        feature_to_column[active_features] = np.arange(len(active_features))
        columns = feature_to_column[self.columns]
        values = self.values * scales[self.columns]
        is_active = columns >= 0
        return _Chunk(
            columns[is_active],
            values[is_active],
            lengths_to_offsets(is_active)[self.bounds],
            self.ranks,
        )


def _compute_feature_scales(
    chunks: list[_Chunk], examples_per_rank: np.ndarray
) -> np.ndarray:
    """Return each feature's largest absolute log-count ratio between the two sides of any threshold.

    Scaling by this ratio (Wang and Manning, 2012) penalises discriminative features less than rare or ubiquitous ones,
    which the model could use to overfit. Features whose skew is not statistically significant get a scale of zero.
    """

    def count_doc_frequencies(min_rank: int) -> np.ndarray:
        chunk_columns = (
            chunk.columns[np.repeat(chunk.ranks >= min_rank, np.diff(chunk.bounds))]
            for chunk in chunks
        )
        return sum(
            np.bincount(columns, minlength=1 << FEATURE_BITS)
            for columns in chunk_columns
        )

    doc_freq = count_doc_frequencies(0)
    scales = 0
    z_scores = 0
    for rank in range(1, len(examples_per_rank)):
        freq_above = count_doc_frequencies(rank)
        base_rate = examples_per_rank[rank:].sum() / examples_per_rank.sum()
        ratio = (freq_above / base_rate + _PRIOR_DOC_FREQUENCY) / (
            (doc_freq - freq_above) / (1 - base_rate) + _PRIOR_DOC_FREQUENCY
        )
        scales = np.maximum(scales, np.abs(np.log(ratio)))
        z_scores = np.maximum(
            z_scores,
            np.abs(freq_above - doc_freq * base_rate)
            / np.sqrt(doc_freq * base_rate * (1 - base_rate) + 1),
        )
    return np.where(z_scores > _MIN_FEATURE_SKEW, scales, 0).astype(np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _params_to_thresholds(params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then the log of each gap) to ascending thresholds."""
    return np.cumsum(np.append(params[0], np.exp(params[1:])))


LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _build_loss_function(
    chunks: list[_Chunk], n_thresholds: int, penalty: float
) -> LossFunction:
    """Build a function that returns the penalised negative log-likelihood and its gradient.

    Its input vector contains the threshold parameters followed by the weights.
    """

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        threshold_params = params[:n_thresholds]
        weights = params[n_thresholds:]
        thresholds = np.concatenate(
            [[-np.inf], _params_to_thresholds(threshold_params), [np.inf]]
        )
        loss = penalty * weights @ weights / 2
        grad_thresholds = np.zeros(n_thresholds + 2)
        grad_weights = penalty * weights
        for chunk in chunks:
            scores = segment_sums(
                weights.take(chunk.columns) * chunk.values, chunk.bounds
            )
            p_at_least = _sigmoid(scores - thresholds[chunk.ranks])
            p_above = _sigmoid(scores - thresholds[chunk.ranks + 1])
            probs = np.maximum(p_at_least - p_above, 1e-12)
            grad_lower = p_at_least * (1 - p_at_least) / probs
            grad_upper = -p_above * (1 - p_above) / probs
            loss -= np.log(probs).sum()
            np.add.at(
                grad_thresholds,
                [chunk.ranks, chunk.ranks + 1],
                [grad_lower, grad_upper],
            )
            grad_terms = (
                np.repeat(grad_lower + grad_upper, np.diff(chunk.bounds)) * chunk.values
            )
            grad_weights -= np.bincount(chunk.columns, grad_terms, len(weights))
        grad_threshold_params = np.cumsum(grad_thresholds[-2:0:-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        return loss, np.append(grad_threshold_params, grad_weights)

    return compute_loss


def _minimise(
    loss_fn: LossFunction, params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimise ``loss_fn`` using L-BFGS with a backtracking line search."""
    loss, grad = loss_fn(params)
    history = deque(maxlen=6)
    for _ in range(max_iterations):
        if np.linalg.norm(grad) < 1e-6:
            break
        step = -_newton_step(grad, history)
        for _ in range(20):
            new_loss, new_grad = loss_fn(params + step)
            if new_loss <= loss + 1e-4 * grad @ step:
                break
            step /= 2
        else:
            break
        if step @ (grad_diff := new_grad - grad) > 1e-12:
            history.append((step.astype(np.float32), grad_diff.astype(np.float32)))
        params = params + step
        loss = new_loss
        grad = new_grad
    return params


def _newton_step(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history`` (L-BFGS two-loop recursion)."""
    if not history:
        return grad / np.linalg.norm(grad)
    direction, alphas = grad.astype(np.float32), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction.astype(np.float64)
