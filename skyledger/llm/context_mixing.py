"""A byte-level language model in the style of the PAQ compressors (Mahoney, 2005) that scores texts in bits per byte.

One predictor per context gives log odds for every bit. A gated linear mixer combines them, and an adaptive probability
map refines the result. Predictor counts are aggregated over the whole training corpus. The mixer and map are updated
online within each text, always from the same trained initial state, so a text's score does not depend on which other
texts share its task. See ``bit_mixer`` for the numerical kernels.

Every history seen in training gets its own slots, so the model grows with the corpus. The most frequent slots are
broadcast, and the rest are looked up with a join.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode_outer,
    floor,
    lit,
    log2,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from skyledger.llm.bit_mixer import (
    NODES_PER_SLOT,
    Context,
    Slots,
    Texts,
    compute_code_lengths,
    missing_slots,
    build_initial_state,
)
from skyledger.llm.context_counts import count_slots
from skyledger.llm.text import select_id_and_text, slice_batches, text_bytes
from skyledger.operators.joins import join_null_safe
from skyledger.storage.scratch import new_scratch_path, materialise_to_parquet

# These contexts allow up to 4.8 million broadcast slots of 23 bytes each, or 110 MB at most.
CONTEXTS = (Context(1, 14), Context(2, 16), Context(4, 19), Context(6, 22))

# Column holding the non-broadcast slots that each text needs.
RARE_SLOTS = "_rare_slots"

# Larger batches vectorise better, since fewer steps are spent on the longest texts alone.
_SCORE_BATCH_BYTES = 8 << 20
_LOOKUP_BATCH_SIZE = 2 << 20

# Number of passes used to fit the mixer's initial state, each over a different fold of the training texts.
_TUNING_PASSES = 3


@dataclass(frozen=True)
class MixingModel:
    """A context-mixing model: its contexts, broadcast evidence, initial mixer state and any non-broadcast slots."""

    contexts: tuple[Context, ...]
    evidence: Broadcast
    state: np.ndarray
    rare: DataFrame | None = None

    def with_rare_slots(self, texts: DataFrame) -> DataFrame:
        """Add the ``RARE_SLOTS`` column. ``text`` must not be null. Shuffles only if the model has rare slots."""
        if self.rare is None:
            return texts.withColumn(
                RARE_SLOTS, lit(None).cast("array<struct<key: long, evidence: binary>>")
            )
        contexts = self.contexts
        broadcast_slots = self.evidence

        def find_missing_keys(texts: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"text": texts})], _LOOKUP_BATCH_SIZE
            )
            return pa.concat_arrays(
                [
                    missing_slots(
                        Texts.of(batch["text"]), contexts, broadcast_slots.value
                    )
                    for batch in batches
                ]
            )

        texts = texts.withColumn("_digest", unhex(sha2("text", 256)))
        lookup_keys = texts.select(
            "_digest",
            explode_outer(arrow_udf(find_missing_keys, "array<long>")("text")).alias(
                "key"
            ),
        )
        matched_slots = join_null_safe(
            lookup_keys.distinct(), self.rare, ["key"]
        ).groupBy("_digest")
        matched_slots = matched_slots.agg(
            collect_list(struct("key", "evidence")).alias(RARE_SLOTS)
        )
        return join_null_safe(texts, matched_slots, ["_digest"], "left").drop("_digest")

    def cost(self, text: Column) -> Column:
        """Return a struct of the text's ``bits`` and ``n_bytes``, end marker included. Apply ``with_rare_slots`` first."""
        model = replace(self, rare=None)

        def compute_cost(texts: pa.Array, rare_slots: pa.Array) -> pa.Array:
            batch = pa.record_batch({"text": texts, RARE_SLOTS: rare_slots})
            results = [
                (bits, prepared.lengths) for prepared, bits, _ in model.coded([batch])
            ]
            return pa.StructArray.from_arrays(
                [np.concatenate(column) for column in zip(*results)],
                ["bits", "n_bytes"],
            )

        return arrow_udf(compute_cost, "bits double, n_bytes long")(text, RARE_SLOTS)

    def coded(
        self, batches: Iterator[pa.RecordBatch], with_bits: bool = True
    ) -> Iterator[tuple[Texts, np.ndarray | None, np.ndarray]]:
        """Yield the prepared texts, code lengths (if ``with_bits``) and final mixer states for each batch slice.

        Runs on executors, over rows produced by ``with_rare_slots``.
        """
        for batch in slice_batches(batches, _SCORE_BATCH_BYTES):
            prepared = Texts.of(batch["text"])
            rare_slots = Slots.of(
                [pa.RecordBatch.from_struct_array(batch[RARE_SLOTS].flatten())]
            )
            yield prepared, *compute_code_lengths(
                prepared,
                self.contexts,
                self.evidence.value,
                self.state,
                rare_slots,
                with_bits=with_bits,
            )


def train(docs: DataFrame, contexts: Sequence[Context] = CONTEXTS) -> MixingModel:
    """Train a model on all rows of ``docs``, including duplicates. With empty input, every byte costs eight bits.

    ``contexts`` must be ordered from shortest to longest. Predictors overfit the texts they have counted, so the mixer's
    initial state is fitted on each fold in turn using out-of-fold evidence. Every text belongs to exactly one fold.
    """
    fold_col = pmod(xxhash64("doc_id", "text"), lit(_TUNING_PASSES))
    contexts, texts = tuple(contexts), select_id_and_text(docs).select(
        "text", fold_col.alias("fold")
    )
    slots = materialise_to_parquet(
        count_slots(texts, contexts, _TUNING_PASSES),
        new_scratch_path(docs.sparkSession, "slots"),
    )
    min_count = _find_count_threshold(
        slots, sum(1 << context.slot_bits for context in contexts)
    )
    common_slots = slots.filter(col("count") >= min_count)
    rare_slots = slots.filter(col("count") < min_count) if min_count > 1 else None
    keys = np.sort(common_slots.select("key").toArrow()["key"].to_numpy())

    def build_model(evidence_col: str, state: np.ndarray) -> MixingModel:
        columns = ["key", col(evidence_col).alias("evidence")]
        evidence = docs.sparkSession.sparkContext.broadcast(
            _collect_slots(common_slots.select(columns), keys)
        )
        return MixingModel(
            contexts,
            evidence,
            state,
            None if rare_slots is None else rare_slots.select(columns),
        )

    state = build_initial_state(len(contexts))
    for fold in range(_TUNING_PASSES):
        model = build_model(f"without_{fold}", state)
        state = _mean_final_state(texts.filter(col("fold") == fold), model)
        model.evidence.destroy()
    return build_model("evidence", state)


def score(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Return each document's ``doc_id``, ``score`` (log10 probability of its words and end marker) and ``bits_per_byte``.

    ASCII case and the type and amount of whitespace are ignored. An empty text is scored on its end marker alone.
    """
    return model.with_rare_slots(select_id_and_text(docs)).select(
        "doc_id", *score_columns(model.cost(col("text")))
    )


def score_columns(cost: Column) -> list[Column]:
    """Derive the ``score`` and ``bits_per_byte`` columns from a ``MixingModel.cost`` struct."""
    return [
        (-math.log10(2) * cost["bits"]).alias("score"),
        (cost["bits"] / cost["n_bytes"]).alias("bits_per_byte"),
    ]


def _find_count_threshold(slots: DataFrame, capacity: int) -> int:
    """Return the smallest power of two such that at most ``capacity`` slots have a count at or above it."""
    histogram = slots.groupBy(floor(log2("count"))).agg(count("*")).collect()
    for exponent, n_slots in sorted(histogram, reverse=True):
        capacity -= n_slots
        if capacity < 0:
            return 2 << exponent
    return 1


def _collect_slots(slots: DataFrame, keys: np.ndarray) -> Slots:
    """Collect ``slots`` to the driver, given their sorted ``keys``. Streams partitions to avoid holding a second copy."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                "keys": batch["key"].to_numpy(),
                "evidence": text_bytes(batch["evidence"])[0],
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in columns.items()}
            )

    evidence = np.zeros((len(keys), NODES_PER_SLOT), np.int8)
    for key_bytes, evidence_bytes in slots.mapInArrow(
        pack_batches, "keys binary, evidence binary"
    ).toLocalIterator(prefetchPartitions=True):
        evidence[np.searchsorted(keys, np.frombuffer(key_bytes, np.int64))] = (
            np.frombuffer(evidence_bytes, np.int8).reshape(-1, NODES_PER_SLOT)
        )
    return Slots(keys, evidence)


def _mean_final_state(texts: DataFrame, model: MixingModel) -> np.ndarray:
    """Return the mean mixer state after online learning on each text, weighted by text length."""
    texts, model = model.with_rare_slots(texts.select("text")), replace(
        model, rare=None
    )

    def sum_final_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prepared, _, states in model.coded(batches, with_bits=False):
            n_bytes = np.full(len(model.state), prepared.lengths.sum())
            yield pa.record_batch(
                {
                    "place": np.arange(len(n_bytes)),
                    "total": prepared.lengths @ states,
                    "n": n_bytes,
                }
            )

    partial_sums = texts.mapInArrow(
        sum_final_states, "place long, total double, n long"
    )
    means = sorted(
        partial_sums.groupBy("place").agg(F.sum("total") / F.sum("n")).collect()
    )
    return np.array([mean for _, mean in means], np.float32) if means else model.state
