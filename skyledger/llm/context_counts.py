"""Exact next-byte counts for every history in a corpus, as the slot table that ``bit_mixer`` reads.

Each task pre-aggregates its texts and shuffles the packed counts into key-range buckets (the ``stripe`` column).
The number of buckets scales with the input.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.bit_mixer import (
    NODES_PER_SLOT,
    Context,
    Texts,
    grams_to_cells,
    counts_to_log_odds,
    get_longest_context,
    cells_to_slots,
)
from skyledger.llm.text import slice_batches

# Sorted, distinct values and their counts.
ValueCounts = tuple[np.ndarray, np.ndarray]

# A task flushes a fold's buffered counts once they reach this many distinct n-grams.
_MAX_BUFFERED_GRAMS = 2_000_000
_COUNT_BATCH_BYTES = 8 << 20
_EVIDENCE_BATCH_SIZE = 1 << 14
_BUCKETS_PER_TASK = 4


def count_slots(
    texts: DataFrame, contexts: Sequence[Context], n_folds: int
) -> DataFrame:
    """Return one row per observed slot, with its ``key``, ``count`` and ``evidence``.

    ``texts`` needs ``text`` and a zero-based ``fold``. For each fold n, ``without_n`` is the evidence from all other folds.
    """
    n_tasks = max(
        texts.rdd.getNumPartitions(), texts.sparkSession.sparkContext.defaultParallelism
    )
    bucket_bits = (_BUCKETS_PER_TASK * n_tasks - 1).bit_length()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = {}
        for fold, fold_texts in _batch_by_fold(batches):
            gram_counts = Texts.of(fold_texts).tally(get_longest_context(contexts))
            buffered[fold] = (
                _merge_counts([buffered[fold], gram_counts])
                if fold in buffered
                else gram_counts
            )
            if len(buffered[fold][0]) >= _MAX_BUFFERED_GRAMS:
                yield _bucket_counts(fold, buffered.pop(fold), contexts, bucket_bits)
        for fold in list(buffered):
            yield _bucket_counts(fold, buffered.pop(fold), contexts, bucket_bits)

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_fold = [(np.empty(0, np.int64), np.empty(0, np.int64))] * n_folds
        for batch in batches:
            parts = [[fold_counts] for fold_counts in counts_by_fold]
            for row in batch.to_pylist():
                cells = np.frombuffer(row["cells"], np.int64)
                parts[row["fold"]].append(
                    (cells, np.frombuffer(row["counts"], row["type"]).astype(np.int64))
                )
            counts_by_fold = [_merge_counts(partial_counts) for partial_counts in parts]
        yield from _build_slot_batches(counts_by_fold)

    bucketed_counts = texts.mapInArrow(
        count_partition,
        "stripe long, fold long, cells binary, counts binary, type string",
    )
    out_of_fold_schema = ", ".join(f"without_{fold} binary" for fold in range(n_folds))
    return bucketed_counts.groupBy("stripe").applyInArrow(
        aggregate_bucket, f"key long, count long, evidence binary, {out_of_fold_schema}"
    )


def _batch_by_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """Yield each fold's texts in large batches, since one large sort is cheaper than merging many partial counts."""
    buffered = defaultdict(list)
    for batch in slice_batches(batches):
        for fold in batch["fold"].unique().to_pylist():
            buffered[fold].append(batch["text"].filter(pc.equal(batch["fold"], fold)))
            if sum(texts.nbytes for texts in buffered[fold]) >= _COUNT_BATCH_BYTES:
                yield fold, pa.concat_arrays(buffered.pop(fold))
    for fold in list(buffered):
        yield fold, pa.concat_arrays(buffered.pop(fold))


def _merge_counts(partial_counts: Sequence[ValueCounts]) -> ValueCounts:
    """Sum partial counts by value. The stable sort is fast on input that is already mostly sorted."""
    values, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(values, kind="stable")
    return _sum_sorted_counts(values[order], counts[order])


def _argsort_by_prefix(cells: np.ndarray) -> np.ndarray:
    """Return the indices that sort cells by their leading bits, preserving the order within each history.

    ``sort`` is much faster than ``argsort``, so each cell's index replaces its low bits.
    """
    index_mask = (1 << max(len(cells).bit_length(), 8)) - 1
    sort_keys = cells & ~index_mask
    sort_keys |= np.arange(len(cells))
    sort_keys.sort()
    sort_keys &= index_mask
    return sort_keys


def _sum_sorted_counts(values: np.ndarray, counts: np.ndarray) -> ValueCounts:
    """Sum the counts of each distinct value. ``values`` must be sorted."""
    is_run_end = np.ones(len(values), bool)
    is_run_end[:-1] = values[1:] != values[:-1]
    run_ends = np.flatnonzero(is_run_end)
    return values[run_ends], np.diff(np.cumsum(counts)[run_ends], prepend=0)


def _bucket_counts(
    fold: int, gram_counts: ValueCounts, contexts: Sequence[Context], bucket_bits: int
) -> pa.RecordBatch:
    """Expand the longest context's n-gram counts into roughly sorted cell counts for all contexts, one row per bucket."""
    by_order = {
        context.order: _sum_sorted_counts(context.grams(gram_counts[0]), gram_counts[1])
        for context in contexts
    }
    cells, counts = map(
        np.concatenate,
        zip(*((grams_to_cells(grams), counts) for grams, counts in by_order.values())),
    )
    order = _argsort_by_prefix(cells)
    cells, counts = cells.take(order), counts.take(order)
    buckets, rows = cells >> 64 - bucket_bits, []
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(cells)]
    ):
        downcast = counts[start:end].astype(np.min_scalar_type(counts[start:end].max()))
        packed = {
            "cells": cells[start:end].tobytes(),
            "counts": downcast.tobytes(),
            "type": downcast.dtype.str,
        }
        rows.append({"stripe": int(buckets[start]), "fold": fold, **packed})
    return pa.RecordBatch.from_pylist(rows)


def _build_slot_batches(
    counts_by_fold: Sequence[ValueCounts],
) -> Iterator[pa.RecordBatch]:
    """Build one bucket's slot rows from its per-fold cell counts. A history is never split across batches."""
    histories = _merge_counts(counts_by_fold)[0] & ~255
    boundaries = np.unique(histories[::_EVIDENCE_BATCH_SIZE])[1:]
    chunks = [
        zip(
            *(
                np.split(column, np.searchsorted(fold_counts[0], boundaries))
                for column in fold_counts
            )
        )
        for fold_counts in counts_by_fold
    ]
    for chunk in zip(*chunks):
        cells, counts = map(np.concatenate, zip(*chunk))
        fold_ids = np.repeat(
            np.arange(len(counts_by_fold)), [len(fold_cells) for fold_cells, _ in chunk]
        )
        slots, nibbles = cells_to_slots(cells)
        keys, rows = np.unique(slots.ravel(), return_inverse=True)
        table = np.zeros((len(counts_by_fold), len(keys), 16), np.int64)
        np.add.at(
            table, (np.tile(fold_ids, 2), rows, nibbles.ravel()), np.tile(counts, 2)
        )
        total = table.sum(axis=0)
        out_of_fold = {
            f"without_{fold}": _encode_evidence(total - fold_table)
            for fold, fold_table in enumerate(table)
        }
        yield pa.record_batch(
            {
                "key": keys,
                "count": total.sum(axis=1),
                "evidence": _encode_evidence(total),
                **out_of_fold,
            }
        )


def _encode_evidence(counts: np.ndarray) -> pa.Array:
    data = pa.py_buffer(counts_to_log_odds(counts).tobytes())
    return pa.Array.from_buffers(
        pa.binary(NODES_PER_SLOT), len(counts), [None, data]
    ).cast(pa.binary())
