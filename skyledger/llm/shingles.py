"""Build shingle sets and an inverted index of the shingles shared between distinct sets.

Shingles and sets are identified by 64-bit hashes. A posting is a (shingle, set id) pair. Postings are packed into one
row per batch slice and shard before the shuffle, since one row per posting would cost several times as much.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from skyledger.llm.text import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    select_id_and_text,
    slice_batches,
    segment_positions,
    mix_bits,
    segment_sums,
    text_bytes,
    hash_words,
)

# Number of postings (16 bytes each) that a task sorts at once.
SHARD_POSTINGS = 1_500_000
_SLICE_BYTES = 4 << 20

_SHINGLE, _SET = 0, 1


def describe_sets(
    docs: DataFrame, shingle_size: int, *extra_columns: Column
) -> DataFrame:
    """Return each document's ``doc_id``, ``extra_columns``, ``set_id`` (equal for equal sets) and ``n_shingles``."""

    def describe_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, sizes, set_ids = _build_shingle_sets(batch["text"], shingle_size)
            yield batch.drop_columns("text").append_column(
                "set_id", set_ids
            ).append_column("n_shingles", sizes)

    texts = select_id_and_text(docs, *extra_columns)
    return texts.mapInArrow(
        describe_partition,
        texts.drop("text").schema.add("set_id", "long").add("n_shingles", "long"),
    )


def find_shared_shingles(
    docs: DataFrame, shingle_size: int, max_holders: int, n_shards: int
) -> DataFrame:
    """Find the shingles that occur in at least two distinct sets. Returns two kinds of rows:

    * Each rare shingle (in at most ``max_holders`` sets) produces a row with a null ``set_id`` and the ids of those
      sets in ``items``, in ascending order.
    * Rows with a non-null ``set_id`` list that set's frequent shingles in ``items``, possibly with duplicates.
    """

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            shingles, sizes, set_ids = _build_shingle_sets(batch["text"], shingle_size)
            singletons, shared, overflow = _split_postings_by_frequency(
                np.column_stack([shingles, np.repeat(set_ids, sizes)]), max_holders
            )
            capped_postings = np.concatenate([singletons, shared])
            yield _pack_postings(
                capped_postings, capped_postings[:, _SHINGLE] % n_shards, frequent=False
            )
            # These shingles are already known to be frequent, so partition by set id instead to avoid skew.
            yield _pack_postings(overflow, overflow[:, _SET] % n_shards, frequent=True)

    def build_inverted_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = [np.zeros((0, 2), np.int64)]
        n_since_compaction = 0
        for batch in batches:
            is_frequent = batch["frequent"].to_numpy(zero_copy_only=False)
            yield _build_frequent_rows(
                _unpack_postings(batch["postings"].filter(is_frequent))
            )
            buffered.append(_unpack_postings(batch["postings"].filter(~is_frequent)))
            n_since_compaction += len(buffered[-1])
            if n_since_compaction > SHARD_POSTINGS * 5 // 4:
                # Compact the buffer: only duplicates and frequent shingles can overfill it, and neither need be kept.
                *buffered, overflow = _split_postings_by_frequency(
                    np.concatenate(buffered), max_holders
                )
                n_since_compaction = 0
                yield _build_frequent_rows(overflow)

        buffered = np.concatenate(buffered)
        _, shared, overflow = _split_postings_by_frequency(buffered, max_holders)
        frequencies = _run_lengths(shared[:, _SHINGLE])
        is_rare = np.repeat(frequencies <= max_holders, frequencies)
        yield _build_frequent_rows(np.concatenate([shared[~is_rare], overflow]))
        rare_posting_lists = to_list_array(
            shared[is_rare, _SET],
            lengths_to_offsets(frequencies[frequencies <= max_holders]),
        )
        yield pa.record_batch(
            {
                "set_id": pa.nulls(len(rare_posting_lists), pa.int64()),
                "items": rare_posting_lists,
            }
        )

    postings = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(emit_postings, "shard int, frequent boolean, postings binary")
    )
    return postings.repartitionById(n_shards, col("shard")).mapInArrow(
        build_inverted_index, "set_id long, items array<long>"
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingles, along with the shingle count and set id per text."""
    word_hashes, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    # Zero-pad each text so that one shorter than the shingle size produces a single shingle of all its words.
    starts = offsets[:-1] + np.arange(len(n_words)) * shingle_size
    padded = np.zeros(len(word_hashes) + len(n_words) * shingle_size, np.uint64)
    padded[np.repeat(starts, n_words) + segment_positions(n_words)] = word_hashes
    window_hashes = padded[: len(padded) - shingle_size + 1].copy()
    for step in range(1, shingle_size):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[step : step + len(window_hashes)]

    counts = np.minimum(n_words, np.maximum(n_words - shingle_size + 1, 1))
    shingles = mix_bits(
        window_hashes[np.repeat(starts, counts) + segment_positions(counts)]
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = _is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    shingles = shingles[is_first]
    sizes = segment_sums(is_first.astype(np.int64), offsets)
    return (
        shingles.view(np.int64),
        sizes,
        mix_bits(segment_sums(shingles, lengths_to_offsets(sizes))).view(np.int64),
    )


def _split_postings_by_frequency(
    postings: np.ndarray, max_holders: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate postings and split them into singleton, shared and overflow postings.

    Singletons belong to shingles that occur in only one set. Shared postings are the first ``max_holders + 1`` of each
    remaining shingle, sorted, which is enough to determine whether it is frequent. The rest are overflow.
    """
    order = np.argsort(np.ascontiguousarray(postings[:, _SHINGLE]))
    is_start = _is_run_start(postings[order, _SHINGLE])
    is_repeated = np.zeros(len(postings), bool)
    is_repeated[order[~(is_start & np.roll(is_start, -1))]] = True

    repeated = postings.compress(is_repeated, axis=0)
    repeated = repeated[np.lexsort((repeated[:, _SET], repeated[:, _SHINGLE]))]
    repeated = repeated[
        _is_run_start(repeated[:, _SHINGLE]) | _is_run_start(repeated[:, _SET])
    ]
    frequencies = _run_lengths(repeated[:, _SHINGLE])
    is_singleton = np.repeat(frequencies == 1, frequencies)
    is_overflow = segment_positions(frequencies) > max_holders
    singletons = np.concatenate(
        [postings.compress(~is_repeated, axis=0), repeated[is_singleton]]
    )
    return singletons, repeated[~is_singleton & ~is_overflow], repeated[is_overflow]


def _pack_postings(
    postings: np.ndarray, shards: np.ndarray, frequent: bool
) -> pa.RecordBatch:
    # Downcast the shard ids, since NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order]
    offsets = lengths_to_offsets(_run_lengths(shards))
    # Serialise each row's postings in column-major order, since runs of the same set id compress well.
    postings = postings.take(order, axis=0)
    payloads = [
        postings[start:end].tobytes("F") for start, end in pairwise(offsets.tolist())
    ]
    columns = [
        shards[offsets[:-1]].astype(np.int32),
        np.full(len(payloads), frequent),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["shard", "frequent", "postings"])


def _unpack_postings(payloads: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(payloads)
    values = data.view(np.int64)
    counts = np.diff(offsets) // 16
    shingle_indices = np.repeat(offsets[:-1] // 8, counts) + segment_positions(counts)
    return np.column_stack(
        [values[shingle_indices], values[shingle_indices + np.repeat(counts, counts)]]
    )


def _build_frequent_rows(postings: np.ndarray) -> pa.RecordBatch:
    postings = postings[np.argsort(postings[:, _SET])]
    offsets = lengths_to_offsets(_run_lengths(postings[:, _SET]))
    return pa.record_batch(
        {
            "set_id": postings[offsets[:-1], _SET],
            "items": to_list_array(postings[:, _SHINGLE], offsets),
        }
    )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _run_lengths(values: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(_is_run_start(values)), append=len(values))
