"""Text and word-splitting utilities for Spark columns and for NumPy arrays inside tasks.

A word is a sequence of characters other than ASCII whitespace.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_ROUND = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_ROUND = np.uint64(0x94D049BB133111EB)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null valid UTF-8, and any ``extra_columns``."""
    return docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(text_or_empty()).alias("text"),
        *extra_columns
    )


def words(text: Column) -> Column:
    """Split a text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            split_points = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
            for start, end in pairwise([0, *split_points.tolist(), batch.num_rows]):
                yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and offsets such that text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_words(
    texts: pa.Array, max_bytes: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased word, and each text's offsets into the hashes.

    If ``max_bytes`` is set, only a prefix of each word is hashed, as a crude form of stemming.
    """
    lowercased = pc.ascii_lower(texts).cast(pa.large_string())
    data, offsets = text_bytes(
        pc.binary_join_element_wise(lowercased, *pa.array(["", " "], pa.large_string()))
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    if max_bytes:
        lengths = np.minimum(lengths, max_bytes)

    # Read words in 8-byte chunks; the shift discards any bytes past the end of a word.
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = segment_positions(chunk_counts) << 3
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data), "<u8", padded, strides=(1,))[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ]
    chunks <<= (
        np.maximum(8 + chunk_offsets - np.repeat(lengths, chunk_counts), 0) << 3
    ).view(np.uint64)
    sums = segment_sums(
        mix_bits(chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(chunk_counts),
    )
    return mix_bits(sums + lengths.view(np.uint64)), np.searchsorted(starts, offsets)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_ROUND
    values = (values ^ (values >> np.uint64(27))) * _SECOND_ROUND
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
