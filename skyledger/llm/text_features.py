"""Text feature hashing for linear models."""

import numpy as np
import pyarrow as pa

from skyledger.llm.text import (
    GOLDEN_RATIO_64,
    segment_ids,
    mix_bits,
    segment_sums,
    text_bytes,
    hash_words,
)

FEATURE_BITS = 20

_STEM_BYTES = (4, 5, 6, 7)
_TEXT_STAT_BINS = 10

_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&|<>@^_~=+{}[]\\/",
    b".,;:!?",
    b" \t\r",
    b"\n",
)


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return feature indices, feature values and per-text offsets. Every text has at least one feature.

    Words and word prefixes of several lengths are weighted by the square root of their relative frequency, to normalise
    for text length. Text statistics, such as the uppercase and distinct-word ratios, are binned and one-hot encoded.
    """
    word_hashes, offsets = hash_words(texts)
    stem_hashes = np.concatenate(
        [hash_words(texts, length)[0] for length in _STEM_BYTES]
    )
    text_indices = segment_ids(offsets)
    n_words = np.maximum(np.diff(offsets), 1)
    next_word_hashes = np.roll(word_hashes, -1)
    next_word_hashes[offsets[1:][np.diff(offsets) > 0] - 1] = 0

    word_keys, word_counts = _count_features(text_indices, word_hashes)
    stem_keys, stem_counts = _count_features(
        np.tile(text_indices, len(_STEM_BYTES)), stem_hashes * GOLDEN_RATIO_64
    )
    bigram_keys, _ = _count_features(
        text_indices, word_hashes * GOLDEN_RATIO_64 + next_word_hashes
    )
    distinct_ratios = [
        np.bincount(keys >> FEATURE_BITS, minlength=len(texts)) / n_words
        for keys in (word_keys, bigram_keys)
    ]
    stats = np.array(
        [
            *distinct_ratios,
            np.log2(n_words) / (2 * _TEXT_STAT_BINS),
            *np.sqrt(_byte_class_ratios(texts)),
        ]
    )
    bins = (stats * _TEXT_STAT_BINS).astype(np.uint64) * len(stats) + np.arange(
        len(stats), dtype=np.uint64
    )[:, None]
    stat_keys, _ = _count_features(
        np.tile(np.arange(len(texts)), len(stats)),
        mix_bits(bins.ravel() + GOLDEN_RATIO_64),
    )

    keys = np.concatenate([word_keys, stem_keys])
    values = np.sqrt(
        np.concatenate([word_counts, stem_counts]) / n_words[keys >> FEATURE_BITS]
    )
    keys, values = np.append(keys, stat_keys), np.append(
        values, np.ones(len(stat_keys))
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    features = (keys & (1 << FEATURE_BITS) - 1).astype(np.int32)
    return (
        features,
        values[order].astype(np.float32),
        np.searchsorted(keys >> FEATURE_BITS, np.arange(len(texts) + 1)),
    )


def _count_features(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, feature) pairs, packed into integer keys, and their counts."""
    return np.unique(
        text_indices << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).view(np.int64),
        return_counts=True,
    )


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES, 1):
        class_lookup[list(class_bytes)] = class_id
    classes = class_lookup.take(data)
    counts = [
        segment_sums((classes == class_id).astype(np.int32), offsets)
        for class_id in range(1, len(_BYTE_CLASSES) + 1)
    ]
    return np.array(counts) / np.maximum(np.diff(offsets), 1)
