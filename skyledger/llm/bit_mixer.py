"""NumPy kernels for logistic context mixing over the texts of a single task.

Each byte is coded as eight bits, split into two nibbles. For each context, the preceding bytes (plus the high nibble,
when coding the low one) identify a slot that counts the nibble's 16 possible values. Those counts give the context's
log odds for each of the nibble's four bits, called its *evidence*. Log odds are signed in favour of the observed bit.
Every later step is an odd function of them, so the probabilities of a bit's two values sum to one.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from math import isqrt
from operator import ior

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.text import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    is_word_byte,
    segment_ids,
    segment_positions,
    text_bytes,
)

# These bytes never occur in valid UTF-8. The first pads the history before a text, and the second marks its end.
_BEFORE, _END = 0xFE, 0xFF
_HISTORY_BYTES = 7
# A window filled with end markers. Its history matches no slot.
_END_SENTINEL = np.uint64(2**64 - 1)

_EVIDENCE_SCALE = 12
_PRIOR_COUNT = 0.3
# Upper bound on the loss of a single bit.
_MAX_NATS = 40

# A slot stores the log odds of a 0 at each node of a binary tree. A nibble visits four nodes, and a 1 flips the sign.
NODES_PER_SLOT = 15
_NIBBLES = np.array(np.divmod(np.arange(256), 16))
_PATHS = np.stack([(16 + _NIBBLES >> 4 - bit) - 1 for bit in range(4)], axis=1)
_SIGNS = np.array(
    [[1 - 2 * (byte >> 7 - bit & 1) for bit in range(8)] for byte in range(256)],
    np.int8,
)

# Weights are selected by bit position, whether the byte starts a word, and whether the longest context has evidence.
N_GATES = 4
# The adaptive probability map corrects the mixed log odds based on their magnitude, in bins of width 0.5.
MAP_STEPS = 24
# Log odds x are quantised to the level floor(2x) + ceil(2x), which encodes both the bin and the sign.
_MAX_LEVEL = 2 * (MAP_STEPS - 1)
_LEVELS = np.arange(-_MAX_LEVEL, _MAX_LEVEL + 1)
_LEVEL_SIGNS = (
    np.sign(_LEVELS) * (abs(_LEVELS) // 2 == np.arange(MAP_STEPS)[:, None])
).astype(np.float32)

# AdaGrad learning rate and initial accumulator. The rate caps each weight update, and updates shrink once the
# weight's summed squared gradients exceed the initial accumulator.
_RATE, _INERTIA = 0.1, 100.0
_SHORTEST_STEP, _LONGEST_STEP = 32, 2048

# Chunk sizes for mixing bytes and looking up n-grams, chosen so that the working arrays fit in the CPU cache.
_CHUNK_BYTES, _CHUNK_GRAMS = 5120, 1 << 13
# Bytes processed together in one vectorised step. Their n-gram cache misses share a single lookup.
_STEP_BYTES = 1 << 17

# A worker caches the log odds of at most 2 ** 21 n-grams per context: 67 MB for the longest of four contexts.
_CACHE_BITS = 21


@dataclass(frozen=True)
class Context:
    """A context made up of the preceding ``order`` bytes (1 to 7).

    Each context adds ``2 ** slot_bits`` slots to the model's in-memory capacity. That capacity does not affect scores.
    """

    order: int
    slot_bits: int

    def grams(self, windows: np.ndarray) -> np.ndarray:
        """Mask bytes older than the context with the end marker, which no history contains. Preserves sort order."""
        return windows | np.uint64((1 << 8 * (_HISTORY_BYTES - self.order)) - 1)


@dataclass(frozen=True)
class Slots:
    """A lookup table of sorted, distinct slot ``keys`` with one row of ``evidence`` per key."""

    keys: np.ndarray
    evidence: np.ndarray

    @staticmethod
    def of(batches: Sequence[pa.RecordBatch]) -> "Slots":
        """Build the table from ``key`` and ``evidence`` rows, which may be unsorted and contain duplicates."""
        keys = np.concatenate(
            [np.empty(0, np.int64), *(batch["key"].to_numpy() for batch in batches)]
        )
        keys.sort()
        keys = keys[is_run_start(keys)]
        evidence = np.zeros((len(keys), NODES_PER_SLOT), np.int8)
        for batch in batches:
            rows = (
                text_bytes(batch["evidence"])[0]
                .view(np.int8)
                .reshape(-1, NODES_PER_SLOT)
            )
            evidence[np.searchsorted(keys, batch["key"].to_numpy())] = rows
        return Slots(keys, evidence)

    def find(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each slot exists and, if so, its row index. Both arrays are indexed by (nibble, cell)."""
        keys = cells_to_slots(cells)[0]
        if not len(self.keys):
            return np.zeros(keys.shape, bool), np.zeros_like(keys)
        shift, range_starts, max_range_size = self._ranges
        high_rows = self._advanced(
            range_starts.take(keys[0] >> shift).astype(np.int64),
            keys[0],
            max_range_size,
        )
        # A history has at most 17 slots, stored contiguously.
        rows = np.minimum(
            [high_rows, self._advanced(high_rows, keys[1], 16)], len(self.keys) - 1
        )
        return self.keys.take(rows) == keys, rows

    def odds(self, cells: np.ndarray) -> np.ndarray:
        """Return the log odds of each cell's eight bits, packed one byte each. Missing slots give 0 (even odds)."""
        if not len(self.keys):
            return np.zeros(len(cells), np.uint64)
        found, rows = self.find(cells)
        byte = cells & 255
        nodes = _PATHS.take(byte, axis=2)
        nodes += NODES_PER_SLOT * rows[:, None]
        log_odds = self.evidence.take(nodes) * found[:, None]
        return (log_odds.reshape(8, -1).T.copy() * _SIGNS.take(byte, axis=0)).view(
            np.uint64
        )[:, 0]

    def odds_by_context(
        self, windows: np.ndarray, contexts: tuple[Context, ...]
    ) -> np.ndarray:
        """Return ``odds`` by (context, window). The cache lives on this table, so a worker reuses it across tasks."""
        if contexts not in self._memos:
            self._memos[contexts] = _Memo(contexts, self)
        return self._memos[contexts].odds(windows, self).T

    @cached_property
    def _memos(self) -> dict[tuple[Context, ...], "_Memo"]:
        return {}

    @cached_property
    def _ranges(self) -> tuple[int, np.ndarray, int]:
        """A prefix index: the shift that maps a key to its range, each range's first row, and the largest range size."""
        bits = max(len(self.keys).bit_length() - 1, 1)
        sizes = np.bincount(
            (self.keys >> 64 - bits) + (1 << bits - 1), minlength=1 << bits
        ).astype(np.uint32)
        return (
            64 - bits,
            np.roll(np.cumsum(sizes, dtype=np.uint32) - sizes, 1 << bits - 1),
            int(sizes.max()),
        )

    def _advanced(
        self, rows: np.ndarray, targets: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Advance each row index to the first key >= its target. Most are nearby, and all within ``max_distance``."""

        def binary_search(
            rows: np.ndarray, targets: np.ndarray, bits: int
        ) -> np.ndarray:
            for bit in reversed(range(bits)):
                rows = rows + (
                    self.keys.take(rows + ((1 << bit) - 1), mode="clip") < targets
                ) * (1 << bit)
            return rows

        rows = binary_search(rows, targets, 2)
        if len(
            unresolved := np.flatnonzero(self.keys.take(rows, mode="clip") < targets)
        ):
            rows[unresolved] = binary_search(
                rows[unresolved], targets[unresolved], max_distance.bit_length()
            )
        return rows


class _Memo:
    """A direct-mapped cache of per-context log odds for recent n-grams, so most bytes skip the slot search.

    Each entry stores the full n-gram of the longest context, so hash collisions never return the wrong log odds. An
    order-1 context has so few n-grams that all its log odds are precomputed, and its column stores the cache key instead.
    """

    def __init__(self, contexts: tuple[Context, ...], slots: Slots):
        self.context = get_longest_context(contexts)
        self.n_contexts = len(contexts)
        self.column = contexts.index(self.context)
        self.gram_column = next(
            (i for i, context in enumerate(contexts) if context.order == 1),
            len(contexts),
        )
        self.shorter = {
            i: context
            for i, context in enumerate(contexts)
            if i not in (self.column, self.gram_column)
        }
        self.listed = None
        if self.gram_column < len(contexts):
            bigrams = np.arange(1 << 16, dtype=np.uint64) << 48
            self.listed = slots.odds(
                grams_to_cells(contexts[self.gram_column].grams(bigrams))
            )
        self.bits = min(
            max(len(slots.keys).bit_length(), 1),
            10 + 2 * self.context.order,
            _CACHE_BITS,
        )
        self.rows = np.zeros(
            (1 << self.bits, max(len(contexts), self.gram_column + 1)), np.uint64
        )
        self.rows[:, self.gram_column] = _END_SENTINEL

    def odds(self, windows: np.ndarray, slots: Slots) -> np.ndarray:
        """Return log odds by (window, context). Cache misses are looked up in ``slots`` and then cached."""
        rows = np.empty((len(windows), self.rows.shape[1]), np.uint64)
        is_miss = np.empty(len(windows), bool)
        for chunk in _iter_chunks(len(windows)):
            grams = self.context.grams(windows[chunk])
            self.rows.take(self._hashes(grams), axis=0, mode="clip", out=rows[chunk])
            np.not_equal(rows[chunk, self.gram_column], grams, out=is_miss[chunk])
            self._complete(rows[chunk], grams)
        if len(misses := np.flatnonzero(is_miss)):
            grams = self.context.grams(windows[misses])
            row_dtype = f"V{rows.strides[0]}"
            fetched = np.empty((len(misses), rows.shape[1]), np.uint64)
            if self.shorter:
                for column, log_odds in zip(
                    self.shorter,
                    slots.odds_by_context(grams, tuple(self.shorter.values())),
                ):
                    fetched[:, column] = log_odds
            if self.column != self.gram_column:
                for chunk in _iter_chunks(len(misses)):
                    fetched[chunk, self.column] = slots.odds(
                        grams_to_cells(grams[chunk])
                    )
            fetched[:, self.gram_column] = grams
            self.rows.view(row_dtype).put(self._hashes(grams), fetched.view(row_dtype))
            self._complete(fetched, grams)
            rows.view(row_dtype).put(misses, fetched.view(row_dtype))
        return rows[:, : self.n_contexts]

    def _hashes(self, grams: np.ndarray) -> np.ndarray:
        hashes = grams >> 32
        hashes ^= grams
        hashes *= GOLDEN_RATIO_64
        return np.right_shift(hashes, 64 - self.bits, out=hashes).view(np.int64)

    def _complete(self, rows: np.ndarray, grams: np.ndarray) -> None:
        if self.listed is not None:
            rows[:, self.gram_column] = self.listed.take(
                (grams >> 48).view(np.int64), mode="clip"
            )


@dataclass(frozen=True)
class Texts:
    """Normalised model input: ASCII-lowercased words, each followed by one space, and then an end marker.

    ``windows[starts[i] + n]`` holds byte ``n`` of text ``i`` in its top byte and the seven preceding bytes below it.
    """

    windows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Texts":
        """Normalise an Arrow text column, which must not contain nulls."""
        prefix, suffix, separator = pa.array(
            [bytes([_BEFORE] * _HISTORY_BYTES), bytes([0x20, _END]), b""],
            pa.large_binary(),
        )
        lowered = pc.ascii_lower(texts).cast(pa.large_binary())
        data, offsets = text_bytes(
            pc.binary_join_element_wise(prefix, lowered, suffix, separator)
        )
        in_word = is_word_byte(data)
        text_starts = offsets[:-1] + _HISTORY_BYTES
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[text_starts] = in_word[text_starts]
        offsets = offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        data = np.maximum(data, ~in_word * np.uint8(0x20))[keep_mask]
        windows = np.ndarray(len(data) - _HISTORY_BYTES, "<u8", data, strides=(1,))
        return Texts(windows, offsets[:-1], np.diff(offsets) - _HISTORY_BYTES)

    def tally(self, context: Context) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct n-grams of all texts and their counts."""
        grams = context.grams(self.windows)
        grams.sort()
        run_starts = np.flatnonzero(is_run_start(grams))
        grams, counts = grams.take(run_starts), np.diff(run_starts, append=len(grams))
        in_text = grams >> 56 != _BEFORE
        return grams[in_text], counts[in_text]

    def stretches(self, length: int) -> np.ndarray:
        """Return a strided view of ``length`` consecutive windows per position. Rows overlap, so each adds one byte."""
        parts = [
            self.windows[:-1].astype(np.uint8),
            self.windows[-1:].view(np.uint8),
            np.zeros(length, np.uint8),
        ]
        return np.ndarray(
            (len(self.windows), length), "<u8", np.concatenate(parts), strides=(1, 1)
        )

    def all_windows(self) -> Iterator[np.ndarray]:
        """Yield the window of every byte, in chunks that fit in the CPU cache."""
        positions = np.repeat(self.starts, self.lengths) + segment_positions(
            self.lengths
        )
        for start in range(0, len(positions), _CHUNK_GRAMS):
            yield self.windows[positions[start : start + _CHUNK_GRAMS]]


def get_longest_context(contexts: Sequence[Context]) -> Context:
    """Return the highest-order context, whose n-grams contain those of all the others."""
    return max(contexts, key=lambda context: context.order)


def grams_to_cells(grams: np.ndarray) -> np.ndarray:
    """Encode each n-gram as a cell: a collision-free hash of its history in the top seven bytes, then the next byte."""
    return ((grams << 8) * GOLDEN_RATIO_64 | grams >> 56).view(np.int64)


def cells_to_slots(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return slot keys and nibble values, both indexed by (nibble, cell). Distinct histories never share a key."""
    history = cells & ~255
    high = cells >> 4 & 15
    low = cells & 15
    return np.stack([history, history + high + 1]), np.stack([high, low])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first element is always true."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def counts_to_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert each slot's 16 counts to scaled log odds at its tree nodes."""
    levels = []
    for _ in range(4):
        zeros, ones = counts[:, ::2], counts[:, 1::2]
        levels.insert(0, np.log((zeros + _PRIOR_COUNT) / (ones + _PRIOR_COUNT)))
        counts = zeros + ones
    return np.rint(np.hstack(levels) * _EVIDENCE_SCALE).clip(-127, 127).astype(np.int8)


def missing_slots(
    texts: Texts, contexts: Sequence[Context], slots: Slots
) -> pa.ListArray:
    """Return the keys needed to code each text that are missing from ``slots``. Lists may contain duplicates."""
    grams, inverse = _deduplicate_grams(
        np.concatenate(list(texts.all_windows())), get_longest_context(contexts)
    )
    positions, keys = [], []
    for context in contexts:
        context_grams, context_inverse = _deduplicate_grams(grams, context)
        cells = grams_to_cells(context_grams)
        for slot_keys, found in zip(cells_to_slots(cells)[0], slots.find(cells)[0]):
            positions.append(np.flatnonzero(~found[context_inverse][inverse]))
            keys.append(slot_keys[context_inverse[inverse[positions[-1]]]])
    text_ids = segment_ids(lengths_to_offsets(texts.lengths))[np.concatenate(positions)]
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts.lengths)))
    return to_list_array(
        np.concatenate(keys)[np.argsort(text_ids, kind="stable")], offsets
    )


def build_initial_state(n_contexts: int) -> np.ndarray:
    """Return the weights and adaptive probability map of an untrained mixer as a single vector."""
    weights = np.arange(1, n_contexts + 1) ** 2
    return np.concatenate(
        [np.repeat(weights / weights.sum(), N_GATES * 8), np.zeros(MAP_STEPS)]
    ).astype(np.float32)


def compute_code_lengths(
    texts: Texts,
    contexts: Sequence[Context],
    evidence: Slots,
    initial_state: np.ndarray,
    *extra_evidence: Slots,
    with_bits: bool = True,
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return each text's code length in bits (``None`` unless ``with_bits``) and its final mixer state.

    Every text starts from ``initial_state``. Each step is predicted before the mixer is updated on it, so no prediction
    sees its own target. Steps get longer further into the text, and each step is vectorised across many texts.
    """
    sources = [evidence, *(extra for extra in extra_evidence if len(extra.keys))]
    strided_windows = texts.stretches(_LONGEST_STEP)
    order = np.argsort(-texts.lengths)
    starts = texts.starts[order]
    lengths = texts.lengths[order]
    states = np.tile(initial_state, (len(order), 1))
    nats = np.zeros(len(order))
    sum_sq_grads = np.full_like(states, _INERTIA)
    position = 0
    while n_active := np.count_nonzero(lengths > position):
        step = min(max(position // 6, _SHORTEST_STEP), _LONGEST_STEP)
        for batch in _iter_chunks(n_active, _STEP_BYTES // step):
            windows, remaining = (
                strided_windows[starts[batch] + position, :step],
                lengths[batch] - position,
            )
            is_past_end = (
                np.arange(step, dtype=np.int16)
                >= np.minimum(remaining, step).astype(np.int16)[:, None]
            )
            windows[is_past_end] = _END_SENTINEL
            windows = np.append(windows, _END_SENTINEL)
            log_odds = reduce(
                ior,
                (slots.odds_by_context(windows, tuple(contexts)) for slots in sources),
            )
            gates = (windows.view(np.uint8)[6::8] == 0x20) + np.uint8(2) * (
                log_odds[-1].astype(np.uint8) != 0
            )
            gates = gates[:-1].reshape(-1, step) + np.uint8(N_GATES) * is_past_end
            with np.errstate(over="ignore"):
                losses, neg_grads = _compute_loss_and_updates(
                    np.ascontiguousarray(log_odds.T), gates, states[batch], with_bits
                )
            sum_sq_grads[batch] += neg_grads * neg_grads
            states[batch] += _RATE * neg_grads / np.sqrt(sum_sq_grads[batch])
            nats[batch] += losses
        position += step
    inverse_order = np.argsort(order)
    return nats[inverse_order] / np.log(2) if with_bits else None, states[inverse_order]


def _iter_chunks(length: int, size: int = _CHUNK_GRAMS) -> Iterator[slice]:
    return (slice(start, min(start + size, length)) for start in range(0, length, size))


def _deduplicate_grams(
    windows: np.ndarray, context: Context
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context's deduplicated n-grams, roughly sorted by cell, and each window's index into them.

    ``sort`` is much faster than ``argsort``, so each window's index replaces the low bits of its cell. As a result, an
    occasional duplicate may remain.
    """
    index_bits = len(windows).bit_length()
    sort_keys = np.arange(len(windows))
    for chunk in _iter_chunks(len(windows)):
        cells = grams_to_cells(context.grams(windows[chunk]))
        sort_keys[chunk] |= (cells >> index_bits ^ cells & 255) << index_bits
    sort_keys.sort()
    distinct = []
    inverse = np.empty(len(windows), np.uint32)
    count = 0
    for chunk in _iter_chunks(len(windows)):
        indices = sort_keys[chunk] & (1 << index_bits) - 1
        grams = context.grams(windows[indices])
        is_new = is_run_start(grams)
        inverse[indices] = np.cumsum(is_new, dtype=np.uint32) - 1 + count
        distinct.append(grams.compress(is_new))
        count += len(distinct[-1])
    return np.concatenate(distinct), inverse


def _group_by_gate(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group bytes into fixed-size blocks that share a text and gate, and thus weights. Skip bytes with no valid gate.

    Returns the byte indices with one column per block, each block's ``text_id * N_GATES + gate``, and its padding count.
    Padding entries point one past the last byte.
    """
    step = gates.shape[1]
    block_size = isqrt(step // 2)
    by_gate = np.flatnonzero(
        gates[:, None] == np.arange(N_GATES, dtype=np.uint8)[:, None]
    )
    offsets = np.searchsorted(by_gate, step * np.arange(len(gates) * N_GATES + 1))
    n_blocks = -(-np.diff(offsets) // block_size)
    groups = segment_ids(lengths_to_offsets(n_blocks))
    block_starts = offsets.take(groups) + block_size * segment_positions(n_blocks)
    positions = np.arange(block_size)[:, None]
    n_filled = np.minimum(offsets.take(groups + 1) - block_starts, block_size)
    byte_indices = by_gate.take(block_starts + positions, mode="clip")
    byte_indices -= step * (groups - groups // N_GATES)
    byte_indices[positions >= n_filled] = gates.size
    return byte_indices, groups, block_size - n_filled


def _compute_loss_and_updates(
    log_odds: np.ndarray, gates: np.ndarray, states: np.ndarray, with_loss: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's loss in nats and its negative gradients for one step.

    ``gates`` is indexed by (text, byte). ``log_odds`` is indexed by (byte, context) and ends with a zero row for padding.
    """
    byte_indices, groups, n_padding = _group_by_gate(gates)
    n_contexts = log_odds.shape[1]
    n_texts = len(gates)
    block_size = len(byte_indices)
    text_ids = groups // N_GATES
    weights = (
        states[:, :-MAP_STEPS].reshape(n_texts, n_contexts, N_GATES, 8).swapaxes(0, 1)
    )
    weights = np.divide(weights, _EVIDENCE_SCALE, order="C").reshape(n_contexts, -1, 8)
    corrections = (-states[:, -MAP_STEPS:] @ _LEVEL_SIGNS).ravel()
    level_offsets = (
        (_MAX_LEVEL + len(_LEVELS) * text_ids).astype(np.int32).repeat(8).reshape(-1, 8)
    )
    one, clip_min, clip_max = (
        np.array(value, np.float32) for value in (1, 1 - MAP_STEPS, MAP_STEPS - 1)
    )

    # Set the dtype explicitly: ``add.at`` is many times slower with a dtype inherited from an unpickled array.
    losses = np.empty((len(groups), 8), np.float32)
    level_grads = np.zeros(len(corrections), np.float32)
    block_grads = np.empty((n_contexts, len(groups), 8), np.float32)
    columns = np.arange(n_contexts)[:, None, None]
    # All chunks share these buffers and reuse each as soon as it is free, to keep them in the CPU cache.
    float_buffer = np.empty((n_contexts + 3) * 8 * _CHUNK_BYTES, np.float32)
    index_buffer = np.empty(8 * _CHUNK_BYTES, np.intp)
    for chunk in _iter_chunks(len(groups), _CHUNK_BYTES // block_size):
        evidence = log_odds.take(
            n_contexts * byte_indices[:, chunk] + columns, mode="clip"
        ).view(np.int8)
        arrays = float_buffer[: (n_contexts + 3) * evidence[0].size].reshape(
            n_contexts + 3, block_size, -1
        )
        inputs, mixed, scratch, rounded, levels = (
            arrays[3:],
            *arrays[:3],
            index_buffer[: evidence[0].size],
        )
        inputs[:] = evidence
        np.einsum(
            "cmb,cb->mb",
            inputs,
            weights.take(groups[chunk], axis=1).reshape(n_contexts, -1),
            out=mixed,
        )

        np.floor(
            np.add(mixed, mixed, out=scratch).clip(clip_min, clip_max, out=scratch),
            out=rounded,
        )
        rounded += np.ceil(scratch, out=scratch)
        int_levels = scratch.view(np.int32)
        int_levels[:] = rounded
        int_levels += level_offsets[chunk].ravel()
        levels[:] = int_levels.ravel()
        corrections.take(levels, mode="clip", out=scratch.ravel())
        inverse_probs = np.exp(np.subtract(scratch, mixed, out=mixed), out=scratch)
        inverse_probs += one
        if with_loss:
            losses[chunk] = _log_loss_nats(inverse_probs).reshape(-1, 8)
        errors = np.subtract(
            one, np.divide(one, inverse_probs, out=scratch), out=scratch
        )

        block_grads[:, chunk] = np.einsum("cmb,mb->cb", inputs, errors).reshape(
            n_contexts, -1, 8
        )
        np.add.at(level_grads, levels, errors.ravel())

    gate_grads = np.zeros_like(weights)
    group_starts = np.flatnonzero(is_run_start(groups))
    gate_grads[:, groups[group_starts]] = np.add.reduceat(
        block_grads, group_starts, axis=1
    )
    weight_grads = (
        gate_grads.reshape(n_contexts, n_texts, -1).swapaxes(0, 1).reshape(n_texts, -1)
        / _EVIDENCE_SCALE
    )
    # A padding byte has no evidence, so it adds no gradient and exactly eight bits of loss, which are subtracted here.
    losses = (
        np.bincount(text_ids, losses @ np.ones(8) - 8 * np.log(2) * n_padding)
        if with_loss
        else np.zeros(n_texts)
    )
    return losses, np.hstack(
        [weight_grads, level_grads.reshape(n_texts, -1) @ _LEVEL_SIGNS.T]
    )


def _log_loss_nats(inverse_probs: np.ndarray) -> np.ndarray:
    """Return the log loss of each column of bits. Uses one logarithm per column unless a bit's loss may need clipping."""
    nats = np.log(inverse_probs.prod(axis=0))
    if len(over_limit := np.flatnonzero(nats > _MAX_NATS)):
        nats[over_limit] = np.minimum(
            np.log(inverse_probs.take(over_limit, axis=1)), _MAX_NATS
        ).sum(axis=0)
    return nats
