"""Encode texts as token ids with the ``tokenizers`` library."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from skyledger.llm.text import to_list_array, lengths_to_offsets

# Larger slices contain more repeated words, so they need fewer lookups overall.
ENCODING_SLICE_BYTES = 10 << 20

# Maximum number of words in a worker's token id cache, at about 40 bytes each.
_REMEMBERED_WORDS = 2_000_000

# Uncached words are encoded in batches of this size, joined by a rare single-token separator.
_WORDS_PER_CALL = 256
_DIVIDER = " ^ "

# Words that tokenizers tend to treat differently at the start of a text, after a space or after a line break.
_PROBE_WORDS = (
    "The",
    "of",
    "it's",
    "'s",
    "1",
    "23",
    ".",
    "--",
    "(x)",
    "e",
    "\u0301",
    "ΟΔΟΣ",
    "語",
    "the",
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition (a few megabytes) so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_encoder(tokenizer_broadcast: Broadcast) -> "Encoder":
    """Return this Python worker's encoder, cached in the worker's copy of the broadcast for reuse across tasks."""
    state = tokenizer_broadcast.value
    if "encoder" not in state:
        # Disable tokenizer parallelism because each task has a single core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        state["encoder"] = Encoder(state["definition"])
    return state["encoder"]


def to_binary_array(ids: np.ndarray, offsets: np.ndarray, dtype: str) -> pa.BinaryArray:
    """Pack each segment of ids as bytes of the given NumPy ``dtype``. Spark transfers binary far faster than arrays."""
    ids = ids.astype(dtype, copy=False)
    offsets_buffer = pa.array(offsets * ids.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(ids)]
    )


class Encoder:
    """Tokenizer wrapper that encodes texts without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. In that case each
    distinct word is encoded once and cached, which is many times faster. Otherwise texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider_ids = self._ids(_DIVIDER)
        self.by_word = len(self._divider_ids) == 1 and self._drops_white_space()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` appended to each text, and the per-text offsets."""
        ids, offsets = (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _drops_white_space(self) -> bool:
        expected_ids = list(chain.from_iterable(map(self._ids, _PROBE_WORDS)))
        separators = [*" \t\n\v\f\r", "  ", "\r\n\n"]
        return all(
            self._ids(sep + sep.join(_PROBE_WORDS) + sep) == expected_ids
            for sep in separators
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each unique word, encoding and caching any cache misses."""
        input_indices = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        is_new = np.ones(len(unique_words), bool)
        is_new[input_indices[cache_hits]] = False
        new_words = unique_words.filter(is_new)
        batch_starts = range(0, len(new_words) + 1, _WORDS_PER_CALL)
        new_ids = pa.concat_arrays(
            [
                self._encode_words(new_words[i : i + batch_starts.step].to_pylist())
                for i in batch_starts
            ]
        )

        take_indices = np.empty(len(unique_words), np.int64)
        take_indices[
            np.concatenate([input_indices[cache_hits], np.flatnonzero(is_new)])
        ] = np.arange(len(unique_words))
        ids = pa.concat_arrays([self._word_ids.take(cache_hits), new_ids]).take(
            take_indices
        )
        if len(self._words) + len(new_words) > _REMEMBERED_WORDS:
            self._words, self._word_ids = unique_words, ids
        else:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in one tokenizer call, falling back to one call per word if any yields the separator's id."""
        ids = np.array(self._ids(_DIVIDER.join([*words, ""])), np.uint32)
        ends = np.flatnonzero(ids == self._divider_ids[0])
        if len(ends) != len(words):
            return to_list_array(*self._encode_whole(pa.array(words)))
        return to_list_array(
            np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])
        )
