"""A word unigram model with add-half smoothing, used as a baseline for language model scores.

Tokens are ASCII-lowercased words, identified by 64-bit hashes, plus one end token per document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from skyledger.llm.text import (
    to_list_array,
    lengths_to_offsets,
    select_id_and_text,
    slice_batches,
    segment_sums,
    hash_words,
)
from skyledger.storage.scratch import new_scratch_path, materialise_to_parquet

# Broadcast up to this many of the most frequent tokens, at 16 bytes each. The rest are looked up with a join.
MAX_COMMON_TOKENS = 500_000

_END_TOKEN = 0
_COUNT_BATCH_TOKENS = 4_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Token frequencies (``token``, ``count``), with the total and distinct token counts."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int


def count_tokens(docs: DataFrame) -> Vocabulary:
    """Build a vocabulary by counting tokens across all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches):
            buffer.append(_tokenize(batch["text"])[0])
            if sum(map(len, buffer)) >= _COUNT_BATCH_TOKENS:
                yield _count_token_batch(buffer)
                buffer = []
        if buffer:
            yield _count_token_batch(buffer)

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_partition, "token long, count long")
    )
    total_counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    counts = materialise_to_parquet(
        total_counts, new_scratch_path(docs.sparkSession, "vocabulary")
    )
    n_tokens, n_distinct = counts.agg(F.sum("count"), count("*")).first()
    return Vocabulary(counts, n_tokens or 0, n_distinct)


def unigram_scores(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *extra_columns: Column,
    inputs: Sequence[str] = (),
    common_tokens: int = MAX_COMMON_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and the log10 ``base_score`` per document.

    A token with count c scores log10((c + 0.5) / (N + 0.5 (V + 1))). ``extra_columns`` are computed in the same pass
    and appended to the output. They may reference ``doc_id``, ``text`` and any ``docs`` columns listed in ``inputs``.
    """
    spark = docs.sparkSession
    common_broadcast = spark.sparkContext.broadcast(
        _collect_most_common(vocabulary, common_tokens)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _score_common_tokens(batch["text"], *common_broadcast.value)
                for batch in slices
            ]
        )

    common_scores = arrow_udf(
        score_batch, "n_tokens long, n_known long, logs double, others array<long>"
    )("text")
    df = select_id_and_text(docs, *map(col, inputs)).select(
        "doc_id", common_scores.alias("_found"), *extra_columns
    )
    passthrough_columns = df.columns[2:]
    df = materialise_to_parquet(
        df.withColumn("_row", monotonically_increasing_id()),
        new_scratch_path(spark, "scores"),
    )

    rare_tokens = df.select("_row", explode("_found.others").alias("token")).join(
        vocabulary.counts, "token", "left"
    )
    rare_scores = rare_tokens.groupBy("_row").agg(
        count("count").alias("_known"),
        F.sum(log10(coalesce("count", lit(0)) + 0.5)).alias("_logs"),
    )
    log_count_sum = col("_found.logs") + coalesce("_logs", lit(0))
    log_denominator = log10(
        lit(vocabulary.n_tokens + 0.5 * (vocabulary.n_distinct + 1))
    )
    return df.join(rare_scores, "_row", "left").select(
        "doc_id",
        "_found.n_tokens",
        (col("_found.n_known") + coalesce("_known", lit(0))).alias("n_known"),
        (log_count_sum - col("_found.n_tokens") * log_denominator).alias("base_score"),
        *passthrough_columns,
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, offsets = hash_words(texts)
    return np.insert(
        word_hashes.view(np.int64), offsets[1:], _END_TOKEN
    ), offsets + np.arange(len(offsets))


def _count_token_batch(tokens: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.unique(np.concatenate(tokens), return_counts=True)), ["token", "count"]
    )


def _collect_most_common(
    vocabulary: Vocabulary, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect sorted tokens and counts, using the lowest power-of-two count threshold that keeps at most ``limit``."""
    log2_bucket = floor(log2("count"))
    histogram = sorted(
        vocabulary.counts.groupBy(log2_bucket).agg(count("*")).collect(), reverse=True
    )
    top_buckets = [
        row[0]
        for row, total in zip(histogram, np.cumsum([row[1] for row in histogram]))
        if total <= limit
    ]
    common_table = (
        vocabulary.counts.filter(log2_bucket.isin(top_buckets))
        .toArrow()
        .sort_by("token")
    )
    return common_table["token"].to_numpy(), common_table["count"].to_numpy()


def _score_common_tokens(
    texts: pa.Array, common_hashes: np.ndarray, counts: np.ndarray
) -> pa.StructArray:
    tokens, offsets = _tokenize(texts)
    unique_tokens, inverse = np.unique(tokens, return_inverse=True)
    positions = np.searchsorted(common_hashes, unique_tokens)
    is_common = positions < len(common_hashes)
    is_common[is_common] = (
        common_hashes[positions[is_common]] == unique_tokens[is_common]
    )
    log_counts = np.zeros(len(unique_tokens))
    log_counts[is_common] = np.log10(counts[positions[is_common]] + 0.5)

    is_known = is_common[inverse]
    n_tokens = np.diff(offsets)
    n_known = segment_sums(is_known.astype(np.int64), offsets)
    rare_tokens = to_list_array(
        tokens[~is_known], lengths_to_offsets(n_tokens - n_known)
    )
    fields = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "logs": segment_sums(log_counts[inverse], offsets),
        "others": rare_tokens,
    }
    return pa.record_batch(fields).to_struct_array()
