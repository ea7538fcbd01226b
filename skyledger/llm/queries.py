"""The text operators on a corpus snapshot: a folder with ``documents.parquet`` and, for grading, ``labels.parquet``.

Where an operator's output is bulky, its query reports counts and checksums, by which two runs can be compared.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    crc32,
    lit,
    size,
    sort_array,
    when,
)

from skyledger.llm import (
    context_mixing,
    jaccard_join,
    ordinal_quality,
    pattern_packing,
    rule_ledger,
    source_mix,
    token_files,
    unigram,
)
from skyledger.llm.text import select_id_and_text
from skyledger.llm.tokens import get_tokenizer_path
from skyledger.sources.snapshot import read_table
from skyledger.storage.scratch import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID, STREAM_END_ID = 0, 2

JUNK, ABUSIVE, GOOD = range(3)


def cycling_weights(
    sources: Sequence[source_mix.Source],
) -> dict[source_mix.Source, float]:
    """Assign the weights 1, 2, 3 to the sources in round-robin order."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


MIX_CONFIG = source_mix.MixConfig(cycling_weights)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is more likely than not to be good.

    The ``quality`` and ``toxic`` labels map to three grades: junk, well-formed but abusive, and good.
    """
    docs = read_table(spark, data_dir, "documents")
    quality = col("quality")
    toxic = col("toxic")
    grade = when(quality == 0, JUNK).when(
        quality == 1, when(toxic == 1, ABUSIVE).when(toxic == 0, GOOD)
    )
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return ordinal_quality.grade(
        docs, ordinal_quality.fit(docs, labels), min_grade=GOOD
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's persisted rule results, with its outcome under the minimal and current policies."""
    rule_results = rule_ledger.write_rule_results(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "ledger")
    )
    policy_results = rule_ledger.apply_policy(rule_results).withColumn(
        "base_failed", ~rule_ledger.MINIMAL.keeps(col("failed"))
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return policy_results.select(
        *leading_columns,
        *(name for name in policy_results.columns if name not in leading_columns),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, its sampled word count, and its assigned shards."""
    mix_plan = source_mix.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    by_document = mix_plan.groupBy(
        "row_id", "doc_id", "size", "source_size", "target", "source"
    )
    return by_document.agg(sort_array(collect_list("shard")).alias("shards")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (size("shards") * col("size")).alias("taken"),
        "source",
        "shards",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at 0.8 Jaccard similarity over five-word shingles."""
    return jaccard_join.similarity_classes(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pattern_packing.pack(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(TOKENIZER),
        PACKING_END_ID,
    )
    checksum = arrow_udf(_widened_crc32, "long")("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the context-mixing model and the unigram baseline.

    A fifth of the documents, selected by a checksum of the id, is held out from training for both models. Documents
    with a null id are never held out.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    vocabulary = unigram.count_tokens(docs.filter(~is_held_out))
    model = context_mixing.train(docs.filter(~is_held_out))
    texts = model.with_rare_slots(select_id_and_text(docs))
    cost = model.cost(col("text")).alias("cost")
    return unigram.unigram_scores(
        texts, vocabulary, cost, inputs=[context_mixing.RARE_SLOTS]
    ).select(
        *("doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        *context_mixing.score_columns(col("cost")),
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(TOKENIZER),
        STREAM_END_ID,
    )
    tokens = token_files.read_tokens(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _widened_crc32(pieces: pa.Array) -> pa.Array:
    """Compute the CRC-32 of 16-bit ids upcast to 32 bits, so that it is independent of the storage dtype."""
    return pa.array(
        [
            zlib.crc32(np.frombuffer(ids, "<u2").astype("<u4"))
            for ids in pieces.to_pylist()
        ],
        pa.int64(),
    )
