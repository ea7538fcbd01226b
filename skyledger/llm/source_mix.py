"""Mix sources by target weight into shards that each approximate a random sample of the full mix.

1. Each source gets a target word count. Its documents are put in seeded random order, repeated if necessary, truncated
   at the target and split into fixed-size blocks of words. The number of blocks is the source's exact quota.
2. Quotas are split down a binary tree over the output shards. Each node samples its left child's share of every source
   from the multivariate hypergeometric distribution (sampling without replacement). As a result, shards are evenly
   sized, their composition varies as it would under a global shuffle, and each source's blocks sum to its quota.
3. Each shard gets a range of draw indices per source, which a permutation of the source's blocks maps to disjoint
   blocks. Documents are then shuffled within each shard.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.offsets import with_exclusive_prefix_sum
from skyledger.llm.text import WORD_PATTERN, segment_positions, text_or_empty
from skyledger.storage.scratch import new_scratch_path, materialise_to_parquet

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Weights are configuration and every tree node samples across all sources, so exceeding this limit raises an error.
MAX_SOURCES = 100_000

# NumPy's sampler requires a population under one billion, so the block size grows if a mix would exceed this count.
_MAX_BLOCKS = 900_000_000

# Bucketing for each source's prefix sum: the minimum bucket count and the approximate maximum documents per bucket.
_STRETCHES, _STRETCH_DOCS = 256, 100_000

_SOURCES_SCHEMA = pa.schema(
    dict(
        source=pa.string(),
        _source=pa.int64(),
        source_size=pa.int64(),
        target=pa.float64(),
        _docs=pa.int64(),
    )
)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources found (in code point
    order, null last). Null is treated as a regular source, and sources without a weight are excluded. The mix has
    ``share`` times the word count of the corpus, and no document is sampled more than ``max_epochs`` times.
    """

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 4096
    min_shards: int = 1024
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each document sample to a shard without shuffling any text. ``docs`` must also have a ``source`` column.

    Returns one row per sample, plus one with a null ``shard`` for each unsampled document. Columns: ``row_id`` (unique
    per input row), ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the zero-based
    ``epoch``, ``shard`` and ``content`` (a row hash). Each source's sampled word count is within half a document of its
    target, and its documents' sample counts differ by at most one. Documents with no words are never sampled. The
    result depends only on the rows and the config, not on row order or partitioning.
    """
    spark = docs.sparkSession
    doc_sizes = docs.select(
        monotonically_increasing_id().alias("row_id"),
        "doc_id",
        col("source").cast("string"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("_lot"),
        _row_hash(docs).alias("content"),
    )
    doc_sizes = materialise_to_parquet(doc_sizes, new_scratch_path(spark, "sizes"))
    sources = _compute_source_targets(doc_sizes, config)

    targets = sources["target"].to_numpy()
    block_words = max(config.block_words, math.ceil(targets.sum() / _MAX_BLOCKS))
    blocks = _assign_blocks_to_shards(
        spark, np.ceil(targets / block_words).astype(np.int64), config
    )
    samples = _repeat_for_epochs(doc_sizes, spark.createDataFrame(sources)).withColumn(
        "_block", floor(col("_middle") / block_words)
    )
    assigned_df = samples.join(blocks, ["_source", "_block"], "left")
    is_sampled = (col("size") > 0) & (col("_middle") < col("target"))
    shard = when(is_sampled, col("shard")).alias("shard")
    return assigned_df.select(
        "row_id",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "epoch",
        shard,
        "content",
    )


def mix(
    docs: DataFrame, config: MixConfig, shard_column: str | None = None
) -> DataFrame:
    """Return one row of ``docs`` per sample in ``plan_mix``, grouped by shard and shuffled within each shard.

    If ``shard_column`` is set, the shard id is added under that name, replacing any existing column of the same name.
    """
    samples = (
        plan_mix(docs, config)
        .filter(col("shard").isNotNull())
        .select("content", "epoch", "shard")
    )
    # Duplicate rows each have their own samples in the plan, so deduplicate before joining to avoid fan-out.
    unique_docs = docs.select(
        _row_hash(docs).alias("content"), struct("*").alias("row")
    ).dropDuplicates(["content"])
    shuffled_df = (
        unique_docs.join(samples, "content")
        .repartition("shard")
        .sortWithinPartitions("shard", xxhash64(lit(config.seed), "content", "epoch"))
    )
    row = (
        col("row").withField(f"`{shard_column}`", col("shard"))
        if shard_column
        else col("row")
    )
    return shuffled_df.select(row.alias("row")).select("row.*")


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_epochs: int
) -> np.ndarray:
    """Allocate ``total`` by weight, cap each source at ``max_epochs`` times its size and redistribute the excess."""
    caps = max_epochs * sizes.astype(np.float64)
    is_active = weights > 0
    targets = np.zeros(len(sizes))
    while is_active.any():
        targets[is_active] = (
            (total - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap], is_active = caps[exceeds_cap], is_active & ~exceeds_cap
    return targets


def compute_shard_draws(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's first draw index and draw count for each source.

    Traverses the tree from the root to the shard. Each node seeds its own RNG, so all its shards see the same split.
    """
    total_blocks = int(quotas.sum())
    first_draws = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        mid = (low + high) // 2
        left_blocks = total_blocks * mid // n_shards - total_blocks * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_blocks)
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            first_draws = first_draws + left_quotas
            quotas = quotas - left_quotas
            low = mid
    return first_draws, quotas


def _row_hash(docs: DataFrame) -> Column:
    """Hash all columns of a row. Spark's built-in hash alone skips nulls and rejects maps and variants."""
    hash_inputs = []
    for name, dtype in docs.dtypes:
        column = col(f"`{name.replace('`', '``')}`")
        hash_inputs += [
            column.isNull(),
            column.cast("string") if "map<" in dtype or "variant" in dtype else column,
        ]
    return xxhash64(*hash_inputs)


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> pa.Table:
    source_stats = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"), count("*"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; group them before mixing")
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, counts = ([row[i] for row in source_stats] for i in range(3))
    weights_by_source = (
        config.weights(names) if callable(config.weights) else config.weights
    )
    weights = np.array([weights_by_source.get(name, 0) for name in names], np.float64)
    targets = compute_capped_targets(
        np.array(sizes), weights, config.share * sum(sizes), config.max_epochs
    )
    return pa.table(
        [names, range(len(names)), sizes, targets, counts], schema=_SOURCES_SCHEMA
    )


def _repeat_for_epochs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Emit each document once, plus once per additional epoch in which its ``_middle`` offset is below the target."""
    source_lookup = broadcast(sources.withColumnRenamed("source", "_name"))
    n_buckets = greatest(lit(_STRETCHES), ceil(col("_docs") / _STRETCH_DOCS))
    df = doc_sizes.join(source_lookup, col("source").eqNullSafe(col("_name")))
    df = df.withColumn("_stretch", pmod("_lot", n_buckets))
    df = with_exclusive_prefix_sum(
        df, col("size"), "_before", "_source", "_stretch", ["_lot", "content", "row_id"]
    )

    midpoint = col("_before") + col("size") / 2
    n_epochs = when(
        col("size") > 0, ceil((col("target") - midpoint) / col("source_size"))
    )
    samples = df.withColumn(
        "epoch", explode(sequence(lit(0), greatest(n_epochs - 1, lit(0))))
    )
    return samples.withColumn("_middle", midpoint + col("epoch") * col("source_size"))


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, config: MixConfig
) -> DataFrame:
    """Return the ``shard`` assignment for every block of every source."""
    total_blocks = int(quotas.sum())
    seed = config.seed
    n_shards = min(
        total_blocks,
        max(config.min_shards, math.ceil(total_blocks / config.shard_blocks)),
    )
    # A source's draw d maps to block (step * d + shift) mod quota, a permutation because step and quota are coprime.
    shifts = np.random.default_rng(seed).integers(np.maximum(quotas, 1))
    steps = np.ceil(quotas * (math.sqrt(5) - 1) / 2).astype(np.int64)
    while (has_common_factor := np.gcd(steps, quotas) > 1).any():
        steps += has_common_factor

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                first_draws, counts = compute_shard_draws(quotas, n_shards, shard, seed)
                source = np.repeat(np.arange(len(quotas)), counts)
                block = (
                    steps[source] * (first_draws[source] + segment_positions(counts))
                    + shifts[source]
                ) % quotas[source]
                yield pa.record_batch(
                    {
                        "_source": source,
                        "_block": block,
                        "shard": np.full(len(block), shard),
                    }
                )

    n_partitions = max(spark.sparkContext.defaultParallelism, n_shards // 1000)
    return spark.range(n_shards, numPartitions=n_partitions).mapInArrow(
        assign_blocks, "_source long, _block long, shard long"
    )
