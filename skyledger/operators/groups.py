"""Ordered per-group operations that avoid sending a skewed group to a single task.

Small groups use one shuffle and a window. Oversized groups are range-partitioned into blocks that are
processed in parallel and then merged, giving the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    median,
    row_number,
    spark_partition_id,
    xxhash64,
)

from skyledger.functions.values import alias_columns
from skyledger.operators.joins import join_null_safe, split_by_keys
from skyledger.storage.scratch import checkpoint_reliably

# Maximum number of rows from one group that a single task processes.
MAX_TASK_ROWS = 1_000_000

# Target average rows per partition. A task's sorts and hash tables together use a few hundred bytes per row.
PARTITION_ROWS = 250_000

BLOCK = "_block"


@dataclass(frozen=True)
class GroupSplit:
    """Rows split by group size. ``large`` is ``None`` if every group fits in a single task."""

    by: tuple[str, ...]
    small: DataFrame
    large: DataFrame | None
    n_large_rows: int = 0

    def map(
        self,
        transform: Callable[[DataFrame], DataFrame],
        large_transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Self:
        """Apply ``transform`` to the small groups and ``large_transform`` (default: ``transform``) to the large."""
        large = (
            None if self.large is None else (large_transform or transform)(self.large)
        )
        return replace(self, small=transform(self.small), large=large)

    def once_each(self, *dedup_keys: str) -> Self:
        """Deduplicate the rows of each group on ``dedup_keys``."""
        keys = [*self.by, *dedup_keys]

        def deduplicate_in_two_stages(df: DataFrame) -> DataFrame:
            # Deduplicate per source partition first, so that no task receives all duplicates of one row.
            salted = df.withColumn("_origin", spark_partition_id())
            partial = repartition_by_key(
                salted, [*dedup_keys, "_origin"], self.n_large_rows
            ).dropDuplicates([*keys, "_origin"])
            return repartition_by_key(
                partial.drop("_origin"), dedup_keys, self.n_large_rows
            ).dropDuplicates(keys)

        return self.map(lambda df: df.dropDuplicates(keys), deduplicate_in_two_stages)

    def rows(self) -> DataFrame:
        """Return the union of the small and large groups."""
        return self.small if self.large is None else self.small.unionByName(self.large)


def repartition_by_key(df: DataFrame, by: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition up to ``n_rows`` rows by key, using enough partitions to keep per-task memory bounded.

    Spark coalesces partitions by compressed size, which makes millions of narrow rows look small. The partition count
    is therefore left to Spark only if all rows fit in one task.
    """
    if n_rows <= PARTITION_ROWS:
        return df.repartition(*by)
    return df.repartition(_num_partitions(df, n_rows), *by)


def repartition_for_window(df: DataFrame, by: Sequence[str], n_rows: int) -> DataFrame:
    """Apply ``repartition_by_key`` before a window. If the rows fit in one task, leave any shuffle to the window."""
    return repartition_by_key(df, by, n_rows) if n_rows > PARTITION_ROWS else df


def split_groups_by_size(
    df: DataFrame, by: Sequence[str], task_rows: int = MAX_TASK_ROWS
) -> GroupSplit:
    """Count the rows per group in one pass over the key columns, and split off the oversized groups.

    A group is oversized if it exceeds ``task_rows``, or exceeds both a twentieth of that and one core's share
    of all rows. Small groups go through ``repartition_by_key``, so downstream steps share one shuffle.
    """
    observation, size = Observation(), col("_rows")
    key_varies = [
        (F.min(xxhash64(key)) < F.max(xxhash64(key))).alias(f"{key}_varies")
        for key in by
    ]
    sizes = (
        df.groupBy(*by)
        .agg(count("*").alias("_rows"))
        .observe(observation, F.sum(size).alias("total"), *key_varies)
    )
    candidates = checkpoint_reliably(sizes.filter(size > task_rows // 20))
    total_rows = observation.get["total"] or 0
    rows_per_core = total_rows // df.sparkSession.sparkContext.defaultParallelism
    oversized = candidates.filter(size > min(task_rows, rows_per_core))
    n_large_groups, n_large_rows = oversized.agg(count("*"), F.sum(size)).first()
    # Skip constant keys, such as a single fetch's timestamp: Spark drops them from later steps and would reshuffle.
    partition_keys = [key for key in by if observation.get[f"{key}_varies"]] or by
    if not n_large_groups:
        return GroupSplit(
            tuple(by), repartition_by_key(df, partition_keys, total_rows), None
        )
    large, small = split_by_keys(df, oversized.drop("_rows"), n_large_groups)
    return GroupSplit(
        tuple(by),
        repartition_by_key(small, partition_keys, total_rows),
        large,
        n_large_rows,
    )


def in_blocks(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Range-partition each group on ``order_by`` into evenly sized blocks, and add the block ID as ``BLOCK``.

    The block count scales with ``n_rows`` if given, as in ``repartition_by_key``. Range boundaries are sampled, so
    the result is checkpointed to ensure that every consumer sees the same blocks.
    """
    n_blocks = [_num_partitions(df, n_rows)] if n_rows > PARTITION_ROWS else []
    return checkpoint_reliably(
        df.repartitionByRange(*n_blocks, *by, *order_by).withColumn(
            BLOCK, spark_partition_id()
        )
    )


def with_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the ``group_rows`` count, for groups of any size."""
    blocks = in_blocks(df, by, order_by, n_rows)
    group_window = Window.partitionBy(*by)
    block_sizes = blocks.groupBy(*by, BLOCK).agg(count("*").alias("_rows"))
    block_offsets = block_sizes.select(
        *by,
        BLOCK,
        (F.sum("_rows").over(group_window.orderBy(BLOCK)) - col("_rows")).alias(
            "_start"
        ),
        F.sum("_rows").over(group_window).alias("group_rows"),
    )
    block_row_number = row_number().over(
        Window.partitionBy(*by, BLOCK).orderBy(*order_by)
    )
    numbered = repartition_for_window(blocks, [*by, BLOCK], n_rows).withColumn(
        "position", block_row_number
    )
    with_offsets = join_null_safe(numbered, block_offsets, [*by, BLOCK])
    return with_offsets.withColumn(
        "position", col("_start") + col("position") - 1
    ).drop(BLOCK, "_start")


def with_aggregates(
    groups: GroupSplit, aggregates: Mapping[str, Column], *subgroup_keys: str
) -> GroupSplit:
    """Add aggregates over each row's group, or over its subgroup if ``subgroup_keys`` are given."""
    keys = [*groups.by, *subgroup_keys]

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy(*keys))
                for name, expr in aggregates.items()
            }
        )

    def aggregate_and_join(df: DataFrame) -> DataFrame:
        return join_null_safe(
            df, df.groupBy(*keys).agg(*alias_columns(aggregates)), keys
        )

    return groups.map(aggregate_by_window, aggregate_and_join)


def with_median(
    groups: GroupSplit, value: Column, alias: str, row_id: str
) -> GroupSplit:
    """Add the exact median of a non-null value over each group.

    ``row_id`` must be unique within a group. It breaks ties so that a long run of equal values can span blocks.
    """

    def add_median_by_window(df: DataFrame) -> DataFrame:
        return df.withColumn(alias, median(value).over(Window.partitionBy(*groups.by)))

    def add_median_by_position(df: DataFrame) -> DataFrame:
        ranked = with_position(
            df.withColumn(alias, value), groups.by, [alias, row_id], groups.n_large_rows
        )
        middle = ranked.filter(
            F.abs(2 * col("position") - (col("group_rows") - 1)) <= 1
        )
        # Read the rows from the checkpointed blocks to avoid recomputing the upstream steps.
        return join_null_safe(
            ranked.select(df.columns),
            middle.groupBy(*groups.by).agg(avg(alias).alias(alias)),
            groups.by,
        )

    return groups.map(add_median_by_window, add_median_by_position)


def _num_partitions(df: DataFrame, n_rows: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / PARTITION_ROWS),
    )
