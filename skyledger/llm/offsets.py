"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_exclusive_prefix_sum(
    df: DataFrame,
    value: Column,
    output_col: str,
    group_col: str,
    bucket_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows with the same ``group_col``.

    Each group is ordered by ``bucket_col``, then by ``order_by`` within a bucket. A task processes one bucket, or a
    group's per-bucket totals, but never a whole group. ``group_col`` and ``bucket_col`` must not contain nulls, and
    ``df`` must be deterministic.
    """
    keys = [group_col, bucket_col]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    group_window = (
        Window.partitionBy(group_col)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = totals.select(
        *keys, (F.sum("_total").over(group_window) - col("_total")).alias("_start")
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.join(offsets, keys)
        .withColumn(
            output_col, col("_start") + F.sum(value).over(bucket_window) - value
        )
        .drop("_start")
    )
