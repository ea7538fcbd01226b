"""Top-k row selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number


def top_k(df: DataFrame, column: str, k: int, tie_breakers: Sequence[str]) -> DataFrame:
    """Return the top ``k`` rows by ``column``, descending with nulls last. Each task emits at most ``k`` rows."""
    return df.orderBy(desc_nulls_last(column), *tie_breakers).limit(k)


def top_k_per_group(
    df: DataFrame,
    by: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col(rank_column) <= k)


def value_range(
    df: DataFrame, column: str, by: Sequence[Column | str], alias: str
) -> DataFrame:
    """Return max minus min for each group, or null if the group has no non-null values."""
    return df.groupBy(*by).agg((F.max(column) - F.min(column)).alias(alias))
