"""K-sigma outlier detection: an outlier is more than k sample standard deviations from its group's mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from skyledger.functions.values import alias_columns
from skyledger.operators.joins import join_null_safe

SIGMAS = 3.0

# A floating-point mean depends on summation order. Widening the bounds by this tolerance keeps values that
# lie exactly on a bound, regardless of partitioning, and values that differ only by rounding error.
ROUNDING_TOLERANCE = 1e-11

BOUND_COLUMNS = ("keep_from", "keep_to")


def moment_exprs(column: str) -> dict[str, Column]:
    """Return aggregate expressions for the count, mean, sample standard deviation, min and max of non-null values."""
    return {
        "readings": count(column),
        "mean": avg(column),
        "stddev": stddev_samp(column),
        "low": F.min(column),
        "high": F.max(column),
    }


def group_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute ``moment_exprs`` per group. ``stddev`` is exactly 0 for identical values and null for a single value."""
    return (
        df.groupBy(*by)
        .agg(*alias_columns(moment_exprs(column)))
        .withColumns(_exact_moment_exprs())
    )


def bounds(k: float = SIGMAS) -> list[Column]:
    """Derive ``BOUND_COLUMNS`` from the ``moment_exprs`` columns. Both bounds are null for a single value."""
    mean, stddev = _exact_moment_exprs().values()
    margin = k * stddev + ROUNDING_TOLERANCE
    return [(mean - margin).alias("keep_from"), (mean + margin).alias("keep_to")]


def with_bounds(
    df: DataFrame, column: str, by: Sequence[str], k: float = SIGMAS
) -> DataFrame:
    """Add the ``BOUND_COLUMNS`` of each row's group."""
    return join_null_safe(df, group_stats(df, column, by).select(*by, *bounds(k)), by)


def within_bounds(column: str) -> Column:
    """Return whether the value lies within the row's ``BOUND_COLUMNS``, inclusive."""
    return col(column).between(col("keep_from"), col("keep_to"))


def remove_outliers(
    df: DataFrame, column: str, by: Sequence[str], k: float = SIGMAS
) -> DataFrame:
    """Apply the k-sigma filter once. Constant groups are kept; single-value groups have null bounds and are dropped."""
    return (
        with_bounds(df, column, by, k)
        .filter(within_bounds(column))
        .drop(*BOUND_COLUMNS)
    )


def _exact_moment_exprs() -> dict[str, Column]:
    """Return mean and stddev, made exact for constant groups so that rounding error cannot reject all their values."""
    is_constant = (col("low") == col("high")) & (col("readings") > 1)
    return {
        "mean": when(is_constant, col("low")).otherwise(col("mean")),
        "stddev": when(is_constant, 0.0).otherwise(col("stddev")),
    }
