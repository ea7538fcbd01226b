"""Operators for ordered series: moving averages, imputation, run numbering and smoothing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    first,
    lag,
    lead,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)

from skyledger.operators.groups import (
    BLOCK,
    GroupSplit,
    repartition_for_window,
    in_blocks,
)


def moving_average(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    order: Sequence[str],
    alias: str,
    frame: tuple[int, int] = (-6, 0),
    block: Column | None = None,
    n_rows: int = 0,
) -> DataFrame:
    """Add the mean of the non-null values in a trailing window ``frame``; ``(-6, 0)`` covers seven rows.

    For series that may be too long for one task, pass a ``block`` expression that is constant over contiguous
    ranges of ``order``. Each block is then averaged independently, and only its boundary rows are
    combined with those of other blocks. If given, ``n_rows`` determines the number of partitions for the blocks.
    """
    series_window = Window.partitionBy(*by).orderBy(*order)
    if block is None:
        return df.withColumn(alias, avg(column).over(series_window.rowsBetween(*frame)))

    lookback = -frame[0]
    block_window = Window.partitionBy(*by, "_stretch").orderBy(*order)
    averaged = repartition_for_window(
        df.withColumn("_stretch", block), [*by, "_stretch"], n_rows
    ).withColumns(
        {
            alias: avg(column).over(block_window.rowsBetween(*frame)),
            "_at_start": lag(lit(False), lookback, True).over(block_window),
            "_at_end": lead(lit(False), lookback, True).over(block_window),
        }
    )
    # Interior rows are final and stay partitioned by block. All boundary rows of a series share a null key.
    interior_key = when(~(col("_at_start") | col("_at_end")), struct("_stretch"))
    averaged = repartition_for_window(
        averaged.withColumn("_seam", interior_key), [*by, "_seam"], n_rows
    )
    boundary_window = (
        Window.partitionBy(*by, "_seam").orderBy(*order).rowsBetween(*frame)
    )
    corrected_avg = when(col("_at_start"), avg(column).over(boundary_window)).otherwise(
        col(alias)
    )
    return averaged.withColumn(alias, corrected_avg).drop(
        "_stretch", "_seam", "_at_start", "_at_end"
    )


def impute_moving_average(
    series: GroupSplit, column: str, order: Sequence[str], lookback: int = 3
) -> GroupSplit:
    """Fill nulls with the mean of the non-null values in the previous ``lookback`` rows and flag them ``imputed``.

    Imputed values are not reused for later fills, so leading nulls and the tail of a long gap remain null.
    """

    def impute(df: DataFrame, block: Column | None = None) -> DataFrame:
        averaged = moving_average(
            df,
            column,
            series.by,
            order,
            "_fill",
            (-lookback, -1),
            block,
            series.n_large_rows,
        )
        is_imputed = col(column).isNull() & col("_fill").isNotNull()
        return averaged.withColumns(
            {"imputed": is_imputed, column: coalesce(column, "_fill")}
        ).drop("_fill")

    def impute_in_blocks(df: DataFrame) -> DataFrame:
        return impute(
            in_blocks(df, series.by, order, series.n_large_rows), col(BLOCK)
        ).drop(BLOCK)

    return series.map(impute, impute_in_blocks)


def number_runs(
    df: DataFrame, window: WindowSpec, continues_run: Column, alias: str = "run"
) -> DataFrame:
    """Number the runs in an ordered series. A row starts a new run unless ``continues_run`` is true."""
    run_start_flag = when(continues_run, 0).otherwise(1)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(alias, run_start_flag).withColumn(
        alias, F.sum(alias).over(cumulative_window)
    )


def exponential_smoothing(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    date_column: str,
    alias: str,
    decay: float,
) -> DataFrame:
    """Add an exponentially smoothed value to series with one row per date, using ``decay`` as the daily factor.

    The recurrence is unrolled into a running sum: the smoothed value is the current value plus all consecutive
    differences so far, each negated and decayed from the earlier of its two dates. Weights are relative to the
    start of a period short enough for them to fit in a double, and earlier periods are carried forward as totals.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    period_days = max(1, min(int(-200 / math.log10(decay)), 100_000))
    series_window = Window.partitionBy(*by).orderBy("_day")
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    period_window = (
        Window.partitionBy(*by, "_era")
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def apply_decay(amount: Column, start: Column, end: Column) -> Column:
        return amount * F.pow(lit(decay), end - start)

    current_day = col("_day")
    period_start = col("_era")
    negated_diff = lag(column).over(series_window) - col(column)
    totals = (
        df.withColumn("_day", unix_date(date_column))
        .withColumn(
            "_era",
            current_day
            - pmod(current_day - first("_day").over(cumulative_window), period_days),
        )
        .withColumn(
            "_step",
            coalesce(
                apply_decay(
                    negated_diff, lag("_day").over(series_window), period_start
                ),
                lit(0.0),
            ),
        )
        .withColumn("_total", F.sum("_step").over(period_window))
        .withColumn(
            "_closed",
            when(
                lead("_era").over(series_window) > period_start,
                struct("_era", "_total"),
            ),
        )
    )
    previous_periods = collect_list("_closed").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment = aggregate(
        previous_periods,
        apply_decay(col("_total"), period_start, current_day),
        lambda acc, period: acc
        + apply_decay(period["_total"], period["_era"], current_day),
    )
    return totals.select(*df.columns, (col(column) + adjustment).alias(alias))
