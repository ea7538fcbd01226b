"""The 3-sigma rule repeated over each city's whole archive until nothing more falls out."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, lit, pandas_udf, struct
from pyspark.sql.types import IntegerType

from skyledger.operators.cities import TEMPERATURE
from skyledger.operators.groups import MAX_TASK_ROWS, split_groups_by_size
from skyledger.operators.joins import join_null_safe
from skyledger.operators.outliers import (
    ROUNDING_TOLERANCE,
    SIGMAS,
    bounds,
    group_stats,
    within_bounds,
)
from skyledger.schemas import DOUBLE, LONG, struct_of
from skyledger.sources.records import to_readings
from skyledger.storage.scratch import checkpoint_reliably

_CLIP_STATS_SCHEMA = struct_of(
    readings=LONG,
    kept=LONG,
    rounds=IntegerType(),
    mean_celsius=DOUBLE,
    stddev_celsius=DOUBLE,
    min_celsius=DOUBLE,
    max_celsius=DOUBLE,
)


def sigma_clip_until_stable(
    records: DataFrame, sigmas: float = SIGMAS, task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Per city: how many temperatures are left, after how many passes, and their statistics.

    A city is clipped inside a task; a large one is first reduced to its distinct temperatures and their
    counts. Only a city with too many even of those is clipped by all tasks together, at a job per pass.
    """
    if sigmas < 1:
        raise ValueError(
            "With less than one deviation, a pass could remove every value"
        )

    def clip_large(temperatures: DataFrame) -> DataFrame:
        def in_jobs(counts: DataFrame) -> DataFrame:
            theirs = join_null_safe(
                temperatures,
                counts.select("city_id").distinct(),
                ["city_id"],
                "left_semi",
            )
            return _clip_distributed(theirs, sigmas)

        counted = split_groups_by_size(
            checkpoint_reliably(temperatures.groupBy("city_id", TEMPERATURE).count()),
            ["city_id"],
            task_rows,
        )
        return counted.map(
            lambda counts: _clip_in_memory(counts, sigmas), in_jobs
        ).rows()

    readings = to_readings(records).select("city_id", "record_id", TEMPERATURE).dropna()
    cities = split_groups_by_size(readings, ["city_id"], task_rows).once_each(
        "record_id"
    )
    return cities.map(
        lambda rows: _clip_in_memory(rows.withColumn("count", lit(1)), sigmas),
        clip_large,
    ).rows()


def _clip_in_memory(counts: DataFrame, sigmas: float) -> DataFrame:
    @pandas_udf(_CLIP_STATS_SCHEMA)
    def clip(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(*city, sigmas) for city in zip(values, weights)],
            columns=_CLIP_STATS_SCHEMA.names,
        )

    cities = counts.groupBy("city_id").agg(
        collect_list(struct(TEMPERATURE, "count")).alias("bins")
    )
    clipped = cities.select(
        "city_id", clip(f"bins.{TEMPERATURE}", "bins.count").alias("clipped")
    )
    return clipped.select("city_id", "clipped.*")


def _sigma_clip(values: np.ndarray, counts: np.ndarray, sigmas: float) -> tuple:
    """The ``_CLIPPED`` figures of values that occur ``counts`` times each."""
    readings, passes = counts.sum(), 0
    while values.min() < values.max():
        mean = (counts * values).sum() / counts.sum()
        deviation = np.sqrt((counts * (values - mean) ** 2).sum() / (counts.sum() - 1))
        inside = np.abs(values - mean) <= sigmas * deviation + ROUNDING_TOLERANCE
        if inside.all():
            break
        values = values[inside]
        counts = counts[inside]
        passes = passes + 1
    else:
        mean = values[0]
        deviation = 0.0 if counts.sum() > 1 else None
    return readings, counts.sum(), passes, mean, deviation, values.min(), values.max()


def _clip_distributed(temperatures: DataFrame, sigmas: float) -> DataFrame:
    """Clipping only cuts tails, so what is left of a city is an interval, and a pass is one aggregate."""
    values = checkpoint_reliably(temperatures.select("city_id", TEMPERATURE))
    stats = checkpoint_reliably(group_stats(values, TEMPERATURE, ["city_id"]))
    totals = stats.select("city_id", "readings")
    loses_values = coalesce(~(within_bounds("low") & within_bounds("high")), lit(False))
    remains = within_bounds(TEMPERATURE) & col(TEMPERATURE).between(
        col("low"), col("high")
    )

    stable = []
    while True:
        bounded = stats.select("*", *bounds(sigmas))
        figures = [
            "city_id",
            "readings",
            lit(len(stable)),
            "mean",
            "stddev",
            "low",
            "high",
        ]
        stable.append(
            bounded.where(~loses_values)
            .select(figures)
            .toDF("city_id", *_CLIP_STATS_SCHEMA.names[1:])
        )
        unstable = bounded.where(loses_values)
        if unstable.isEmpty():
            return totals.join(reduce(DataFrame.unionByName, stable), "city_id")
        stats = checkpoint_reliably(
            group_stats(
                join_null_safe(values, unstable, ["city_id"]).where(remains),
                TEMPERATURE,
                ["city_id"],
            )
        )
