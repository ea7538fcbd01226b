"""Per-city harmonic regression that separates the temperature trend from the daily cycle."""

import math
from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_distinct,
    covar_pop,
    greatest,
    hypot,
    lit,
    pmod,
    sin,
    sqrt,
    when,
)

from skyledger.functions.times import DAY_US, timestamp_literal, micros_between
from skyledger.operators.cities import TEMPERATURE, filter_valid_temperatures

MIN_TIMESTAMPS = 16

# A term is collinear with the preceding terms if its residual variance after accounting for them is below this.
_COLLINEARITY_TOLERANCE = 1e-12

_TERMS = ("cos", "sin", "t")


def city_temperature_model(
    forecasts: DataFrame, origin: datetime | None = None
) -> DataFrame:
    """Fit ``a + b*t + c*cos(2*pi*t) + d*sin(2*pi*t)`` per city by least squares, with t in days from ``origin``.

    Estimates are null for a city with fewer than ``MIN_TIMESTAMPS`` distinct timestamps or no unique solution. Only
    means and covariances are aggregated, so a city of any size reduces to one row after the shuffle.
    """
    elapsed = micros_between(timestamp_literal(origin), "forecast_timestamp")
    angle = pmod(elapsed, lit(DAY_US)) * (2 * math.pi / DAY_US)
    variables = {
        "cos": cos(angle),
        "sin": sin(angle),
        "t": elapsed / DAY_US,
        "y": col(TEMPERATURE),
    }
    readings = filter_valid_temperatures(forecasts)
    moments = (
        readings.withColumns(variables)
        .groupBy("city_id")
        .agg(
            count("*").alias("readings"),
            when(F.min("y") == F.max("y"), F.min("y")).alias("constant"),
            *[avg(name).alias(f"mean_{name}") for name in variables],
            *[
                covar_pop(a, b).alias(f"{a}_{b}")
                for a, b in combinations_with_replacement(variables, 2)
            ],
        )
    )
    # Count separately: a distinct count in the aggregation above would shuffle all the moments for every timestamp.
    timestamp_counts = readings.groupBy("city_id").agg(
        count_distinct("forecast_timestamp").alias("timestamps")
    )
    solved = _solve_normal_equations(moments.join(timestamp_counts, "city_id"))

    def estimate_or_null(fitted: Column, if_constant: Column | float = 0.0) -> Column:
        value = when(col("constant").isNotNull(), if_constant).otherwise(fitted)
        return when(
            (col("timestamps") >= MIN_TIMESTAMPS)
            & col(f"weight_{_TERMS[0]}").isNotNull(),
            value,
        )

    intercept = col("mean_y") - sum(
        col(f"weight_{term}") * col(f"mean_{term}") for term in _TERMS
    )
    return solved.select(
        "city_id",
        "readings",
        estimate_or_null(intercept, col("constant")).alias("level_celsius"),
        estimate_or_null(col("weight_t")).alias("slope_per_day"),
        estimate_or_null(hypot("weight_cos", "weight_sin")).alias("daily_amplitude"),
        estimate_or_null(sqrt(greatest("y_y", lit(0.0)))).alias("rmse"),
    )


def _solve_normal_equations(moments: DataFrame) -> DataFrame:
    """Solve the normal equations by Gaussian elimination on the covariance columns.

    Adds a ``weight_`` column per term, null if the terms are collinear, and leaves the residual variance
    in ``y_y``.
    """
    for index, term in enumerate(_TERMS):
        pivot = when(
            col(f"{term}_{term}") > _COLLINEARITY_TOLERANCE, col(f"{term}_{term}")
        )
        reduced = {
            f"{a}_{b}": col(f"{a}_{b}")
            - col(f"{term}_{a}") * col(f"{term}_{b}") / pivot
            for a, b in combinations_with_replacement((*_TERMS[index + 1 :], "y"), 2)
        }
        moments = moments.withColumns({f"{term}_{term}": pivot, **reduced})
    for index, term in reversed(list(enumerate(_TERMS))):
        explained = sum(
            col(f"{term}_{other}") * col(f"weight_{other}")
            for other in _TERMS[index + 1 :]
        )
        moments = moments.withColumn(
            f"weight_{term}", (col(f"{term}_y") - explained) / col(f"{term}_{term}")
        )
    return moments
