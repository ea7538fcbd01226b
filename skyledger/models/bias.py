"""Correct the systematic bias of early temperature forecasts relative to final ones.

The correction is a curve over lead time, scaled per city. Both parts are DataFrames, so the model stays
distributed as the number of cities grows.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, percentile_approx

from skyledger.functions.values import array_literal, floor_index
from skyledger.history.verification import with_final_forecast, get_future_forecasts
from skyledger.operators.cities import TEMPERATURE
from skyledger.operators.joins import join_null_safe
from skyledger.plans.transform import clean_readings
from skyledger.storage.scratch import checkpoint_reliably

# Prior weight, in examples, that shrinks each lead time's correction towards that of the previous lead time.
LEAD_PRIOR = 10
# Errors further than this from the curve, in Kelvin, are outliers and are excluded when fitting a city's scale.
GROSS_ERROR = 3.0
# Prior weight, in squared Kelvin of correction, that shrinks each city's scale towards 1.
SCALE_PRIOR = 2.0


def prepare_forecasts(records: DataFrame) -> DataFrame:
    """Return cleaned forecasts for training and correction, one per city, timestamp and fetch."""
    return get_future_forecasts(clean_readings(records), "record_id", TEMPERATURE)


@dataclass(frozen=True)
class BiasModel:
    """A ``curve`` (median ``correction`` and ``examples`` count per ``lead_hours``) with per-city ``scales``."""

    curve: DataFrame
    scales: DataFrame

    @classmethod
    def fit(cls, forecasts: DataFrame) -> Self:
        """Fit the model on the rows from ``prepare_forecasts`` that precede a final forecast."""
        error = (col("final") - col(TEMPERATURE)).alias("needed")
        examples = checkpoint_reliably(
            with_final_forecast(forecasts, TEMPERATURE).select(
                "city_id", "lead_hours", error
            )
        )
        curve = checkpoint_reliably(
            examples.groupBy("lead_hours").agg(
                percentile_approx("needed", 0.5).alias("correction"),
                count("*").alias("examples"),
            )
        )
        baseline = _lookup_correction(curve)
        target = col("needed")
        scale = (F.sum(baseline * target) + SCALE_PRIOR) / (
            F.sum(baseline * baseline) + SCALE_PRIOR
        )
        inliers = examples.filter(F.abs(target - baseline) <= GROSS_ERROR)
        return cls(curve, inliers.groupBy("city_id").agg(scale.alias("scale")))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.curve.write.parquet(f"{path}/curve")
        self.scales.write.parquet(f"{path}/scales")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        return cls(
            spark.read.parquet(f"{path}/curve"), spark.read.parquet(f"{path}/scales")
        )

    def correct(self, forecasts: DataFrame) -> DataFrame:
        """Add ``corrected_celsius``. Unseen cities use the unscaled curve; an empty model applies no correction."""
        correction = _lookup_correction(self.curve) * coalesce("scale", lit(1.0))
        with_scale = join_null_safe(forecasts, self.scales, ["city_id"], "left")
        return with_scale.withColumn(
            "corrected_celsius", col(TEMPERATURE) + correction
        ).drop("scale")


def _lookup_correction(curve: DataFrame) -> Column:
    """Look up the smoothed correction for the largest known lead time at or below the row's, or 0 if there is none.

    The curve is safe to collect: it has one row per hour of the forecast horizon, regardless of the number of cities.
    """
    points = sorted(curve.select("lead_hours", "correction", "examples").collect())
    corrections = [0.0]
    for _, median, n_examples in points:
        corrections.append(
            (n_examples * median + LEAD_PRIOR * corrections[-1])
            / (n_examples + LEAD_PRIOR)
        )
    lead_index = floor_index([lead for lead, _, _ in points], col("lead_hours"))
    return get(array_literal(corrections, "double"), lead_index + 1)
