"""Cluster cities into climate types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, stddev_samp, when

from skyledger.functions.values import alias_columns
from skyledger.operators.cities import TEMPERATURE
from skyledger.operators.filters import all_not_null
from skyledger.operators.kmeans import fit_centres, nearest_centre
from skyledger.storage.scratch import checkpoint_reliably

FEATURE_COLUMNS = ("avg_celsius", "stddev_celsius", "avg_humidity", "avg_wind_speed")


def climate_clusters(forecasts: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Cluster cities by k-means on their standardised ``FEATURE_COLUMNS``, excluding those with missing features.

    No cluster is empty unless there are fewer than ``k`` distinct cities. ``cluster_no`` is zero-based and
    ordered by each cluster's smallest city ID.
    """
    cities = checkpoint_reliably(_build_city_features(forecasts))
    if cities.isEmpty():
        return cities.withColumn("cluster_no", lit(None).cast("int"))
    points = cities.withColumns(
        {"id": col("city_id"), "point": _standardise_features(cities)}
    )
    return points.select(
        "city_id",
        *FEATURE_COLUMNS,
        nearest_centre(fit_centres(points, k, seed)).alias("cluster_no")
    )


def _build_city_features(forecasts: DataFrame) -> DataFrame:
    """Compute features per city. Constant inputs give exact results, so identical cities map to the same point."""

    def mean(column: str) -> Column:
        return when(F.min(column) == F.max(column), F.min(column)).otherwise(
            avg(column)
        )

    stddev = stddev_samp(TEMPERATURE) * (F.min(TEMPERATURE) < F.max(TEMPERATURE)).cast(
        "double"
    )
    features = dict(
        zip(
            FEATURE_COLUMNS,
            (mean(TEMPERATURE), stddev, mean("humidity"), mean("wind_speed")),
        )
    )
    return (
        forecasts.filter(all_not_null("city_id"))
        .groupBy("city_id")
        .agg(*alias_columns(features))
        .dropna()
    )


def _standardise_features(cities: DataFrame) -> Column:
    """Return the features as an array of z-scores. A feature that varies only by rounding error is set to 0."""
    moments = cities.select(
        [array(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    scaled = [
        (col(name) - mean) / stddev if stddev > 1e-12 * max(abs(mean), 1) else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments)
    ]
    return array(scaled)
