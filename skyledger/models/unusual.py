"""Detect multivariate outliers: records whose measures are plausible individually but anomalous in combination."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_samp, lit

from skyledger.operators.filters import all_not_null
from skyledger.sources.records import flatten_records

MEASURES = ("temp_kelvin", "feels_like_kelvin", "humidity", "wind_speed")

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

# A relative standard deviation or correlation eigenvalue below this is rounding error and is treated as 0.
_SINGULARITY_TOLERANCE = 1e-11


def detect_unusual_readings(
    records: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return records whose squared Mahalanobis distance from the mean of the ``MEASURES`` exceeds the threshold.

    One pass computes means and covariances, and a second scores every record. The result is empty if the
    covariance matrix is singular, which is always the case with fewer than five records.
    """
    complete = flatten_records(records).filter(all_not_null(*MEASURES))
    mean, whitening = _fit_whitening(complete.select("record_id", *MEASURES).distinct())
    centred = [col(name) - centre for name, centre in zip(MEASURES, mean)]
    components = [
        sum(weight * value for weight, value in zip(row, centred)) for row in whitening
    ]
    score = sum(
        (component * component for component in components),
        lit(0.0 if whitening else None),
    )
    scored = complete.select(
        "record_id", "fetched_at", "city_id", score.cast("double").alias("score")
    )
    return scored.filter(col("score") > threshold).distinct()


def _fit_whitening(df: DataFrame) -> tuple[list[float], list[list[float]]]:
    """Return the mean vector and whitening matrix of the measures, or empty lists if the covariance is singular."""
    covariances = [
        covar_samp(a, b) for a, b in combinations_with_replacement(MEASURES, 2)
    ]
    count, mean, upper_triangle = df.select(
        F.count("*"), array([*map(avg, MEASURES)]), array(covariances)
    ).first()
    if count <= len(MEASURES):
        return [], []
    covariance = np.zeros((len(MEASURES), len(MEASURES)))
    covariance[np.triu_indices(len(MEASURES))] = upper_triangle
    stddev = np.sqrt(covariance.diagonal())
    if (stddev <= _SINGULARITY_TOLERANCE * np.abs(mean)).any():
        return [], []
    # Use correlations rather than covariances so that the singularity check is independent of the units.
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(stddev, stddev), UPLO="U"
    )
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return [], []
    return mean, (eigenvectors.T / np.sqrt(eigenvalues)[:, None] / stddev).tolist()
