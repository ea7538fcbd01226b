"""Queries that train and apply the models on a snapshot."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.times import timestamp_literal
from skyledger.models import climate, conditions, seasonal, unusual
from skyledger.models.bias import BiasModel, prepare_forecasts
from skyledger.sources.snapshot import AS_OF, read_table
from skyledger.storage.scratch import new_scratch_path


def forecast_bias_correction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 28, tzinfo=UTC),
) -> DataFrame:
    """Train and save a bias model on data up to the cutoff, then correct the forecasts fetched at or after it."""
    records = read_table(spark, data_dir, "forecast_records")
    is_train = col("fetched_at") < timestamp_literal(cutoff)
    train = prepare_forecasts(records.filter(is_train)).filter(
        col("forecast_timestamp") <= timestamp_literal(cutoff)
    )
    path = new_scratch_path(spark, "bias-model")
    BiasModel.fit(train).save(path)
    corrected = BiasModel.load(spark, path).correct(
        prepare_forecasts(records.filter(~is_train))
    )
    return corrected.select(
        "record_id",
        col("temperature_celsius").alias("forecast_celsius"),
        "corrected_celsius",
    )


def fill_weather_condition(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 28, 12, tzinfo=UTC),
) -> DataFrame:
    """Train and save a model on labelled records fetched before the cutoff, then predict conditions for the rest."""
    examples = conditions.build_condition_examples(
        read_table(spark, data_dir, "forecast_records")
    )
    is_train = col("given_label").isNotNull() & (
        col("fetched_at") < timestamp_literal(cutoff)
    )
    model = conditions.fit_condition_model(examples.filter(is_train))
    if model is not None:
        path = new_scratch_path(spark, "condition-model")
        model.save(path)
        model = PipelineModel.load(path)
    return conditions.predict_conditions(examples.filter(~is_train), model)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into six climate types."""
    return climate.climate_clusters(read_table(spark, data_dir, "forecasts"))


def city_temperature_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each city's temperature level at ``as_of``, its trend and the amplitude of its daily cycle."""
    return seasonal.city_temperature_model(
        read_table(spark, data_dir, "forecasts"), as_of
    )


def unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that are multivariate outliers in temperature, feels-like, humidity and wind speed."""
    return unusual.detect_unusual_readings(
        read_table(spark, data_dir, "forecast_records")
    )
