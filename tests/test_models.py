"""Validate the models against NumPy reference implementations or held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from skyledger.history.sql import future_forecasts_sql
from skyledger.models import queries
from skyledger.models.bias import BiasModel, prepare_forecasts
from skyledger.models.climate import FEATURE_COLUMNS, climate_clusters
from skyledger.models.conditions import (
    build_condition_examples,
    fit_condition_model,
    predict_conditions,
)
from skyledger.models.seasonal import city_temperature_model
from skyledger.models.unusual import MEASURES, detect_unusual_readings
from skyledger.plans.sql import cleaned_readings_sql
from skyledger.sources.snapshot import AS_OF
from skyledger.sources.sql import FLATTEN_RECORDS
from tests.builders import (
    START,
    at,
    column,
    make_forecast,
    forecasts,
    record,
    records,
    make_record_series,
)
from tests.comparison import run_sql


@pytest.fixture(params=["feed", "hostile"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_bias_correction_reduces_error_on_held_out_fetches(spark, feed):
    forecasts_pdf = run_sql(
        feed, future_forecasts_sql(cleaned_readings_sql())
    ).to_pandas()
    holdout = forecasts_pdf[forecasts_pdf.fetched_at >= "2024-01-28 00:00Z"]
    result = queries.forecast_bias_correction(spark, feed).toPandas()
    assert sorted(result.record_id) == sorted(holdout.record_id)
    assert np.isfinite(result.corrected_celsius).all()

    final_forecasts = forecasts_pdf[forecasts_pdf.is_final][
        ["city_id", "dt", "temperature_celsius"]
    ]
    pairs = (
        holdout[~holdout.is_final][["record_id", "city_id", "dt"]]
        .merge(final_forecasts)
        .merge(result)
    )
    mae_before, mae_after = (
        (pairs[name] - pairs.temperature_celsius).abs().mean()
        for name in result.columns[1:]
    )
    assert mae_after < 0.9 * mae_before


def test_bias_model_is_noop_without_training_examples(spark, tmp_path):
    single_fetch_df = prepare_forecasts(records(spark, make_record_series([1, 2, 3])))
    BiasModel.fit(single_fetch_df).save(str(tmp_path / "model"))
    corrected_df = BiasModel.load(spark, str(tmp_path / "model")).correct(
        single_fetch_df
    )
    assert column(corrected_df, "corrected_celsius", "record_id") == pytest.approx(
        [2, 3]
    )


def test_bias_is_fitted_per_lead_time_with_shrinkage_for_small_samples(spark):
    def make_revisions(cities: range, lead_hours: int, error: float) -> list[dict]:
        fetches = ((at(300 - lead_hours), 20 - error), (at(299), 20))
        return [
            record(300, celsius, city_id=city, fetched_at=ts)
            for city in cities
            for ts, celsius in fetches
        ]

    raw = (
        make_revisions(range(3000), 120, 1.0)
        + make_revisions(range(3000, 3190), 240, 3.0)
        + make_revisions(range(4000, 4002), 252, 9.0)
    )
    train_df = prepare_forecasts(records(spark, raw)).checkpoint()
    corrected_df = BiasModel.fit(train_df).correct(
        train_df.withColumn("city_id", lit(-1))
    )
    bias_df = corrected_df.groupBy("lead_hours").agg(
        avg(col("corrected_celsius") - col("temperature_celsius"))
    )
    assert dict(bias_df.collect()) == pytest.approx(
        {3: 0.0, 120: 1.0, 240: 2.9, 252: 3.92}, abs=0.01
    )


def test_condition_model_includes_all_labels(spark):
    raw = [record(celsius=i - 60, weather=[{"main": f"kind {i}"}]) for i in range(120)]
    model = fit_condition_model(build_condition_examples(records(spark, raw)))
    assert model.stages[1].numClasses == len(model.stages[2].getLabels()) == 120


def test_condition_model_beats_majority_baseline_on_held_out_records(spark, feed):
    records_pdf = run_sql(
        feed,
        f"SELECT DISTINCT *, lower(trim(weather_main)) AS label FROM ({FLATTEN_RECORDS})",
    ).to_pandas()
    train_mask = records_pdf.label.notna() & (
        records_pdf.fetched_at < "2024-01-28 12:00Z"
    )
    result = queries.fill_weather_condition(spark, feed).toPandas()
    assert sorted(result.record_id) == sorted(records_pdf[~train_mask].record_id)
    assert set(result.predicted_label) <= set(records_pdf[train_mask].label)

    labelled = result.dropna()
    baseline_error = (
        labelled.given_label != records_pdf[train_mask].label.mode()[0]
    ).mean()
    assert (
        labelled.given_label != labelled.predicted_label
    ).mean() <= 0.6 * baseline_error


@pytest.mark.parametrize(
    "weather, expected", [([{"main": " RAIN "}], "rain"), ([], None)]
)
def test_condition_model_handles_one_or_zero_labels(spark, weather, expected):
    examples = build_condition_examples(
        records(spark, [record(weather=weather), record(main=None, pop=float("nan"))])
    )
    assert (
        column(
            predict_conditions(examples, fit_condition_model(examples)),
            "predicted_label",
        )
        == [expected] * 2
    )


def test_clusters_converge_and_are_numbered_by_min_city_id(spark, data_dir):
    cities = queries.climate_clusters(spark, data_dir).orderBy("city_id").toPandas()
    agg_exprs = "avg(temperature_celsius), stddev_samp(temperature_celsius), avg(humidity), avg(wind_speed)"
    expected = run_sql(
        data_dir, f"SELECT city_id, {agg_exprs} FROM forecasts GROUP BY 1 ORDER BY 1"
    ).to_pandas()
    assert np.allclose(cities.iloc[:, :5], expected.dropna())
    assert list(cities.cluster_no.unique()) == list(range(6))

    points = cities[list(FEATURE_COLUMNS)].apply(
        lambda feature: (feature - feature.mean()) / feature.std()
    )
    centroids = points.groupby(cities.cluster_no).mean().to_numpy()
    nearest_cluster = np.linalg.norm(
        points.to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert (nearest_cluster == cities.cluster_no).mean() >= 0.99


@pytest.mark.parametrize("kinds", [1, 4, 7])
def test_no_empty_clusters_when_most_cities_are_identical(spark, kinds):
    rows = [
        make_forecast(
            city,
            hours,
            0.1 + max(kinds - 1 - city, 0) ** 6,
            humidity=50.1,
            wind_speed=0.3,
        )
        for city in range(300)
        for hours in range(2 + city % 2)
    ]
    assert set(column(climate_clusters(forecasts(spark, rows)), "cluster_no")) == set(
        range(min(kinds, 6))
    )


def test_city_models_match_numpy_least_squares(spark, data_dir):
    forecasts_pdf = run_sql(
        data_dir,
        "SELECT city_id, forecast_timestamp, temperature_celsius FROM forecasts",
    ).to_pandas()
    models = (
        queries.city_temperature_model(spark, data_dir).orderBy("city_id").collect()
    )
    for model, (city_id, city_pdf) in zip(
        models, forecasts_pdf.dropna().groupby("city_id"), strict=True
    ):
        t = (city_pdf.forecast_timestamp - AS_OF).dt.total_seconds().to_numpy() / 86400
        design_matrix = np.column_stack(
            [np.ones(len(t)), t, np.cos(2 * np.pi * t), np.sin(2 * np.pi * t)]
        )
        (intercept, slope, cos_coef, sin_coef), (rss,), *_ = np.linalg.lstsq(
            design_matrix, city_pdf.temperature_celsius
        )
        expected = (
            city_id,
            len(t),
            intercept,
            slope,
            np.hypot(cos_coef, sin_coef),
            np.sqrt(rss / len(t)),
        )
        assert tuple(model) == pytest.approx(expected, rel=0, abs=1e-8)


def test_city_models_handle_underdetermined_and_exact_fits(spark):
    rows = [
        *[make_forecast(1, 3 * slot, float(slot)) for slot in range(15)] * 2,
        *[make_forecast(2, 24 * day + 7, float(day)) for day in range(20)],
        *[
            make_forecast(3, 24 * day + hour, 5.0)
            for day in range(20)
            for hour in (1, 8)
        ],
        *[make_forecast(4, 3 * slot, 13.89) for slot in range(16)],
        *[
            make_forecast(5, 3 * slot, 10 + slot / 4 + 3 * np.sin(slot * np.pi / 4))
            for slot in range(99)
        ],
    ]
    models = [
        row[2:]
        for row in city_temperature_model(forecasts(spark, rows), START)
        .orderBy("city_id")
        .collect()
    ]
    assert models[:4] == [(None,) * 4] * 3 + [(13.89, 0.0, 0.0, 0.0)]
    assert models[4] == pytest.approx((10, 2, 3, 0), abs=1e-6)


def test_unusual_readings_match_numpy(spark, data_dir):
    records_pdf = (
        run_sql(data_dir, f"SELECT DISTINCT * FROM ({FLATTEN_RECORDS})")
        .to_pandas()
        .dropna(subset=list(MEASURES))
    )
    centred = (
        records_pdf[list(MEASURES)] - records_pdf[list(MEASURES)].mean()
    ).to_numpy()
    scores = (centred @ np.linalg.inv(np.cov(centred.T)) * centred).sum(axis=1)
    expected = {
        record_id: score
        for record_id, score in zip(records_pdf.record_id, scores)
        if score > 18.47
    }
    actual = queries.unusual_readings(spark, data_dir).collect()
    assert len(actual) == len(expected) > 0
    assert {row.record_id: row.score for row in actual} == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize(
    "speed", ["0D", "3.3D", "13.89D", "main.temp * 0.1 - main.humidity"]
)
def test_no_unusual_readings_when_covariance_is_singular(spark, feed, speed):
    raw_df = spark.read.parquet(f"{feed}/forecast_records.parquet").repartition(7)
    assert detect_unusual_readings(
        raw_df.withColumn("wind", expr(f"struct({speed} AS speed)"))
    ).isEmpty()
