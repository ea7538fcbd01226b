"""Tests for the three headline reports and their SQL views."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from skyledger.insights.headlines import (
    daily_temperature_trend,
    high_humidity,
    top_temperature_variation,
)
from skyledger.insights.views import register_views
from skyledger.operators.filters import filter_by_lookback
from skyledger.plans.load import load_batch
from skyledger.sources.snapshot import AS_OF, read_table
from tests.builders import at, column, make_forecast, forecasts
from tests.comparison import assert_same_rows


def test_lookback_includes_cutoff_and_future_rows(spark):
    df = forecasts(
        spark,
        [
            make_forecast(1, 23.9997),
            make_forecast(2, 24),
            make_forecast(3, 500),
            make_forecast(4, None),
        ],
    )
    assert column(filter_by_lookback(df, timedelta(hours=24), at(48)), "city_id") == [
        2,
        3,
    ]


def test_lookback_uses_elapsed_time_across_dst_transition(spark):
    as_of = datetime(2024, 3, 31, 12, tzinfo=ZoneInfo("Europe/Lisbon"))
    cutoff_df = forecasts(
        spark, [make_forecast(forecast_timestamp=datetime(2024, 3, 30, 11, tzinfo=UTC))]
    )
    assert filter_by_lookback(cutoff_df, timedelta(hours=24), as_of).count() == 1


def test_trend_uses_row_window_and_sorts_by_name_then_date_desc(spark):
    days = [0, 1, 2, 5, 6, 7, 8, 9]
    rows = [
        make_forecast(2),
        *(
            make_forecast(1, 24 * day, float(mean))
            for mean, day in enumerate(days, start=1)
        ),
    ]
    trend_df = daily_temperature_trend(forecasts(spark, rows), at(0))
    assert column(trend_df, "trend_last_7_days") == [5, 4, 3.5, 3, 2.5, 2, 1.5, 1, 20]


def test_variation_breaks_ties_by_city_name(spark):
    ranges = {"D": 5.0, "A": 9.0, "E": None, "C": 5.0, "B": 7.0}
    rows = [
        make_forecast(1, 0, value, city_name=name)
        for name, high in ranges.items()
        for value in (high and 0.0, high)
    ]
    assert column(
        top_temperature_variation(forecasts(spark, rows), at(0)), "city_name"
    ) == ["A", "B", "C"]


def test_high_humidity_excludes_threshold_and_sorts_by_time(spark):
    values = [101.0, 90.0, 90.5, None, float("nan")]
    rows = [
        make_forecast(1, -hours, humidity=value) for hours, value in enumerate(values)
    ]
    assert column(high_humidity(forecasts(spark, rows)), "humidity") == [90.5, 101.0]


def test_views_match_dataframe_functions(spark, warehouse, hostile):
    table = warehouse.forecasts()
    same_name_rows = [
        make_forecast(city << 15, 24 * 25, float(city % 11), city_name="Common")
        for city in range(99)
    ]
    table.replace(
        read_table(spark, hostile, "forecasts").unionByName(
            forecasts(spark, same_name_rows)
        )
    )
    trend_df, variation_df, humidity_df = map(
        spark.table, register_views(spark, table.name, AS_OF)
    )
    assert_same_rows(trend_df, daily_temperature_trend(table.read(), AS_OF))
    assert column(trend_df, "forecast_date") == column(
        daily_temperature_trend(table.read(), AS_OF), "forecast_date"
    )
    assert (
        variation_df.collect()
        == top_temperature_variation(table.read(), AS_OF).collect()
    )
    assert_same_rows(humidity_df, high_humidity(table.read()))


@pytest.mark.parametrize("stored", [False, True])
def test_views_are_replaced_and_reflect_new_loads_and_current_time(
    spark, warehouse, stored
):
    table = warehouse.forecasts()
    database = warehouse.database if stored else None
    register_views(spark, table.name, at(0), database)
    _, variation_view, _ = register_views(spark, table.name, database=database)
    now = datetime.now(UTC)
    for high in (25.0, 22.0):
        recent = [
            make_forecast(forecast_timestamp=now),
            make_forecast(celsius=high, forecast_timestamp=now + timedelta(1)),
        ]
        load_batch(warehouse, forecasts(spark, [make_forecast(celsius=-50.0), *recent]))
        assert column(
            spark.sql(f"SELECT * FROM {variation_view}"), "temp_variation_24h"
        ) == [high - 20]
    assert column(top_temperature_variation(table.read()), "temp_variation_24h") == [
        2.0
    ]
