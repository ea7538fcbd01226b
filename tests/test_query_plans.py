"""Tests for physical plan properties that affect scalability: pruning, skew handling and shuffles."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, rand, timestamp_seconds, when

from skyledger.insights.headlines import (
    daily_temperature_trend,
    top_temperature_variation,
)
from skyledger.insights.views import register_views
from skyledger.operators.filters import between
from skyledger.operators.merge import upsert
from skyledger.plans.transform import transform_forecasts
from skyledger.query_index import snapshot_queries
from tests.builders import at, data_files, make_forecast, forecasts

QUERIES = snapshot_queries()

# Makes a few thousand rows behave like a table that is far too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "40",
}


def plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_final_plan(rows: DataFrame) -> str:
    rows.toArrow()
    return plan(rows).partition("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one city accounts for a third of the rows."""
    city_id = (
        when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 30)).alias("city_id")
    )
    return spark.range(90_000, numPartitions=12).select(city_id, rand(1).alias("value"))


def test_lookback_queries_prune_partitions_and_columns(spark, warehouse):
    table = warehouse.forecasts()
    table.replace(forecasts(spark, [make_forecast()]))
    trend_view, variation_view, _ = register_views(spark, table.name, at(days=9))
    reports_by_start_date = {
        "2024-01-03": (
            daily_temperature_trend(table.read(), at(days=9)),
            spark.table(trend_view),
        ),
        "2024-01-09": (
            top_temperature_variation(table.read(), at(days=9)),
            spark.table(variation_view),
        ),
    }
    for start_date, reports in reports_by_start_date.items():
        for plan_text in map(plan, reports):
            assert re.search(
                rf"PartitionFilters: \[[^]]*forecast_date#\d+ >= {start_date}",
                plan_text,
            )
            assert "GreaterThanOrEqual(forecast_timestamp" in plan_text
            assert "wind_speed" not in plan_text


def test_time_range_filter_prunes_partitions(spark, warehouse):
    table = warehouse.forecasts()
    table.replace(
        forecasts(spark, [make_forecast(1, hours) for hours in range(0, 120, 12)])
    )
    for file in data_files(table.location):
        if not file.parent.name.endswith(("01-02", "01-03")):
            file.write_bytes(b"made unreadable for the test")
    assert between(table.read(), at(30), at(48)).count() == 2


def test_nested_fields_are_pruned(spark, feed):
    plan_text = plan(QUERIES["city_temperature_stats"](spark, feed))
    assert (
        "ReadSchema: struct<fetched_at:timestamp,city_name:string,main:struct<temp:double>>"
        in plan_text
    )


def test_json_is_parsed_once_without_python_udfs(spark, feed):
    plan_text = plan(QUERIES["explode_payloads"](spark, feed))
    assert sum("from_json" in line for line in plan_text.splitlines()) == 1
    assert not re.search("Python|Arrow|Pandas", plan_text)


def test_transform_uses_skew_join_for_hot_key(skewed, settings):
    settings(LARGE_DATA_CONF)
    raw_df = skewed.selectExpr(
        "city_id",
        "string(city_id) AS city_name",
        "0L AS dt",
        "struct(value AS temp, value AS feels_like, value AS humidity) AS main",
        "array() AS weather",
    )
    joins = re.findall(
        r"\w+Join(?:\(skew=true\))?", get_final_plan(transform_forecasts(raw_df, at(0)))
    )
    assert joins and all("skew=true" in join for join in joins)


def test_schema_drift_shuffles_only_duplicate_bodies(spark, feed):
    plan_lines = plan(QUERIES["payload_schema_drift"](spark, feed)).splitlines()
    union_index = next(i for i, line in enumerate(plan_lines) if "Union" in line)
    assert (
        "BroadcastHashJoin" in plan_lines[union_index + 1]
        and "LeftAnti" in plan_lines[union_index + 1]
    )


def test_upsert_uses_skew_join_for_hot_key(skewed, settings):
    settings(LARGE_DATA_CONF)
    df = skewed.withColumns(
        {
            "forecast_timestamp": timestamp_seconds("city_id"),
            "load_timestamp": lit(at(0)),
        }
    )
    plan_text = get_final_plan(upsert(df, df))
    assert "skew=true" in plan_text
    assert re.search(r"WindowGroupLimit .* Partial", plan_text)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("top_temperature_variation", 1),
        ("high_humidity", 1),
        ("impute_moving_average", 1),
        ("robust_outliers", 1),
        ("sigma_clip_until_stable", 1),
        ("record_quality_profile", 1),
        ("forecasts_known_at", 1),
        ("forecast_revision_history", 2),
        ("smoothed_temperature", 2),
        ("hourly_interpolation", 2),
    ],
)
def test_query_has_expected_shuffle_count(spark, feed, name, shuffles):
    assert plan(QUERIES[name](spark, feed)).count("Exchange ") == shuffles
