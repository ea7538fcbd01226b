"""Weather summaries, profiles and rollups by city and country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from skyledger.functions.text import normalize_condition
from skyledger.functions.times import DAY_S, SLOT_US, micros_between, utc_hour
from skyledger.functions.values import is_humid, merged_mean, partial_mean
from skyledger.operators.cities import TEMPERATURE, aggregate_by_city_day
from skyledger.operators.filters import forecast_date, all_not_null
from skyledger.schemas import FORECAST_KEY

COMPASS_DIRECTIONS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def daily_city_summary(forecasts: DataFrame) -> DataFrame:
    """Summarize the weather per city and day, ignoring out-of-range probabilities and wind speeds."""
    temperature = col(TEMPERATURE)
    precip_prob = col("probability_precipitation")
    wind_speed = col("wind_speed")
    peak_sort_key = when(
        temperature.isNotNull(), struct(-temperature, "forecast_timestamp")
    )
    condition_stats = (
        forecasts.filter(all_not_null(*FORECAST_KEY))
        .groupBy(
            "city_id",
            forecast_date(forecasts),
            normalize_condition("weather_main").alias("condition"),
        )
        .agg(
            count("*").alias("rows"),
            F.min(temperature).alias("low"),
            F.max(temperature).alias("high"),
            F.min(peak_sort_key).alias("peak"),
            F.max(when(precip_prob.between(0, 1), precip_prob)).alias("pop"),
            *partial_mean(when(wind_speed >= 0, wind_speed), "wind"),
        )
    )
    most_frequent = F.min(
        when(all_not_null("condition"), struct(-col("rows"), "condition"))
    )
    return condition_stats.groupBy("city_id", "forecast_date").agg(
        F.sum("rows").alias("readings"),
        F.min("low").alias("min_celsius"),
        F.max("high").alias("max_celsius"),
        F.min("peak")["forecast_timestamp"].alias("warmest_at"),
        F.max("pop").alias("max_pop"),
        merged_mean("wind").alias("avg_wind_speed"),
        most_frequent["condition"].alias("main_condition"),
    )


def local_hour_profile(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Average temperature and humidity by city and local hour, excluding cities without a known UTC offset."""
    time_of_day_stats = (
        forecasts.filter(all_not_null(*FORECAST_KEY))
        .groupBy(
            "city_id", pmod(unix_seconds("forecast_timestamp"), DAY_S).alias("clock_s")
        )
        .agg(
            count("*").alias("rows"),
            *partial_mean(col(TEMPERATURE), "celsius"),
            *partial_mean(col("humidity"), "humidity"),
            *partial_mean(is_humid().cast("int"), "humid"),
        )
    )
    utc_offsets = cities.select("city_id", "utc_offset_s").dropna().distinct()
    local_hour = utc_hour(timestamp_seconds(col("clock_s") + col("utc_offset_s")))
    return (
        time_of_day_stats.join(utc_offsets, "city_id")
        .groupBy("city_id", local_hour.alias("local_hour"))
        .agg(
            F.sum("rows").alias("readings"),
            merged_mean("celsius").alias("avg_celsius"),
            merged_mean("humidity").alias("avg_humidity"),
            merged_mean("humid").alias("humid_share"),
        )
    )


def country_rollup(forecasts: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate by country and day, by country, by day and overall, with exact distinct city counts.

    Each city is pre-aggregated to one row per day and one all-time row. Counting those rows gives the
    distinct city count, and partial aggregation before the shuffle keeps large countries from causing skew.
    """
    sum_aggs = [
        F.sum(name).alias(name) for name in ("rows", "celsius_sum", "celsius_count")
    ]
    min_max_aggs = [
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max("humid").alias("humid"),
    ]
    daily_stats = aggregate_by_city_day(
        forecasts.filter(all_not_null(*FORECAST_KEY)),
        count("*").alias("rows"),
        *partial_mean(col(TEMPERATURE), "celsius"),
        F.min(TEMPERATURE).alias("low"),
        F.max(TEMPERATURE).alias("high"),
        F.max(is_humid()).alias("humid"),
    )
    with_country = daily_stats.join(
        cities.select("city_id", "country").distinct(), "city_id", "left"
    )
    city_keys = ("country", "city_id")
    date_col = "forecast_date"
    city_stats = (
        with_country.fillna({"country": "unknown"})
        .groupingSets([(*city_keys, date_col), city_keys], *city_keys, date_col)
        .agg(*sum_aggs, *min_max_aggs)
    )
    totals = city_stats.groupingSets(
        [("country", date_col), (date_col,)], "country", date_col
    ).agg(
        count("*").alias("city_count"),
        count_if("humid").alias("humid_cities"),
        F.sum("rows").alias("readings"),
        merged_mean("celsius").alias("avg_celsius"),
        F.min("low").alias("min_celsius"),
        F.max("high").alias("max_celsius"),
    )
    grain = (
        when(all_not_null("country", date_col), "country_day")
        .when(all_not_null("country"), "country")
        .when(all_not_null(date_col), "day")
        .otherwise("all")
    )
    return totals.select(grain.alias("grain"), "*")


def wind_rose(forecasts: DataFrame) -> DataFrame:
    """Aggregate wind readings by city and compass sector, excluding out-of-range speeds and directions."""
    sector_width = 360 / len(COMPASS_DIRECTIONS)
    sector = coalesce(
        *[
            when(col("wind_deg") < (i + 0.5) * sector_width, name)
            for i, name in enumerate(COMPASS_DIRECTIONS)
        ],
        lit(COMPASS_DIRECTIONS[0]),
    )
    sector_stats = (
        forecasts.filter(
            all_not_null("city_id")
            & (col("wind_speed") >= 0)
            & col("wind_deg").between(0, 360)
        )
        .groupBy("city_id", sector.alias("sector"))
        .agg(
            count("*").alias("readings"),
            avg("wind_speed").alias("avg_speed"),
            F.max("wind_speed").alias("max_speed"),
        )
    )
    sector_share = _fraction_of_total("readings", "city_id").alias("sector_share")
    return sector_stats.select(
        "city_id", "sector", "readings", sector_share, "avg_speed", "max_speed"
    )


def condition_transitions(forecasts: DataFrame) -> DataFrame:
    """Count each city's weather condition transitions between forecasts exactly three hours apart."""
    latest = F.min(
        struct(
            -unix_micros("load_timestamp"),
            normalize_condition("weather_main").alias("condition"),
        )
    )
    latest_conditions = (
        forecasts.filter(all_not_null(*FORECAST_KEY, "weather_main"))
        .groupBy(*FORECAST_KEY)
        .agg(latest["condition"].alias("from_condition"))
    )
    # Timestamps three hours apart have the same slot offset, so partitioning by it makes them adjacent rows.
    slot_offset = pmod(unix_micros("forecast_timestamp"), lit(SLOT_US))
    window = Window.partitionBy("city_id", slot_offset).orderBy("forecast_timestamp")
    counts = (
        latest_conditions.withColumn(
            "next", lead(struct("forecast_timestamp", "from_condition")).over(window)
        )
        .filter(
            micros_between("forecast_timestamp", "next.forecast_timestamp") == SLOT_US
        )
        .groupBy(
            "city_id",
            "from_condition",
            col("next.from_condition").alias("to_condition"),
        )
        .agg(count("*").alias("transitions"))
    )
    return counts.withColumn(
        "transition_share",
        _fraction_of_total("transitions", "city_id", "from_condition"),
    )


def _fraction_of_total(column: str, *within: str) -> Column:
    return col(column) / F.sum(column).over(Window.partitionBy(*within))
