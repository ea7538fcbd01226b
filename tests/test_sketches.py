"""Verify that sketch estimates are within their documented error bounds of the exact values."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, floor, lit, timestamp_seconds

from skyledger.quality import queries
from skyledger.quality.sketches import (
    PERCENTILES,
    frequent_city_names,
    key_growth,
    key_sketches,
)
from skyledger.sources.sql import FLATTEN_RECORDS
from tests.comparison import run_sql


@pytest.fixture(params=["feed", "hostile"])
def archive(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_sql(data_dir, FLATTEN_RECORDS).to_pandas()


def test_quantiles_are_observed_values_within_rank_error(spark, archive):
    data_dir, records_pdf = archive
    temps_by_city = dict(
        list(records_pdf.dropna(subset="temp_kelvin").groupby("city_id").temp_kelvin)
    )
    rows = queries.approx_temperature_quantiles(spark, data_dir).collect()
    assert {row.city_id: row.readings for row in rows} == {
        city: len(values) for city, values in temps_by_city.items()
    }
    for city_id, reading_count, *estimates in rows:
        for percentile, estimate in zip(PERCENTILES, estimates):
            ranks = 1 + np.flatnonzero(np.sort(temps_by_city[city_id]) == estimate)
            assert (
                np.abs(ranks - percentile / 100 * reading_count).min()
                <= 0.005 * reading_count + 1
            )


def test_per_fetch_and_cumulative_distinct_key_counts(spark, archive):
    data_dir, records_pdf = archive
    fetches = records_pdf.dropna(subset=["city_id", "dt"]).groupby("fetched_at")
    rows = queries.approx_distinct_keys(spark, data_dir).orderBy("fetched_at").collect()
    seen_keys = set()
    for row, (_, fetch_pdf) in zip(rows, fetches, strict=True):
        keys = set(zip(fetch_pdf.city_id, fetch_pdf.dt))
        seen_keys |= keys
        assert row.records == len(fetch_pdf)
        assert row[2:] == pytest.approx(
            (fetch_pdf.city_id.nunique(), len(keys), len(seen_keys)), rel=0.05, abs=2
        )


def test_key_growth_accumulates_across_months(spark):
    fetch_index = floor(col("id") / 100_000)
    overlapping_df = spark.range(600_000).select(
        timestamp_seconds(fetch_index * fetch_index * 20 * 86400).alias("fetched_at"),
        (col("id") - fetch_index * 50_000).alias("city_id"),
        lit(0).alias("dt"),
    )
    growth = [
        row.keys_so_far
        for row in key_growth(key_sketches(overlapping_df))
        .orderBy("fetched_at")
        .collect()
    ]
    assert growth == pytest.approx([100_000 + 50_000 * n for n in range(6)], rel=0.05)


def test_heavy_hitters_are_within_error_bounds(spark, archive):
    data_dir, records_pdf = archive
    counts = records_pdf.city_name.value_counts()
    rows = queries.approx_heavy_cities(spark, data_dir).collect()
    shares = counts / counts.sum()
    assert (
        set(shares[shares >= 0.02].index)
        <= {row.city_name for row in rows}
        <= set(shares[shares >= 0.01].index)
    )
    assert all(
        abs(row.est_records - counts[row.city_name]) <= 0.005 * counts.sum() + 1
        for row in rows
    )
    assert {row.total_records for row in rows} == {counts.sum()}


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    name = expr(
        "CASE WHEN id % 50 = 0 THEN 'heavy' WHEN id % 110 = 1 THEN 'light' ELSE string(id) END"
    )
    (row,) = frequent_city_names(
        spark.range(500_000, numPartitions=16).select(name.alias("city_name"))
    ).collect()
    assert row.city_name == "heavy" and abs(row.est_records - 10_000) <= 2500
