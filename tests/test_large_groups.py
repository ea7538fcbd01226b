"""Tests for skew handling: groups too large for one task use a separate code path that must give the same results."""

from collections import Counter
from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from skyledger.history.revisions import revision_history
from skyledger.operators.groups import (
    BLOCK,
    PARTITION_ROWS,
    MAX_TASK_ROWS,
    in_blocks,
    repartition_by_key,
    split_groups_by_size,
    with_position,
)
from skyledger.operators.series import exponential_smoothing, moving_average
from skyledger.plans.sql import IMPUTE_MOVING_AVERAGE, TRANSFORM_BY_CITY_ID
from skyledger.plans.transform import (
    CleaningConfig,
    build_enriched_readings,
    fill_temperatures,
)
from skyledger.quality.clipping import sigma_clip_until_stable
from skyledger.quality.plausibility import robust_outliers
from skyledger.quality.sql import ROBUST_OUTLIERS, SIGMA_CLIP_UNTIL_STABLE
from skyledger.sources.snapshot import read_table
from tests.builders import at, column, make_df, records, make_record_series
from tests.comparison import assert_same_rows, run_sql

pytestmark = pytest.mark.usefixtures("many_tasks")


def transform_by_city_id(raw, task_rows):
    return build_enriched_readings(
        raw, CleaningConfig("city_id", repair=True, task_rows=task_rows)
    )


@pytest.mark.parametrize("task_rows", [0, 70])
@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(fill_temperatures, IMPUTE_MOVING_AVERAGE, id="fill"),
        pytest.param(transform_by_city_id, TRANSFORM_BY_CITY_ID, id="transform"),
        pytest.param(robust_outliers, ROBUST_OUTLIERS, id="median"),
        pytest.param(sigma_clip_until_stable, SIGMA_CLIP_UNTIL_STABLE, id="clip"),
    ],
)
def test_results_match_sql_when_some_or_all_groups_are_large(
    spark, hostile, job, statement, task_rows
):
    expected = run_sql(hostile, statement)
    result_df = job(read_table(spark, hostile, "forecast_records"), task_rows=task_rows)
    assert_same_rows(result_df.select(expected.column_names), expected)


@pytest.mark.parametrize(
    "job, n_results",
    [
        pytest.param(
            partial(transform_by_city_id, task_rows=MAX_TASK_ROWS),
            780_000,
            id="transform",
        ),
        pytest.param(fill_temperatures, 800_000, id="fill"),
        pytest.param(revision_history, 800_000, id="revisions"),
        pytest.param(robust_outliers, 20_000, id="median"),
    ],
)
def test_partitions_stay_small_with_low_shuffle_partitions_setting(
    spark, settings, job, n_results
):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    raw = spark.range(800_000).selectExpr(
        "id AS record_id",
        "timestamp_seconds(0) AS fetched_at",
        "id DIV 40 AS city_id",
        "id % 40 * 10800 AS dt",
        "struct(double(if(id % 40 = 7, 900, 280 + id % 5)) AS temp) AS main",
    )
    partition_sizes = column(job(raw).groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == n_results
    assert max(partition_sizes) < n_results / 3


@pytest.fixture
def one_long_series(spark, settings, monkeypatch):
    """Return one city's series, sized for 40 tasks with every record duplicated, and set shuffle partitions to 2."""
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    monkeypatch.setattr("skyledger.operators.groups.PARTITION_ROWS", 200)
    return spark.range(8000).selectExpr(
        "id % 4000 AS record_id",
        "timestamp_seconds(id DIV 8000) AS fetched_at",
        "id DIV 8000 AS city_id",
        "id % 4000 * 10800 AS dt",
        "struct(double(CASE id % 40 WHEN 7 THEN 900 WHEN 23 THEN NULL ELSE 280 + id % 5 END) AS temp) AS main",
    )


def test_large_group_is_deduplicated_in_small_partitions(one_long_series):
    deduplicated_df = (
        split_groups_by_size(one_long_series, ["city_id"], task_rows=100)
        .once_each("record_id")
        .large
    )
    partition_sizes = column(
        deduplicated_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 200


def test_large_series_is_imputed_in_small_partitions(one_long_series):
    rows = (
        fill_temperatures(one_long_series, task_rows=100)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(rows) == 4000 and max(Counter(row.task for row in rows).values()) < 1000
    assert [row.temp_kelvin for row in rows if row.imputed] == [281] * 100


def test_large_group_medians_are_computed_in_small_blocks(one_long_series, monkeypatch):
    max_block_sizes = []

    def spy_in_blocks(*args):
        blocks_df = in_blocks(*args)
        max_block_sizes.append(max(column(blocks_df.groupBy(BLOCK).count(), "count")))
        return blocks_df

    monkeypatch.setattr("skyledger.operators.groups.in_blocks", spy_in_blocks)
    outliers = robust_outliers(one_long_series, task_rows=100).collect()
    assert len(max_block_sizes) == 2 and max(max_block_sizes) <= 200
    assert [
        (row.temp_kelvin, row.median_kelvin, row.mad_kelvin) for row in outliers
    ] == [(900, 282, 1)] * 100


def test_partition_count_scales_with_row_count(spark):
    df = spark.range(10)
    n_partitions = spark.sparkContext.defaultParallelism + 30
    assert (
        repartition_by_key(
            df, ["id"], n_partitions * PARTITION_ROWS
        ).rdd.getNumPartitions()
        == n_partitions
    )


def test_hot_key_is_isolated_and_split_into_balanced_blocks(spark):
    df = spark.range(9000).select(
        "id", when(col("id") >= 3000, col("id")).alias("city")
    )
    groups = split_groups_by_size(df, ["city"], task_rows=100)
    assert (groups.small.count(), groups.large.count()) == (6000, 3000)
    assert (
        max(
            column(
                in_blocks(groups.large, ["city"], ["id"]).groupBy(BLOCK).count(),
                "count",
            )
        )
        < 600
    )
    assert column(
        with_position(groups.large, ["city"], ["id"]), "position", "id"
    ) == list(range(3000))


@pytest.mark.parametrize("window", [(-6, 0), (-3, -1), (0, 0)])
def test_moving_average_is_independent_of_block_size(spark, window):
    rng = Random(0)
    blocks = [
        block
        for block in range(60)
        for _ in range(rng.choice([1, 1, 2, 6, 7, 12, 13, 30]))
    ]
    df = make_df(
        spark,
        [
            {
                "name": block // 25,
                "block": block,
                "step": step,
                "value": rng.choice([None, rng.random()]),
            }
            for step, block in enumerate(blocks)
        ],
    )
    args = (df, "value", ["name"], ["step"], "mean", window)
    assert_same_rows(moving_average(*args, block=col("block")), moving_average(*args))


@pytest.mark.parametrize("task_rows", [0, 1000])
def test_sigma_clipping_iterates_until_convergence(spark, task_rows):
    records_df = records(
        spark, make_record_series([5.0] * 20 + [10.0**power for power in range(1, 13)])
    )
    (row,) = sigma_clip_until_stable(records_df, task_rows=task_rows).collect()
    assert (row.readings, row.kept, row.rounds, row.stddev_celsius) == (32, 20, 12, 0.0)


@pytest.mark.parametrize("decay", [0.01, 0.75, 0.999])
def test_exponential_smoothing_matches_recurrence_over_decades(spark, decay):
    rng, rows, expected, day = Random(0), [], [], 0
    for _ in range(1500):
        gap = rng.choice([1] * 200 + [2, 9, 3000])
        value = rng.uniform(-30, 40)
        day += gap
        rows.append({"city": 1, "day": at(days=day).date(), "value": value})
        expected.append(
            value + decay**gap * (expected[-1] - value) if expected else value
        )
    smoothed_df = exponential_smoothing(
        make_df(spark, rows), "value", ["city"], "day", "smooth", decay
    )
    assert column(smoothed_df, "smooth", "day") == pytest.approx(expected, abs=1e-9)
