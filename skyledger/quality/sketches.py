"""Single-pass approximate aggregations over the raw archive, using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from skyledger.functions.times import DAY_S, period_number
from skyledger.operators.filters import all_not_null
from skyledger.schemas import LONG, TIMESTAMP, struct_of
from skyledger.sources.records import flatten_records
from skyledger.storage.scratch import checkpoint_reliably
from skyledger.storage.tables import RunPartitioning, PartitionedTable
from skyledger.storage.warehouse import Warehouse

PERCENTILES = (1, 25, 50, 75, 99)

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_REGISTER_BITS = 14

_MERGE_BUCKETS = 1024

KEY_SKETCH_SCHEMA = struct_of(
    fetched_at=TIMESTAMP, records=LONG, cities=BinaryType(), keys=BinaryType()
)


def temperature_quantiles(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate temperature ``PERCENTILES`` per city, with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    city_quantiles = (
        flatten_records(records)
        .filter(all_not_null("city_id", "temp_kelvin"))
        .groupBy("city_id")
        .agg(
            count("*").alias("readings"),
            percentile_approx("temp_kelvin", fractions, accuracy).alias("found"),
        )
    )
    quantile_cols = [
        col("found")[i].alias(f"p{percentile:02d}_kelvin")
        for i, percentile in enumerate(PERCENTILES)
    ]
    return city_quantiles.select("city_id", "readings", *quantile_cols)


def frequent_city_names(records: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Return every name with a relative frequency of at least ``min_support``, and none below half of that.

    Per-task frequent-items sketches are merged in buckets so that no single task reads them all, then the
    top-k counts are summed across buckets. The combined error is under a fifth of ``min_support``, so a
    threshold of ``0.75 * min_support`` satisfies both guarantees.
    """
    top_k = expr(
        f"approx_top_k(city_name, {int(10 / min_support)}, {int(40 / min_support)})"
    )
    buckets = checkpoint_reliably(
        records.filter(all_not_null("city_name"))
        .select("city_name", (spark_partition_id() % _MERGE_BUCKETS).alias("lane"))
        .groupBy("lane")
        .agg(top_k.alias("top"), count("*").alias("rows"))
    )
    total_records = buckets.agg(F.sum("rows")).first()[0] or 0
    return (
        buckets.select(inline("top").alias("city_name", "rows"))
        .groupBy("city_name")
        .agg(
            F.sum("rows").alias("est_records"),
            lit(total_records).cast("long").alias("total_records"),
        )
        .filter(col("est_records") >= 0.75 * min_support * total_records)
    )


def get_key_sketch_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the ``key_sketches`` table, which stores one row per fetch."""
    return warehouse.partitioned_table(
        "key_sketches", KEY_SKETCH_SCHEMA, RunPartitioning("fetched_at")
    )


def key_sketches(records: DataFrame) -> DataFrame:
    """Compute the record count and HyperLogLog sketches of city IDs and merge keys for each fetch."""
    return (
        records.filter(all_not_null("city_id", "dt"))
        .groupBy("fetched_at")
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("city_id", _REGISTER_BITS).alias("cities"),
            hll_sketch_agg(xxhash64("city_id", "dt"), _REGISTER_BITS).alias("keys"),
        )
    )


def key_growth(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cities and keys per fetch, and cumulative distinct keys, over any range of fetches.

    The running union is partitioned into 30-day periods, each seeded with the unions of all earlier periods.
    """
    fetch_sketches = sketches.withColumn(
        "period", period_number("fetched_at", 30 * DAY_S)
    )
    period_sketches = fetch_sketches.groupBy("period").agg(
        hll_union_agg("keys").alias("keys")
    )
    prior_sketches = (
        period_sketches.withColumn(
            "last", fetch_sketches.select(F.max("period")).scalar()
        )
        .filter(col("period") < col("last"))
        .select(explode(sequence(col("period") + 1, "last")).alias("period"), "keys")
    )
    running_union = hll_union_agg("keys").over(
        Window.partitionBy("period").orderBy(asc_nulls_first("fetched_at"))
    )
    growth = fetch_sketches.unionByName(
        prior_sketches, allowMissingColumns=True
    ).select(
        "fetched_at",
        "records",
        hll_sketch_estimate("cities").alias("city_count"),
        hll_sketch_estimate("keys").alias("key_count"),
        hll_sketch_estimate(running_union).alias("keys_so_far"),
    )
    return growth.filter(all_not_null("fetched_at"))
