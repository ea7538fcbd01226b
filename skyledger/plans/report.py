"""The load report: record counts by outcome for each fetch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, size, when

from skyledger.schemas import FORECAST_KEY, LONG, TIMESTAMP, struct_of
from skyledger.sources.payloads import VALID
from skyledger.storage.tables import RunPartitioning, PartitionedTable
from skyledger.storage.warehouse import Warehouse

COUNT_COLUMNS = (
    "extracted",
    "transformed",
    "null_keys",
    "superseded",
    "updated",
    "inserted",
)
REPORT_SCHEMA = struct_of(
    fetched_at=TIMESTAMP, city_id=LONG, **dict.fromkeys(COUNT_COLUMNS, LONG)
)


def get_report_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the load report table. Reloading a fetch overwrites its rows."""
    return warehouse.partitioned_table(
        "load_report", REPORT_SCHEMA, RunPartitioning("fetched_at")
    )


def load_report(
    parsed_df: DataFrame, cleaned_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Count the outcomes of merging the fetches into ``existing_df`` chronologically, per fetch and city.

    ``cleaned_df`` holds the records from ``parsed_df`` that remain after the transform. Each one has a null
    timestamp (``null_keys``), is dropped by key deduplication (``superseded``), or is merged. A merged record
    counts as ``updated`` if its key is in ``existing_df`` or an earlier fetch, and as ``inserted`` otherwise.
    Each fetch also gets a total row with a null ``city_id``.
    """
    has_records = (col("verdict") == VALID) & (size("list") > 0)
    extracted_df = parsed_df.select(
        "fetched_at",
        when(has_records, col("city.id")).alias("city_id"),
        when(has_records, size("list")).alias("extracted"),
    )
    return (
        extracted_df.unionByName(
            _compute_merge_outcomes(cleaned_df, existing_df), allowMissingColumns=True
        )
        .groupingSets(
            [("fetched_at", "city_id"), ("fetched_at",)], "fetched_at", "city_id"
        )
        .agg(
            (grouping("city_id") == 1).alias("is_total"),
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS],
        )
        .filter(col("is_total") | col("city_id").isNotNull())
        .select(REPORT_SCHEMA.names)
    )


def _compute_merge_outcomes(cleaned_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return one row per fetch and key, counting its transformed rows by merge outcome."""
    key_counts_df = cleaned_df.groupBy(*FORECAST_KEY, "fetched_at").count()
    first_fetch = F.min("fetched_at").over(Window.partitionBy(*FORECAST_KEY))
    existing_keys_df = (
        existing_df.select(*FORECAST_KEY).distinct().withColumn("is_stored", lit(True))
    )
    key_counts_df = key_counts_df.withColumn("first_fetch", first_fetch).join(
        existing_keys_df, list(FORECAST_KEY), "left"
    )

    row_count = col("count")
    has_timestamp = col("forecast_timestamp").isNotNull()
    is_new = col("is_stored").isNull() & (col("fetched_at") == col("first_fetch"))
    return key_counts_df.select(
        "fetched_at",
        "city_id",
        row_count.alias("transformed"),
        when(~has_timestamp, row_count).alias("null_keys"),
        when(has_timestamp, row_count - 1).alias("superseded"),
        (has_timestamp & ~is_new).cast("long").alias("updated"),
        (has_timestamp & is_new).cast("long").alias("inserted"),
    )
