"""Readers for a snapshot, a directory that stores each stage of the feed as ``<table>.parquet``.

=====================  ======================================================================
``cities``             cities to fetch, with country, coordinates and UTC offset
``api_responses``      the provider's response to each request
``forecast_payloads``  landed JSON documents, one per requested city and fetch
``forecast_records``   raw list elements, tagged with their city
``forecasts``          the target table
``forecasts_staging``  transformed batches pending merge
=====================  ======================================================================

Each package's ``queries`` module runs that package's jobs on a snapshot. Jobs that write data use a
copy in scratch space; the snapshot itself is never modified.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import configure
from skyledger.sources.landing import land_payloads, read_landed
from skyledger.storage.scratch import temporary_folder

# Default "current" time for snapshot queries, fixed so that results are reproducible.
AS_OF = datetime(2024, 1, 26, 12, tzinfo=UTC)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a snapshot table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table."""
    return configure(spark).read.parquet(table_path(data_dir, table_name))


def read_payload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``forecast_payloads``, repartitioning across all cores if it has too few partitions.

    The documents compress well, so even a small file can be expensive to parse.
    """
    payloads_df = read_table(spark, data_dir, "forecast_payloads")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        payloads_df.repartition(parallelism)
        if payloads_df.rdd.getNumPartitions() * 2 < parallelism
        else payloads_df
    )


@contextmanager
def landed_payloads(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Land ``forecast_payloads`` as temporary JSON files and yield a DataFrame valid within the context."""
    with temporary_folder(spark) as landing_dir:
        land_payloads(read_payload_table(spark, data_dir), landing_dir)
        yield read_landed(spark, landing_dir)
