"""Parse, transform and load landed payloads into the forecast table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size, unix_micros, when

from skyledger.functions.times import utc_date
from skyledger.plans.load import load_batch
from skyledger.plans.report import load_report, get_report_table
from skyledger.plans.transform import (
    CleaningConfig,
    clean_readings,
    transform_forecasts,
)
from skyledger.schemas import PAYLOAD_SCHEMA
from skyledger.sources.payloads import (
    REJECTED_PAYLOAD_SCHEMA,
    TEMPERATURE_DOCUMENT_SCHEMA,
    VALID,
    explode_payloads,
    parse_payloads,
    split_valid,
)
from skyledger.storage.scratch import temporary_folder, materialise_to_parquet
from skyledger.storage.tables import RunPartitioning, PartitionedTable
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineResult:
    """Row counts across all fetches. The ``load_report`` table breaks them down by fetch and city."""

    extracted: int
    transformed: int
    staged: int
    merged: int


def run_pipeline(
    warehouse: Warehouse,
    payloads: DataFrame,
    cleaning: CleaningConfig = CleaningConfig(),
    catch_up: bool = False,
) -> PipelineResult:
    """Validate, transform and load the payloads, oldest fetch first. The pipeline is idempotent.

    All fetches are parsed and transformed in one pass, then staged and merged sequentially. With
    ``catch_up`` they are merged as a single batch, which produces the same table and rewrites each date
    partition once, but no fetch is visible until the last one is.
    """
    with temporary_folder(warehouse.spark) as temp_dir:
        parsed_df, parse_metrics = _parse(payloads, f"{temp_dir}/parsed")
        valid_df, rejected_df = split_valid(parsed_df)
        rejected_payloads(warehouse).replace(rejected_df, parse_metrics["runs"])
        batches_df, transform_metrics = _transform_and_write(
            valid_df, cleaning, f"{temp_dir}/transformed"
        )

        # Materialise the report before the merge, because it distinguishes new keys from existing ones.
        existing_df = warehouse.forecasts().recover().rows(transform_metrics["days"])
        cleaned_df = batches_df.withColumnRenamed("load_timestamp", "fetched_at")
        report_df = materialise_to_parquet(
            load_report(parsed_df, cleaned_df, existing_df), f"{temp_dir}/report"
        )

        run_ids = sorted(parse_metrics["runs"])
        load_results = [
            load_batch(
                warehouse,
                batches_df.filter(col("run_id").isin(batch_run_ids)).drop("run_id"),
            )
            for batch_run_ids in (
                [run_ids] if catch_up else [[run_id] for run_id in run_ids]
            )
        ]
        get_report_table(warehouse).replace(report_df)

    staged = sum(load.staged for load in load_results)
    merged = sum(load.updated + load.inserted for load in load_results)
    result = PipelineResult(
        parse_metrics["records"] or 0, transform_metrics["rows"], staged, merged
    )
    log.info("Pipeline finished: %s", result)
    return result


def write_report_only(
    warehouse: Warehouse,
    payloads: DataFrame,
    existing_df: DataFrame,
    cleaning: CleaningConfig = CleaningConfig(),
) -> None:
    """Write the report that ``run_pipeline`` would produce against ``existing_df``, without loading any data."""
    with temporary_folder(warehouse.spark) as temp_dir:
        parsed_df = materialise_to_parquet(
            parse_payloads(payloads, TEMPERATURE_DOCUMENT_SCHEMA), temp_dir
        )
        valid_df, _ = split_valid(parsed_df)
        cleaned_df = clean_readings(explode_payloads(valid_df), cleaning)
        get_report_table(warehouse).replace(
            load_report(parsed_df, cleaned_df, existing_df)
        )


def rejected_payloads(warehouse: Warehouse) -> PartitionedTable:
    """Return the quarantine table for invalid payloads, with their bodies and validation verdicts."""
    return warehouse.partitioned_table(
        "rejected_payloads", REJECTED_PAYLOAD_SCHEMA, RunPartitioning("fetched_at")
    )


def _parse(payloads: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """Parse the payloads once into Parquet, observing the run IDs (``runs``) and record count (``records``)."""
    observation = Observation()
    parsed_df = parse_payloads(payloads.select(PAYLOAD_SCHEMA.names)).observe(
        observation,
        collect_set(unix_micros("fetched_at")).alias("runs"),
        F.sum(when(col("verdict") == VALID, size("list"))).alias("records"),
    )
    return materialise_to_parquet(parsed_df, path), observation.get


def _transform_and_write(
    valid_df: DataFrame, cleaning: CleaningConfig, path: str
) -> tuple[DataFrame, dict]:
    """Transform to Parquet partitioned by ``run_id``, observing the dates (``days``) and row count (``rows``)."""
    observation = Observation()
    batches_df = transform_forecasts(
        explode_payloads(valid_df), cleaning=cleaning
    ).observe(
        observation,
        collect_set(utc_date("forecast_timestamp")).alias("days"),
        count("*").alias("rows"),
    )
    return (
        materialise_to_parquet(
            batches_df.withColumn("run_id", unix_micros("load_timestamp")),
            path,
            "run_id",
        ),
        observation.get,
    )
