"""Incrementally refresh the forecast table from a stream of fetches.

Cleaning needs a complete fetch, but a file stream could deliver a partial one. Each fetch is therefore landed first,
as payloads by ``fetch_payloads`` or as raw records by ``land_fetches``, followed by a one-line manifest. The stream
reads the manifests rather than the data files.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, count, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.merge import deduplicate_keeping_null_keys
from skyledger.plans.load import load_batch
from skyledger.plans.pipeline import rejected_payloads
from skyledger.plans.transform import CleaningConfig, transform_forecasts
from skyledger.schemas import RECORD_SCHEMA, conform_to_schema
from skyledger.sources.fetch import read_successful_payloads
from skyledger.sources.landing import MANIFEST_SCHEMA, manifest_stream
from skyledger.sources.payloads import explode_payloads, parse_payloads, split_valid
from skyledger.storage.scratch import temporary_folder, materialise_to_parquet
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.runner import start

REFRESH_PERIOD = "3 hours"


def land_fetches(records: DataFrame, landing_dir: str) -> None:
    """Write the records of one or more complete fetches to the landing zone, then write a manifest for each."""
    records_dir = f"{landing_dir}/records/{uuid.uuid4().hex}"
    raw_records = conform_to_schema(records.select(RECORD_SCHEMA.names), RECORD_SCHEMA)
    with_run_id = raw_records.withColumn("run_id", unix_micros("fetched_at"))
    run_counts = (
        materialise_to_parquet(with_run_id, records_dir, "run_id")
        .groupBy("run_id")
        .agg(count("*").alias("records"))
    )
    manifests = run_counts.withColumn(
        "folder", concat(lit(f"{records_dir}/run_id="), "run_id")
    )
    manifests.write.json(f"{landing_dir}/manifests", mode="append")


class TableRefresh:
    """Transforms and upserts the fetches listed in manifests. A late fetch never overwrites a newer forecast."""

    input_schema = MANIFEST_SCHEMA

    def __init__(
        self, warehouse: Warehouse, cleaning: CleaningConfig = CleaningConfig()
    ):
        self.warehouse = warehouse
        self.cleaning = cleaning

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Load all fetches in a micro-batch of manifests together, deduplicating them by ``run_id``."""
        manifests = batch.dropDuplicates(["run_id"]).collect()
        if not manifests:
            return
        with temporary_folder(self.warehouse.spark) as temp_dir:
            record_paths = [row.folder for row in manifests if row.folder]
            if fetch_paths := [row.documents for row in manifests if row.documents]:
                record_paths.append(self._extract(fetch_paths, temp_dir))
            records = self.warehouse.spark.read.schema(RECORD_SCHEMA).parquet(
                *record_paths
            )
            # Successive fetches mostly update the same keys, so deduplicating greatly reduces a backlog before staging.
            latest_forecasts = deduplicate_keeping_null_keys(
                transform_forecasts(records, cleaning=self.cleaning)
            )
            load_batch(self.warehouse, latest_forecasts, keep_newer=True)

    def result(self) -> DataFrame:
        """Return the forecast table."""
        return self.warehouse.forecasts().rows()

    def _extract(self, fetch_paths: list[str], temp_dir: str) -> str:
        """Quarantine invalid payloads, write the raw records from the valid ones, and return the output path."""
        parsed = materialise_to_parquet(
            parse_payloads(read_successful_payloads(self.warehouse.spark, fetch_paths)),
            f"{temp_dir}/parsed",
        )
        valid, rejected = split_valid(parsed)
        rejected_payloads(self.warehouse).replace(rejected)
        explode_payloads(valid).write.parquet(f"{temp_dir}/records")
        return f"{temp_dir}/records"


def start_refresh_stream(
    warehouse: Warehouse,
    landing_dir: str,
    every: str | None = REFRESH_PERIOD,
    cleaning: CleaningConfig = CleaningConfig(),
) -> StreamingQuery:
    """Start or resume the refresh stream. With ``every=None``, process the available manifests and stop."""
    manifests = manifest_stream(warehouse.spark, landing_dir)
    return start(
        TableRefresh(warehouse, cleaning),
        manifests,
        warehouse.path("progress/refresh"),
        every,
    )
