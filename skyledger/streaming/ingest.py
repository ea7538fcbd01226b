"""Parse incoming payloads into raw records, processing each payload exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from skyledger.operators.calendar import collect_distinct_dates
from skyledger.operators.joins import deduplicate_new_rows
from skyledger.schemas import LONG, PAYLOAD_SCHEMA, RECORD_SCHEMA, TIMESTAMP, struct_of
from skyledger.sources.fetch import read_successful_payloads
from skyledger.sources.landing import MANIFEST_SCHEMA
from skyledger.sources.payloads import (
    REJECTED_PAYLOAD_SCHEMA,
    explode_payloads,
    parse_payloads,
    split_valid,
)
from skyledger.storage.files import make_folder
from skyledger.storage.scratch import temporary_folder, materialise_to_parquet
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.ledger import DeduplicationLedger

_PROCESSED_PAYLOAD_SCHEMA = struct_of(payload_id=LONG, fetched_at=TIMESTAMP)
INGESTED_SCHEMA = struct_of(
    RECORD_SCHEMA, payload_id=LONG, requested_id=LONG, list_index=IntegerType()
)


class PayloadIngest:
    """Appends records from valid payloads to the records folder and invalid payloads to a dead-letter folder."""

    input_schema = PAYLOAD_SCHEMA

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.records_folder = warehouse.path("ingest/records")
        self.dead_letter_folder = warehouse.path("ingest/dead_letters")
        self.ledger = DeduplicationLedger(
            self.spark,
            warehouse.path("ingest/taken"),
            _PROCESSED_PAYLOAD_SCHEMA,
            ["payload_id"],
            "fetched_at",
        )
        for folder in (self.records_folder, self.dead_letter_folder):
            make_folder(self.spark, folder)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the payloads not yet processed. Each micro-batch overwrites its own partition of each output."""
        new_payloads = deduplicate_new_rows(
            batch,
            self.ledger.keys,
            self.ledger.taken(batch_id, collect_distinct_dates(batch, "fetched_at")),
        )
        with temporary_folder(self.spark) as temp_dir:
            parsed = materialise_to_parquet(parse_payloads(new_payloads), temp_dir)
            valid, rejected = split_valid(parsed)
            explode_payloads(valid).write.parquet(
                f"{self.records_folder}/increment={batch_id}", mode="overwrite"
            )
            rejected.write.parquet(
                f"{self.dead_letter_folder}/increment={batch_id}", mode="overwrite"
            )
            self.ledger.record(parsed, batch_id)

    def result(self) -> DataFrame:
        """Return all raw records ingested so far."""
        return (
            self.spark.read.schema(INGESTED_SCHEMA)
            .parquet(self.records_folder)
            .drop("increment")
        )

    def dead_letters(self) -> DataFrame:
        """Return all payloads rejected so far, with their rejection reasons."""
        return (
            self.spark.read.schema(REJECTED_PAYLOAD_SCHEMA)
            .parquet(self.dead_letter_folder)
            .drop("increment")
        )


class FetchIngest(PayloadIngest):
    """Ingests the payloads of each fetch listed in a stream of manifests."""

    input_schema = MANIFEST_SCHEMA

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Read and parse the payloads referenced by a micro-batch of manifests."""
        if fetch_paths := [row.documents for row in batch.collect() if row.documents]:
            super().absorb(read_successful_payloads(self.spark, fetch_paths), batch_id)
