"""Stream deduplication for exactly-once processing, no matter how late a duplicate arrives."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructType

from skyledger.functions.times import utc_date
from skyledger.schemas import LONG, empty_dataframe, struct_of
from skyledger.storage.files import exists


class DeduplicationLedger:
    """An append-only log of processed rows, partitioned by day and micro-batch ID (``increment``).

    Duplicates share the same ``timestamp_col`` value, so a lookup reads only the dates in the batch. Each
    micro-batch checks only earlier batches and overwrites only its own partitions, so retries are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        timestamp_col: str,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.dated_by = timestamp_col

    def taken(self, increment: int, dates: Collection[date]) -> DataFrame:
        """Return the keys that earlier micro-batches processed for the given dates."""
        return self._filed(dates).filter(col("increment") < increment).select(self.keys)

    def unseen(
        self, batch: DataFrame, increment: int, dates: Collection[date]
    ) -> DataFrame:
        """Deduplicate the batch and drop keys seen in earlier micro-batches. ``dates`` are the batch's dates."""
        return batch.dropDuplicates(self.keys).join(
            self.taken(increment, dates), self.keys, "left_anti"
        )

    def record(self, df: DataFrame, increment: int) -> None:
        """Log the rows processed by this micro-batch, keeping only the columns in the ledger's schema."""
        partition_cols = {"day": utc_date(self.dated_by), "increment": lit(increment)}
        writer = (
            df.select(self.schema.names)
            .withColumns(partition_cols)
            .write.partitionBy(*partition_cols)
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite"
        )

    def rows(self, dates: Collection[date], min_increment: int = 0) -> DataFrame:
        """Return the logged rows for the given dates, from micro-batch ``min_increment`` onward."""
        return (
            self._filed(dates)
            .filter(col("increment") >= min_increment)
            .select(self.schema.names)
        )

    def _filed(self, dates: Collection[date]) -> DataFrame:
        schema = struct_of(self.schema, day=DateType(), increment=LONG)
        folders = [
            folder
            for day in dates
            if exists(self.spark, folder := f"{self.folder}/day={day}")
        ]
        if not folders:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*folders)
        )
