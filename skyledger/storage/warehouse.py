"""The warehouse, a catalog database whose tables are stored under a single root directory."""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.schemas import FORECAST_KEY, FORECAST_SCHEMA
from skyledger.session import configure
from skyledger.storage.files import qualify_path
from skyledger.storage.scratch import new_scratch_path
from skyledger.storage.tables import (
    DayPartitioning,
    PartitionedTable,
    Partitioning,
    Table,
    validate_identifier,
    sql_string_literal,
)


class Warehouse:
    """Provides access to tables, creating the database and each table on first use."""

    _managed = False

    def __init__(self, spark: SparkSession, root: str, database: str = "weather"):
        self.spark = configure(spark)
        self.root = qualify_path(spark, root)
        self.database = validate_identifier(database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string_literal(self.root)}"
        )
        catalog_location = qualify_path(
            spark, unquote(spark.catalog.getDatabase(database).locationUri)
        )
        if catalog_location != self.root:
            raise ValueError(
                f"The database {database} lies at {catalog_location}, not at {self.root}"
            )

    def path(self, name: str) -> str:
        """Return the path of a table or directory in this warehouse."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType) -> Table:
        """Get or create an unpartitioned table."""
        return Table(
            self.spark,
            f"{self.database}.{name}",
            self.path(name),
            schema,
            self._managed,
        ).ensure()

    def partitioned_table(
        self,
        name: str,
        schema: StructType,
        partitioning: Partitioning,
        cluster_by: Sequence[str] = (),
    ) -> PartitionedTable:
        """Get or create a partitioned table."""
        full_name = f"{self.database}.{name}"
        location = self.path(name)
        table = PartitionedTable(
            self.spark,
            full_name,
            location,
            schema,
            partitioning,
            cluster_by,
            self._managed,
        )
        return table.ensure()

    def forecasts(self) -> PartitionedTable:
        """Get or create the forecast table, partitioned by UTC day and clustered by city."""
        return self.partitioned_table(
            "forecasts", FORECAST_SCHEMA, DayPartitioning(), FORECAST_KEY
        )

    def staging(self) -> Table:
        """Get or create the staging table for the batch being merged."""
        return self.table("forecasts_staging", FORECAST_SCHEMA)


class Sandbox(Warehouse):
    """A new, isolated warehouse in scratch space for running jobs on a copy of ``forecasts``."""

    _managed = True

    def __init__(self, spark: SparkSession, forecasts: DataFrame | None = None):
        super().__init__(
            spark, new_scratch_path(spark, "sandbox"), f"sandbox_{uuid.uuid4().hex}"
        )
        if forecasts is not None:
            self.forecasts().replace(forecasts)
