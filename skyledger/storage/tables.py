"""Parquet tables in Spark's catalog.

The file system is the source of truth and the catalog is synced to it, so sessions with separate catalogs can
share a table. Each table expects one writer at a time.

Files in dropped partitions stay in place, and files replaced by an update are moved to ``<table>.retired``.
Cleanup of both is left to storage lifecycle rules. Dropping a partition deletes its files only in a sandbox,
whose managed tables were created by the same run.
"""

import logging
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    spark_partition_id,
    unix_micros,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from skyledger.functions.times import utc_date
from skyledger.operators.filters import isin_null_safe
from skyledger.schemas import conform_to_schema, struct_of
from skyledger.storage.files import (
    exists,
    make_folder,
    mark,
    list_marked_folders,
    glob_paths,
    move,
)
from skyledger.storage.scratch import temporary_folder

log = logging.getLogger(__name__)

Partition = date | int | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_DROPPED = "_DROPPED"


def validate_identifier(name: str) -> str:
    """Validate that ``name`` is a plain or dotted SQL identifier that is safe to interpolate, and return it."""
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"Not a valid catalog name: {name!r}")
    return name


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class DayPartitioning:
    """One partition per UTC day of a timestamp column, or per value of a date column."""

    source: str = "forecast_timestamp"
    column: str = "forecast_date"
    sql_type = "DATE"
    parse = staticmethod(date.fromisoformat)

    def value(self) -> Column:
        """Return the partition value expression."""
        return col(self.source) if self.source == self.column else utc_date(self.source)


@dataclass(frozen=True)
class RunPartitioning:
    """One partition per run, keyed by the run's start time in epoch microseconds."""

    source: str
    column = "run_id"
    sql_type = "BIGINT"
    parse = staticmethod(int)

    def value(self) -> Column:
        """Return the partition value expression."""
        return unix_micros(self.source)


@dataclass(frozen=True)
class IdPartitioning:
    """One partition per value of a BIGINT batch ID column."""

    column: str
    sql_type = "BIGINT"
    parse = staticmethod(int)

    def value(self) -> Column:
        """Return the partition value expression."""
        return col(self.column)


Partitioning = DayPartitioning | RunPartitioning | IdPartitioning


class Table:
    """A table that is read and overwritten in full."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        managed: bool = False,
    ):
        self.spark = spark
        self.name = validate_identifier(name)
        self.location = location
        self.schema = schema
        self.managed = managed

    def ensure(self) -> Self:
        """Create the table if it is not in the catalog. An existing table is not modified."""
        self._create(list(self.schema))
        return self

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows written by other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table, matching columns by name, and return the number of rows written."""
        observation = Observation()
        observed_df = conform_to_schema(df, self.schema).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.insertInto(self.name, overwrite=True)
        return observation.get["rows"]

    def _create(self, fields: list[StructField], partitioning: str = "") -> None:
        make_folder(self.spark, self.location)
        columns_ddl = ", ".join(_column_definition(field) for field in fields)
        location = (
            "" if self.managed else f"LOCATION {sql_string_literal(self.location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet {partitioning} {location}"
        )


class PartitionedTable(Table):
    """A table that is updated by partition, so the cost of a load scales with the affected partitions.

    With ``cluster_by``, the files in a partition hold separate, sorted ranges of those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        partitioning: Partitioning,
        cluster_by: Sequence[str] = (),
        managed: bool = False,
    ):
        super().__init__(spark, name, location, schema, managed)
        self.partitioning = partitioning
        self.cluster_by = tuple(cluster_by)
        self._pending = f"{location}.pending"
        self._folder_name = location.rpartition("/")[2]

    def ensure(self) -> Self:
        """Create the table if it is not in the catalog, registering any existing partitions at its location."""
        partition_col = self.partitioning.column
        if not self.spark.catalog.tableExists(self.name):
            has_data = exists(self.spark, self.location)
            fields = [field for field in self.schema if field.name != partition_col]
            self._create(
                fields, f"PARTITIONED BY ({partition_col} {self.partitioning.sql_type})"
            )
            if has_data:
                self._reconcile()
        return self

    def read(self) -> DataFrame:
        """Refresh and read the table with its partition column, including rows written by other sessions."""
        self._reconcile()
        return super().read()

    def recover(self) -> Self:
        """Complete an interrupted ``update``.

        Every write calls this first, and jobs that read before writing should too. Read-only jobs must
        not call it, because they could mistake an in-progress update for an interrupted one.
        """
        published_dirs = list_marked_folders(self.spark, self._pending, _PUBLISHED)
        for staging_dir in list_marked_folders(self.spark, self._pending, _READY):
            if staging_dir not in published_dirs:
                log.warning("Finishing an interrupted update of %s", self.name)
                self._publish(staging_dir)
        return self

    def partitions(self) -> set[Partition]:
        """Return the table's partition values without scanning any data."""
        return self._reconcile()

    def rows(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the schema's columns from the given partitions, or from all partitions by default."""
        df = self.read()
        if partitions is not None:
            df = df.filter(isin_null_safe(col(self.partitioning.column), partitions))
        return df.select(self.schema.names)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table, matching columns by name, and return the number of rows written."""
        return self.replace(df, self.recover().partitions())

    def replace(self, df: DataFrame, partitions: Collection[Partition] = ()) -> int:
        """Overwrite each partition present in ``df`` and return the number of rows written.

        Any of ``partitions`` that receive no rows are dropped. ``df`` must not be derived from this
        table, because a failure mid-write would destroy the source data; use ``update`` in that case.
        """
        self.recover()
        counts, written_partitions = self._write(df, self.location)
        self._drop(set(partitions) - written_partitions)
        return counts["rows"]

    def update(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        alongside: Mapping[Self, DataFrame] | None = None,
        tallies: Mapping[str, Column] | None = None,
    ) -> dict[str, int]:
        """Rewrite the given partitions by applying ``transform`` to their rows, dropping any that end up empty.

        New files are staged next to the table in their final layout, then moved into place. Once staging is
        complete, ``recover`` can finish the moves. ``alongside`` maps other tables in the warehouse to DataFrames
        that overwrite their partitions in the same commit, so after an interruption all tables change or none do.

        Returns the number of rows written under ``rows``, plus a count for each condition in ``tallies``. The
        transformed DataFrame may include extra columns for these conditions to reference.
        """
        if not partitions:
            return dict.fromkeys(["rows", *(tallies or ())], 0)
        updated_df = transform(self.recover().rows(partitions))
        with temporary_folder(self.spark, self._pending) as staging_dir:
            for table, other_df in (alongside or {}).items():
                table._write(other_df, f"{staging_dir}/tables/{table._folder_name}")
            counts, written_partitions = self._write(
                updated_df, f"{staging_dir}/tables/{self._folder_name}", tallies
            )
            for partition in set(partitions) - written_partitions:
                mark(
                    self.spark,
                    f"{staging_dir}/emptied/{self._name_of(partition)}",
                    _DROPPED,
                )
            mark(self.spark, staging_dir, _READY)
            self._publish(staging_dir)
        for table in alongside or ():
            table._refresh()
        return counts

    def drop(self, partitions: Collection[Partition]) -> None:
        """Drop partitions. Their directories get a ``_DROPPED`` marker and are excluded from later reads."""
        self.recover()
        self._drop(partitions)

    def _write(
        self, df: DataFrame, folder: str, tallies: Mapping[str, Column] | None = None
    ) -> tuple[dict[str, int], set[Partition]]:
        """Overwrite partition directories under ``folder`` and return the row counts and written partitions."""
        partition_col, tallies = self.partitioning.column, tallies or {}
        schema = struct_of(self.schema, **dict.fromkeys(tallies, BooleanType()))
        if tallies:
            df = df.withColumns(tallies).select(schema.names)
        shuffled_df = self._arrange(
            conform_to_schema(df, schema).withColumn(
                partition_col, self.partitioning.value()
            )
        )

        # Observe after the shuffle, as range sampling would double-count rows. The array lets collect_set keep nulls.
        observation = Observation()
        count_exprs = [count_if(name).alias(name) for name in tallies]
        observed_df = shuffled_df.observe(
            observation,
            collect_set(array(partition_col)).alias("filled"),
            count("*").alias("rows"),
            *count_exprs,
        )
        writer = (
            observed_df.drop(*tallies)
            .write.partitionBy(partition_col)
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(folder, mode="overwrite" if folder == self.location else "error")
        metrics = dict(observation.get)
        return metrics, {value for (value,) in metrics.pop("filled")}

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort rows so each table partition is written as a few evenly sized files."""
        sort_cols = [self.partitioning.column, *self.cluster_by]
        if not self.cluster_by:
            return df.hint("rebalance", *sort_cols).sortWithinPartitions(sort_cols)
        # The last range key acts as a salt, letting rows with identical clustering keys span multiple files.
        return df.repartitionByRange(
            *sort_cols, spark_partition_id()
        ).sortWithinPartitions(sort_cols)

    def _publish(self, folder: str) -> None:
        """Move a fully staged update's remaining partitions into their tables. Safe to retry after any interruption."""
        root = self.location.removesuffix(f"/{self._folder_name}")
        update_id = folder.rpartition("/")[2]
        for staged_path in glob_paths(self.spark, f"{folder}/tables/*/*=*"):
            table, partition = staged_path.split("/")[-2:]
            if exists(self.spark, target_path := f"{root}/{table}/{partition}"):
                make_folder(
                    self.spark, retired_dir := f"{root}/{table}.retired/{update_id}"
                )
                move(self.spark, target_path, f"{retired_dir}/{partition}")
            move(self.spark, staged_path, target_path)
        self._drop(
            [
                self._parse(path)
                for path in list_marked_folders(
                    self.spark, f"{folder}/emptied", _DROPPED
                )
            ]
        )
        mark(self.spark, folder, _PUBLISHED)

    def _drop(self, partitions: Collection[Partition]) -> None:
        """Mark the given partitions, if any, as dropped and refresh the catalog."""
        for partition in set(partitions) & self.partitions() if partitions else ():
            mark(self.spark, f"{self.location}/{self._name_of(partition)}", _DROPPED)
        self._refresh()

    def _refresh(self) -> None:
        self._reconcile()
        self.spark.catalog.refreshTable(self.name)

    def _reconcile(self) -> set[Partition]:
        """Sync the catalog with the partition directories and return the registered partitions."""
        on_disk = set(
            map(
                self._parse,
                glob_paths(self.spark, f"{self.location}/{self.partitioning.column}=*"),
            )
        )
        dropped = set(
            map(self._parse, list_marked_folders(self.spark, self.location, _DROPPED))
        )
        registered = {
            self._parse(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        self._alter("ADD IF NOT EXISTS", on_disk - dropped - registered, " ")
        self._alter("DROP IF EXISTS", dropped & registered, ", ")
        return (on_disk | registered) - dropped

    def _name_of(self, partition: Partition) -> str:
        return f"{self.partitioning.column}={_NULL_PARTITION if partition is None else partition}"

    def _alter(
        self, action: str, partitions: Collection[Partition], separator: str
    ) -> None:
        if partitions:
            values = (
                "null" if partition is None else sql_string_literal(str(partition))
                for partition in partitions
            )
            specs = separator.join(
                f"PARTITION ({self.partitioning.column} = {value})" for value in values
            )
            self.spark.sql(f"ALTER TABLE {self.name} {action} {specs}")

    def _parse(self, folder: str) -> Partition:
        value = folder.rpartition("=")[2]
        return None if value == _NULL_PARTITION else self.partitioning.parse(value)


def _column_definition(field: StructField) -> str:
    definition = f"`{field.name}` {field.dataType.simpleString()}"
    comment = field.metadata.get("comment")
    return (
        f"{definition} COMMENT {sql_string_literal(comment)}" if comment else definition
    )
