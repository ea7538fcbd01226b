"""Tests for table layout, failure recovery and cleanup."""

import shutil
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, raise_error

from skyledger.plans.load import load_batch
from skyledger.schemas import FORECAST_SCHEMA
from skyledger.storage import files, tables
from skyledger.storage.scratch import get_scratch_root
from skyledger.storage.tables import PartitionedTable
from skyledger.storage.warehouse import Sandbox, Warehouse
from tests.builders import at, column, data_files, make_forecast, forecasts, local_path


def test_table_has_column_comments_date_partitions_and_sorted_files(spark, warehouse):
    table = warehouse.forecasts()
    table.replace(
        forecasts(
            spark,
            [
                make_forecast(city_id, hours)
                for city_id in (3, 1, 2)
                for hours in (23.9, 24, None)
            ],
        )
    )

    columns = {field.name: field for field in spark.catalog.listColumns(table.name)}
    assert all(
        columns[name].description and columns[name].nullable
        for name in FORECAST_SCHEMA.names
    )
    assert columns["forecast_date"].isPartition
    assert table.partitions() == {at(0).date(), at(24).date(), None}
    for file in data_files(table.location):
        assert pq.ParquetFile(file).read()["city_id"].to_pylist() == [1, 2, 3]
    assert warehouse.forecasts().rows().count() == 9


def test_new_catalog_discovers_existing_data_except_dropped_partitions(
    spark, warehouse
):
    table = warehouse.forecasts()
    table.replace(
        forecasts(
            spark,
            [
                make_forecast(1, 0),
                make_forecast(2, 24),
                make_forecast(3, 48),
                make_forecast(4, None),
            ],
        )
    )
    table.drop([at(0).date(), at(24).date(), None])
    table.replace(forecasts(spark, [make_forecast(5, 24)]))

    reopened_table = Warehouse(
        spark, warehouse.root, f"{warehouse.database}_again"
    ).forecasts()
    assert (
        column(table.rows(), "city_id", "city_id")
        == column(reopened_table.rows(), "city_id", "city_id")
        == [3, 5]
    )


def test_catalogs_sharing_a_location_stay_consistent_across_alternating_writes(
    spark, warehouse
):
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.database}_other")
    load_batch(warehouse, forecasts(spark, [make_forecast(1, 0)]))
    load_batch(
        other_warehouse,
        forecasts(
            spark, [make_forecast(2, 24), make_forecast(3, 24), make_forecast(9, 48)]
        ),
    )
    assert column(warehouse.forecasts().rows(), "city_id", "city_id") == [1, 2, 3, 9]

    other_warehouse.forecasts().drop([at(48).date()])
    load_batch(warehouse, forecasts(spark, [make_forecast(4, 24)]))
    for current_warehouse in (warehouse, other_warehouse):
        assert column(current_warehouse.forecasts().rows(), "city_id", "city_id") == [
            1,
            2,
            3,
            4,
        ]


def test_dropping_partition_deletes_files_only_in_sandbox(spark, warehouse):
    for current_warehouse, expected_file_count in ((warehouse, 2), (Sandbox(spark), 1)):
        table = current_warehouse.forecasts()
        table.replace(forecasts(spark, [make_forecast(1, 0), make_forecast(2, 24)]))
        table.drop([at(0).date()])
        assert (table.rows().count(), len(data_files(table.location))) == (
            1,
            expected_file_count,
        )


def set_humidity(table: PartitionedTable, value: Column) -> None:
    table.update(
        table.partitions(), lambda df: df.withColumn("humidity", value.cast("double"))
    )


def test_next_writer_completes_interrupted_publish_exactly_once(
    spark, warehouse, monkeypatch
):
    table = warehouse.forecasts()
    table.replace(forecasts(spark, [make_forecast(1, 0), make_forecast(2, 24)]))

    def delete_partition_and_interrupt(self, *args, **kwargs):
        shutil.rmtree(local_path(self.location) / "forecast_date=2024-01-01")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_publish", delete_partition_and_interrupt)
        set_humidity(table, lit(1))

    files_after_interrupt = data_files(table.location)
    warehouse.forecasts().read().count()
    assert data_files(table.location) == files_after_interrupt

    for expected in (2.0, 3.0):
        set_humidity(warehouse.forecasts(), col("humidity") + 1)
        assert column(table.rows(), "humidity") == [expected, expected]


@pytest.mark.parametrize("moves", range(4))
def test_update_interrupted_between_moves_recovers_without_rewriting_files(
    spark, warehouse, monkeypatch, moves
):
    table = warehouse.forecasts()
    allowed_moves = iter(range(moves))
    table.replace(
        forecasts(
            spark, [make_forecast(1, 0), make_forecast(2, 24), make_forecast(3, 48)]
        )
    )

    def move_or_interrupt(*args):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        files.move(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, "move", move_or_interrupt)
        table.update(
            table.partitions(),
            lambda df: df.filter("city_id < 3").withColumn("humidity", lit(7.0)),
        )

    files_before_recovery = {file.name for file in data_files(warehouse.root)}
    assert column(table.recover().rows(), "humidity") == [7.0, 7.0]
    assert table.partitions() == {at(0).date(), at(24).date()}
    assert {file.name for file in data_files(warehouse.root)} == files_before_recovery


def test_update_failure_before_publish_leaves_table_unchanged(spark, warehouse):
    table = warehouse.forecasts()
    table.replace(forecasts(spark, [make_forecast(humidity=5.0)]))
    with pytest.raises(Exception, match="on purpose"):
        set_humidity(table, raise_error("on purpose"))
    assert column(table.recover().rows(), "humidity") == [5.0]


def test_successful_update_cleans_up_staging_files(spark, warehouse):
    table = warehouse.forecasts()
    table.replace(forecasts(spark, [make_forecast()]))
    set_humidity(table, lit(1))
    assert not list(local_path(f"{table.location}.pending").iterdir())


def test_database_names_are_validated_and_paths_are_quoted(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "weather; DROP DATABASE x")
    table = Warehouse(spark, str(tmp_path / "it's here"), "quoted_path").forecasts()
    table.replace(forecasts(spark, [make_forecast()]))
    set_humidity(table, lit(1))
    assert column(table.rows(), "humidity") == [1.0]


def test_warehouse_rejects_database_location_mismatch(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="lies at"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_scratch_root_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_root(spark)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
