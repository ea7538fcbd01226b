"""Tests that maintenance jobs are idempotent and modify only the affected date partitions."""

import pytest

from skyledger.maintenance.repair import backfill_days, deduplicate_table, removed_rows
from skyledger.maintenance.retention import (
    get_archive_table,
    compute_daily_stats,
    archive_expired_days,
    returned_rows,
)
from skyledger.maintenance.summary import (
    build_summary,
    refresh_summary,
    get_summary_table,
)
from skyledger.plans.load import load_batch
from skyledger.storage import tables
from skyledger.storage.tables import PartitionedTable
from tests.builders import (
    at,
    column,
    data_files,
    make_forecast,
    forecasts,
    records,
    make_record_series,
    untouched_partitions,
)


def test_deduplication_records_removed_rows_and_skips_clean_partitions(
    spark, warehouse
):
    table = warehouse.forecasts()
    dirty_rows = [
        *[make_forecast(1, 24, 9.0)] * 3,
        make_forecast(1, 24, 1.0),
        make_forecast(None, 48),
        make_forecast(1, None),
    ]
    table.replace(
        forecasts(spark, [make_forecast(1, 0), make_forecast(2, 24), *dirty_rows])
    )
    files_before = data_files(table.location)

    assert set(deduplicate_table(warehouse)) == {at(24).date(), at(48).date(), None}
    assert column(
        table.rows(), "temperature_celsius", "forecast_timestamp", "city_id"
    ) == [20.0, 9.0, 20.0]
    assert "2024-01-01" in untouched_partitions(files_before, table.location)
    removed_counts_df = removed_rows(warehouse).rows().groupBy("reason").sum("copies")
    assert dict(removed_counts_df.collect()) == {"repeated_key": 3, "null_key": 2}
    assert deduplicate_table(warehouse) == []


@pytest.mark.parametrize("step", ["mark", "move"])
def test_deduplication_removes_rows_exactly_once_after_interruption(
    spark, warehouse, monkeypatch, step
):
    def interrupt(*args):
        raise KeyboardInterrupt

    warehouse.forecasts().replace(
        forecasts(
            spark, [make_forecast(1, 0, celsius) for celsius in (1.0, 2.0, 2.0, 3.0)]
        )
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables, step, interrupt)
        deduplicate_table(warehouse)
    deduplicate_table(warehouse)
    assert column(warehouse.forecasts().rows(), "temperature_celsius") == [3.0]
    assert sum(column(removed_rows(warehouse).rows(), "copies")) == 3


def test_backfill_clears_days_without_records_and_skips_days_out_of_range(
    spark, warehouse
):
    table = warehouse.forecasts()
    table.replace(
        forecasts(
            spark, [make_forecast(7, 0), make_forecast(8, 24), make_forecast(9, 48)]
        )
    )
    files_before = data_files(table.location)
    for _ in range(2):
        assert (
            backfill_days(
                warehouse,
                records(spark, make_record_series([1, 2])),
                at(0).date(),
                at(24).date(),
            )
            == 2
        )
        assert column(table.rows(), "city_id", "city_id") == [1, 1, 9]
    assert "2024-01-03" in untouched_partitions(files_before, table.location)


def test_retention_handles_interruption_and_late_arriving_data(
    spark, warehouse, monkeypatch
):
    table = warehouse.forecasts()
    cutoff_date = at(24).date()
    table.replace(
        forecasts(
            spark,
            [
                make_forecast(1, 0, 10.0),
                make_forecast(1, 3, 20.0),
                make_forecast(1, 24),
                make_forecast(1, None),
            ],
        )
    )
    original_drop = PartitionedTable._drop

    def interrupt_before_drop(self, partitions):
        if self.name == table.name:
            raise KeyboardInterrupt
        original_drop(self, partitions)

    def get_archive_stats():
        return (
            compute_daily_stats(get_archive_table(warehouse).rows())
            .select("readings", "avg_celsius")
            .collect()
        )

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "_drop", interrupt_before_drop)
        archive_expired_days(warehouse, cutoff_date)
    assert (get_archive_stats(), table.rows().count()) == ([(2, 15.0)], 4)

    assert archive_expired_days(warehouse, cutoff_date) == [at(0).date()]
    assert archive_expired_days(warehouse, cutoff_date) == []
    assert (get_archive_stats(), table.rows().count()) == ([(2, 15.0)], 2)

    load_batch(
        warehouse, forecasts(spark, [make_forecast(1, 6, 60.0, load_timestamp=at(99))])
    )
    archive_expired_days(warehouse, cutoff_date)
    assert (get_archive_stats(), table.rows().count()) == ([(3, 30.0)], 2)


def test_replayed_batch_does_not_change_archived_day(spark, warehouse):
    readings = [
        make_forecast(1, 3 * slot, float(slot), load_timestamp=at(slot))
        for slot in range(8)
    ]
    warehouse.forecasts().replace(forecasts(spark, readings))
    archive_expired_days(warehouse, at(24).date())
    load_batch(warehouse, forecasts(spark, readings[-1:]))
    archive_expired_days(warehouse, at(24).date())
    assert compute_daily_stats(get_archive_table(warehouse).rows()).select(
        "readings", "avg_celsius"
    ).collect() == [(8, 3.5)]
    assert column(returned_rows(warehouse).rows(), "temperature_celsius") == [7.0]
    assert warehouse.forecasts().rows().isEmpty()


def test_summary_refresh_replaces_stale_values_and_skips_other_partitions(
    spark, warehouse
):
    warehouse.forecasts().replace(
        forecasts(
            spark,
            [make_forecast(1, 0), make_forecast(1, 24, 99.0), make_forecast(2, 24)],
        )
    )
    build_summary(warehouse)
    summary = get_summary_table(warehouse)
    files_before = data_files(summary.location)

    batch_df = forecasts(spark, [make_forecast(1, 24, 5.0, load_timestamp=at(3))])
    load_batch(warehouse, batch_df)
    refresh_summary(warehouse, batch_df)
    assert column(summary.rows(), "max_celsius", "city_id", "forecast_date") == [
        20.0,
        5.0,
        20.0,
    ]
    assert column(summary.rows(), "refreshed_by", "city_id", "forecast_date") == [
        None,
        at(3),
        None,
    ]
    assert untouched_partitions(files_before, summary.location) == {"2024-01-01"}
