"""Command-line interface. Failed jobs raise an exception, so the process exits with a non-zero status."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from skyledger.functions.times import to_utc
from skyledger.insights import headlines
from skyledger.insights.views import register_views
from skyledger.maintenance import repair, retention
from skyledger.plans.pipeline import run_pipeline
from skyledger.plans.schedule import LANDING, scheduled_run
from skyledger.plans.transform import CleaningConfig
from skyledger.query_index import snapshot_queries
from skyledger.session import build_session
from skyledger.sources.city_list import read_cities
from skyledger.sources.fetch import fetch_payloads
from skyledger.sources.landing import manifest_stream, read_documents, read_landed
from skyledger.sources.provider import HttpProvider
from skyledger.storage.files import exists
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming import alerts, ingest, monitoring, temperatures
from skyledger.streaming.refresh import REFRESH_PERIOD, start_refresh_stream
from skyledger.streaming.runner import start, watch

CREDENTIAL_VARIABLE = "SKYLEDGER_API_KEY"

REPORTS = {
    "trend": headlines.daily_temperature_trend,
    "variation": headlines.top_temperature_variation,
    "humidity": lambda forecasts, as_of: headlines.high_humidity(forecasts),
}

STREAM_JOBS = {
    "ingest": ingest.PayloadIngest,
    "trend": temperatures.TemperatureTrend,
    "variation": temperatures.TopVariation,
    "alerts": alerts.HumidityAlerts,
    "jumps": alerts.RevisionJumps,
    "health": monitoring.FetchHealth,
    "sessions": monitoring.FeedSessions,
}
# These jobs consume forecast updates, so they bootstrap from the stored table on their first run.
START_FROM_TABLE = ("trend", "variation")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.action(args)


def _run_pipeline(args: argparse.Namespace) -> None:
    """Fetch forecasts for all listed cities and merge them into the table; schedule this every three hours."""
    warehouse = _build_warehouse(args)
    print(
        scheduled_run(
            warehouse,
            *_build_fetch_inputs(warehouse, args),
            args.fetched_at,
            cleaning=_build_cleaning_config(args),
        )
    )


def _run_fetch(args: argparse.Namespace) -> None:
    """Fetch responses into the landing directory only, for a running refresh or ingest job to consume."""
    warehouse = _build_warehouse(args)
    responses_df = fetch_payloads(
        *_build_fetch_inputs(warehouse, args),
        to_utc(args.fetched_at),
        warehouse.path(LANDING),
    )
    print(dict(responses_df.groupBy("outcome").count().collect()))


def _run_load(args: argparse.Namespace) -> None:
    """Load existing documents from a landing directory."""
    warehouse = _build_warehouse(args)
    if args.fetched_at:
        payloads_df = read_documents(warehouse.spark, args.folder, args.fetched_at)
    else:
        payloads_df = read_landed(warehouse.spark, args.folder)
    print(
        run_pipeline(
            warehouse, payloads_df, _build_cleaning_config(args), args.catch_up
        )
    )


def _refresh(args: argparse.Namespace) -> None:
    """Stream new fetches into the table from a landing directory (default: the fetch command's output)."""
    warehouse = _build_warehouse(args)
    start_refresh_stream(
        warehouse,
        args.landing or warehouse.path(LANDING),
        args.every,
        _build_cleaning_config(args),
    ).awaitTermination()


def _run_watch(args: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    warehouse = _build_warehouse(args)
    spark = warehouse.spark
    checkpoint_path = warehouse.path(f"progress/{args.job}")
    if args.inbox:
        job = STREAM_JOBS[args.job](warehouse)
        if args.job in START_FROM_TABLE and not exists(spark, checkpoint_path):
            job.absorb(warehouse.forecasts().read())
        watch(spark, job, args.inbox, checkpoint_path, args.every).awaitTermination()
    elif args.job == "ingest":
        manifests_df = manifest_stream(spark, warehouse.path(LANDING))
        start(
            ingest.FetchIngest(warehouse), manifests_df, checkpoint_path, args.every
        ).awaitTermination()
    else:
        raise SystemExit(f"watch {args.job} needs an inbox")


def _run_report(args: argparse.Namespace) -> None:
    """Run one of the three headline reports on the table."""
    _write_or_show(
        REPORTS[args.name](_build_warehouse(args).forecasts().read(), args.as_of),
        args.output,
    )


def _run_views(args: argparse.Namespace) -> None:
    """Register the headline reports as SQL views in the catalog."""
    warehouse = _build_warehouse(args)
    print(
        *register_views(
            warehouse.spark, warehouse.forecasts().name, database=warehouse.database
        ),
        sep="\n",
    )


def _run_backfill(args: argparse.Namespace) -> None:
    """Backfill a date range from a Parquet archive of raw records."""
    warehouse = _build_warehouse(args)
    records_df = warehouse.spark.read.parquet(args.records)
    print(
        repair.backfill_days(
            warehouse,
            records_df,
            args.first_day,
            args.last_day,
            _build_cleaning_config(args),
        ),
        "rows",
    )


def _run_dedupe(args: argparse.Namespace) -> None:
    """Deduplicate the table by city and forecast time."""
    print(len(repair.deduplicate_table(_build_warehouse(args))), "days rewritten")


def _run_repair(args: argparse.Namespace) -> None:
    """Recompute the stored daily metrics over full days."""
    print(repair.repair_daily_metrics(_build_warehouse(args), args.days), "rows")


def _run_expire(args: argparse.Namespace) -> None:
    """Archive the days before a cutoff date and drop them from the table."""
    print(
        len(retention.archive_expired_days(_build_warehouse(args), args.keep_from)),
        "days archived",
    )


def _run_query(args: argparse.Namespace) -> None:
    """Run a query on a snapshot directory."""
    _write_or_show(
        snapshot_queries()[args.name](build_session(), args.data_dir), args.output
    )


def _run_list(args: argparse.Namespace) -> None:
    """List the snapshot queries."""
    for name, query in snapshot_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse, args.database)


def _build_fetch_inputs(
    warehouse: Warehouse, args: argparse.Namespace
) -> tuple[DataFrame, HttpProvider, str | None]:
    provider = HttpProvider(args.endpoint, args.requests_per_minute, args.connections)
    return (
        read_cities(warehouse.spark, args.cities),
        provider,
        os.environ.get(CREDENTIAL_VARIABLE),
    )


def _build_cleaning_config(args: argparse.Namespace) -> CleaningConfig:
    return (
        CleaningConfig("city_id", repair=True)
        if args.fill_missing
        else CleaningConfig(args.city_key)
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    warehouse_opts, fetch_opts, cleaning_opts, stream_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    warehouse_opts.add_argument(
        "--database", default="weather", help="catalog database of the tables"
    )
    fetch_opts.add_argument(
        "--endpoint",
        required=True,
        help=f"the provider's URL; its key is in {CREDENTIAL_VARIABLE}",
    )
    fetch_opts.add_argument(
        "--cities",
        help="Parquet or CSV list with a city_id column; default: five built-in cities",
    )
    fetch_opts.add_argument(
        "--requests-per-minute", type=float, default=HttpProvider.requests_per_minute
    )
    fetch_opts.add_argument("--connections", type=int, default=HttpProvider.connections)
    fetch_opts.add_argument(
        "--fetched-at",
        type=datetime.fromisoformat,
        help="names the run; give it again to restart it",
    )
    cleaning_opts.add_argument(
        "--city-key", choices=["city_name", "city_id"], default="city_name"
    )
    cleaning_opts.add_argument(
        "--fill-missing",
        action="store_true",
        help="by city id: drop repeats, fill gaps",
    )
    stream_opts.add_argument("--every", default=REFRESH_PERIOD)
    stream_opts.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="take what is there and stop",
    )
    output_opts.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show a few rows",
    )

    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather forecasts on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser.add_argument

    add_command("run", _run_pipeline, warehouse_opts, fetch_opts, cleaning_opts)
    add_command("fetch", _run_fetch, warehouse_opts, fetch_opts)

    add_argument = add_command("load", _run_load, warehouse_opts, cleaning_opts)
    add_argument("folder", help="landing folder, or a pattern for several")
    add_argument(
        "--fetched-at",
        type=datetime.fromisoformat,
        help="the folder has bare documents, fetched at this time",
    )
    add_argument("--catch-up", action="store_true", help="merge all fetches at once")

    add_command("refresh", _refresh, warehouse_opts, cleaning_opts, stream_opts)(
        "landing", nargs="?", help="default: the warehouse's"
    )

    add_argument = add_command("watch", _run_watch, warehouse_opts, stream_opts)
    add_argument("job", choices=STREAM_JOBS)
    add_argument(
        "inbox",
        nargs="?",
        help="without one, ingest follows what the run and fetch commands land",
    )

    add_argument = add_command("report", _run_report, warehouse_opts, output_opts)
    add_argument("name", choices=REPORTS)
    add_argument("--as-of", type=datetime.fromisoformat, help="default: now")

    add_argument = add_command("backfill", _run_backfill, warehouse_opts, cleaning_opts)
    add_argument("records")
    add_argument("first_day", type=date.fromisoformat)
    add_argument("last_day", type=date.fromisoformat)

    add_command("views", _run_views, warehouse_opts)
    add_command("dedupe", _run_dedupe, warehouse_opts)
    add_command("repair", _run_repair, warehouse_opts)(
        "--days", type=date.fromisoformat, nargs="+", help="default: all"
    )
    add_command("expire", _run_expire, warehouse_opts)(
        "keep_from", type=date.fromisoformat
    )

    add_argument = add_command("query", _run_query, output_opts)
    add_argument("name", choices=snapshot_queries(), metavar="name")
    add_argument("data_dir")
    add_command("list", _run_list)
    return parser
