"""Command-line interface. Run with ``python -m lakemart <command>``, or pass this file to ``spark-submit``."""

import argparse
import json
import logging
import pkgutil
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakemart.history.warehouse import Warehouse
from lakemart.maintenance.compaction import TARGET_FILE_BYTES, compact
from lakemart.maintenance.erasure import PostingLayers
from lakemart.maintenance.replay import Quarantine
from lakemart.operators.paging import DEFAULT_PAGE_SIZE, FIRST_PAGE
from lakemart.plans import serving
from lakemart.plans.bronze import FEED_SCHEMA, Sources, run_bronze
from lakemart.plans.gated_release import GatedRelease
from lakemart.plans.gold import run_gold
from lakemart.plans.medallion import Lakehouse
from lakemart.plans.rules import write_quarantine
from lakemart.plans.silver import (
    backfill_aggregates,
    preview,
    read_aggregates,
    read_bronze,
    rebuild_history,
    rerun_load,
    run_silver,
)
from lakemart.session import build_session
from lakemart.sources import catalog
from lakemart.sources.csv_files import (
    parse_deliveries,
    parse_deliveries_by_header,
    read_csv,
)
from lakemart.sources.jdbc import Database
from lakemart.sources.large_csv import read_large_csv
from lakemart.sources.stores import ParquetStore
from lakemart.sources.tables import load
from lakemart.streaming import ingest, live_marts, runner, windows

log = logging.getLogger("lakemart")

POSTING_READERS = {
    "csv": read_csv,
    "large-csv": read_large_csv,
    "deliveries": lambda spark, path: parse_deliveries(
        spark.read.parquet(path), FEED_SCHEMA
    ),
    "large-deliveries": lambda spark, path: parse_deliveries(
        spark.read.parquet(path), FEED_SCHEMA, deal_out=True
    ),
    "deliveries-by-header": lambda spark, path: parse_deliveries_by_header(
        spark.read.parquet(path)
    )[0],
    "parquet": lambda spark, path: spark.read.parquet(path),
}
STREAMS = {
    "ingest": ingest.ingest_deliveries,
    "dedup": ingest.remove_copies,
    "route": ingest.route_postings,
    "current-counts": live_marts.maintain_current_counts,
    "rolling-demand": windows.count_rolling_demand,
    "campaigns": windows.track_campaigns,
}
DEFAULT_BATCH_BYTES = 1 << 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure. Errors are logged."""
    args = _build_parser().parse_args(argv)
    with _logging_context(args.log_file):
        try:
            args.run(build_session(f"lakemart {args.command}"), args)
        except Exception as error:
            log.error("%s failed: %s", args.command, error)
            return 1
    return 0


@contextmanager
def _logging_context(log_file: Path | None) -> Iterator[None]:
    handlers = [logging.StreamHandler()]
    if log_file:
        log_file.parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    log.setLevel(logging.INFO)
    with ExitStack() as cleanup:
        for handler in handlers:
            handler.setFormatter(
                logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
            )
            log.addHandler(handler)
            cleanup.callback(handler.close)
            cleanup.callback(log.removeHandler, handler)
        yield


def _run_bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the postings and the jobseeker series."""
    run_bronze(
        _build_sources(spark, args),
        Lakehouse.in_folder(spark, args.lake).bronze,
        args.run_date,
        args.keep_other_days,
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, join, aggregate and rank the latest bronze partition as of the run date, and print a preview."""
    lakehouse = Lakehouse.in_folder(spark, args.lake)
    run_silver(spark, lakehouse.bronze, lakehouse.silver, args.run_date)
    if args.quarantine:
        postings, _ = read_bronze(spark, lakehouse.bronze, args.run_date)
        log.info(
            "%d postings in quarantine",
            write_quarantine(postings, ParquetStore(spark, args.lake)),
        )
    aggregates = read_aggregates(
        spark, lakehouse.silver, since=args.run_date, until=args.run_date
    )
    if args.catalog_table:
        catalog.publish_day(aggregates, args.catalog_table, args.run_date)
    preview(aggregates).show(truncate=False)


def _run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the three marts from the silver layer."""
    lakehouse = _open_lakehouse(spark, args)
    run_gold(
        spark,
        lakehouse.silver,
        lakehouse.store,
        args.since,
        args.until,
        paged=args.paged,
    )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run bronze, silver and gold for one day."""
    _open_lakehouse(spark, args).run(
        _build_sources(spark, args), args.run_date, args.resume
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the silver aggregates for past loads, each from its own postings."""
    postings, series = _load_inputs(spark, args)
    silver = Lakehouse.in_folder(spark, args.lake).silver
    if args.days:
        for load_date in args.days:
            rerun_load(postings, series, silver, load_date, args.joined)
    else:
        backfill_aggregates(postings, series, silver, args.joined)


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild both silver tables for past dates, each from its own bronze partition."""
    lakehouse = Lakehouse.in_folder(spark, args.lake)
    rebuild_history(spark, lakehouse.bronze, lakehouse.silver, args.days)


def _run_release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the top-jobs mart for all loads through the run date, unless a delivery on that date fails validation."""
    release = GatedRelease(
        spark, _open_lakehouse(spark, args).store, f"{args.lake}/releases"
    )
    if not release.attempt(*_load_inputs(spark, args), args.run_date):
        raise ValueError(f"the load of {args.run_date} did not pass the check")


def _run_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new postings into the star schema and validate its keys."""
    warehouse = Warehouse(spark, f"{args.lake}/warehouse")
    warehouse.load(load(spark, args.tables, "job_postings"))
    warehouse.check()


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files in each daily partition of a table."""
    compact(spark, args.table, args.target_bytes)


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase employers from the raw and valid postings, the aggregates and the top-jobs mart."""
    layers, (postings, series) = PostingLayers(spark, args.lake), _load_inputs(
        spark, args
    )
    if args.store:
        layers.store(postings, series)
    layers.erase(args.employers, series)


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay repairable quarantined postings into their silver partitions."""
    quarantine = Quarantine(
        spark,
        f"{args.lake}/quarantined_loads",
        Lakehouse.in_folder(spark, args.lake).silver,
    )
    postings, series = _load_inputs(spark, args)
    if args.store:
        quarantine.store(postings, series)
    quarantine.replay(series)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume a streaming job, process all available files, and stop."""
    table = "posting_files" if args.job == "ingest" else "job_postings"
    stream_df = runner.read_stream(
        spark, args.tables, table, maxBytesPerTrigger=str(args.batch_bytes)
    )
    root = args.root

    def build_top_jobs_stream():
        store = (
            _open_database(spark, args.mart_database)
            if args.mart_database
            else ParquetStore(spark, f"{root}/gold")
        )
        return live_marts.maintain_top_jobs(
            stream_df, load(spark, args.tables, "jobseeker_series"), store, root
        )

    runner.run(
        spark,
        (
            build_top_jobs_stream()
            if args.job == "top-jobs"
            else STREAMS[args.job](stream_df, root)
        ),
    )


def _run_serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a mart page or chart data as JSON."""
    store = _open_lakehouse(spark, args).store
    result = {
        "top-jobs": lambda: serving.top_jobs_page(
            store, args.page, args.page_size, args.country
        ),
        "ratio": lambda: serving.ratio_page(store, args.page, args.page_size),
        "profiles": lambda: serving.ranked_profiles(store),
        "top-titles": lambda: serving.most_demand(
            store, "job_title", serving.CHART_TITLES
        ),
        "top-countries": lambda: serving.most_demand(
            store, "country", serving.CHART_COUNTRIES
        ),
    }[args.view]()
    if isinstance(result, DataFrame):
        df, pagination = result, {}
    else:
        df = result.rows
        pagination = dict(
            page=result.number,
            page_size=result.size,
            total=result.total,
            total_pages=result.total_pages,
        )
    print(
        json.dumps(
            {
                **pagination,
                "data": [row.asDict() for row in df.orderBy("row_no").collect()],
            }
        )
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    result = pkgutil.resolve_name(f"lakemart.{args.name}")(spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _load_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return load(spark, args.tables, "job_postings"), load(
        spark, args.tables, "jobseeker_series"
    )


def _build_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    def read_series() -> DataFrame:
        if args.source_database:
            return _open_database(spark, args.source_database).read(
                args.series, args.split_by
            )
        return spark.read.parquet(args.series)

    return Sources(
        lambda: POSTING_READERS[args.postings_format](spark, args.postings), read_series
    )


def _open_lakehouse(spark: SparkSession, args: argparse.Namespace) -> Lakehouse:
    if args.mart_database:
        return Lakehouse(spark, args.lake, _open_database(spark, args.mart_database))
    return Lakehouse.in_folder(spark, args.lake)


def _open_database(spark: SparkSession, settings_file: Path) -> Database:
    """Create a Database from a JSON settings file, which keeps passwords out of the process list."""
    settings = json.loads(settings_file.read_text(encoding="utf-8"))
    url = settings.pop("url")
    table_names = settings.pop("table_names", {})
    return Database(
        spark,
        url,
        {name: str(value) for name, value in settings.items()},
        table_names=table_names,
    )


def _build_parser() -> argparse.ArgumentParser:
    settings_help = (
        "JSON file with the JDBC url and properties, such as user and password"
    )
    lake, tables, run_date, sources, marts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument(
        "--lake",
        required=True,
        help="root folder of the bronze, silver and gold tables",
    )
    tables.add_argument("--tables", required=True, help="folder of the input tables")
    run_date.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    sources.add_argument("--postings", required=True, help="path of the postings")
    sources.add_argument("--postings-format", choices=POSTING_READERS, default="csv")
    sources.add_argument(
        "--series",
        required=True,
        help="table of the source database, or else a Parquet path",
    )
    sources.add_argument("--source-database", type=Path, help=settings_help)
    sources.add_argument(
        "--split-by",
        help="integer SQL expression by which to read the series in parallel",
    )
    marts.add_argument(
        "--mart-database",
        type=Path,
        help=f"{settings_help}; default: Parquet tables in the lake",
    )

    parser = argparse.ArgumentParser(
        prog="lakemart", description="Jobs for postings and jobseeker figures."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--log-file", type=Path, help="also log to this file")
        subparser.set_defaults(run=handler)
        return subparser

    bronze = add_command("bronze", _run_bronze, lake, run_date, sources)
    bronze.add_argument(
        "--keep-other-days",
        action="store_true",
        help="replace the run's day, not the whole tables",
    )
    silver = add_command("silver", _silver, lake, run_date)
    silver.add_argument(
        "--catalog-table", help="also publish the aggregates under this name"
    )
    silver.add_argument(
        "--quarantine",
        action="store_true",
        help="also store the rejected postings in the lake",
    )
    gold = add_command("gold", _run_gold, lake, marts)
    gold.add_argument(
        "--since",
        type=date.fromisoformat,
        help="first silver day to read; default: the oldest",
    )
    gold.add_argument(
        "--until",
        type=date.fromisoformat,
        help="last silver day to read; default: the newest",
    )
    gold.add_argument(
        "--paged",
        action="store_true",
        help="add the columns with which the database pages by itself",
    )
    daily = add_command("daily", _run_daily, lake, run_date, sources, marts)
    daily.add_argument(
        "--resume",
        action="store_true",
        help="skip the steps that the last run finished",
    )
    backfill = add_command("backfill", _run_backfill, lake, tables)
    backfill.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="load days to rebuild; default: all",
    )
    backfill.add_argument(
        "--joined", action="store_true", help="also write the joined table"
    )
    rebuild = add_command("rebuild", _run_rebuild, lake)
    rebuild.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        help="bronze days to rebuild; default: all",
    )
    add_command("release", _run_release, lake, tables, run_date, marts)
    add_command("warehouse", _run_warehouse, lake, tables)
    compaction = add_command("compact", _run_compact)
    compaction.add_argument("table", help="path of a table that is partitioned by day")
    compaction.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size of the merged files",
    )
    erasure = add_command("erase", _run_erase, lake, tables)
    replay = add_command("replay", _run_replay, lake, tables)
    erasure.add_argument("employers", nargs="*", help="names, in any case")
    for job_parser in (erasure, replay):
        job_parser.add_argument(
            "--store",
            action="store_true",
            help="first fill the job's tables from the input tables",
        )
    stream = add_command("stream", _stream, tables, marts)
    stream.add_argument("job", choices=[*STREAMS, "top-jobs"])
    stream.add_argument(
        "--root", required=True, help="folder of the job's checkpoints and tables"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="most input of one batch",
    )
    serve = add_command("serve", _run_serve, lake, marts)
    serve.add_argument(
        "view", choices=["top-jobs", "ratio", "profiles", "top-titles", "top-countries"]
    )
    serve.add_argument("--page", type=int, default=FIRST_PAGE)
    serve.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)
    serve.add_argument("--country", help="only this country's top jobs")
    query = add_command("query", _run_query, tables)
    query.add_argument("name", help="for example analytics.demand.demand_cube")
    query.add_argument(
        "--output",
        help="new Parquet folder for the result; default: print its first rows",
    )
    return parser
