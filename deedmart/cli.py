"""The command line. Each step of the daily flow is a command, so any scheduler can call it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import NumericType

from deedmart.feeds import FEEDS
from deedmart.jobs import all_jobs
from deedmart.plans.ingest import pull_feeds, build_zone_report
from deedmart.plans.load import (
    load_from_objects,
    load_from_working_zone,
    build_load_report,
    read_calendar_file,
    require_all_feeds,
)
from deedmart.plans.publish import Publication, copy_to_analytics, refresh_models
from deedmart.plans.records import compute_profile_changes
from deedmart.plans.tables import export_table
from deedmart.quality.gate import build_gate_report
from deedmart.quality.profiles import profile_completeness, profile_numeric_columns
from deedmart.session import build_session
from deedmart.sources.extract import Extract
from deedmart.sources.objects import read_objects
from deedmart.sources.paged import HttpEndpoint, StoredEndpoint
from deedmart.storage.database import Database
from deedmart.storage.lake import Lake
from deedmart.storage.scratch import materialize
from deedmart.storage.zones import WORKING
from deedmart.warehouse.market import Market

MAX_DISPLAY_ROWS = 30
DATABASES = ("staging", "warehouse", "analytics", "conformed")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a declared test or a task of the flow failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deedmart").setLevel(logging.INFO)
    return options.command(options) or 0


def _list(options: argparse.Namespace) -> None:
    """List the jobs that the run command takes."""
    for name, job in all_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on an extract and show or save its result."""
    job = all_jobs()[options.job]
    given = {}
    for flag, parameter, value in (
        ("--lake", "root", options.lake),
        ("--run-date", "run_date", options.run_date),
    ):
        if value is None:
            continue
        if parameter not in inspect.signature(job).parameters:
            raise SystemExit(f"the job {options.job} has no use for {flag}")
        given[parameter] = value
    _write_or_show(job(build_session(), options.extract, **given), options.output)


def _clean(options: argparse.Namespace) -> None:
    """Write a cleaned copy of an extract, on which reports and models run without cleaning it again."""
    Market(build_session(), options.extract).save(options.folder)


def _ingest(options: argparse.Namespace) -> None:
    """Pull the four feeds into the landing and working zones."""
    lake = _open_lake(options)
    if options.url:
        pull_feeds(
            lake,
            lambda feed: HttpEndpoint(lake.spark, options.url, feed),
            options.run_date,
            options.resume,
        )
    else:
        extract = Extract(lake.spark, options.extract)
        pull_feeds(
            lake,
            lambda feed: StoredEndpoint(extract.feed(feed), feed),
            options.run_date,
            options.resume,
        )
    _show(build_zone_report(lake, options.run_date).orderBy("zone", "dataset"))


def _recover(options: argparse.Namespace) -> None:
    """Restore from the landing zone whichever feeds of a pull are missing or damaged in the working zone."""
    lake = _open_lake(options)
    for feed in FEEDS:
        restored = lake.working.restore_from(lake.landing, feed, options.run_date)
        print(f"{feed.dataset:28} {'restored' if restored else 'ok'}")


def _history(options: argparse.Namespace) -> None:
    """Show or save the profiles that loads have recorded, with each column's change since the load before."""
    _write_or_show(
        compute_profile_changes(_open_lake(options)).orderBy(
            desc("run_date"), "table_name", "column_name"
        ),
        options.output,
    )


def _load(options: argparse.Namespace) -> None:
    """Reload the staging tables from the working zone."""
    lake = _open_lake(options)
    _load_staging(lake, options)
    _show(build_load_report(lake.staging).orderBy("load_order"))


def _models(options: argparse.Namespace) -> None:
    """Rebuild the warehouse models from the staging tables."""
    refresh_models(_open_lake(options))


def _test(options: argparse.Namespace) -> int:
    """Run the declared tests on the warehouse."""
    report = materialize(build_gate_report(_open_lake(options).warehouse.read))
    _show(report)
    return 0 if report.first().gate_open else 1


def _copy(options: argparse.Namespace) -> None:
    """Copy the warehouse to the analytics database without testing it."""
    print("\n".join(copy_to_analytics(_open_lake(options))))


def _publish(options: argparse.Namespace) -> int:
    """Load, rebuild the models, test and copy, stopping at the first failure."""
    lake = _open_lake(options)
    publication = Publication(
        lake, options.run_date, lambda: _load_staging(lake, options)
    )
    if options.set_aside:
        publication.set_failing_sales_aside()
    succeeded = (
        publication.resume()
        if options.resume or options.set_aside
        else publication.run()
    )
    _show(publication.report())
    return 0 if succeeded else 1


def _export(options: argparse.Namespace) -> None:
    """Write a table as CSV into a sub-folder named after it."""
    export_table(_database(options), options.table, options.folder)


def _tables(options: argparse.Namespace) -> None:
    """List the tables of a database with the folders that hold their Parquet files."""
    for table, location in _database(options).locations().items():
        print(f"{table:28} {location}")


def _profile(options: argparse.Namespace) -> None:
    """Describe a table: each column's type, missing values and duplicates, and the spread of its numbers."""
    rows = _database(options).read(options.table)
    _show(profile_completeness({options.table: rows}))
    if numbers := [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]:
        _show(profile_numeric_columns({options.table: rows.select(*numbers)}))


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query on the tables of a database and show or save its result."""
    database = _database(options)
    session = database.spark.newSession()
    session.catalog.setCurrentDatabase(database.name)
    _write_or_show(session.sql(options.query), options.output)


def _open_lake(options: argparse.Namespace) -> Lake:
    return Lake(build_session(), options.lake, options.prefix)


def _database(options: argparse.Namespace) -> Database:
    return getattr(_open_lake(options), options.database)


def _load_staging(lake: Lake, options: argparse.Namespace) -> None:
    calendar_rows = (
        read_calendar_file(lake.spark, options.calendar) if options.calendar else None
    )
    if options.objects:
        objects = read_objects(
            lake.spark, options.objects, f"{WORKING}/{options.run_date}"
        )
        require_all_feeds(objects, options.run_date)
        load_from_objects(
            lake, objects, calendar_rows, options.run_date, options.full_profile
        )
    else:
        load_from_working_zone(
            lake, calendar_rows, options.run_date, options.full_profile
        )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        _show(result)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deedmart", description="Build and analyse a property-sales warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    on_lake = argparse.ArgumentParser(add_help=False)
    on_lake.add_argument("lake", help="root folder of the lake")
    on_lake.add_argument(
        "--prefix", help="start of the lake's database names in the catalog"
    )
    dated = argparse.ArgumentParser(add_help=False, parents=[on_lake])
    dated.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    loading = argparse.ArgumentParser(add_help=False, parents=[dated])
    loading.add_argument(
        "--calendar", help="calendar CSV file; without it, a calendar is generated"
    )
    loading.add_argument(
        "--objects",
        help="folder or bucket of JSON array files to load instead of the working zone",
    )
    loading.add_argument(
        "--full-profile",
        action="store_true",
        help="also record duplicates and exact quartiles",
    )
    with_result = argparse.ArgumentParser(add_help=False)
    with_result.add_argument(
        "--output", help="new folder to save the result in, as Parquet"
    )

    def command(function, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        purpose = function.__doc__
        subparser = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        subparser.set_defaults(command=function)
        return subparser

    command(_list)
    run = command(_run, with_result)
    run.add_argument(
        "job",
        choices=all_jobs(),
        metavar="job",
        help="one of the names that the list command prints",
    )
    run.add_argument(
        "extract",
        help="folder with the Parquet tables; for reports and models also a published lake",
    )
    run.add_argument(
        "--lake",
        help="where a job that stores tables puts them; default: a new scratch folder",
    )
    run.add_argument(
        "--run-date", type=date.fromisoformat, help="date of the extract's full pull"
    )
    clean = command(_clean)
    clean.add_argument("extract", help="folder with the Parquet tables")
    clean.add_argument("folder", help="new folder for the copy")

    ingest = command(_ingest, dated)
    ingest.add_argument(
        "--resume",
        action="store_true",
        help="ask only for the pages that a stopped pull lacks",
    )
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="base URL of the live feeds")
    source.add_argument(
        "--extract", help="folder with the Parquet tables to replay as feeds"
    )
    command(_recover, dated)
    command(_load, loading)
    command(_history, on_lake, with_result)
    for function in (_models, _test, _copy):
        command(function, on_lake)
    publish = command(_publish, loading)
    publish.add_argument(
        "--resume",
        action="store_true",
        help="keep the load and models that have finished",
    )
    publish.add_argument(
        "--set-aside",
        action="store_true",
        help="quarantine the failing sales, then resume",
    )

    def on_database(
        function, default: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = command(function, on_lake, *parents)
        subparser.add_argument(
            "--database", choices=DATABASES, default=default, help=f"default: {default}"
        )
        return subparser

    on_database(_tables, "analytics")
    on_database(_sql, "analytics", with_result).add_argument("query")
    on_database(_profile, "warehouse").add_argument("table")
    export = on_database(_export, "warehouse")
    export.add_argument("table")
    export.add_argument("folder")
    return parser
