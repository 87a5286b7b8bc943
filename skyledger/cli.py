"""Run the jobs, checks and reports on a warehouse of hourly weather readings."""

import argparse
import calendar
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from skyledger.catalog import QUERIES, TABLES, register_views
from skyledger.functions.expressions import aliased_columns
from skyledger.marts.catalog import stored_marts
from skyledger.marts.daily import DAILY
from skyledger.marts.publishing import publish_catalog
from skyledger.operators.combine import semi_join
from skyledger.plans.backfill import backfill, gap_requests
from skyledger.plans.compaction import compact_in_place
from skyledger.plans.daily_job import DailyRun, pending_dates
from skyledger.plans.identities import merge_identities
from skyledger.plans.ingest import create_stores
from skyledger.plans.landing import land_responses, outcomes_by_city
from skyledger.plans.rebuild import LAYERS, transform
from skyledger.plans.recovery import rebuild_from_audit, repair_raw
from skyledger.quality.freshness import table_freshness
from skyledger.quality.layers import count_layers
from skyledger.quality.suite import RESULTS, record_results
from skyledger.session import build_session
from skyledger.sources.inputs import (
    import_cities,
    import_stores,
    read_cities,
    read_responses,
)
from skyledger.sources.service import WeatherService, window_requests
from skyledger.sources.stores import AUDIT, RAW
from skyledger.sources.tables import Warehouse
from skyledger.streaming.jobs import STREAMING_JOBS
from skyledger.streaming.runner import AVAILABLE_NOW

# The exit code when a job has done its work but the data fails a check.
EXIT_CHECK_FAILED = 3

Options = argparse.Namespace


def setup(warehouse: Warehouse, options: Options) -> None:
    """Create the audit trail and the raw store if they are missing, and list new cities."""
    if options.cities:
        import_cities(warehouse.spark, options.cities, options.inputs)
    if options.import_from:
        import_stores(warehouse, options.import_from)
    create_stores(warehouse)


def fetch(warehouse: Warehouse, options: Options) -> None:
    """Ask the weather service for each listed city's readings and land every answer or failure."""
    cities = read_cities(warehouse.spark, options.inputs)
    if options.only == "failed":
        outcomes = outcomes_by_city(
            read_responses(warehouse.spark, options.inputs), cities, _utc_now().date()
        )
        cities = semi_join(cities, outcomes.filter("needs_retry").select("city"))
    if options.only == "gaps":
        requests = gap_requests(warehouse[RAW].read(), cities, options.date)
    else:
        requests = window_requests(cities, options.date, options.start_date)
    service = WeatherService(options.url, options.connections, options.pause)
    landed = land_responses(requests, service, options.inputs)
    _write_or_show(
        landed.groupBy(
            *aliased_columns(landed_on="date(fetched_at)"), "http_status"
        ).count(),
        options,
    )


def run(warehouse: Warehouse, options: Options) -> int:
    """The daily job: load the responses that have landed, rebuild the marts and test them. Run it again to resume."""
    for day in (
        [options.date] if options.date else pending_dates(warehouse, options.inputs)
    ):
        job = DailyRun(
            warehouse,
            options.inputs,
            day,
            options.incremental,
            retry_pause_seconds=options.pause,
        )
        job.execute()
        job.log_row_counts()
    has_failures = (
        warehouse[RESULTS].exists()
        and not warehouse[RESULTS].read().filter("failures > 0").isEmpty()
    )
    return EXIT_CHECK_FAILED if has_failures else 0


def ingest(warehouse: Warehouse, options: Options) -> None:
    """Ingestion alone: load the responses that have landed into both stores and quarantine the bad ones."""
    for day in (
        [options.date]
        if options.date
        else pending_dates(warehouse, options.inputs, "raw")
    ):
        DailyRun(
            warehouse, options.inputs, day, retry_pause_seconds=options.pause
        ).execute(stop_after="raw")


def build(warehouse: Warehouse, options: Options) -> None:
    """Transformation alone: publish staging and rebuild the marts from the raw store."""
    transform(warehouse, layers=options.layers, incremental=options.incremental)


def publish(warehouse: Warehouse, options: Options) -> None:
    """Name and describe staging and the stored marts in Spark's catalog, for any SQL client to read."""
    print(*publish_catalog(warehouse, options.prefix).values(), sep="\n")


def test(warehouse: Warehouse, options: Options) -> int:
    """The declared quality tests alone, over staging and the stored marts."""
    outcome = record_results(warehouse, warehouse[RAW].read(), stored_marts(warehouse))
    _write_or_show(outcome.results, options)
    return 0 if outcome.passed else EXIT_CHECK_FAILED


def freshness(warehouse: Warehouse, options: Options) -> int:
    """Check how long ago the raw store was last loaded."""
    result = table_freshness(warehouse[RAW].read(), [options.at]).first()
    print(f"{result.status}: last loaded at {result.last_ingested_at} UTC")
    return EXIT_CHECK_FAILED if result.status == "error" else 0


def validate(warehouse: Warehouse, options: Options) -> None:
    """Show each city's rows and time range in the audit trail, the raw store and the daily mart."""
    _write_or_show(
        count_layers(
            *[warehouse[layer].read() for layer in (AUDIT, RAW, DAILY)]
        ).orderBy("city"),
        options,
    )


def load_range(warehouse: Warehouse, options: Options) -> None:
    """Backfill a past range of dates from the landed responses and refresh the marts for it."""
    landed = read_responses(warehouse.spark, options.inputs), read_cities(
        warehouse.spark, options.inputs
    )
    _write_or_show(
        backfill(warehouse, *landed, options.start_date, options.end_date), options
    )


def compact(warehouse: Warehouse, options: Options) -> None:
    """Merge the raw store down to the latest version of each hour."""
    compact_in_place(warehouse, options.month)


def repair(warehouse: Warehouse, options: Options) -> None:
    """Copy the hours that only the audit trail has into the raw store."""
    _write_or_show(
        repair_raw(
            warehouse, warehouse[AUDIT].read(options.month), _utc_now(), options.month
        ),
        options,
    )


def reprocess(warehouse: Warehouse, _options: Options) -> None:
    """Replace a lost raw store and the marts from the audit trail."""
    rebuild_from_audit(warehouse, warehouse[AUDIT].read(), _utc_now())


def merge_cities(warehouse: Warehouse, options: Options) -> None:
    """Move readings under stray spellings, countries or positions to their listed city, and rebuild the marts."""
    daily = merge_identities(
        warehouse, warehouse[RAW].scan(), read_cities(warehouse.spark, options.inputs)
    )
    _write_or_show(daily.filter("repaired_rows > 0"), options)


def stream(warehouse: Warehouse, options: Options) -> None:
    """Start or resume a streaming job."""
    trigger = {"processingTime": options.every} if options.every else AVAILABLE_NOW
    STREAMING_JOBS[options.job](warehouse, options.inputs, trigger).awaitTermination()


def query(warehouse: Warehouse, options: Options) -> None:
    """Run a ready-made query over the input folder."""
    function = QUERIES[options.name]
    parameters = dict(
        _parse_query_parameter(function, assignment)
        for assignment in options.parameters
    )
    _write_or_show(function(warehouse.spark, options.inputs, **parameters), options)


def sql(warehouse: Warehouse, options: Options) -> None:
    """Run a Spark SQL statement in which the stored tables and staging are views."""
    register_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def repack(warehouse: Warehouse, options: Options) -> None:
    """Rewrite a table's many small files as a few large ones, while no job is writing to it."""
    table = warehouse[TABLES[options.table]]
    table.repack(options.month if table.layout.split_on else None)


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    options.inputs = options.inputs or options.warehouse
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    return options.command(Warehouse(build_session(), options.warehouse), options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    parser.add_argument(
        "--inputs", help="the folder of the input tables (default: the warehouse)"
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a result to show"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Warehouse, Options], int | None], **help_options
    ) -> Callable:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, **help_options
        )
        subparser.set_defaults(command=action)
        return subparser.add_argument

    option = command(setup)
    option(
        "--cities",
        metavar="CSV",
        help="add the cities of a file with city, country, lat and lon to the list",
    )
    option(
        "--import-from",
        metavar="FOLDER",
        help="start from copies of the audit_weather and raw_weather in it",
    )

    option = command(fetch)
    option("url", help="the service's address for hourly readings")
    option(
        "--date",
        type=date.fromisoformat,
        default=_utc_now().date(),
        help="the last date (default: today)",
    )
    option(
        "--start-date",
        type=date.fromisoformat,
        help="the first date to ask for (default: 30 days earlier)",
    )
    option(
        "--only",
        choices=["failed", "gaps"],
        help="just the cities that got nothing today, or the old gaps",
    )
    option(
        "--connections",
        type=int,
        default=WeatherService.connections,
        help="requests in flight at once",
    )
    option(
        "--pause",
        type=float,
        default=WeatherService.pause_seconds,
        help="seconds after each request",
    )

    incremental = {
        "action": "store_true",
        "help": "update the marts only for the days loaded since the last build",
    }
    run_option = command(run)
    run_option("--incremental", **incremental)
    for option in (run_option, command(ingest)):
        option(
            "--date",
            type=date.fromisoformat,
            help="only what landed on this UTC date (default: all that is new)",
        )
        option(
            "--pause",
            type=float,
            default=DailyRun.retry_pause_seconds,
            help="seconds before a retry",
        )

    option = command(build)
    option("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    option("--incremental", **incremental)

    command(publish)(
        "--prefix",
        default="weather",
        help="the schemas are PREFIX_staging and PREFIX_marts",
    )
    command(test)
    command(freshness)(
        "--at", type=_utc_time, default=_utc_now(), help="the UTC time (default: now)"
    )
    command(validate)

    option = command(load_range)
    option("start_date", type=date.fromisoformat)
    option("end_date", type=date.fromisoformat)

    month = {"type": _dates_of_month, "metavar": "YYYY-MM", "help": "only this month"}
    command(compact)("--month", **month)
    command(repair)("--month", **month)
    command(reprocess)
    command(merge_cities)

    option = command(stream, **_build_help_kwargs(STREAMING_JOBS))
    option("job", choices=STREAMING_JOBS, metavar="JOB")
    option(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' or so",
    )

    option = command(query, **_build_help_kwargs(QUERIES))
    option("name", choices=QUERIES, metavar="NAME")
    option(
        "parameters", nargs="*", metavar="KEY=VALUE", help="such as end_date=2025-02-15"
    )

    command(sql)("statement")

    option = command(repack)
    option("table", choices=TABLES, metavar="TABLE")
    option("--month", **month)
    return parser


def _build_help_kwargs(functions: dict[str, Callable]) -> dict:
    lines = [
        f"{name}\n    {inspect.getdoc(function).splitlines()[0]}"
        for name, function in functions.items()
    ]
    return {
        "epilog": "\n".join(lines),
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _parse_query_parameter(function: Callable, assignment: str) -> tuple[str, object]:
    """A keyword argument for a query, parsed as the type of its default."""
    name, _, text = assignment.partition("=")
    _spark, _data_dir, *optional = inspect.signature(function).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional}
    if name not in defaults:
        raise SystemExit(
            f"{function.__name__} has no parameter {name}; it takes: {', '.join(defaults) or 'none'}."
        )
    parsers = {
        int: int,
        datetime: _utc_time,
        tuple: lambda times: [_utc_time(time) for time in times.split(",")],
    }
    return name, parsers.get(type(defaults[name]), date.fromisoformat)(text)


def _dates_of_month(text: str) -> list[date]:
    first = date.fromisoformat(f"{text}-01")
    return [
        first.replace(day=day + 1)
        for day in range(calendar.monthrange(first.year, first.month)[1])
    ]


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
