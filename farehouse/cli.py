"""Load, publish and inspect a lake of monthly cab-trip files."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farehouse.errors import CheckFailed, require
from farehouse.functions.months import Month
from farehouse.lake import Lake
from farehouse.lake.tables import LakeTables
from farehouse.lake.views import Views
from farehouse.operators.rules import YEAR_RULES, Limits
from farehouse.operators.runs import IS_FAILED
from farehouse.operators.schedule import DAILY_SCHEDULE, Schedule
from farehouse.plans import ingest
from farehouse.plans.copying import RETRY, RetryPolicy
from farehouse.plans.daily_summary import DailySummary
from farehouse.plans.dashboard import refresh_dashboard
from farehouse.plans.fact_table import build_fact_table
from farehouse.plans.layers import build_lake_from_bronze, change_rules, rebuild_lake
from farehouse.plans.medallion import build_lake, publish_views
from farehouse.plans.reissues import propagate_reissues
from farehouse.queries import discover_queries
from farehouse.session import build_session
from farehouse.sources.monthly_files import Source, open_source
from farehouse.sources.tables import Tables
from farehouse.streaming import landing, run_log, silver, totals

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100


class Commands:
    """One method per command. Its docstring is the command's help text."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.args.lake)

    @property
    def stored(self) -> LakeTables:
        return LakeTables(self.lake)

    @property
    def source(self) -> Source:
        return open_source(self.spark, self.args.source, self.args.prefix)

    @property
    def delivered(self) -> Tables:
        return Tables(self.spark, self.args.source)

    @property
    def retry(self) -> RetryPolicy:
        return RetryPolicy(self.args.retries, self.args.retry_pause)

    def init(self) -> None:
        """Create an empty lake, whose run log may start with the runs of an existing one."""
        self.lake.bronze.create()
        self.lake.run_log.create(self.args.history)

    def ingest(self) -> None:
        """Land one month, unless it is loaded."""
        month, day = self.args.month, self.args.day
        self._show_runs(
            ingest.ingest_month(self.lake, self.source, *month, day, self.retry)
        )

    def backfill(self) -> None:
        """Land those of the given months that are not loaded."""
        listed = [Month(each["year"], each["month"]) for each in self.args.json]
        months = self.args.months + listed
        self._show_runs(ingest.backfill(self.lake, self.source, months, self.retry))

    def catch_up(self) -> None:
        """Land the months that a schedule's windows ask for."""
        schedule = Schedule(
            self.args.start, self.args.end, timedelta(hours=self.args.hours)
        )
        self._show_runs(ingest.catch_up(self.lake, self.source, schedule, self.retry))

    def recover(self) -> None:
        """Reload the months whose runs failed or never ended."""
        self._show_runs(ingest.recover(self.lake, self.source, self.retry))

    def reissue(self) -> None:
        """Carry the latest editions in the source's table trip_reissues through every layer."""
        reissues = self.delivered.read("trip_reissues")
        self._show_runs(propagate_reissues(self.lake, reissues, self.retry))

    def merge_calls(self) -> None:
        """Merge the source's table run_calls into the run log."""
        self.lake.run_log.merge(self.delivered.read("run_calls"))

    def build(self) -> None:
        """Land all months and the zones, publish the views, and account for every row."""
        args = self.args
        self._change_rules()
        places = (args.source, args.lake, args.prefix)
        self._show(build_lake(self.spark, *places, args.catalog, self.retry))

    def adopt(self) -> None:
        """Build silver and the clean trips on a bronze layer that another tool fills."""
        self._show(
            build_lake_from_bronze(
                self.spark, self.args.bronze, self.args.lake, self.args.catalog
            )
        )

    def rebuild(self) -> None:
        """Store silver and the clean trips under the given rules, and the standard for the rest."""
        self._show(rebuild_lake(self.lake, Limits(**self._chosen_limits())))

    def silver(self) -> None:
        """Bring the stored silver table up to date with bronze, or keep it so with --every."""
        self._change_rules()
        silver.start_silver_stream(
            self.lake, self.stored, self.args.every
        ).awaitTermination()

    def gold(self) -> None:
        """Rebuild a stored gold table from the lake's bronze layer."""
        lake = self.lake
        raw = self.stored.trips_as_stored()
        match self.args.table:
            case "fact":
                build_fact_table(lake, raw, lake.zones())
            case "daily":
                DailySummary(lake).rebuild(raw)

    def dashboard(self) -> None:
        """Refresh the dashboard's extracts with the given months, or with all of bronze."""
        lake = self.lake
        changed = lake.under_rules(lake.bronze.read(self.args.months or None))
        self._show(refresh_dashboard(lake, changed, lake.zones()))

    def superseded(self) -> None:
        """List the folders of earlier gold and control versions, for a retention policy."""
        for folder in self.lake.superseded():
            print(folder)

    def stream(self) -> None:
        """Follow the source with a stream until it has caught up, or for good with --every."""
        lake, every = self.lake, self.args.every
        match self.args.name:
            case "landing":
                started = [
                    landing.start_landing_stream(lake, self.source, every, self.retry)
                ]
            case "reissues":
                started = [
                    silver.start_reissue_stream(lake, self.delivered, every, self.retry)
                ]
            case "calls":
                started = [
                    run_log.start_run_log_stream(
                        lake, self.delivered.stream("run_calls"), every
                    )
                ]
            case _:
                kept = totals.build_streaming_aggregates(
                    self.source.trip_stream(), self.source.zones()
                )
                started = [each.start(lake, every) for each in kept]
        if every:
            self.spark.streams.awaitAnyTermination()
        for query in started:
            query.awaitTermination()

    def sql(self) -> None:
        """Run SQL on the lake's views, such as silver_vw_trips and gold_vw_labelled_trips."""
        publish_views(self.lake, Views(self.spark))
        self._show(self.spark.sql(self.args.statement))

    def query(self) -> None:
        """Run a named report on a lake or on a folder of raw tables."""
        self._show(discover_queries()[self.args.name](self.spark, self.args.folder))

    def _chosen_limits(self) -> dict[str, object]:
        given = {field.name: getattr(self.args, field.name) for field in fields(Limits)}
        return {name: value for name, value in given.items() if value is not None}

    def _change_rules(self) -> None:
        if chosen := self._chosen_limits():
            change_rules(self.lake, replace(self.lake.limits(), **chosen))

    def _show(self, rows: DataFrame) -> None:
        if self.args.output:
            rows.write.parquet(self.args.output)
        else:
            rows.show(self.args.rows, truncate=False)

    def _show_runs(self, outcomes: DataFrame) -> None:
        self._show(outcomes)
        require(
            outcomes.filter(IS_FAILED).isEmpty(),
            "not every month was loaded; see the run log",
        )


def build_parser() -> ArgumentParser:
    on_lake = ArgumentParser(add_help=False)
    on_lake.add_argument("--lake", required=True, help="the root folder of the lake")

    loading = ArgumentParser(add_help=False, parents=[on_lake])
    loading.add_argument(
        "--source", required=True, help="a folder of monthly files or raw tables"
    )
    loading.add_argument(
        "--prefix", default="", help="what file names have before 'tripdata_'"
    )
    loading.add_argument("--retries", type=int, default=RETRY.retries)
    loading.add_argument(
        "--retry-pause", type=float, default=RETRY.pause_seconds, help="seconds"
    )

    showing = ArgumentParser(add_help=False)
    showing.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    showing.add_argument(
        "--rows", type=int, default=MAX_DISPLAY_ROWS, help="rows to show without it"
    )

    ruling = ArgumentParser(add_help=False)
    ruling.add_argument(
        "--max-distance", type=float, help="miles above which a trip is an outlier"
    )
    ruling.add_argument(
        "--max-fare", type=float, help="the fare above which a trip is an outlier"
    )
    ruling.add_argument(
        "--year-rule", choices=YEAR_RULES, help="from 2024 on, or the file's year"
    )

    parser = ArgumentParser(prog="farehouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        method: Callable[[Commands], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = method.__name__.replace("_", "-")
        text = method.__doc__
        added = commands.add_parser(name, parents=parents, help=text, description=text)
        added.set_defaults(run=method)
        return added

    command(Commands.init, on_lake).add_argument(
        "--history", help="Parquet; it is read in place"
    )

    one = command(Commands.ingest, loading, showing)
    one.add_argument("month", type=Month.parse, help="YYYY-MM")
    one.add_argument("--day", default=ingest.FIRST_DAY, help="logged with the run")

    many = command(Commands.backfill, loading, showing)
    many.add_argument("months", type=Month.parse, nargs="*", help="YYYY-MM")
    many.add_argument(
        "--json", type=json.loads, default=[], help='[{"year": .., "month": ..}, ..]'
    )

    windows = command(Commands.catch_up, loading, showing)
    windows.add_argument("--start", type=_utc_time, default=DAILY_SCHEDULE.start)
    windows.add_argument("--end", type=_utc_time, default=datetime.now(UTC).isoformat())
    windows.add_argument("--hours", type=float, default=24)

    for method in (Commands.recover, Commands.reissue):
        command(method, loading, showing)
    command(Commands.merge_calls, loading)

    adopt = command(Commands.adopt, on_lake, showing)
    adopt.add_argument("bronze", help="the folder that holds year=YYYY/month=MM")
    for publishing in (command(Commands.build, loading, showing, ruling), adopt):
        publishing.add_argument(
            "--catalog", action="store_true", help="keep views in the catalog"
        )
    command(Commands.rebuild, on_lake, showing, ruling)

    command(Commands.gold, on_lake).add_argument("table", choices=["fact", "daily"])
    dashboard = command(Commands.dashboard, on_lake, showing)
    dashboard.add_argument("months", type=Month.parse, nargs="*")
    command(Commands.superseded, on_lake)
    command(Commands.sql, on_lake, showing).add_argument("statement")

    stream = command(Commands.stream, loading)
    stream.add_argument("name", choices=["landing", "reissues", "calls", "totals"])
    for following in (stream, command(Commands.silver, on_lake, ruling)):
        following.add_argument("--every", help="an interval such as '10 minutes'")

    query = command(Commands.query, showing)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if a month failed to load or a check failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    try:
        args.run(Commands(spark or build_session(), args))
    except (CheckFailed, FileNotFoundError) as failure:
        log.error("%s", failure)
        return 1
    return 0


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment
