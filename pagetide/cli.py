"""Command-line interface: one subcommand per production job, and ``query`` for any named query."""

from __future__ import annotations

import argparse
import datetime
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pagetide.catalog import get_named_queries
from pagetide.functions.links import BRONZE_FOLDER
from pagetide.functions.titles import ENGLISH_ARTICLES, ArticleRules
from pagetide.plans import (
    chains,
    gold,
    gold_upkeep,
    ingest,
    reports,
    silver,
    silver_upkeep,
)
from pagetide.plans.archive import DailyArchive
from pagetide.plans.history import SilverHistory
from pagetide.quality.uploads import verify_landed
from pagetide.session import cluster_session, local_session
from pagetide.sources.bronze import bronze_folder
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.silver import silver_table
from pagetide.sources.storage import publish
from pagetide.sources.tables import read_table, read_table_stream
from pagetide.streaming.attention import Bursts, MostRead, SpikeAlerts
from pagetide.streaming.dashboard import SCORE_BUCKETS, CurrentFeed, LatestScores
from pagetide.streaming.monitoring import IngestDelays, SiteTraffic
from pagetide.streaming.running import Destination, await_queries
from pagetide.streaming.totals import DeduplicatedSilver, SilverFromFiles

DASHBOARD_DATA_ENV_VAR = "PAGETIDE_DASHBOARD_DATA"

# Streaming jobs whose only input is one stream, each paired with the input table that defines its schema.
WATCH_JOBS = {
    "silver": (DeduplicatedSilver, "hourly_views"),
    "most-read": (MostRead, "hourly_views"),
    "bursts": (Bursts, "hourly_views"),
    "scores": (LatestScores, "daily_totals"),
    "feed": (CurrentFeed, "dashboard_feed"),
}


def utc_moment(text: str) -> datetime.datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.datetime.fromisoformat(text)
    return (
        timestamp
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=datetime.timezone.utc)
    )


# Argument definitions referenced by COMMANDS. A "?" suffix marks the optional variant of a required argument.
ARGUMENTS = {
    "year": {"type": int},
    "month": {"type": int, "choices": range(1, 13), "metavar": "month"},
    "date": {"type": datetime.date.fromisoformat, "help": "YYYY-MM-DD"},
    "name": {"help": "a name that the list command shows"},
    "kind": {"choices": WATCH_JOBS, "help": "the table to keep current"},
    "--rows": {
        "required": True,
        "help": "folder in which Parquet files with new rows appear",
    },
    "--attempts": {
        "required": True,
        "help": "folder in which Parquet files with upload attempts appear",
    },
    "--files": {
        "help": "folder with the day's gzip files, if they do not lie in the lake's bronze layout"
    },
    "--data": {"required": True, "help": "folder with the input tables"},
    "--lake": {
        "required": True,
        "type": chains.Lake,
        "help": "root folder of the bronze, silver and gold layers",
    },
    "--lake?": {
        "type": chains.Lake,
        "default": ".",
        "help": "root folder under which to look for published gold",
    },
    "--files-per-day": {
        "type": int,
        "help": "write each day as at most this many files; by default, by its size",
    },
    "--buckets": {
        "type": int,
        "default": SCORE_BUCKETS,
        "help": "folders of the scores table, fixed for its life",
    },
    "--through": {
        "type": utc_moment,
        "help": "leave out lines that enter after this time, YYYY-MM-DDTHH:MM in UTC",
    },
    "time": {"type": utc_moment, "help": "YYYY-MM-DDTHH:MM in UTC"},
    "--log": {
        "required": True,
        "help": "Parquet folder with the upload attempts; new ones are added to it",
    },
    "--limit": {"type": int, "help": "land only this many files, as a trial"},
    "--domains": {
        "nargs": "+",
        "default": ENGLISH_ARTICLES.domains,
        "help": "site codes to keep",
    },
    "--max-months": {"type": int, "help": "stop after this many months"},
    "--min-previous": {
        "type": int,
        "default": gold.GrowthRules.min_previous_views,
        "help": "views needed for growth",
    },
    "--rank-limit": {
        "type": int,
        "default": gold.GrowthRules.rank_limit,
        "help": "rows kept per date and rank",
    },
    "--export": {
        "help": f"dataset to load; else ${DASHBOARD_DATA_ENV_VAR}, else one of the usual places"
    },
    "--into": {"required": True, "help": "folder for the job's output"},
    "--start": {"type": datetime.date.fromisoformat, "help": "first date, YYYY-MM-DD"},
    "--end": {"type": datetime.date.fromisoformat, "help": "last date, YYYY-MM-DD"},
    "--top": {
        "type": int,
        "default": reports.TOP_N,
        "choices": reports.ALLOWED_TOP_N,
        "help": "articles per chart",
    },
    "--from-scratch": {
        "action": "store_true",
        "help": "repeat steps that are recorded as finished",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--output": {
        "help": "write the whole result to this Parquet folder, in place of an earlier result"
    },
}


@dataclass(frozen=True)
class Run:
    """The Spark session and parsed arguments for one command."""

    spark: SparkSession
    args: argparse.Namespace

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.data, name)

    def stream(self, table_name: str) -> DataFrame:
        return read_table_stream(self.spark, self.args.rows, table_name)

    @property
    def destination(self) -> Destination:
        return Destination(self.args.into, self.args.interval)

    @property
    def period(self) -> tuple[int, int]:
        return self.args.year, self.args.month

    @property
    def silver(self) -> PartitionedTable:
        return silver_table(
            self.spark, self.args.lake.silver, getattr(self.args, "files_per_day", None)
        )

    @property
    def article_rules(self) -> ArticleRules:
        return ArticleRules(domains=tuple(self.args.domains))

    @property
    def growth_rules(self) -> gold.GrowthRules:
        return gold.GrowthRules(self.args.min_previous, self.args.rank_limit)

    @property
    def daily_gold(self) -> gold_upkeep.DailyGold:
        return gold_upkeep.DailyGold(
            self.spark, self.args.lake.daily_gold, self.growth_rules
        )


def ingest_month(run: Run) -> DataFrame:
    """Ingest a month's listed dump files into bronze."""
    source_dfs = (run.table("listing_pages"), run.table("dump_files"))
    root = run.args.lake.root
    if run.args.limit is not None:
        return (
            ingest.ingest_sample(*source_dfs, *run.period, run.args.limit, root)
            .drop("sha256")
            .orderBy("place")
        )
    return ingest.ingest_month(*source_dfs, *run.period, root).groupBy("status").count()


def ingest_resume(run: Run) -> DataFrame:
    """Ingest the files that failed, were never attempted or were republished."""
    return (
        ingest.resume_ingest(run.table("dump_files"), run.args.log, run.args.lake.root)
        .groupBy("action")
        .count()
    )


def verify_bronze(run: Run) -> DataFrame:
    """Verify the checksums of a month's ingested files, and show any missing or modified files."""
    root = run.args.lake.root
    manifest_df = run.spark.read.parquet(ingest.manifest_path(root, *run.period))
    return verify_landed(manifest_df, root).filter("status <> 'intact'")


def silver_month(run: Run) -> None:
    """Rebuild a month of silver from its bronze files."""
    silver.build_month_from_files(
        run.args.lake.root, run.silver, *run.period, run.article_rules
    )


def silver_day(run: Run) -> None:
    """Rebuild a day of silver from its bronze files, logging samples and row counts."""
    date = run.args.date
    input_dir = run.args.files or bronze_folder(
        run.args.lake.root, date.year, date.month, date.day
    )
    silver.build_day_from_folder(input_dir, run.silver, date, run.article_rules)


def silver_redo_month(run: Run) -> None:
    """Rebuild a month of silver from the bronze table, logging how many rows have no valid date."""
    bronze_df = run.table("hourly_views")
    silver.report_undated_rows(bronze_df)
    silver.build_month_from_rows(bronze_df, run.silver, *run.period, run.article_rules)


def silver_redo_day(run: Run) -> None:
    """Rebuild a day of silver from the bronze table."""
    silver_upkeep.rebuild_day(
        run.table("hourly_views"), run.silver, run.args.date, run.article_rules
    )


def silver_backfill(run: Run) -> None:
    """Backfill every incomplete month of silver from the bronze table."""
    silver_upkeep.backfill(
        run.table("hourly_views"), run.silver, run.args.max_months, run.article_rules
    )


def silver_merge_late(run: Run) -> DataFrame:
    """Merge late-arriving bronze rows that missed the nightly run into silver."""
    changes_df = silver_upkeep.merge_late_lines(
        run.table("hourly_views"), run.silver, run.article_rules
    )
    return changes_df.groupBy("change").count()


def silver_history(run: Run) -> None:
    """Record new versions of the daily totals from the bronze table."""
    history = SilverHistory(run.spark, run.args.lake.silver_history, run.article_rules)
    history.take_in(run.table("hourly_views"), run.args.through)


def silver_as_of(run: Run) -> DataFrame:
    """Show the daily totals as of a given timestamp."""
    snapshot_df = SilverHistory(run.spark, run.args.lake.silver_history).as_of(
        run.args.time
    )
    return publish(snapshot_df, run.args.output) if run.args.output else snapshot_df


def archive_bronze(run: Run) -> None:
    """Compact the bronze table into the daily archive, and reconcile the archive with the source rows."""
    DailyArchive(run.spark, run.args.lake.archive).take_in(run.table("hourly_views"))


def gold_month(run: Run) -> DataFrame:
    """Write a month's top articles by volume or percent growth as one file, and publish it for the dashboard."""
    return chains.publish_month(run.spark, run.args.lake, *run.period, run.growth_rules)


def gold_scores(run: Run) -> None:
    """Write trend scores and ranks for all of silver."""
    gold.build_score_gold(run.spark, run.args.lake.silver, run.args.lake.score_gold)


def gold_backfill(run: Run) -> None:
    """Backfill the daily gold growth table from all of silver."""
    run.daily_gold.build_all(run.silver.read())


def gold_add_day(run: Run) -> None:
    """Add one date to the daily gold growth table."""
    run.daily_gold.add_day(run.silver.read(), run.args.date)


def gold_restate(run: Run) -> None:
    """Restate the daily gold growth table from a corrected silver date to the end of its month."""
    run.daily_gold.restate(run.silver.read(), [run.args.date])


def gold_purge(run: Run) -> DataFrame:
    """Restate a month of gold, excluding titles labelled as automated."""
    path = run.args.lake.growth_gold(*run.period)
    labels_df = run.table("traffic_labels")
    changes_df = gold_upkeep.purge_automated(
        run.silver.read(), labels_df, path, *run.period, run.growth_rules
    )
    chains.refresh_published_month(run.spark, run.args.lake, *run.period)
    return changes_df.groupBy("change").count()


def dashboard(run: Run) -> DataFrame:
    """Write the dashboard datasets and show the summary metrics."""
    export_path = run.args.export or os.environ.get(DASHBOARD_DATA_ENV_VAR)
    date_range = reports.DateRange(run.args.start, run.args.end)
    return chains.run_dashboard(
        run.spark, run.args.lake, run.args.into, export_path, date_range, run.args.top
    )


def rows_to_gold(run: Run) -> DataFrame:
    """Build a month of silver and gold from the bronze table."""
    return chains.rows_to_gold(run.table("hourly_views"), run.args.lake, *run.period)


def run_month(run: Run) -> DataFrame:
    """Run a month's pipeline from the listing pages to the dashboard, resuming any interrupted run."""
    source_dfs = run.table("listing_pages"), run.table("dump_files")
    return chains.run_month(
        *source_dfs, run.args.lake, *run.period, run.args.from_scratch
    )


def watch_bronze(run: Run) -> None:
    """Stream new bronze files into a live silver table."""
    lake = run.args.lake
    job = SilverFromFiles(
        run.spark, Destination(lake.live, run.args.interval), run.article_rules
    )
    job.start(f"{lake.root}/{BRONZE_FOLDER}").awaitTermination()


def watch(run: Run) -> None:
    """Update a live table by streaming rows from an input directory."""
    job_class, table_name = WATCH_JOBS[run.args.kind]
    if job_class is LatestScores:
        scores_job = LatestScores(run.spark, run.destination, run.args.buckets)
        scores_job.start(run.stream(table_name)).awaitTermination()
        scores_job.fold()
    else:
        job_class(run.spark, run.destination).start(
            run.stream(table_name)
        ).awaitTermination()


def watch_spikes(run: Run) -> None:
    """Raise alerts for articles whose views in the bronze stream far exceed their previous day's silver total."""
    SpikeAlerts(run.spark, run.destination, run.silver.read).start(
        run.stream("hourly_views")
    ).awaitTermination()


def watch_sites(run: Run) -> None:
    """Aggregate hourly traffic per site from the bronze stream, and write late rows separately."""
    job = SiteTraffic(run.spark, run.destination)
    stream_df = run.stream("hourly_views")
    await_queries([job.start_figures(stream_df), job.start_late_rows(stream_df)])


def watch_uploads(run: Run) -> None:
    """Match the stream of published files with upload attempts, and flag ingestion delays."""
    attempts_df = read_table_stream(run.spark, run.args.attempts, "upload_log")
    IngestDelays(run.spark, run.destination).start(
        run.stream("dump_files"), attempts_df
    ).awaitTermination()


def query(run: Run) -> DataFrame:
    """Run a named query on the input tables."""
    queries = get_named_queries()
    if run.args.name not in queries:
        raise ValueError(
            f"There is no query named {run.args.name}; the list command shows them all"
        )
    result_df = queries[run.args.name](run.spark, run.args.data)
    return publish(result_df, run.args.output) if run.args.output else result_df


COMMANDS: dict[Callable[[Run], DataFrame | None], str] = {
    ingest_month: "year month --data --lake --limit",
    ingest_resume: "--data --lake --log",
    verify_bronze: "year month --lake",
    silver_month: "year month --lake --domains --files-per-day",
    silver_day: "date --lake --files --domains --files-per-day",
    silver_redo_month: "year month --data --lake --domains --files-per-day",
    silver_redo_day: "date --data --lake --domains --files-per-day",
    silver_backfill: "--data --lake --max-months --domains --files-per-day",
    silver_merge_late: "--data --lake --domains --files-per-day",
    silver_history: "--data --lake --domains --through",
    silver_as_of: "time --lake --output",
    archive_bronze: "--data --lake",
    gold_month: "year month --lake --min-previous --rank-limit",
    gold_scores: "--lake",
    gold_backfill: "--lake --min-previous --rank-limit",
    gold_add_day: "date --lake --min-previous --rank-limit",
    gold_restate: "date --lake --min-previous --rank-limit",
    gold_purge: "year month --data --lake --min-previous --rank-limit",
    dashboard: "--lake? --export --into --start --end --top",
    rows_to_gold: "year month --data --lake",
    run_month: "year month --data --lake --from-scratch",
    watch_bronze: "--lake --interval --domains",
    watch: "kind --rows --into --interval --buckets",
    watch_spikes: "--rows --lake --into --interval",
    watch_sites: "--rows --into --interval",
    watch_uploads: "--rows --attempts --into --interval",
    query: "name --data --output",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``COMMANDS`` entry, using the function's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="pagetide", description="Page-view analytics on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)
    for job, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arguments.split():
            subparser.add_argument(name.rstrip("?"), **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result, if it has one."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, function in get_named_queries().items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pagetide").setLevel(logging.INFO)
    spark = local_session(args.local) if args.local else cluster_session()
    try:
        result_df = args.job(Run(spark, args))
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"pagetide: {error}\n")
    if result_df is not None:
        result_df.show(truncate=80)
