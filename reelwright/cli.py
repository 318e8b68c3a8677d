"""Command-line interface: ``python -m reelwright {list,run,refresh,sync,follow}``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from reelwright.functions.scalars import epoch_to_timestamp
from reelwright.jobs import entry_points
from reelwright.plans.loads.audited import refresh_audited
from reelwright.plans.loads.publishing import load_into_empty
from reelwright.plans.loads.refresh import FEED_TABLES, Sources
from reelwright.plans.updates.database import start_database, sync_database
from reelwright.rules import RULES
from reelwright.session import build_session
from reelwright.sources.database import Database
from reelwright.sources.warehouse import Warehouse
from reelwright.streaming.feeds import read_feed
from reelwright.streaming.films import follow_catalog, follow_first_films
from reelwright.streaming.ratings import follow_daily_activity

PASSWORD_VARIABLE = "REELWRIGHT_DB_PASSWORD"
FEED_CONSUMERS = {
    "wiki_feed": follow_first_films,
    "catalog_feed": follow_catalog,
    "rating_feed": follow_daily_activity,
}


def _list(_: argparse.Namespace) -> None:
    for name, job in entry_points().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _pair(setting: str) -> tuple[str, str]:
    key, value = setting.split("=", 1)
    return key, value


def _parse_job_options(
    job: Callable, settings: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Convert each setting to the type of the matching parameter's default value."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
    }
    converters = {int: int, float: float, date: date.fromisoformat}
    options = {}
    for name, raw_value in settings:
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} has no setting {name!r}; it has {sorted(defaults)}"
            )
        options[name] = converters.get(type(defaults[name]), str)(raw_value)
    return options


def _run(args: argparse.Namespace) -> None:
    job = entry_points()[args.job]
    options = _parse_job_options(job, args.set)
    result = job(build_session(args.master), args.tables, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


def _build_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    password = os.environ.get(PASSWORD_VARIABLE)
    return Database(
        spark, args.target, args.user, password, options=dict(args.jdbc_option)
    )


def _refresh(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    is_database = args.target.startswith("jdbc:")
    target = (
        _build_database(spark, args) if is_database else Warehouse(spark, args.target)
    )
    sources = Sources.from_files(
        spark, args.wiki, args.catalog, args.ratings, args.number_ratings
    )
    if args.rating_times:
        rated_at = epoch_to_timestamp(sources.ratings["epoch_seconds"])
        sources = replace(
            sources, ratings=sources.ratings.withColumn("rated_at", rated_at)
        )
    rules = replace(
        RULES,
        false_match_gap_days=args.max_gap,
        fill_null_figures=args.fill_nulls,
        match_missing_ids=args.match_missing_ids,
    )
    if args.first:
        load_results = load_into_empty(sources, target, rules)
    else:
        load_results = refresh_audited(
            sources, target, rules, run_id=args.run_id, min_rows=args.min_rows
        )
    for result in load_results:
        print(f"{result.table_name}: {result.rows_stored} rows stored")


def _sync(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    database = _build_database(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    start_database(database, warehouse, Sources.from_tables(spark, args.tables))
    feeds = Sources.from_tables(spark, args.tables, FEED_TABLES)
    for batch_date in sync_database(database, warehouse, feeds):
        print(f"{batch_date}: applied")


def _follow(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    FEED_CONSUMERS[args.feed](
        read_feed(spark, args.landing, args.feed), Warehouse(spark, args.target)
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reelwright", description="Clean and load film data."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(required=True)
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": "NAME=VALUE",
    }

    subparsers.add_parser("list", help="list the jobs and reports").set_defaults(
        action=_list
    )

    run = subparsers.add_parser(
        "run", help="run a job or report on a folder of source tables"
    )
    run.add_argument("job", choices=entry_points(), metavar="JOB")
    run.add_argument("--tables", required=True, help="folder of the source tables")
    run.add_argument("--set", help="a parameter of the job", **key_value_kwargs)
    run.add_argument(
        "--out", help="new Parquet folder for the result; else its top is shown"
    )
    run.set_defaults(action=_run)

    refresh = subparsers.add_parser(
        "refresh", help="replace movies and ratings from raw files"
    )
    for source in ("wiki", "catalog", "ratings"):
        refresh.add_argument(
            f"--{source}", required=True, help=f"{source} file or folder"
        )
    refresh.add_argument("--target", required=True, help="warehouse folder or JDBC url")
    refresh.add_argument(
        "--run-id", help="name of this input; a restart under it resumes"
    )
    refresh.add_argument(
        "--min-rows", type=int, default=1, help="publish no smaller table than this"
    )
    refresh.add_argument(
        "--first", action="store_true", help="refuse if a movies table exists"
    )
    refresh.add_argument(
        "--max-gap", type=int, help="drop matches whose dates differ by more days"
    )
    refresh.add_argument(
        "--fill-nulls", action="store_true", help="fill null figures from pages too"
    )
    refresh.add_argument(
        "--rating-times", action="store_true", help="add UTC timestamps to ratings"
    )
    refresh.add_argument(
        "--number-ratings", action="store_true", help="number ratings in file order"
    )
    refresh.add_argument(
        "--match-missing-ids", action="store_true", help="let null title ids match"
    )
    refresh.set_defaults(action=_refresh)

    sync = subparsers.add_parser(
        "sync", help="apply new deliveries to the tables of a database"
    )
    sync.add_argument(
        "--tables", required=True, help="folder of the source tables and feeds"
    )
    sync.add_argument(
        "--warehouse", required=True, help="folder for the cleaned sources"
    )
    sync.add_argument("--target", required=True, help="JDBC url")
    sync.set_defaults(action=_sync)
    for command in (refresh, sync):
        command.add_argument(
            "--user", help=f"database user; the password is ${PASSWORD_VARIABLE}"
        )
        command.add_argument(
            "--jdbc-option", help="an option of Spark's JDBC source", **key_value_kwargs
        )

    follow = subparsers.add_parser(
        "follow", help="apply the feed files that have newly arrived"
    )
    follow.add_argument("feed", choices=FEED_CONSUMERS)
    follow.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    follow.add_argument("--target", required=True, help="warehouse folder")
    follow.set_defaults(action=_follow)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits non-zero on failure."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelwright").setLevel(logging.INFO)
    args.action(args)
