"""Command line: one command per job, plus ``query`` and ``sql`` for looking at results."""

import argparse
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from winledger import registry
from winledger.domain import FIRST_SEASON, LAST_SEASON, SALARY_CEILING
from winledger.plans import merges, raw_load, validation, warehouse_build
from winledger.plans.end_to_end import Refresh
from winledger.plans.payroll_extract import RejectedWorkbook, extract_payroll
from winledger.plans.restatement import restate_stats
from winledger.plans.stats_extract import extract_stats
from winledger.plans.stats_typing import evolve_stats_schema
from winledger.quality.assertions import ALL_ASSERTIONS
from winledger.reports.queries import parameterized_sql
from winledger.session import build_session
from winledger.sources.leaderboards import get_known_schemas, read_leaderboard_files
from winledger.sources.scratch import scratch_scope
from winledger.sources.seeds import load_team_list
from winledger.sources.sharing import export_tables, register_tables
from winledger.sources.store import Store
from winledger.sources.tables import Tables
from winledger.sources.workbooks import read_sheet_rows

Arguments = argparse.Namespace


def _value(text: str):
    """An argument as the number, list or time that it spells, or else as text."""
    for parse in (json.loads, datetime.datetime.fromisoformat):
        with suppress(ValueError):
            return parse(text)
    return text


def _option(text: str) -> tuple[str, object]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, _value(value)


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=40)


def _get_season_range(arguments: Arguments) -> tuple[int, int]:
    return arguments.first_season, arguments.last_season


def _extract_payroll(spark: SparkSession, arguments: Arguments) -> None:
    """Turn a folder of payroll workbooks into three snapshots."""
    extract_payroll(
        spark, arguments.source, arguments.snapshots, strict=arguments.strict
    )


def _extract_stats(spark: SparkSession, arguments: Arguments) -> None:
    """Turn a folder of leaderboard CSV files into the batting and pitching snapshots."""
    known = get_known_schemas(Tables(spark, arguments.types_from or arguments.source))
    extract_stats(
        spark,
        arguments.source,
        arguments.snapshots,
        *_get_season_range(arguments),
        known,
    )


def _widen_stats(spark: SparkSession, arguments: Arguments) -> None:
    """Type new leaderboard columns by their values, add them to the raw statistics, and extract the files."""
    raw = Store(spark, arguments.raw)
    snapshots = Store(spark, arguments.snapshots)
    columns = evolve_stats_schema(
        raw,
        read_leaderboard_files(spark, arguments.source),
        snapshots,
        *_get_season_range(arguments),
    )
    columns.groupBy("kind", "status", "data_type").count().orderBy(
        "kind", "status", "data_type"
    ).show(100)


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load the snapshot files that the raw tables do not hold yet."""
    snapshots = raw_load.find_snapshots(spark, [arguments.snapshots, *arguments.also])
    raw_load.load_raw_tables(spark, snapshots, arguments.raw, replace=arguments.replace)


def _seed(spark: SparkSession, arguments: Arguments) -> None:
    """Load the team list from a CSV file."""
    load_team_list(spark, arguments.csv, arguments.raw)


def _validate(spark: SparkSession, arguments: Arguments) -> None:
    """Profile the raw tables and store the reports."""
    reports = validation.validate_raw_tables(
        spark, arguments.raw, arguments.audit, arguments.salary_ceiling
    )
    reports.read(validation.VALIDATION_REPORT_TABLE).orderBy(
        "table_name", "metric"
    ).show(100, truncate=False)


def _build(spark: SparkSession, arguments: Arguments) -> None:
    """Publish the staging views and rebuild the marts."""
    warehouse_build.build_warehouse(
        spark, arguments.raw, arguments.marts, arguments.layers
    )


def _check(spark: SparkSession, arguments: Arguments) -> int:
    """Run the assertions and store their outcomes. The exit status is 1 if any fails."""
    assertions = {model: ALL_ASSERTIONS[model] for model in arguments.models}
    outcomes = sorted(
        validation.check_models(
            spark, arguments.marts, arguments.audit, assertions
        ).collect()
    )
    failed = [outcome for outcome in outcomes if outcome.failures]
    for model, rule, column, failures in failed:
        print(f"FAILED {model}: {rule} on {column} ({failures})")
    print(f"{len(outcomes) - len(failed)} of {len(outcomes)} assertions hold")
    return 1 if failed else 0


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Run every stage from workbooks to tested marts, skipping those that are finished."""
    Refresh(spark, arguments.source, arguments.target).run(anew=arguments.anew)


def _merge_workbooks(spark: SparkSession, arguments: Arguments) -> None:
    """Let newer downloads replace their team-seasons in the raw payroll."""
    merges.merge_workbooks(
        Store(spark, arguments.raw),
        read_sheet_rows(spark, arguments.source),
        arguments.seasons,
    )


def _upsert_stats(spark: SparkSession, arguments: Arguments) -> None:
    """Apply late and corrected leaderboard lines to the raw statistics."""
    raw = Store(spark, arguments.raw)
    exports = read_leaderboard_files(spark, arguments.source)
    if arguments.marts:
        changes = restate_stats(
            raw, arguments.marts, exports, *_get_season_range(arguments)
        )
    else:
        changes = merges.upsert_stats(raw, exports, *_get_season_range(arguments))
    changes.groupBy("kind", "origin").count().show()


def _refresh_seasons(spark: SparkSession, arguments: Arguments) -> None:
    """Bring built marts up to date after the raw tables changed in some seasons."""
    warehouse_build.refresh_seasons(spark, arguments.marts, arguments.seasons)


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Copy the tables of a store to plain Parquet folders."""
    print(*export_tables(spark, arguments.location, arguments.folder), sep="\n")


def _register(spark: SparkSession, arguments: Arguments) -> None:
    """Make the tables of a store available as views in a database of Spark's catalog."""
    print(*register_tables(spark, arguments.location, arguments.database), sep="\n")


def _superseded(spark: SparkSession, arguments: Arguments) -> None:
    """List the folders of a store that its current tables no longer use."""
    for folder in Store(spark, arguments.location).superseded_folders():
        print(folder)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query on raw tables or built marts."""
    query = registry.get_all_queries()[arguments.name]
    _write_or_show(
        query(spark, arguments.location, **dict(arguments.options)), arguments
    )


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run SQL with positional parameters over the views and marts."""
    _write_or_show(
        parameterized_sql(
            spark, arguments.location, arguments.statement, arguments.parameters
        ),
        arguments,
    )


def _format_query_list() -> str:
    return "\n".join(
        f"{package}:\n"
        + "".join(
            f"  {name:28} {inspect.getdoc(query).splitlines()[0]}\n"
            for name, query in registry.get_package_queries(package).items()
        )
        for package in registry.PACKAGES
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="winledger", description="What baseball teams pay for their wins."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit, else local"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *paths: str, **settings) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **settings
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path)
        return added

    payroll = command(_extract_payroll, "source", "snapshots")
    payroll.add_argument(
        "--strict", action="store_true", help="stop if any workbook is rejected"
    )
    stats = command(_extract_stats, "source", "snapshots")
    stats.add_argument(
        "--types-from",
        metavar="RAW",
        help="type the columns as in the statistics tables there",
    )
    upsert = command(_upsert_stats, "source", "raw")
    upsert.add_argument(
        "--marts", help="also refresh the changed seasons of these marts"
    )
    for by_season in (
        stats,
        upsert,
        command(_widen_stats, "source", "raw", "snapshots"),
    ):
        by_season.add_argument("--first-season", type=int, default=FIRST_SEASON)
        by_season.add_argument("--last-season", type=int, default=LAST_SEASON)
    load = command(_load, "snapshots", "raw")
    load.add_argument(
        "--also",
        nargs="+",
        default=[],
        metavar="FOLDER",
        help="more folders of snapshots",
    )
    load.add_argument(
        "--replace", action="store_true", help="start from empty raw tables"
    )
    command(_seed, "csv", "raw")
    command(_validate, "raw", "audit").add_argument(
        "--salary-ceiling", type=float, default=SALARY_CEILING
    )
    layers = warehouse_build.LAYERS
    command(_build, "raw", "marts").add_argument(
        "--layers", nargs="+", choices=layers, default=layers
    )
    check = command(_check, "marts", "audit")
    check.add_argument(
        "--models",
        nargs="+",
        choices=ALL_ASSERTIONS,
        default=ALL_ASSERTIONS,
        metavar="MODEL",
    )
    refresh = command(_refresh, "source", "target")
    refresh.add_argument(
        "--anew",
        action="store_true",
        help="repeat finished stages even if the input is unchanged",
    )
    command(_merge_workbooks, "source", "raw").add_argument(
        "--seasons", nargs="+", type=int
    )
    command(_refresh_seasons, "marts").add_argument("seasons", nargs="+", type=int)
    command(_export, "location", "folder")
    command(_register, "location", "database")
    command(_superseded, "location")

    query = command(
        _query,
        epilog=_format_query_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=registry.get_all_queries(), metavar="name")
    query.add_argument("location")
    query.add_argument("options", nargs="*", type=_option, metavar="NAME=VALUE")
    sql = command(_sql, "location", "statement")
    sql.add_argument("parameters", nargs="*", type=_value)
    for reader in (query, sql):
        reader.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        reader.add_argument(
            "--output", help="write all rows to this new Parquet folder instead"
        )
    return parser


def main(command_line: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 for failed assertions and 2 for unusable input."""
    arguments = _build_parser().parse_args(command_line)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("winledger").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    try:
        with scratch_scope(spark):
            return arguments.run(spark, arguments) or 0
    except (
        FileNotFoundError,
        NotADirectoryError,
        RejectedWorkbook,
        raw_load.LoadFailed,
    ) as problem:
        print(f"winledger: {problem}", file=sys.stderr)
        return 2
