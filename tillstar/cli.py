"""Load, inspect and analyse the shop's star schema."""

import argparse
import inspect
import json
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs import JOBS, PACKAGES, Job
from tillstar.loading.refresh import REPORT_TABLE, ROW_COUNTS_TABLE, warehouse_refresh
from tillstar.plans.shop import SHOP_STAR, STAR_VIEW
from tillstar.session import build_session
from tillstar.sources import Source
from tillstar.sources.jdbc import Database
from tillstar.sources.layouts import LAYOUTS, SourceTable, read_shop
from tillstar.streaming.mirror import compact_mirror
from tillstar.warehouse import SqlView, Warehouse
from tillstar.warehouse.inspection import inspect_location

PASSWORD_ENV_VAR = "TILLSTAR_JDBC_PASSWORD"

_OPTION_PARSERS = {
    str: str,
    str | None: str,
    date: date.fromisoformat,
    SqlView: SqlView,
}


class UsageError(ValueError):
    """Raised when the arguments are well-formed but invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    read_opts = argparse.ArgumentParser(add_help=False)
    read_opts.add_argument(
        "--source", required=True, help="Parquet folder, warehouse or JDBC URL"
    )
    read_opts.add_argument(
        "--user", help=f"database user; the password is ${PASSWORD_ENV_VAR}"
    )
    read_opts.add_argument(
        "--layout", choices=LAYOUTS, default="english", help="database's names"
    )
    read_opts.add_argument(
        "--connections", type=int, default=8, help="connections per database table"
    )
    print_opts = argparse.ArgumentParser(add_help=False)
    print_opts.add_argument(
        "--rows", type=int, default=200, help="most rows to print per table"
    )
    export_opts = argparse.ArgumentParser(add_help=False)
    export_opts.add_argument(
        "--export", metavar="FOLDER", help="write all rows to this new folder"
    )
    export_opts.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, func, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=func.__doc__)
        subparser.set_defaults(command=func)
        return subparser

    refresh_cmd = add_command("refresh", _refresh, read_opts, print_opts)
    refresh_cmd.add_argument(
        "--warehouse", required=True, help="where the tables and the view go"
    )
    refresh_cmd.add_argument(
        "--output", required=True, help="where the report and the charts go"
    )

    inspect_cmd = add_command("inspect", _inspect, print_opts)
    inspect_cmd.add_argument("warehouse")
    inspect_cmd.add_argument(
        "--show", default=STAR_VIEW, help="table or view to print five rows of"
    )

    sql_cmd = add_command("sql", _sql, print_opts, export_opts)
    sql_cmd.add_argument("warehouse")
    sql_cmd.add_argument("query")
    sql_cmd.add_argument(
        "--layout", choices=LAYOUTS, default="english", help="the query's names"
    )

    run_cmd = add_command("run", _run, read_opts, print_opts, export_opts)
    run_cmd.add_argument(
        "job", choices=JOBS, metavar="job", help="see the jobs command"
    )
    run_cmd.add_argument("--warehouse", help="where the job keeps its tables")
    run_cmd.add_argument(
        "--save-as", metavar="TABLE", help="also store the result in the warehouse"
    )
    run_cmd.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="job option"
    )

    compact_cmd = add_command("compact", _compact)
    compact_cmd.add_argument("warehouse")
    compact_cmd.add_argument("table")

    drop_cmd = add_command("drop", _drop)
    drop_cmd.add_argument("warehouse")
    drop_cmd.add_argument("names", nargs="+", metavar="name")

    paths_cmd = add_command("paths", _list_paths)
    paths_cmd.add_argument("warehouse")
    paths_cmd.add_argument("table")

    add_command("unused", _list_unused).add_argument("warehouse")
    add_command("jobs", _list_jobs)
    return parser


def _refresh(arguments: argparse.Namespace) -> None:
    """reload the warehouse, report the KPIs and publish the chart series"""
    spark = build_session()
    warehouse_refresh(
        spark, _resolve_source(spark, arguments), arguments.warehouse, arguments.output
    )
    print(
        "Warehouse:", ", ".join(Warehouse(spark, arguments.warehouse, read_only=True))
    )
    output = Warehouse(spark, arguments.output, read_only=True)
    _show_table(output[ROW_COUNTS_TABLE].orderBy("table_name"), arguments)
    _show_table(
        output[REPORT_TABLE].orderBy("kpi", "breakdown", "group_label"), arguments
    )
    print("Published:", ", ".join(output))


def _inspect(arguments: argparse.Namespace) -> None:
    """list a warehouse's tables, views and columns, without changing it"""
    inspection = inspect_location(build_session(), arguments.warehouse, arguments.show)
    for df in (inspection.relations, inspection.columns, inspection.preview):
        if df is not None:
            _show_table(df, arguments)


def _sql(arguments: argparse.Namespace) -> None:
    """run a Spark SQL query on a warehouse's tables and views"""
    spark = build_session()
    warehouse = Warehouse(spark, arguments.warehouse, read_only=True)
    for name in warehouse:
        alias = LAYOUTS[arguments.layout].get(name, SourceTable(name))
        if alias.name.lower() in arguments.query.lower():
            alias.with_source_names(warehouse[name]).createOrReplaceTempView(alias.name)
    _output_result(spark.sql(arguments.query), arguments)


def _run(arguments: argparse.Namespace) -> None:
    """run one job and print its result"""
    job = JOBS[arguments.job]
    options = dict(_parse_option(job, setting) for setting in arguments.set)
    if arguments.save_as and not arguments.warehouse:
        raise UsageError("--save-as needs --warehouse")
    if "location" in _get_option_types(job):
        options.setdefault("location", arguments.warehouse)
    spark = build_session()
    result_df = job(spark, _resolve_source(spark, arguments), **options)
    if arguments.save_as:
        result_df = Warehouse(spark, arguments.warehouse).save(
            arguments.save_as, result_df
        )
    _output_result(result_df, arguments)


def _compact(arguments: argparse.Namespace) -> None:
    """compact a streaming table or the fact mirror for faster reads; stop its stream first"""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    if arguments.table == SHOP_STAR.fact and warehouse.is_view(SHOP_STAR.fact):
        compact_mirror(warehouse)
    else:
        warehouse.compact(arguments.table)


def _drop(arguments: argparse.Namespace) -> None:
    """drop tables and views from a warehouse, if they exist"""
    Warehouse(build_session(), arguments.warehouse).drop(*arguments.names)


def _list_paths(arguments: argparse.Namespace) -> None:
    """list the Parquet folders and files with a table's current rows, for other tools to read"""
    warehouse = Warehouse(build_session(), arguments.warehouse, read_only=True)
    print(*warehouse.paths(arguments.table), sep="\n")


def _list_unused(arguments: argparse.Namespace) -> None:
    """list warehouse folders no longer referenced by any table, so that they can be expired"""
    for folder in Warehouse(
        build_session(), arguments.warehouse, read_only=True
    ).unused_folders():
        print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    """list the available jobs and their options"""
    for package in PACKAGES:
        print(f"\n{package.__name__}: {package.__doc__}\n")
        for name in package.__all__:
            options = [
                option
                for option in _get_option_types(JOBS[name])
                if option != "location"
            ]
            print(f"  {name}" + (f" [{', '.join(options)}]" if options else ""))
            print(f"      {JOBS[name].__doc__.splitlines()[0]}")


def _resolve_source(spark: SparkSession, arguments: argparse.Namespace) -> Source:
    if arguments.source.startswith("jdbc:"):
        password = os.environ.get(PASSWORD_ENV_VAR)
        database = Database(
            arguments.source, arguments.user, password, arguments.connections
        )
        return read_shop(spark, database, LAYOUTS[arguments.layout])
    try:
        return Warehouse(spark, arguments.source, read_only=True)
    except FileNotFoundError:
        return arguments.source


def _get_option_types(job: Job) -> dict[str, object]:
    """Return the type annotation of each job parameter that has a default value."""
    params = inspect.signature(job).parameters.values()
    return {
        param.name: param.annotation
        for param in params
        if param.default is not param.empty
    }


def _parse_option(job: Job, setting: str) -> tuple[str, object]:
    """Parse NAME=VALUE using the option's type. Numbers, booleans and lists are parsed as JSON."""
    name, _, raw_value = setting.partition("=")
    option_types = _get_option_types(job)
    if name not in option_types:
        valid_options = ", ".join(option_types) or "none"
        raise UsageError(f"{job.__name__} has no option {name}; it has {valid_options}")
    try:
        return name, _OPTION_PARSERS.get(option_types[name], json.loads)(raw_value)
    except ValueError as error:
        raise UsageError(f"cannot read {setting}: {error}") from error


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.export:
        df.write.format(arguments.format).option("header", True).save(arguments.export)
    else:
        _show_table(df, arguments)


def _show_table(df: DataFrame, arguments: argparse.Namespace) -> None:
    df.show(arguments.rows, truncate=40)
