"""Command-line interface: list the entry points, run one, or query the reporting views in SQL."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from almoner.catalog import entry_points
from almoner.jobs.reporting import register_stored_views
from almoner.plans.star import Star
from almoner.plans.views import register_views
from almoner.session import build_session
from almoner.sources.inputs import Inputs
from almoner.sources.warehouse import Warehouse
from almoner.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, function in entry_points().items():
            print(f"{name:33}{inspect.getdoc(function).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("almoner").setLevel(logging.INFO)
    options = _build_options(parser, args) if args.command == "run" else {}
    spark = build_session(master=args.master, settings=dict(args.conf))
    if args.command == "run":
        result_df = entry_points()[args.name](spark, args.data, **options)
    else:
        result_df = _run_sql(spark, args.data, args.statement)

    if args.save:
        result_df.write.format(args.format).options(header=True, escape='"').save(
            args.save
        )
    else:
        result_df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data",
        required=True,
        help="folder of CSV files, of Parquet tables, or a warehouse",
    )
    common.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    common.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    common.add_argument(
        "--rows", type=int, default=50, help="how many rows of the result to show"
    )
    common.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder instead",
    )
    common.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="format for --save",
    )

    parser = argparse.ArgumentParser(prog="almoner", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job, query and stream")
    run = subparsers.add_parser(
        "run", parents=[common], help="run a job, query or stream"
    )
    run.add_argument("name", choices=entry_points(), metavar="NAME")
    run.add_argument(
        "--out", help="warehouse folder for the tables that a job or stream stores"
    )
    run.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep a stream running, with a batch every e.g. "1 minute"',
    )
    run.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="its own option",
    )
    sql = subparsers.add_parser(
        "sql", parents=[common], help="query the star schema and its views"
    )
    sql.add_argument("statement")
    return parser


def _setting(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_options(parser: argparse.ArgumentParser, args: argparse.Namespace) -> dict:
    params = inspect.signature(entry_points()[args.name]).parameters
    option_types = {
        name: type(param.default)
        for name, param in params.items()
        if isinstance(param.default, int | str)
    }
    try:
        options = {name: option_types[name](value) for name, value in args.set}
    except (KeyError, ValueError):
        valid_options = ", ".join(
            f"{name} ({option_type.__name__})"
            for name, option_type in option_types.items()
        )
        parser.error(f"the options of {args.name} are: {valid_options or 'none'}")
    if "out_dir" in params:
        if not args.out:
            parser.error(f"{args.name} stores tables and needs --out")
        options["out_dir"] = args.out
    elif args.out:
        parser.error(f"{args.name} stores nothing; use --save to keep its result")
    if args.every:
        if "pace" not in params:
            parser.error(f"{args.name} is not a stream, so --every does not apply")
        options["pace"] = Pace(interval=args.every)
    return options


def _run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    if inputs.register_path() is None and register_stored_views(
        Warehouse(spark, data_dir)
    ):
        return spark.sql(statement)
    star = Star.read(inputs)
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)
    register_views(star)
    return spark.sql(statement)
