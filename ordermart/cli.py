"""The command line: fill and refresh a warehouse, and ask it questions."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.analytics.best_sellers import build_top_product_sql
from ordermart.feeds import FEEDS
from ordermart.operators.quality import RuleViolation
from ordermart.operators.sets import union_all
from ordermart.plans.warehouse import Warehouse
from ordermart.queries import (
    audits,
    customers,
    items,
    layers,
    predictions,
    products,
    sales,
)
from ordermart.session import build_session
from ordermart.sources import archive, landing
from ordermart.sources.files import Location
from ordermart.sources.schemas import infer_schema

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sales, items, customers, products, audits, predictions, layers)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args)
    except RuleViolation as violation:
        raise SystemExit(f"Nothing was published: {violation}") from None


def setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the namespace and the landing folders where they are missing."""
    _create_warehouse(spark, args).setup()


def schemas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the fields and types that the files in each landing folder have."""
    warehouse = _create_warehouse(spark, args)
    warehouse.setup()
    lines = union_all(
        landing.read_lines(spark, f"{warehouse.landing}/{feed.name}").withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in FEEDS
    )
    _save_or_show(infer_schema(lines, by=["feed"]).orderBy("feed", "field_name"), args)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a feed archive to bronze, unless it is there already. The next refresh takes it further."""
    name = args.name or Location(spark, args.archive).absolute()
    _create_warehouse(spark, args).backfill(
        name, {feed: archive.read_feed(spark, args.archive, feed) for feed in FEEDS}
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take newly landed files through bronze, silver and gold, then stop."""
    _create_warehouse(spark, args, args.max_bytes_per_batch).refresh(full=args.full)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement on the tables of the last completed refresh."""
    warehouse = _create_warehouse(spark, args)
    if not all(
        spark.catalog.tableExists(warehouse.namespace.qualified(feed.view_name))
        for feed in FEEDS
    ):
        # Without a metastore, the names last only as long as the session.
        warehouse.publish()
    spark.sql(f"USE {warehouse.namespace.name}")
    _save_or_show(spark.sql(args.statement), args)


def bestseller(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show and run the SQL that finds last month's best seller."""
    args.statement = build_top_product_sql(args.today)
    print(inspect.cleandoc(args.statement))
    sql(spark, args)


def quality(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show how the quality rules fared in past refreshes, newest first."""
    checks = _create_warehouse(spark, args).quality_log.read()
    _save_or_show(checks.orderBy(F.desc("checked_at"), "dataset", "rule_name"), args)


def obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that no table needs any more."""
    for path in _create_warehouse(spark, args).obsolete_paths():
        print(path)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made report on a warehouse or a feed archive."""
    function = REPORTS[args.name]
    _save_or_show(
        function(
            spark,
            args.folder,
            **{name: getattr(args, name) for name in _get_parameter_defaults(function)},
        ),
        args,
    )


def _create_warehouse(
    spark: SparkSession,
    args: argparse.Namespace,
    max_bytes_per_batch: int | None = None,
) -> Warehouse:
    return Warehouse(
        spark, args.root, args.landing, args.namespace, max_bytes_per_batch
    )


def _save_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermart", description=__doc__)
    parser.add_argument(
        "--master",
        help="where Spark runs, such as local[*]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    located = argparse.ArgumentParser(add_help=False)
    located.add_argument("root", help="the folder of the warehouse")
    located.add_argument(
        "--landing",
        help="the folder with one subfolder per feed (default: ROOT/landing)",
    )
    located.add_argument(
        "--namespace",
        default="ordermart",
        help="the catalog schema (default: %(default)s)",
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows to print (default: %(default)s)",
    )
    shown.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows to a new Parquet folder instead",
    )

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add(setup, located)
    add(schemas, located, shown)
    loading = add(backfill, located)
    loading.add_argument("archive", help="the folder with one Parquet table per feed")
    loading.add_argument(
        "--name", help="what the archive is remembered by (default: its path)"
    )
    refreshing = add(refresh, located)
    refreshing.add_argument(
        "--full", action="store_true", help="discard silver and replay all of bronze"
    )
    refreshing.add_argument(
        "--max-bytes-per-batch", type=int, help="split a large backlog into batches"
    )
    add(sql, located, shown).add_argument("statement")
    _add_option(add(bestseller, located, shown), "today", None)
    add(quality, located, shown)
    add(obsolete, located)

    reports = add(report).add_subparsers(dest="name", required=True, metavar="name")
    for name, function in REPORTS.items():
        reporting = reports.add_parser(
            name, help=inspect.getdoc(function), parents=[shown]
        )
        reporting.add_argument(
            "folder", help="the root of a warehouse, or a feed archive"
        )
        for option, default in _get_parameter_defaults(function).items():
            _add_option(reporting, option, default)
    return parser


def _get_parameter_defaults(function: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Offer a parameter as an option of its default's type. On the command line, today is really today."""
    if name == "today":
        default = datetime.now(UTC).date()
    readers = {date: date.fromisoformat, datetime: _instant, int: int, float: float}
    option = "--" + name.replace("_", "-")
    parser.add_argument(
        option,
        type=readers.get(type(default), str),
        default=default,
        help="default: %(default)s",
    )


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)
