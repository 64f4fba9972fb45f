"""Command-line interface. See ``python -m martwright --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martwright.catalog import QUERIES
from martwright.operators.constraints import ConstraintError, require_constraints
from martwright.plans.load.job import InvalidExportError, load_export, summarize_load
from martwright.plans.load.single_table import CHILD_TABLES, load_child_table
from martwright.plans.maintenance.incremental import load_export_incrementally
from martwright.plans.maintenance.restoring import restore_lost_rows
from martwright.plans.reports.adhoc import run_sql
from martwright.plans.reports.publishing import Publication, load_and_publish, publish
from martwright.plans.reports.statements import REPORT_NAMES, build_report_sql
from martwright.session import build_session
from martwright.sources.dataset import read_mart
from martwright.sources.scratch import scratch_scope
from martwright.sources.store import StoreError, TableStore

# Errors with self-explanatory messages, reported without a traceback.
EXPECTED_ERRORS = (AnalysisException, ConstraintError, InvalidExportError, StoreError)
# Query parameter parsers, keyed by type annotation; other types stay strings.
PARAMETER_TYPES = {int: int, float: float, Fraction: Fraction, date: date.fromisoformat}
ARGUMENT_HELP = {
    "export": "a folder of export text files, or a .parquet table of their lines",
    "mart": "a folder that a load has written, or a dataset folder",
    "output": "the folder to write to",
    "store": "a folder that a job has written",
    "customer": "the name that the two single-customer reports are for",
    "statement": "Spark SQL over the six tables, with :name markers for parameters",
    "query": "one of the names that the list command shows",
    "dataset": "a folder of Parquet tables, or one that a load has written",
    "table": "the table to build",
    "report": "the report whose statement to print",
}
CHOICES = {"table": list(CHILD_TABLES), "report": REPORT_NAMES}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; ``argv`` defaults to ``sys.argv[1:]``."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except EXPECTED_ERRORS as error:
        raise SystemExit(f"martwright: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument("--conf", **_key_value_options("a Spark setting"))
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in positional_args:
            subparser.add_argument(
                arg_name, help=ARGUMENT_HELP[arg_name], choices=CHOICES.get(arg_name)
            )
        return subparser

    load_parser = add_command("load", _load, "export", "output")
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on any faulty line or item"
    )
    load_parser.add_argument(
        "--resume", action="store_true", help="complete a load that stopped"
    )
    add_command("load-table", _load_table, "table", "export", "store").add_argument(
        "--strict", action="store_true", help="fail on a name that no stored parent has"
    )
    add_command("merge", _merge, "export", "store")
    add_command("restore", _restore, "export", "store")
    add_command("check", _check, "mart")
    add_command("report-sql", _report_sql, "report")
    add_command("publish", _publish, "mart", "output", "customer")
    add_command("load-and-publish", _load_and_publish, "export", "output", "customer")
    add_command("tables", _tables, "store").add_argument(
        "--unused", action="store_true", help="list superseded folders instead"
    )
    add_command("list", _list)
    sql_parser = add_command("sql", _sql, "mart", "statement")
    sql_parser.add_argument(
        "--pascal-case", action="store_true", help="names like OrderDetail.OrderID"
    )
    for query_parser in (sql_parser, add_command("run", _run, "query", "dataset")):
        query_parser.add_argument("--param", **_key_value_options("a parameter"))
        query_parser.add_argument(
            "--save", help="write all rows to this new Parquet folder"
        )
        query_parser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
    return parser


def _key_value_options(help_text: str) -> dict:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    options = {
        "action": "append",
        "default": [],
        "type": parse_key_value,
        "metavar": "NAME=VALUE",
    }
    return {**options, "help": f"{help_text}; may be repeated"}


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _load(arguments: argparse.Namespace) -> None:
    """Load an export into the six tables of a mart."""
    store = load_export(
        _create_session(arguments),
        arguments.export,
        arguments.output,
        arguments.strict,
        arguments.resume,
    )
    summarize_load(store).show()


def _load_table(arguments: argparse.Namespace) -> None:
    """Build one table from an export, against the parent tables in a store."""
    paths = arguments.export, arguments.store
    load_child_table(
        _create_session(arguments), arguments.table, *paths, arguments.strict
    ).show()


def _restore(arguments: argparse.Namespace) -> None:
    """Restore a stored mart's missing customers and products from an overlapping export."""
    with scratch_scope():
        restore_lost_rows(
            _create_session(arguments), arguments.export, arguments.store
        ).show()


def _report_sql(arguments: argparse.Namespace) -> None:
    """Print a report's SQL, to edit and run with the sql command."""
    print(build_report_sql(arguments.report))


def _merge(arguments: argparse.Namespace) -> None:
    """Merge a new export into a loaded mart."""
    load_export_incrementally(
        _create_session(arguments), arguments.export, arguments.store
    ).show()


def _check(arguments: argparse.Namespace) -> None:
    """Validate a mart's key and not-null constraints, failing on any violation."""
    require_constraints(read_mart(_create_session(arguments), arguments.mart))
    print("All constraints hold.")


def _publish(arguments: argparse.Namespace) -> None:
    """Write the eleven reports as CSV."""
    spark = _create_session(arguments)
    _print_reports(publish(spark, arguments.mart, arguments.output, arguments.customer))


def _load_and_publish(arguments: argparse.Namespace) -> None:
    """Load an export and write the eleven reports."""
    spark = _create_session(arguments)
    _print_reports(
        load_and_publish(spark, arguments.export, arguments.output, arguments.customer)
    )


def _tables(arguments: argparse.Namespace) -> None:
    """Show the current file locations of each stored table."""
    store = TableStore(_create_session(arguments), arguments.store)
    if arguments.unused:
        print(*store.unused_folders(), sep="\n")
    else:
        _print_tables(store)


def _list(arguments: argparse.Namespace) -> None:
    """List the available queries and their parameters."""
    for name, query in QUERIES.items():
        print(
            f"{name}({', '.join(_get_query_parameters(query))})\n    {inspect.getdoc(query)}"
        )


def _sql(arguments: argparse.Namespace) -> None:
    """Run a SQL statement on a mart."""
    mart = read_mart(_create_session(arguments), arguments.mart)
    result_df = run_sql(
        mart, arguments.statement, dict(arguments.param), arguments.pascal_case
    )
    _save_or_show(result_df, arguments)


def _run(arguments: argparse.Namespace) -> None:
    """Run a query on a dataset folder."""
    if arguments.query not in QUERIES:
        raise SystemExit(f"martwright: there is no query named {arguments.query}")
    query, params = QUERIES[arguments.query], {}
    for name, raw_value in arguments.param:
        try:
            params[name] = PARAMETER_TYPES.get(
                _get_query_parameters(query)[name].annotation, str
            )(raw_value)
        except (KeyError, ValueError) as error:
            raise SystemExit(
                f"martwright: {arguments.query} takes no {name}={raw_value}"
            ) from error
    spark = _create_session(arguments)
    with scratch_scope():
        _save_or_show(query(spark, arguments.dataset, **params), arguments)


def _get_query_parameters(query: Callable) -> dict[str, inspect.Parameter]:
    """Return a query's parameters, excluding the session and the dataset folder."""
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _save_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.show, truncate=60)


def _print_tables(store: TableStore) -> None:
    """Print one line per table folder, ending with the names of any superseded files."""
    for name, files in store.tables.items():
        for path, location in zip(files.paths, store.locate(name)):
            print(name, location, *files.superseded.get(path, ()), sep="\t")


def _print_reports(publication: Publication) -> None:
    for name in publication.names:
        print(name, publication.locate(name), sep="\t")
