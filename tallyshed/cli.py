"""Load deliveries, apply change logs and write reports with Spark."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyshed.jobs.documents import write_documents
from tallyshed.jobs.reporting import Style
from tallyshed.jobs.runner import (
    ADOPTIONS,
    JOBS,
    JobsFailed,
    adopt_tables,
    get_job_store,
    run_jobs,
)
from tallyshed.queries.catalogue import all_queries
from tallyshed.queries.support import publish
from tallyshed.session import get_spark_session

KeyValuePairs = Iterable[tuple[str, str]]


class UsageError(Exception):
    """Raised when an argument is invalid for the selected job or query."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit code is 0 on success, 1 on failure and 2 for usage errors."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyshed").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))
    except (JobsFailed, PySparkException, ValueError) as error:
        print(f"tallyshed: {error}", file=sys.stderr)
        return 1
    return 0


def _run(arguments: argparse.Namespace) -> None:
    raw_options: dict[str, list[tuple[str, str]]] = {
        name: [] for name in arguments.jobs
    }
    for qualified_name, raw_value in arguments.set:
        name, _, option = qualified_name.partition(".")
        if name not in raw_options:
            raise UsageError(
                f"{qualified_name} does not start with one of the jobs to run"
            )
        raw_options[name].append((option, raw_value))
    for name in raw_options:
        if (
            arguments.append
            and "append" in inspect.signature(JOBS[name].run).parameters
        ):
            raw_options[name].append(("append", "true"))
    options = {
        name: _parse_options(JOBS[name].run, pairs)
        for name, pairs in raw_options.items()
    }
    io_dirs = arguments.input, arguments.output
    style = Style(arguments.delivered_names, arguments.arrays)
    run_jobs(
        _get_session(arguments),
        *io_dirs,
        arguments.jobs,
        options,
        arguments.force,
        style,
    )


def _adopt(arguments: argparse.Namespace) -> None:
    for name in dict.fromkeys(arguments.jobs):
        adopt_tables(_get_session(arguments), arguments.data, arguments.output, name)


def _documents(arguments: argparse.Namespace) -> None:
    store = get_job_store(_get_session(arguments), arguments.output, "documents")
    version = publish(store, write_documents, arguments.data)
    print(*map(version.report_folder, sorted(version.reports)), sep="\n")


def _query(arguments: argparse.Namespace) -> None:
    query = all_queries().get(arguments.name)
    if query is None:
        raise UsageError(
            f"there is no query {arguments.name}; `tallyshed list` names them all"
        )
    options = _parse_options(query, arguments.set)
    _write_or_show(query(_get_session(arguments), arguments.data, **options), arguments)


def _sql(arguments: argparse.Namespace) -> None:
    spark = _get_session(arguments)
    for name in JOBS:
        version = get_job_store(spark, arguments.output, name).current()
        for table in version.tables:
            version.table(table).createOrReplaceTempView(table)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:<30} {inspect.getdoc(query).splitlines()[0]}")


def _get_session(arguments: argparse.Namespace) -> SparkSession:
    return get_spark_session("tallyshed", dict(arguments.conf))


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.to:
        df.write.parquet(arguments.to)
    else:
        df.show(arguments.show, truncate=60)


def _parse_options(func: Callable, pairs: KeyValuePairs) -> dict[str, object]:
    """Convert NAME=VALUE pairs to the types of a function's optional parameters."""
    parameters = inspect.signature(func).parameters.values()
    option_types = {
        p.name: p.annotation for p in parameters if p.default is not p.empty
    }
    options = {}
    for name, raw_value in pairs:
        if name not in option_types:
            raise UsageError(
                f"unknown option {name}; there are: {', '.join(option_types) or 'none'}"
            )
        allowed_types = typing.get_args(option_types[name]) or (option_types[name],)
        value_type = next(t for t in (str, bool, int, float) if t in allowed_types)
        try:
            options[name] = (
                {"true": True, "false": False}[raw_value]
                if value_type is bool
                else value_type(raw_value)
            )
        except (KeyError, ValueError):
            raise UsageError(
                f"option {name} takes a {value_type.__name__}, not {raw_value!r}"
            ) from None
    return options


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    kv_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument("--conf", help="a Spark setting", **kv_kwargs)
    output_parser = argparse.ArgumentParser(add_help=False, parents=[spark_parser])
    output_parser.add_argument(
        "--to", metavar="FOLDER", help="write all rows to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="else print so many rows"
    )

    parser = argparse.ArgumentParser(prog="tallyshed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "run", parents=[spark_parser], help="run whole jobs on delivered files"
    )
    run_parser.add_argument(
        "input", help="folder with book_files, song_files, product_files, car_files"
    )
    run_parser.add_argument("output", help="folder that gets one store per job")
    run_parser.add_argument(
        "--jobs", nargs="+", choices=JOBS, default=list(JOBS), help="default: all"
    )
    run_parser.add_argument(
        "--set", help="a job's option, as in songs_job.limit=10", **kv_kwargs
    )
    run_parser.add_argument(
        "--force", action="store_true", help="also run jobs that have finished"
    )
    flags = {
        "--append": "keep the stored songs, products and cars: add new files and apply new logs",
        "--delivered-names": "name the fields of reported rows as the delivered files do",
        "--arrays": "write every report as one JSON document",
    }
    for flag, help_text in flags.items():
        run_parser.add_argument(flag, action="store_true", help=help_text)
    run_parser.set_defaults(command=_run)

    adopt_parser = subparsers.add_parser(
        "adopt", parents=[spark_parser], help="start stores from existing tables"
    )
    adopt_parser.add_argument("data", help="folder of Parquet tables")
    adopt_parser.add_argument(
        "output", help="folder that `run --append` then keeps up to date"
    )
    adopt_parser.add_argument(
        "--jobs",
        nargs="+",
        choices=ADOPTIONS,
        default=list(ADOPTIONS),
        help="default: all",
    )
    adopt_parser.set_defaults(command=_adopt)

    documents_parser = subparsers.add_parser(
        "documents",
        parents=[spark_parser],
        help="publish the reports on existing tables as JSON",
    )
    documents_parser.add_argument("data", help="folder of Parquet tables")
    documents_parser.add_argument(
        "output", help="folder that gets the store `documents`"
    )
    documents_parser.set_defaults(command=_documents)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query the tables that jobs published"
    )
    sql_parser.add_argument("output", help="the output folder of an earlier run")
    sql_parser.add_argument("statement", help="Spark SQL")
    sql_parser.set_defaults(command=_sql)

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name")
    query_parser.add_argument("data", help="folder of Parquet tables")
    query_parser.add_argument("--set", help="an option of the query", **kv_kwargs)
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list
    )
    return parser
