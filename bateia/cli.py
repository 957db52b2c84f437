"""CLI for loading a warehouse from its landing zone, running jobs and querying the results."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bateia.errors import BateiaError
from bateia.jobs import JOBS, Job
from bateia.layers.model import open_model
from bateia.layers.view import VIEW_NAME, VIEW_TABLES
from bateia.plans.ingest import SourceError, ingest_landing_zone, undeclared_values
from bateia.plans.refresh import (
    SOURCE_REPORT_TABLE,
    full_refresh,
    refresh_required_sources,
)
from bateia.plans.update import incremental_refresh
from bateia.plans.views import publish_master_view
from bateia.quality.landing import check_landing_zone
from bateia.session import build_session
from bateia.settings import Settings, read_settings
from bateia.sources.feeds import ARCHIVED_FEEDS, LANDED_FEEDS, Feeds, with_patterns
from bateia.storage.warehouse import LayerNames, Warehouse
from bateia.streaming.batches import StreamOptions
from bateia.streaming.ingest import stream_feed

# Parsers for `--set` values, keyed by the job parameter's type annotation.
_PARAMETER_PARSERS: Mapping[object, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    date: date.fromisoformat,
    Sequence[date]: lambda text: [
        date.fromisoformat(day) for day in text.split(",") if day
    ],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster settings come from spark-submit or spark-defaults.conf."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bateia").setLevel(logging.INFO)
    try:
        args = _build_parser().parse_args(argv)
        result = args.action(args)
    except BateiaError as error:
        raise SystemExit(str(error)) from error
    if result is not None:
        _output_result(result, args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _get_spark_session(),
        args.warehouse,
        LayerNames(args.raw, args.refined, args.gold),
        args.format,
    )


def _resolve_landed_feeds(args: argparse.Namespace) -> Feeds:
    options = {"file_times": args.file_times, "unfinished": args.settings.unfinished}
    return with_patterns(
        {name: replace(feed, **options) for name, feed in LANDED_FEEDS.items()},
        args.settings.files,
    )


def _list_jobs(args: argparse.Namespace) -> None:
    if args.job:
        print(inspect.getdoc(JOBS[args.job]))
        for name, parameter in _get_configurable_parameters(JOBS[args.job]).items():
            values = (
                parameter.default
                if isinstance(parameter.default, tuple)
                else [parameter.default]
            )
            print(f"  --set {name}={','.join(map(str, values))}")
        return
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _list_unused(args: argparse.Namespace) -> None:
    for path in _build_warehouse(args).unused_paths():
        print(path)


def _check(args: argparse.Namespace) -> DataFrame:
    return check_landing_zone(
        _get_spark_session(), args.landing, _resolve_landed_feeds(args)
    )


def _refresh(args: argparse.Namespace) -> DataFrame:
    feeds = ARCHIVED_FEEDS if args.archive else _resolve_landed_feeds(args)
    gate = args.settings.gate if args.gate else ()
    options = {
        "allow_empty": args.allow_empty,
        "allow_incomplete": args.allow_incomplete,
    }
    return full_refresh(
        args.landing,
        _build_warehouse(args),
        feeds,
        args.settings.rules,
        args.run_id,
        gate,
        **options,
    )


def _require(args: argparse.Namespace) -> DataFrame:
    warehouse = _build_warehouse(args)
    report = refresh_required_sources(
        args.landing, warehouse, _resolve_landed_feeds(args), args.settings.rules
    )
    if warehouse.raw.table(SOURCE_REPORT_TABLE).progress()["failed"]:
        _output_result(report, args)
        raise SourceError(
            "some sources were refused, so the later layers were not built"
        )
    return report


def _update(args: argparse.Namespace) -> DataFrame:
    return incremental_refresh(
        args.landing,
        _build_warehouse(args),
        _resolve_landed_feeds(args),
        args.settings.rules,
    )


def _list_undeclared(args: argparse.Namespace) -> DataFrame:
    return undeclared_values(_build_warehouse(args))


def _ingest(args: argparse.Namespace) -> DataFrame:
    return ingest_landing_zone(
        args.landing,
        _build_warehouse(args),
        _resolve_landed_feeds(args),
        args.allow_empty,
    )


def _build_stream_options(args: argparse.Namespace) -> StreamOptions:
    return StreamOptions(args.every, args.files_per_batch, args.settings.rules)


def _watch(args: argparse.Namespace) -> DataFrame:
    return stream_feed(
        args.landing,
        _build_warehouse(args),
        args.feed,
        _build_stream_options(args),
        _resolve_landed_feeds(args),
    )


def _query(args: argparse.Namespace) -> DataFrame:
    spark = _get_spark_session()
    warehouse = _build_warehouse(args)
    warehouse.register()
    has_star_schema = set(VIEW_TABLES) <= set(warehouse.gold.table_names())
    if has_star_schema and not warehouse.gold.is_registered(VIEW_NAME):
        publish_master_view(
            open_model(spark, warehouse, args.settings.rules), warehouse
        )
    return spark.sql(args.statement)


def _run_job(args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    is_stream = "options" in job_params
    if not args.extracts and (is_stream or not args.warehouse):
        raise SystemExit(
            f"{args.job} needs {'--extracts' if is_stream else '--extracts or --warehouse'} to read from"
        )
    overrides = _parse_parameters(job, args.set)

    spark = _get_spark_session()
    warehouse = _build_warehouse(args) if args.warehouse else None
    source = (
        args.extracts
        if is_stream
        else open_model(spark, args.extracts or warehouse, args.settings.rules)
    )
    kwargs = {
        "warehouse": warehouse,
        "options": _build_stream_options(args),
        "rules": args.settings.gate,
    }
    return job(
        spark,
        source,
        **{name: value for name, value in kwargs.items() if name in job_params},
        **overrides,
    )


def _get_configurable_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter
        for parameter in parameters
        if parameter.annotation in _PARAMETER_PARSERS
        and parameter.default is not parameter.empty
    }


def _parse_parameters(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse each `name=value` assignment using the type of the matching job parameter."""
    parameters = _get_configurable_parameters(job)
    values = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in parameters:
            raise SystemExit(
                f"{job.__name__} has no setting {name!r}; it has: {', '.join(parameters) or 'none'}"
            )
        try:
            values[name] = _PARAMETER_PARSERS[parameters[name].annotation](text)
        except (KeyError, ValueError):
            raise SystemExit(f"{text!r} is no valid value for {name}") from None
    return values


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bateia", description="A layered sales warehouse on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(action=action, file_times=False)
        return command

    check = add_command(
        "check", _check, "look for changed columns and resent files in a landing zone"
    )
    refresh = add_command("refresh", _refresh, "rebuild all layers from a landing zone")
    require = add_command(
        "require",
        _require,
        "load the complete feeds, and rebuild the layers only if all are",
    )
    update = add_command(
        "update",
        _update,
        "carry newly landed files through all layers, without a rebuild",
    )
    ingest = add_command(
        "ingest",
        _ingest,
        "load a landing zone into the raw layer and report on each file",
    )
    watch = add_command("watch", _watch, "append a feed's new files to its raw table")
    run = add_command("run", _run_job, "run one job")
    sql = add_command(
        "sql", _query, "run a SQL query on the warehouse's tables and reporting view"
    )
    jobs = add_command(
        "jobs", _list_jobs, "list the jobs that `run` takes, or describe one"
    )
    undeclared = add_command(
        "undeclared",
        _list_undeclared,
        "list the raw values that lie outside declared columns",
    )
    unused = add_command(
        "unused", _list_unused, "list the folders that no table needs any more"
    )

    jobs.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    for command in (check, refresh, require, update, ingest, watch):
        command.add_argument(
            "landing",
            help="folder with one subfolder per feed, or the files that the settings name",
        )
    for command in (refresh, require, ingest):
        command.add_argument(
            "--file-times",
            action="store_true",
            help="date rows by their file, not by this load",
        )
    for command in (refresh, ingest):
        command.add_argument(
            "--allow-empty",
            action="store_true",
            help="let a feed without files empty its table",
        )
    refresh.add_argument(
        "--allow-incomplete",
        action="store_true",
        help="load columns that text files lack as null",
    )
    refresh.add_argument(
        "--archive",
        action="store_true",
        help="the files carry their original load times",
    )
    refresh.add_argument(
        "--run-id", help="repeat a stopped run's id to skip what it has finished"
    )
    refresh.add_argument(
        "--gate",
        action="store_true",
        help="stop before the gold layer if a gate rule fails",
    )
    watch.add_argument("feed", choices=LANDED_FEEDS)
    sql.add_argument("statement")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "--extracts", help="read raw tables from this folder of Parquet extracts"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    for command in (watch, run):
        command.add_argument(
            "--every",
            help="keep a stream running, looking for files this often, as '5 minutes'",
        )
        command.add_argument(
            "--files-per-batch",
            type=int,
            default=StreamOptions.files_per_batch,
            metavar="FILES",
        )
    for command in (
        check,
        refresh,
        require,
        update,
        ingest,
        watch,
        run,
        sql,
        undeclared,
    ):
        command.add_argument(
            "--settings",
            type=read_settings,
            default=Settings(),
            help="TOML file of settings",
        )
        command.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        command.add_argument(
            "--show", type=int, default=30, metavar="ROWS", help="how many rows to show"
        )
    for command in (
        refresh,
        require,
        update,
        ingest,
        watch,
        run,
        sql,
        undeclared,
        unused,
    ):
        command.add_argument(
            "--warehouse", required=command is not run, help="the warehouse's folder"
        )
        command.add_argument(
            "--format", default="parquet", help="file format of its tables"
        )
        for layer in fields(LayerNames):
            command.add_argument(
                f"--{layer.name}",
                default=layer.default,
                metavar="SCHEMA",
                help="the layer's name",
            )
    return parser
