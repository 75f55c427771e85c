"""Command-line interface: run a job or stream into a warehouse, or query a data directory."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from dockstats.catalog import discover_queries
from dockstats.days import Days, day_range
from dockstats.jobs import JOBS, STREAMS, Jobs
from dockstats.plans.pipeline.archive import ControlTotalsError
from dockstats.plans.pipeline.staging import MissingSnapshotsError
from dockstats.session import STREAM_SETTINGS, build_session, apply_default_settings
from dockstats.sources.snapshots import PARTITION_GRAINS
from dockstats.sources.tables import Namespace, SchemaMismatchError, Warehouse
from dockstats.streaming.runs import (
    POLL_INTERVAL,
    OutOfOrderError,
    StreamRun,
    await_all,
)

_USER_FACING_ERRORS = (
    ControlTotalsError,
    MissingSnapshotsError,
    OutOfOrderError,
    SchemaMismatchError,
)

# Maps a parameter's type annotation to the `add_argument` settings that parse its option.
_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
}

_OPTION_DETAILS = {
    "as_of": {"help": "the wall-clock time that ages are measured at"},
    "count": {"help": "how many stations a ranking holds"},
    "cutoff": {"help": "the first day that counts as after the change"},
    "feed_id": {"help": "the network that the files belong to"},
    "grain": {
        "choices": PARTITION_GRAINS,
        "help": "what one folder holds in a new raw store",
    },
    "json_files": {
        "help": "documents lie in feed_id=<id>/<yyyyMMddTHHmmss>.json files"
    },
    "name": {"help": "the name under which progress is recorded"},
    "shards": {"help": "how many tasks share the rows of one station id"},
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dockstats").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except _USER_FACING_ERRORS as error:
        raise SystemExit(f"dockstats: {error}") from error


def _list_queries(_: Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:<32}{_get_doc_summary(query)}")


def _run_query(options: Namespace) -> None:
    result = options.function(build_session(), options.data, **_build_kwargs(options))
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _run_job(options: Namespace) -> None:
    spark = build_session()
    root = options.warehouse
    database = options.database
    warehouse = Namespace(spark, database, root) if database else Warehouse(spark, root)
    options.function(Jobs(options.data, warehouse), **_build_kwargs(options))


def _run_stream(options: Namespace) -> None:
    run = StreamRun(
        Warehouse(
            apply_default_settings(build_session(), STREAM_SETTINGS), options.warehouse
        ),
        options.checkpoint,
        every=None if options.once else options.every,
        max_files=options.max_files,
        json_files=options.json_files,
        state_partitions=options.state_partitions,
    )
    await_all(options.stream.start(options.data, run, **_build_kwargs(options)))


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_optional_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters with defaults, except `feed`, which the stream name determines."""
    parameters = inspect.signature(function).parameters.values()
    return [p for p in parameters if p.default is not p.empty and p.name != "feed"]


def _add_options(parser: ArgumentParser, function: Callable) -> None:
    """Add a CLI option for each optional parameter. `Days` maps to --date and --until."""
    parser.set_defaults(function=function)
    for parameter in _get_optional_parameters(function):
        if parameter.annotation == Days:
            parser.add_argument(
                "--date", type=date.fromisoformat, help="default: all days"
            )
            parser.add_argument(
                "--until", type=date.fromisoformat, help="the last day of a range"
            )
            continue
        flag = (
            "--date"
            if parameter.name == "day"
            else f"--{parameter.name.replace('_', '-')}"
        )
        kwargs = _OPTION_TYPES[parameter.annotation] | _OPTION_DETAILS.get(
            parameter.name, {}
        )
        parser.add_argument(
            flag, dest=parameter.name, default=parameter.default, **kwargs
        )


def _build_kwargs(options: Namespace) -> dict[str, object]:
    return {
        parameter.name: (
            _parse_days(options)
            if parameter.annotation == Days
            else getattr(options, parameter.name)
        )
        for parameter in _get_optional_parameters(options.function)
    }


def _parse_days(options: Namespace) -> Days:
    if options.until and not (options.date and options.date <= options.until):
        raise SystemExit("dockstats: --until needs a --date that is no later")
    return (
        day_range(options.date, options.until or options.date) if options.date else None
    )


def _build_parser() -> ArgumentParser:
    input_args = ArgumentParser(add_help=False)
    input_args.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    io_args = ArgumentParser(add_help=False, parents=[input_args])
    io_args.add_argument(
        "--warehouse", required=True, help="folder that holds the output tables"
    )

    parser = ArgumentParser(prog="dockstats", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the queries").set_defaults(run=_list_queries)

    query_parser = commands.add_parser("query", help="show or save a query's result")
    queries = query_parser.add_subparsers(required=True, metavar="name")
    for name, function in sorted(discover_queries().items()):
        command = queries.add_parser(
            name, parents=[input_args], help=_get_doc_summary(function)
        )
        command.add_argument(
            "--output", help="new folder to save the result in, as Parquet"
        )
        command.set_defaults(run=_run_query)
        _add_options(command, function)

    job_parser = commands.add_parser("job", help="run a batch job")
    jobs = job_parser.add_subparsers(required=True, metavar="name")
    for name, function in JOBS.items():
        command = jobs.add_parser(
            name, parents=[io_args], help=_get_doc_summary(function)
        )
        command.add_argument(
            "--database", help="catalog database that has, or gets, the tables"
        )
        command.set_defaults(run=_run_job)
        _add_options(command, function)

    stream_args = ArgumentParser(add_help=False, parents=[io_args])
    stream_args.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    stream_args.add_argument(
        "--every", default=POLL_INTERVAL, help="interval between batches"
    )
    stream_args.add_argument(
        "--once", action="store_true", help="stop after what has arrived"
    )
    stream_args.add_argument(
        "--max-files", type=int, help="most landed files in one batch"
    )
    stream_args.add_argument(
        "--state-partitions", type=int, help="how many tasks share a new state"
    )
    stream_args.add_argument(
        "--json-files", action="store_true", **_OPTION_DETAILS["json_files"]
    )
    streams = commands.add_parser("stream", help="run a stream").add_subparsers(
        required=True
    )
    for name, stream in STREAMS.items():
        command = streams.add_parser(name, parents=[stream_args])
        command.set_defaults(run=_run_stream, stream=stream)
        _add_options(command, stream.start_on_paths)
    return parser
