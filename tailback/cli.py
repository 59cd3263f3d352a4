"""Command-line interface for all jobs: ``python -m tailback JOB --source FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tailback.plans import (
    alerts,
    analyser,
    history,
    incidents,
    incremental,
    learning,
    lookups,
    topics,
    traffic,
)
from tailback.session import build_session
from tailback.streaming import analyser as live_analyser
from tailback.streaming import archive as live_archive
from tailback.streaming import topics as live_topics
from tailback.streaming.run import MODES, Schedule

_JOB_MODULES = (
    topics,
    analyser,
    incidents,
    alerts,
    incremental,
    history,
    lookups,
    traffic,
    learning,
    live_topics,
    live_analyser,
    live_archive,
)

_OPTION_HELP = {
    "source": "folder of the input tables",
    "target": "folder for the job's tables and checkpoints",
    "interval": "length of a batch in seconds",
    "distance": "how many segments behind an incident a commuter is affected",
    "lateness": "seconds by which a row's time may differ from its arrival",
    "grace": "seconds for which a batch waits for a feed that lags",
    "queue": "location of the queue, if it is not in the source",
    "store": "location of the counter store or of an analyser's state, if it is not in the source",
    "history": "location of the history table, if it is not in its usual place",
    "log": "location of the event log, if it is not in its usual place",
    "requests": "location of the requests, if they are not in the source",
    "state": "location of the route state, if it is not in the target",
    "warehouse": "warehouse table, as jdbc:...#table",
    "mode": f"when to stop: {', '.join(MODES)}",
    "trigger_seconds": "seconds between triggers when following",
    "trigger_bytes": "most that a trigger takes of each input (default: 32 MB a core)",
    "recent_steps": "latest parts and versions of a table that are not merged or deleted; 0 keeps all",
    "keep_hours": "hours for which a finished batch can be corrected (default: for ever)",
    "cutoff": "first day whose records have not been consumed",
    "since": "first day to take",
    "split": "first day of the later part of the data",
    "until": "first day to leave out",
    "start": "first training day",
    "training_days": "days to learn from",
    "forecast_days": "days to forecast",
    "places": "length of each ranking",
    "segments": "how many segments apart two reports of one incident can be",
    "seconds": "how many seconds apart two reports of one incident can be",
    "lifetime": "seconds for which a commuter's last position is trusted",
    "gap": "seconds without a ping that end a trip",
    "share": "share of all pings that makes a sender heavy",
    "clusters": "number of kinds of road",
    "min_pings": "pings that a road needs to have a profile",
    "state_partitions": "partitions of the streaming state, fixed by a target's first run",
    "overdue": "seconds after which an open incident is overdue",
    "minutes": "length of the sliding window",
    "tokenizers": "folder of the vocabulary files (default: $TOKENIZER_DIR)",
}
_OPTION_TYPES = {"int": int, "float": float, "date": date.fromisoformat}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tailback", description="Road-incident analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="new folder to write the result to, instead of printing its first rows",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    if "mode" in options:
        options["schedule"] = Schedule(
            *[options.pop(field.name) for field in fields(Schedule)]
        )
    result_df = discover_jobs(modules)[job_name](
        build_session(f"tailback {job_name}"), **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=80)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if isinstance(parameter.default, Schedule):
        for schedule_parameter in inspect.signature(Schedule).parameters.values():
            _add_option(parser, schedule_parameter)
        return
    help_text = _OPTION_HELP[parameter.name]
    if parameter.default not in (None, parameter.empty):
        help_text += " (default: %(default)s)"
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        type=_OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"), str),
        required=parameter.default is parameter.empty,
        default=parameter.default,
        help=help_text,
    )
