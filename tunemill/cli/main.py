"""CLI entry point: parse arguments, run a command in a Spark session and return the exit code."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.errors import PySparkException

import tunemill
from tunemill.cli import analyses, batch, history, streams
from tunemill.session import build_session
from tunemill.sources.feed import Feed
from tunemill.streaming.runner import DRAIN, Schedule

log = logging.getLogger("tunemill")

COMMANDS = [*batch.COMMANDS, *history.COMMANDS, *streams.COMMANDS, *analyses.COMMANDS]


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading Spark session."""
    return list(inspect.signature(command).parameters.values())[1:]


def _add_feed_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "feed", help="kafka://servers/topic, or a folder of Parquet messages"
    )
    parser.add_argument(
        "--json-lines", action="store_true", help="the folder has published JSON"
    )
    parser.add_argument(
        "--start",
        choices=["earliest", "latest"],
        default=Feed.start,
        help="where a job without saved progress begins",
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most messages, or files, in one batch"
    )
    parser.add_argument(
        "--disorder-seconds",
        type=int,
        default=Feed.disorder_seconds,
        help="how far behind a later message one may come",
    )


def _add_schedule_arguments(
    parser: argparse.ArgumentParser, defaults: Schedule
) -> None:
    parser.add_argument("--drain", action="store_true", help="stop after catching up")
    parser.add_argument(
        "--flush-seconds",
        type=int,
        default=defaults.flush_seconds,
        help="time between batches",
    )
    parser.add_argument(
        "--attempts", type=int, help="give up after this many failed writes"
    )


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    arg_type = int if parameter.annotation is int else str
    if parameter.annotation is Feed:
        _add_feed_arguments(parser)
    elif parameter.annotation is Schedule:
        _add_schedule_arguments(parser, parameter.default)
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=arg_type)
    else:
        help_text = None if parameter.default is None else "default: %(default)s"
        parser.add_argument(
            option, type=arg_type, default=parameter.default, help=help_text
        )


def _get_argument_value(args: argparse.Namespace, parameter: inspect.Parameter):
    if parameter.annotation is Feed:
        options = args.start, args.batch_limit, args.disorder_seconds, args.json_lines
        return Feed(args.feed, *options)
    if parameter.annotation is Schedule:
        defaults = DRAIN if args.drain else parameter.default
        attempts = args.attempts or defaults.attempts
        return replace(defaults, flush_seconds=args.flush_seconds, attempts=attempts)
    return getattr(args, parameter.name)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(prog="tunemill", description=tunemill.__doc__)
    subparsers = parser.add_subparsers(
        dest="command_name", metavar="COMMAND", required=True
    )
    for command in COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success and 1 on failure; usage errors exit with 2."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        values = [
            _get_argument_value(args, parameter)
            for parameter in _get_command_parameters(args.command)
        ]
        args.command(build_session(f"tunemill {args.command_name}"), *values)
    except (OSError, ValueError, PySparkException) as error:
        log.error("%s failed: %s", args.command_name, error)
        return 1
    except KeyboardInterrupt:
        log.info("%s was interrupted", args.command_name)
        return 128 + signal.SIGINT
    return 0
