"""Command-line interface. Each job is a subcommand that takes its input and output locations as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from newsvet.cli import batch, streams
from newsvet.cli.queries import QUERIES, describe_queries
from newsvet.operators.exports import CONVERTERS
from newsvet.session import build_session
from newsvet.sources.channels import EARLIEST, LATEST, Position
from newsvet.streaming.runner import StreamOptions

OPTION_HELP = {
    "articles": "a ratings store, or a Parquet table of rated articles",
    "bulk": "folder of bulk files with the first contents of both stores",
    "cache": "folder of the rating cache, which saves repeated lookups",
    "classifier": "the output of train-classifier",
    "dashboard": "folder for the six panels, kept current after every batch",
    "data": "folder with one <name>.parquet for each input table",
    "endpoint": "URL of the claim search; the key is read from FACTCHECK_API_KEY",
    "exports": "Parquet table of export files: file_id, kind and body",
    "factchecks": "Parquet table of recorded replies, or the URL of the claim search",
    "folder": "folder of input files",
    "index": "the output of index-titles, or a kept index",
    "kept_index": "folder of a search index that follows the ratings store",
    "k": "number of hits per headline",
    "kind": "ratings, topics or mixed",
    "labeled": "Parquet table of articles with a label and a holdout flag",
    "language": "the language of the stop words",
    "lemmas": "text file with lines like 'make -> made makes making'",
    "model": "the output of backfill-topics; without it, every batch gets a model of its own",
    "name": "one of the queries below",
    "output": "folder for the results",
    "panel": "folder for a live table of rating shares",
    "ratings_start": "first start of the rating job, if it differs from --start",
    "rejects": "folder for the rows that are refused",
    "relay_start": "first start of the relay, if it differs from --start",
    "replies": "Parquet table of recorded fact-check replies",
    "requests": "kafka://<servers>/<topic>, or a folder of request messages",
    "results": "kafka://<servers>/<topic>, or a folder of result messages",
    "source": "kafka://<servers>/<topic>, or a folder of another sender's messages",
    "store": "folder of the ratings store",
    "submissions": "Parquet table of submitted headlines",
    "table": "folder of a table that a stream appends to",
    "topics": "folder of the topics store",
    "topics_start": "first start of the topic job, if it differs from --start",
    "words": "folder with stop_words.parquet and lemma_forms.parquet",
}

OPTION_CHOICES = {"kind": CONVERTERS, "name": QUERIES}


def _position(text: str) -> Position:
    return text if text in (EARLIEST, LATEST) else int(text)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress",
        required=True,
        help="the job's own folder; using it again resumes the job",
    )
    parser.add_argument(
        "--start",
        type=_position,
        default=EARLIEST,
        help="first start: earliest, latest or a seq",
    )
    parser.add_argument(
        "--interval",
        help="keep running, with a batch every '10 seconds'; else stop when drained",
    )
    parser.add_argument(
        "--console", action="store_true", help="print the first rows of every batch"
    )


def _add_command(subparsers: argparse._SubParsersAction, command: Callable) -> None:
    """Register a subcommand, deriving its options from the function's keyword parameters."""
    summary = inspect.getdoc(command)
    parser = subparsers.add_parser(
        command.__name__.replace("_", "-"), help=summary, description=summary
    )
    parser.set_defaults(command=command)
    if command is batch.query:
        parser.formatter_class, parser.epilog = (
            argparse.RawDescriptionHelpFormatter,
            describe_queries(),
        )
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        help_text = OPTION_HELP.get(name)
        if name == "options":
            _add_stream_options(parser)
        elif parameter.default is parameter.empty:
            choices = OPTION_CHOICES.get(name)
            parser.add_argument(
                flag,
                required=True,
                choices=choices,
                metavar=name.upper(),
                help=help_text,
            )
        else:
            arg_type = str if parameter.default is None else type(parameter.default)
            arg_type = _position if name.endswith("_start") else arg_type
            parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="newsvet", description="Headline fact-checking jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        _add_command(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command in streams.COMMANDS:
        args["options"] = StreamOptions(
            *map(args.pop, ("progress", "start", "interval", "console"))
        )
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("newsvet").setLevel(logging.INFO)
    command(build_session(f"newsvet {command.__name__}"), **args)
