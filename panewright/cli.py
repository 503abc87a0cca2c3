"""Run any job as a Spark application, locally or through `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panewright.plans.catalog import JOBS
from panewright.session import build_session
from panewright.sources.tables import Connector
from panewright.storage import resolve_output_folder
from panewright.streaming.job import has_open_windows
from panewright.streaming.options import Mode, RunOptions
from panewright.streaming.sinks import connector, console, read_published_messages


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in `argv`. Exit before starting Spark if the arguments are invalid."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if not (arguments.source or getattr(arguments, "source_format", None)):
        parser.error("name the input with --source or --source-format")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panewright").setLevel(logging.INFO)
    with build_session(f"panewright {arguments.job}", dict(arguments.conf)) as spark:
        run(spark, arguments)


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job from parsed arguments. Batch reports are written to `<output>/results`."""
    job = JOBS[arguments.job]
    parameters = {name: getattr(arguments, name) for name in _get_tunable_params(job)}
    output = resolve_output_folder(spark, arguments.output)
    if defaults := _get_default_options(job):
        if arguments.mode is None and has_open_windows(output):
            raise SystemExit(
                "this job has open windows, which a drain would close: name a --mode"
            )
        job(
            spark,
            arguments.source,
            _build_run_options(arguments, defaults),
            **parameters,
        )
    else:
        report_df = job(spark, arguments.source, **parameters)
        report_df.write.parquet((output / "results").uri)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(prog="panewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--source", default="", help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for results and checkpoints"
        )
        _add_key_value_option(subparser, "--conf", "KEY=VALUE", "a Spark setting")
        if defaults := _get_default_options(job):
            _add_run_options(subparser, defaults)
        for parameter, default in _get_tunable_params(job).items():
            is_multi_value = isinstance(default, tuple)
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}",
                type=type(default[0] if is_multi_value else default),
                nargs="+" if is_multi_value else None,
                default=default,
                help="default: %(default)s",
            )
    return parser


def weapon_score_cluster_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run `weapon_session_score` from CLI arguments, as on a cluster, and return its messages."""
    output_dir = resolve_output_folder(spark, output)
    argv = ["weapon_session_score", "--source", data_dir, "--output", output_dir.uri]
    run(spark, build_parser().parse_args(argv))
    return read_published_messages(output_dir).toDF("message")


def _get_default_options(job: Callable[..., DataFrame]) -> RunOptions | None:
    parameter = inspect.signature(job).parameters.get("options")
    return parameter and parameter.default


def _get_tunable_params(job: Callable[..., DataFrame]) -> dict[str, int | str | tuple]:
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if isinstance(p.default, (int, str, tuple))
    }


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, metavar: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag, type=pair, action="append", default=[], metavar=metavar, help=help_text
    )


def _add_run_options(parser: argparse.ArgumentParser, defaults: RunOptions) -> None:
    _add_key_value_option(
        parser, "--table", "NAME=PATH", "read this table from another file or folder"
    )
    add = parser.add_argument
    add(
        "--source-format",
        metavar="FORMAT",
        help="read the feed through a Spark connector",
    )
    _add_key_value_option(
        parser, "--source-option", "KEY=VALUE", "an option of that connector"
    )
    add("--mode", type=Mode, choices=list(Mode), help=f"default: {defaults.mode}")
    add("--strict", action="store_true", help="fail at a malformed line")
    add(
        "--max-disorder",
        type=int,
        help="seconds to wait for messages that are out of order",
    )
    add("--files-per-batch", type=int, help="most files per micro-batch")
    add(
        "--poll-seconds",
        type=int,
        default=defaults.poll_seconds,
        help="pace of a live job",
    )
    add(
        "--heartbeat",
        action=argparse.BooleanOptionalAction,
        help="keep time while idle",
    )
    add("--quiet", action="store_true", help="do not show published messages")
    add(
        "--forward",
        metavar="FORMAT",
        help="send messages to a Spark connector, not the console",
    )
    _add_key_value_option(
        parser, "--forward-option", "KEY=VALUE", "an option of that connector"
    )


def _build_run_options(
    arguments: argparse.Namespace, defaults: RunOptions
) -> RunOptions:
    if arguments.forward:
        second_sink = connector(arguments.forward, dict(arguments.forward_option))
    else:
        second_sink = None if arguments.quiet else console
    source_format = arguments.source_format
    return RunOptions(
        output=arguments.output,
        mode=arguments.mode or defaults.mode,
        sources=dict(arguments.table),
        connector=source_format
        and Connector(source_format, dict(arguments.source_option)),
        strict=arguments.strict,
        max_disorder=arguments.max_disorder,
        files_per_batch=arguments.files_per_batch,
        poll_seconds=arguments.poll_seconds,
        heartbeat=arguments.heartbeat,
        second_sink=second_sink,
    )
