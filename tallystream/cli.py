"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallystream.jobs import deliveries, events, transactions
from tallystream.jobs.timing import timed
from tallystream.models import disputes, expected_amount, segments
from tallystream.queries import catalog
from tallystream.session import get_spark_session
from tallystream.sources.feeds import Feed
from tallystream.sources.folders import require_no_path_overlap
from tallystream.sources.tables import overwrite_table
from tallystream.streaming import (
    activity,
    consumer,
    plain_text,
    producer,
    replays,
    windows,
)
from tallystream.streaming import transactions as live_transactions
from tallystream.streaming.job import RunUntil

Job = Callable[..., DataFrame]


@timed
def run_query(spark: SparkSession, name: str, tables: str, output: str) -> DataFrame:
    """Run a named query against a directory of the standard tables and write the result as Parquet."""
    queries = catalog()
    if name not in queries:
        raise ValueError(
            f"no query is named {name}; choose from {', '.join(sorted(queries))}"
        )
    require_no_path_overlap(spark, output, tables)
    return overwrite_table(queries[name](spark, tables), output)


JOBS: dict[str, Job] = {
    "features": transactions.build_features,
    "summary": transactions.build_summary,
    "validate": transactions.validate,
    "rechunk": transactions.rechunk,
    "convert-nanos": transactions.convert_nanos,
    "generate-transactions": transactions.generate_transactions,
    "refresh-features": deliveries.refresh_features,
    "refresh-daily-summary": deliveries.refresh_daily_summary,
    "refresh-user-snapshot": deliveries.refresh_user_snapshot,
    "serve-features": live_transactions.serve_features,
    "live-summary": live_transactions.live_category_summary,
    "generate-events": events.generate_events,
    "produce": producer.produce_events,
    "export-events": events.export_events,
    "quarantine-lines": events.quarantine_lines,
    "salvage-lines": events.salvage_lines,
    "backfill-windows": events.backfill_windows,
    "summarise-latency": events.summarise_latency,
    "consume": consumer.stream_metrics,
    "consume-strict": consumer.strict_consume,
    "consume-tumbling": windows.tumbling_metrics,
    "consume-text": plain_text.consume_text,
    "consume-live": plain_text.live_clock_metrics,
    "consume-once": replays.exactly_once_totals,
    "ingest": consumer.ingest,
    "drain": consumer.drain_backlog,
    "report": windows.window_report,
    "sliding-metrics": windows.sliding_metrics,
    "event-time-metrics": windows.event_time_metrics,
    "estimate-percentiles": activity.estimated_percentiles,
    "sessions": activity.activity_sessions,
    "throughput": activity.throughput_against_target,
    "running-volumes": activity.running_volumes,
    "corrected-totals": activity.corrected_totals,
    "drop-replays": replays.drop_replays,
    "alert-undelivered": replays.undelivered_alerts,
    "segment-users": segments.segment_users,
    "train-disputes": disputes.train_dispute_model,
    "predict-amounts": expected_amount.predict_amounts,
    "query": run_query,
}

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
    datetime: {"type": datetime.fromisoformat},
    Feed: {"metavar": "FOLDER"},
    RunUntil: {
        "type": RunUntil,
        "metavar": "|".join(choice.value for choice in RunUntil),
    },
}


def build_parser(
    jobs: Mapping[str, Job], program: str, program_description: str
) -> argparse.ArgumentParser:
    """Build an argument parser whose options are derived from the signatures of ``jobs``."""
    parser = argparse.ArgumentParser(prog=program, description=program_description)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[1]; by default spark-submit decides",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=job)
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter),
            )
        if any(parameter.annotation is Feed for parameter in _get_job_parameters(job)):
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="default: as many as hold 8 MB per core",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. The process exits with a non-zero status on failure."""
    run(
        build_parser(
            JOBS, "tallystream", "Transaction features and stream metrics."
        ).parse_args(argv)
    )


def run(args: argparse.Namespace) -> None:
    """Run the job selected in ``args``, as parsed by a parser from ``build_parser``."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallystream").setLevel(logging.INFO)

    job, job_kwargs = args.function, {}
    for parameter in _get_job_parameters(job):
        value = getattr(args, parameter.name)
        job_kwargs[parameter.name] = (
            Feed(value, args.files_per_batch) if parameter.annotation is Feed else value
        )
    result = job(get_spark_session(args.master), **job_kwargs)
    if args.show:
        result.show(args.show, truncate=False)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
    default = parameter.default
    if default is inspect.Parameter.empty:
        return {**kwargs, "required": True}
    return {
        **kwargs,
        "default": default,
        "help": f"default: {default.value if isinstance(default, RunUntil) else default}",
    }
