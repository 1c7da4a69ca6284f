"""Run the batch pipeline, the streaming pipeline or a single job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.folders import Folder
from tillhouse.plans.lakehouse.bronze import read_deliveries
from tillhouse.plans.lakehouse.chain import STAGES, LakehousePipeline, StageFailedError
from tillhouse.plans.lakehouse.gold import GOLD_TABLES, TOP_PRODUCTS
from tillhouse.registry import all_jobs
from tillhouse.schemas import RECEIVED_EVENTS
from tillhouse.session import DELTA_SETTINGS, build_session
from tillhouse.sources.csv_files import read_uniform_csv
from tillhouse.sources.datasets import stream_parquet
from tillhouse.sources.tables import Warehouse
from tillhouse.sources.topics import FolderTopic, KafkaTopic, StartPosition, Topic
from tillhouse.streaming.consumer import KpiConsumer, watch
from tillhouse.streaming.kpis import KPI_VIEWS
from tillhouse.streaming.messages import publish, relay
from tillhouse.streaming.runner import REFRESH_INTERVAL, StreamRunner
from tillhouse.streaming.windows import SLIDING_WINDOWS, Windowing

log = logging.getLogger(__name__)

_CSV_READERS = {
    "by-header": read_deliveries,
    "uniform": read_uniform_csv,
    "infer-types": partial(read_uniform_csv, infer_types=True),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.command(options)
    except StageFailedError as exc:
        log.error("the cause: %s", exc.__cause__)
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that can be run by name."""
    for name, job_fn in all_jobs().items():
        print(f"{name:34}{inspect.getdoc(job_fn).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run one job and print its first rows. If a warehouse is given, also write the result to it."""
    job_fn = all_jobs()[options.job]
    spark = _create_session(options)
    accepts_out_dir = "out_dir" in inspect.signature(job_fn).parameters
    result = job_fn(
        spark,
        options.data,
        **({"out_dir": options.warehouse} if accepts_out_dir else {}),
    )
    if options.warehouse:
        table = Warehouse(spark, options.warehouse).table(f"results/{options.job}")
        log.info("stored %d rows in %s", table.replace(result), table.location())
        result = table.read()
    result.show(options.rows, truncate=False)


def _run_lakehouse(options: argparse.Namespace) -> None:
    """Process CSV files through the bronze, silver and gold layers, and print the gold tables."""
    gold_tables = [
        replace(spec, top=spec.top and options.top, approximate=options.approximate)
        for spec in GOLD_TABLES
    ]
    pipeline = LakehousePipeline(
        options.input,
        _create_warehouse(options),
        _CSV_READERS[options.reader],
        gold_tables=gold_tables,
    )
    pipeline.run(options.stages)


def _publish(options: argparse.Namespace) -> None:
    """Publish stored till events to a topic as JSON messages."""
    events = (
        _create_session(options).read.schema(RECEIVED_EVENTS).parquet(options.events)
    )
    if options.limit is not None:
        events = events.orderBy("id_envio").limit(options.limit)
    publish(events, _create_topic(options))


def _relay_events(options: argparse.Namespace) -> None:
    """Stream till events to a topic as new files arrive."""
    runner = _create_stream_runner(options)
    events = stream_parquet(
        Folder(runner.warehouse.spark, options.events), RECEIVED_EVENTS
    )
    runner.supervise([relay(events, _create_topic(options), runner)])


def _consume_topic(options: argparse.Namespace) -> None:
    """Consume a topic and update the global, country and category KPI tables."""
    runner = _create_stream_runner(options)
    messages = _create_topic(options).subscribe(
        runner.warehouse, options.start, "consumidor"
    )
    KpiConsumer(runner, _create_windowing(options), options.tidy).run(
        messages, options.monitor
    )


def _watch_topic(options: argparse.Namespace) -> None:
    """Print the three streaming KPI tables for a topic without storing them."""
    runner = _create_stream_runner(options)
    messages = _create_topic(options).subscribe(runner.warehouse, options.start)
    runner.supervise(
        [
            watch(view, messages, runner, _create_windowing(options))
            for view in KPI_VIEWS
        ]
    )


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(settings=DELTA_SETTINGS if options.format == "delta" else None)


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_session(options), options.warehouse, options.format)


def _create_stream_runner(options: argparse.Namespace) -> StreamRunner:
    return StreamRunner(
        _create_warehouse(options), None if options.once else options.every
    )


def _create_windowing(options: argparse.Namespace) -> Windowing:
    return Windowing(options.window, options.slide, options.lateness)


def _create_topic(options: argparse.Namespace) -> Topic:
    return (
        KafkaTopic(options.brokers, options.topic)
        if options.brokers
        else FolderTopic(options.topic)
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_start_position(text: str) -> StartPosition:
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.set_defaults(warehouse=None, format="parquet", lateness=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler, option_groups in (
        ("lakehouse", _run_lakehouse, [_add_lakehouse_options, _add_storage_options]),
        (
            "publish",
            _publish,
            [_add_event_options, _add_topic_options, _add_limit_option],
        ),
        (
            "relay",
            _relay_events,
            [
                _add_event_options,
                _add_topic_options,
                _add_storage_options,
                _add_trigger_options,
            ],
        ),
        (
            "consume",
            _consume_topic,
            [
                _add_topic_options,
                _add_storage_options,
                _add_window_options,
                _add_consumer_options,
            ],
        ),
        ("watch", _watch_topic, [_add_topic_options, _add_window_options]),
        ("jobs", _list_jobs, []),
        ("run", _run_job, [_add_job_options]),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser.add_argument)
    return parser


def _add_storage_options(add: Callable) -> None:
    add("--warehouse", required=True, help="folder for tables, exports and checkpoints")
    add("--format", choices=("parquet", "orc", "delta"), default="parquet")


def _add_lakehouse_options(add: Callable) -> None:
    add("--input", required=True, help="CSV file, folder or pattern")
    add("--stages", nargs="+", choices=STAGES, default=STAGES)
    add(
        "--reader",
        choices=_CSV_READERS,
        default="by-header",
        help="the last two need equal headers",
    )
    add(
        "--top",
        type=int,
        default=TOP_PRODUCTS.top,
        help="how many best sellers to keep",
    )
    add("--approximate", action="store_true", help="estimate the distinct counts")


def _add_event_options(add: Callable) -> None:
    add("--events", required=True, help="Parquet file or folder of till sendings")


def _add_limit_option(add: Callable) -> None:
    add("--limit", type=int, help="publish only the first so many sendings")


def _add_topic_options(add: Callable) -> None:
    add(
        "--topic",
        required=True,
        help="a folder, or with --brokers the name of a Kafka topic",
    )
    add("--brokers", help="Kafka bootstrap servers")


def _add_trigger_options(add: Callable) -> None:
    add(
        "--every",
        type=_parse_seconds,
        default=REFRESH_INTERVAL,
        help="seconds between refreshes",
    )
    add("--once", action="store_true", help="take in what is waiting, then end")


def _add_window_options(add: Callable) -> None:
    _add_trigger_options(add)
    add(
        "--start",
        type=_parse_start_position,
        default="earliest",
        help="earliest, latest or an ISO instant",
    )
    add(
        "--window",
        type=_parse_seconds,
        default=SLIDING_WINDOWS.size,
        help="length of a window in seconds",
    )
    add(
        "--slide",
        type=_parse_seconds,
        default=SLIDING_WINDOWS.slide,
        help="seconds between window starts",
    )


def _add_consumer_options(add: Callable) -> None:
    add(
        "--lateness",
        type=_parse_seconds,
        help="close windows after so many seconds; by default never",
    )
    add(
        "--tidy",
        action="store_true",
        help="spell countries and categories as the gold tables do",
    )
    add(
        "--monitor",
        action="store_true",
        help="print the newest rows after each refresh",
    )


def _add_job_options(add: Callable) -> None:
    add("job", choices=all_jobs(), metavar="JOB", help="a name from the command 'jobs'")
    add("--data", required=True, help="folder with the input datasets")
    add("--warehouse", help="folder that keeps the job's tables and its result")
    add("--rows", type=int, default=20, help="how many rows to print")
