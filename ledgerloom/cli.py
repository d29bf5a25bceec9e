"""The command line: run the whole workflow from raw CSV files, a single query over Parquet tables, or a stream."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.analytics import queries as analytics
from ledgerloom.datasets import queries as datasets
from ledgerloom.facts import queries as facts
from ledgerloom.forecasting import queries as forecasting
from ledgerloom.forecasting.tuning import DEFAULT_SEARCH, Search
from ledgerloom.models import queries as models
from ledgerloom.plans import export, forecast, prescriptive, questions, review
from ledgerloom.plans.stages import Workflow
from ledgerloom.quality import queries as quality
from ledgerloom.quality.payments import audit_payments
from ledgerloom.session import build_session
from ledgerloom.settings import TIMELINE, Timeline
from ledgerloom.sources.catalog import Catalog
from ledgerloom.sources.outputs import OutputFolder
from ledgerloom.sources.single_store import read_single_store
from ledgerloom.streaming.daily_sales import DailySalesStream
from ledgerloom.streaming.fulfilment import FulfilmentStream
from ledgerloom.streaming.job import StreamJob, read_parquet_stream
from ledgerloom.streaming.quarantine import LineQuarantineStream
from ledgerloom.streaming.running_totals import (
    CustomerActivityStream,
    LatestStockStream,
)

_QUERY_MODULES = (quality, facts, analytics, datasets, models, forecasting)
_JOB_MODULES = (questions, review, prescriptive, export, forecast)

# Each job factory takes a catalog of streaming sources, a catalog of static tables and the job's output directory.
_STREAMS: dict[str, Callable[[Catalog, Catalog, str], StreamJob]] = {
    "daily_sales": lambda streams, tables, output_dir: DailySalesStream(
        streams["order_items"], tables, output_dir
    ),
    "line_quarantine": lambda streams, tables, output_dir: LineQuarantineStream(
        streams["order_items"], tables, output_dir
    ),
    "fulfilment": lambda streams, _, output_dir: FulfilmentStream(
        streams["shop_orders"], streams["shipments"], output_dir
    ),
    "customer_activity": lambda streams, _, output_dir: CustomerActivityStream(
        streams["shop_orders"], output_dir
    ),
    "latest_stock": lambda streams, _, output_dir: LatestStockStream(
        streams["inventory"], output_dir
    ),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query and job functions whose first parameters are `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES + _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _list_queries(_: argparse.Namespace) -> None:
    for name, function in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    query = discover_queries()[arguments.name]
    writes_outputs = "output_dir" in inspect.signature(query).parameters
    result = query(
        spark,
        arguments.data_dir,
        **({"output_dir": arguments.output} if writes_outputs else {}),
    )
    if arguments.output:
        result = OutputFolder(spark, arguments.output).write(
            f"{arguments.name}_result", result
        )
    result.show(arguments.show, truncate=False)


def _run_workflow(arguments: argparse.Namespace) -> None:
    search = Search(
        n_trials=arguments.trials,
        max_trees=arguments.max_trees,
        final_trees=arguments.final_trees,
    )
    timeline = Timeline(**{name: getattr(arguments, name) for name in asdict(TIMELINE)})
    workflow = Workflow(
        build_session(arguments.master),
        arguments.input_dir,
        arguments.output_dir,
        search,
        timeline,
    )
    workflow.run().show(truncate=False)


def _run_stream(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    landing_dir = arguments.landing_dir
    streams = Catalog(
        spark,
        lambda name: read_parquet_stream(
            spark, f"{landing_dir}/{name}", name, arguments.files_per_batch
        ),
    )
    job = _STREAMS[arguments.name](
        streams, Catalog.from_parquet(spark, arguments.data_dir), arguments.output_dir
    )
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()
    else:
        job.catch_up().show(truncate=False)


def _import_single_store(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    output = OutputFolder(spark, arguments.output_dir)
    audit_payments(spark, arguments.input_dir, output).show()
    load_result = read_single_store(spark, arguments.input_dir)
    output.subfolder("csv").export_all(
        output.subfolder("parquet").write_all(load_result.tables)
    )
    output.subfolder("rejected").write_all(
        {name: load_result.rejected(name) for name in load_result.records}
    )
    load_result.report().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or else local",
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )

    query_parser = subparsers.add_parser("query", help="run one query")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="the folder with <table>.parquet")
    query_parser.add_argument(
        "--output", help="a folder for the result and whatever else the query writes"
    )
    query_parser.add_argument(
        "--show", type=int, default=20, help="the number of rows to print"
    )
    query_parser.set_defaults(run=_run_query)

    workflow_parser = subparsers.add_parser(
        "workflow", help="run or resume all four stages"
    )
    workflow_parser.add_argument("input_dir", help="the folder with <table>.csv")
    workflow_parser.add_argument("output_dir")
    workflow_parser.add_argument(
        "--trials",
        type=int,
        default=DEFAULT_SEARCH.n_trials,
        help="boosting settings to try",
    )
    workflow_parser.add_argument(
        "--max-trees",
        type=int,
        default=DEFAULT_SEARCH.max_trees,
        help="trees per trial, at most",
    )
    workflow_parser.add_argument(
        "--final-trees",
        type=int,
        default=DEFAULT_SEARCH.final_trees,
        help="per model, at least",
    )
    for name, default in asdict(TIMELINE).items():
        arg_type = date.fromisoformat if isinstance(default, date) else int
        workflow_parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            default=default,
            help="default: %(default)s",
        )
    workflow_parser.set_defaults(run=_run_workflow)

    stream_parser = subparsers.add_parser(
        "stream", help="start or resume a job that keeps a table current"
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "landing_dir", help="the folder in whose <table>/ new Parquet files arrive"
    )
    stream_parser.add_argument(
        "data_dir",
        help="the folder with <table>.parquet, in which arriving lines are looked up",
    )
    stream_parser.add_argument(
        "output_dir", help="gets the job's tables and its checkpoint"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; by default catch up once",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="by default all that have arrived"
    )
    stream_parser.set_defaults(run=_run_stream)

    import_parser = subparsers.add_parser(
        "import", help="convert the exports of a single store to the declared tables"
    )
    import_parser.add_argument(
        "input_dir",
        help="the folder with orders.csv, payments.csv, sales.csv and so on",
    )
    import_parser.add_argument(
        "output_dir",
        help="gets parquet/ for queries, csv/ for the workflow, and rejected/",
    )
    import_parser.set_defaults(run=_import_single_store)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)
