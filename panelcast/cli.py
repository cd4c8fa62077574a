"""The command line: `panelcast <job> ...`, or the same arguments after `spark-submit panelcast/__main__.py`."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans import (
    deployment,
    exploration,
    forecasting,
    maintenance,
    preparation,
    studies,
)
from panelcast.queries.catalog import QUERIES
from panelcast.session import build_session, local_session
from panelcast.settings import DEFAULT_RUN, DEFAULT_SETTINGS, Settings
from panelcast.sources.exports import Export
from panelcast.sources.runs import RunStore
from panelcast.sources.tables import Tables
from panelcast.streaming import demand, monitoring, runner

# Each streaming job, and the stored tables that it needs besides the feed.
STREAM_JOBS = {
    "ingest": (demand.FeedIngest, []),
    "totals": (demand.WeeklyTotals, []),
    "baseline": (demand.NextBaseline, []),
    "completion": (monitoring.WeekCompletion, ["listed_boxes"]),
    "accuracy": (monitoring.ForecastAccuracy, ["share_forecasts", "total_forecasts"]),
    "alerts": (monitoring.DemandAlerts, ["demand_history"]),
    "quality": (monitoring.FeedQuality, []),
}


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and validate a CSV export and save its features."""
    preparation.prepare(
        Export(spark, args.input),
        RunStore(spark, args.output),
        args.run,
        args.settings,
        args.strict,
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Prepare a CSV export, fit the models, and save predictions, metrics and importances."""
    forecasting.run_batch(
        spark,
        args.input,
        args.output,
        args.run,
        args.settings,
        args.strict,
        args.resume,
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the exploratory report on a CSV export."""
    exploration.explore(
        Export(spark, args.input), RunStore(spark, args.output), args.run
    ).show()


def _baselines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a CSV export, and save both baseline forecasts with their scores and curves."""
    export = Export(spark, args.input)
    store = RunStore(spark, args.output)
    studies.run_baselines(export, store, args.run, args.settings, args.strict).show()


def _study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Try the calendar-only model on the latest saved features, preparing them if there are none."""
    studies.run_study_on_latest_snapshot(
        Export(spark, args.input), RunStore(spark, args.output), args.settings
    ).show()


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a CSV export into stored demand and feature tables, which start as the history."""
    history = Tables(spark, args.tables)["demand_history"]
    maintenance.update_stores(
        history, Export(spark, args.input), args.store, args.settings
    )


def _load_demand_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.store:
        return maintenance.DemandStore(spark, args.store).snapshot()
    return Tables(spark, args.tables)["demand_history"]


def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast the coming weeks, adjust them for planned events and save them with their bands."""
    tables = Tables(spark, args.tables)
    store = RunStore(spark, args.output)
    forecasting.plan_weeks(
        _load_demand_history(spark, args), tables, store, args.run, args.settings
    ).show()


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a version of the models. The first goes live everywhere, a later one where it does better."""
    listed = Tables(spark, args.tables)["listed_boxes"]
    store = RunStore(spark, args.models)
    deployment.deploy(
        _load_demand_history(spark, args), listed, store, args.run, args.settings
    ).show()


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast every week with the live models, without fitting."""
    models = deployment.load_live(RunStore(spark, args.models))
    store = RunStore(spark, args.output)
    deployment.publish_forecasts(
        _load_demand_history(spark, args), models, store, args.run, args.settings
    ).show()


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the tables of a saved run, or print the first rows of one."""
    store = RunStore(spark, args.output)
    if args.table:
        store.read(args.run, args.table).show()
    else:
        print(*store.tables(args.run), sep="\n")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = QUERIES[args.name](spark, args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a streaming job up to date with the feed files that have landed."""
    job_type, needs = STREAM_JOBS[args.name]
    if needs and not args.tables:
        raise SystemExit(
            f"this job needs --tables, a folder with {' and '.join(needs)}"
        )
    job = job_type(
        spark, args.store, *(Tables(spark, args.tables)[name] for name in needs)
    )
    if args.reload:
        job.reload()
    runner.start(
        job, args.landing, args.format, args.every, args.batch_bytes
    ).awaitTermination()
    job.result().show()


def _settings_file(path: str) -> Settings:
    return Settings.from_dict(json.loads(Path(path).read_text("utf-8")))


# The arguments that several commands share.
_ARGUMENTS = {
    "input": {
        "help": "folder with demand_feed/ and listed_boxes/, or one market's CSV file"
    },
    "output": {"help": "folder of saved runs"},
    "store": {"help": "folder for the job's stored tables"},
    "tables": {"help": "folder with one <name>.parquet per input table"},
    "models": {"help": "folder of model versions"},
    "--store": {
        "help": "take demand from the tables that `update` keeps here, and not from the history"
    },
    "--run": {"default": DEFAULT_RUN, "help": "name of the run (default: %(default)s)"},
    "--settings": {
        "type": _settings_file,
        "default": DEFAULT_SETTINGS,
        "help": "JSON file of changed settings",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on an uneven week instead of rejecting its market",
    },
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Weekly demand forecasting on Apache Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not through spark-submit",
    )
    parser.add_argument(
        "--memory", default="4g", help="memory of a local run (default: %(default)s)"
    )
    commands = parser.add_subparsers(required=True)

    def command(action, *shared: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for name in shared:
            added.add_argument(name, **_ARGUMENTS[name])
        return added

    command(_prepare, "input", "output", "--run", "--settings", "--strict")
    forecast = command(_forecast, "input", "output", "--run", "--settings", "--strict")
    forecast.add_argument(
        "--resume",
        action="store_true",
        help="keep the finished steps of a stopped attempt",
    )
    command(_explore, "input", "output", "--run").set_defaults(
        run=exploration.REPORT_RUN
    )
    command(_baselines, "input", "output", "--run", "--settings", "--strict")
    command(_study, "input", "output", "--settings")
    command(_update, "tables", "input", "store", "--settings")
    command(_plan, "tables", "output", "--store", "--run", "--settings")
    command(_train, "tables", "models", "--store", "--run", "--settings")
    command(_score, "tables", "models", "output", "--store", "--run", "--settings")
    command(_show, "output", "--run").add_argument("table", nargs="?")

    query = command(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("tables", **_ARGUMENTS["tables"])
    query.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of printing it",
    )

    stream = command(_stream)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument("landing", help="folder in which feed files land")
    stream.add_argument("store", **_ARGUMENTS["store"])
    stream.add_argument("--tables", **_ARGUMENTS["tables"])
    stream.add_argument(
        "--reload",
        action="store_true",
        help="take norms or forecasts from --tables afresh",
    )
    stream.add_argument("--format", choices=["csv", "parquet"], default="csv")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, for instance with '5 minutes'",
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="take a backlog in batches of about this size"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the job that the arguments name, in `spark` or else in a new session."""
    args = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    args.action(
        spark
        or (local_session(args.local, args.memory) if args.local else build_session()),
        args,
    )
