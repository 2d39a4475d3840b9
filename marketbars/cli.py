"""The command line: ``python -m marketbars COMMAND``, or this package's ``__main__.py`` under spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketbars.models.scoring import score_requests
from marketbars.models.store import ModelRegistry, load_forest
from marketbars.models.training import LIGHT_FOREST, SERVED_FOREST, ForestSettings
from marketbars.plans.etl import ingest_and_train, ingest_download
from marketbars.plans.flow import STAGES, Flow
from marketbars.plans.maintenance import BarStore, FeatureStore
from marketbars.plans.reloading import ReloadableTables
from marketbars.plans.training import train_light_forest, train_on_feature_table
from marketbars.queries import (
    evaluation,
    features,
    ingestion,
    monitoring,
    quality,
    serving,
    steps,
    streams,
    training,
    updates,
)
from marketbars.schema import FEATURES
from marketbars.session import build_session, create_small_dataframe
from marketbars.sources.downloads import Download
from marketbars.sources.prediction_log import write_prediction_log
from marketbars.sources.tables import SCHEMAS, read_feed
from marketbars.streaming.bars import PriceFileLoader
from marketbars.streaming.serving import ReloadingRequestService

QUERY_MODULES = (
    ingestion,
    features,
    quality,
    updates,
    training,
    evaluation,
    serving,
    monitoring,
    streams,
    steps,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check an unpacked download file by file."""
    _write_or_show(Download(spark, args.source).audit(), args.output)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a download into the raw table and the feature table, and with --train into a model."""
    options = {
        "zipped": args.zipped,
        "stop_on_invalid_dates": args.stop_on_invalid_dates,
    }
    if args.train:
        ingest_and_train(
            spark, args.source, args.output, _build_forest_settings(args), **options
        )
    else:
        ingest_download(spark, args.source, args.output, **options)


def reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring stored raw and feature tables up to date with a full download, redoing only the changed symbols."""
    ReloadableTables(spark, args.store).update(args.source).show()


def flow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run or continue the tracked flow from a download to a saved model."""
    options = {
        "zipped": args.zipped,
        "stop_on_invalid_dates": args.stop_on_invalid_dates,
    }
    Flow(
        spark,
        args.source,
        args.output,
        args.run_id,
        _build_forest_settings(args),
        **options,
    ).run(args.stop_after).show()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the price files that land in a download's folders to the raw table."""
    PriceFileLoader(spark, args.output, args.interval).start(
        args.source
    ).awaitTermination()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet table of new and restated bars into the stored bars and their features."""
    bars = BarStore(spark, args.store)
    featured = FeatureStore(spark, f"{args.store}/features")
    if args.history:
        history = spark.read.schema(SCHEMAS["daily_bars"]).parquet(args.history)
        bars.load(history)
        featured.load(history)
    delivered = spark.read.schema(SCHEMAS["bar_updates"]).parquet(args.updates)
    bars.merge(delivered)
    featured.refresh(delivered)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save a forest from a feature table."""
    job, preset = (
        (train_light_forest, LIGHT_FOREST)
        if args.light
        else (train_on_feature_table, SERVED_FOREST)
    )
    print(
        job(
            spark, args.features, args.model, _build_forest_settings(args, preset)
        ).report
    )


def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the predicted volume for one pair of features."""
    schema = ", ".join(f"{name} string" for name in FEATURES)
    request = create_small_dataframe(
        spark, [tuple(getattr(args, name) for name in FEATURES)], schema
    )
    answer = score_requests(request, load_forest(spark, args.model)).first()
    if answer.status != "ok":
        raise SystemExit(f"refused: {answer.status}")
    print(answer.vol_prediction)


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a Parquet table of requests and write the answers as CSV."""
    answers = score_requests(
        spark.read.parquet(args.requests), load_forest(spark, args.model)
    )
    write_prediction_log(answers, args.output)


def promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a model the registry's current one, first copying it in if --model is given."""
    registry = ModelRegistry(spark, args.registry)
    if args.model:
        registry.add(args.name, load_forest(spark, args.model).to_table(spark))
    registry.promote(args.name)


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer the request files that land in a folder, always with the registry's current model."""
    service = ReloadingRequestService(spark, args.output, args.interval)
    requests = read_feed(spark, args.inbox, "predict_requests")
    service.start(requests, ModelRegistry(spark, args.registry)).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    _write_or_show(available_queries()[args.name](spark, args.data_dir), args.output)


def _build_forest_settings(
    args: argparse.Namespace, preset: ForestSettings = SERVED_FOREST
) -> ForestSettings:
    chosen = {
        name: getattr(args, name) for name in ("trees", "max_depth", "seed", "exact")
    }
    return replace(
        preset, **{name: value for name, value in chosen.items() if value is not None}
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketbars")
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, *positionals: str) -> argparse.ArgumentParser:
        arguments = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        arguments.set_defaults(command=command)
        for name in positionals:
            arguments.add_argument(name)
        return arguments

    to_parquet = (
        "write the result to this new Parquet folder instead of showing its first rows"
    )
    add(audit, "source").add_argument("--output", help=to_parquet)

    loading = add(load, "source", "output")
    loading.add_argument(
        "--train", action="store_true", help="also train and save the served forest"
    )

    flowing = add(flow, "source", "output", "run_id")
    flowing.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    for job in (loading, flowing):
        job.add_argument(
            "--zipped", action="store_true", help="the source is a folder of zip files"
        )
        job.add_argument(
            "--stop-on-invalid-dates",
            action="store_true",
            help="fail instead of setting them aside",
        )

    fitting = add(train, "features", "model")
    fitting.add_argument(
        "--light", action="store_true", help="depth 5, one feature per split"
    )
    for job in (loading, flowing, fitting):
        job.add_argument(
            "--exact", action="store_true", help="try every threshold of both features"
        )
        for option in ("--trees", "--max-depth", "--seed"):
            job.add_argument(option, type=int)

    add(reload, "source", "store")
    add(predict, "model", *FEATURES)
    add(score, "model", "requests", "output")
    add(promote, "registry", "name").add_argument(
        "--model", help="a saved model to register under the name"
    )
    add(merge, "store", "updates").add_argument(
        "--history", help="first replace the store with these daily bars"
    )
    for stream in (
        add(watch, "source", "output"),
        add(serve, "registry", "inbox", "output"),
    ):
        stream.add_argument(
            "--interval",
            help='keep running and look for new files every, say, "10 seconds"',
        )

    querying = add(query)
    querying.add_argument("name", choices=sorted(available_queries()), metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument("--output", help=to_parquet)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketbars").setLevel(logging.INFO)
    args.command(build_session(), args)
