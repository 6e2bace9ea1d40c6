"""The command line: ``python -m ringtrace <command>``, or the same under spark-submit."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ringtrace.plans import daily
from ringtrace.plans.scoring import run_scoring, score_days, score_requests
from ringtrace.plans.training import DEFAULT_SETTINGS, run_training
from ringtrace.queries import (
    accounts,
    ingest,
    links,
    rings,
    scores,
    stores,
    streams,
    structure,
    training,
)
from ringtrace.runtime.files import SharedPath
from ringtrace.runtime.session import build_session
from ringtrace.settings import SCORING_FEATURES, TRAINING_FEATURES, TrainingSettings
from ringtrace.sources.models import Model, ModelError, load_model
from ringtrace.sources.store import Store
from ringtrace.sources.transactions import MissingColumnError, clean_transactions
from ringtrace.streaming import transactions
from ringtrace.streaming.feeds import Feed, await_all
from ringtrace.streaming.requests import serve_requests
from ringtrace.streaming.sessions import maintain_sessions

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        accounts,
        links,
        scores,
        stores,
        rings,
        structure,
        training,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
RECIPES = {"scaled": SCORING_FEATURES, "partly-scaled": TRAINING_FEATURES}
FEED_JOBS = {
    "land": transactions.land_transactions,
    "profiles": lambda feed, folder: [transactions.maintain_profiles(feed, folder)],
    "edges": lambda feed, folder: [transactions.maintain_edges(feed, folder)],
    "sessions": lambda feed, folder: [maintain_sessions(feed, folder)],
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    try:
        return options.command(build_session(options.master), options) or 0
    except (ModelError, MissingColumnError, FileNotFoundError) as error:
        print(f"ringtrace: {error}", file=sys.stderr)
        return 2


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train on labeled CSV files; write the model, the property graph and the ring report."""
    settings = TrainingSettings(
        options.hidden_units,
        options.steps,
        options.learning_rate,
        patience=options.patience,
    )
    folders = options.input, options.model, options.output
    recipe = RECIPES[options.features]
    for row in run_training(
        spark, *folders, settings, recipe, options.report_file
    ).take(1):
        print(f"training loss: {row.first_loss} -> {row.last_loss}")
    _print_tables(Store(spark, f"{options.output}/reports"))


def score(spark: SparkSession, options: argparse.Namespace) -> int:
    """Score a Parquet table as one batch. Exits with 1 if only the report could be written."""
    paths = options.input, options.model, options.overrides, options.output
    choices = options.model_name, options.run_id, options.frozen
    outcome = run_scoring(
        spark, *paths, *choices, dict(options.column), options.report_file
    )
    _print_tables(outcome.reports)
    return int(outcome.graph_error is not None)


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score each batch_date alone, into daily reports, a graph of runs or current memberships."""
    model, overrides = _load_model_and_overrides(spark, options)
    deliveries = clean_transactions(spark.read.parquet(options.input), ["batch_date"])
    store = Store(spark, f"{options.output}/{options.into}")
    jobs = {
        "reports": score_days,
        "graph": daily.append_daily_runs,
        "memberships": daily.upsert_memberships,
    }
    jobs[options.into](store, deliveries, model, overrides)
    _print_tables(store)


def answer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a table of JSON requests, each alone."""
    score_requests(
        spark.read.parquet(options.input),
        *_load_model_and_overrides(spark, options),
        options.output,
    )
    _print_tables(Store(spark, f"{options.output}/reports"))


def serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer a feed of JSON requests, each exactly once."""
    await_all(
        serve_requests(
            _create_feed(spark, options),
            *_load_model_and_overrides(spark, options),
            options.output,
        )
    )


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep landed rows, profiles, edges or sessions current with a transaction feed."""
    await_all(*FEED_JOBS[options.job](_create_feed(spark, options), options.output))


def alert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Flag a feed's transactions that come from the IPs of a labeled history's rings."""
    history = clean_transactions(spark.read.parquet(options.history))
    await_all(
        transactions.alert_on_ring_ips(
            _create_feed(spark, options), history, options.output
        )
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of the standard tables, and show or save its result."""
    _show_or_save(QUERIES[options.name](spark, options.tables), options.output)


def read(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or save the current rows of one table of a store."""
    _show_or_save(Store(spark, options.store).read(options.table), options.output)


def locate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the folders that hold the current version of each table in an output folder."""
    folder = SharedPath(spark, options.folder)
    candidates = [
        Store(spark, path) for path in [folder, *(folder / n for n in folder.names())]
    ]
    found = [store for store in candidates if store.version]
    if not found:
        raise FileNotFoundError(f"nothing has been committed in {folder}")
    for store in found:
        _print_tables(store)
        for path in store.unused_folders():
            print(f"(unused)\t{path}")


def _show_or_save(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _print_tables(store: Store) -> None:
    for name in store.tables:
        for path in store.paths(name):
            print(f"{name}\t{path}")


def _load_model_and_overrides(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Model, DataFrame | None]:
    model = load_model(spark, options.model, options.model_name)
    return model, spark.read.parquet(options.overrides) if options.overrides else None


def _create_feed(spark: SparkSession, options: argparse.Namespace) -> Feed:
    return Feed(spark, options.input, options.files_per_batch, options.interval)


def _build_parser() -> argparse.ArgumentParser:
    paths, scorer, feed, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    paths.add_argument("--input", required=True)
    paths.add_argument("--output", required=True)
    scorer.add_argument(
        "--model", required=True, help="a model folder, or a table of weights"
    )
    scorer.add_argument(
        "--model-name", help="the model to take from a table of weights"
    )
    scorer.add_argument("--overrides", help="a Parquet table of analysts' decisions")
    feed.add_argument(
        "--interval", help="keep running at this pace, such as '1 minute'"
    )
    feed.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    result.add_argument("--output", help="a new folder for the result as Parquet")

    parser = argparse.ArgumentParser(
        prog="ringtrace", description="Find fraud rings with Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name, purpose = command.__name__, command.__doc__
        added = commands.add_parser(
            name, parents=parents, help=purpose, description=purpose
        )
        added.set_defaults(command=command)
        return added

    trainer = add(train, paths)
    trainer.add_argument(
        "--model", required=True, help="the folder for checkpoints and the model"
    )
    trainer.add_argument("--features", choices=RECIPES, default="scaled")
    trainer.add_argument("--steps", type=int, default=DEFAULT_SETTINGS.steps)
    trainer.add_argument(
        "--hidden-units", type=int, default=DEFAULT_SETTINGS.hidden_units
    )
    trainer.add_argument(
        "--learning-rate", type=float, default=DEFAULT_SETTINGS.learning_rate
    )
    trainer.add_argument(
        "--patience", type=int, help="stop after so many steps without progress"
    )
    one_batch = add(score, paths, scorer)
    one_batch.add_argument(
        "--run-id", help="a run that the graph holds is not appended again"
    )
    one_batch.add_argument(
        "--frozen", action="store_true", help="encode as in training"
    )
    one_batch.add_argument(
        "--column",
        action="append",
        default=[],
        nargs=2,
        metavar=("FIELD", "NAME"),
        help="read a transaction field from the column of this name",
    )
    for job in (trainer, one_batch):
        job.add_argument(
            "--report-file", help="also overwrite this file with the ring report"
        )
    add(backfill, paths, scorer).add_argument(
        "into", choices=["reports", "graph", "memberships"]
    )
    add(answer, paths, scorer)
    add(serve, paths, scorer, feed)
    add(follow, paths, feed).add_argument("job", choices=FEED_JOBS)
    add(alert, paths, feed).add_argument("--history", required=True)
    ready_made = add(query, result)
    ready_made.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    ready_made.add_argument("--tables", required=True)
    stored = add(read, result)
    stored.add_argument("store")
    stored.add_argument("table")
    add(locate).add_argument("folder")
    return parser
