"""Run a card-fraud job. Spark's own settings come from spark-submit or spark-defaults.conf."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cardsift.jobs.dashboard import (
    export_feed_reports,
    refresh_model_pages,
    refresh_pages,
)
from cardsift.jobs.delivery import deliver_reports
from cardsift.jobs.full_run import run_pipeline
from cardsift.jobs.incremental import (
    CardFeatureUpkeep,
    DailyReport,
    LabelStore,
    RawTableMerge,
)
from cardsift.jobs.loading import load_whole_files, load_with_quarantine
from cardsift.jobs.preparation import (
    FEATURE_TABLE,
    prepare_database,
    prepare_drop,
    prepare_feed,
    prepare_raw,
)
from cardsift.jobs.reporting import export_reports
from cardsift.jobs.retraining import retrain as retrain_model
from cardsift.jobs.scoring import explain_flags, score_feed, train_model
from cardsift.modelling.fraud_model import ModelError
from cardsift.modelling.settings import ModelSettings
from cardsift.operators.cleaning import deduplicate_payments
from cardsift.operators.drift import compute_daily_psi
from cardsift.schema import (
    FEED_SCHEMA,
    LABEL_UPDATE_SCHEMA,
    SchemaError,
    enforce_schema,
)
from cardsift.session import build_session
from cardsift.sources.catalog import Namespace, with_column_comments
from cardsift.sources.csv_reports import ReportError
from cardsift.sources.database import DatabaseError, DatabaseTable
from cardsift.sources.scratch import materialize
from cardsift.streaming.alerts import NightAlerts
from cardsift.streaming.card_features import (
    CardFeatures,
    FraudScoring,
    get_actionable_payments,
    train_arrival_model,
)
from cardsift.streaming.csv_ingest import CsvIngest
from cardsift.streaming.feed import PaymentLedger
from cardsift.streaming.live_reports import CardRiskProfiles, HourlyReport
from cardsift.streaming.monitoring import ScorerMonitor

Arguments = argparse.Namespace

_INCREMENTAL_JOBS = {
    "raw": RawTableMerge,
    "daily": DailyReport,
    "features": CardFeatureUpkeep,
    "labels": LabelStore,
}
_STREAMING_JOBS = {
    "csv": CsvIngest,
    "ledger": PaymentLedger,
    "hourly": HourlyReport,
    "risk": CardRiskProfiles,
    "alerts": NightAlerts,
    "features": CardFeatures,
}

_ARGUMENTS = {
    "drop": {"help": "folder of transaction CSV files"},
    "source": {"help": "Parquet table of raw transactions, or of the payment feed"},
    "feed": {"help": "Parquet table of the payment feed"},
    "scores": {"help": "Parquet folder of logged scores"},
    "verdicts": {"help": "Parquet folder of label updates"},
    "table": {
        "help": "the feature table: in the catalog, or in the database that spark.cardsift.jdbc.url names"
    },
    "output": {"help": "folder for the CSV reports"},
    "model": {"help": "folder of the stored model"},
    "inbox": {"help": "folder to watch for new files"},
    "store": {"help": "folder in which the job keeps its tables and its progress"},
    "kind": {"choices": _INCREMENTAL_JOBS, "help": "the table to keep current"},
    "stream": {"choices": _STREAMING_JOBS, "help": "the stream to run"},
    "--namespace": {
        "default": "fraud",
        "help": "catalog database to publish in (default: %(default)s)",
    },
    "--location": {"help": "where to create the namespace (default: in the warehouse)"},
    "--quarantine": {
        "action": "store_true",
        "help": "hold back bad lines instead of whole files",
    },
    "--on-arrival": {
        "action": "store_true",
        "help": "learn from the features that a stream will see",
    },
    "--neighbour-tolerance": {
        "type": float,
        "default": 0.0,
        "help": "let oversampling use neighbours that are farther by this share in sum, such as 0.05 (default: exact)",
    },
    "--named-files": {
        "action": "store_true",
        "help": "write each report as <report>.csv instead of as a folder",
    },
    "--schema": {
        "default": "fraud",
        "help": "database schema to publish in (default: %(default)s)",
    },
    "--name": {
        "default": FEATURE_TABLE,
        "help": "name of the database table (default: %(default)s)",
    },
    "--every": {
        "help": 'keep running at this interval, such as "1 minute" (default: catch up and stop)'
    },
}
_NAMESPACE_OPTIONS = ("--namespace", "--location")


def load(spark: SparkSession, args: Arguments) -> None:
    """Load a CSV drop into the raw table."""
    loader = load_with_quarantine if args.quarantine else load_whole_files
    loader(args.drop, _build_namespace(spark, args))


def prepare(spark: SparkSession, args: Arguments) -> None:
    """Build and publish the feature table from a CSV drop."""
    prepare_drop(args.drop, _build_namespace(spark, args))


def clean(spark: SparkSession, args: Arguments) -> None:
    """Build and publish the feature table from a raw table."""
    prepare_raw(spark.read.parquet(args.source), _build_namespace(spark, args))


def publish(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table from a raw table and write it to the database at spark.cardsift.jdbc.url."""
    if not (database := DatabaseTable.from_settings(spark)):
        raise DatabaseError(
            "Set spark.cardsift.jdbc.url to the database to publish in."
        )
    prepare_database(spark.read.parquet(args.source), database, args.schema, args.name)


def card_features(spark: SparkSession, args: Arguments) -> None:
    """Build and publish the feature table from the payment feed."""
    prepare_feed(spark.read.parquet(args.feed), _build_namespace(spark, args))


def report(spark: SparkSession, args: Arguments) -> None:
    """Compare the three models on a feature table, and export the nine reports."""
    database = DatabaseTable.from_settings(spark, args.table)
    features = (
        with_column_comments(materialize(database.read()))
        if database
        else spark.table(args.table)
    )
    if args.named_files:
        deliver_reports(features, args.output, _build_model_settings(args))
    else:
        export_reports(features, args.output, _build_model_settings(args)).show(
            vertical=True
        )


def run(spark: SparkSession, args: Arguments) -> None:
    """Run preparation and reporting end to end, resuming an interrupted run."""
    inventory = run_pipeline(
        args.drop,
        _build_namespace(spark, args),
        args.output,
        _build_model_settings(args),
    )
    inventory.drop("header").show(truncate=False)


def pages(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard metrics alongside the nine reports."""
    refresh_model_pages(spark, args.output)


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Export the feed reports and the dashboard metrics."""
    export_feed_reports(
        spark.read.parquet(args.feed), spark.read.parquet(args.scores), args.output
    )
    refresh_pages(spark, args.output)


def train(spark: SparkSession, args: Arguments) -> None:
    """Train the gradient-boosted model on the feed and save it."""
    feed = spark.read.parquet(args.feed)
    if args.on_arrival:
        train_arrival_model(
            get_actionable_payments(feed), args.model, _build_model_settings(args)
        )
    else:
        train_model(feed, args.model, _build_model_settings(args))


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Train a new model version and promote it if it outperforms the current one."""
    feed = enforce_schema(
        spark.read.parquet(args.feed), FEED_SCHEMA, "the payment feed"
    )
    label_updates = enforce_schema(
        spark.read.parquet(args.verdicts), LABEL_UPDATE_SCHEMA, "the label updates"
    )
    retrain_model(feed, label_updates, args.model, _build_model_settings(args)).show()


def drift(spark: SparkSession, args: Arguments) -> None:
    """Publish daily input drift (PSI), using the feed's first week as the baseline."""
    feed = enforce_schema(
        spark.read.parquet(args.feed), FEED_SCHEMA, "the payment feed"
    ).dropna(subset="transaction_ts")
    _build_namespace(spark, args).publish(
        "input_drift", compute_daily_psi(materialize(deduplicate_payments(feed)))
    )


def score(spark: SparkSession, args: Arguments) -> None:
    """Score the feed with a stored model, and publish the scores."""
    score_feed(spark.read.parquet(args.feed), args.model, _build_namespace(spark, args))


def explain(spark: SparkSession, args: Arguments) -> None:
    """Publish explanations for the payments flagged by a stored model."""
    explain_flags(
        spark.read.parquet(args.feed), args.model, _build_namespace(spark, args)
    )


def update(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table with new rows from its source."""
    _INCREMENTAL_JOBS[args.kind](spark, args.store).run(spark.read.parquet(args.source))


def relabel(spark: SparkSession, args: Arguments) -> None:
    """Merge label updates into the table maintained by "update labels"."""
    LabelStore(spark, args.store).merge_verdicts(spark.read.parquet(args.verdicts))


def watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    _STREAMING_JOBS[args.stream](spark, args.inbox, args.store).start(
        args.every
    ).awaitTermination()


def score_live(spark: SparkSession, args: Arguments) -> None:
    """Score the payment stream with a stored model."""
    FraudScoring(spark, args.inbox, args.store, args.model).start(
        args.every
    ).awaitTermination()


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Join the score stream with the label update stream."""
    ScorerMonitor(spark, args.scores, args.verdicts, args.store).start(
        args.every
    ).awaitTermination()


_COMMANDS: dict[Callable[[SparkSession, Arguments], None], Sequence[str]] = {
    load: ("drop", "--quarantine", *_NAMESPACE_OPTIONS),
    prepare: ("drop", *_NAMESPACE_OPTIONS),
    clean: ("source", *_NAMESPACE_OPTIONS),
    publish: ("source", "--schema", "--name"),
    card_features: ("feed", *_NAMESPACE_OPTIONS),
    report: ("table", "output", "--named-files", "--neighbour-tolerance"),
    run: ("drop", "output", "--neighbour-tolerance", *_NAMESPACE_OPTIONS),
    pages: ("output",),
    dashboard: ("feed", "scores", "output"),
    train: ("feed", "model", "--on-arrival", "--neighbour-tolerance"),
    retrain: ("feed", "verdicts", "model", "--neighbour-tolerance"),
    drift: ("feed", *_NAMESPACE_OPTIONS),
    score: ("feed", "model", *_NAMESPACE_OPTIONS),
    explain: ("feed", "model", *_NAMESPACE_OPTIONS),
    update: ("kind", "source", "store"),
    relabel: ("verdicts", "store"),
    watch: ("stream", "inbox", "store", "--every"),
    score_live: ("inbox", "store", "model", "--every"),
    monitor: ("scores", "verdicts", "store", "--every"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="cardsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cardsift").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (SchemaError, ReportError, DatabaseError, ModelError) as error:
        print(f"cardsift: {error}", file=sys.stderr)
        return 1
    return 0


def _build_namespace(spark: SparkSession, args: Arguments) -> Namespace:
    return Namespace(spark, args.namespace, args.location)


def _build_model_settings(args: Arguments) -> ModelSettings:
    return ModelSettings(neighbour_tolerance=args.neighbour_tolerance)
