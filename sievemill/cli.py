"""Command-line interface with one subcommand per job. Each handler's docstring is used as its help text."""

import argparse
import importlib
import logging
import signal
import threading
import time
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sievemill.operators import ingest
from sievemill.operators.clustering import KMeansSettings
from sievemill.operators.quality import QualityGate, quality_report
from sievemill.plans import cluster, load, scoring, splits, training
from sievemill.plans.config import TrainingConfig
from sievemill.plans.mart import DataMart
from sievemill.plans.words import count_words_in_files
from sievemill.schemas import CODE, MEASURES
from sievemill.session import get_session
from sievemill.sources.export import read_export, stream_export
from sievemill.sources.files import write_csv
from sievemill.sources.folders import temporary_work_folder
from sievemill.sources.jdbc import JdbcDatabase
from sievemill.sources.locations import open_database, open_topic
from sievemill.sources.tables import ParquetTable
from sievemill.streaming import products, summaries, words
from sievemill.streaming.job import StreamJob
from sievemill.streaming.scoring import serve_requests

Argument = tuple[str, dict]
Handler = Callable[[SparkSession, Namespace], DataFrame | int | None]

MAX_DISPLAY_ROWS = 250
CONSUMERS = {
    "summaries": summaries.consume_summaries,
    "samples": summaries.follow_samples,
    "dead-letters": summaries.follow_dead_letters,
    "distinct": summaries.drop_resent,
    "hourly-volume": summaries.follow_hourly_volume,
    "producer-totals": summaries.follow_producer_totals,
    "throughput": summaries.follow_throughput,
}
_COMMANDS: dict[Handler, Sequence[Argument]] = {}


def argument(name: str, help_text: str, **options) -> Argument:
    """Define a positional argument or option with its help text."""
    return name, {"help": help_text, **options}


def command(*arguments: Argument) -> Callable[[Handler], Handler]:
    """Register a handler as a subcommand. A returned DataFrame is displayed; a returned integer is the exit code."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = arguments
        return handler

    return register


EXPORT_ARG = argument("export", "file, folder or pattern of tab-separated export files")
DATABASE_ARG = argument("database", "folder of Parquet tables, or a jdbc: URL")
MODEL_ARG = argument("model", "folder of the saved model")
OUTPUT_ARG = argument("output", "folder to overwrite")
CONFIG_ARG = argument(
    "config", "TOML file of training settings", type=TrainingConfig.from_file
)
COLUMNS_ARG = argument(
    "--columns", "fields to load beside the barcode", nargs="+", default=MEASURES
)
ID_COLUMNS_ARG = argument(
    "--id-columns",
    "columns that identify a row and are never features",
    nargs="*",
    default=[CODE],
)
QUALITY_GATE_ARGS = (
    argument(
        "--max-missing",
        "missing share that a feature must stay below",
        type=float,
        default=0.3,
    ),
    argument(
        "--min-unique",
        "distinct share that a feature must reach",
        type=float,
        default=0.3,
    ),
)
KMEANS_ARGS = (
    argument("--k", "number of clusters", type=int, default=KMeansSettings.k),
    argument(
        "--seed", "seed of the k-means start", type=int, default=KMeansSettings.seed
    ),
)
STREAM_ARGS = (
    argument("folder", "folder for the stream's checkpoint and tables"),
    argument(
        "--interval",
        "keep running with a batch this often, such as '10 seconds'; else stop when caught up",
    ),
)


@command(EXPORT_ARG)
def infer_schema(spark: SparkSession, args: Namespace) -> None:
    """Infer an export's schema from all of its rows and print it as DDL."""
    print(
        ingest.build_schema(
            ingest.infer_fields(read_export(spark, args.export))
        ).toDDL()
    )


@command(EXPORT_ARG)
def profile_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the completeness, numeric content and cardinality of each field in an export."""
    return ingest.profile_fields(read_export(spark, args.export))


@command(EXPORT_ARG, argument("output", "new folder for the bad lines"))
def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine an export's incomplete lines and report whether they exceed the error budget."""
    quarantined_df = load.quarantine_bad_lines(
        read_export(spark, args.export), args.output
    )
    return quarantined_df.groupBy("reason", "budget_exceeded").count()


@command(
    EXPORT_ARG,
    DATABASE_ARG,
    argument(
        "--mode",
        "how fields are found",
        choices=["tolerant", "by-header", "by-position"],
        default="tolerant",
    ),
    COLUMNS_ARG,
    argument(
        "--keep-source",
        "with by-header, store each row's file too",
        action="store_true",
    ),
)
def load_export(spark: SparkSession, args: Namespace) -> None:
    """Append an export to the product table."""
    database = open_database(spark, args.database)
    if args.mode == "tolerant":
        load.load_with_error_budget(spark, args.export, args.columns, database)
    elif args.mode == "by-header":
        load.load_by_header(
            spark, args.export, args.columns, database, args.keep_source
        )
    else:
        load.load_by_position(spark, args.export, database)


@command(
    DATABASE_ARG,
    argument("table", "table to profile"),
    ID_COLUMNS_ARG,
    *QUALITY_GATE_ARGS,
)
def profile_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which numeric columns of a table pass the quality gate, and why the others fail."""
    return quality_report(
        open_database(spark, args.database).table(args.table).read(),
        _build_quality_gate(args),
        args.id_columns,
    )


@command(
    DATABASE_ARG,
    argument("table", "table to prepare"),
    ID_COLUMNS_ARG,
    *QUALITY_GATE_ARGS,
)
def show_mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the data mart's model-ready view of a table."""
    view = DataMart(_build_quality_gate(args), args.id_columns).publish(
        open_database(spark, args.database).table(args.table)
    )
    return spark.table(view.name)


@command(EXPORT_ARG, OUTPUT_ARG, ID_COLUMNS_ARG, *QUALITY_GATE_ARGS, *KMEANS_ARGS)
def cluster_export(spark: SparkSession, args: Namespace) -> None:
    """Cluster an export, write the assignments as CSV and save the model alongside them."""
    cluster.cluster_export(
        spark,
        args.export,
        args.output,
        _build_quality_gate(args),
        args.id_columns,
        _build_kmeans_settings(args),
    )


@command(
    DATABASE_ARG,
    argument("source", "table to cluster"),
    argument("result", "table to append the assignments to"),
    MODEL_ARG,
    argument(
        "--through-mart",
        "prepare and store the rows through the data mart",
        action="store_true",
    ),
    ID_COLUMNS_ARG,
    *QUALITY_GATE_ARGS,
    *KMEANS_ARGS,
)
def cluster_table(spark: SparkSession, args: Namespace) -> None:
    """Cluster a table, append the assignments to a result table and save the model."""
    database = open_database(spark, args.database)
    source = database.table(args.source)
    result = database.table(args.result)
    if args.through_mart:
        cluster.cluster_mart(
            DataMart(_build_quality_gate(args), args.id_columns),
            source,
            result,
            args.model,
            _build_kmeans_settings(args),
        )
    else:
        cluster.cluster_table(
            source,
            result,
            args.model,
            _build_quality_gate(args),
            args.id_columns,
            _build_kmeans_settings(args),
        )


@command(
    EXPORT_ARG,
    DATABASE_ARG,
    MODEL_ARG,
    argument(
        "--load-id",
        "name of this delivery; by default a digest of its files' names, sizes and times",
    ),
    argument(
        "--latest-only",
        "replace the assignments of the last such run instead of adding",
        action="store_true",
    ),
    *QUALITY_GATE_ARGS,
    *KMEANS_ARGS,
)
def load_and_cluster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load an export, cluster the stored products and show the size of each cluster."""
    database = open_database(spark, args.database)
    return cluster.load_and_cluster(
        spark,
        args.export,
        database,
        args.model,
        _build_quality_gate(args),
        _build_kmeans_settings(args),
        args.load_id,
        args.latest_only,
    )


@command(
    argument("url", "jdbc: URL of the database"),
    argument("source", "table to label"),
    argument("result", "existing table to append the assignments to"),
    argument("centres", "Parquet table of cluster_id and one coordinate per feature"),
    ID_COLUMNS_ARG,
)
def assign_in_database(spark: SparkSession, args: Namespace) -> None:
    """Assign a database table's rows to saved centroids, using only SELECT and INSERT privileges."""
    database = JdbcDatabase.from_environment(spark, url=args.url)
    centroids_df = spark.read.parquet(args.centres)
    cluster.assign_in_database(
        database, args.source, args.result, centroids_df, args.id_columns
    )


@command(EXPORT_ARG, MODEL_ARG, OUTPUT_ARG)
def assign_export(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved clustering model to a new export and write the assignments as CSV."""
    write_csv(
        cluster.assign_export(read_export(spark, args.export), args.model), args.output
    )


@command(
    argument("text", "file, folder or pattern of text files"),
    argument("--output", "folder for all counts"),
)
def count_words(spark: SparkSession, args: Namespace) -> None:
    """Show the most frequent words in text files, and optionally save all counts as CSV."""
    count_words_in_files(spark, args.text, args.output)


@command(CONFIG_ARG)
def split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the labelled files into train and test datasets."""
    return splits.split_files(spark, args.config.split).class_sizes()


@command(CONFIG_ARG)
def reload_tables(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the train and test tables with the stored split."""
    stored_split = splits.StoredSplit.open(spark, args.config.split.folder)
    splits.reload_tables(stored_split, open_database(spark, args.config.database))


@command(CONFIG_ARG)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train the classifier on the stored split, save it and report its test accuracy."""
    stored_split = splits.StoredSplit.open(spark, args.config.split.folder)
    training.train_and_evaluate(
        *map(stored_split.labelled, splits.SIDES),
        stored_split.feature_names,
        args.config.model,
    )


@command(
    CONFIG_ARG,
    argument(
        "--table", "table to score, keyed by sample_id; else the stored test rows"
    ),
)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score rows with the saved classifier, log the predictions and publish a run summary."""
    config = args.config
    database = open_database(spark, args.config.database)
    if args.table:
        features_df = database.table(args.table).read()
    else:
        features_df = splits.StoredSplit.open(spark, config.split.folder).features(
            "test"
        )
    scoring.score_and_log(
        features_df,
        config.model.path,
        database.table(splits.PREDICTION_TABLE),
        open_topic(config.topic),
    )


@command(CONFIG_ARG)
def run_training(spark: SparkSession, args: Namespace) -> None:
    """Run split, reload-tables, train and score in sequence."""
    training.run_training(spark, args.config)


@command(argument("cases", "folder of .json case files"), MODEL_ARG)
def check_model(spark: SparkSession, args: Namespace) -> int:
    """Check a saved classifier against regression test cases. Show failures and exit with 1 if there are any."""
    with temporary_work_folder(spark, "case-verdicts") as report_dir:
        failed_df = scoring.check_model(
            spark, args.cases, args.model, report_dir
        ).filter("NOT passed")
        failed_df.show(MAX_DISPLAY_ROWS, truncate=False)
        return int(not failed_df.isEmpty())


@command(
    argument("requests", "Parquet folder that captured requests arrive in"),
    MODEL_ARG,
    *STREAM_ARGS,
)
def serve(spark: SparkSession, args: Namespace) -> None:
    """Serve a stream of scoring requests with a saved classifier."""
    serve_requests(
        ParquetTable(spark, "requests", args.requests).read_stream(),
        args.model,
        _build_stream_job(args),
    )


@command(
    argument("topic", "folder of message files, or kafka://servers/topic"),
    *STREAM_ARGS,
    argument(
        "--keep",
        "what to make of the messages",
        choices=list(CONSUMERS),
        default="summaries",
    ),
)
def consume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Consume run summaries from a topic."""
    return CONSUMERS[args.keep](
        open_topic(args.topic).subscribe(spark), _build_stream_job(args)
    )


@command(
    argument("export", "folder that export files arrive in"), *STREAM_ARGS, COLUMNS_ARG
)
def follow_export(spark: SparkSession, args: Namespace) -> None:
    """Ingest export files as they arrive, quarantining incomplete lines."""
    products.ingest_export_stream(
        stream_export(spark, args.export), args.columns, _build_stream_job(args)
    )


@command(argument("text", "folder that text files arrive in"), *STREAM_ARGS)
def follow_words(spark: SparkSession, args: Namespace) -> None:
    """Update word counts as text files arrive."""
    words.update_word_counts(spark, args.text, _build_stream_job(args))


@command(
    argument(
        "name",
        "module and function under sievemill.queries, such as monitoring.accuracy_by_run",
    ),
    argument("tables", "folder of the standard Parquet tables"),
    argument("--output", "new folder for the whole result, as Parquet"),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a predefined query, and show or save its result."""
    module_name, _, function_name = args.name.partition(".")
    result_df = getattr(
        importlib.import_module(f"sievemill.queries.{module_name}"), function_name
    )(spark, args.tables)
    return result_df.write.parquet(args.output) if args.output else result_df


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="sievemill", description="Load, profile, cluster and classify on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for flag, options in arguments:
            subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sievemill").setLevel(logging.INFO)
    spark = get_session()
    if getattr(args, "interval", None):
        _stop_streams_on_signal(spark)
    result = args.handler(spark, args)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
        return 0
    return result or 0


def _build_quality_gate(args: Namespace) -> QualityGate:
    return QualityGate(args.max_missing, args.min_unique)


def _build_kmeans_settings(args: Namespace) -> KMeansSettings:
    return KMeansSettings(args.k, args.seed)


def _build_stream_job(args: Namespace) -> StreamJob:
    return StreamJob(args.folder, args.interval)


def _stop_streams_on_signal(spark: SparkSession) -> None:
    """Stop streaming queries gracefully on SIGINT or SIGTERM, so the job still produces its final report."""

    def stop_streams() -> None:
        while not spark.streams.active:
            time.sleep(0.5)
        for stream in spark.streams.active:
            stream.stop()

    for signum in (signal.SIGINT, signal.SIGTERM):
        # Use a separate thread, because the signal interrupts a call that is using this thread's JVM connection.
        signal.signal(
            signum,
            lambda *_: threading.Thread(target=stop_streams, daemon=True).start(),
        )
