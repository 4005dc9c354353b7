"""Batch jobs that load input files into tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from sievemill.frames import cached, union_by_name
from sievemill.operators import ingest
from sievemill.operators.ingest import ErrorBudget
from sievemill.operators.profile import column_stats
from sievemill.schemas import EXPORT_POSITIONS, product_schema, result_schema
from sievemill.sources.export import Export, read_export, read_exports
from sievemill.sources.folders import materialize
from sievemill.sources.headers import SOURCE_FILE
from sievemill.sources.labelled import read_labelled
from sievemill.sources.tables import LOAD_ID, Database, Table, conform_to_schema

log = logging.getLogger(__name__)

PRODUCT_TABLE = "products"
RESULT_TABLE = "predicts"


class ErrorBudgetExceeded(ValueError):
    """Raised when an export has more malformed lines than the error budget allows."""


def load_with_error_budget(
    spark: SparkSession,
    path: str,
    measures: Sequence[str],
    database: Database,
    budget: ErrorBudget = ErrorBudget(),
) -> list[Row]:
    """Append the barcode and the selected measures of all complete lines to the product table.

    Each file is parsed using its own header. Incomplete lines are skipped. If they exceed the budget, nothing
    is appended. Logs and returns the type, non-null count and distinct count of each column of the table.
    """
    columns = ingest.resolve_load_columns(measures)
    parsed_df = union_by_name(
        ingest.parse_products_strict(
            export, columns, ingest.is_complete(export).alias("_complete")
        )
        for export in read_exports(spark, path)
    )
    products = _create_product_tables(database, product_schema(columns, DoubleType()))
    # Cache the parsed rows, which are much smaller than the raw text, so validation and the load share one scan.
    with cached(parsed_df):
        n_lines, n_bad = parsed_df.agg(count("*"), count_if(~col("_complete"))).first()
        if budget.exceeded(n_bad, n_lines):
            raise ErrorBudgetExceeded(
                f"{n_bad} of the {n_lines} lines of {path} are bad, beyond {budget}"
            )
        products.append(parsed_df.filter("_complete").drop("_complete"))
    log.info("loaded %d lines and skipped %d", n_lines - n_bad, n_bad)
    stats = column_stats(products.read()).collect()
    for name, data_type, _, n_non_null, n_distinct in stats:
        log.info(
            "column %s (%s): %d non-null, %d distinct",
            name,
            data_type,
            n_non_null,
            n_distinct,
        )
    return stats


def load_by_header(
    spark: SparkSession,
    path: str,
    measures: Sequence[str],
    database: Database,
    keep_source: bool = False,
) -> Table:
    """Append all lines of quoted exports to the product table in a single load, selecting fields by name.

    Each file is parsed using its own header, and missing fields are set to null. Raises ValueError if a field
    is missing from every file or a file has none of the selected fields. `keep_source` adds a `source_file` column.
    """
    columns = sorted(ingest.resolve_load_columns(measures))
    exports = read_exports(spark, path)
    for name in columns:
        if not any(export.find(name) for export in exports):
            raise ValueError(f"{path} has no field named {name!r}")
    schema = product_schema(columns, FloatType())
    passthrough_columns = [SOURCE_FILE] if keep_source else []
    for name in passthrough_columns:
        schema.add(name, StringType())

    def parse_export(export: Export) -> DataFrame:
        positions = {
            name: position for name in columns if (position := export.find(name))
        }
        if not positions:
            raise ValueError(f"{export.example_file} has none of the selected fields")
        return conform_to_schema(
            ingest.parse_products_lenient(export, positions, *passthrough_columns),
            schema,
        )

    parsed_df = union_by_name(map(parse_export, exports))
    products = _create_product_tables(database, schema)
    products.append(parsed_df)
    return products


def load_by_position(
    spark: SparkSession,
    path: str,
    database: Database,
    positions: Mapping[str, int] = EXPORT_POSITIONS,
    load_id: str | None = None,
) -> Table:
    """Append all lines of a quoted export to the product table, selecting fields by position.

    All files must have the same header. Passing `load_id` adds a load ID column to the tables and makes
    the load idempotent.
    """
    parsed_df = ingest.parse_products_lenient(read_export(spark, path), positions)
    schema = product_schema(list(positions), FloatType())
    if load_id is None:
        products = _create_product_tables(database, schema)
        products.append(parsed_df)
    else:
        products = _create_product_tables(database, schema.add(LOAD_ID, StringType()))
        products.append_once(parsed_df, load_id)
    return products


def quarantine_bad_lines(
    export: Export, folder: str, budget: ErrorBudget = ErrorBudget()
) -> DataFrame:
    """Write the lines `load_with_error_budget` would skip to a new folder, with their raw bytes and rejection reason.

    Returns the quarantined lines with a `budget_exceeded` flag indicating whether that load would fail.
    """
    metrics = Observation()
    observed_export = Export(
        export.header, export.lines.observe(metrics, count("*").alias("n_lines"))
    )
    bad_df = materialize(ingest.bad_lines(observed_export), folder)
    return bad_df.withColumn(
        "budget_exceeded", lit(budget.exceeded(bad_df.count(), metrics.get["n_lines"]))
    )


def load_labelled_csv(
    spark: SparkSession, path: str, table: Table, malformed_folder: str
) -> None:
    """Append the valid rows of labelled CSV files to a table, and the malformed lines to a folder of text files."""
    files = read_labelled(spark, path)
    table.create(files.rows.schema)
    table.append(files.rows)
    files.malformed.write.mode("append").text(malformed_folder)


def _create_product_tables(database: Database, schema: StructType) -> Table:
    products = database.table(PRODUCT_TABLE)
    products.create(schema)
    database.table(RESULT_TABLE).create(result_schema(schema))
    return products
