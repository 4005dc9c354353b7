"""Data quality checks to run on the raw product export before loading it."""

from pyspark.sql import DataFrame, SparkSession

from sievemill.operators.ingest import profile_fields, audit_numeric_values
from sievemill.plans.load import quarantine_bad_lines
from sievemill.queries.inputs import read_stored_export
from sievemill.schemas import MEASURES
from sievemill.sources.folders import new_work_folder


def quarantine_bad_export_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine lines with too few or too many fields and flag whether they exceed the load's error budget."""
    return quarantine_bad_lines(
        read_stored_export(spark, tables), new_work_folder(spark, "quarantine")
    ).drop("line")


def export_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each raw field's non-empty, numeric and distinct value counts to help choose which fields to load."""
    return profile_fields(read_stored_export(spark, tables))


def export_number_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report malformed measure values and the numbers a lenient load silently coerces them to."""
    return audit_numeric_values(read_stored_export(spark, tables), MEASURES)
