"""Readers for the standard tables and settings shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from sievemill.operators.clustering import ClusterModel
from sievemill.operators.quality import QualityGate
from sievemill.operators.scaling import Scaling
from sievemill.schemas import CODE, MEASURES
from sievemill.sources.export import Export
from sievemill.sources.tables import ParquetDatabase, ParquetTable

PRODUCT_IDS = ("product_id", CODE)
DEFAULT_QUALITY_GATE = QualityGate(max_missing=0.3, min_unique=0.001)
LENIENT_QUALITY_GATE = QualityGate(max_missing=0.5, min_unique=0.0001)


def table(spark: SparkSession, tables: str, name: str) -> ParquetTable:
    """Return the named Parquet table in the `tables` folder."""
    return ParquetDatabase(spark, tables).table(name)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return table(spark, tables, name).read()


def read_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table as a streaming DataFrame."""
    return table(spark, tables, name).read_stream()


def read_stored_export(spark: SparkSession, tables: str) -> Export:
    """Read the export stored in the `export_header` and `export_lines` tables."""
    fields = sorted(
        read(spark, tables, "export_header").select("field_no", "field_name").collect()
    )
    return Export(
        tuple(field.field_name for field in fields), read(spark, tables, "export_lines")
    )


def load_products_and_model(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, ClusterModel]:
    """Return the products and a model built from the saved centroids, with scaling fitted on those products."""
    products = read(spark, tables, "products")
    return products, ClusterModel.from_table(
        Scaling.fit(products, MEASURES), read(spark, tables, "saved_centres")
    )
