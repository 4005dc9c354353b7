"""Column names and schemas for the product and kernel data used by the built-in jobs."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sievemill.functions.names import normalize_column_names

CODE = "code"
PREDICTION = "prediction"
LABEL = "target"

# 1-based field positions of the barcode and the nutrition measures in the product export.
EXPORT_POSITIONS = {
    "code": 1,
    "energy_100g": 91,
    "proteins_100g": 150,
    "carbohydrates_100g": 130,
    "fat_100g": 93,
    "energy_kcal_100g": 90,
    "sugars_100g": 131,
    "saturated_fat_100g": 94,
    "salt_100g": 154,
    "sodium_100g": 156,
}
MEASURES = tuple(name for name in EXPORT_POSITIONS if name != CODE)

# Raw grain kernel feature names, as they appear in files, requests and messages.
FEATURE_KEYS = (
    "Area",
    "Perimeter",
    "Compactness",
    "Kernel.Length",
    "Kernel.Width",
    "Asymmetry.Coeff",
    "Kernel.Groove",
)
FEATURES = normalize_column_names(FEATURE_KEYS)


def product_schema(columns: Sequence[str], measure_type: DataType) -> StructType:
    """Build a product schema with a string barcode and `measure_type` for all other columns."""
    return StructType(
        [
            StructField(name, StringType() if name == CODE else measure_type)
            for name in columns
        ]
    )


def result_schema(base_schema: StructType) -> StructType:
    """Build the cluster assignment schema by appending a prediction column to a product schema."""
    return StructType([*base_schema.fields, StructField(PREDICTION, FloatType())])


def labelled_schema(features: Sequence[str]) -> StructType:
    """Build the train and test table schema: a serial ID, the features and the label."""
    return StructType(
        [
            StructField("id", LongType()),
            *_double_fields(features),
            StructField(LABEL, IntegerType()),
        ]
    )


def prediction_schema(features: Sequence[str]) -> StructType:
    """Build the prediction table schema: a serial ID, the sample ID, the features and the predicted label."""
    key_fields = [StructField("id", LongType()), StructField("sample_id", LongType())]
    return StructType(
        [*key_fields, *_double_fields(features), StructField("result", IntegerType())]
    )


def _double_fields(names: Sequence[str]) -> list[StructField]:
    return [StructField(name, DoubleType()) for name in names]
