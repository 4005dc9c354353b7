"""Synthetic kernel samples, requests and messages. A kernel's variety (its label) depends only on its size."""

import json

from pyspark.sql import DataFrame, SparkSession
from sievemill.schemas import FEATURE_KEYS, FEATURES

SMALL, MEDIUM, LARGE = 2, 5, 9
REQUEST_SCHEMA = "request_id bigint, received_at timestamp, caller string, body string"
MESSAGE_SCHEMA = "message_id bigint, arrived_at timestamp, payload binary"


def labelled_kernels(spark: SparkSession) -> DataFrame:
    """Create 90 kernel samples whose features all equal their label."""
    label = f"array({SMALL}, {MEDIUM}, {LARGE})[id % 3]"
    features = (f"double({label}) AS {name}" for name in FEATURES)
    return spark.range(90, numPartitions=2).selectExpr(
        "id AS sample_id", *features, f"{label} AS target"
    )


def record(size: float, **overrides) -> dict:
    return dict.fromkeys(FEATURE_KEYS, size) | overrides


def body(*sizes: float, **extra_fields) -> str:
    return json.dumps(
        {"features": [record(size) for size in sizes]} | extra_fields, indent=1
    )


def message(timestamp: float, count: int, producer: str = "worker") -> bytes:
    return json.dumps(
        {
            "timestamp": timestamp,
            "num_predictions": count,
            "metadata": {"producer": producer},
        }
    ).encode()
