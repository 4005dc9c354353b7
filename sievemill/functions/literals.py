"""Literal expressions for values known when the plan is built, such as model parameters."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays


def sql_double(value: float | None) -> str:
    """Format a double as a full-precision Spark SQL literal. Long expressions are much faster to build as SQL text."""
    return "CAST(NULL AS DOUBLE)" if value is None else f"{float(value)!r}D"


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length as a single expression, whereas `lit` builds one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(entries: Mapping, key_type: str, value_type: str) -> Column:
    """Build a map literal."""
    keys = array_literal(list(entries), key_type)
    values = array_literal(list(entries.values()), value_type)
    return map_from_arrays(keys, values)
