"""Column helpers for isolating input columns from an operator's working columns and for building document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    transform,
    xxhash64,
)

from sievemill.functions.names import column

# Column names returned by `document_key`.
DOC_KEY_COLUMNS = ["order", "text_hash"]

_STASH_PREFIX = "carried_"
_NULL_ID_ORDER = 2**63 - 1


def stash_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Prefix the input columns to avoid name collisions, then add the working columns."""
    stashed_columns = (column(name).alias(_STASH_PREFIX + name) for name in df.columns)
    return df.select(*stashed_columns, *alias_columns(working_columns))


def restore_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns saved by `stash_columns` and append `results`, replacing input columns of the same name."""
    input_names = (
        name.removeprefix(_STASH_PREFIX)
        for name in df.columns
        if name.startswith(_STASH_PREFIX)
    )
    restored_names = [name for name in input_names if name.lower() not in results]
    # Select, then rename: inside a lambda, an alias from the same select would take precedence over a working column.
    prefixed_df = df.select(
        *map(carried, restored_names),
        *(value.alias(_STASH_PREFIX + name) for name, value in results.items())
    )
    return prefixed_df.toDF(*restored_names, *results)


def carried(name: str) -> Column:
    """Return a column saved by `stash_columns`, given its original name."""
    return column(_STASH_PREFIX + name)


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column to its dictionary key."""
    return [value.alias(name) for name, value in columns.items()]


def document_key() -> dict[str, Column]:
    """Return two non-null key columns that identify a document even if `doc_id` is null or duplicated.

    Rows with the same id and text share a key. Null ids sort last.
    """
    return {
        "order": coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_ORDER)),
        "text_hash": xxhash64("text"),
    }


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Catalyst does not inline it into downstream expressions."""
    return explode(array(value))
