"""Helpers for quoting identifiers and normalizing file headers into valid column names."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots, hyphens or backticks."""
    return col(quote_identifier(name))


def normalize_column_names(
    header: Iterable[str], reserved: Iterable[str] = ()
) -> tuple[str, ...]:
    """Lowercase header names and replace dots and hyphens with underscores.

    Raises ValueError if the normalized names collide with each other or with a `reserved` name.
    """
    names = tuple(name.lower().replace(".", "_").replace("-", "_") for name in header)
    collisions = sorted(
        name for name, count in Counter([*names, *reserved]).items() if count > 1
    )
    if collisions:
        raise ValueError(f"header names collide as: {', '.join(collisions)}")
    return names
