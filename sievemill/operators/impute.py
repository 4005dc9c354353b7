"""Impute missing values with global column means.

The means are computed in one aggregation and embedded in the plan as literals, so the input rows are
never shuffled. The variants differ in which values count as missing and in the output type.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    count,
    isnan,
    lit,
    nullifzero,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from sievemill.functions.names import column


def compute_column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the mean of each column's non-null values, as a double."""
    return df.agg(*(avg(column(name).cast("double")).alias(name) for name in columns))


def fill_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and replace nulls with the column mean.

    NaN is not treated as missing, so it is preserved and propagates to the mean. An all-null column stays null.
    """
    means = compute_column_means(df, columns).first().asDict()
    return df.withColumns(
        {
            name: coalesce(column(name).cast("double"), lit(means[name]))
            for name in columns
        }
    )


def impute_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN with the mean of the remaining values, preserving each column's type.

    The mean of an integer column is truncated toward zero. Raises ValueError if all of a column's values are missing.
    """
    dtypes = {name: df.schema[name].dataType for name in columns}
    valid_values = {
        name: (
            when(~isnan(column(name)), column(name))
            if isinstance(dtype, DoubleType | FloatType)
            else column(name)
        )
        for name, dtype in dtypes.items()
    }
    means = _collect_aggregates(
        df,
        {
            name: (
                _truncated_mean(valid_values[name])
                if isinstance(dtype, IntegralType)
                else avg(valid_values[name])
            )
            for name, dtype in dtypes.items()
        },
    )
    empty_cols = [name for name, mean in means.items() if mean is None]
    if empty_cols:
        raise ValueError(f"no value to take a mean from in: {', '.join(empty_cols)}")
    return df.withColumns(
        {
            name: coalesce(valid_values[name], lit(means[name]).cast(dtypes[name]))
            for name in columns
        }
    )


def _truncated_mean(value: Column) -> Column:
    # Sum as decimal because doubles lose integer precision beyond 2^53.
    return call_function(
        "div", F.sum(value.cast("decimal(20,0)")), nullifzero(count(value))
    )


def _collect_aggregates(df: DataFrame, aggregates: Mapping[str, Column]) -> dict:
    return (
        df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict()
    )
