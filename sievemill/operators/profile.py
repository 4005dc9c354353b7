"""Column profiles. Each takes one scan, regardless of the number of columns."""

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    covar_pop,
    expr,
    get,
    isnan,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
)

from sievemill.frames import folded, create_local_df, union_by_name
from sievemill.functions.literals import array_literal, sql_double
from sievemill.functions.names import column, quote_identifier
from sievemill.functions.numbers import fill_non_finite, is_missing

# 2^14 HyperLogLog registers: a relative standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
_MISSING_COUNT_SQL = "count_if({0} IS NULL OR isnan({0}))"
_NON_MISSING_MEAN_SQL = "avg(nanvl(double({0}), NULL))"
_FINITE_VALUE_SQL = "IF(abs(double({0})) < double('inf'), double({0}), NULL)"
# Metrics for `aggregate_per_column`. All but the last use only finite values.
MOMENTS = {
    "n_values": f"count({_FINITE_VALUE_SQL})",
    "mean": f"avg({_FINITE_VALUE_SQL})",
    "variance": f"var_pop({_FINITE_VALUE_SQL})",
    "lowest": f"min({_FINITE_VALUE_SQL})",
    "highest": f"max({_FINITE_VALUE_SQL})",
    "mean_of_present": _NON_MISSING_MEAN_SQL,
}


def numeric_columns(rows: DataFrame, excluding: Sequence[str] = ()) -> list[str]:
    """Return the names of the integer, float and decimal columns, in schema order."""
    numeric_names = (
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_names if name not in excluding]


def integer_columns(rows: DataFrame) -> list[str]:
    """Return the names of the integer columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `n_rows` for each table, counted in one job."""
    count_dfs = [
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    ]
    return union_by_name(count_dfs)


def aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **metrics: str
) -> DataFrame:
    """Compute the same metrics for many columns at once, returning one row per group and `column_name`.

    Each metric is a SQL aggregate expression with `{0}` as the column placeholder.
    """
    struct_template = f"struct({', '.join(f'{metric} AS {name}' for name, metric in metrics.items())})"
    metric_structs = expr(
        f"array({', '.join(struct_template.format(quote_identifier(name)) for name in columns)})"
    )
    return (
        rows.groupBy(*by)
        .agg(metric_structs.alias("_entries"))
        .select(*by, posexplode("_entries").alias("_at", "_entry"))
        .select(
            *by,
            array_literal(columns, "string")[col("_at")].alias("column_name"),
            "_entry.*",
        )
    )


def nullify_non_finite(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and replace NaN and infinity with null, so that aggregates skip them."""
    return rows.withColumns({name: fill_non_finite(name, None) for name in columns})


def exact_profile(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `n_null`, `n_missing` (null or NaN) and `n_distinct` (including null) per group and column.

    Values are unpivoted into one column per data type, so no lossy cast merges distinct values and rows stay
    narrow, whereas multiple `count_distinct` calls add a field per input column. The shuffle is keyed by
    value and pre-aggregated on the map side, so frequent values and large groups do not cause skew.
    """
    dtypes = [
        _widen_float_type(rows.schema[name].dataType).simpleString() for name in columns
    ]
    value_cols = {dtype: f"_slot_{i}" for i, dtype in enumerate(dict.fromkeys(dtypes))}

    def build_struct_sql(index: int) -> str:
        values = (
            f"CAST({quote_identifier(columns[index]) if dtype == dtypes[index] else 'NULL'} AS {dtype}) AS {value_col}"
            for dtype, value_col in value_cols.items()
        )
        return f"struct({index} AS _column, {', '.join(values)})"

    is_null = expr(
        " AND ".join(f"{value_col} IS NULL" for value_col in value_cols.values())
    )
    is_nan = isnan(value_cols["double"]) if "double" in value_cols else lit(False)
    value_count = col("count")
    return (
        rows.select(
            *by,
            expr(
                f"inline(array({', '.join(map(build_struct_sql, range(len(columns))))}))"
            ),
        )
        .groupBy(*by, "_column", *value_cols.values())
        .count()
        .groupBy(*by, "_column")
        .agg(
            F.sum(value_count).alias("n_rows"),
            F.sum(when(is_null, value_count).otherwise(0)).alias("n_null"),
            F.sum(when(is_null | is_nan, value_count).otherwise(0)).alias("n_missing"),
            count("*").alias("n_distinct"),
        )
        .withColumn("_column", array_literal(columns, "string")[col("_column")])
        .withColumnRenamed("_column", "column_name")
    )


def estimated_profile(
    rows: DataFrame, columns: Sequence[str], more: Mapping[str, str] | None = None
) -> DataFrame:
    """Like `exact_profile`, but estimate `n_distinct` so only HLL sketches are shuffled. `more` adds extra metrics."""
    approx_distinct_sql = (
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64({{0}}), {SKETCH_BITS}))"
    )
    metrics = {
        "n_rows": "count(*)",
        "n_missing": _MISSING_COUNT_SQL,
        "n_distinct": approx_distinct_sql,
    }
    return aggregate_per_column(folded(rows), columns, **metrics, **(more or {}))


def missing_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_rows`, `n_missing`, `missing_ratio` and the non-missing `mean` per column. Supports streaming."""
    return aggregate_per_column(
        rows,
        columns,
        n_rows="count(*)",
        n_missing=_MISSING_COUNT_SQL,
        missing_ratio=f"try_divide({_MISSING_COUNT_SQL}, count(*))",
        mean=_NON_MISSING_MEAN_SQL,
    )


def column_stats(rows: DataFrame) -> DataFrame:
    """Return the type, non-null count and distinct non-null count of every column, including string columns."""
    types_df = create_local_df(
        rows.sparkSession, rows.dtypes, "column_name string, column_type string"
    )
    counts_df = exact_profile(rows, rows.columns).select(
        "column_name",
        "n_rows",
        (col("n_rows") - col("n_null")).alias("n_non_null"),
        (col("n_distinct") - (col("n_null") > 0).cast("int")).alias("n_distinct"),
    )
    return types_df.join(counts_df, "column_name", "left").fillna(0)


def estimate_quantiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each column's finite values. Every estimate is an observed value."""
    fractions = ", ".join(sql_double(percentile / 100) for percentile in percentiles)
    quantiles_sql = f"percentile_approx({{0}}, array({fractions}), {QUANTILE_ACCURACY})"
    return (
        aggregate_per_column(
            folded(nullify_non_finite(rows, columns)),
            columns,
            n_values="count({0})",
            estimates=quantiles_sql,
        )
        .select(
            "*", posexplode(array_literal(percentiles, "int")).alias("at", "percentile")
        )
        .select(
            "column_name",
            "percentile",
            "n_values",
            get("estimates", "at").alias("value"),
        )
    )


def compute_correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column pair's Pearson `correlation` over the `n_pairs` rows where both are finite.

    Columns are paired in the given order. The correlation is null unless both vary on those rows. The first scan
    finds a power of two that scales each column to near 1, so that squaring cannot overflow. The second
    generates each row's pairs and pre-aggregates them within the task.
    """
    max_abs_values = rows.agg(
        *(F.max(F.abs(fill_non_finite(name, None))) for name in columns)
    ).first()
    scales = (
        math.ldexp(0.5, math.frexp(max_abs or 1)[1]) for max_abs in max_abs_values
    )
    scaled_values = array(
        *(fill_non_finite(name, None) / scale for name, scale in zip(columns, scales))
    )
    x, y = col("x"), col("y")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = when(
        both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
    correlations_df = (
        rows.select(scaled_values.alias("values"))
        .select("values", posexplode("values").alias("a", "x"))
        .filter(x.isNotNull())
        .select("a", "x", posexplode("values").alias("b", "y"))
        .filter((col("a") < col("b")) & y.isNotNull())
        .groupBy("a", "b")
        .agg(count("*").alias("n_pairs"), correlation.alias("correlation"))
    )
    index_pairs = itertools.combinations(range(len(columns)), 2)
    schema = "a int, b int, column_a string, column_b string"
    pairs_df = create_local_df(
        rows.sparkSession,
        ([a, b, columns[a], columns[b]] for a, b in index_pairs),
        schema,
    )
    return (
        pairs_df.join(correlations_df, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, "n_pairs")
    )


def find_incomplete_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a missing value in any of the columns, adding `n_missing` and `missing_columns`."""
    missing_flags = {name: is_missing(column(name)) for name in columns}
    return rows.withColumns(
        {
            "n_missing": sum(flag.cast("int") for flag in missing_flags.values()),
            "missing_columns": concat_ws(
                ",", *(when(flag, name) for name, flag in missing_flags.items())
            ),
        }
    ).filter(col("n_missing") > 0)


def _widen_float_type(dtype: DataType) -> DataType:
    if isinstance(dtype, IntegralType):
        return LongType()
    return DoubleType() if isinstance(dtype, FloatType) else dtype
