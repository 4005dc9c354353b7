"""Parse, validate and profile the raw lines of the product export."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from sievemill.frames import create_local_df
from sievemill.functions.names import column
from sievemill.functions.numbers import (
    double_or_null,
    is_decimal,
    is_integer,
    leading_number,
)
from sievemill.functions.text import (
    decode_latin1,
    count_fields,
    from_byte_text,
    split_fields,
    unquote,
)
from sievemill.schemas import CODE, PREDICTION
from sievemill.sources.export import Export

MAX_CODE_LENGTH = 255
# Inferred types, from narrowest to widest. Each field gets the widest type required by any of its values.
FIELD_TYPES = {"integer": LongType(), "double": DoubleType(), "string": StringType()}


@dataclass(frozen=True)
class ErrorBudget:
    """Thresholds for malformed lines in a load. The budget is exceeded only when both limits are exceeded."""

    max_lines: int = 1000
    max_share: float = 0.01

    def exceeded(self, n_malformed: int, n_lines: int) -> bool:
        return n_malformed > self.max_lines and n_malformed / n_lines > self.max_share


@dataclass(frozen=True)
class InferredField:
    """Schema inference result for one field, based on the full export."""

    field_no: int
    field_name: str
    n_values: int
    inferred_type: str


def is_complete(export: Export) -> Column:
    """Return whether a line's field count matches the header, treating quotes as literal characters."""
    return count_fields(col("line")) == len(export.header)


def bad_lines(export: Export) -> DataFrame:
    """Return lines with the wrong field count, adding `n_fields`, `n_bytes` and the rejection `reason`."""
    has_too_few_fields = col("n_fields") < len(export.header)
    return (
        export.lines.filter(~is_complete(export))
        .withColumns(
            {"n_fields": count_fields(col("line")), "n_bytes": octet_length("line")}
        )
        .withColumn(
            "reason",
            when(has_too_few_fields, "too_few_fields").otherwise("too_many_fields"),
        )
    )


def resolve_load_columns(selected_cols: Sequence[str]) -> list[str]:
    """Return the barcode and selected columns, deduplicated. `prediction` is reserved for the result table."""
    if not selected_cols:
        raise ValueError("select at least one column to load")
    return [
        name for name in dict.fromkeys([CODE, *selected_cols]) if name != PREDICTION
    ]


def parse_products_strict(
    export: Export, columns: Sequence[str], *passthrough_cols: Column | str
) -> DataFrame:
    """Parse each line into a barcode and measures, splitting on every tab. Invalid numbers become null."""
    raw_df = export.with_fields(
        {name: export.position_of(name) for name in columns}, quoted=False
    )
    parsed_cols = {
        name: (from_byte_text if name == CODE else double_or_null)(column(name))
        for name in columns
    }
    return raw_df.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in parsed_cols.items())
    )


def parse_products_lenient(
    export: Export, positions: Mapping[str, int], *passthrough_cols: str
) -> DataFrame:
    """Parse each line into a barcode and float measures, respecting quotes. Any measure text is coerced to a number."""

    def parse_field(name: str) -> Column:
        text = column(name)
        if name == CODE:
            return when(text != "", substring(from_byte_text(text), 1, MAX_CODE_LENGTH))
        return leading_number(text).cast("float")

    raw_df = export.with_fields(positions, quoted=True)
    return raw_df.select(
        *(parse_field(name).alias(name) for name in positions), *passthrough_cols
    )


def infer_fields(export: Export) -> list[InferredField]:
    """Infer the type of every field from all of its values, in one pass that shuffles only counts.

    The barcode is always a string, to preserve leading zeros.
    """
    value = col("value")
    type_rank = (
        when(is_integer(value), 0)
        .when(is_decimal(value) | (value == "NaN"), 1)
        .otherwise(2)
    )
    fields = split_fields(
        decode_latin1(col("line")), quoted=True, limit=len(export.header) + 1
    )
    stats_df = (
        export.lines.select(posexplode(fields).alias("index", "value"))
        .filter((value != "") & (value != '""') & (col("index") < len(export.header)))
        .withColumn("value", unquote(value))
        .groupBy("index")
        .agg(F.count("*"), F.max(type_rank))
    )
    stats_by_index = {
        index: (n_values, list(FIELD_TYPES)[max_rank])
        for index, n_values, max_rank in stats_df.collect()
    }
    inferred_fields = []
    for index, name in enumerate(export.header):
        n_values, type_name = stats_by_index.get(index, (0, "string"))
        inferred_fields.append(
            InferredField(
                index + 1, name, n_values, "string" if name == CODE else type_name
            )
        )
    return inferred_fields


def build_schema(fields: Sequence[InferredField]) -> StructType:
    """Build a schema for `parse_with_schema` from inferred fields, keeping the first of any duplicate names."""
    types: dict[str, str] = {}
    for field in fields:
        types.setdefault(field.field_name, field.inferred_type)
    return StructType(
        [StructField(name, FIELD_TYPES[type_name]) for name, type_name in types.items()]
    )


def parse_with_schema(export: Export, schema: StructType) -> DataFrame:
    """Parse non-empty lines with a schema covering some or all fields. Unparseable values become null."""

    def parse_field(field: StructField) -> Column:
        text = column(field.name)
        value = (
            from_byte_text(text)
            if isinstance(field.dataType, StringType)
            else text.try_cast(field.dataType)
        )
        return when(text != "", value).alias(field.name)

    non_empty_export = Export(
        export.header, export.lines.filter(octet_length("line") > 0)
    )
    raw_df = non_empty_export.with_fields(
        {name: export.position_of(name) for name in schema.names}, quoted=True
    )
    return raw_df.select(*map(parse_field, schema))


def profile_fields(export: Export) -> DataFrame:
    """Compute each field's non-empty, numeric and distinct value counts and maximum length over well-formed lines."""
    index = col("index")
    value = col("value")
    count = col("count")
    is_non_empty = value != ""
    # Keep empty values for the first field so that its total equals the line count.
    stats_df = (
        export.lines.filter(is_complete(export))
        .select(
            posexplode(split_fields(decode_latin1(col("line")))).alias("index", "value")
        )
        .filter(is_non_empty | (index == 0))
        .groupBy("index", "value")
        .count()
        .groupBy("index")
        .agg(
            F.sum(count),
            F.sum(when(is_non_empty, count).otherwise(0)),
            F.sum(when(is_decimal(value), count).otherwise(0)),
            count_if(is_non_empty),
            F.max(length(value)),
        )
    )
    stats_by_index = {i: stats for i, *stats in stats_df.collect()}
    default_stats = [0] * 5
    n_lines = stats_by_index.get(0, default_stats)[0]
    return create_local_df(
        export.lines.sparkSession,
        (
            [i + 1, name, n_lines, *stats_by_index.get(i, default_stats)[1:]]
            for i, name in enumerate(export.header)
        ),
        "field_no bigint, field_name string, n_lines bigint, n_filled bigint, n_numeric bigint, "
        "n_distinct bigint, max_bytes int",
    )


def audit_numeric_values(export: Export, measure_cols: Sequence[str]) -> DataFrame:
    """Report each invalid numeric value in the measure columns, with its frequency and leniently parsed value."""
    raw_df = export.with_fields(
        {name: export.position_of(name) for name in measure_cols}, quoted=False
    )
    measure_structs = array(
        *(
            struct(lit(name).alias("column_name"), column(name).alias("text"))
            for name in measure_cols
        )
    )
    text = col("text")
    return (
        raw_df.filter(is_complete(export))
        .select(inline(measure_structs))
        .filter((text != "") & ~is_decimal(text))
        .groupBy("column_name", from_byte_text(text).alias("raw_text"))
        .agg(F.count("*").alias("n_lines"))
        .withColumn("lenient_value", leading_number(col("raw_text")))
    )
