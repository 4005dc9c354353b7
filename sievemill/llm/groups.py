"""Join group aggregates back to their rows under heavy skew, where one group may hold a third of all rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to its group aggregates on integer keys, allowing Spark to split skewed partitions.

    Adaptive query execution only splits a join partition if both sides come directly from a shuffle, but an aggregate
    would normally reuse its existing partitioning. Recomputing its join keys forces a separate shuffle.
    """
    return df.join(
        aggregates.withColumns({key: col(key).bitwiseXOR(0) for key in keys}), keys, how
    )
