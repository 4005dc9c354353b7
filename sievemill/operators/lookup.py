"""A many-to-one join that handles data skew by salting hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from sievemill.frames import folded, get_shuffle_partitions
from sievemill.functions.literals import map_literal

# Any key beyond this limit holds under 1% of the rows and is left to Spark's adaptive skew handling.
MAX_HOT_KEYS = 100
_TRACKED_KEYS = 3000
# Salt buckets are hashed to partitions, so each should fill only a fraction of a partition.
_PARTS_PER_PARTITION = 8
MAX_BROADCAST_KEYS = 2_000_000


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, join_key: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Join a fact table to a dimension table in which `join_key` is unique.

    Hot keys are salted by `row_id` into buckets in proportion to their frequency, and only their dimension rows are
    replicated. Null keys never match and are spread across partitions. Neither side is assumed to be small: Spark
    broadcasts the dimension only if its estimated size allows.
    """
    bucket_counts = map_literal(
        _estimate_salt_buckets(fact_df, join_key),
        fact_df.schema[join_key].dataType.simpleString(),
        "bigint",
    )
    n_buckets = coalesce(try_element_at(bucket_counts, col(join_key)), lit(1))
    row_hash = xxhash64(row_id)
    salted_df = fact_df.withColumn(
        "_salt",
        when(col(join_key).isNull(), row_hash).otherwise(pmod(row_hash, n_buckets)),
    )
    replicated_df = dim_df.withColumn("_salt", explode(sequence(lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def prune_dimension(fact_df: DataFrame, dim_df: DataFrame, join_key: str) -> DataFrame:
    """Filter the dimension to the keys in `fact_df`, using a broadcast semi join to avoid shuffling it.

    Returns the dimension unchanged if there are too many keys to broadcast.
    """
    keys_df = fact_df.select(join_key).distinct()
    return (
        dim_df.join(broadcast(keys_df), join_key, "left_semi")
        if keys_df.count() <= MAX_BROADCAST_KEYS
        else dim_df
    )


def _estimate_salt_buckets(df: DataFrame, join_key: str) -> dict:
    """Estimate the number of salt buckets for each hot key in one pass, using a frequent-items sketch.

    An inaccurate estimate affects only partition balance, never the join result.
    """
    total_buckets = _PARTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sketch = call_function(
        "approx_top_k", col(join_key), lit(MAX_HOT_KEYS), lit(_TRACKED_KEYS)
    )
    n_rows, top_keys = folded(df).agg(F.count("*"), sketch).first()
    bucket_counts = {
        value: 1 + total_buckets * count // n_rows
        for value, count in top_keys
        if value is not None
    }
    return {
        value: n_buckets for value, n_buckets in bucket_counts.items() if n_buckets > 1
    }
