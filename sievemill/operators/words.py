"""Word count operators. Lines are split on single spaces with no normalization, and empty tokens are kept."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
)

from sievemill.frames import folded
from sievemill.functions.text import lines_of, tokens

# A frequent-items sketch tracking m items has a maximum count error of _SKETCH_ERROR * total_tokens / m.
_SKETCH_ERROR = 3.5


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode the `line` column into one `word` row per token."""
    return lines.select(explode(tokens(col("line"))).alias("word"))


def explode_lines(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode each non-null document into one `line` row per line of text."""
    return documents.select(explode(lines_of(col(text_col))).alias("line"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Return `word` and `count` for a batch or streaming DataFrame, with partial aggregation before the shuffle."""
    return explode_words(lines).groupBy("word").count()


def sort_by_frequency(counts: DataFrame) -> DataFrame:
    """Sort by descending count. Breaking ties by word also avoids partition skew from the many rare words."""
    return counts.orderBy(desc("count"), "word")


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` most frequent words with their rank in `place`. The limit is applied before ranking."""
    rank = row_number().over(Window.orderBy(desc("count"), "word"))
    return (
        sort_by_frequency(counts).limit(n).select(rank.alias("place"), "word", "count")
    )


def frequent_words(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return all words with a relative frequency of at least `min_support`, and none below half that threshold.

    Each task maintains a fixed-size sketch whose frequency error is at most `min_support / 4`.
    """
    max_items_tracked = math.ceil(_SKETCH_ERROR / (min_support / 4))
    sketch = call_function(
        "approx_top_k",
        col("word"),
        lit(math.ceil(2 / min_support)),
        lit(max_items_tracked),
    )
    return (
        folded(explode_words(lines))
        .agg(sketch.alias("frequent"), count("*").alias("total_tokens"))
        .select(inline("frequent").alias("word", "approx_count"), "total_tokens")
        .filter(col("approx_count") >= 0.75 * min_support * col("total_tokens"))
    )
