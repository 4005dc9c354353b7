"""Quantile binning that reduces training data to the bin combinations a tree learner can distinguish.

MLlib's trees only split a feature at a few dozen quantiles, so rows with the same label and bins are
equivalent. Aggregating them into weighted rows lets a boosting run scan the full table once and make
its thousands of remaining passes over the aggregate. Every input row is represented.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx

from sievemill.frames import folded
from sievemill.functions.literals import array_literal
from sievemill.functions.names import column
from sievemill.functions.numbers import fill_non_finite
from sievemill.operators.profile import nullify_non_finite

N_BINS = 32
BINS_COLUMN = "_bins"
WEIGHT_COLUMN = "count"
_QUANTILE_ACCURACY = 1000


@dataclass(frozen=True)
class FeatureBins:
    """A feature's lower bin edges and the median used to impute its missing values."""

    name: str
    median: float
    edges: list[float]


@dataclass(frozen=True)
class Binning:
    """The bins of a model's features, in feature order."""

    features: tuple[FeatureBins, ...]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Binning":
        """Fit quantile bins on the finite values in a single pass."""
        probabilities = array_literal([i / N_BINS for i in range(1, N_BINS)], "double")
        finite_df = folded(nullify_non_finite(df, columns))
        quantiles_df = finite_df.agg(
            *(
                percentile_approx(column(name), probabilities, _QUANTILE_ACCURACY)
                for name in columns
            )
        )
        feature_edges = (quantiles or [0.0] for quantiles in quantiles_df.first())
        return cls(
            tuple(
                FeatureBins(name, edges[len(edges) // 2], sorted(set(edges)))
                for name, edges in zip(columns, feature_edges)
            )
        )

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add a vector column of each row's bin indices."""
        return _assemble_bin_vector(self._with_bins(df), self._bin_columns())

    def cells(self, df: DataFrame, label_col: str) -> DataFrame:
        """Aggregate to one row per label and bin vector, weighted by row count."""
        counts_df = (
            self._with_bins(df)
            .groupBy(label_col, *self._bin_columns())
            .agg(count("*").alias(WEIGHT_COLUMN))
        )
        return _assemble_bin_vector(counts_df, self._bin_columns())

    def to_manifest(self) -> dict:
        return asdict(self)

    @classmethod
    def from_manifest(cls, manifest: dict) -> "Binning":
        return cls(tuple(FeatureBins(**feature) for feature in manifest["features"]))

    def _bin_columns(self) -> list[str]:
        return [f"_bin_{i}" for i in range(len(self.features))]

    def _with_bins(self, df: DataFrame) -> DataFrame:
        imputed_cols = {
            f"_filled_{i}": fill_non_finite(feature.name, feature.median)
            for i, feature in enumerate(self.features)
        }
        splits = [[-math.inf, *feature.edges, math.inf] for feature in self.features]
        bucketizer = Bucketizer(
            splitsArray=splits,
            inputCols=list(imputed_cols),
            outputCols=self._bin_columns(),
        )
        return bucketizer.transform(df.withColumns(imputed_cols)).drop(*imputed_cols)


def _assemble_bin_vector(df: DataFrame, bin_cols: Sequence[str]) -> DataFrame:
    # Use 1-based indices because MLlib skips zeros when it collects a feature's values.
    bin_indices = expr(f"array({', '.join(f'{name} + 1' for name in bin_cols)})")
    return df.withColumn(BINS_COLUMN, array_to_vector(bin_indices)).drop(*bin_cols)
