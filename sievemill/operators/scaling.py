"""Feature imputation and standardisation, fitted in one pass and reusable on new data."""

import math
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, expr, lit

from sievemill.frames import create_local_df
from sievemill.functions.literals import sql_double
from sievemill.functions.names import column, quote_identifier
from sievemill.functions.numbers import fill_non_finite
from sievemill.operators.profile import MOMENTS, integer_columns, aggregate_per_column
from sievemill.sources.folders import read_manifest, write_manifest


@dataclass(frozen=True)
class ColumnScale:
    """A column's fill value, and its mean and sample standard deviation after imputation."""

    name: str
    fill: float | None
    mean: float | None
    std: float

    def filled(self) -> Column:
        """Return the column as a double, with null, NaN and infinity replaced by the fill value."""
        return fill_non_finite(self.name, self.fill)

    def standardized(self) -> Column:
        """Return the z-score of the already imputed column; 0 if it is constant or has no values."""
        if self.std == 0:
            return lit(0.0)
        return expr(
            f"({quote_identifier(self.name)} - {sql_double(self.mean)}) * {sql_double(1 / self.std)}"
        )


@dataclass(frozen=True)
class Scaling:
    """The scaling parameters of a model's features, in feature order."""

    columns: tuple[ColumnScale, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], truncate_integers: bool = False
    ) -> "Scaling":
        """Fit on the finite values. With `truncate_integers`, the fill values of integer columns are truncated."""
        moments = {
            stats.column_name: stats
            for stats in aggregate_per_column(
                df, features, n_rows="count(*)", **MOMENTS
            ).collect()
        }
        return cls.from_moments(
            [moments[name] for name in features],
            integer_columns(df) if truncate_integers else (),
        )

    @classmethod
    def from_moments(
        cls, moments: Sequence[Row], integer_features: Collection[str] = ()
    ) -> "Scaling":
        """Build a scaling from precomputed `MOMENTS`, truncating the fill values of `integer_features`."""
        return cls(
            tuple(
                _scale_from_stats(stats, stats.column_name in integer_features)
                for stats in moments
            )
        )

    @property
    def names(self) -> list[str]:
        return [scale.name for scale in self.columns]

    def require_values(self) -> "Scaling":
        """Return this scaling, or raise ValueError if a feature had no finite value to fit on."""
        empty_features = [scale.name for scale in self.columns if scale.fill is None]
        if empty_features:
            raise ValueError(
                f"no finite value to fit on in: {', '.join(empty_features)}"
            )
        return self

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute null, NaN and infinite feature values."""
        return df.withColumns({scale.name: scale.filled() for scale in self.columns})

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace the features with their standardised values.

        Also adds the MLlib vectors `raw_features` (imputed) and `features` (standardised), which are
        only computed if they are selected.
        """
        scaled_cols = {scale.name: scale.standardized() for scale in self.columns}
        vector_cols = {
            "raw_features": array_to_vector(array(*map(column, self.names))),
            "features": array_to_vector(array(*scaled_cols.values())),
        }
        return self.fill(df).withColumns(scaled_cols | vector_cols)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with its 1-based position, mean and standard deviation."""
        rows = (
            [scale.name, i + 1, scale.mean, scale.std]
            for i, scale in enumerate(self.columns)
        )
        return create_local_df(
            spark, rows, "column_name string, feature_no int, mean double, std double"
        )

    def to_manifest(self) -> dict:
        return asdict(self)

    @classmethod
    def from_manifest(cls, manifest: dict) -> "Scaling":
        return cls(tuple(ColumnScale(**scale) for scale in manifest["columns"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling, overwriting any existing model at `path`."""
        write_manifest(spark, path, self.to_manifest())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        """Load a saved scaling, or the scaling of a saved cluster model."""
        return cls.from_manifest(read_manifest(spark, path))


def _scale_from_stats(stats: Row, truncate_fill: bool) -> ColumnScale:
    """Derive the imputed column's moments from those of its finite values, avoiding a second pass."""
    if stats.n_values == 0 or stats.lowest == stats.highest:
        return ColumnScale(stats.column_name, stats.lowest, stats.lowest, 0.0)
    fill_value = float(math.trunc(stats.mean)) if truncate_fill else stats.mean
    imputed_ratio = 1 - stats.n_values / stats.n_rows
    offset = fill_value - stats.mean
    variance = (
        (stats.variance + imputed_ratio * offset**2)
        * stats.n_values
        / (stats.n_rows - 1)
    )
    return ColumnScale(
        stats.column_name,
        fill_value,
        stats.mean + imputed_ratio * offset,
        math.sqrt(variance),
    )
