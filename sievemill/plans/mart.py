"""Data mart layer that decouples models from database access."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from sievemill.functions.names import column, quote_identifier
from sievemill.functions.numbers import nan_to_null
from sievemill.operators.quality import QualityGate, ColumnQualityResult, assess_quality
from sievemill.operators.scaling import Scaling
from sievemill.schemas import PREDICTION
from sievemill.sources.tables import LOAD_ID, Table


@dataclass(frozen=True)
class MartView:
    """Metadata for a published view: its `spark.table` name, features, scaling and per-column quality results."""

    name: str
    features: list[str]
    scaling: Scaling
    report: list[ColumnQualityResult]


@dataclass(frozen=True)
class DataMart:
    """Prepares tables for models and stores their results. ID columns pass through and are never used as features.

    Jobs that only need pass/fail results can set `screen` to avoid the shuffle required for exact unique ratios.
    """

    gate: QualityGate = QualityGate()
    id_columns: Sequence[str] = ()
    screen: bool = False

    def publish(self, table: Table) -> MartView:
        """Create or replace the `<table>_processed` view with the IDs and numeric columns that pass the quality gate.

        Features are cast to double, and null and NaN values are imputed with the column mean. No rows are dropped.
        """
        return self.publish_rows(table.name, table.read())

    def publish_rows(self, table_name: str, df: DataFrame) -> MartView:
        """Publish the same view as `publish` from an existing DataFrame."""
        quality = assess_quality(df, self.gate, self.id_columns, self.screen)
        imputed_columns = (
            coalesce(
                nan_to_null(column(stats.column_name)), lit(stats.mean_of_present)
            ).alias(stats.column_name)
            for stats in quality.moments
        )
        view_name = quote_identifier(f"{table_name}_processed")
        df.select(
            *map(column, self.id_columns), *imputed_columns
        ).createOrReplaceTempView(view_name)
        return MartView(
            view_name,
            quality.features,
            Scaling.from_moments(quality.moments),
            quality.report,
        )

    def store(
        self, assignments: DataFrame, table: Table, load_id: str | None = None
    ) -> None:
        """Append cluster assignments with the cluster ID cast to float, creating the table if it does not exist."""
        output_df = assignments.withColumn(PREDICTION, col(PREDICTION).cast("float"))
        if load_id is None:
            table.create(output_df.schema)
            table.append(output_df)
        else:
            table.create(output_df.withColumn(LOAD_ID, lit(load_id)).schema)
            table.append_once(output_df, load_id)
