"""Quality gate that selects numeric columns as model features by completeness and cardinality."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from sievemill.functions.names import column
from sievemill.functions.numbers import is_missing
from sievemill.operators.profile import (
    MOMENTS,
    estimated_profile,
    exact_profile,
    numeric_columns,
)

log = logging.getLogger(__name__)

# Thirty times the relative standard error of the distinct-count sketch.
_BORDERLINE_MARGIN = 0.25


@dataclass(frozen=True)
class QualityGate:
    """Keeps a column whose missing ratio is below `max_missing` and whose unique ratio is at least `min_unique`.

    Cardinality grows more slowly than row count, so large tables need a far lower `min_unique` than the default.
    """

    max_missing: float = 0.3
    min_unique: float = 0.3

    def failed_tests(self) -> Column:
        """For a row of a column profile: 'missing', 'unique', 'missing; unique', or '' if it passes."""
        return concat_ws(
            "; ",
            when(_row_ratio("n_missing") >= self.max_missing, "missing"),
            when(_row_ratio("n_distinct") < self.min_unique, "unique"),
        )

    def with_verdicts(self, profile_df: DataFrame) -> DataFrame:
        """Add `missing_ratio`, `unique_ratio`, `kept` and `reason` to a column profile."""
        return profile_df.withColumns(
            {
                "missing_ratio": _row_ratio("n_missing"),
                "unique_ratio": _row_ratio("n_distinct"),
                "kept": self.failed_tests() == "",
                "reason": self.failed_tests(),
            }
        )


def quality_report(
    df: DataFrame, gate: QualityGate, id_columns: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Return the counts, ratios and gate result of every numeric column except the ID columns."""
    profile_fn = exact_profile if exact else estimated_profile
    return gate.with_verdicts(
        profile_fn(df, _get_candidate_columns(df, id_columns)).drop("n_null")
    )


@dataclass(frozen=True)
class ColumnQualityResult:
    """The quality gate result for one column. The unique ratio is exact unless `estimated` is true."""

    column_name: str
    missing_ratio: float
    unique_ratio: float
    kept: bool
    reason: str
    estimated: bool


@dataclass(frozen=True)
class QualityAssessment:
    """The result for each numeric column, in schema order, and the `MOMENTS` of the columns that pass."""

    report: list[ColumnQualityResult]
    moments: list[Row]

    @property
    def features(self) -> list[str]:
        return [stats.column_name for stats in self.moments]


def assess_quality(
    df: DataFrame,
    gate: QualityGate,
    id_columns: Sequence[str] = (),
    screen: bool = False,
) -> QualityAssessment:
    """Apply the gate and log each column's result. The same scan computes the statistics for imputation and scaling.

    Exact distinct counts shuffle the values. With `screen`, sketches estimate the counts instead, and only
    columns whose outcome could depend on the sketch error are counted exactly. The same columns pass either way.

    Raises ValueError if there are no rows, no numeric columns or no columns that pass.
    """
    candidates = _get_candidate_columns(df, id_columns)
    approx_stats = {
        row.column_name: row
        for row in gate.with_verdicts(
            estimated_profile(df, candidates, MOMENTS)
        ).collect()
    }
    exact_cols = [
        name
        for name in candidates
        if not screen or _is_borderline(approx_stats[name], gate)
    ]
    exact_stats = (
        gate.with_verdicts(exact_profile(df, exact_cols)).collect()
        if exact_cols
        else []
    )
    merged_stats = approx_stats | {row.column_name: row for row in exact_stats}
    report = [
        ColumnQualityResult(
            name,
            row.missing_ratio,
            row.unique_ratio,
            row.kept,
            row.reason,
            name not in exact_cols,
        )
        for name, row in zip(candidates, map(merged_stats.get, candidates))
    ]
    for result in report:
        unique_text = (
            f"about {result.unique_ratio:.2g}"
            if result.estimated
            else f"{result.unique_ratio:.6g}"
        )
        outcome = "kept" if result.kept else f"rejected ({result.reason})"
        log.info(
            "column %s: missing %.6g, unique %s, %s",
            result.column_name,
            result.missing_ratio,
            unique_text,
            outcome,
        )
    if not any(result.kept for result in report):
        raise ValueError(f"no column passes {gate}")
    return QualityAssessment(
        report, [approx_stats[result.column_name] for result in report if result.kept]
    )


def get_passing_columns(
    df: DataFrame, gate: QualityGate, id_columns: Sequence[str] = ()
) -> list[str]:
    """Return the columns that pass the gate, in schema order."""
    return assess_quality(df, gate, id_columns, screen=True).features


def compare_quality_gates(
    df: DataFrame, gates: Sequence[QualityGate], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each gate's passing columns and the number of rows complete in them. All gates share two scans."""
    candidates = _get_candidate_columns(df, id_columns)
    pass_flags = array(*(gate.failed_tests() == "" for gate in gates))
    pass_flags_by_column = dict(
        exact_profile(df, candidates).select("column_name", pass_flags).collect()
    )
    missing_flags = {name: is_missing(column(name)).cast("int") for name in candidates}

    def summarize_gate(index: int, gate: QualityGate) -> Column:
        passing_cols = [
            name for name in candidates if pass_flags_by_column[name][index]
        ]
        return struct(
            lit(gate.max_missing).alias("max_missing"),
            lit(gate.min_unique).alias("min_unique"),
            lit(len(passing_cols)).alias("n_kept"),
            lit(",".join(passing_cols)).alias("kept_columns"),
            count_if(
                sum((missing_flags[name] for name in passing_cols), lit(0)) == 0
            ).alias("n_complete_rows"),
        )

    gate_summaries = array(*(summarize_gate(i, gate) for i, gate in enumerate(gates)))
    return df.agg(gate_summaries.alias("outcomes")).select(inline("outcomes"))


def _get_candidate_columns(df: DataFrame, id_columns: Sequence[str]) -> list[str]:
    if df.isEmpty():
        raise ValueError("the table has no rows")
    candidates = numeric_columns(df, excluding=id_columns)
    if not candidates:
        raise ValueError("the table has no numeric column")
    return candidates


def _is_borderline(stats: Row, gate: QualityGate) -> bool:
    threshold = gate.min_unique * stats.n_rows
    return (
        stats.missing_ratio < gate.max_missing
        and abs(stats.n_distinct - threshold) <= _BORDERLINE_MARGIN * threshold + 2
    )


def _row_ratio(count_col: str) -> Column:
    return col(count_col) / col("n_rows")
