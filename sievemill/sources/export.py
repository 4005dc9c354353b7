"""Readers that load the wide, tab-separated product export as raw lines.

Spark's CSV reader drops empty lines, replaces invalid bytes and fails to detect ragged rows after column
pruning. The loaders must handle all three cases, so they read each line as raw bytes and split it into
fields with column expressions.
"""

import csv
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from sievemill.frames import union_by_name
from sievemill.functions.text import decode_latin1, split_fields, unquote
from sievemill.sources.files import file_stream_reader
from sievemill.sources.headers import SOURCE_FILE, layouts, located_lines


@dataclass(frozen=True)
class Export:
    """An export's field names and its data lines, stored in the binary column `line`."""

    header: tuple[str, ...]
    lines: DataFrame
    example_file: str = "the export"

    def find(self, name: str) -> int | None:
        """Return the 1-based position of the first matching field, or None. Hyphens match underscores."""
        normalized_header = [field.replace("-", "_") for field in self.header]
        normalized_name = name.replace("-", "_")
        return (
            normalized_header.index(normalized_name) + 1
            if normalized_name in normalized_header
            else None
        )

    def position_of(self, name: str) -> int:
        """Like `find`, but raise ValueError if the field is missing."""
        position = self.find(name)
        if position is None:
            raise ValueError(f"{self.example_file} has no field named {name!r}")
        return position

    def with_fields(self, positions: Mapping[str, int], quoted: bool) -> DataFrame:
        """Add the fields at `positions` as columns decoded with `decode_latin1`. Missing fields are null."""
        fields = split_fields(
            decode_latin1(col("line")), quoted, limit=max(positions.values()) + 1
        )
        columns = {
            name: get("_fields", position - 1) for name, position in positions.items()
        }
        if quoted:
            columns = {name: unquote(column) for name, column in columns.items()}
        return (
            self.lines.withColumn("_fields", fields)
            .withColumns(columns)
            .drop("_fields")
        )


def read_exports(spark: SparkSession, path: str) -> list[Export]:
    """Read an export file, folder or glob pattern and return one `Export` per distinct header.

    The first line of each file is its header. All later lines are data, even if they repeat the header.
    Each line includes its `source_file`.
    """
    exports = split_exports_by_header(
        located_lines(spark.read.text(path, lineSep="\n"))
    )
    if not exports:
        raise ValueError(f"{path} holds no header line")
    return exports


def read_export(spark: SparkSession, path: str) -> Export:
    """Read export files that must share one header. On a mismatch, raise ValueError naming two conflicting files."""
    first_export, *other_exports = read_exports(spark, path)
    if other_exports:
        raise ValueError(
            f"{other_exports[0].example_file} has another header than {first_export.example_file}"
        )
    return replace(first_export, lines=first_export.lines.drop(SOURCE_FILE))


def stream_export(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from export files arriving in a folder. Pass each micro-batch to `split_exports_by_header`."""
    return located_lines(file_stream_reader(spark).text(folder, lineSep="\n"))


def split_exports_by_header(lines_df: DataFrame) -> list[Export]:
    """Return one `Export` per distinct header, ignoring differences in quoting and line endings."""
    exports: dict[tuple[str, ...], Export] = {}
    for layout in layouts(lines_df):
        (field_names,) = map(
            tuple, csv.reader([layout.header.decode(errors="replace")], delimiter="\t")
        )
        existing_dfs = [exports[field_names].lines] if field_names in exports else []
        exports[field_names] = Export(
            field_names,
            union_by_name([*existing_dfs, layout.lines]),
            layout.example_file,
        )
    return list(exports.values())
