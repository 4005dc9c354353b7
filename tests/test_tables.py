"""Tests for consistent behaviour between Parquet and database tables, using Derby embedded in the Spark session."""

import math
from dataclasses import replace

import pytest

from sievemill.frames import create_local_df
from sievemill.sources.tables import ParquetDatabase
from tests.support import assert_rows

SCHEMA = "id bigint, code string, amount double, load_id string"


def make_amounts_df(spark, *values):
    return create_local_df(spark, zip(values), "amount double")


def test_externally_written_table_allows_append_but_rejects_replace(spark, tmp_path):
    table = ParquetDatabase(spark, str(tmp_path)).table("flat")
    make_amounts_df(spark, 1.0).write.parquet(table.path)
    table.append(make_amounts_df(spark, 2.0))
    with pytest.raises(ValueError, match="cannot be replaced"):
        table.replace(make_amounts_df(spark, 3.0))
    assert_rows(spark.read.parquet(table.path), [(1.0,), (2.0,)])
