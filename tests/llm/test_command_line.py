"""Tests for the corpus query CLI."""

from sievemill.llm.__main__ import main
from tests.support import assert_matches_sql


def test_cli_writes_full_query_result(spark, tables, tmp_path):
    main(["embedding-dedup", tables, str(tmp_path / "groups")])
    output_df = spark.read.parquet(str(tmp_path / "groups"))
    assert (
        output_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_matches_sql(
        output_df.select("vec_id"), "SELECT vec_id FROM embeddings", tables
    )
