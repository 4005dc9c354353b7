"""Tests for loading and validating the product export. The malformed lines are synthetic."""

import math
from dataclasses import astuple

import pytest
from pyspark.errors import AnalysisException

from sievemill.operators import ingest
from sievemill.operators.ingest import ErrorBudget
from sievemill.plans import load
from sievemill.sources.export import read_export
from sievemill.sources.tables import ParquetDatabase
from tests.support import assert_rows, session_settings, write_files

HEADER = b"code\tname\tsaturated-fat\tsalt\tscans\n"
FILES = {
    "a.tsv": HEADER
    + b'007\tOats\t1.5\tn/a\t3\n\t"Rye"\tNaN\t1,5\t\n\n1\xfe\xff2\t\xe9\t"2"\t 4\t-1\n',
    "b.tsv": HEADER + b'008\t"Tab\there"\t5\t6\t7\n009\tShort\n007\tOats\t1.5\tn/a\t3',
}


@pytest.fixture
def path(tmp_path):
    return write_files(tmp_path / "export", FILES)


@pytest.fixture
def database(spark, tmp_path):
    return ParquetDatabase(spark, str(tmp_path / "database"))


def test_load_with_error_budget_skips_malformed_lines(spark, path, database):
    stats = load.load_with_error_budget(
        spark, path, ["saturated_fat", "prediction", "salt"], database
    )
    expected = [
        ("007", 1.5, None),
        ("007", 1.5, None),
        ("", math.nan, None),
        ("1�2", None, None),
    ]
    assert_rows(database.table("products").read(), expected)
    assert database.table("predicts").read().columns == [
        "code",
        "saturated_fat",
        "salt",
        "prediction",
    ]
    assert sorted(stats) == [
        ("code", "string", 4, 4, 3),
        ("salt", "double", 4, 0, 0),
        ("saturated_fat", "double", 4, 3, 2),
    ]


def test_exceeding_error_budget_loads_no_rows(spark, path, database):
    with pytest.raises(load.ErrorBudgetExceeded, match="3 of the 7"):
        load.load_with_error_budget(
            spark, path, ["salt"], database, ErrorBudget(max_lines=2)
        )
    assert database.table("products").read().isEmpty()


@pytest.mark.parametrize(
    ("n_bad", "n_lines", "exceeded"),
    [(1000, 1000, False), (1001, 100_100, False), (1001, 100_099, True), (0, 0, False)],
)
def test_error_budget_is_exceeded_only_above_both_limits(n_bad, n_lines, exceeded):
    assert ErrorBudget().exceeded(n_bad, n_lines) is exceeded


def test_load_by_header_keeps_every_line(spark, path, database):
    products_df = load.load_by_header(
        spark, path, ["saturated-fat", "salt", "salt"], database
    ).read()
    assert products_df.dtypes == [
        ("code", "string"),
        ("salt", "float"),
        ("saturated-fat", "float"),
    ]
    oats = ("007", 0.0, 1.5)
    others = [
        (None, 1.0, 0.0),
        (None, None, None),
        ("1�2", 4.0, 2.0),
        ("008", 6.0, 5.0),
        ("009", None, None),
    ]
    assert_rows(products_df, [oats, oats, *others])


def test_load_by_position_truncates_long_codes_and_appends(spark, tmp_path, database):
    path = write_files(
        tmp_path / "export", {"a.tsv": "any\theader\n" + "é" * 300 + "\t2.5\tsurplus\n"}
    )
    for _ in range(2):
        products_table = load.load_by_position(
            spark, path, database, {"code": 1, "fat": 2}
        )
    assert_rows(products_table.read(), [("é" * 255, 2.5)] * 2)


def test_invalid_inputs_raise_descriptive_errors(spark, path, database, tmp_path):
    with pytest.raises(ValueError, match="at least one column"):
        load.load_with_error_budget(spark, path, [], database)
    with pytest.raises(ValueError, match="no field named 'sugar'"):
        load.load_by_header(spark, path, ["sugar"], database)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load.load_by_header(spark, f"{path}/absent.tsv", ["salt"], database)
    with pytest.raises(ValueError, match="no header"):
        read_export(spark, write_files(tmp_path / "blank", {"a.tsv": ""}))


def test_quarantine_preserves_raw_bytes_of_bad_lines(spark, path, tmp_path):
    quarantined_df = load.quarantine_bad_lines(
        read_export(spark, path), str(tmp_path / "bad"), ErrorBudget(2, 0.4)
    )
    expected = [
        (b"", 1, 0, "too_few_fields", True),
        (b"009\tShort", 2, 9, "too_few_fields", True),
        (b'008\t"Tab\there"\t5\t6\t7', 6, 20, "too_many_fields", True),
    ]
    assert_rows(quarantined_df, expected)


def test_parses_export_with_inferred_schema(spark, path):
    export = read_export(spark, path)
    fields = ingest.infer_fields(export)
    assert list(map(astuple, fields)) == [
        (1, "code", 5, "string"),
        (2, "name", 6, "string"),
        (3, "saturated-fat", 5, "double"),
        (4, "salt", 5, "string"),
        (5, "scans", 4, "integer"),
    ]
    parsed_df = ingest.parse_with_schema(export, ingest.build_schema(fields))
    assert parsed_df.count() == 6
    assert_rows(parsed_df.filter("code = '008'"), [("008", "Tab\there", 5.0, "6", 7)])


def test_profile_fields_counts_bytes_of_well_formed_lines(spark, path):
    profile_df = ingest.profile_fields(read_export(spark, path)).filter(
        "field_no IN (1, 3)"
    )
    assert_rows(
        profile_df, [(1, "code", 4, 3, 2, 2, 4), (3, "saturated-fat", 4, 4, 2, 3, 3)]
    )


def test_numeric_audit_reports_how_invalid_values_are_coerced(spark, path):
    audit_df = ingest.audit_numeric_values(read_export(spark, path), ["salt"])
    assert_rows(
        audit_df,
        [("salt", "n/a", 2, 0.0), ("salt", "1,5", 1, 1.0), ("salt", " 4", 1, 4.0)],
    )


def test_loads_data_lines_identical_to_header(spark, tmp_path, database):
    path = write_files(
        tmp_path / "in",
        {"a.tsv": "code\tfat\n1\t2\ncode\tfat\ncode\tfat", "b.tsv": "code\tfat\n"},
    )
    products_table = load.load_by_position(spark, path, database, {"code": 1, "fat": 2})
    assert_rows(products_table.read(), [("1", 2.0), ("code", 0.0), ("code", 0.0)])
    strict_db = ParquetDatabase(spark, str(tmp_path / "strict"))
    load.load_with_error_budget(spark, path, ["fat"], strict_db)
    assert_rows(
        strict_db.table("products").read(), [("1", 2.0), ("code", None), ("code", None)]
    )


def test_files_with_different_headers_are_mapped_by_name_or_rejected(
    spark, tmp_path, database
):
    files = {
        "a.tsv": "code\tfat\tsalt\na\t1\t2\n",
        "b 1.tsv": "code\tsalt\tfat\nb\t4\t3\ncode\tfat\tsalt\n",
    }
    path = write_files(tmp_path / "in", files)
    strict_db = ParquetDatabase(spark, str(tmp_path / "strict"))
    load.load_with_error_budget(spark, path, ["fat", "salt"], strict_db)
    assert_rows(
        strict_db.table("products").read(),
        [("a", 1.0, 2.0), ("b", 3.0, 4.0), ("code", None, None)],
    )
    with pytest.raises(
        ValueError, match=r"a\.tsv has another header than .*b%201\.tsv"
    ):
        load.load_by_position(spark, path, database, {"code": 1, "fat": 2})

    write_files(tmp_path / "in", {"c.tsv": "fat\tcode\n5\tc\n"})
    with pytest.raises(ValueError, match=r"c\.tsv has no field named 'salt'"):
        load.load_with_error_budget(spark, path, ["fat", "salt"], strict_db)
    products_df = load.load_by_header(
        spark, path, ["fat", "salt"], database, keep_source=True
    ).read()
    expected = [
        ("a", 1.0, 2.0, "a"),
        ("b", 3.0, 4.0, "1"),
        ("code", 0.0, 0.0, "1"),
        ("c", 5.0, None, "c"),
    ]
    assert_rows(
        products_df.selectExpr("code", "fat", "salt", "substr(source_file, -5, 1)"),
        expected,
    )


def test_large_file_is_split_across_partitions_and_only_header_is_dropped(
    spark, tmp_path
):
    path = write_files(tmp_path, {"a.tsv": "code\tfat\n" * 1000 + "1\t2\n" * 1000})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_export(spark, path).lines
        assert (
            lines_df.filter("line = binary('1\t2')")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 1
        )
        assert_rows(
            lines_df.groupBy("line").count(), [(b"code\tfat", 999), (b"1\t2", 1000)]
        )
