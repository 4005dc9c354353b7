"""End-to-end tests for the command-line interface."""

import pytest

from sievemill.cli import main
from sievemill.schemas import FEATURE_KEYS
from sievemill.sources.tables import ParquetDatabase
from sievemill.streaming.tables import KeyedTable
from tests.kernels import LARGE, SMALL, body
from tests.support import assert_rows, write_files

CONFIG = """
database = "{0}/database"
topic = "{0}/topic"
split = {{ labelled_files = "{0}/kernels.csv", folder = "{0}/split", test_share = 0.25 }}
model = {{ path = "{0}/model", boosting = {{ rounds = 1, depth = 1 }} }}
"""


def test_train_score_consume_and_check_model_commands(spark, tmp_path):
    lines = [
        ",".join([*FEATURE_KEYS, "Type"]),
        *(",".join([str(size)] * 8) for size in [SMALL, LARGE] * 10),
    ]
    write_files(
        tmp_path,
        {"kernels.csv": "\r\n".join(lines), "job.toml": CONFIG.format(tmp_path)},
    )
    assert main(["run-training", f"{tmp_path}/job.toml"]) == 0
    assert main(["score", f"{tmp_path}/job.toml"]) == 0

    predictions_df = (
        ParquetDatabase(spark, f"{tmp_path}/database").table("model_predictions").read()
    )
    assert_rows(
        predictions_df.selectExpr("id", "area = result"),
        [(row_id, True) for row_id in range(1, 11)],
    )
    assert (
        main(
            [
                "consume",
                f"{tmp_path}/topic",
                f"{tmp_path}/consumer",
                "--keep",
                "producer-totals",
            ]
        )
        == 0
    )
    assert_rows(
        KeyedTable.open(spark, f"{tmp_path}/consumer/producer_totals")
        .read()
        .drop("producer"),
        [(2, 10, 4)],
    )
    cases_dir = write_files(
        tmp_path / "cases", {"wrong.json": body(SMALL, Type=[[LARGE]])}
    )
    assert main(["check-model", cases_dir, f"{tmp_path}/model"]) == 1


def test_infer_schema_load_export_and_profile_table_commands(spark, tmp_path, capsys):
    export_dir = write_files(
        tmp_path / "export", {"a.tsv": "code\tfat-g\tsalt\n01\t1.5\t\n02\t2\t\n"}
    )
    main(["infer-schema", export_dir])
    assert capsys.readouterr().out == "code STRING,`fat-g` DOUBLE,salt STRING\n"
    main(
        [
            "load-export",
            export_dir,
            f"{tmp_path}/database",
            "--columns",
            "fat_g",
            "salt",
        ]
    )
    main(["profile-table", f"{tmp_path}/database", "products"])
    output_rows = [
        line.replace(" ", "").split("|")
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    kept_by_column = {cells[1]: cells[-3] for cells in output_rows}
    assert kept_by_column == {"column_name": "kept", "fat_g": "true", "salt": "false"}


def test_query_command_writes_parquet_output(spark, tables, tmp_path):
    assert (
        main(
            [
                "query",
                "quality.save_and_reload_scaling",
                tables,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 9
