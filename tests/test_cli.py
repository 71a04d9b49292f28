"""The command-line entry points run each job with explicit paths."""

import os

from bursa.__main__ import main
from tests.conftest import data_dir


def test_cli_runs_ingest_model_preview_and_monitor(spark, scratch, capsys):
    tables = data_dir("sf0.001")
    assert main(["--work-dir", f"{scratch}/ingest", "ingest", "--topic", f"{tables}/stock_topic.parquet",
                 "--collection", f"{tables}/stock_docs.parquet", "--pattern", "2023-06-2"]) == 0
    assert os.path.isdir(f"{scratch}/ingest/collection/_log")
    assert main(["--work-dir", f"{scratch}/model", "model", "--collection", f"{tables}/stock_docs.parquet"]) == 0
    assert "weight" in capsys.readouterr().out
    assert main(["preview", "--collection", f"{tables}/stock_preview.parquet"]) == 0
    assert main(["--work-dir", f"{scratch}/monitor", "monitor", "--topic", f"{tables}/stock_topic.parquet"]) == 0
    assert spark.read.parquet(f"{scratch}/monitor/closes").count() > 0


def test_cli_decodes_values_into_rows_and_quarantine(spark, scratch, capsys):
    tables = data_dir("sf0.001")
    assert main(["--work-dir", f"{scratch}/decode", "decode", "--values", f"{tables}/stock_values.parquet",
                 "--registry", f"{tables}/schema_registry.parquet"]) == 0
    assert "quarantined values" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch}/decode/values/_rejected=false").count() > 0
