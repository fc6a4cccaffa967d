"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tests.support import sample_dir
from tillworks import cli
from tillworks.plans import SAMPLE_SIGNING_KEY
from tillworks.schemas import PRODUCTS_SCHEMA
from tillworks.sources.tables import load, read_table, get_table_path


@pytest.mark.parametrize(
    "command", [[], ["query"], ["stream-bulk-orders"], ["query", "token_verify"]]
)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: tillworks" in capsys.readouterr().out


def test_job_accepts_parameters_as_options(spark, tmp_path):
    cli.main(["generate-catalog", "--size", "7", "--output", str(tmp_path)])
    assert read_table(spark, str(tmp_path), PRODUCTS_SCHEMA).count() == 7


def test_query_prints_and_saves_results(spark, tmp_path, capsys):
    options = [
        "--data-dir",
        sample_dir("sf0.001"),
        "--ids",
        "-5",
        "-6",
        "--save-to",
        str(tmp_path),
    ]
    cli.main(["query", "product_by_id", *options])
    assert capsys.readouterr().out.count("Not found") == 2
    assert read_table(spark, str(tmp_path), "wanted_id bigint").count() == 2


def test_stream_requires_key_file_and_runs_to_completion(spark, tmp_path):
    requests_path = get_table_path(sample_dir("sf0.001"), "gateway_requests")
    command = ["stream-request-audit", "--gateway-requests", requests_path]
    command += [
        "--audit",
        f"{tmp_path}/audit",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    with pytest.raises(SystemExit, match="2"):
        cli.main(command)

    (tmp_path / "key").write_text(f"{SAMPLE_SIGNING_KEY}\n")
    cli.main([*command, "--key-file", f"{tmp_path}/key"])
    audit = spark.read.parquet(f"{tmp_path}/audit")
    assert (
        audit.count() == load(spark, sample_dir("sf0.001"), "gateway_requests").count()
    )
    assert not audit.filter("outcome = 'allowed'").isEmpty()
