"""Tests for the command-line interface."""

import pytest

from keyloom import cli
from keyloom.jobs import JOBS
from keyloom.session import build_session
from keyloom.sources.warehouse import Warehouse
from tests.datasets import card, sale
from tests.support import by_first, settings


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_job_parameters_become_options(spark, data_dir_of, output):
    data_dir = data_dir_of(transaction_orig=[sale(1), sale(2, product_id=5)])
    cli.main(["inspect_product_sales", data_dir, "--product-id", "5", "--save", output])
    assert set(by_first(spark.read.parquet(output))) == {2}


def test_job_writes_tables_and_prints_result(spark, data_dir_of, output, capsys):
    cli.main(
        ["build_addresses", data_dir_of(customer_orig=[card(1)]), "--output", output]
    )
    assert "1 Mill Lane" in capsys.readouterr().out
    assert Warehouse(spark, output).read("addresses").count() == 2


def test_cluster_config_overrides_recommended_default(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(key) == "true"
    with settings(spark, {key: "false"}):
        assert build_session().conf.get(key) == "false"
