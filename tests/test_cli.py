"""The command line lists the jobs and writes one job's result."""

import os

from tests.comparing import data_dir
from tradewind import __main__ as cli


def test_list_names_every_job(capsys):
    cli.main(["list"])
    names = capsys.readouterr().out.split()
    assert "mart_orders" in names and "seller_shipping_sla" in names and "raw_tables" not in names


def test_job_writes_its_result(spark, scratch):
    out = os.path.join(scratch, "summary")
    cli.main(["job", "segment_summary", "--tables", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["segment", "customers", "mean_monetary"]
    assert written.count() > 0
