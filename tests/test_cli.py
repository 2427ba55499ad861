"""The command line runner lists and runs jobs."""

import inspect

from shelfmart.__main__ import main
from shelfmart.plans.registry import JOBS


def test_every_job_takes_spark_and_tables(capsys):
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "tables_dir"], name
    assert main(["--list"]) == 0
    assert "fact_grid_prices" in capsys.readouterr().out


def test_runs_a_job_to_parquet(spark, tiny, tmp_path):
    out = str(tmp_path / "facts")
    assert main(["fact_api_prices", tiny, out]) == 0
    assert spark.read.parquet(out).count() == JOBS["fact_api_prices"](spark, tiny).count()
