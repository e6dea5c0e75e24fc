"""Command-line entry: list jobs and run one over a table folder."""

from __future__ import annotations

from fxtally.__main__ import job_names, main


def test_lists_the_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("daily_project_volume", "rates_ingest", "daily_volume_refresh"):
        assert name in job_names() and name in out


def test_runs_a_job_into_parquet(spark, data_dir, scratch):
    assert main(["rate_duplicates", f"{data_dir}/sf0.001", f"{scratch}/out"]) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert written.columns == ["date", "symbol", "n_rows", "distinct_rates", "min_rate", "max_rate"]
    assert written.count() > 0
