"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from encore.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    assert {"listening_trends", "top_artists", "quality_gate", "stream_daily_plays"} <= set(job_names())


def test_runs_a_job_with_parameters(spark, sf001, tmp_dir):
    out = f"{tmp_dir}/top"
    main(["top_artists", "--warehouse", sf001, "--out", out, "--param", "limit=3"])
    rows = spark.read.parquet(out)
    assert rows.groupBy("listener_id").count().agg({"count": "max"}).first()[0] <= 3
