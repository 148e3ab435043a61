"""How day-partitioned tables are written and listed."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from encore.plans import build
from encore.sources.layout import cluster_by_day
from tests.helpers import genres, no_exclusions, plays, ts


def test_a_heavy_day_is_written_by_several_tasks(spark, tmp_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    rows = spark.range(0, 100_000, numPartitions=8).select(F.lit("2024-05-01").alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("song"))
    spark.conf.set(size, "256k")  # stands for a day of many times the usual target
    try:
        cluster_by_day(rows, "day").write.partitionBy("day").parquet(f"{tmp_dir}/plays")
    finally:
        spark.conf.set(size, before)
    assert len(list(Path(tmp_dir, "plays", "day=2024-05-01").glob("part-*.parquet"))) > 1
    assert spark.read.parquet(f"{tmp_dir}/plays").distinct().count() == 100_000


def test_stored_days_have_no_dictionaries_of_varied_values_and_are_listed_in_few_tasks(spark, tmp_dir):
    rows = [{"played_at_utc": ts("2024-01-01 12:00:00") + dt.timedelta(days=k, minutes=m)} for k in range(40) for m in range(20)]
    build.build_marts(spark, plays(spark, rows), no_exclusions(spark), genres(spark, [("a1", "Artist", "rock")]), tmp_dir, "2024-03-10")
    for table in ("fct_listening_activity", "dim_songs"):
        group = pq.ParquetFile(next(Path(tmp_dir, table).rglob("*.parquet"))).metadata.row_group(0)
        columns = {c.path_in_schema: any("DICTIONARY" in e for e in c.encodings) for c in map(group.column, range(group.num_columns))}
        assert not columns["song_link"] and not columns["track_id"] and columns["source"], table

    sc, name = spark.sparkContext, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    sc.setJobGroup(tmp_dir, "listing")
    try:
        fact = build.read_fact(spark, tmp_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(tmp_dir) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= 4 * sc.defaultParallelism < 40
    assert spark.conf.get(name) == before and fact.count() == 800
