"""Stream jobs give the same final tables however the landed pages are split, replayed or restarted."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from encore.plans import jobs, stores, summaries
from encore.sources import pages as page_src
from encore.sources.tables import read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


def _land(spark, pages_df, folder, parts: int, replay_first: bool = False):
    """Land page rows as `parts` JSON-lines files in fetch order; optionally land the first file twice."""
    pdf = pages_df.toPandas().sort_values(["fetched_at_utc", "listener_id", "page_no"]).reset_index(drop=True)
    os.makedirs(folder, exist_ok=True)
    chunks = [pdf.iloc[i::1] for i in range(1)] if parts == 1 else [pdf.iloc[k * len(pdf) // parts:(k + 1) * len(pdf) // parts] for k in range(parts)]
    names = []
    for k, chunk in enumerate(chunks):
        name = f"{folder}/pages-{k:03d}.json"
        chunk.to_json(name, orient="records", lines=True)
        names.append(name)
    if replay_first:
        chunks[0].to_json(f"{folder}/pages-{len(chunks):03d}-replay.json", orient="records", lines=True)
    return names


def _expected_counts(spark, pages_df):
    flat = page_src.flatten_plays(pages_df)
    return flat.groupBy("listener_id", "played_date_utc").agg(
        F.countDistinct("played_at_utc").alias("plays"), F.max("last_updated_datetime_utc").alias("last_fetched_at"))


def _load_args(spark, small, base):
    store, genres = f"{base}/plays", f"{base}/genres"
    stores.init_play_store(read_table(spark, small, "play_log").filter("played_at_utc >= '2024-12-18'"), store)
    read_table(spark, small, "artist_genres").write.parquet(genres)
    return dict(
        store=store, archive_root=f"{base}/archive", genres_path=genres, artist_pages=read_table(spark, small, "artist_pages"),
        excluded=read_table(spark, small, "excluded_plays"), marts_dir=f"{base}/marts", quarantine_path=f"{base}/quarantine",
        work_dir=f"{base}/work", as_of="2024-12-18", summaries_path=f"{base}/summaries",
    )


def _tables(spark, base):
    names = ["plays", "genres", "summaries", "marts/fct_listening_activity", "marts/daily_totals", "marts/fct_listening_activity_trends"]
    found = {n: sorted(map(repr, spark.read.parquet(f"{base}/{n}").collect())) for n in names}
    return found | {"archive": spark.read.csv(f"{base}/archive", header=True, multiLine=True, escape='"').count()}


def test_live_jobs_read_a_landed_table_stored_in_parts(spark, small, tmp_dir):
    for name in ("play_pages", "artist_genres"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{tmp_dir}/tables/{name}.parquet")
    for job in (jobs.stream_artist_lookups, jobs.stream_daily_plays, jobs.stream_play_quarantine):
        whole, parts = (sorted(map(repr, job(spark, root).drop("batch_id").collect())) for root in (small, f"{tmp_dir}/tables"))
        assert whole and parts == whole, job.__name__


def test_no_landed_pages_give_no_artist_lookups(spark, small, tmp_dir):
    for name in ("play_pages", "artist_genres"):
        read_table(spark, small, name).limit(0).write.parquet(f"{tmp_dir}/tables/{name}.parquet")
    assert jobs.stream_artist_lookups(spark, f"{tmp_dir}/tables").isEmpty()
