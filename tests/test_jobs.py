"""Restart-safe jobs, current-state merges, streams and the training stage."""

import os

import numpy as np
from pyspark.sql import functions as F

from estately.operators.current_state import batch_state, current_view, merge_states
from estately.plans import incremental as INC
from estately.plans.cleaning import clean_listing_rows, raw_listings
from estately.plans.features import artifact_dir, priced_listings
from estately.streaming import listings as ST
from oracle import assert_same_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_state_is_order_free(spark, odd_dir):
    clean = clean_listing_rows(raw_listings(spark, odd_dir))
    once = current_view(batch_state(clean))
    runs = [r[0] for r in clean.select("run_id").distinct().collect()]
    early = clean.where(F.col("run_id").isin(runs[: len(runs) // 2]))
    late = clean.where(~F.col("run_id").isin(runs[: len(runs) // 2]))
    merged = merge_states(batch_state(late), batch_state(early))
    again = merge_states(merged, batch_state(early))
    assert _rows(current_view(merged)) == _rows(once) == _rows(current_view(again))


def test_upsert_matches_equivalent_sql(spark, odd_dir):
    assert assert_same_rows(INC.upsert_current_listings(spark, odd_dir), odd_dir,
                            INC.UPSERT_CURRENT_LISTINGS_SQL) > 0


def test_incremental_clean_resumes_without_duplicates(spark, odd_dir, tmp_path):
    raw = raw_listings(spark, odd_dir)
    runs = spark.read.parquet(os.path.join(odd_dir, "crawl_runs.parquet"))
    first_half = runs.where(F.col("run_id") < 1030)
    out = str(tmp_path / "inc")
    part = INC.incremental_clean(spark, raw, first_half, out)
    n_part = part.count()
    full = INC.incremental_clean(spark, raw, runs, out)
    again = INC.incremental_clean(spark, raw, runs, out)
    assert 0 < n_part < full.count() == again.count()
    assert assert_same_rows(again, odd_dir, INC.INCREMENTAL_CLEAN_LISTINGS_SQL) > 0


def test_resume_extraction_processes_each_page_once(spark, odd_dir, tmp_path):
    pages = spark.read.parquet(os.path.join(odd_dir, "result_pages.parquet"))
    out = str(tmp_path / "resume")
    ids = sorted(r[0] for r in pages.select("page_id").collect())
    INC.resume_extraction(spark, pages.where(F.col("page_id") <= ids[len(ids) // 2]), out)
    done = INC.resume_extraction(spark, pages, out)
    again = INC.resume_extraction(spark, pages, out)
    from estately.plans.crawl import extracted_cards
    want = extracted_cards(pages)
    assert _rows(done) == _rows(again) == _rows(want)


def test_latest_snapshot_matches_equivalent_sql(spark, odd_dir):
    assert assert_same_rows(INC.latest_crawl_snapshot(spark, odd_dir), odd_dir, INC.LATEST_CRAWL_SNAPSHOT_SQL) > 0


def test_streams_match_equivalent_sql_and_survive_reruns(spark, odd_dir):
    for name in ["stream_clean_listings", "stream_dedupe_listings", "stream_current_listings",
                 "stream_run_progress"]:
        for _ in range(2):
            got = getattr(ST, name)(spark, odd_dir)
            assert assert_same_rows(got, odd_dir, getattr(ST, name.upper() + "_SQL")) > 0, name


# Small made-up candidate settings so the test trains quickly; the real
# settings come from the model_candidates table.
QUICK_CANDIDATES = [
    {"position": 1, "model_name": "LinearRegression", "family": "linear", "params": '{"fit_intercept": true}'},
    {"position": 2, "model_name": "RandomForest", "family": "forest",
     "params": '{"n_trees": 5, "max_depth": 5, "features_per_split": "all", "bootstrap": true, "seed": 42}'},
    {"position": 3, "model_name": "GradientBoosting", "family": "boosting",
     "params": '{"n_rounds": 5, "max_depth": 3, "learning_rate": 0.1, "seed": 42}'},
]


def test_reruns_use_separate_folders_per_data_folder(spark, small_dir, odd_dir):
    assert artifact_dir(spark, small_dir, "x") != artifact_dir(spark, odd_dir, "x")


def test_streams_resume_when_new_files_arrive(spark, odd_dir, tmp_path):
    import shutil

    import pyarrow.parquet as pq

    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("crawl_runs", "result_pages", "search_starts"):
        shutil.copy(os.path.join(odd_dir, f"{name}.parquet"), tables / f"{name}.parquet")
    raw = pq.read_table(os.path.join(odd_dir, "raw_listings.parquet"))
    half = raw.num_rows // 2
    (tables / "raw_listings.parquet").mkdir()
    pq.write_table(raw.slice(0, half), tables / "raw_listings.parquet" / "1.parquet")
    first = ST.stream_clean_listings(spark, str(tables)).count()
    progress_first = {r["run_id"]: r["rows"] for r in ST.stream_run_progress(spark, str(tables)).collect()}
    pq.write_table(raw.slice(half), tables / "raw_listings.parquet" / "2.parquet")
    second = ST.stream_clean_listings(spark, str(tables)).count()
    progress = {r["run_id"]: r["rows"] for r in ST.stream_run_progress(spark, str(tables)).collect()}
    current = ST.stream_current_listings(spark, str(tables))
    assert first == half and second == raw.num_rows
    assert sum(progress_first.values()) == half and sum(progress.values()) == raw.num_rows
    assert assert_same_rows(current, odd_dir, INC.UPSERT_CURRENT_LISTINGS_SQL) > 0


def test_training_follows_its_input(spark, small_dir, tmp_path):
    """Grown tables get their own features and models; settings that change are fitted again."""
    from estately.plans.training import _candidate_key, fit_linear

    before = fit_linear(spark, small_dir).count()
    for name in os.listdir(small_dir):
        if name.endswith(".parquet") and name != "raw_listings.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    raw = spark.read.parquet(os.path.join(small_dir, "raw_listings.parquet"))
    table = str(tmp_path / "raw_listings.parquet")
    raw.write.parquet(table)
    assert fit_linear(spark, str(tmp_path)).count() == before
    raw.withColumn("listing_id", raw.listing_id + 10_000_000).write.mode("append").parquet(table)
    assert fit_linear(spark, str(tmp_path)).count() > 1.9 * before
    changed = {**QUICK_CANDIDATES[0], "params": "{}"}
    assert _candidate_key(changed) != _candidate_key(QUICK_CANDIDATES[0])
