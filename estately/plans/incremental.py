"""Restart-safe batch jobs: incremental cleaning, resumable extraction, current state, snapshot.

Each job keeps its state in its own folder under the shared output folder
(see ``estately.session.job_dir``). Work is committed by Spark's output
commit protocol, so a stopped job leaves either a whole batch or nothing, and
the record of finished work is part of the same commit or written after it in
a way a rerun repeats without duplicating rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estately.operators.current_state import batch_state, current_view, merge_states
from estately.plans.cleaning import CLEAN_LISTINGS_SELECT, clean_listing_rows, raw_listings
from estately.plans.crawl import result_pages
from estately.schema import RAW_FIELDS
from estately.session import job_dir, path_exists
from estately.sources.html_cards import PARSED_SCHEMA, cards_of, parse_pages
from estately.sources.tables import read_table

CLEAN_COLUMNS = ["listing_id", "run_id", "scraped_at", *RAW_FIELDS]
FINISHED_STATUSES = ["succeeded", "failed"]


def latest_succeeded_run(crawl_runs: DataFrame) -> int | None:
    """The succeeded crawl with the greatest ``started_at`` (ties: greatest ``run_id``)."""
    row = (crawl_runs.where(F.col("status") == "succeeded")
           .agg(F.max(F.struct("started_at", "run_id")).alias("m")).first())
    return None if row["m"] is None else int(row["m"]["run_id"])


def latest_crawl_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean listings of the latest succeeded crawl only, written over the previous snapshot."""
    run = latest_succeeded_run(read_table(spark, tables_dir, "crawl_runs"))
    rows = clean_listing_rows(raw_listings(spark, tables_dir).where(F.col("run_id") == F.lit(run)))
    path = job_dir(spark, tables_dir, "snapshot")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def incremental_clean(spark: SparkSession, raw: DataFrame, crawl_runs: DataFrame, out_dir: str) -> DataFrame:
    """Clean the rows of finished runs not yet processed and add them to the clean table.

    The clean table is partitioned by run; a run's partition is replaced as a
    whole (dynamic partition overwrite), so redoing a run after a stop never
    duplicates its rows. The processed-runs record is appended after the data
    commit; a run missing from it is simply redone.
    """
    table, record = os.path.join(out_dir, "clean"), os.path.join(out_dir, "processed_runs")
    finished = crawl_runs.where(F.col("status").isin(FINISHED_STATUSES)).select("run_id")
    done = spark.read.parquet(record) if path_exists(spark, os.path.join(record, "_SUCCESS")) else None
    pending = finished if done is None else finished.join(done, "run_id", "left_anti")
    pending = pending.persist()
    if pending.take(1):
        rows = clean_listing_rows(raw.join(F.broadcast(pending), "run_id", "left_semi"))
        (rows.hint("rebalance", F.col("run_id")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(table))
        pending.write.mode("append").parquet(record)
    pending.unpersist()
    none = clean_listing_rows(raw.limit(0)).select(*CLEAN_COLUMNS)
    if not path_exists(spark, table):
        return none
    # finished runs may have had no rows: then there is no file to take a schema from
    return spark.read.schema(none.schema).parquet(table).select(*CLEAN_COLUMNS)


def incremental_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean table holding every finished crawl run's rows once; reruns only add new runs."""
    return incremental_clean(spark, raw_listings(spark, tables_dir), read_table(spark, tables_dir, "crawl_runs"),
                             job_dir(spark, tables_dir, "incremental_clean"))


def resume_extraction(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """Extract cards only from pages not yet processed and append them with their page markers.

    Each batch is written to a folder of its own, one row per page that holds all of the page's
    cards. A folder counts once Spark has marked it as complete, so a batch stopped halfway is
    as good as never begun, and no page is recorded without its cards.
    """
    done = _extracted_pages(spark, out_dir).select(F.col("page_id").alias("done_id")).distinct()
    pending = pages.join(done, F.col("page_id").eqNullSafe(F.col("done_id")), "left_anti")
    if not pending.select("page_id").isEmpty():
        parse_pages(pending).drop("next_url").write.parquet(os.path.join(out_dir, f"batch-{uuid.uuid4().hex}"))
    return cards_of(_extracted_pages(spark, out_dir)).select("page_id", "url", "layout", "card_index", *RAW_FIELDS)


def resume_page_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card extraction that resumes after a stop, processing each stored page once."""
    return resume_extraction(spark, result_pages(spark, tables_dir), job_dir(spark, tables_dir, "resume_extraction"))


def _extracted_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """``page_id``, ``url`` and ``cards`` of the pages in all complete batches."""
    schema = StructType([PARSED_SCHEMA[c] for c in ("page_id", "url", "cards")])
    folders = [os.path.join(out_dir, name) for name in complete_folders(spark, out_dir, "batch-")]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_current(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Merge one batch of clean rows into the stored current-state table.

    State versions are written side by side (``version=N``); the newest
    complete one is the table. Re-merging a batch changes nothing.
    """
    versions = state_versions(spark, out_dir)
    state = batch_state(clean)
    if versions:
        state = merge_states(spark.read.parquet(os.path.join(out_dir, f"version={versions[-1]}")), state)
    nxt = (versions[-1] + 1) if versions else 1
    state.write.mode("overwrite").parquet(os.path.join(out_dir, f"version={nxt}"))
    return spark.read.parquet(os.path.join(out_dir, f"version={nxt}"))


def complete_folders(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Names of the folders with this prefix that Spark has written to their end."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    folders = [status.getPath() for status in fs.listStatus(path)]
    return sorted(p.getName() for p in folders
                  if p.getName().startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def state_versions(spark: SparkSession, out_dir: str) -> list[int]:
    """Numbers of the complete state versions in a folder, ascending."""
    return sorted(int(name.split("=", 1)[1]) for name in complete_folders(spark, out_dir, "version="))


def upsert_current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state table: per advert its latest sighting, first and last seen, and sightings."""
    clean = clean_listing_rows(raw_listings(spark, tables_dir))
    state = upsert_current(spark, clean, job_dir(spark, tables_dir, "current_listings"))
    return current_view(state)


# Equivalent SQL (DuckDB).

LATEST_CRAWL_SNAPSHOT_SQL = (
    "WITH latest AS (SELECT run_id FROM crawl_runs WHERE status = 'succeeded'"
    " ORDER BY started_at DESC, run_id DESC LIMIT 1) "
    + CLEAN_LISTINGS_SELECT + " FROM raw_listings WHERE run_id IN (SELECT run_id FROM latest)")

INCREMENTAL_CLEAN_LISTINGS_SQL = (
    CLEAN_LISTINGS_SELECT + " FROM raw_listings WHERE run_id IN"
    " (SELECT run_id FROM crawl_runs WHERE status IN ('succeeded', 'failed'))")

UPSERT_CURRENT_LISTINGS_SQL = (
    "WITH c AS (" + CLEAN_LISTINGS_SELECT + " FROM raw_listings),"
    " ranked AS (SELECT *, row_number() OVER (PARTITION BY listing_id"
    " ORDER BY scraped_at DESC NULLS LAST, run_id DESC) AS rn FROM c),"
    " agg AS (SELECT listing_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,"
    " count(DISTINCT run_id) AS sightings FROM c GROUP BY listing_id)"
    " SELECT r.listing_id, r.run_id, " + ", ".join(f"r.{f}" for f in RAW_FIELDS)
    + ", a.first_seen, a.last_seen, a.sightings FROM ranked r JOIN agg a USING (listing_id) WHERE r.rn = 1")
