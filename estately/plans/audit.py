"""What each crawl attempt left behind, reconciled over all tables it writes to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.sources.feeds import feed_records
from estately.sources.html_cards import parse_pages
from estately.sources.tables import read_table

COUNTS = ["pages", "failed_pages", "page_cards", "listing_rows", "adverts", "feed_records", "feed_rejects"]


def reconcile(crawl_runs: DataFrame, pages: DataFrame, listings: DataFrame, feed_files: DataFrame) -> DataFrame:
    """One row per ``run_id`` in any of the tables, with its status and what it left in each.

    ``superseded`` tells that a later attempt was made for the same slot. Both it and ``status``
    are NULL for a run that isn't in the list of crawls; counts are 0 where nothing was left.
    """
    one = F.lit(1)
    failed = (F.col("http_status") != 200) | F.col("http_status").isNull() | F.col("html").isNull()
    cards = parse_pages(pages).select("page_id", F.size("cards").alias("cards")).join(pages.select("page_id", "run_id"), "page_id")
    records = feed_records(feed_files).select(F.col("file_id").cast("bigint").alias("file_id"), "reason")
    parts = [
        pages.groupBy("run_id").agg(F.count(one).alias("pages"), F.count(F.when(failed, one)).alias("failed_pages")),
        cards.groupBy("run_id").agg(F.sum(F.greatest("cards", F.lit(0))).alias("page_cards")),
        listings.groupBy("run_id").agg(F.count(one).alias("listing_rows"), F.count_distinct("listing_id").alias("adverts")),
        records.join(feed_files.select("file_id", "run_id"), "file_id").groupBy("run_id").agg(
            F.count(F.when(F.col("reason").isNull(), one)).alias("feed_records"), F.count("reason").alias("feed_rejects")),
        crawl_runs.select("run_id"),
        feed_files.select("run_id").distinct(),
    ]
    left = parts[0]
    for part in parts[1:]:
        left = left.unionByName(part, allowMissingColumns=True)
    left = left.groupBy("run_id").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS))
    last = crawl_runs.groupBy("scheduled_for").agg(F.max("attempt").alias("last_attempt"))
    known = crawl_runs.join(last, "scheduled_for").select(
        "run_id", "status", (F.col("attempt") < F.col("last_attempt")).alias("superseded"))
    return left.join(known, "run_id", "left").select("run_id", "status", "superseded", *COUNTS)


def crawl_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, listing rows and feed records of every crawl attempt, leftovers of unknown runs included."""
    return reconcile(*(read_table(spark, tables_dir, t) for t in ("crawl_runs", "result_pages", "raw_listings", "feed_files")))
