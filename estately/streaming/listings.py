"""Structured Streaming jobs over the raw listing table as it grows.

The raw table is read as a file stream; each job writes through a checkpoint,
so it can be stopped and restarted at any point and resumes where it
stopped. Jobs run with an ``availableNow`` trigger: they take everything that
has arrived, in as many micro-batches as the source offers, and stop; a
scheduler (or a long-running trigger) keeps them current.

No row is ever dropped for lateness: none of these jobs sets a watermark
that would discard old rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.functions.cleaning import clean_fields
from estately.operators.current_state import current_view
from estately.plans.cleaning import CLEAN_LISTINGS_SQL, sql_clean_expr
from estately.plans.incremental import UPSERT_CURRENT_LISTINGS_SQL, state_versions, upsert_current
from estately.schema import RAW_FIELDS
from estately.session import job_dir, path_exists
from estately.sources.tables import read_table, table_path, zoned_timestamps

RAW_COLUMNS = ["listing_id", "run_id", "scraped_at", *RAW_FIELDS]


def raw_stream(spark: SparkSession, tables_dir: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """The raw listing table, a file or a folder of files, as a stream of new files in stored order."""
    schema = spark.read.parquet(table_path(tables_dir, "raw_listings")).schema
    stream = (spark.readStream.schema(schema)
              .option("maxBytesPerTrigger", batch_bytes)
              # as a pattern, the path may name a single file too
              .parquet(os.path.join(tables_dir, "raw_listings[.]parquet")))
    return zoned_timestamps(stream).select(*RAW_COLUMNS)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every arriving raw row, cleaned, to the clean table; exactly once across restarts."""
    base = job_dir(spark, tables_dir, "stream_clean")
    sink = os.path.join(base, "table")
    clean = clean_fields(raw_stream(spark, tables_dir), RAW_FIELDS)
    _run(clean.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .trigger(availableNow=True).start(sink))
    return spark.read.parquet(sink).select(*RAW_COLUMNS)


def stream_dedupe_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit each sighting (listing_id, run_id) once, when its first copy arrives.

    The keys seen so far live in the stream's state store, checkpointed with
    the query, so a restart never re-emits a sighting.
    """
    base = job_dir(spark, tables_dir, "stream_dedupe")
    sink = os.path.join(base, "table")
    unique = raw_stream(spark, tables_dir).dropDuplicates(["listing_id", "run_id"])
    _run(unique.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .trigger(availableNow=True).start(sink))
    return spark.read.parquet(sink).select(*RAW_COLUMNS)


def stream_current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every micro-batch into the current-state table by listing_id.

    The merge is idempotent (max, min and set union), so a batch replayed
    after a restart does not count sightings twice, and a late row older than
    the stored sighting never replaces it.
    """
    base = job_dir(spark, tables_dir, "stream_current")
    state_dir = os.path.join(base, "state")

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_current(batch.sparkSession, clean_fields(batch, RAW_FIELDS), state_dir)

    _run(raw_stream(spark, tables_dir).writeStream.foreachBatch(merge)
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .trigger(availableNow=True).start())
    versions = state_versions(spark, state_dir)
    if not versions:
        empty = clean_fields(read_table(spark, tables_dir, "raw_listings").limit(0), RAW_FIELDS)
        return current_view(upsert_current(spark, empty, state_dir))
    return current_view(spark.read.parquet(os.path.join(state_dir, f"version={versions[-1]}")))


def stream_run_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct listings and priced rows per crawl run, counted as rows stream in.

    Each micro-batch writes its partial counts per (run, listing) into its own
    partition, replacing that partition if the batch is replayed; the report
    sums the partials, so late rows count toward their own run whenever they
    arrive, and nothing is counted twice.
    """
    base = job_dir(spark, tables_dir, "stream_progress")
    partials = os.path.join(base, "partials")

    def record(batch: DataFrame, batch_id: int) -> None:
        clean = clean_fields(batch, ["price"])
        part = clean.groupBy("run_id", "listing_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count("price").alias("priced"))
        (part.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(partials))

    _run(raw_stream(spark, tables_dir).writeStream.foreachBatch(record)
         .option("checkpointLocation", os.path.join(base, "checkpoint"))
         .trigger(availableNow=True).start())
    runs = read_table(spark, tables_dir, "crawl_runs").select("run_id", "status")
    if not path_exists(spark, partials):
        counts = spark.createDataFrame([], "run_id bigint, rows bigint, listings bigint, priced bigint")
    else:
        counts = spark.read.parquet(partials).groupBy("run_id").agg(
            F.sum("rows").alias("rows"), F.countDistinct("listing_id").alias("listings"),
            F.sum("priced").alias("priced"))
    return runs.join(counts, "run_id", "left").select(
        "run_id", "status", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ["rows", "listings", "priced"]])


# Equivalent SQL (DuckDB): what each stream holds once the whole table has arrived.

STREAM_CLEAN_LISTINGS_SQL = CLEAN_LISTINGS_SQL

STREAM_DEDUPE_LISTINGS_SQL = "SELECT DISTINCT " + ", ".join(RAW_COLUMNS) + " FROM raw_listings"

STREAM_CURRENT_LISTINGS_SQL = UPSERT_CURRENT_LISTINGS_SQL

STREAM_RUN_PROGRESS_SQL = (
    "WITH c AS (SELECT run_id, listing_id, " + sql_clean_expr("price") + " AS price FROM raw_listings),"
    " a AS (SELECT run_id, count(*) AS rows, count(DISTINCT listing_id) AS listings, count(price) AS priced"
    " FROM c GROUP BY run_id)"
    " SELECT r.run_id, r.status, coalesce(a.rows, 0) AS rows, coalesce(a.listings, 0) AS listings,"
    " coalesce(a.priced, 0) AS priced FROM crawl_runs r LEFT JOIN a USING (run_id)")
