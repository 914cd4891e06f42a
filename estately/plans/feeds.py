"""CSV stages: feed ingestion with quarantine, the cleaning stage, CSV round trips."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.functions.cleaning import clean_fields
from estately.plans.cleaning import CLEAN_LISTINGS_SQL, clean_listing_rows, raw_listings
from estately.schema import CLEAN_TYPES, RAW_FIELDS
from estately.session import job_dir
from estately.sources.feeds import feed_records
from estately.sources.listings_csv import read_csv_strings, read_typed_csv, write_listings_csv
from estately.sources.tables import read_table

log = logging.getLogger(__name__)

FEED_KEY = ["file_id", "record_no"]


def write_by_file(df: DataFrame, path: str) -> None:
    """Write partitioned by file, replacing only the partitions of the files written."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_id").parquet(path))


def ingest_feeds(feed_files: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split feed files into valid raw rows and quarantined records, and write both.

    Both lie in one table by file, so ingesting a corrected file replaces all it left before.
    """
    records = feed_records(feed_files)
    path = os.path.join(out_dir, "records")
    write_by_file(records, path)
    stored = feed_files.sparkSession.read.schema(records.schema).parquet(path)
    valid = stored.where(F.col("reason").isNull()).select(*FEED_KEY, *RAW_FIELDS)
    rejects = stored.where(F.col("reason").isNotNull()).select(*FEED_KEY, "field_count", "expected", "reason", "raw_text")
    return valid, rejects


def ingest_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid feed record as eight raw string fields, bound by header name."""
    files = read_table(spark, tables_dir, "feed_files")
    valid, _ = ingest_feeds(files, job_dir(spark, tables_dir, "feeds"))
    valid = valid.withColumn("file_id", F.col("file_id").cast("bigint"))
    return valid.join(files.select("file_id"), "file_id", "left_semi").select(*FEED_KEY, *RAW_FIELDS)


def feed_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed feed records: wrong field count or cut off, with file and position."""
    files = read_table(spark, tables_dir, "feed_files")
    records = feed_records(files)
    return records.where(F.col("reason").isNotNull()).select(*FEED_KEY, "field_count", "expected", "reason")


def preprocess_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning stage: valid feed records cleaned and written as CSV with a header."""
    files = read_table(spark, tables_dir, "feed_files")
    valid = feed_records(files).where(F.col("reason").isNull()).select(*FEED_KEY, *RAW_FIELDS)
    clean = clean_fields(valid, RAW_FIELDS)
    path = os.path.join(job_dir(spark, tables_dir, "feeds"), "clean_csv")
    write_listings_csv(clean, path)
    types = {"file_id": "bigint", "record_no": "int", **{f: CLEAN_TYPES[f].simpleString() for f in RAW_FIELDS}}
    back = read_typed_csv(spark, path, types)
    log.info("clean table columns: %s", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in back.schema))
    return back


def raw_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw fields written as a CSV feed with a header, then read back by header name."""
    rows = raw_listings(spark, tables_dir).select("listing_id", *RAW_FIELDS)
    path = os.path.join(job_dir(spark, tables_dir, "csv"), "raw_feed")
    write_listings_csv(rows, path)
    back = read_csv_strings(spark, path, ["listing_id", *RAW_FIELDS])
    return back.select(F.col("listing_id").cast("bigint").alias("listing_id"), *RAW_FIELDS)


def clean_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table written as CSV with a header and no index, read back into declared types."""
    cols = ["listing_id", "run_id", *RAW_FIELDS]
    rows = clean_listing_rows(raw_listings(spark, tables_dir)).select(*cols)
    path = os.path.join(job_dir(spark, tables_dir, "csv"), "clean_table")
    write_listings_csv(rows, path)
    types = {"listing_id": "bigint", "run_id": "bigint", **{f: CLEAN_TYPES[f].simpleString() for f in RAW_FIELDS}}
    return read_typed_csv(spark, path, types)


# Equivalent SQL (DuckDB): a lossless round trip returns the rows as written.


RAW_CSV_ROUNDTRIP_SQL = (
    "SELECT listing_id, " + ", ".join(f"nullif({f}, '') AS {f}" for f in RAW_FIELDS) + " FROM raw_listings")

CLEAN_CSV_ROUNDTRIP_SQL = (
    "SELECT listing_id, run_id, " + ", ".join(RAW_FIELDS) + f" FROM ({CLEAN_LISTINGS_SQL})")
