"""Every version of every advert, kept up to date crawl by crawl."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.plans.cleaning import CLEAN_LISTINGS_SELECT, clean_listing_rows, raw_listings
from estately.plans.incremental import complete_folders
from estately.plans.market import CRAWLS_SQL, numbered_crawls, sightings
from estately.schema import RAW_FIELDS
from estately.session import job_dir
from estately.sources.tables import read_table


def extend_versions(latest: DataFrame | None, seen: DataFrame) -> DataFrame:
    """Versions after more sightings: those that ``latest`` holds, carried on, and the new ones.

    ``seen`` has one row per advert and ``crawl`` (its number) with the eight fields, all of later
    crawls than ``latest`` knows. A version starts with ``first_crawl`` and holds until
    ``end_crawl``, the first crawl of the next version or, if ``is_latest``, the one after its last sighting.
    """
    rows = seen.select("listing_id", *RAW_FIELDS, "crawl", F.col("crawl").alias("first_crawl"), F.lit(None).cast("int").alias("version"))
    if latest is not None:
        rows = rows.unionByName(latest.select("listing_id", *RAW_FIELDS, (F.col("end_crawl") - 1).alias("crawl"), "first_crawl", "version"))
    in_order = Window.partitionBy("listing_id").orderBy("crawl")
    fields = F.struct(*RAW_FIELDS)
    begins = F.when(F.lag(fields).over(in_order).eqNullSafe(fields), 0).otherwise(1)
    rows = rows.withColumns({"begins": begins, "known": F.coalesce(F.first("version").over(in_order), F.lit(1))})
    rows = rows.withColumn("version", (F.col("known") + F.sum("begins").over(in_order) - 1).cast("int"))
    versions = rows.groupBy("listing_id", "version", *RAW_FIELDS).agg(
        F.min("first_crawl").alias("first_crawl"), F.max("crawl").alias("last_crawl"))
    following = F.lead("first_crawl").over(Window.partitionBy("listing_id").orderBy("version"))
    return versions.withColumn("following", following).select(
        "listing_id", "version", *RAW_FIELDS, "first_crawl",
        F.coalesce("following", F.col("last_crawl") + 1).alias("end_crawl"), F.col("following").isNull().alias("is_latest"))


def update_history(spark: SparkSession, clean: DataFrame, crawl_runs: DataFrame, out_dir: str) -> DataFrame:
    """Add the succeeded crawls that the stored history lacks and return the whole history.

    Each update writes one folder: the versions that have ended, which are never written again, and
    each advert's latest one. A folder is named by the crawls that it and those before it cover, and
    counts once Spark has marked it as complete. A stopped update is therefore as good as never
    begun, adding a crawl again changes nothing, and when an earlier crawl is finished late, the
    history goes on from the last folder before it.
    """
    crawls = numbered_crawls(crawl_runs).join(crawl_runs.select("run_id", "started_at"), "run_id")
    covered, digest = {}, hashlib.sha1()
    for row in crawls.orderBy("crawl").collect():  # one row per crawl
        digest.update(f"{row['run_id']},".encode())
        covered[f"{row['crawl']:06d}-{digest.hexdigest()[:12]}"] = row["crawl"]
    stored = {}
    for folder in complete_folders(spark, out_dir, "update="):
        update = folder.split("=", 1)[1]
        if update.rsplit("-", 1)[0] in covered:
            stored[covered[update.rsplit("-", 1)[0]]] = update
    done = max(stored, default=0)

    none = extend_versions(None, clean.withColumn("crawl", F.lit(1)).limit(0))
    schema = none.schema.add("update", "string")

    def read(updates: list[str]) -> DataFrame:
        return spark.read.schema(schema).parquet(out_dir).where(F.col("update").isin(updates))

    if done < len(covered):
        new = crawls.where(F.col("crawl") > F.lit(done)).select("run_id", "crawl")
        seen = sightings(clean.join(F.broadcast(new), "run_id", "left_semi")).join(F.broadcast(new), "run_id")
        latest = read([stored[done]]).where("is_latest") if done else None
        update = f"{list(covered)[-1]}-{uuid.uuid4().hex[:8]}"
        extend_versions(latest, seen).write.partitionBy("is_latest").parquet(os.path.join(out_dir, f"update={update}"))
        done = len(covered)
        stored[done] = update
    if not stored:
        history = none
    else:
        history = read(list(stored.values())).where(~F.col("is_latest") | (F.col("update") == F.lit(stored[done])))
    times = crawls.select("crawl", "started_at")
    starts = times.select(F.col("crawl").alias("first_crawl"), F.col("started_at").alias("valid_from"))
    ends = times.select(F.col("crawl").alias("end_crawl"), F.col("started_at").alias("valid_to"))
    return (history.join(F.broadcast(starts), "first_crawl").join(F.broadcast(ends), "end_crawl", "left")
            .select("listing_id", "version", *RAW_FIELDS, "valid_from", "valid_to"))


def advert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every advert with the time it was valid, to look at the market as of any crawl."""
    return update_history(spark, clean_listing_rows(raw_listings(spark, tables_dir)), read_table(spark, tables_dir, "crawl_runs"),
                          job_dir(spark, tables_dir, "advert_history"))


# Equivalent SQL (DuckDB).

_FIELDS = ", ".join(RAW_FIELDS)

ADVERT_HISTORY_SQL = (
    "WITH " + CRAWLS_SQL + ", t AS (SELECT crawl, started_at FROM n JOIN crawl_runs USING (run_id)),"
    " c AS (" + CLEAN_LISTINGS_SELECT + " FROM raw_listings),"
    f" s AS (SELECT DISTINCT listing_id, crawl, {_FIELDS} FROM c JOIN n USING (run_id)),"
    f" b AS (SELECT *, row({_FIELDS}) IS DISTINCT FROM lag(row({_FIELDS})) OVER (PARTITION BY listing_id ORDER BY crawl) AS begins FROM s),"
    " v AS (SELECT *, sum(begins::INT) OVER (PARTITION BY listing_id ORDER BY crawl) AS version FROM b),"
    f" g AS (SELECT listing_id, version, {_FIELDS}, min(crawl) AS first, max(crawl) AS last FROM v GROUP BY ALL),"
    " e AS (SELECT *, coalesce(lead(first) OVER (PARTITION BY listing_id ORDER BY version), last + 1) AS until FROM g)"
    f" SELECT listing_id, version, {_FIELDS}, f.started_at AS valid_from, u.started_at AS valid_to"
    " FROM e JOIN t f ON f.crawl = first LEFT JOIN t u ON u.crawl = until")
