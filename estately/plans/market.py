"""Market reports over the clean listing table.

Both reports first reduce the raw table to one row per sighting (listing_id,
run_id) — copies of a sighting are identical — with a grouped aggregate, so a
heavily copied row collapses map-side before any window or grouping sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.plans.cleaning import CLEAN_LISTINGS_SELECT, clean_listing_rows, raw_listings
from estately.schema import RAW_FIELDS
from estately.sources.tables import read_table


def sightings(clean: DataFrame) -> DataFrame:
    """One row per (listing_id, run_id) sighting of the clean table."""
    return clean.groupBy("listing_id", "run_id").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in ["scraped_at", *RAW_FIELDS]])


def neighbourhood_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per neighbourhood and crawl run: priced adverts, median asking price, median price per square metre.

    Equal values are counted before they are gathered, so the exact medians of a large
    neighbourhood read its distinct values only.
    """
    seen = sightings(clean_listing_rows(raw_listings(spark, tables_dir)))
    priced = seen.where(F.col("price").isNotNull() & F.col("location").isNotNull())
    per_sqm = F.when(F.col("size") > 0, F.col("price") / F.col("size"))
    measures = F.array(F.struct(F.lit(True).alias("whole"), F.col("price").cast("double").alias("value")),
                       F.struct(F.lit(False).alias("whole"), per_sqm.cast("double").alias("value")))
    counts = (priced.select("location", "run_id", F.inline(measures))
              .groupBy("location", "run_id", "whole", "value").agg(F.count(F.lit(1)).alias("n")))

    def median(of: F.Column) -> F.Column:
        return F.percentile(F.when(of, F.col("value")), 0.5, F.col("n"))

    return counts.groupBy("location", "run_id").agg(
        F.sum(F.when(F.col("whole"), F.col("n"))).alias("adverts"),
        median(F.col("whole")).alias("median_price"),
        median(~F.col("whole")).alias("median_price_per_sqm"),
    )


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sighting whose asking price differs from the advert's previous priced sighting.

    Sightings are ordered by ``scraped_at`` (NULL first) then ``run_id``; a
    window over one advert holds at most one row per crawl run.
    """
    seen = sightings(clean_listing_rows(raw_listings(spark, tables_dir)))
    priced = seen.where(F.col("price").isNotNull())
    w = Window.partitionBy("listing_id").orderBy(F.col("scraped_at").asc_nulls_first(), "run_id")
    with_prev = priced.withColumn("previous_price", F.lag("price").over(w))
    return (with_prev.where(F.col("previous_price").isNotNull() & (F.col("previous_price") != F.col("price")))
            .select("listing_id", "run_id", "scraped_at", "previous_price", "price",
                    (F.col("price") - F.col("previous_price")).alias("change")))


def latest_succeeded_runs(crawl_runs: DataFrame, n: int = 2) -> list[int]:
    """The ``n`` most recent succeeded crawls by ``started_at`` (ties: greater ``run_id``), newest first."""
    rows = (crawl_runs.where(F.col("status") == "succeeded")
            .orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(n).collect())
    return [int(r["run_id"]) for r in rows]


def stale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adverts seen in the previous succeeded crawl but not in the latest one: likely removals."""
    runs = latest_succeeded_runs(read_table(spark, tables_dir, "crawl_runs"))
    clean = clean_listing_rows(raw_listings(spark, tables_dir))
    if len(runs) < 2:
        return sightings(clean).limit(0).select("listing_id", "run_id", "scraped_at", "location", "price")
    latest, previous = runs
    before = sightings(clean.where(F.col("run_id") == previous))
    now = raw_listings(spark, tables_dir).where(F.col("run_id") == latest).select("listing_id")
    return before.join(now, "listing_id", "left_anti").select("listing_id", "run_id", "scraped_at", "location", "price")


def numbered_crawls(crawl_runs: DataFrame) -> DataFrame:
    """``run_id`` and ``crawl``, its number among the succeeded crawls in order of time (a short list)."""
    order = Window.orderBy("started_at", "run_id")
    return crawl_runs.where(F.col("status") == "succeeded").select("run_id", F.row_number().over(order).alias("crawl"))


def survival_curve(durations: DataFrame, group_col: str) -> DataFrame:
    """How many of each group are left after each duration, the unfinished ones counted while they last.

    ``durations`` has ``group_col``, ``duration`` and ``has_ended``. Returns a row per group and
    duration that occurs: ``at_risk`` (with at least this duration), ``ended`` (exactly it) and
    ``surviving``, the share expected to last longer.
    """
    counts = durations.groupBy(group_col, "duration").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("has_ended"), True)).alias("ended"))
    up = Window.partitionBy(group_col).orderBy("duration")
    down = Window.partitionBy(group_col).orderBy(F.col("duration").desc())
    at_risk = counts.withColumn("at_risk", F.sum("_n").over(down))
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(up)
    return at_risk.select(group_col, "duration", "at_risk", "ended", left.alias("surviving"))


def time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long adverts stay listed: a survival curve per property type, in crawls.

    An advert lasts from its first to its last succeeded crawl, missed ones between included.
    One still listed in the last crawl of all has not ended.
    """
    crawls = numbered_crawls(read_table(spark, tables_dir, "crawl_runs"))
    latest = crawls.agg(F.max("crawl")).first()[0]
    seen = clean_listing_rows(raw_listings(spark, tables_dir)).select("listing_id", "run_id", "property_type")
    seen = seen.join(F.broadcast(crawls), "run_id")  # one row per crawl
    spans = seen.groupBy("listing_id").agg(
        F.min("crawl").alias("first"), F.max(F.struct("crawl", "property_type")).alias("last"))
    durations = spans.select(
        F.coalesce("last.property_type", F.lit("Unknown")).alias("property_type"),
        (F.col("last.crawl") - F.col("first") + 1).alias("duration"), (F.col("last.crawl") < F.lit(latest)).alias("has_ended"))
    return survival_curve(durations, "property_type")


def asking_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A chained price index over the adverts that successive crawls have in common.

    Each crawl changes the index by the geometric mean of new over old price of the adverts
    priced in it and in the crawl before; a crawl without such adverts leaves it as it is.
    """
    crawls = numbered_crawls(read_table(spark, tables_dir, "crawl_runs"))
    prices = clean_listing_rows(raw_listings(spark, tables_dir)).where(F.col("price") > 0)
    prices = prices.select("listing_id", "run_id", "price").join(F.broadcast(crawls), "run_id")  # one row per crawl
    # every price is the new one of its crawl and the old one of the next
    both = F.array(F.struct("crawl", F.col("price").alias("new"), F.lit(None).cast("bigint").alias("old")),
                   F.struct((F.col("crawl") + 1).alias("crawl"), F.lit(None).cast("bigint").alias("new"), F.col("price").alias("old")))
    pairs = prices.select("listing_id", F.inline(both)).groupBy("listing_id", "crawl").agg(
        F.max("new").alias("new"), F.max("old").alias("old")).where(F.col("new").isNotNull() & F.col("old").isNotNull())
    changes = pairs.groupBy("crawl").agg(
        F.count(F.lit(1)).alias("matched"), F.exp(F.avg(F.log(F.col("new") / F.col("old")))).alias("change"))
    all_crawls = crawls.join(changes, "crawl", "left").withColumns({
        "matched": F.coalesce("matched", F.lit(0).cast("bigint")),
        "change": F.when(F.col("crawl") > 1, F.coalesce("change", F.lit(1.0)))})
    chained = 100 * F.product(F.coalesce("change", F.lit(1.0))).over(Window.orderBy("crawl"))
    return all_crawls.select("run_id", "matched", "change", chained.alias("price_index"))


# Equivalent SQL (DuckDB).

_SIGHTINGS_SQL = ("WITH c AS (" + CLEAN_LISTINGS_SELECT + " FROM raw_listings), "
                  "s AS (SELECT DISTINCT * FROM c)")

NEIGHBOURHOOD_PRICES_SQL = (
    _SIGHTINGS_SQL
    + " SELECT location, run_id, count(*) AS adverts, quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price,"
    " quantile_cont(CASE WHEN size > 0 THEN price / size END, 0.5) AS median_price_per_sqm"
    " FROM s WHERE price IS NOT NULL AND location IS NOT NULL GROUP BY location, run_id")

PRICE_CHANGES_SQL = (
    _SIGHTINGS_SQL
    + ", p AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY scraped_at ASC NULLS FIRST, run_id)"
    " AS previous_price FROM s WHERE price IS NOT NULL)"
    " SELECT listing_id, run_id, scraped_at, previous_price, price, price - previous_price AS change"
    " FROM p WHERE previous_price IS NOT NULL AND previous_price <> price")

STALE_LISTINGS_SQL = (
    "WITH r AS (SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS k"
    " FROM crawl_runs WHERE status = 'succeeded'), "
    "c AS (" + CLEAN_LISTINGS_SELECT + " FROM raw_listings), s AS (SELECT DISTINCT * FROM c)"
    " SELECT listing_id, run_id, scraped_at, location, price FROM s"
    " WHERE run_id = (SELECT run_id FROM r WHERE k = 2)"
    " AND listing_id NOT IN (SELECT listing_id FROM raw_listings WHERE run_id = (SELECT run_id FROM r WHERE k = 1))")

CRAWLS_SQL = ("n AS (SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS crawl"
               " FROM crawl_runs WHERE status = 'succeeded')")

TIME_ON_MARKET_SQL = (
    _SIGHTINGS_SQL + ", " + CRAWLS_SQL
    + ", d AS (SELECT listing_id, max(crawl) - min(crawl) + 1 AS duration,"
    " max(crawl) < (SELECT max(crawl) FROM n) AS has_ended,"
    " coalesce(arg_max_null(property_type, crawl), 'Unknown') AS property_type"
    " FROM s JOIN n USING (run_id) GROUP BY listing_id),"
    " k AS (SELECT property_type, duration, count(*) AS k, count(*) FILTER (has_ended) AS ended FROM d GROUP BY ALL),"
    " r AS (SELECT *, sum(k) OVER (PARTITION BY property_type ORDER BY duration DESC) AS at_risk FROM k)"
    " SELECT property_type, duration, at_risk, ended,"
    " product(1 - ended / at_risk) OVER (PARTITION BY property_type ORDER BY duration) AS surviving FROM r")

ASKING_PRICE_INDEX_SQL = (
    _SIGHTINGS_SQL + ", " + CRAWLS_SQL
    + ", p AS (SELECT listing_id, crawl, price FROM s JOIN n USING (run_id) WHERE price > 0),"
    " m AS (SELECT new.crawl, count(*) AS matched, exp(avg(ln(new.price / old.price))) AS change"
    " FROM p new JOIN p old ON new.listing_id = old.listing_id AND new.crawl = old.crawl + 1 GROUP BY new.crawl),"
    " f AS (SELECT run_id, crawl, coalesce(matched, 0) AS matched,"
    " CASE WHEN crawl > 1 THEN coalesce(change, 1) END AS change FROM n LEFT JOIN m USING (crawl))"
    " SELECT run_id, matched, change, 100 * product(coalesce(change, 1)) OVER (ORDER BY crawl) AS price_index FROM f")
