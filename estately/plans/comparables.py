"""Comparable adverts: what an appraiser would quote beside an advert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.operators.current_state import batch_state, current_view
from estately.operators.nearest import nearest_levels
from estately.plans.cleaning import clean_listing_rows, raw_listings
from estately.plans.incremental import UPSERT_CURRENT_LISTINGS_SQL
from estately.session import checkpoint_dir

COMPARABLES = 5
MARKET = ["location", "property_type"]


def _first_rows(df: DataFrame, group: list[str], n: int) -> DataFrame:
    """The ``n`` smallest adverts of each group; each task sorts out its own before the shuffle."""
    order = Window.partitionBy(*group).orderBy("listing_id")
    return df.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")


def find_comparables(adverts: DataFrame, n: int = COMPARABLES) -> DataFrame:
    """For every advert the ``n`` most similar priced ones in the same neighbourhood and of the same type.

    ``adverts`` has one row per ``listing_id`` with ``location``, ``property_type``, ``size``,
    ``year_built`` and ``price``. The nearest in size come first, then in year (last if either year
    is NULL), then the smallest ids. Adverts without location, type or size take no part.

    Adverts alike in size and year have the same comparables but for themselves, so the search
    runs once for each size and year that occurs in a market. Of each, ``n + 1`` adverts are
    enough. A neighbourhood with half of all adverts thus costs little more than a small one.
    """
    spare = n + 1
    checkpoint_dir(adverts.sparkSession)
    adverts = adverts.where(F.col("location").isNotNull() & F.col("property_type").isNotNull() & F.col("size").isNotNull())
    adverts = adverts.select("listing_id", *MARKET, "size", "year_built", "price").checkpoint()  # read several times
    priced = adverts.where(F.col("price").isNotNull())
    by_size, by_year = [*MARKET, "size"], [*MARKET, "size", "year_built"]
    of_year = _first_rows(priced, by_year, spare).checkpoint()
    of_size = _first_rows(of_year, by_size, spare)
    offer = F.struct("listing_id", "price")

    # sizes near enough to each size asked for
    asked = adverts.select(*by_year).distinct()
    sizes = of_size.groupBy(*by_size).agg(F.count(F.lit(1)).alias("n"))
    near = nearest_levels(asked.select(*by_size).distinct(), sizes, MARKET, "size", spare)
    near = near.withColumnRenamed("gap", "size_gap")
    wanted = asked.withColumnRenamed("size", "query").join(near, [*MARKET, "query"])

    # and within such a size, years near enough to each year asked for
    known = wanted.where(F.col("year_built").isNotNull())
    years = of_year.where(F.col("year_built").isNotNull()).groupBy(*by_year).agg(F.count(F.lit(1)).alias("n"))
    near_years = nearest_levels(known.select(*by_year).distinct(), years, by_size, "year_built", spare)
    dated = (near_years.join(of_year, by_year)
             .select(*by_size, F.col("query").alias("year_built"), F.col("gap").alias("year_gap"), offer.alias("offer")))
    undated = of_year.where(F.col("year_built").isNull()).select(*by_size, offer.alias("offer"))
    no_gap = F.lit(None).cast("bigint").alias("year_gap")
    place = [*MARKET, "query", "year_built", "size_gap"]
    found = (known.join(dated, by_year).select(*place, "year_gap", "offer")
             .unionByName(known.join(undated, by_size).select(*place, no_gap, "offer"))
             .unionByName(wanted.where(F.col("year_built").isNull())
                          .join(of_size.select(*by_size, offer.alias("offer")), by_size).select(*place, no_gap, "offer")))

    # the few best of each size and year, in order
    best = F.slice(F.sort_array(F.collect_list(F.struct(
        "size_gap", F.col("year_gap").isNull().alias("undated"), "year_gap", "offer"))), 1, spare)
    best = found.groupBy(*MARKET, F.col("query").alias("size"), "year_built").agg(best.alias("best"))
    best = best.toDF(*(f"_{c}" for c in by_year), "best")
    mine = adverts.join(best, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by_year])
    others = F.slice(F.filter("best", lambda b: b["offer"]["listing_id"] != F.col("listing_id")), 1, n)
    return mine.select("listing_id", F.posexplode(others).alias("at", "one")).select(
        "listing_id", (F.col("at") + 1).alias("rank"), F.col("one.offer.listing_id").alias("comparable_id"),
        F.col("one.size_gap").alias("size_gap"), F.col("one.year_gap").alias("year_gap"),
        F.col("one.offer.price").alias("comparable_price"))


def comparable_adverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar priced adverts for every advert as it was last seen."""
    return find_comparables(current_view(batch_state(clean_listing_rows(raw_listings(spark, tables_dir)))))


# Equivalent SQL (DuckDB).

COMPARABLE_ADVERTS_SQL = (
    "WITH a AS (SELECT * FROM (" + UPSERT_CURRENT_LISTINGS_SQL + ") WHERE location IS NOT NULL"
    " AND property_type IS NOT NULL AND size IS NOT NULL),"
    " p AS (SELECT a.listing_id, b.listing_id AS comparable_id, abs(a.size - b.size) AS size_gap,"
    " abs(a.year_built - b.year_built) AS year_gap, b.price AS comparable_price"
    " FROM a JOIN a AS b USING (location, property_type) WHERE a.listing_id <> b.listing_id AND b.price IS NOT NULL),"
    " r AS (SELECT *, row_number() OVER (PARTITION BY listing_id"
    " ORDER BY size_gap, year_gap NULLS LAST, comparable_id) AS rank FROM p)"
    " SELECT listing_id, rank, comparable_id, size_gap, year_gap, comparable_price FROM r WHERE rank <= 5")
