"""Homes that are advertised more than once, under different listing ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.plans.cleaning import plain_spelling
from estately.plans.incremental import upsert_current_listings

PLACE = ["place", "kind", "size", "floor_number"]


def _near(smaller: Column, greater: Column) -> Column:
    """Whether the greater price exceeds the smaller by at most a tenth of it, exactly."""
    return F.coalesce(10 * greater.cast("decimal(20,0)") <= 11 * smaller.cast("decimal(20,0)"), F.lit(False))


def group_homes(adverts: DataFrame) -> DataFrame:
    """``listing_id``, ``home_id`` (the smallest id of its home) and ``adverts`` (how many the home has).

    Two adverts match if neighbourhood, type (in any spelling), size and floor are known and alike,
    no two known years differ, and the prices lie within 10 %. Matches chain. ``adverts`` has one row
    per advert.

    No pairs are formed. Along the prices of a place, adverts of one year form chains of near
    prices, and so do those without a year. A chain with a year touches a run of neighbouring
    chains without one, since it can't step over an advert without touching it. Homes are
    therefore the overlapping runs, found by sorting. Adverts alike in place, year and price are
    merged before any sorting, so a crowded place costs its distinct prices only.
    """
    keyed = adverts.select("listing_id", "size", "floor_number", "year_built", "price",
                           plain_spelling("location").alias("place"), plain_spelling("property_type").alias("kind"))
    comparable = F.col("price") > 0
    for c in PLACE:
        comparable = comparable & F.col(c).isNotNull()
    comparable = F.coalesce(comparable, F.lit(False))
    spots = keyed.where(comparable).groupBy(*PLACE, "year_built", "price").agg(
        F.min("listing_id").alias("first_id"), F.count(F.lit(1)).alias("n"))

    by_year = Window.partitionBy(*PLACE, "year_built").orderBy("price")
    begins = (~_near(F.lag("price").over(by_year), F.col("price"))).cast("int")
    chained = spots.withColumn("begins", begins).withColumn("chain", F.sum("begins").over(by_year))

    # the nearest adverts without a year, at most as dear and at least as dear
    yearless = F.when(F.col("year_built").isNull(), F.struct("price", "chain"))
    up = Window.partitionBy(*PLACE).orderBy("price").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*PLACE).orderBy(F.col("price").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    beside = chained.withColumns({"below": F.last(yearless, ignorenulls=True).over(up),
                                  "above": F.last(yearless, ignorenulls=True).over(down)})
    touched = beside.withColumns({
        "low": F.when(_near(F.col("below.price"), F.col("price")), F.col("below.chain")),
        "high": F.when(_near(F.col("price"), F.col("above.price")), F.col("above.chain"))})
    chains = touched.groupBy(*PLACE, "year_built", "chain").agg(
        F.min(F.least("low", "high")).alias("low"), F.max(F.greatest("low", "high")).alias("high"),
        F.min("first_id").alias("first_id"), F.sum("n").alias("n"))

    # chains that touch none without a year are homes of their own
    along = Window.partitionBy(*PLACE).orderBy("low", "high", "year_built", "chain")
    reached = F.max("high").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("low").isNull() | reached.isNull() | (F.col("low") > reached)
    runs = chains.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(along))
    whole = Window.partitionBy(*PLACE, "run")
    homes = runs.select(*PLACE, "year_built", "chain", F.min("first_id").over(whole).alias("home_id"),
                        F.sum("n").over(whole).alias("adverts"))
    of_spot = (chained.withColumn("year", F.coalesce("year_built", F.lit(-1)))
               .join(homes.withColumn("year", F.coalesce("year_built", F.lit(-1))).drop("year_built"), [*PLACE, "year", "chain"])
               .select(*PLACE, "year", "price", "home_id", "adverts"))
    found = keyed.withColumn("year", F.coalesce("year_built", F.lit(-1))).join(of_spot, [*PLACE, "year", "price"], "left")
    return found.select("listing_id", F.coalesce("home_id", "listing_id").alias("home_id"),
                        F.coalesce("adverts", F.lit(1)).cast("bigint").alias("adverts"))


def same_home_adverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which current adverts offer the same home, so that reports and splits can count it once."""
    return group_homes(upsert_current_listings(spark, tables_dir))
