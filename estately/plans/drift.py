"""How far a new crawl has moved from the one before it, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.plans.cleaning import CLEAN_LISTINGS_SELECT, clean_listing_rows, raw_listings
from estately.plans.market import CRAWLS_SQL, numbered_crawls, sightings
from estately.schema import CATEGORICAL_INPUTS, NUMBER_FIELDS
from estately.sources.tables import read_table

# Whole numbers share a range when their highest 10 binary digits agree.
RANGE_BITS = 10


def _value_range(number: Column) -> Column:
    """A whole number's range: ranges are in the order of their numbers, and few even for huge ones."""
    size = F.abs(F.greatest(number, F.lit(-(2 ** 63 - 1))))
    extra = F.greatest(F.length(F.bin(size)) - RANGE_BITS, F.lit(0))
    place = extra * 2 ** RANGE_BITS + F.call_function("shiftright", size, extra)
    return F.when(number < 0, -place).otherwise(place)


def crawl_distances(seen: DataFrame, crawls: DataFrame, categories: list[str], numbers: list[str]) -> DataFrame:
    """Per crawl and column, the values it has (``filled``) and its ``distance`` from the crawl before it.

    Categories: half the summed differences between the shares of each value, a missing one being
    ``Unknown``. Numbers: the greatest difference between the shares of values up to any number.
    Both lie between 0 and 1. The distance is NULL for the first crawl and where either has no values.
    ``seen`` has one row per advert and ``crawl``; ``crawls`` lists ``run_id`` and ``crawl``.

    Numbers are added up by range first and then within each range, so no task sorts a whole column.
    """
    values = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.coalesce(c, F.lit("Unknown")).alias("category"),
                   F.lit(None).cast("bigint").alias("number"), F.col(c).isNotNull().alias("is_filled")) for c in categories],
        *[F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("category"),
                   F.col(c).alias("number"), F.col(c).isNotNull().alias("is_filled")) for c in numbers])
    counts = (seen.select("crawl", F.inline(values)).where(F.col("category").isNotNull() | F.col("number").isNotNull())
              .groupBy("column_name", "crawl", "category", "number")
              .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_filled"), True)).alias("filled")))
    # every count is a new one in its crawl and an old one in the next
    none = F.lit(0).cast("bigint")
    both = F.array(F.struct("crawl", F.col("n").alias("new"), none.alias("old"), "filled"),
                   F.struct((F.col("crawl") + 1).alias("crawl"), none.alias("new"), F.col("n").alias("old"), none.alias("filled")))
    pairs = counts.select("column_name", "category", "number", F.inline(both)).groupBy(
        "column_name", "crawl", "category", "number").agg(*[F.sum(c).alias(c) for c in ("new", "old", "filled")])
    group = ["column_name", "crawl"]
    totals = pairs.groupBy(*group).agg(
        F.sum("new").alias("all_new"), F.sum("old").alias("all_old"), F.sum("filled").alias("filled"))

    def gap(new: Column, old: Column) -> Column:
        return F.abs(F.try_divide(new, "all_new") - F.try_divide(old, "all_old"))

    by_category = (pairs.where(F.col("category").isNotNull()).join(totals, group).groupBy(*group)
                   .agg((F.sum(gap(F.col("new"), F.col("old"))) / 2).alias("distance")))

    ranged = pairs.where(F.col("number").isNotNull()).withColumn("range", _value_range(F.col("number")))
    before = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*group, "range").agg(F.sum("new").alias("new"), F.sum("old").alias("old")).select(
        *group, "range", *[F.coalesce(F.sum(c).over(before), none).alias(f"{c}_before") for c in ("new", "old")])
    within = Window.partitionBy(*group, "range").orderBy("number")
    up_to = ranged.select(*group, "range", F.sum("new").over(within).alias("new"), F.sum("old").over(within).alias("old"))
    by_number = (up_to.join(ranges, [*group, "range"]).join(totals, group).groupBy(*group)
                 .agg(F.max(gap(F.col("new_before") + F.col("new"), F.col("old_before") + F.col("old"))).alias("distance")))

    columns = F.explode(F.array(*map(F.lit, [*categories, *numbers]))).alias("column_name")
    return (crawls.select("run_id", "crawl", columns).join(totals, group, "left")
            .join(by_category.unionByName(by_number), group, "left")
            .select("run_id", "column_name", F.coalesce("filled", none).alias("filled"), "distance"))


def input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawl still looks like the one before it, per model input and for the price."""
    crawls = numbered_crawls(read_table(spark, tables_dir, "crawl_runs"))
    seen = sightings(clean_listing_rows(raw_listings(spark, tables_dir))).join(F.broadcast(crawls), "run_id")  # one row per crawl
    return crawl_distances(seen, crawls, CATEGORICAL_INPUTS, NUMBER_FIELDS)


# Equivalent SQL (DuckDB).

INPUT_DRIFT_SQL = (
    "WITH " + CRAWLS_SQL + ", c AS (" + CLEAN_LISTINGS_SELECT + " FROM raw_listings),"
    " s AS (SELECT DISTINCT c.* EXCLUDE (scraped_at), crawl FROM c JOIN n USING (run_id)), v AS ("
    + " UNION ALL ".join(
        [f"SELECT '{c}' AS column_name, crawl, coalesce({c}, 'Unknown') AS category, NULL::BIGINT AS number, {c} IS NOT NULL AS has FROM s"
         for c in CATEGORICAL_INPUTS]
        + [f"SELECT '{c}', crawl, NULL, {c}, true FROM s WHERE {c} IS NOT NULL" for c in NUMBER_FIELDS])
    + "), t AS (SELECT column_name, crawl, count(*) AS total, count(*) FILTER (has) AS filled FROM v GROUP BY ALL),"
    " k AS (SELECT column_name, category, number, crawl AS seen_in, count(*) AS k FROM v GROUP BY ALL),"
    " p AS (SELECT new.column_name, new.crawl, new.total AS total, old.total AS old_total"
    " FROM t new JOIN t old ON new.column_name = old.column_name AND old.crawl = new.crawl - 1),"
    " x AS (SELECT p.column_name, p.crawl, category, number, sum(CASE WHEN seen_in = crawl THEN k / total ELSE -k / old_total END) AS gap"
    " FROM p JOIN k ON k.column_name = p.column_name AND seen_in IN (p.crawl, p.crawl - 1) GROUP BY ALL),"
    " y AS (SELECT *, sum(gap) OVER (PARTITION BY column_name, crawl ORDER BY number) AS up_to FROM x),"
    " d AS (SELECT column_name, crawl, CASE WHEN max(number) IS NULL THEN sum(abs(gap)) / 2 ELSE max(abs(up_to)) END AS distance"
    " FROM y GROUP BY ALL)"
    " SELECT run_id, column_name, coalesce(filled, 0) AS filled, distance"
    " FROM n CROSS JOIN (SELECT unnest([" + ", ".join(f"'{c}'" for c in [*CATEGORICAL_INPUTS, *NUMBER_FIELDS]) + "]) AS column_name)"
    " LEFT JOIN t USING (column_name, crawl) LEFT JOIN d USING (column_name, crawl)")
