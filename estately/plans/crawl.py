"""Scrape stage over stored result pages: extraction, links, reachability, crawl feed.

The live crawler is re-aimed at a table of pages that were already fetched.
Pages are parsed once per job (``parse_pages``) and the parsed rows are kept
for every report that needs cards or links. URLs are compared after
lower-casing scheme and host.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.functions.cleaning import clean_fields
from estately.functions.urls import comparable_url, host_allowed, url_host
from estately.operators.graph import cycle_lengths, reach
from estately.schema import RAW_FIELDS
from estately.session import job_dir
from estately.sources.html_cards import cards_of, links_of, parse_pages
from estately.sources.listings_csv import write_listings_csv
from estately.sources.tables import read_table

CARD_KEY = ["page_id", "layout", "card_index"]


def result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "result_pages")


def search_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_starts")


def start_urls(starts: DataFrame) -> DataFrame:
    """``start_id``, ``node`` (comparable start URL) and the lower-cased allowed ``domain``."""
    url = F.concat(F.col("base_url"), F.lit("?region_id="), F.col("region_id").cast("string"),
                   F.lit("&location_ids="), F.col("location_ids"))
    return starts.select("start_id", comparable_url(url).alias("node"),
                         F.lower(F.col("allowed_domain")).alias("domain"))


def parsed(pages: DataFrame) -> DataFrame:
    return parse_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)


def extracted_cards(pages: DataFrame, parsed_pages: DataFrame | None = None) -> DataFrame:
    """Cards of both layouts with the page url, eight fields as stripped strings."""
    parsed_pages = parsed_pages if parsed_pages is not None else parse_pages(pages)
    return cards_of(parsed_pages).select("page_id", "url", "layout", "card_index", *RAW_FIELDS)


def extract_top_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw listing per top-layout card on every stored page."""
    cards = cards_of(parse_pages(result_pages(spark, tables_dir)))
    return cards.where(F.col("layout") == "top").select("page_id", "card_index", *RAW_FIELDS)


def extract_vip_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw listing per VIP-layout card on every stored page."""
    cards = cards_of(parse_pages(result_pages(spark, tables_dir)))
    return cards.where(F.col("layout") == "vip").select("page_id", "card_index", *RAW_FIELDS)


def extract_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cards of both layouts from every stored page, duplicates kept."""
    return extracted_cards(result_pages(spark, tables_dir))


def page_links(pages: DataFrame, parsed_pages: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``url``, ``next_url`` for pages with a next link."""
    parsed_pages = parsed_pages if parsed_pages is not None else parse_pages(pages)
    return links_of(parsed_pages)


def next_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The absolute next-page link of every stored page that has one."""
    return page_links(result_pages(spark, tables_dir))


def filter_allowed_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pages whose host is their search start's allowed domain or a subdomain of it."""
    pages = result_pages(spark, tables_dir).select("page_id", "start_id", "url")
    starts = search_starts(spark, tables_dir).select("start_id", "allowed_domain")
    joined = pages.join(starts, "start_id")
    return joined.where(host_allowed(url_host("url"), F.col("allowed_domain"))).select("page_id", "start_id", "url")


def link_edges(pages: DataFrame, parsed_pages: DataFrame | None = None) -> DataFrame:
    """Edges ``src`` -> ``dst`` (comparable URLs) of every successful fetch, with ``dst_host``."""
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    links = page_links(ok, parsed_pages)
    return links.select(comparable_url("url").alias("src"), comparable_url("next_url").alias("dst"),
                        url_host("next_url").alias("dst_host")).distinct()


def stored_urls(pages: DataFrame) -> DataFrame:
    return pages.select(comparable_url("url").alias("node")).distinct()


def reached_pages(pages: DataFrame, starts: DataFrame, parsed_pages: DataFrame | None = None) -> DataFrame:
    """``start_id``, ``url`` (comparable), ``depth`` for every stored URL reachable from a start."""
    seeds = start_urls(starts)
    edges = link_edges(pages, parsed_pages)
    found = reach(seeds, edges, stored_urls(pages), ["start_id", "domain"],
                  follow=lambda: host_allowed(F.col("dst_host"), F.col("domain")))
    return found.select("start_id", F.col("node").alias("url"), "depth")


def follow_pagination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored page URLs reachable from each search start by next links, with hop distance."""
    pages = result_pages(spark, tables_dir)
    return reached_pages(pages, search_starts(spark, tables_dir))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Most recent successful fetch per comparable URL, with the URL's fetch count.

    One grouped aggregate: the latest fetch is the maximum of
    ``(fetched_at, page_id, ...)``, so copies of a hot URL collapse map-side.
    """
    key = comparable_url("url")
    ok = F.when((F.col("http_status") == 200) & F.col("html").isNotNull(),
                F.struct("fetched_at", "page_id", "url", "run_id"))
    agg = pages.groupBy(key.alias("key")).agg(F.max(ok).alias("latest"), F.count(F.lit(1)).alias("fetch_count"))
    return agg.where(F.col("latest").isNotNull()).select(
        F.col("latest.url").alias("url"), F.col("latest.page_id").alias("page_id"),
        F.col("latest.run_id").alias("run_id"), F.col("latest.fetched_at").alias("fetched_at"), "fetch_count")


def latest_page_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the newest successful fetch of each result page URL."""
    return latest_fetches(result_pages(spark, tables_dir))


def broken_next_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next links leading off the allowed domain or to URLs never stored."""
    pages = result_pages(spark, tables_dir)
    starts = search_starts(spark, tables_dir).select("start_id", "allowed_domain")
    links = page_links(pages).join(pages.select("page_id", "start_id"), "page_id")
    links = links.join(starts, "start_id", "left")
    stored = stored_urls(pages).withColumn("is_stored", F.lit(True))
    links = links.join(stored, comparable_url(links["next_url"]) == stored["node"], "left")
    reason = (F.when(~host_allowed(url_host("next_url"), F.col("allowed_domain")), F.lit("off_domain"))
              .when(F.col("is_stored").isNull(), F.lit("not_stored")))
    return (links.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("page_id", "start_id", "url", "next_url", "reason"))


def pagination_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored page URLs whose chain of next links returns to them, with the shortest cycle length."""
    edges = link_edges(result_pages(spark, tables_dir))
    return cycle_lengths(edges).select(F.col("node").alias("url"), "cycle_length")


def crawl_cards(pages: DataFrame, starts: DataFrame) -> DataFrame:
    """Cards of every successful fetch of every URL reachable from each search start."""
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    parsed_pages = parsed(ok)
    reached = reached_pages(pages, starts, parsed_pages)
    fetches = ok.select("page_id", "run_id", comparable_url("url").alias("url"))
    reached_fetches = reached.join(fetches, "url").select("start_id", "page_id", "run_id")
    cards = cards_of(parsed_pages).drop("url")
    return reached_fetches.join(cards, "page_id").select(
        "start_id", "page_id", "run_id", "layout", "card_index", *RAW_FIELDS)


def crawl_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole scrape stage: follow links from every start, extract cards, write the raw CSV feed."""
    cards = crawl_cards(result_pages(spark, tables_dir), search_starts(spark, tables_dir))
    path = os.path.join(job_dir(spark, tables_dir, "crawl"), "raw_feed")
    feed = cards.persist(StorageLevel.MEMORY_AND_DISK)
    write_listings_csv(feed, path)
    return feed


def pages_per_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search start: reachable stored pages, greatest depth, and cards on those pages."""
    pages = result_pages(spark, tables_dir)
    starts = search_starts(spark, tables_dir)
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    parsed_pages = parsed(ok)
    reached = reached_pages(pages, starts, parsed_pages).persist(StorageLevel.MEMORY_AND_DISK)
    per_start = reached.groupBy("start_id").agg(F.count(F.lit(1)).alias("pages_reached"),
                                                F.max("depth").alias("max_depth"))
    cards_per_page = cards_of(parsed_pages).groupBy("page_id").agg(F.count(F.lit(1)).alias("n_cards"))
    fetches = ok.select("page_id", comparable_url("url").alias("url"))
    cards = (reached.join(fetches, "url").join(cards_per_page, "page_id")
             .groupBy("start_id").agg(F.sum("n_cards").alias("cards")))
    return (starts.select("start_id").join(per_start, "start_id", "left").join(cards, "start_id", "left")
            .select("start_id", F.coalesce("pages_reached", F.lit(0)).cast("bigint").alias("pages_reached"),
                    F.col("max_depth").cast("int").alias("max_depth"),
                    F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards")))


def clean_cards(cards: DataFrame) -> DataFrame:
    """Card fields cleaned exactly as raw listing rows are."""
    return clean_fields(cards, RAW_FIELDS)


def clean_page_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards from stored pages as typed clean rows."""
    cards = extracted_cards(result_pages(spark, tables_dir))
    return clean_cards(cards).select(*CARD_KEY, *RAW_FIELDS)


def extraction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layout and field: all cards and cards where the field is filled."""
    cards = cards_of(parse_pages(result_pages(spark, tables_dir)))
    aggs = [F.count(F.lit(1)).alias("cards")] + [
        F.count(F.when(F.col(f) != "", True)).alias(f) for f in RAW_FIELDS]
    counts = cards.groupBy("layout").agg(*aggs)
    layouts = spark.createDataFrame([("top",), ("vip",)], "layout string")
    per = layouts.join(counts, "layout", "left")
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.coalesce(F.col(f), F.lit(0)).alias("filled"))
                       for f in RAW_FIELDS])
    return per.select("layout", F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
                      F.inline(fields)).select("layout", "field", "cards", F.col("filled").cast("bigint"))
