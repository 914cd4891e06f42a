"""Market reports and comparables against equivalent SQL."""

import os

import pytest
from pyspark.sql import functions as F

from estately.plans import cleaning, comparables
from estately.plans import market as M
from estately.plans.comparables import find_comparables
from oracle import assert_same_rows


@pytest.mark.parametrize("name", ["neighbourhood_prices", "price_changes", "stale_listings", "time_on_market", "asking_price_index"])
def test_market_reports(spark, odd_dir, name):
    assert assert_same_rows(getattr(M, name)(spark, odd_dir), odd_dir, getattr(M, name.upper() + "_SQL")) > 0


def test_spellings_and_comparables(spark, odd_dir):
    assert assert_same_rows(cleaning.category_spellings(spark, odd_dir), odd_dir, cleaning.CATEGORY_SPELLINGS_SQL) > 0
    assert assert_same_rows(comparables.comparable_adverts(spark, odd_dir), odd_dir, comparables.COMPARABLE_ADVERTS_SQL) > 0


def test_comparables_in_a_crowded_market(spark):
    """Half of all adverts in one market, many of them alike, against comparing all pairs."""
    rows = []
    for i in range(400):
        market = ("Hot", "flat") if i % 2 else (f"Quiet{i % 30}", "flat")
        size = None if i % 41 == 0 else 60 if i % 5 == 1 else (i * 37) % 90
        rows.append((i, *market, size, None if i % 7 == 0 else 1950 + (i * i) % 40, None if i % 6 == 0 else i * 100))
    rows += [(1000, "Hot", None, 60, 1960, 5), (1001, None, "flat", 60, 1960, 5), (1002, "Hot", "flat", 5000, 1800, None)]
    adverts = spark.createDataFrame(rows, "listing_id long, location string, property_type string, size long, year_built long, price long")
    want = []
    for i, place, kind, size, year, _ in rows:
        if None in (place, kind, size):
            continue
        near = []
        for j, p, k, s, y, price in rows:
            if j != i and (p, k) == (place, kind) and s is not None and price is not None:
                gap = None if None in (year, y) else abs(year - y)
                near.append((abs(size - s), gap is None, gap or 0, j, gap, price))
        want += [(i, rank, j, s, gap, price) for rank, (s, _, _, j, gap, price) in enumerate(sorted(near)[:5], 1)]
    assert sorted(map(tuple, find_comparables(adverts).collect())) == sorted(want)


def test_audit_adds_up(spark, odd_dir):
    from estately.plans import audit, crawl, feeds

    rows = {r["run_id"]: r for r in audit.crawl_audit(spark, odd_dir).collect()}
    tables = {t: spark.read.parquet(os.path.join(odd_dir, t + ".parquet")) for t in ("result_pages", "raw_listings", "feed_files", "crawl_runs")}
    assert sum(r["pages"] for r in rows.values()) == tables["result_pages"].count()
    assert sum(r["listing_rows"] for r in rows.values()) == tables["raw_listings"].count()
    assert sum(r["page_cards"] for r in rows.values()) == crawl.extract_listings(spark, odd_dir).count()
    assert sum(r["feed_rejects"] for r in rows.values()) == feeds.feed_file_rejects(spark, odd_dir).count()
    assert sum(r["feed_records"] for r in rows.values()) == feeds.ingest_feed_files(spark, odd_dir).count()
    runs = tables["crawl_runs"].collect()
    for run in runs:
        later = any(o["scheduled_for"] == run["scheduled_for"] and o["attempt"] > run["attempt"] for o in runs)
        assert (rows[run["run_id"]]["status"], rows[run["run_id"]]["superseded"]) == (run["status"], later)
    adverts = {r["run_id"]: r["n"] for r in tables["raw_listings"].groupBy("run_id").agg(F.count_distinct("listing_id").alias("n")).collect()}
    assert all(rows[k]["adverts"] == n for k, n in adverts.items())
