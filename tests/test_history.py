"""Advert versions, repeated homes, drift between crawls and number formats."""

import random

from pyspark.sql import functions as F

from estately.plans import cleaning, drift, history
from estately.plans.cleaning import clean_listing_rows, raw_listings
from estately.plans.homes import group_homes
from estately.plans.incremental import complete_folders
from estately.sources.tables import read_table
from oracle import assert_same_rows, normalized, spark_rows


def test_reports_match_sql(spark, odd_dir, small_dir):
    for tables in (odd_dir, small_dir):
        assert assert_same_rows(cleaning.number_formats(spark, tables), tables, cleaning.NUMBER_FORMATS_SQL) > 0
        assert assert_same_rows(drift.input_drift(spark, tables), tables, drift.INPUT_DRIFT_SQL) > 0
        assert assert_same_rows(history.advert_history(spark, tables), tables, history.ADVERT_HISTORY_SQL) > 0


def test_formats_add_up_to_the_cleaning_report(spark, odd_dir):
    sums = cleaning.number_formats(spark, odd_dir).groupBy("column_name").agg(F.sum("rows"), F.sum("unread")).collect()
    report = {r["field"]: (r["present"], r["failed"]) for r in cleaning.cleaning_report(spark, odd_dir).collect()}
    assert {r[0]: (r[1], r[2]) for r in sums} == {r[0]: report[r[0]] for r in sums}


def test_drift_of_numbers_far_apart(spark):
    """Both crawls' shares compared at every number, negative and huge ones included."""
    rng = random.Random(4)
    numbers = [0, 1, -1, 1023, 1024, 1025, -1024, -1025, 2 ** 40, 2 ** 40 + 1, 2 ** 63 - 1, -2 ** 63]
    rows = [(crawl, rng.choice(numbers[crawl:])) for crawl in (1, 2) for _ in range(200)]
    crawls = spark.createDataFrame([(10, 1), (20, 2), (30, 3)], "run_id long, crawl int")
    found = drift.crawl_distances(spark.createDataFrame(rows, "crawl int, x long"), crawls, [], ["x"])
    old, new = ([x for c, x in rows if c == crawl] for crawl in (1, 2))
    want = max(abs(sum(x <= at for x in old) / 200 - sum(x <= at for x in new) / 200) for at in numbers)
    got = {r["run_id"]: (r["filled"], r["distance"]) for r in found.collect()}
    assert got[10] == (200, None) and got[30] == (0, None)
    assert got[20][0] == 200 and abs(got[20][1] - want) < 1e-12


def test_history_crawl_by_crawl(spark, odd_dir, tmp_path):
    """Crawls added one by one, again, and after one that finished late, against all at once."""
    clean = clean_listing_rows(raw_listings(spark, odd_dir))
    runs = read_table(spark, odd_dir, "crawl_runs")
    order = [r["run_id"] for r in runs.where("status = 'succeeded'").orderBy("started_at", "run_id").collect()]
    steps = [order[:1], order[:1] + order[2:3], order[:2], order[:-1], order, order]
    for step in steps:
        found = history.update_history(spark, clean, runs.where(F.col("run_id").isin(step)), str(tmp_path / "steps"))
    at_once = history.update_history(spark, clean, runs, str(tmp_path / "whole"))
    assert normalized(spark_rows(found)[1]) == normalized(spark_rows(at_once)[1])
    assert len(complete_folders(spark, str(tmp_path / "steps"), "update=")) == len({tuple(s) for s in steps})


def test_homes_against_all_pairs(spark):
    rng = random.Random(7)
    rows = []
    for i in range(700):
        price = rng.choice([None, 0, 10, 11, 12, *(int(1000 * 1.07 ** k) + rng.randrange(9) for k in range(25))])
        rows.append((i, rng.choice(["Lozen", " lozen", "Center", None]), rng.choice(["flat", "Flat"]), rng.choice([50, 60]),
                     rng.choice([1, 1, 1, None]), rng.choice([None, 1990, 1991, 2000, 2005, 2010]), price))
    home = {r[0]: r[0] for r in rows}

    def root(i):
        while home[i] != i:
            i = home[i]
        return i

    def alike(a, b):
        if None in (*a[1:5], *b[1:5], a[6], b[6]) or min(a[6], b[6]) <= 0:
            return False
        place = [(r[1].strip().lower(), r[2].lower(), *r[3:5]) for r in (a, b)]
        years = {a[5], b[5]} - {None}
        return place[0] == place[1] and len(years) < 2 and 10 * abs(a[6] - b[6]) <= min(a[6], b[6])

    for i, a in enumerate(rows):
        for b in rows[:i]:
            if alike(a, b):
                low, high = sorted((root(a[0]), root(b[0])))
                home[high] = low
    homes = [root(r[0]) for r in rows]
    want = sorted((r[0], h, homes.count(h)) for r, h in zip(rows, homes))
    adverts = spark.createDataFrame(rows, "listing_id long, location string, property_type string, size long, "
                                          "floor_number long, year_built long, price long")
    assert sorted(map(tuple, group_homes(adverts).collect())) == want
    assert 20 < len(set(homes)) < 600
