"""Fitted state, boosting and scoring on small tables."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from estately.operators import trees
from estately.operators.boosting import BootstrapForest, MeanStartBoosting
from estately.plans import crawl, features, incremental, training


def test_boosting_starts_from_the_mean(spark, tmp_path):
    rows = [(float(x), float(y), 3.0 * x - y * y) for x in range(8) for y in range(5)]
    data = spark.createDataFrame(rows, "x double, y double, label double")
    data = data.select(array_to_vector(F.array("x", "y")).alias("features"), "label")
    model = MeanStartBoosting(rounds=12, max_depth=2, learning_rate=0.1, seed=42).fit(data)
    assert model.getNumTrees == 13 and list(model.treeWeights) == [1.0] + [0.1] * 12
    labels = np.array([r[2] for r in rows])
    scored = model.transform(data).collect()
    assert model.trees[0].depth == 0 and model.trees[0].predict(scored[0]["features"]) == pytest.approx(labels.mean())
    # each tree is fitted to what the ones before it leave over: leaf values are means of those rows
    left = labels - labels.mean()
    points = [r["features"] for r in data.collect()]
    for tree in model.trees[1:]:
        steps = np.array([tree.predict(p) for p in points])
        for value in np.unique(steps):
            assert left[steps == value].mean() == pytest.approx(value, abs=1e-9)
        left = left - 0.1 * steps
    model.write().overwrite().save(str(tmp_path / "model"))
    again = GBTRegressionModel.load(str(tmp_path / "model")).transform(data).collect()
    assert [r["prediction"] for r in again] == [r["prediction"] for r in scored]


def test_boosting_takes_one_job_a_level(spark):
    rows = [(float(x), float(y), 3.0 * x - y * y) for x in range(8) for y in range(5)]
    data = spark.createDataFrame(rows, "x double, y double, label double")
    data = data.select(array_to_vector(F.array("x", "y")).alias("features"), "label")
    spark.sparkContext.setJobGroup("boosting-jobs", "boosting")
    try:
        MeanStartBoosting(rounds=20, max_depth=2, learning_rate=0.1, seed=42).fit(data)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting-jobs")) <= 20 * 2 + 25


def _listing_like(spark, n: int = 500):
    """Rows of a one-hot block of three, in which some have nothing, and two numbers."""
    rng = np.random.default_rng(11)
    rows = [(Vectors.sparse(5, {**({k: 1.0} if k < 3 else {}), 3: float(x), 4: float(y)}), 50.0 * k * x + y * y)
            for k, x, y in zip(rng.integers(0, 4, n).tolist(), rng.integers(-9, 9, n).tolist(), rng.integers(0, 30, n).tolist())]
    return spark.createDataFrame(rows, ["features", "label"]).repartition(3).cache()


def test_boosting_takes_a_job_for_two_levels(spark):
    data = _listing_like(spark)
    spark.sparkContext.setJobGroup("boosting-by-twos", "boosting")
    try:
        MeanStartBoosting(rounds=20, max_depth=4, learning_rate=0.1, seed=42).fit(data)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting-by-twos")) <= 20 * 2 + 25


def test_two_levels_a_job_make_the_same_trees(spark, monkeypatch):
    boosting = MeanStartBoosting(rounds=6, max_depth=5, learning_rate=0.3, seed=42)
    by_twos = [t.toDebugString.split("\n", 1)[1] for t in boosting.fit(_listing_like(spark)).trees]
    monkeypatch.setattr(trees, "MOST_PAIRED", 0)
    assert [t.toDebugString.split("\n", 1)[1] for t in boosting.fit(_listing_like(spark)).trees] == by_twos


def test_train_rows_have_few_partitions(spark):
    """Each partition adds a task and its sums to every one of the many jobs of a fit."""
    rows = spark.range(600_000).withColumn("label", F.col("id") * 0.5)
    assert training._spread(rows).rdd.getNumPartitions() == 3
    assert training._spread(rows.limit(100_000)).rdd.getNumPartitions() == 1


def test_trees_are_shared_out_among_the_cores():
    pieces = [(i, None, np.zeros(n, int)) for i, n in enumerate([3, 1, 4, 1, 5, 9, 2, 6])]
    jobs = list(trees._jobs(pieces, at_once=9, most=3))
    shares = [share for job in jobs for share in job]
    assert [piece[0] for share in shares for piece in share] == list(range(8))
    assert max(map(len, jobs)) == 3 and max(sum(len(nodes) for _, _, nodes in share) for share in shares) <= 9


def test_sums_need_little_memory_for_many_columns():
    rng, n, columns = np.random.default_rng(7), 20_000, 60
    start = 2 * np.arange(columns)
    codes = (start + rng.integers(0, 2, (n, columns))).astype(np.uint16)
    labels, drawn = rng.integers(-9, 9, n).astype(float), rng.integers(0, 3, n).astype(np.uint8)
    work = [(0, trees.Tree.leaf(0.0, n), np.zeros(1, int))]
    tracemalloc.start()
    try:
        (_, sums), = trees._sums(start, 2 * columns, 0, work, lambda *_: drawn, [((0, 0), codes, labels)])
        assert tracemalloc.get_traced_memory()[1] < 400 * n
    finally:
        tracemalloc.stop()
    for code in range(2 * columns):
        here = codes[:, code // 2] == code
        assert sums[:, code].tolist() == [(labels * drawn)[here].sum(), drawn[here].sum()]


def test_a_forest_is_the_same_however_its_sums_are_added(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(Vectors.dense(x, y), 10.0 * x - y * y) for x, y in rng.integers(0, 20, (400, 2)).astype(float).tolist()]
    data = spark.createDataFrame(rows, ["features", "label"]).repartition(2).cache()
    forest = BootstrapForest(n_trees=5, max_depth=4, seed=1)
    whole = [t.toDebugString.split("\n", 1)[1] for t in forest.fit(data).trees]
    monkeypatch.setattr(trees, "MOST_COLLECTED", 0)
    monkeypatch.setattr(trees, "MOST_SUMS", 600)
    assert [t.toDebugString.split("\n", 1)[1] for t in forest.fit(data).trees] == whole


def test_forest_leaves_are_means_of_their_rows(spark):
    """Rows are a one-hot block of three, in which some have nothing, and a number."""
    rng = np.random.default_rng(5)
    rows = [(Vectors.sparse(4, {**({kind: 1.0} if kind < 3 else {}), 3: float(x)}), 100.0 * kind + x * x)
            for kind, x in zip(rng.integers(0, 4, 300).tolist(), rng.integers(-9, 9, 300).tolist())]
    data = spark.createDataFrame(rows, ["features", "label"]).repartition(3)
    model = BootstrapForest(n_trees=2, max_depth=4, seed=1, bootstrap=False).fit(data)
    labels, steps = np.array([r[1] for r in rows]), np.array([model.trees[0].predict(r[0]) for r in rows])
    assert len(np.unique(steps)) > 8 and np.abs(labels - steps).mean() < 0.2 * np.abs(labels - labels.mean()).mean()
    for value in np.unique(steps):
        assert labels[steps == value].mean() == pytest.approx(value)
    drawn = BootstrapForest(n_trees=3, max_depth=4, seed=1).fit(data)
    assert len({tree.predict(rows[0][0]) for tree in drawn.trees}) > 1 and drawn.getMaxDepth() == 4


def test_column_without_values(spark, small_dir, tmp_path):
    """A numeric column that is all NULL has no median, and only the feature set itself refuses it."""
    raw = pq.read_table(os.path.join(small_dir, "raw_listings.parquet"))
    at = raw.column_names.index("year_built")
    pq.write_table(raw.set_column(at, "year_built", pa.nulls(raw.num_rows, pa.string())), tmp_path / "raw_listings.parquet")
    tables = str(tmp_path)
    found = {r["column_name"]: r for r in features.scaler_statistics(spark, tables).collect()}
    assert found["year_built"]["median"] is None and found["size"]["median"] > 0
    assert all(r["scale"] > 0 for r in found.values())
    for query in (features.standard_scale, features.one_hot_encode, features.category_vocabulary):
        assert query(spark, tables).count() > 0
    with pytest.raises(Exception, match="year_built"):
        features.prepare_feature_set(spark, tables)


def test_stopped_page_batch_is_done_again(spark, odd_dir, tmp_path):
    pages = crawl.result_pages(spark, odd_dir)
    out = tmp_path / "cards"
    (out / "batch-stopped" / "_temporary").mkdir(parents=True)  # made up: what a job leaves that was stopped while writing
    got = incremental.resume_extraction(spark, pages, str(out))
    want = crawl.extracted_cards(pages)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_finished_runs_without_rows(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(odd_dir, "raw_listings.parquet"))
    runs = spark.createDataFrame([(-5, "succeeded")], "run_id long, status string")
    for _ in range(2):
        assert incremental.incremental_clean(spark, raw, runs, str(tmp_path / "clean")).count() == 0
