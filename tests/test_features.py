"""Feature operators: numeric cases, split invariants, encoder, scaler, equivalent SQL."""

import pytest
from pyspark.sql import functions as F

from estately.operators.metrics import regression_metrics
from estately.operators.split import holdout_count, train_test_split
from estately.operators.stages import MedianImputer, PopulationScaler, fit_one_hot
from estately.operators.stats import cap_columns, fence_values
from estately.plans import features as P
from estately.plans.training import select_best
from oracle import assert_same_rows


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v bigint")
    model = MedianImputer(inputCols=["v"]).fit(df)
    assert model.median_of() == {"v": 2.5}
    assert sorted(r[0] for r in model.transform(df).collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v bigint")
    model = MedianImputer(inputCols=["v"]).fit(df)
    assert [r[0] for r in model.transform(df).collect()] == [None, None]


def test_fences_and_capping(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v bigint")
    f = fence_values(df, ["v"])["v"]
    assert (f["m"], f["q1"], f["q3"], f["lower"], f["upper"]) == (4, 1.75, 4.75, -2.75, 9.25)
    got = [r[0] for r in cap_columns(df, {"v": f}).collect()]
    assert got == [1.0, 2.0, 3.0, 9.25, None]


def test_fences_ignore_nan(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (float("nan"),), (None,)], "v double")
    f = fence_values(df, ["v"])["v"]
    assert f["m"] == 4 and f["q1"] == 1.75
    got = [r[0] for r in cap_columns(df, {"v": f}).collect()]
    assert got[:4] == [1.0, 2.0, 3.0, 9.25] and got[4] is None and got[5] is None


@pytest.mark.parametrize("n,k", [(5, 1), (10, 2), (11, 3), (1, 1), (0, 0), (14294, 2859)])
def test_test_count(n, k):
    assert holdout_count(n, 0.2) == k


def _split_counts(df):
    return {r["split"]: r["count"] for r in df.groupBy("split").count().collect()}


def test_split_exact_disjoint_and_stable(spark):
    rows = [(i, i % 7) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "listing_id bigint, run_id bigint")
    a = train_test_split(df, ["listing_id", "run_id"])
    b = train_test_split(df.repartition(13).orderBy(F.rand(3)), ["listing_id", "run_id"])
    assert _split_counts(a) == {"test": 200, "train": 800}
    la = {(r[0], r[1]): r[2] for r in a.collect()}
    lb = {(r[0], r[1]): r[2] for r in b.collect()}
    assert la == lb and len(la) == 1000


def test_split_cut_inside_copies(spark):
    # One row copied 300 times plus 700 distinct rows: the test set still has exactly 200 rows.
    rows = [(0, 0)] * 300 + [(i, 1) for i in range(1, 701)]
    df = spark.createDataFrame(rows, "listing_id bigint, run_id bigint")
    out = train_test_split(df, ["listing_id", "run_id"])
    assert out.count() == 1000
    assert _split_counts(out)["test"] == 200
    hot = _split_counts(out.where("listing_id = 0"))
    assert sum(hot.values()) == 300


@pytest.mark.parametrize("n", [5, 10, 11])
def test_split_small(spark, n):
    df = spark.createDataFrame([(i, 1) for i in range(n)], "listing_id bigint, run_id bigint")
    assert _split_counts(train_test_split(df, ["listing_id", "run_id"])).get("test") == holdout_count(n, 0.2)


def test_one_hot_unseen_is_all_zero(spark):
    train = spark.createDataFrame([("b",), ("b",), ("a",)], "c string")
    test = spark.createDataFrame([("a",), ("b",), ("z",)], "c string")
    indexers, encoder, vocab = fit_one_hot(train, ["c"])
    assert vocab == {"c": ["a", "b"]}
    got = [r["c_vec"].toArray().tolist() for r in encoder.transform(indexers.transform(test)).collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_one_hot_code_point_order(spark):
    train = spark.createDataFrame([("б",), ("a",), ("Б",), ("Тухла ",), ("Тухла",)], "c string")
    _, _, vocab = fit_one_hot(train, ["c"])
    assert vocab["c"] == sorted(["б", "a", "Б", "Тухла ", "Тухла"])


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    m = PopulationScaler(inputCols=["v"], outputCols=["s"]).fit(df)
    assert m.getOrDefault(m.means) == [4.0]
    assert abs(m.scales()[0] - 3.5355339) < 1e-6
    const = PopulationScaler(inputCols=["v"], outputCols=["s"]).fit(spark.createDataFrame([(5.0,), (5.0,)], "v double"))
    out = [r["s"] for r in const.transform(spark.createDataFrame([(5.0,), (7.0,)], "v double")).collect()]
    assert out == [0.0, 2.0]


def test_metrics_cases(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert abs(r["mae"] - 0.666667) < 1e-6 and abs(r["rmse"] - 1.154701) < 1e-6 and abs(r["r2"] + 1) < 1e-9
    exact = regression_metrics(spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "label double, prediction double"))
    off = regression_metrics(spark.createDataFrame([(5.0, 4.0), (5.0, 5.0)], "label double, prediction double"))
    one = regression_metrics(spark.createDataFrame([(5.0, 4.0)], "label double, prediction double"))
    assert exact.first()["r2"] == 1.0 and off.first()["r2"] == 0.0
    assert one.first()["r2"] != one.first()["r2"]


def test_select_best_tie_goes_to_earliest():
    found = [{"position": p, "mae": m} for p, m in zip([1, 2, 3, 4], [10, 7, 7, 9])]
    assert select_best(found)["position"] == 2


SQL_QUERIES = [
    ("drop_null_target", P.DROP_NULL_TARGET_SQL), ("select_features", P.SELECT_FEATURES_SQL),
    ("impute_median", P.IMPUTE_MEDIAN_SQL), ("impute_category", P.IMPUTE_CATEGORY_SQL),
    ("iqr_fences", P.IQR_FENCES_SQL), ("cap_outliers", P.CAP_OUTLIERS_SQL),
    ("cap_event_values", P.CAP_EVENT_VALUES_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_QUERIES, ids=[n for n, _ in SQL_QUERIES])
def test_against_equivalent_sql(spark, odd_dir, name, sql):
    assert assert_same_rows(getattr(P, name)(spark, odd_dir), odd_dir, sql) > 0


def test_approx_fences_within_rank_error(spark, odd_dir):
    exact = {r["column_name"]: r for r in P.iqr_fences(spark, odd_dir).collect()}
    approx = {r["column_name"]: r for r in P.approx_iqr_fences(spark, odd_dir).collect()}
    values = P.priced_listings(spark, odd_dir)
    for c, r in approx.items():
        assert r["m"] == exact[c]["m"]
        col = sorted(x[0] for x in values.select(c).where(F.col(c).isNotNull()).collect())
        m = len(col)
        for q, p in (("q1", 0.25), ("q3", 0.75)):
            ranks = [i for i, v in enumerate(col) if v == r[q]]
            assert ranks and min(abs(i - p * (m - 1)) for i in ranks) <= 0.001 * m
        assert r["upper"] == r["q3"] + 1.5 * (r["q3"] - r["q1"])


def test_feature_set_laws(spark, small_dir):
    fs = P.prepare_feature_set(spark, small_dir)
    n = P.priced_listings(spark, small_dir).count()
    counts = _split_counts(fs)
    assert counts["test"] == holdout_count(n, 0.2) and counts["train"] + counts["test"] == n
    widths = {len(r["features"]) for r in fs.select("features").collect()}
    assert len(widths) == 1
    vocab = P.category_vocabulary(spark, small_dir)
    assert widths.pop() == vocab.count() + 3
    per_col = vocab.groupBy("column_name").agg(F.max("slot").alias("mx"), F.count("*").alias("k"),
                                               F.sum("train_rows").alias("rows")).collect()
    for r in per_col:
        assert r["mx"] == r["k"] - 1 and r["rows"] == counts["train"]


def test_feature_set_roundtrip_reads_one_split(spark, small_dir):
    fs = P.feature_set_roundtrip(spark, small_dir)
    path = P.artifact_dir(spark, small_dir, "roundtrip") + "/features"
    test_only = P.read_feature_set(spark, path, "test")
    plan = test_only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(split" in plan
    assert test_only.count() == fs.where("split = 'test'").count()


def test_size_only_baseline(spark, small_dir):
    r = P.size_only_baseline(spark, small_dir).first()
    assert r["n_test"] == holdout_count(r["n_priced"], 0.2)
    assert 0 <= r["mae"] <= r["rmse"] and r["r2"] <= 1


def test_exact_quantiles_match_numpy_on_skewed_data(spark):
    import numpy as np

    from estately.operators.quantiles import exact_quantiles, order_statistics

    rng = np.random.default_rng(7)
    hot = np.full(3000, 42.0)
    spread = rng.lognormal(10, 2, 5000)
    outliers = np.array([1e15, -1e12, 3.5, 3.5 + 1e-12])
    values = np.concatenate([hot, spread, outliers])
    df = spark.createDataFrame([(float(v), float(v) if i % 3 else None) for i, v in enumerate(values)],
                               "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75])
    b = np.array([v for i, v in enumerate(values) if i % 3])
    for name, arr in (("a", values), ("b", b)):
        assert got[name]["m"] == len(arr)
        for p in (0.25, 0.5, 0.75):
            assert got[name]["q"][p] == pytest.approx(np.quantile(arr, p), rel=1e-12)
    tiny = order_statistics(df, ["a"], {"a": [0, len(values) - 1]}, buckets=4)
    assert tiny[("a", 0)] == values.min() and tiny[("a", len(values) - 1)] == values.max()


def test_exact_quantiles_with_infinities(spark):
    import numpy as np

    from estately.operators.quantiles import exact_quantiles

    values = [float("-inf"), -5.0, 0.0, 1.0, 2.0, 3.0, 1e300, float("inf")] * 3
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, ["v"], [0.25, 0.5, 0.75])["v"]["q"]
    arr = np.sort(np.array(values))
    for p in (0.25, 0.5, 0.75):
        pos = (len(arr) - 1) * p
        lo, hi = arr[int(np.floor(pos))], arr[int(np.ceil(pos))]
        want = lo if lo == hi else lo + (pos - np.floor(pos)) * (hi - lo)
        assert got[p] == want


def test_split_takes_the_first_rows_by_hash(spark):
    import estately.operators.split as split_module

    keys = ["listing_id", "run_id"]
    rows = [(0, 0)] * 300 + [(i, 1) for i in range(1, 701)]
    df = spark.createDataFrame(rows, "listing_id bigint, run_id bigint")
    single = df.where("listing_id > 0")
    in_order = sorted(tuple(r) for r in single.select(F.xxhash64(F.lit(42), *keys), *keys).collect())
    test_rows = split_module.train_test_split(single, keys).where("split = 'test'").select(*keys)
    assert sorted(map(tuple, test_rows.collect())) == sorted(r[1:] for r in in_order[:140])
    out = split_module.train_test_split(df, keys)
    assert _split_counts(out)["test"] == 200 and out.count() == 1000


def test_approximate_median_is_near_the_middle(spark, small_dir):
    before = P.select_features(spark, small_dir).collect()
    after = P.approx_impute_median(spark, small_dir).collect()
    assert len(before) == len(after)
    for c in ("size", "floor_number", "year_built"):
        known = sorted(float(r[c]) for r in before if r[c] is not None)
        filled = sorted(r[c] for r in after)
        for v in known:
            filled.remove(v)
        fill, = set(filled)  # one value stands in for every missing one
        slack = 1 + 1e-4 * len(known)
        assert sum(v < fill for v in known) <= len(known) / 2 + slack
        assert sum(v <= fill for v in known) >= len(known) / 2 - slack


def test_too_many_categories_are_refused(spark, monkeypatch):
    from estately.operators import stages

    monkeypatch.setattr(stages, "MOST_CATEGORIES", 12)
    rows = spark.createDataFrame([(f"a{i}", f"b{i % 2}") for i in range(10)], "wide string, narrow string")
    assert {c: len(v) for c, v in stages.fit_one_hot(rows, ["wide", "narrow"])[2].items()} == {"wide": 10, "narrow": 2}
    monkeypatch.setattr(stages, "MOST_CATEGORIES", 11)
    with pytest.raises(ValueError, match="wide has 10 categories"):
        stages.fit_one_hot(rows, ["wide", "narrow"])
