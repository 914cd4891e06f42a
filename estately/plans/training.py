"""Training stage: fit every candidate regressor, score it on the test set, keep the best.

Candidates come from the ``model_candidates`` table (position, name, family and
JSON settings) and end as MLlib models:

- ``linear``: least squares with a free intercept and no penalty, solved from
  the normal equations aggregated over the train rows (one pass; a singular
  system, as one-hot blocks with an intercept are, falls back to an iterative
  solver on the small Gram matrix, run to a tight tolerance).
- ``forest``: trees on bootstrap samples with every feature considered at each
  split (``BootstrapForest``). A forest with no depth limit is grown to depth
  ``DEFAULT_FOREST_DEPTH`` (Spark caps tree depth at 30).
- ``boosting``: squared loss from the mean label on, each round adding a tree
  fitted to the residuals times the learning rate (``MeanStartBoosting``).

Candidates are fitted side by side, since most of a boosting round is waiting for short
jobs. Fitted models and each candidate's metrics are saved as they finish, so a restarted
run skips candidates that are already recorded.
"""

from __future__ import annotations

import hashlib
import json
import os
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    GBTRegressionModel, LinearRegression, LinearRegressionModel, RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.operators.boosting import BootstrapForest, MeanStartBoosting
from estately.operators.metrics import regression_metrics
from estately.operators.trees import BinnedRows
from estately.plans.features import listing_features, read_feature_set
from estately.schema import LISTING_KEY
from estately.session import checkpoint_dir, is_complete, mark_complete
from estately.sources.tables import read_table

DEFAULT_FOREST_DEPTH = 10
# Train rows are dealt to one partition for so many, up to MOST_PARTITIONS; beyond, partitions grow to MOST_ROWS first.
# A pass over a partition's binned rows takes a few milliseconds, less than it costs to start a task and to add up its sums.
ROWS_PER_PARTITION = 250_000
MOST_PARTITIONS = 12
MOST_ROWS = 4_000_000

METRICS_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("model_name", T.StringType()),
    T.StructField("params", T.StringType()), T.StructField("n_test", T.LongType()),
    T.StructField("mae", T.DoubleType()), T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])

LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()), T.StructField("model_name", T.StringType()),
    T.StructField("params", T.StringType()), T.StructField("n_test", T.LongType()),
    T.StructField("mae", T.DoubleType()), T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()), T.StructField("is_best", T.BooleanType()),
])


def candidate_rows(spark: SparkSession, tables_dir: str) -> list[dict]:
    """The candidates in order of preference (a small fixed table)."""
    rows = read_table(spark, tables_dir, "model_candidates").orderBy("position").collect()
    return [r.asDict() for r in rows]


def estimator_for(candidate: dict):
    """What fits one candidate row."""
    family = candidate["family"]
    p = json.loads(candidate["params"] or "{}")
    seed = int(p.get("seed", 42))
    if family == "linear":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0,
                                fitIntercept=bool(p.get("fit_intercept", True)), solver="auto",
                                standardization=False, maxIter=1000, tol=1e-12)
    if family == "forest":
        depth = p.get("max_depth")
        depth, n_trees, bootstrap = int(depth) if depth else DEFAULT_FOREST_DEPTH, int(p.get("n_trees", 200)), bool(p.get("bootstrap", True))
        if p.get("features_per_split", "all") == "all":
            return BootstrapForest(n_trees, depth, seed, bootstrap)
        return RandomForestRegressor(numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="onethird", bootstrap=bootstrap,
                                     subsamplingRate=1.0, impurity="variance", seed=seed, cacheNodeIds=True)
    if family == "boosting":
        return MeanStartBoosting(int(p.get("n_rounds", 200)), int(p.get("max_depth", 3)), float(p.get("learning_rate", 0.1)), seed)
    raise ValueError(f"unknown model family {family!r}")


def _model_class(family: str):
    return {"linear": LinearRegressionModel, "forest": RandomForestRegressionModel,
            "boosting": GBTRegressionModel}[family]


def _spread(df: DataFrame) -> DataFrame:
    """Rows dealt and ordered by their key, in partitions whose number depends on the rows alone.

    Seeded tree fits draw their samples by partition, so they come out alike on every cluster.
    """
    key = [c for c in df.columns if c != "features"]
    n = df.count()
    partitions = max(1, min(-(-n // ROWS_PER_PARTITION), MOST_PARTITIONS), -(-n // MOST_ROWS))
    return df.repartition(partitions, *key).sortWithinPartitions(*key)


def _candidate_key(c: dict) -> str:
    """Names a candidate by its place and settings, so that changed settings are fitted anew."""
    settings = json.dumps([c["model_name"], c["family"], c["params"]])
    return f"{c['position']}-{hashlib.sha1(settings.encode()).hexdigest()[:12]}"


class TrainingStage:
    """Fits, scores and records candidates over a saved feature set."""

    def __init__(self, spark: SparkSession, feature_dir: str, out_dir: str, candidates: list[dict],
                 resume: bool = True):
        self.spark = spark
        self.out_dir = out_dir
        self.candidates = candidates
        self.resume = resume
        self._models: dict[int, object] = {}
        self._metrics: dict[int, dict] = {}
        self._kept: DataFrame | None = None
        self._binned: BinnedRows | None = None
        self._keeping = Lock()
        self.feature_dir = feature_dir
        self.train, self.test = (
            read_feature_set(spark, os.path.join(feature_dir, "features"), part, as_array=False) for part in ("train", "test"))

    def _train_rows(self) -> DataFrame:
        """The train rows as they are fitted, kept until ``release``."""
        with self._keeping:
            if self._kept is None:
                self._kept = _spread(self.train).persist(StorageLevel.MEMORY_AND_DISK)
            return self._kept

    def _fit(self, c: dict):
        estimator, rows = estimator_for(c), self._train_rows()
        if isinstance(estimator, (BootstrapForest, MeanStartBoosting)):  # these share the binned rows
            with self._keeping:
                if self._binned is None:
                    self._binned = BinnedRows.of(rows)
                rows = self._binned
        return estimator.fit(rows)

    def _model_path(self, c: dict) -> str:
        return os.path.join(self.out_dir, "models", _candidate_key(c))

    def _metrics_path(self, c: dict) -> str:
        return os.path.join(self.out_dir, "metrics", _candidate_key(c))

    def pipeline_path(self) -> str:
        """Where the winner is saved with all that comes before it."""
        return os.path.join(self.out_dir, "full_pipeline")

    def pipeline_mark(self) -> str:
        """Folder within the saved pipeline that says which candidates it won against."""
        keys = ",".join(map(_candidate_key, self.candidates))
        return os.path.join(self.pipeline_path(), "of-" + hashlib.sha1(keys.encode()).hexdigest()[:12])

    def model(self, c: dict):
        """The fitted model of a candidate, loaded when already saved (unless not resuming)."""
        if c["position"] in self._models:
            return self._models[c["position"]]
        path = self._model_path(c)
        if self.resume and is_complete(self.spark, path):
            model = _model_class(c["family"]).load(path)
        else:
            checkpoint_dir(self.spark)
            model = self._fit(c)
            model.write().overwrite().save(path)
            mark_complete(self.spark, path)
        self._models[c["position"]] = model
        return model

    def metrics(self, c: dict) -> dict:
        """Test metrics of a candidate, recorded once and reused on restart."""
        if c["position"] in self._metrics:
            return self._metrics[c["position"]]
        path = self._metrics_path(c)
        if self.resume and is_complete(self.spark, path):
            found = self.spark.read.schema(METRICS_SCHEMA).json(path).first().asDict()
            self._metrics[c["position"]] = found
            return found
        scored = self.model(c).transform(self.test)
        row = regression_metrics(scored).first()
        found = {"position": c["position"], "model_name": c["model_name"], "params": c["params"],
                 "n_test": row["n"], "mae": row["mae"], "rmse": row["rmse"], "r2": row["r2"]}
        record = self.spark.createDataFrame([found], METRICS_SCHEMA)
        record.coalesce(1).write.mode("overwrite").json(path)
        mark_complete(self.spark, path)
        self._metrics[c["position"]] = found
        return found

    def all_metrics(self) -> list[dict]:
        """Test metrics of every candidate, in their order; the missing ones are fitted side by side."""
        with ThreadPoolExecutor(max(1, len(self.candidates))) as pool:
            found = [pool.submit(inheritable_thread_target(self.spark)(self.metrics), c) for c in self.candidates]
            metrics = [f.result() for f in found]
        self.release()
        return metrics

    def leaderboard(self) -> DataFrame:
        """One row per candidate with its test metrics; exactly one ``is_best``."""
        found = self.all_metrics()
        best = select_best(found)
        rows = [(m["position"], m["model_name"], m["params"], m["n_test"], m["mae"], m["rmse"], m["r2"],
                 m["position"] == best["position"]) for m in found]
        return self.spark.createDataFrame(rows, LEADERBOARD_SCHEMA)

    def save_best(self) -> PipelineModel:
        """Save the winner alone and chained after the fitted feature stages."""
        best = select_best(self.all_metrics())
        cand = next(c for c in self.candidates if c["position"] == best["position"])
        model = self.model(cand)
        model.write().overwrite().save(os.path.join(self.out_dir, "best_model"))
        features = PipelineModel.load(os.path.join(self.feature_dir, "feature_model"))
        full = PipelineModel(stages=[*features.stages, model])
        full.write().overwrite().save(self.pipeline_path())
        mark_complete(self.spark, self.pipeline_mark())
        return full

    def release(self) -> None:
        """Free the train rows kept for fitting."""
        with self._keeping:
            if self._binned is not None:
                self._binned.release()
            if self._kept is not None:
                self._kept.unpersist()
            self._binned = self._kept = None


def select_best(metrics: list[dict]) -> dict:
    """Lowest MAE; the earliest position wins a tie (MAEs 10, 7, 7, 9 pick position 2)."""
    return min(metrics, key=lambda m: (m["mae"], m["position"]))


def listing_training(spark: SparkSession, tables_dir: str) -> TrainingStage:
    """The training stage over the priced listings as they are now.

    Models and metrics are kept beside the feature set, which is named by its rows, so a
    restart on the same rows goes on where it stopped and changed rows start afresh.
    """
    feature_dir = listing_features(spark, tables_dir)
    return TrainingStage(spark, feature_dir, os.path.join(feature_dir, "training"), candidate_rows(spark, tables_dir))


def _candidate(stage: TrainingStage, position: int) -> dict:
    return next(c for c in stage.candidates if c["position"] == position)


def _test_predictions(spark: SparkSession, tables_dir: str, position: int) -> DataFrame:
    stage = listing_training(spark, tables_dir)
    model = stage.model(_candidate(stage, position))
    stage.release()
    return model.transform(stage.test).select(*LISTING_KEY, "label", "prediction")


def fit_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares predictions for the test rows."""
    return _test_predictions(spark, tables_dir, 1)


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest predictions for the test rows.

    The metadata of ``prediction`` states the depth limit of the trees as ``max_depth``.
    """
    stage = listing_training(spark, tables_dir)
    model = stage.model(_candidate(stage, 2))
    stage.release()
    stated = F.col("prediction").alias("prediction", metadata={"max_depth": model.getMaxDepth()})
    return model.transform(stage.test).select(*LISTING_KEY, "label", stated)


def fit_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-3 gradient-boosting predictions for the test rows."""
    return _test_predictions(spark, tables_dir, 3)


def fit_boosted_deep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-5 gradient-boosting predictions for the test rows."""
    return _test_predictions(spark, tables_dir, 4)


def predict_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least-squares model applied to every encoded row, train and test."""
    stage = listing_training(spark, tables_dir)
    model = stage.model(_candidate(stage, 1))
    stage.release()
    rows = stage.train.unionByName(stage.test)
    return model.transform(rows).select(*LISTING_KEY, "split", "prediction")


def regression_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and R squared of the least-squares model on the test rows."""
    scored = fit_linear(spark, tables_dir)
    return regression_metrics(scored).select(F.lit("LinearRegression").alias("model_name"), "n", "mae", "rmse", "r2")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of every candidate's settings and test metrics."""
    board = listing_training(spark, tables_dir).leaderboard()
    return board.select("position", "model_name", "params", "n_test", "mae", "rmse", "r2")


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate with the lowest test MAE (earliest on ties)."""
    board = listing_training(spark, tables_dir).leaderboard()
    return board.where("is_best").select("position", "model_name", "mae", "rmse", "r2")


def train_and_select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, score and record all candidates, save the winner and the full scoring pipeline."""
    stage = listing_training(spark, tables_dir)
    board = stage.leaderboard()
    stage.save_best()
    return board.select("position", "model_name", "params", "mae", "rmse", "r2", "is_best")


def best_pipeline(stage: TrainingStage) -> PipelineModel:
    """The saved full pipeline of the stage's best model, trained when not yet saved."""
    if not is_complete(stage.spark, stage.pipeline_mark()):
        stage.save_best()
    return PipelineModel.load(stage.pipeline_path())


def scoring_pipeline(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved pipeline that prices listings, trained on the priced listings as they are now."""
    return best_pipeline(listing_training(spark, tables_dir))
