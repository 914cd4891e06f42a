"""Feature stage: priced rows, imputation, price capping, split, encoding, assembly.

The stage follows the project's retrain recipe: medians and price fences are
computed over all priced rows, the split is exact 80/20 from seed 42, and the
encoder and scaler are fitted on train rows only, then applied to both sets.
Only the price is capped; the numeric inputs keep their outliers.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.operators.metrics import regression_metrics
from estately.operators.split import train_test_split as split_rows
from estately.operators.stages import (
    CategoryFiller, ListingCleaner, MedianImputer, MedianImputerModel, PopulationScaler,
    category_counts, fit_one_hot,
)
from estately.operators.quantiles import exact_quantiles
from estately.operators.stats import cap_columns, fence_values, fences_from, fences_frame
from estately.plans.cleaning import CLEAN_LISTINGS_SQL, clean_listing_rows, raw_listings
from estately.schema import CATEGORICAL_INPUTS, LISTING_KEY, NUMERIC_INPUTS, TARGET
from estately.session import is_complete, job_dir, mark_complete
from estately.sources.tables import read_table

SEED = 42
TEST_FRACTION = 0.2
SCALED_SUFFIX = "_scaled"


def artifact_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder for the durable outputs of one data folder's retrain."""
    return job_dir(spark, tables_dir, os.path.join("retrain", name))


def priced(clean: DataFrame) -> DataFrame:
    """Clean rows that carry an asking price; a price of zero stays."""
    return clean.where(F.col(TARGET).isNotNull())


def priced_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return priced(clean_listing_rows(raw_listings(spark, tables_dir)))


@dataclass
class FeatureStage:
    """Fitted feature state plus the labelled, split rows it was fitted on."""

    key_cols: list[str]
    rows: DataFrame
    imputer: MedianImputerModel
    fences: dict
    indexer: object
    encoder: object
    scaler: object
    assembler: VectorAssembler
    vocab: dict
    n: int = 0
    persisted: list = field(default_factory=list)

    def feature_model(self) -> PipelineModel:
        """The stages that turn a raw listing row into its feature vector."""
        filler = CategoryFiller(inputCols=CATEGORICAL_INPUTS)
        return PipelineModel(stages=[ListingCleaner(), self.imputer, filler, self.indexer, self.encoder,
                                     self.scaler, self.assembler])

    def encoded(self, with_inputs: bool = False) -> DataFrame:
        """Every split row with its feature vector (``features``) and capped ``label``.

        ``with_inputs`` adds the seven imputed inputs as one column, ``inputs``.
        """
        out = self.assembler.transform(self.scaler.transform(self.encoder.transform(
            self.indexer.transform(self.rows))))
        inputs = [F.struct(*CATEGORICAL_INPUTS, *NUMERIC_INPUTS).alias("inputs")] if with_inputs else []
        return out.select(*self.key_cols, "split", "features", "label", *inputs)

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()


def fit_feature_stage(priced_rows: DataFrame, key_cols: list[str] | None = None, seed: int = SEED,
                      test_fraction: float = TEST_FRACTION, cap_cols: list[str] | None = None,
                      require_numeric: bool = True, is_split: bool = False) -> FeatureStage:
    """Fit the feature stage on clean priced rows.

    ``rows`` of the result hold the key, the imputed and filled inputs, the
    capped ``label`` and ``split``; it is persisted because the split, the
    vocabulary and the scaler each read it.

    With ``is_split`` the rows bring their own ``split``, and nothing is learned from test
    rows: medians and price fences too come from the train rows alone.
    """
    key_cols = key_cols or LISTING_KEY
    cap_cols = cap_cols or [TARGET]
    own_split = ["split"] if is_split else []
    needed = list(dict.fromkeys([*key_cols, *CATEGORICAL_INPUTS, *NUMERIC_INPUTS, *cap_cols, TARGET, *own_split]))
    priced_rows = priced_rows.select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    known = priced_rows.where(F.col("split") == "train") if is_split else priced_rows
    found = exact_quantiles(known, list(dict.fromkeys([*NUMERIC_INPUTS, *cap_cols])), [0.25, 0.5, 0.75])
    imputer = MedianImputerModel(inputCols=NUMERIC_INPUTS, medians=[
        math.nan if found[c]["q"][0.5] is None else found[c]["q"][0.5] for c in NUMERIC_INPUTS])
    if require_numeric:
        empty = [c for c, m in imputer.median_of().items() if m is None]
        if empty:
            raise ValueError(f"numeric input column(s) {', '.join(empty)} have no value in any priced row")
    fences = {c: fences_from(found[c]["m"], found[c]["q"][0.25], found[c]["q"][0.75]) for c in cap_cols}
    labelled = cap_columns(priced_rows, fences, {TARGET: "label"} if cap_cols == [TARGET] else None)
    if "label" not in labelled.columns:
        labelled = labelled.withColumn("label", F.col(TARGET).cast("double"))
    prepared = CategoryFiller(inputCols=CATEGORICAL_INPUTS).transform(imputer.transform(labelled))
    prepared = prepared.select(*key_cols, *CATEGORICAL_INPUTS, *NUMERIC_INPUTS, "label", *own_split)
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    rows = prepared if is_split else split_rows(prepared, key_cols, test_fraction, seed)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    priced_rows.unpersist()  # the split has read, and so kept, all prepared rows
    train = rows.where(F.col("split") == "train")
    indexer, encoder, vocab = fit_one_hot(train, CATEGORICAL_INPUTS)
    if not is_split:
        prepared.unpersist()  # the vocabulary has read all split rows
    scaler = PopulationScaler(inputCols=NUMERIC_INPUTS,
                              outputCols=[c + SCALED_SUFFIX for c in NUMERIC_INPUTS]).fit(train)
    assembler = VectorAssembler(
        inputCols=[c + "_vec" for c in CATEGORICAL_INPUTS] + [c + SCALED_SUFFIX for c in NUMERIC_INPUTS],
        outputCol="features")
    return FeatureStage(key_cols, rows, imputer, fences, indexer, encoder, scaler, assembler, vocab,
                        persisted=[rows])


# Jobs over the listing tables ------------------------------------------------


def drop_null_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean listing rows with an asking price, unchanged."""
    return priced_listings(spark, tables_dir)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven model inputs and the price as a double label, on one row."""
    return priced_listings(spark, tables_dir).select(
        *LISTING_KEY, *CATEGORICAL_INPUTS, *NUMERIC_INPUTS, F.col(TARGET).cast("double").alias("label"))


def _impute(spark: SparkSession, tables_dir: str, approx: bool) -> DataFrame:
    rows = priced_listings(spark, tables_dir)
    model = MedianImputer(inputCols=NUMERIC_INPUTS, approx=approx).fit(rows)
    return model.transform(rows).select(*LISTING_KEY, *NUMERIC_INPUTS)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric inputs as double with NULLs replaced by the exact median over priced rows."""
    return _impute(spark, tables_dir, approx=False)


def approx_impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As impute_median with an approximate median (rank error at most 0.0001 of the count)."""
    return _impute(spark, tables_dir, approx=True)


def impute_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical inputs with NULL replaced by ``Unknown``."""
    rows = priced_listings(spark, tables_dir)
    return CategoryFiller(inputCols=CATEGORICAL_INPUTS).transform(rows).select(*LISTING_KEY, *CATEGORICAL_INPUTS)


FENCED = [*NUMERIC_INPUTS, TARGET]


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated quartiles and 1.5 IQR fences of the numerics and the price over priced rows."""
    return fences_frame(spark, fence_values(priced_listings(spark, tables_dir), FENCED))


def approx_iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As iqr_fences from approximate quartiles (rank error at most 0.0001 of the count)."""
    return fences_frame(spark, fence_values(priced_listings(spark, tables_dir), FENCED, approx=True))


def cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numerics and price clamped to their fences as double; NULLs and rows kept."""
    rows = priced_listings(spark, tables_dir)
    return cap_columns(rows, fence_values(rows, FENCED)).select(*LISTING_KEY, *FENCED)


def cap_event_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capping operator on the shared events table's value column."""
    events = read_table(spark, tables_dir, "events").select("event_id", "value")
    fences = fence_values(events, ["value"])
    return cap_columns(events, fences, {"value": "capped"}).select("event_id", "value", "capped")


def _stage(spark: SparkSession, tables_dir: str) -> FeatureStage:
    return fit_feature_stage(priced_listings(spark, tables_dir), require_numeric=False)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced rows with an exact 80/20 split label reproducible from seed 42."""
    rows = priced_listings(spark, tables_dir)
    return split_rows(rows, LISTING_KEY, TEST_FRACTION, SEED)


def _vocabulary_frame(stage: FeatureStage) -> DataFrame:
    spark = stage.rows.sparkSession
    rows = [(c, v, i, len(stage.vocab[c])) for c in CATEGORICAL_INPUTS for i, v in enumerate(stage.vocab[c])]
    schema = "column_name string, category string, slot int, width int"
    return spark.createDataFrame(rows, schema)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row and categorical column: the value, its one-hot slot (NULL if unseen) and the width."""
    stage = _stage(spark, tables_dir)
    indexed = stage.indexer.transform(stage.rows)
    widths = {c: len(stage.vocab[c]) for c in CATEGORICAL_INPUTS}
    per_col = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                 F.when(F.col(c + "_index") < widths[c], F.col(c + "_index").cast("int")).alias("slot"),
                 F.lit(widths[c]).cast("int").alias("width"))
        for c in CATEGORICAL_INPUTS])
    return indexed.select(*LISTING_KEY, "split", F.inline(per_col))


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories learned from train rows with their slot and train frequency."""
    stage = _stage(spark, tables_dir)
    train = stage.rows.where(F.col("split") == "train")
    counts = category_counts(train, CATEGORICAL_INPUTS)
    slots = _vocabulary_frame(stage).select("column_name", "category", "slot")
    return counts.join(slots, ["column_name", "category"]).select(
        "column_name", "category", "slot", "train_rows")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed numerics standardised by train mean and population deviation."""
    stage = _stage(spark, tables_dir)
    scaled = stage.scaler.transform(stage.rows)
    return scaled.select(*LISTING_KEY, "split", *[F.col(c + SCALED_SUFFIX).alias(c) for c in NUMERIC_INPUTS])


def scaler_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted numeric state: median over priced rows, train count, mean, deviation and scale."""
    stage = _stage(spark, tables_dir)
    n_train = stage.rows.where(F.col("split") == "train").count()
    meds = stage.imputer.median_of()
    means = stage.scaler.getOrDefault(stage.scaler.means)
    stds = stage.scaler.getOrDefault(stage.scaler.stds)
    rows = [(c, meds[c], n_train, m, s, sc) for c, m, s, sc in
            zip(NUMERIC_INPUTS, means, stds, stage.scaler.scales())]
    schema = "column_name string, median double, n_train bigint, mean double, std double, scale double"
    return spark.createDataFrame(rows, schema)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's feature vector: four one-hot blocks, then three scaled numbers."""
    stage = _stage(spark, tables_dir)
    enc = stage.encoded()
    return enc.select(*LISTING_KEY, "split", vector_to_array("features").alias("features"))


FEATURE_SET_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()), T.StructField("run_id", T.LongType()),
    T.StructField("split", T.StringType()), T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.DoubleType()),
])


def write_feature_set(encoded: DataFrame, path: str) -> None:
    """Save encoded rows partitioned by split, replacing an earlier copy.

    Vectors are stored as MLlib vectors, which keep one-hot rows sparse on
    disk; readers that need plain arrays convert on read.
    """
    encoded.write.mode("overwrite").partitionBy("split").parquet(path)


def read_feature_set(spark: SparkSession, path: str, split: str | None = None, as_array: bool = True) -> DataFrame:
    """Load a saved feature set; ``split`` reads only that partition folder.

    ``features`` comes back as ``array<double>`` (or as the stored vector
    with ``as_array=False``, for model fitting).
    """
    df = spark.read.parquet(path)
    if split is not None:
        df = df.where(F.col("split") == split)
    cols = [c for c in df.columns if c not in ("split", "features", "label", "inputs")]
    features = vector_to_array("features").alias("features") if as_array else F.col("features")
    return df.select(*cols, "split", features, "label")


def run_feature_stage(priced_rows: DataFrame, out_dir: str, key_cols: list[str] | None = None,
                      is_split: bool = False) -> FeatureStage:
    """Fit the stage, write the feature set by split and save the fitted feature model."""
    stage = fit_feature_stage(priced_rows, key_cols, is_split=is_split)
    write_feature_set(stage.encoded(with_inputs=True), os.path.join(out_dir, "features"))
    stage.feature_model().write().overwrite().save(os.path.join(out_dir, "feature_model"))
    stage.n = stage.rows.count()
    return stage


def rows_mark(rows: DataFrame) -> str:
    """Names a set of rows by their number and content, in whatever order they come."""
    content = F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))
    found = rows.agg(F.count("*").alias("n"), F.coalesce(content, F.lit(0)).alias("content")).first()
    return f"{found['n']}_{found['content']}"


def listing_features(spark: SparkSession, tables_dir: str) -> str:
    """The folder with the feature set and fitted state of the priced listings as they are now.

    It is named by the raw rows, so jobs over the same rows share one set and changed rows get
    one of their own. A set that was only written in part is written again.
    """
    out = artifact_dir(spark, tables_dir, "training/" + rows_mark(raw_listings(spark, tables_dir)))
    if not is_complete(spark, out):
        run_feature_stage(priced_listings(spark, tables_dir), out).release()
        mark_complete(spark, out)
    return out


def prepare_feature_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feature stage on the raw listing table and return the saved feature set."""
    return read_feature_set(spark, os.path.join(listing_features(spark, tables_dir), "features"))


def feature_set_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the encoded train and test sets by split and load them back."""
    out = artifact_dir(spark, tables_dir, "roundtrip")
    stage = fit_feature_stage(priced_listings(spark, tables_dir))
    path = os.path.join(out, "features")
    write_feature_set(stage.encoded(), path)
    stage.release()
    return read_feature_set(spark, path)


def size_only_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well floor area alone predicts the asking price: a one-feature line and its test error."""
    rows = priced_listings(spark, tables_dir).select(*LISTING_KEY, "size", TARGET).persist(StorageLevel.MEMORY_AND_DISK)
    found = exact_quantiles(rows, ["size", TARGET], [0.25, 0.5, 0.75])
    median = found["size"]["q"][0.5]
    imputer = MedianImputerModel(inputCols=["size"], medians=[math.nan if median is None else median])
    fences = {TARGET: fences_from(found[TARGET]["m"], found[TARGET]["q"][0.25], found[TARGET]["q"][0.75])}
    data = cap_columns(imputer.transform(rows), fences, {TARGET: "label"}).select(*LISTING_KEY, "size", "label")
    data = split_rows(data, LISTING_KEY, TEST_FRACTION, SEED).persist(StorageLevel.MEMORY_AND_DISK)
    fit = data.where(F.col("split") == "train").agg(
        F.try_divide(F.covar_pop("size", "label"), F.var_pop("size")).alias("slope"),
        F.avg("size").alias("mx"), F.avg("label").alias("my")).first()
    slope = float(fit["slope"]) if fit["slope"] is not None else 0.0
    intercept = float(fit["my"]) - slope * float(fit["mx"])
    test = data.where(F.col("split") == "test").withColumn(
        "prediction", F.lit(intercept) + F.lit(slope) * F.col("size"))
    metrics = regression_metrics(test).first()
    n_priced = data.count()
    data.unpersist()
    rows.unpersist()
    schema = ("n_priced bigint, n_test bigint, slope double, intercept double, mae double, rmse double, "
              "r2 double")
    return spark.createDataFrame(
        [(n_priced, metrics["n"], slope, intercept, metrics["mae"], metrics["rmse"], metrics["r2"])], schema)


# Equivalent SQL (DuckDB) for the split-independent feature jobs.


PRICED_SQL = f"WITH clean AS ({CLEAN_LISTINGS_SQL}), priced AS (SELECT * FROM clean WHERE price IS NOT NULL)"

DROP_NULL_TARGET_SQL = PRICED_SQL + " SELECT * FROM priced"

SELECT_FEATURES_SQL = PRICED_SQL + (
    " SELECT listing_id, run_id, location, property_type, construction_type, floor_type,"
    " size, floor_number, year_built, CAST(price AS DOUBLE) AS label FROM priced")

IMPUTE_MEDIAN_SQL = PRICED_SQL + (
    ", med AS (SELECT quantile_cont(size, 0.5) AS ms, quantile_cont(floor_number, 0.5) AS mf,"
    " quantile_cont(year_built, 0.5) AS my FROM priced)"
    " SELECT listing_id, run_id, coalesce(CAST(size AS DOUBLE), ms) AS size,"
    " coalesce(CAST(floor_number AS DOUBLE), mf) AS floor_number,"
    " coalesce(CAST(year_built AS DOUBLE), my) AS year_built FROM priced, med")

IMPUTE_CATEGORY_SQL = PRICED_SQL + (
    " SELECT listing_id, run_id, coalesce(location, 'Unknown') AS location,"
    " coalesce(property_type, 'Unknown') AS property_type,"
    " coalesce(construction_type, 'Unknown') AS construction_type,"
    " coalesce(floor_type, 'Unknown') AS floor_type FROM priced")

_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS m, quantile_cont({c}, 0.25) AS q1,"
    f" quantile_cont({c}, 0.75) AS q3 FROM priced" for c in ["size", "floor_number", "year_built", "price"])

IQR_FENCES_SQL = PRICED_SQL + (
    f", q AS ({_QUARTILES_SQL})"
    " SELECT column_name, m, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,"
    " q3 + 1.5 * (q3 - q1) AS upper FROM q")


def _sql_clamp(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} < f_{c}.lower THEN f_{c}.lower"
            f" WHEN {c} > f_{c}.upper THEN f_{c}.upper ELSE CAST({c} AS DOUBLE) END AS {c}")


CAP_OUTLIERS_SQL = PRICED_SQL + (
    f", q AS ({_QUARTILES_SQL}), f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower,"
    " q3 + 1.5 * (q3 - q1) AS upper FROM q)"
    " SELECT listing_id, run_id, " + ", ".join(_sql_clamp(c) for c in ["size", "floor_number", "year_built", "price"])
    + " FROM priced"
    + "".join(f" CROSS JOIN (SELECT * FROM f WHERE column_name = '{c}') f_{c}"
              for c in ["size", "floor_number", "year_built", "price"]))

CAP_EVENT_VALUES_SQL = (
    "WITH v AS (SELECT value FROM events WHERE value IS NOT NULL AND NOT isnan(value)),"
    " q AS (SELECT quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v),"
    " f AS (SELECT q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)"
    " SELECT event_id, value, CASE WHEN value IS NULL OR isnan(value) OR f.lower IS NULL THEN NULL"
    " WHEN value < f.lower THEN f.lower WHEN value > f.upper THEN f.upper ELSE value END AS capped"
    " FROM events CROSS JOIN f")
