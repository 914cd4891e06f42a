"""Feature stages as persistable ML transformers and estimators.

Fitted state lives in ``Param``s, so a ``PipelineModel`` holding these stages
saves and loads like any other. Every transform is a projection of built-in
expressions; no stage runs Python per row.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estately.functions.cleaning import clean_fields
from estately.operators.stats import medians
from estately.schema import RAW_FIELDS


class ListingCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turns raw text listing fields into the typed clean fields."""

    fields = Param(Params._dummy(), "fields", "raw fields to clean", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, fields: list[str] | None = None):
        super().__init__()
        self._setDefault(fields=list(RAW_FIELDS))
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return clean_fields(df, self.getOrDefault(self.fields))


class CategoryFiller(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULL in categorical columns by a fixed category (default ``Unknown``)."""

    value = Param(Params._dummy(), "value", "category for NULL", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, value: str = "Unknown"):
        super().__init__()
        self._setDefault(value="Unknown")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fill = self.getOrDefault(self.value)
        return df.withColumns({c: F.coalesce(F.col(c), F.lit(fill)) for c in self.getInputCols()})


class _MedianParams(HasInputCols):
    approx = Param(Params._dummy(), "approx", "use approximate quantiles", typeConverter=TypeConverters.toBoolean)


class MedianImputer(Estimator, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULL numerics with the column median (exact by default: 1, 2, 3, 10 give 2.5)."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, approx: bool = False):
        super().__init__()
        self._setDefault(approx=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        cols = self.getInputCols()
        found = medians(df, cols, approx=self.getOrDefault(self.approx))
        return MedianImputerModel(inputCols=cols, medians=[math.nan if found[c] is None else found[c] for c in cols])


class MedianImputerModel(Model, _MedianParams, DefaultParamsReadable, DefaultParamsWritable):
    medians = Param(Params._dummy(), "medians", "fill value per column (NaN: none)",
                    typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, medians: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def median_of(self) -> dict[str, float | None]:
        return {c: (None if math.isnan(m) else m)
                for c, m in zip(self.getInputCols(), self.getOrDefault(self.medians))}

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, m in self.median_of().items():
            v = F.col(c).cast("double")
            out[c] = v if m is None else F.coalesce(v, F.lit(m))
        return df.withColumns(out)


class _ScalerParams(HasInputCols, HasOutputCols):
    pass


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Standardises with the mean and the population deviation; a zero deviation scales by 1."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        aggs = []
        for c in cols:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"mean_{c}"),
                     F.stddev_pop(F.col(c).cast("double")).alias(f"std_{c}")]
        row = df.agg(*aggs).first()
        means = [float(row[f"mean_{c}"]) if row[f"mean_{c}"] is not None else math.nan for c in cols]
        stds = [float(row[f"std_{c}"]) if row[f"std_{c}"] is not None else math.nan for c in cols]
        return PopulationScalerModel(inputCols=cols, outputCols=self.getOutputCols(), means=means, stds=stds)


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "train mean per column", typeConverter=TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "train population deviation per column",
                 typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, outputCols: list[str] | None = None,
                 means: list[float] | None = None, stds: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def scales(self) -> list[float]:
        return [1.0 if (s == 0 or math.isnan(s)) else s for s in self.getOrDefault(self.stds)]

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, o, m, s in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.means),
                              self.scales()):
            out[o] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        return df.withColumns(out)


#: Categories of all columns together that a model may learn; each one is a slot of the feature vector.
MOST_CATEGORIES = 100_000


def category_counts(train: DataFrame, cols: list[str]) -> DataFrame:
    """Train-row frequency of every category of every column, from one aggregation."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
                      for c in cols])
    return (train.select(F.inline(pairs))
            .groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("train_rows")))


def fit_one_hot(train: DataFrame, cols: list[str], index_suffix: str = "_index",
                vector_suffix: str = "_vec") -> tuple[PipelineModel, object, dict[str, list[str]]]:
    """Indexers and a one-hot encoder whose slots follow the code-point order of train categories.

    The vocabulary is found with one distributed aggregation and sorted in
    Spark (binary string order, which is code-point order); only the distinct
    categories reach the driver, and more than ``MOST_CATEGORIES`` are an error that
    names the largest column. Unseen values map to the extra index that the
    encoder drops, so they encode as all zeros. One indexer per column, since
    a multi-column indexer built from label arrays of unequal length pads them
    with NULL labels.
    """
    counts = category_counts(train, cols).where(F.col("category").isNotNull())
    found = counts.select("column_name", "category").orderBy("column_name", "category").limit(MOST_CATEGORIES + 1).collect()
    if len(found) > MOST_CATEGORIES:
        largest = counts.groupBy("column_name").count().orderBy(F.col("count").desc()).first()
        raise ValueError(f"column {largest['column_name']} has {largest['count']} categories; "
                         f"{MOST_CATEGORIES} of all columns together can be encoded")
    vocab = {c: [] for c in cols}
    for r in found:
        vocab[r["column_name"]].append(r["category"])
    indexers = PipelineModel(stages=[
        StringIndexerModel.from_labels(vocab[c], inputCol=c, outputCol=c + index_suffix, handleInvalid="keep")
        for c in cols])
    encoder = OneHotEncoder(inputCols=[c + index_suffix for c in cols], outputCols=[c + vector_suffix for c in cols],
                            dropLast=True, handleInvalid="error")
    encoder_model = encoder.fit(indexers.transform(train.limit(0)))
    return indexers, encoder_model, vocab
