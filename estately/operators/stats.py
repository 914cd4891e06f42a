"""Whole-column statistics: exact or approximate quantiles, IQR fences, capping.

Exact quantiles (linear interpolation between order statistics, as pandas
does) come from ``estately.operators.quantiles``, which narrows each rank with
distributed histograms and never gathers a column in one task. ``approx=True``
switches to ``percentile_approx`` (one pass) with a stated rank error of
``1 / accuracy`` of the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.operators.quantiles import exact_quantiles

APPROX_ACCURACY = 10000


def _counted(c: str) -> Column:
    """The column as double, with NaN treated like NULL (neither is counted)."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def medians(df: DataFrame, cols: list[str], approx: bool = False,
            accuracy: int = APPROX_ACCURACY) -> dict[str, float | None]:
    """Median of each column over its non-NULL values (NULL for an empty column)."""
    if not approx:
        found = exact_quantiles(df, cols, [0.5])
        return {c: found[c]["q"][0.5] for c in cols}
    aggs = [F.percentile_approx(_counted(c), 0.5, accuracy).alias(c) for c in cols]
    row = df.agg(*aggs).first()
    return {c: (None if row[c] is None else float(row[c])) for c in cols}


FENCE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("m", T.LongType(), False),
    T.StructField("q1", T.DoubleType(), True),
    T.StructField("q3", T.DoubleType(), True),
    T.StructField("iqr", T.DoubleType(), True),
    T.StructField("lower", T.DoubleType(), True),
    T.StructField("upper", T.DoubleType(), True),
])


def fence_values(df: DataFrame, cols: list[str], approx: bool = False, accuracy: int = APPROX_ACCURACY,
                 whisker: float = 1.5) -> dict[str, dict]:
    """Quartiles and fences ``q1 - 1.5 iqr``, ``q3 + 1.5 iqr`` per column."""
    if not approx:
        found = exact_quantiles(df, cols, [0.25, 0.75])
        return {c: _fences(found[c]["m"], found[c]["q"][0.25], found[c]["q"][0.75], whisker) for c in cols}
    aggs = []
    for c in cols:
        v = _counted(c)
        q = F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.75)), accuracy)
        aggs += [F.count(v).alias(f"m_{c}"), q.alias(f"q_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        m, q = int(row[f"m_{c}"]), row[f"q_{c}"]
        out[c] = _fences(m, None if q is None else float(q[0]), None if q is None else float(q[1]), whisker)
    return out


def fences_from(m: int, q1: float | None, q3: float | None, whisker: float = 1.5) -> dict:
    """Fences from known quartiles (all None when there are no values)."""
    return _fences(m, q1, q3, whisker)


def _fences(m: int, q1: float | None, q3: float | None, whisker: float) -> dict:
    if m == 0 or q1 is None or q3 is None:
        return {"m": m, "q1": None, "q3": None, "iqr": None, "lower": None, "upper": None}
    iqr = q3 - q1
    return {"m": m, "q1": q1, "q3": q3, "iqr": iqr, "lower": q1 - whisker * iqr, "upper": q3 + whisker * iqr}


def fences_frame(spark: SparkSession, fences: dict[str, dict]) -> DataFrame:
    """The fences as a small report table, one row per column."""
    rows = [(c, f["m"], f["q1"], f["q3"], f["iqr"], f["lower"], f["upper"]) for c, f in fences.items()]
    return spark.createDataFrame(rows, FENCE_SCHEMA)


def clamp(c: Column | str, lower: float | None, upper: float | None) -> Column:
    """Clamp to ``[lower, upper]`` as double; NULL and NaN give NULL.

    A ``when`` chain rather than ``least(greatest(..))``, which would turn NULL
    into the lower fence.
    """
    v = (F.col(c) if isinstance(c, str) else c).cast("double")
    v = F.when(~F.isnan(v), v)
    if lower is None or upper is None:
        return F.lit(None).cast("double")
    return F.when(v < F.lit(lower), F.lit(lower)).when(v > F.lit(upper), F.lit(upper)).otherwise(v)


def cap_columns(df: DataFrame, fences: dict[str, dict], output: dict[str, str] | None = None) -> DataFrame:
    """Clamp each fenced column to its fences; rows and NULLs are kept."""
    output = output or {c: c for c in fences}
    return df.withColumns({output[c]: clamp(c, f["lower"], f["upper"]) for c, f in fences.items()})
