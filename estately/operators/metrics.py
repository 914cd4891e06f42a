"""Regression metrics as one aggregation (grouped by model when several are scored)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _r2(n: Column, sse: Column, sst: Column) -> Column:
    """R squared with the edge cases spelled out.

    Fewer than two rows give NaN; constant labels give 1 for an exact fit and 0
    otherwise (``RegressionEvaluator`` would give NaN or -inf).
    """
    return (F.when(n < 2, F.lit(float("nan")))
            .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(1 - sse / sst))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       group_by: list[str] | None = None) -> DataFrame:
    """n, mae, rmse, r2 per group (or over all rows) in a single pass."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    y = F.col(label).cast("double")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("_mae"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
    ]
    grouped = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    return grouped.select(
        *(group_by or []),
        F.col("n"),
        F.col("_mae").alias("mae"),
        F.sqrt(F.col("_mse")).alias("rmse"),
        _r2(F.col("n"), F.col("_sse"), F.col("_sst")).alias("r2"),
    )
