"""Exact quantiles without gathering a column's values in one task.

The quantile at ``p`` over ``m`` values is the value at 0-based position
``(m - 1) p``, interpolated linearly between the neighbouring order statistics
(pandas' and SQL ``percentile`` semantics). Order statistics are found by
narrowing: each round computes, for every rank still sought, a histogram of
the values inside its current range (only the bucket counts, minima and maxima
reach the driver), then shrinks the range to the bucket holding the rank, until
it holds a single distinct value. The first round's buckets have equal widths of
``asinh(v)``, so a heavy tail does not crowd the bulk of a column into one of
them; later buckets have equal widths of ``v``.
Every round is one scan of a persisted two-column projection with map-side
partial aggregation, so hot values and skewed columns cost no more than
other data, and the input is computed once.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def _counted(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def _scale(v: Column) -> Column:
    """asinh of the value clamped to the finite doubles (infinities share the end buckets)."""
    return F.asinh(F.least(F.greatest(v, F.lit(-1.7e308)), F.lit(1.7e308)))


def _share(v: Column, lo: Column, hi: Column, first_round: bool) -> Column:
    """How far a value lies from ``lo`` (0) to ``hi`` (1). Only the ends themselves are sure to get
    0 and 1, so every round parts them, also where differences overflow."""
    at = _scale if first_round else lambda x: x
    between = F.try_divide(at(v) - at(lo), at(hi) - at(lo))
    return (F.when(v == lo, 0.0).when(v == hi, 1.0)
            .otherwise(F.nanvl(F.coalesce(between, F.lit(0.5)), F.lit(0.5))))


def _long_form(df: DataFrame, cols: list[str]) -> DataFrame:
    """``k`` (column position) and ``v`` (non-NULL, non-NaN value as double)."""
    pairs = F.array(*[F.struct(F.lit(i).alias("k"), _counted(c).alias("v")) for i, c in enumerate(cols)])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def _summary(long: DataFrame, n_cols: int) -> dict[int, dict]:
    """Per column position: count, min and max of the counted values, in one pass."""
    rows = {r["k"]: r for r in long.groupBy("k").agg(
        F.count(F.lit(1)).alias("m"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    return {i: ({"m": int(rows[i]["m"]), "lo": rows[i]["lo"], "hi": rows[i]["hi"]} if i in rows
                else {"m": 0, "lo": None, "hi": None}) for i in range(n_cols)}


def order_statistics(df: DataFrame, cols: list[str], ranks: dict[str, list[int]], buckets: int = BUCKETS,
                     long: DataFrame | None = None, summary: dict[int, dict] | None = None
                     ) -> dict[tuple[str, int], float]:
    """The value at each 0-based ``rank`` (ascending) of each column.

    ``long`` may pass in the (persisted) long form of ``df`` so the rounds do
    not recompute the input.
    """
    spark = df.sparkSession
    long = long if long is not None else _long_form(df, cols)
    stats = {k: v for k, v in (summary or _summary(long, len(cols))).items() if v["m"] > 0}
    # Per target: column index, rank, range that holds it, values below the range.
    targets = [(i, r, stats[i]["lo"], stats[i]["hi"], 0)
               for i, c in enumerate(cols) if i in stats for r in sorted(set(ranks.get(c, [])))]
    first_round = True
    while wide := [t for t, (_, _, lo, hi, _) in enumerate(targets) if lo != hi]:
        ranges = spark.createDataFrame([(t, targets[t][0], targets[t][2], targets[t][3]) for t in wide],
                                       "t int, k int, lo double, hi double")
        bucket = F.least(F.floor(_share(F.col("v"), F.col("lo"), F.col("hi"), first_round) * buckets),
                         F.lit(buckets - 1))
        found = (long.join(F.broadcast(ranges), "k")  # one row per rank still sought
                 .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
                 .groupBy("t", bucket.alias("b"))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                 .collect())
        histograms: dict[int, list] = {t: [] for t in wide}
        for row in found:
            histograms[row["t"]].append(row)
        for t, histogram in histograms.items():
            k, rank, _, _, below = targets[t]
            for row in sorted(histogram, key=lambda r: r["b"]):
                if below + row["n"] > rank:
                    targets[t] = (k, rank, row["lo"], row["hi"], below)
                    break
                below += row["n"]
        first_round = False
    return {(cols[k], rank): lo for k, rank, lo, _, _ in targets}


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, dict]:
    """Per column: ``m`` (values counted) and the interpolated quantile at each ``p`` (None when empty)."""
    long = _long_form(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    summary = _summary(long, len(cols))
    m = {c: summary[i]["m"] for i, c in enumerate(cols)}
    ranks = {}
    for c in cols:
        if m[c] > 0:
            positions = [(m[c] - 1) * p for p in probs]
            ranks[c] = sorted({math.floor(x) for x in positions} | {math.ceil(x) for x in positions})
    stats = order_statistics(df, cols, ranks, long=long, summary=summary) if ranks else {}
    long.unpersist()
    out = {}
    for c in cols:
        qs = {}
        for p in probs:
            if m[c] == 0:
                qs[p] = None
                continue
            pos = (m[c] - 1) * p
            lo_r, hi_r = math.floor(pos), math.ceil(pos)
            lo_v, hi_v = stats[(c, lo_r)], stats[(c, hi_r)]
            qs[p] = lo_v + (pos - lo_r) * (hi_v - lo_v)
        out[c] = {"m": m[c], "q": qs}
    return out
