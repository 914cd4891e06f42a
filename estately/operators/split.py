"""Exact, reproducible train/test split without a global sort.

Every row gets a 64-bit hash of ``(seed, key columns)``. The test set is the
``ceil(fraction * n)`` rows that come first in ``(hash, keys)`` order, so the
labels depend only on the data and the seed, never on partitioning or input
order, and the test set has exactly the promised size (``randomSplit`` gives
neither).

The cut-off row is found with a histogram over 16-bit hash prefixes (65,536
buckets, a small result brought to the driver), a second one over the next
16 bits within the cut-off bucket, and one small collect of the distinct keys
that share all 32 bits with the cut-off. No window or
sort ever sees more than that sub-bucket. When the cut-off falls inside a
group of identical copies, those copies are taken out and re-emitted as a
distributed range with the right number of test labels, so even a hot group
holding a third of the rows is never gathered in one task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_COL = "_split_hash"


def holdout_count(n: int, test_fraction: float) -> int:
    """``ceil(test_fraction * n)`` computed exactly (5, 10, 11 rows give 1, 2, 3 at 0.2)."""
    frac = Fraction(str(test_fraction))
    return -((-frac.numerator * n) // frac.denominator)


def _sort_key(values: tuple) -> tuple:
    return tuple((v is not None, v) for v in values)


def _less_than(cols: list[Column], values: list) -> Column:
    """Lexicographic ``cols < values`` with NULL sorting first."""
    result = F.lit(False)
    for c, v in reversed(list(zip(cols, values))):
        if v is None:
            lt, eq = F.lit(False), c.isNull()
        else:
            lt, eq = c.isNull() | (c < F.lit(v)), c == F.lit(v)
        result = lt | (F.coalesce(eq, F.lit(False)) & result)
    return result


def _equal_to(cols: list[Column], values: list) -> Column:
    cond = F.lit(True)
    for c, v in zip(cols, values):
        cond = cond & c.eqNullSafe(F.lit(v))
    return cond


def _bucket_crossing(counts: dict[int, int], rank: int) -> tuple[int, int]:
    """The bucket holding the ``rank``-th row (1-based) and the rows before it."""
    before = 0
    for b in sorted(counts):
        if before + counts[b] >= rank:
            return b, before
        before += counts[b]
    raise ValueError("rank beyond the row count")


def train_test_split(df: DataFrame, key_cols: list[str], test_fraction: float = 0.2, seed: int = 42,
                     split_col: str = "split") -> DataFrame:
    """Add ``split`` ('train' / 'test') with exactly ``ceil(test_fraction * n)`` test rows.

    ``key_cols`` identify a row up to exact copies (for listings: listing_id,
    run_id). The input is scanned four times (count and two histograms, then
    the labelling), so persist it first if it is costly to recompute.
    """
    spark = df.sparkSession
    keys = [F.col(k) for k in key_cols]
    hashed = df.withColumn(HASH_COL, F.xxhash64(F.lit(seed), *keys))
    h = F.col(HASH_COL)
    top = F.shiftright(h, 48)
    hist = {r["b"]: r["count"] for r in hashed.groupBy(top.alias("b")).count().collect()}
    n = sum(hist.values())
    k = holdout_count(n, test_fraction)
    if k <= 0 or k >= n:
        label = "test" if k >= n and n > 0 else "train"
        return df.withColumn(split_col, F.lit(label))

    bucket, before = _bucket_crossing(hist, k)
    in_bucket = hashed.where(top == bucket)
    mid = F.shiftright(h, 32).bitwiseAND(0xFFFF)
    sub = {r["b"]: r["count"] for r in in_bucket.groupBy(mid.alias("b")).count().collect()}
    sub_bucket, sub_before = _bucket_crossing(sub, k - before)
    candidates = in_bucket.where(mid == sub_bucket)
    entries = candidates.groupBy(HASH_COL, *key_cols).count().collect()
    entries.sort(key=lambda r: _sort_key(tuple(r[c] for c in [HASH_COL, *key_cols])))
    rank = k - before - sub_before
    seen = 0
    for entry in entries:
        if seen + entry["count"] >= rank:
            break
        seen += entry["count"]
    cut = [entry[c] for c in [HASH_COL, *key_cols]]
    copies, take = entry["count"], rank - seen
    order_cols = [h, *keys]
    less = _less_than(order_cols, cut)
    equal = _equal_to(order_cols, cut)
    if take == copies:
        return (hashed.withColumn(split_col, F.when(less | equal, "test").otherwise("train"))
                .drop(HASH_COL))

    # The cut-off splits a group of identical copies: emit them again from a
    # distributed range, ``take`` of them as test rows.
    sample = hashed.where(equal).drop(HASH_COL).limit(1).collect()[0]
    fields = df.schema.fields
    copies_df = spark.range(0, copies, numPartitions=max(1, min(copies // 1_000_000 + 1, 4096))).select(
        *[F.lit(sample[f.name]).cast(f.dataType).alias(f.name) for f in fields],
        F.when(F.col("id") < take, "test").otherwise("train").alias(split_col),
    )
    rest = (hashed.where(~equal)
            .withColumn(split_col, F.when(less, "test").otherwise("train"))
            .drop(HASH_COL))
    return rest.unionByName(copies_df)
