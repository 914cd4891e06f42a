"""Nearest values within a group, in work that grows with the values and not with their pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_levels(queries: DataFrame, levels: DataFrame, group: list[str], value: str, need: int) -> DataFrame:
    """For every query value, the levels that surely hold the ``need`` rows nearest to it.

    ``queries`` has ``group`` and ``value``, and ``levels`` has these and ``n``, the rows at that
    value (1 or more); both once per value. Since every level holds a row, the nearest ``need``
    levels on either side are enough. They are found by their place in the group's sorted
    levels. Of these, a level stays unless ``need`` rows lie strictly nearer.

    Returns ``group``, ``query`` (the value asked for), ``value`` and ``gap``, its distance.
    """
    by_value = Window.partitionBy(*group).orderBy(value)
    placed = levels.withColumn("_place", F.row_number().over(by_value))
    # a query stands right after the levels up to its own value
    both = (levels.select(*group, value, F.lit(1).alias("_level"))
            .unionByName(queries.select(*group, value, F.lit(0).alias("_level"))))
    before = F.sum("_level").over(Window.partitionBy(*group).orderBy(value, F.col("_level").desc())
                                  .rowsBetween(Window.unboundedPreceding, 0))
    asked = both.withColumn("_before", before).where(F.col("_level") == 0)
    near = asked.select(*group, F.col(value).alias("query"),
                        F.explode(F.sequence(F.col("_before") - need + 1, F.col("_before") + need)).alias("_place"))
    found = near.join(placed.withColumn("_place", F.col("_place").cast("bigint")), [*group, "_place"])
    found = found.withColumn("gap", F.abs(F.col(value) - F.col("query")))
    nearer = F.sum("n").over(Window.partitionBy(*group, "query").orderBy("gap").rangeBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("_nearer", F.coalesce(nearer, F.lit(0))).where(F.col("_nearer") < need)
            .select(*group, "query", value, "gap"))
