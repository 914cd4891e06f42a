"""Current-state table of adverts: one row per listing, merged batch by batch.

State per listing: the latest sighting (greatest ``scraped_at``, NULL last,
ties to the greater ``run_id``), the first and last non-NULL ``scraped_at``
and the set of runs that saw it. Every part merges with max, min and set
union, so merging batches in any order or more than once gives the same
table as merging everything at once. All of it is a grouped aggregate with
map-side partial aggregation: a hot listing never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estately.schema import RAW_FIELDS

STATE_COLUMNS = ["listing_id", "latest", "first_seen", "last_seen", "runs"]


def _latest_key() -> F.Column:
    return F.struct(F.col("scraped_at").isNotNull().alias("has_time"), F.col("scraped_at"), F.col("run_id"),
                    *[F.col(f) for f in RAW_FIELDS])


def batch_state(clean: DataFrame) -> DataFrame:
    """The state of one batch of clean listing rows."""
    return clean.groupBy("listing_id").agg(
        F.max(_latest_key()).alias("latest"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
        F.collect_set("run_id").alias("runs"),
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Combine states; idempotent and order-free."""
    combined = states[0]
    for s in states[1:]:
        combined = combined.unionByName(s)
    return combined.groupBy("listing_id").agg(
        F.max("latest").alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.array_distinct(F.flatten(F.collect_list("runs"))).alias("runs"),
    )


def current_view(state: DataFrame) -> DataFrame:
    """The state as the current-listings table."""
    return state.select(
        "listing_id", F.col("latest.run_id").alias("run_id"),
        *[F.col(f"latest.{f}").alias(f) for f in RAW_FIELDS],
        "first_seen", "last_seen", F.size("runs").cast("bigint").alias("sightings"),
    )
