"""Walks over link graphs: breadth-first reach per seed, and cycle detection.

Both run as a short loop of joins, with each step's result checkpointed to the
shared checkpoint folder so plans and lineage stay flat and a lost executor
only costs the current step. The edge table is hash partitioned on its source
once and kept, so a step shuffles only the nodes it starts from.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estately.session import checkpoint_dir


HOPS_PER_CHECKPOINT = 8


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reach(seeds: DataFrame, edges: DataFrame, stored: DataFrame, group_cols: list[str],
          follow: Callable[[], Column] | None = None) -> DataFrame:
    """Nodes reachable from each seed, with the least number of hops.

    ``seeds``: ``group_cols`` + ``node`` (depth 0). ``edges``: ``src``, ``dst``
    and any columns ``follow()`` reads. ``stored``: ``node``; only stored nodes
    are reached. Returns ``group_cols`` + ``node`` + ``depth``. Each node is
    reached once per group, so cycles end.

    Edges into unstored nodes are dropped once, up front, and every node gets an edge of no
    length to itself. Joining with those edges thus keeps the nodes and adds their successors,
    and ``HOPS_PER_CHECKPOINT`` hops run as one job from the last hop's nodes only. Its new
    nodes are checkpointed, so plans stay short and a lost executor costs only that job.
    """
    checkpoint_dir(seeds.sparkSession)
    stored = stored.select("node").distinct()
    links = edges.join(stored.withColumnRenamed("node", "dst"), "dst", "left_semi").withColumn("hop", F.lit(1))
    stay = stored.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0).alias("hop"))
    steps = (links.unionByName(stay, allowMissingColumns=True)
             .repartition("src").persist(StorageLevel.MEMORY_AND_DISK))
    allowed = F.lit(True) if follow is None else (F.col("hop") == 0) | follow()
    key = [*group_cols, "node"]
    frontier = (seeds.join(stored, "node", "left_semi").select(*key).distinct()
                .withColumn("depth", F.lit(0)).checkpoint())
    parts, depth = [frontier], 0
    while not frontier.isEmpty():
        near = frontier
        for _ in range(HOPS_PER_CHECKPOINT):
            near = (near.join(steps, F.col("node") == F.col("src")).where(allowed)
                    .groupBy(*group_cols, F.col("dst").alias("node"))
                    .agg(F.min(F.col("depth") + F.col("hop")).alias("depth")))
        seen = _union(parts).select(*[F.col(c).alias(f"_seen_{c}") for c in key])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in key])
        new = near.join(seen, same, "left_anti").checkpoint()
        parts.append(new)
        depth += HOPS_PER_CHECKPOINT
        frontier = new.where(F.col("depth") == depth)
    steps.unpersist()
    return _union(parts).select(*key, F.col("depth").cast("int").alias("depth"))


def cycle_lengths(edges: DataFrame) -> DataFrame:
    """Nodes on a cycle (``node``) with the length of the shortest cycle through them.

    When every node has at most one successor (the usual case: one next link
    per page), pointer doubling finds the cycles in logarithmically many
    rounds: after ``2^k >= n`` hops every surviving walk stands on a cycle, so
    the targets of those jumps are exactly the cycle nodes; each cycle's
    length is then the size of its node set, found by spreading the least
    node label around it, again by doubling.

    With branching, nodes without an outgoing or incoming edge are trimmed
    away and breadth-first walks from each remaining node find the first
    return to it.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    g = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    g = g.checkpoint()
    branching = g.groupBy("src").count().where(F.col("count") > 1).limit(1).count() > 0
    if not branching:
        return _functional_cycles(g)
    while True:
        outs = g.select(F.col("src").alias("node")).distinct()
        ins = g.select(F.col("dst").alias("node")).distinct()
        keep = outs.join(ins, "node")
        trimmed = (g.join(keep.withColumnRenamed("node", "src"), "src", "left_semi")
                   .join(keep.withColumnRenamed("node", "dst"), "dst", "left_semi")
                   .select("src", "dst")).checkpoint()
        if trimmed.count() == g.count():
            break
        g = trimmed
    return _shortest_returns(g)


def _functional_cycles(g: DataFrame) -> DataFrame:
    """Cycle nodes and lengths of a graph with at most one successor per node."""
    nodes = g.select(F.col("src").alias("n")).unionByName(g.select(F.col("dst").alias("n"))).distinct().count()
    jump = g.select(F.col("src").alias("node"), F.col("dst").alias("hop"))
    span = 1
    while span < nodes:
        nxt = jump.select(F.col("node").alias("hop"), F.col("hop").alias("hop2"))
        jump = jump.join(nxt, "hop").select("node", F.col("hop2").alias("hop")).checkpoint()
        span *= 2
    on_cycle = jump.select(F.col("hop").alias("src")).distinct()
    cyc = g.join(on_cycle, "src", "left_semi").checkpoint()
    if cyc.isEmpty():
        return g.sparkSession.createDataFrame([], "node string, cycle_length int")
    return _simple_cycle_lengths(cyc)


def _simple_cycle_lengths(g: DataFrame) -> DataFrame:
    # hop: node -> node reached after 2^k steps; label: least node over those 2^k steps.
    state = g.select(F.col("src").alias("node"), F.col("dst").alias("hop"),
                     F.least("src", "dst").alias("label")).checkpoint()
    total = state.count()
    span = 1
    while span < total:
        other = state.select(F.col("node").alias("hop"), F.col("hop").alias("hop2"),
                             F.col("label").alias("label2"))
        state = (state.join(other, "hop")
                 .select("node", F.col("hop2").alias("hop"), F.least("label", "label2").alias("label"))
                 .checkpoint())
        span *= 2
    sizes = state.groupBy("label").agg(F.count(F.lit(1)).alias("cycle_length"))
    return state.join(sizes, "label").select("node", F.col("cycle_length").cast("int").alias("cycle_length"))


def _shortest_returns(g: DataFrame) -> DataFrame:
    keyed = g.repartition("src").persist(StorageLevel.MEMORY_AND_DISK)
    frontier = g.select(F.col("src").alias("origin"), F.col("src").alias("node")).distinct().checkpoint()
    seen = frontier
    found = None
    step = 0
    while True:
        step += 1
        nxt = (frontier.join(keyed, frontier["node"] == keyed["src"])
               .select("origin", F.col("dst").alias("node")).distinct())
        back = nxt.where(F.col("origin") == F.col("node")).select(
            F.col("origin").alias("node"), F.lit(step).alias("cycle_length"))
        if found is not None:
            back = back.join(found.select("node"), "node", "left_anti")
        back = back.checkpoint()
        found = back if found is None else found.unionByName(back).checkpoint()
        nxt = (nxt.where(F.col("origin") != F.col("node"))
               .join(seen, ["origin", "node"], "left_anti")
               .join(found.select(F.col("node").alias("origin")), "origin", "left_anti")
               .checkpoint())
        if nxt.isEmpty():
            break
        seen = seen.unionByName(nxt).checkpoint()
        frontier = nxt
    keyed.unpersist()
    return found.select("node", F.col("cycle_length").cast("int").alias("cycle_length"))
