"""N-gram Jaccard join: which documents are alike, by a token-group matrix.

Documents are sets of word shingles. Those that may be alike are first brought together:
documents that agree on a whole band of minimum hashes land in one cluster. Within a
cluster, similar documents are dealt into groups, each group's union of shingles is one row
of a token-group matrix, and a document's overlap with that row bounds its overlap with
every member, so only groups that can hold a partner are opened and compared exactly.

The number of bands is derived from the threshold: a pair that just reaches it shares no
band with a probability below one in a thousand million. Everything found is verified exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.arrays import shingle_sets
from estately.llm.components import connected_components, saved
from estately.sources.tables import read_table

MISS_PROBABILITY = 1e-9
MOST_BANDS = 40
#: Shingles in a block; clusters that are larger are compared in several blocks.
BLOCK_SHINGLES = 2_000_000
MOST_GROUPS = 32


def band_shape(percent: int) -> tuple[int, int]:
    """Rows per band and number of bands for a threshold in per cent: the longest bands that
    still keep the chance of missing a pair under MISS_PROBABILITY with at most MOST_BANDS."""
    share = min(percent / 100, 0.999)
    bands = lambda rows: math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - share ** rows))
    rows = max((r for r in range(1, 9) if bands(r) <= MOST_BANDS), default=1)
    return rows, bands(rows)


def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _band_keys(sets: list[np.ndarray], rows: int, bands: int) -> np.ndarray:
    """For each non-empty set, one key per band from ``rows`` minimum hashes."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    keys = np.zeros((len(sets), bands), dtype=np.uint64)
    factors = _factors(rows * bands).reshape(bands, rows)
    first = 0
    while first < len(sets):  # blocks that stay in the processor's cache
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + 32_768, side="right")) - 1)
        block, at = np.concatenate(sets[first:end]), starts[first:end] - starts[first]
        for band in range(bands):
            key = np.full(end - first, band + 1, dtype=np.uint64)
            for factor in factors[band]:
                key = (key ^ np.minimum.reduceat(block * factor, at)) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
            keys[first:end, band] = key
        first = end
    return keys


def _signatures(words: int, percent: int):
    rows, bands = band_shape(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            # a set of n has no different partner if even n shared of n + 1 is too few
            able = 100 * sizes >= percent * (sizes + 1)
            able &= sizes > 0
            keys = _band_keys([s for s, ok in zip(sets, able) if ok], rows, bands)
            offsets = np.concatenate([[0], np.cumsum(able * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64)))],
                ["id", "n_shingles", "digest", "bands"])

    return run


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect every two sets whose similarity reaches ``percent``, directly or
    through others: pairs of positions, at most one fewer than there are sets.

    ``sets`` are sorted distinct hashes. A pair that is connected already isn't compared.
    """
    n = len(sets)
    # sets that share their smallest hashes are probably alike
    order = sorted(range(n), key=lambda i: sets[i][:3].tolist())
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    names, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    per_group = max(1, math.ceil(n / min(MOST_GROUPS, math.isqrt(n) + 1)))
    groups = [(a, min(a + per_group, n)) for a in range(0, n, per_group)]
    matrix = np.zeros((len(groups), len(names)), dtype=bool)
    component = np.arange(n)
    mark = np.zeros(len(names), dtype=bool)
    links = []
    for q in range(n):
        own = tokens[starts[q]:starts[q + 1]]
        mine = q // per_group
        need = -(-percent * sizes[q] // 100)
        # linked sets share at least percent of the larger one, hence of this one
        bound = matrix[:mine + 1, own].sum(axis=1)
        mark[own] = True
        for g in np.flatnonzero(bound >= need)[::-1]:
            a, b = groups[g][0], min(groups[g][1], q)
            if a == b or (component[a:b] == component[q]).all():
                continue
            shared = np.add.reduceat(mark[tokens[starts[a]:starts[b]]], starts[a:b] - starts[a], dtype=np.int64)
            alike = 100 * shared >= percent * (sizes[a:b] + sizes[q] - shared)
            for other in np.flatnonzero(alike) + a:
                if component[other] != component[q]:
                    links.append((order[q], order[other]))
                    component[component == component[other]] = component[q]
        mark[own] = False
        matrix[mine, own] = True
    return links


def _compare(words: int, percent: int):
    """Rows sorted by task key: compares the documents of each key, one key in memory at a time."""

    def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        found = linked_pairs(sets, percent) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[a] for a, _ in found], pa.int64()),
                                           pa.array([ids[b] for _, b in found], pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            for k, i, s in zip(keys, batch.column(3).to_pylist(), shingle_sets(batch.column(4), words)):
                if k != key:
                    if len(sets) > 1:
                        yield links(ids, sets)
                    key, ids, sets = k, [], []
                if len(s):
                    ids.append(i)
                    sets.append(s)
        yield links(ids, sets)

    return run


def _task(i: Column, j: Column) -> Column:
    return F.struct(i.cast("int").alias("i"), j.cast("int").alias("j"))


def _block(blocks: str, dealing: int) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(dealing)), F.col(blocks))


def _dealt_twice(members: DataFrame) -> DataFrame:
    """Each member in one block of its cluster, and in one of another dealing if there are several.

    Copies that link within their blocks are thereby linked across all blocks, at a cost that
    grows with the cluster and not with its square.
    """
    first, second = (_task(F.lit(d), _block("blocks", d)) for d in (0, 1))
    return members.withColumn("tasks", F.when(F.col("blocks") > 1, F.array(first, second)).otherwise(F.array(first)))


def _apart(large: DataFrame, found: DataFrame) -> DataFrame:
    """Tasks for what blocks alone can't tell: members outside their cluster's largest class meet
    every other member. Within the largest class all are linked already."""
    parts = (large.join(found.select("node", F.col("component").alias("part")), "node", "left")
             .withColumn("part", F.coalesce("part", "node")))
    sizes = parts.groupBy("component", "part").agg(F.sum("n").alias("n")).groupBy("component").agg(
        F.max(F.struct("n", "part")).alias("most"), F.sum("n").alias("total"))
    rest = sizes.where("total > most.n").select("component", F.col("most.part").alias("largest"), F.ceil(
        (F.col("total") - F.col("most.n")) / BLOCK_SHINGLES).cast("int").alias("rest_blocks"))
    every = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    met = F.transform(every("rest_blocks"), lambda i: _task(i, _block("blocks", 0)))
    meets = F.transform(every("blocks"), lambda j: _task(_block("rest_blocks", 0), j))
    return parts.join(rest, "component").withColumn(
        "tasks", F.when(F.col("part") == F.col("largest"), met).otherwise(F.array_union(met, meets)))


def similar_documents(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents whose sets of ``words``-word shingles are alike.

    Two documents link when 100 * shared >= percent * united shingles. A-Z count as lower
    case; words are parted by ASCII white space. Returns ``id_col``, ``n_shingles`` (size of
    the set) and ``component_id``: the smallest id that links lead to, its own included.

    One row comes back for each input row. A null or blank text has no shingles and links with
    nothing; a text with fewer words is one shingle. Rows that share an id count as one
    document; a row without an id has a null class. Other columns are ignored.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = saved(spark, given.mapInArrow(_signatures(words, percent),
                                           "id long, n_shingles long, digest binary, bands array<long>"))
    # Equal sets are one node, named by its smallest id.
    nodes = saved(spark, signed.where("digest is not null and id is not null").groupBy("digest")
                  .agg(F.min("id").alias("node"), F.min(F.struct("id", "bands", "n_shingles")).alias("first"))
                  .select("digest", "node", "first.bands", "first.n_shingles"))
    keyed = nodes.select("node", "n_shingles", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("tail")).where("head < tail")
    clusters = connected_components(
        spark, keyed.join(shared, "key").select("node", "head").where("node != head").distinct(), "node", "head")

    members = nodes.groupBy("node").agg(F.sum("n_shingles").alias("n")).join(clusters, "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = saved(spark, members.join(blocks, "component"))

    def compared(dealt: DataFrame) -> DataFrame:
        """Links among the members that ``tasks``, an array of numbered pairs, brings together."""
        placed = dealt.select("node", "component", F.inline("tasks"))
        rows = (given.join(placed, given.id == placed.node).select("component", "i", "j", "id", "text")
                .repartition("component", "i", "j").sortWithinPartitions("component", "i", "j"))
        return rows.mapInArrow(_compare(words, percent), "a long, b long")

    found = connected_components(spark, compared(_dealt_twice(members)), "a", "b")
    large = members.where("blocks > 1")
    if not large.isEmpty():
        known = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        found = connected_components(spark, known.unionByName(compared(_apart(large, found))), "a", "b")

    classes = nodes.join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("class"))
    return (signed.join(classes, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("class", "id")).alias("component_id")))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark, read_table(spark, tables_dir, "documents"), words=3, percent=90)
