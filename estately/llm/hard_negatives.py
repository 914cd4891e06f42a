"""Hard negatives: for an anchor and one of its positives, the nearest rows of other labels.

Anchors are a query set that is compared with all rows in tiles. A tile of scores is one
integer matrix product, computed by Strassen's recursion: seven products of quarter-size
matrices instead of eight, and exact, since only integers are added. Each task keeps the best
rows of every anchor in small ordered lists, which merge across tiles and across tasks. A
first pass finds the positives; their scores set the windows that the second one searches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estately.llm.components import saved

#: Components are kept as whole numbers of this fraction of one.
SCALE = 256
#: Anchors sent to the executors at a time, and the sides of a tile.
ANCHORS = 16_384
TILE_ANCHORS = 512
TILE_ROWS = 2_048
#: Matrices with a shorter side than this are multiplied directly.
DIRECT = 48
#: Rows compared by one task, once all cores have work.
ROWS_PER_TASK = 1_000_000
LOWEST = np.iinfo(np.int64).min + 1


def _padded(matrix: np.ndarray) -> np.ndarray:
    """The matrix with a row or column of zeros added where it has an odd number."""
    rows, columns = matrix.shape
    return np.pad(matrix, ((0, rows % 2), (0, columns % 2))) if rows % 2 or columns % 2 else matrix


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices; modulo 2**64 if an entry doesn't fit."""
    rows, columns = a.shape[0], b.shape[1]
    if min(rows, columns, a.shape[1]) < DIRECT:
        return a @ b
    a, b = _padded(a), _padded(b)
    (m, k), n = (a.shape[0] // 2, a.shape[1] // 2), b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * m, 2 * n), dtype=np.int64)
    out[:m, :n], out[:m, n:] = p1 + p4 - p5 + p7, p3 + p5
    out[m:, :n], out[m:, n:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:rows, :columns]


class BestRows:
    """The ``k`` best rows of each of ``size`` searches: highest score first, then smallest id."""

    def __init__(self, size: int, k: int):
        self.k = k
        self.scores = np.full((size, k), LOWEST)
        self.ids = np.zeros((size, k), dtype=np.int64)

    def offer(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile of scores (searches by rows) where allowed; its ids exceed all earlier ones."""
        size, k = self.scores.shape
        allowed = allowed & (scores > self.scores[:, -1:])
        if np.count_nonzero(allowed) > 8 * size * k and scores.shape[1] > k:
            least = np.partition(np.where(allowed, scores, LOWEST), -k, axis=1)[:, -k, None]
            allowed &= scores >= least
        search, column = np.nonzero(allowed)
        if not len(search):
            return
        search = np.concatenate([np.repeat(np.arange(size), k), search])
        score = np.concatenate([self.scores.ravel(), scores[allowed]])
        row = np.concatenate([self.ids.ravel(), ids[column]])
        order = np.lexsort((row, -score, search))
        search = search[order]
        best = order[np.arange(len(order)) - np.searchsorted(search, search) < k]
        self.scores, self.ids = score[best].reshape(size, k), row[best].reshape(size, k)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Searches, ids and scores of all rows held."""
        search, place = np.nonzero(self.scores > LOWEST)
        return search, self.ids[search, place], self.scores[search, place]


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (packed int64) of the rows that can be compared.

    Each component becomes ``floor(SCALE * x)``. Shorter vectors end in zeros. Rows without an
    id, label or vector, or with a component that is null or not finite, take no part; of rows
    that share an id, the one with the smallest label and vector does.
    """
    longest = df.agg(F.max(F.size(vector_col))).first()[0] or 0
    size = max(longest, 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            lengths = np.diff(np.asarray(lists.offsets))
            values = np.asarray(lists.flatten().cast(pa.float64()).fill_null(math.nan))
            matrix = np.zeros((batch.num_rows, size))
            row = np.repeat(np.arange(batch.num_rows), lengths)
            matrix[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
            usable = np.isfinite(matrix).all(axis=1)
            packed = np.floor(SCALE * matrix[usable]).astype("<i8")
            yield pa.RecordBatch.from_arrays(
                [c.filter(pa.array(usable)) for c in batch.columns[:2]] + [pa.array([v.tobytes() for v in packed], pa.binary())],
                ["id", "label", "vector"])

    given = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                      F.col(vector_col).alias("vector")).dropna()
    packed = given.mapInArrow(pack, "id long, label long, vector binary")
    return packed.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of TILE_ROWS rows at a time."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= TILE_ROWS:
            yield from _unpacked(waiting)
            waiting, rows = [], 0
    if rows:
        yield from _unpacked(waiting)


def _unpacked(batches: list[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    table = pa.Table.from_batches(batches)
    for at in range(0, table.num_rows, TILE_ROWS):
        part = table.slice(at, TILE_ROWS)
        vectors = np.frombuffer(b"".join(part["vector"].to_pylist()), "<i8").reshape(part.num_rows, -1)
        yield np.asarray(part["id"]), np.asarray(part["label"]), vectors


def _search(rows: DataFrame, anchors, searches: int, k: int, allow: Callable) -> DataFrame:
    """The ``k`` best rows for each search of each anchor (``anchor``, ``search``, ``id``, ``score``).

    ``anchors`` is a broadcast tuple whose first three parts are ids, labels and vectors;
    ``allow(anchors, part, scores, ids, labels)`` yields, for each search, which scores of a tile
    count. Tasks hand on their best rows only, and Spark merges these.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = anchors.value
        parts = [slice(a, a + TILE_ANCHORS) for a in range(0, len(known[0]), TILE_ANCHORS)]
        best = [[BestRows(len(known[0][part]), k) for _ in range(searches)] for part in parts]
        for ids, labels, vectors in _tiles(batches):
            for part, held in zip(parts, best):
                scores = strassen(known[2][part], vectors.T)
                for one, allowed in zip(held, allow(known, part, scores, ids, labels)):
                    one.offer(scores, allowed, ids)
        for part, held in zip(parts, best):
            for number, one in enumerate(held):
                search, row, score = one.found()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(known[0][part][search]), pa.array(np.full(len(row), number, dtype=np.int32)),
                     pa.array(row), pa.array(score)], ["anchor", "search", "id", "score"])

    partial = rows.mapInArrow(run, "anchor long, search int, id long, score long")
    order = Window.partitionBy("anchor", "search").orderBy(F.col("score").desc(), "id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", positives: int = 5, negatives: int = 3,
                        from_percent: int = 50, to_percent: int = 95) -> DataFrame:
    """Hard negatives for the rows where ``is_anchor`` holds (a condition on ``id``).

    The score of two rows is the inner product of their scaled vectors, exact while it fits
    into 64 bits; higher ones come first, then smaller ids. An anchor's positives are its first
    ``positives`` other rows with the same label. Its negatives for a positive are the first
    ``negatives`` rows of other labels that score from ``from_percent`` to ``to_percent`` per cent
    of what the positive scores. Fewer come back where there are fewer, and none without rows.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Anchors are sent to the executors in blocks of about ANCHORS, each
    compared with all rows, however many there are. See ``whole_vectors`` for odd rows.
    """
    whole = whole_vectors(vectors, id_col, vector_col, label_col)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(vectors.count() / ROWS_PER_TASK))
    # in ascending order within a task, so that a later row never wins a tie
    rows = saved(spark, whole.repartition(tasks, "id").sortWithinPartitions("id"))
    chosen = rows.where(is_anchor)
    blocks = math.ceil(chosen.count() / ANCHORS)
    found = None
    for block in range(max(blocks, 1)):
        mine = chosen.where(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))) == block).orderBy("id").collect()
        ids = np.array([r["id"] for r in mine], dtype=np.int64)
        labels = np.array([r["label"] for r in mine], dtype=np.int64)
        matrix = np.frombuffer(b"".join(r["vector"] for r in mine), "<i8").reshape(len(mine), -1) if mine else np.zeros((0, 1), np.int64)

        def same_label(known, part, scores, others, their_labels) -> Iterator[np.ndarray]:
            yield (known[1][part, None] == their_labels) & (known[0][part, None] != others)

        near = _search(rows, spark.sparkContext.broadcast((ids, labels, matrix)), 1, positives, same_label)
        place = np.full((len(ids), positives), LOWEST)
        partner = np.zeros((len(ids), positives), dtype=np.int64)
        for r in near.collect():  # at most ``positives`` for each anchor of the block
            at = np.searchsorted(ids, r["anchor"])
            place[at, r["rank"] - 1], partner[at, r["rank"] - 1] = r["score"], r["id"]

        def within_window(known, part, scores, others, their_labels) -> Iterator[np.ndarray]:
            other_label = known[1][part, None] != their_labels
            for target in known[3][part].T:
                real = (target > LOWEST)[:, None]
                target = np.where(target > LOWEST, target, 0)[:, None]
                yield other_label & real & (from_percent * target <= 100 * scores) & (100 * scores <= to_percent * target)

        far = _search(rows, spark.sparkContext.broadcast((ids, labels, matrix, place)), positives, negatives, within_window)
        slots = [(int(ids[a]), int(s), int(partner[a, s]), int(place[a, s])) for a, s in zip(*np.nonzero(place > LOWEST))]
        named = spark.createDataFrame(slots, "anchor long, search int, positive_id long, positive_score long")
        part = saved(spark, far.join(F.broadcast(named), ["anchor", "search"]).select(  # bounded by the block
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")))
        found = part if found is None else found.unionByName(part)
    return found
