"""Regression trees for squared error, grown level by level over binned rows.

Feature values are cut into at most ``MOST_BINS`` bins once. Neighbouring features of which
no row has two, as the slots of a one-hot block are, share one column of codes, so a row is as
many codes as it has blocks and numbers. Each level is one Spark job: tasks add up labels and
rows per node and code, and only the best splits or small sums come back. A single tree, which
would mostly wait for jobs, gets two levels from one job where sums per pair of codes are few.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from estately.session import checkpoint_dir, remove_own_folder

MOST_BINS = 32
#: Values that a task hands on of a feature, to find its bins from.
VALUES_PER_TASK = 1024
#: Rows that are worked on at a time.
ROWS_PER_BLOCK = 32_768
#: Sums per node and code that a task holds at a time, and that the driver takes from all tasks together.
MOST_SUMS = 4_000_000
MOST_COLLECTED = 2_000_000
#: Nodes times codes for which a task notes where rows go next.
MOST_MOVES = 8_000_000
#: Sums per node and pair of codes that the driver takes from all tasks together.
MOST_PAIRED = 4_000_000


def _entries(features: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of everything in a batch of MLlib vectors that isn't zero."""
    kind, _, indices, values = features.flatten()
    n = np.diff(values.offsets.to_numpy()) if len(values) else np.zeros(0, int)
    row = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    at[kind.to_numpy(zero_copy_only=False)[row] == 0] = indices.flatten().to_numpy(zero_copy_only=False)
    value = values.flatten().to_numpy(zero_copy_only=False)
    some = value != 0
    return row[some], at[some], value[some]


def _merged(points: np.ndarray, most: int) -> np.ndarray:
    """``points`` (feature, value, rows) with equal ones joined, and at most about ``most`` for a feature.

    A feature with more is cut into parts of about as many rows, each named by its greatest value.
    """
    if not len(points):
        return points
    points = points[np.lexsort((points[:, 1], points[:, 0]))]
    first = np.flatnonzero(np.r_[True, (np.diff(points[:, :2], axis=0) != 0).any(axis=1)])
    points = np.column_stack([points[first, :2], np.add.reduceat(points[:, 2], first)])
    start = np.flatnonzero(np.r_[True, np.diff(points[:, 0]) != 0])
    size = np.diff(np.r_[start, len(points)])
    rows = np.add.reduceat(points[:, 2], start)
    upto = np.cumsum(points[:, 2]) - np.repeat(np.cumsum(rows) - rows, size)
    part = np.where(np.repeat(size <= most, size), np.arange(len(points)),
                    np.ceil(upto * most / np.repeat(rows, size)))
    last = np.flatnonzero(np.r_[(np.diff(points[:, 0]) != 0) | (np.diff(part) != 0), True])
    return np.column_stack([points[last, :2], np.add.reduceat(points[:, 2], np.r_[0, last[:-1] + 1])])


def _summary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per task: its rows and label sum, the values of each feature, and the nearest feature before it on any row."""
    points, pairs, waiting = [np.zeros((0, 3))], [np.zeros((0, 2))], 0
    n, total, size = 0, 0.0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        row, feature, value = _entries(batch.column(0))
        n, total = n + batch.num_rows, total + float(np.sum(batch.column(1).to_numpy(zero_copy_only=False)))
        size = max(size, batch.column(0).field("size")[0].as_py() or len(batch.column(0).field("values")[0]))
        points.append(np.column_stack([feature, value, np.ones(len(feature))]))
        same = np.flatnonzero(np.diff(row) == 0)
        pairs.append(np.column_stack([feature[same + 1], feature[same]]))
        waiting += len(feature)
        if waiting > 1_000_000:
            points, pairs, waiting = [_merged(np.concatenate(points), 16 * VALUES_PER_TASK)], [_nearest(np.concatenate(pairs))], 0
    found = [_merged(np.concatenate(points), VALUES_PER_TASK).tobytes(), _nearest(np.concatenate(pairs)).tobytes()]
    yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total]), pa.array([size]), pa.array(found[:1], pa.binary()),
                                      pa.array(found[1:], pa.binary())], ["n", "total", "size", "points", "pairs"])


def _nearest(pairs: np.ndarray) -> np.ndarray:
    """The greatest second number for each first."""
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    return pairs[np.r_[np.diff(pairs[:, 0]) != 0, True]] if len(pairs) else pairs


@dataclass
class Bins:
    """How values become codes, and every split that a node can have."""

    size: int  # of the feature vectors
    cuts: dict[int, np.ndarray]  # per feature, the greatest value of each bin but the last
    column: np.ndarray  # per feature, -1 if all its values are equal
    base: np.ndarray  # per feature, its first code
    low: np.ndarray  # per feature, 1 if only zeros are in its first bin
    single: np.ndarray  # per feature, its cut if it has just one
    absent: np.ndarray  # per column, the code of rows that are zero in all its features
    n_codes: int
    splits: np.ndarray  # feature, cut, column, first code, end of the left codes, end of the codes, whether zeros go left

    @classmethod
    def of(cls, size: int, n: int, points: np.ndarray, pairs: np.ndarray) -> Bins:
        rows = np.bincount(points[:, 0].astype(int), points[:, 2], size)
        zeros = np.flatnonzero(rows < n)
        least = np.full(size, np.inf)
        np.minimum.at(least, points[:, 0].astype(int), points[:, 1])
        points = _merged(np.concatenate([points, np.column_stack([zeros, np.zeros(len(zeros)), n - rows[zeros]])]), MOST_BINS)
        before = np.full(size, -1)
        before[pairs[:, 0].astype(int)] = pairs[:, 1]
        column, base, low = np.full(size, -1), np.zeros(size, int), np.zeros(size, int)
        single, cuts, absent, splits, code, start = np.full(size, np.nan), {}, [], [], 0, None
        for values in np.split(points, np.flatnonzero(np.diff(points[:, 0])) + 1):
            if len(values) < 2:
                continue
            f, cut = int(values[0, 0]), values[:-1, 1]
            if start is None or before[f] >= start:
                start = f
                absent.append(code)
                code += 1
            column[f], base[f], low[f] = len(absent) - 1, code, int(least[f] > cut[0])
            if len(cut) == 1:
                single[f] = cut[0]
            else:
                cuts[f] = cut
            end = code + len(cut) + 1 - low[f]
            splits += [(f, c, column[f], code, code + i + 1 - low[f], end, 0 <= c) for i, c in enumerate(cut)]
            code = end
        return cls(size, cuts, column, base, low, single, np.array(absent or [0]), max(code, 1),
                   np.array(splits, float).reshape(-1, 7))

    def codes(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        """One row of codes per row."""
        out = np.tile(self.absent, (n, 1)).astype(np.uint16 if self.n_codes < 2 ** 16 else np.int32)
        place = (value > self.single[feature]).astype(int)
        for f, cut in self.cuts.items():
            of_f = np.flatnonzero(feature == f)
            place[of_f] = np.searchsorted(cut, value[of_f])
        some = self.column[feature] >= 0
        row, feature, place = row[some], feature[some], place[some]
        out[row, self.column[feature]] = self.base[feature] + place - self.low[feature]
        return out


def _pack(bins: Bins, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes and labels in blocks of ``ROWS_PER_BLOCK`` rows, however long the batches are."""
    def packed(codes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in (codes, labels)], ["codes", "labels"])

    waiting, n = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append((bins.codes(*_entries(batch.column(0)), batch.num_rows), batch.column(1).to_numpy(zero_copy_only=False)))
            n += batch.num_rows
        while n >= ROWS_PER_BLOCK:
            codes, labels = map(np.concatenate, zip(*waiting))
            yield packed(codes[:ROWS_PER_BLOCK], labels[:ROWS_PER_BLOCK])
            waiting, n = [(codes[ROWS_PER_BLOCK:], labels[ROWS_PER_BLOCK:])], n - ROWS_PER_BLOCK
    if n:
        yield packed(*map(np.concatenate, zip(*waiting)))


def _blocks(columns: int, kind: str, mean: float, part: int, rows: Iterable) -> Iterator[tuple]:
    for number, r in enumerate(rows):
        yield (part, number), np.frombuffer(r[0], kind).reshape(-1, columns), np.frombuffer(r[1]) - mean


@dataclass
class BinnedRows:
    """Rows as blocks of codes and of labels less their mean, kept until ``release``."""

    bins: Bins
    mean: float
    n: int
    blocks: RDD
    spark: SparkSession

    @classmethod
    def of(cls, train: DataFrame) -> BinnedRows:
        """Bins and codes of ``features`` and ``label``; partitions stay as they are."""
        rows = train.select("features", train["label"].cast("double"))
        found = rows.mapInArrow(_summary, "n long, total double, size long, points binary, pairs binary").collect()
        n = sum(r["n"] for r in found)
        if not n:
            raise ValueError("no rows to fit a tree to")
        points = np.concatenate([np.frombuffer(r["points"]).reshape(-1, 3) for r in found])
        pairs = _nearest(np.concatenate([np.frombuffer(r["pairs"]).reshape(-1, 2) for r in found]))
        bins, mean = Bins.of(max(r["size"] for r in found), n, points, pairs), sum(r["total"] for r in found) / n
        packed = rows.mapInArrow(partial(_pack, bins), "codes binary, labels binary").rdd
        kind = "uint16" if bins.n_codes < 2 ** 16 else "int32"
        blocks = packed.mapPartitionsWithIndex(partial(_blocks, len(bins.absent), kind, mean))
        return cls(bins, mean, n, blocks.persist(StorageLevel.MEMORY_AND_DISK), train.sparkSession)

    def release(self) -> None:
        self.blocks.unpersist()


@dataclass
class Tree:
    """Nodes in order of their level; the right child of a node follows its left one.

    A row goes right if its code in ``column`` is one of ``width`` codes from ``first`` on, or, where ``other`` is
    1, if it isn't. A leaf is its own left child.
    """

    value: np.ndarray
    rows: np.ndarray
    left: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    column: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    first: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int32))
    width: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint32))
    other: np.ndarray = field(default_factory=lambda: np.zeros(1, bool))
    feature: np.ndarray = field(default_factory=lambda: np.full(1, -1))
    cut: np.ndarray = field(default_factory=lambda: np.zeros(1))
    gain: np.ndarray = field(default_factory=lambda: np.full(1, -1.0))
    depth: int = 0

    @classmethod
    def leaf(cls, value: float, rows: float) -> Tree:
        return cls(np.array([value]), np.array([rows]))

    def moves(self, n_codes: int) -> np.ndarray:
        """Per node and code, the next node of a row with that code in the node's column."""
        code = np.arange(n_codes, dtype=np.int32)
        right = ((code - self.first[:, None]).view(np.uint32) < self.width[:, None]) ^ self.other[:, None]
        return self.left[:, None].astype(np.int64) + right

    def places(self, codes: np.ndarray, moves: np.ndarray | None = None) -> np.ndarray:
        """The node that each row has come to; about twice as fast with ``moves``."""
        if moves is not None:
            at, column, start, flat = np.zeros(len(codes), np.int64), self.column.astype(np.int64), np.arange(0, codes.size, codes.shape[1]), codes.ravel()
            for _ in range(self.depth):
                place = column.take(at)
                place += start
                at *= moves.shape[1]
                at += flat.take(place)
                at = moves.take(at)
            return at
        at = np.zeros(len(codes), np.int32)
        flat, start = codes.ravel(), np.arange(0, codes.size, codes.shape[1], dtype=np.int32)
        for _ in range(self.depth):
            code = flat.take(start + self.column.take(at))
            right = ((code - self.first.take(at)).view(np.uint32) < self.width.take(at)) ^ self.other.take(at)
            at = self.left.take(at) + right
        return at

    def split(self, nodes: np.ndarray, best: np.ndarray, bins: Bins) -> np.ndarray:
        """Split ``nodes`` as ``best`` says and return the new nodes that have more than one row."""
        total, n = best[:, 1], best[:, 2]
        self.value[nodes], self.rows[nodes] = total / np.maximum(n, 1), n
        some = best[:, 0] >= 0
        nodes, best = nodes[some], best[some]
        if not len(nodes):
            return nodes
        feature, cut, column, first, middle, end, zeros_left = bins.splits[best[:, 0].astype(int)].T
        new = len(self.value) + np.arange(2 * len(nodes), dtype=np.int32)
        self.left[nodes], self.feature[nodes], self.cut[nodes], self.gain[nodes] = new[::2], feature, cut, best[:, 5] / best[:, 2]
        self.column[nodes], self.other[nodes] = column, zeros_left == 0
        self.first[nodes] = np.where(zeros_left, middle, first)
        self.width[nodes] = np.where(zeros_left, end - middle, middle - first)
        rows = np.column_stack([best[:, 4], best[:, 2] - best[:, 4]]).ravel()
        value = np.column_stack([best[:, 3], best[:, 1] - best[:, 3]]).ravel() / rows
        more = Tree(value, rows, new, *(np.zeros(len(new), a.dtype) for a in (self.column, self.first, self.width, self.other)),
                    np.full(len(new), -1), np.zeros(len(new)), np.full(len(new), -1.0))
        for name in ("value", "rows", "left", "column", "first", "width", "other", "feature", "cut", "gain"):
            setattr(self, name, np.concatenate([getattr(self, name), getattr(more, name)]))
        self.depth += 1
        return new[rows > 1]


def _best_splits(bins: Bins, sums: np.ndarray) -> np.ndarray:
    """Per node: its best split or -1, label sum and rows, those of the left side, and what the split gains."""
    upto = np.zeros((*sums.shape[:2], bins.n_codes + 1))
    np.cumsum(sums, axis=2, out=upto[:, :, 1:])
    total = upto[:, :, bins.absent[1] if len(bins.absent) > 1 else bins.n_codes]
    out = np.column_stack([np.full(sums.shape[1], -1.0), *total, *np.zeros((3, sums.shape[1]))])
    if not len(bins.splits):
        return out
    first, middle, end = bins.splits[:, 3:6].T.astype(int)
    left = upto[:, :, middle] - upto[:, :, first] + bins.splits[:, 6] * (total[:, :, None] - upto[:, :, end] + upto[:, :, first])
    right = total[:, :, None] - left
    whole = total[0] ** 2 / np.maximum(total[1], 1)
    gain = left[0] ** 2 / np.maximum(left[1], 1) + right[0] ** 2 / np.maximum(right[1], 1) - whole[:, None]
    gain[(left[1] < 0.5) | (right[1] < 0.5)] = -1
    # the first of the equally good ones, whatever the order in which sums were added
    best, nodes = (gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-10)).argmax(axis=1), np.arange(len(gain))
    some = gain[nodes, best] > 1e-12 * whole
    found = np.column_stack([best, *total, left[0, nodes, best], left[1, nodes, best], gain[nodes, best]])
    out[some] = found[some]
    return out


def _sums(start: np.ndarray, n_codes: int, first: int, work: list[tuple[int, Tree, np.ndarray]], draw: Callable | None,
          blocks: Iterable) -> Iterator[tuple]:
    """Label sums and rows per node and code, for each piece of ``work``: sample number, tree and nodes.

    ``start`` has the first code of each column. Pieces are numbered from ``first`` on.
    """
    width = np.diff(np.r_[start, n_codes])
    few = sum(len(tree.value) for _, tree, _ in work) * n_codes <= MOST_MOVES
    moves = [tree.moves(n_codes) if few else None for _, tree, _ in work]
    found, slots = [], []
    for _, tree, nodes in work:
        slot = np.full(len(tree.value), len(nodes), np.int64)  # a last one for the rows of all other nodes
        slot[nodes] = np.arange(len(nodes))
        slots.append(slot * width[:, None] - start[:, None])
        found.append([np.zeros((2, (len(nodes) + 1) * w)) for w in width])
    for number, codes, labels in blocks:
        for (sample, tree, nodes), slot, move, sums in zip(work, slots, moves, found):
            rows, label, weight = codes, labels, None
            if draw is not None:
                weight = draw(sample, number, len(labels))
                drawn = np.flatnonzero(weight != 0)  # faster than of the numbers themselves
                rows, weight = codes.take(drawn, axis=0), weight.take(drawn).astype(float)
                label = labels.take(drawn) * weight
            at = tree.places(rows, move)
            if 2 * tree.rows[nodes].sum() < tree.rows[0]:  # most rows are elsewhere
                here = np.flatnonzero(np.isin(at, nodes))
                rows, label, at = rows.take(here, axis=0), label.take(here), at.take(here)
                weight = weight if weight is None else weight.take(here)
            for of_node, code, (total, n) in zip(slot, rows.T, sums):
                key = of_node.take(at)
                key += code
                total += np.bincount(key, label, len(total))
                n += np.bincount(key, weight, len(n))
    for i, sums in enumerate(found, first):
        yield i, np.concatenate([s.reshape(2, -1, w)[:, :-1] for s, w in zip(sums, width)], axis=2).reshape(2, -1)


def _chosen(bins: Bins, item: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    return item[0], _best_splits(bins, item[1].reshape(2, -1, bins.n_codes))


def _jobs(pieces: list[tuple], at_once: int, most: int) -> Iterator[list[list[tuple]]]:
    """``pieces`` (sample number, tree and nodes) in jobs of up to ``most`` shares of at most ``at_once`` nodes, in their order.

    Every share goes over all rows in tasks of its own, so many trees keep all cores busy where rows have few partitions.
    """
    job, share, size, most_pieces = [], [], 0, -(-len(pieces) // most)
    for piece in pieces:
        if share and (len(share) == most_pieces or size + len(piece[2]) > at_once):
            job.append(share)
            share, size = [], 0
            if len(job) == most:
                yield job
                job = []
        share.append(piece)
        size += len(piece[2])
    if share:
        yield [*job, share]


def _grow_level(bins: Bins, blocks: RDD, trees: list[Tree], open_nodes: dict[int, np.ndarray],
                draw: Callable | None = None) -> dict[int, np.ndarray]:
    """Split the open nodes of each tree and return those of the next level."""
    at_once = max(1, MOST_SUMS // (2 * bins.n_codes))
    n_parts, cores = blocks.getNumPartitions(), blocks.context.defaultParallelism
    pieces = [(i, trees[i], nodes[k:k + at_once]) for i, nodes in open_nodes.items() for k in range(0, len(nodes), at_once)]
    best = {i: [] for i in open_nodes}
    for job in _jobs(pieces, at_once, -(-cores // n_parts)):
        starts = np.cumsum([0, *map(len, job)]).tolist()
        sums = [blocks.mapPartitions(partial(_sums, bins.absent, bins.n_codes, first, work, draw)) for first, work in zip(starts, job)]
        sums = sums[0] if len(sums) == 1 else blocks.context.union(sums)
        if sum(len(nodes) for work in job for _, _, nodes in work) * 2 * bins.n_codes * n_parts <= MOST_COLLECTED:
            whole = {}
            for i, part in sums.collect():
                whole[i] = whole[i] + part if i in whole else part
            found = dict(_chosen(bins, item) for item in whole.items())
        else:
            found = dict(sums.reduceByKey(np.add, min(starts[-1], max(n_parts, cores))).map(partial(_chosen, bins)).collect())
        for i, (number, _, _) in enumerate(piece for work in job for piece in work):
            best[number].append(found[i])
    open_nodes = {i: trees[i].split(nodes, np.concatenate(best[i]), bins) for i, nodes in open_nodes.items()}
    return {i: nodes for i, nodes in open_nodes.items() if len(nodes)}


def grow(bins: Bins, blocks: RDD, trees: list[Tree], max_depth: int, draw: Callable | None = None) -> None:
    """Grow ``trees``, each a single leaf so far, by up to ``max_depth`` levels.

    ``draw(tree number, block number, rows)`` says how often each row counts for a tree.
    """
    open_nodes = {i: np.zeros(1, int) for i in range(len(trees))}
    for _ in range(max_depth):
        open_nodes = _grow_level(bins, blocks, trees, open_nodes, draw)
        if not open_nodes:
            break


def _pair_sums(start: np.ndarray, width: np.ndarray, tree: Tree, nodes: np.ndarray, blocks: Iterable) -> Iterator[list[np.ndarray]]:
    """For each two columns, label sums and rows per node, code of the one and code of the other."""
    pairs = list(combinations(range(len(width)), 2))
    found = [np.zeros((2, len(nodes) * width[a] * width[b])) for a, b in pairs]
    slot = np.full(len(tree.value), -1, np.int64)
    slot[nodes] = np.arange(len(nodes))
    for _, codes, labels in blocks:
        at = slot.take(tree.places(codes))
        if at.min(initial=0) < 0:
            here = np.flatnonzero(at >= 0)
            codes, labels, at = codes[here], labels[here], at[here]
        place = codes.T.astype(np.int64, order="C") - start[:, None]
        of_node = at * width[:, None]
        of_node += place
        for (a, b), sums in zip(pairs, found):
            key = of_node[a] * width[b]
            key += place[b]
            sums[0] += np.bincount(key, labels, sums.shape[1])
            sums[1] += np.bincount(key, minlength=sums.shape[1])
    yield [sums.reshape(2, len(nodes), width[a], width[b]) for (a, b), sums in zip(pairs, found)]


def _grow_two_levels(bins: Bins, blocks: RDD, tree: Tree, nodes: np.ndarray) -> np.ndarray:
    """Split ``nodes`` and their children after one job, and return the open nodes of the level below.

    A child has the rows with some of the codes of one column. Its sums per code of another column are
    thus found from those per pair of codes, before any task knows of the child.
    """
    width = np.diff(np.r_[bins.absent, bins.n_codes])
    found = blocks.mapPartitions(partial(_pair_sums, bins.absent, width, tree, nodes)).collect()
    pairs = dict(zip(combinations(range(len(width)), 2), (sum(parts) for parts in zip(*found))))
    pairs |= {(b, a): sums.swapaxes(2, 3) for (a, b), sums in pairs.items()}
    alone = [pairs[c, int(c == 0)].sum(axis=3) for c in range(len(width))]
    children = tree.split(nodes, _best_splits(bins, np.concatenate(alone, axis=2)), bins)
    if not len(children):
        return children
    below = {}
    for i, node in enumerate(nodes):
        if tree.feature[node] >= 0:
            column = tree.column[node]
            code = np.arange(width[column]) + bins.absent[column] - tree.first[node]
            right = ((code >= 0) & (code < tree.width[node])) ^ tree.other[node]
            for child, side in ((tree.left[node], ~right), (tree.left[node] + 1, right)):
                below[child] = np.concatenate([alone[c][:, i] * side if c == column else pairs[column, c][:, i, side].sum(axis=1)
                                               for c in range(len(width))], axis=1)
    return tree.split(children, _best_splits(bins, np.stack([below[child] for child in children], axis=1)), bins)


def grow_one(bins: Bins, blocks: RDD, tree: Tree, max_depth: int) -> None:
    """Grow ``tree``, a single leaf so far, by up to ``max_depth`` levels: two a job, unless that takes too many sums."""
    width, nodes = np.diff(np.r_[bins.absent, bins.n_codes]), np.zeros(1, int)
    n_sums = (width.sum() ** 2 - (width ** 2).sum()) * blocks.getNumPartitions()
    while len(nodes) and tree.depth < max_depth:
        if len(width) > 1 and tree.depth + 2 <= max_depth and len(nodes) * n_sums <= MOST_PAIRED:
            nodes = _grow_two_levels(bins, blocks, tree, nodes)
        else:
            nodes = _grow_level(bins, blocks, [tree], {0: nodes}).get(0, nodes[:0])


_SPLIT = pa.struct([("featureIndex", pa.int32()), ("leftCategoriesOrThreshold", pa.list_(pa.float64())), ("numCategories", pa.int32())])


def _node_table(number: int, tree: Tree, shift: float) -> pa.Table:
    n, inner = len(tree.value), tree.feature >= 0
    value, rows = tree.value + shift, tree.rows
    cuts = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(inner)], pa.int32()), pa.array(tree.cut[inner]))
    split = pa.StructArray.from_arrays([pa.array(tree.feature, pa.int32()), cuts, pa.array(np.full(n, -1), pa.int32())], fields=list(_SPLIT))
    stats = np.column_stack([rows, rows * value, np.full(n, np.nan)]).ravel()
    stats = pa.ListArray.from_arrays(pa.array(np.arange(0, 3 * n + 1, 3), pa.int32()), pa.array(stats))
    left = np.where(inner, tree.left, -1)
    node = pa.StructArray.from_arrays(
        [pa.array(np.arange(n), pa.int32()), pa.array(value), pa.array(np.full(n, np.nan)), stats, pa.array(rows.astype(np.int64)),
         pa.array(tree.gain), pa.array(left, pa.int32()), pa.array(np.where(inner, left + 1, -1), pa.int32()), split],
        ["id", "prediction", "impurity", "impurityStats", "rawCount", "gain", "leftChild", "rightChild", "split"])
    return pa.table({"treeID": pa.array(np.full(n, number), pa.int32()), "nodeData": node})


def ensemble(spark: SparkSession, kind: type, trees: list[Tree], weights: list[float], bins: Bins, params: dict, shift: float = 0.0):
    """An MLlib model of class ``kind`` made of ``trees``, whose values rise by ``shift``.

    It is written as MLlib saves such models and loaded, since that is the only public way to make one
    of given trees. Nodes have no impurity.
    """
    def about(name: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{name}", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": f"{name}_{uuid.uuid4().hex[:12]}", "paramMap": {"impurity": "variance", **params},
                           "defaultParamMap": {}, **more})

    path = os.path.join(checkpoint_dir(spark), f"trees-{uuid.uuid4().hex}")
    of_tree = {"maxDepth": params["maxDepth"], "seed": params["seed"]}
    whole = about(kind.__name__, params, numFeatures=bins.size, numTrees=len(trees))
    each = [(i, about("DecisionTreeRegressionModel", of_tree, numFeatures=bins.size), float(w)) for i, w in enumerate(weights)]
    nodes = pa.concat_tables([_node_table(i, t, shift) for i, t in enumerate(trees)])
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(os.path.join(path, "metadata"))
    spark.createDataFrame(each, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(os.path.join(path, "treesMetadata"))
    spark.createDataFrame(nodes).write.parquet(os.path.join(path, "data"))
    model = kind.load(path)
    remove_own_folder(spark, path)
    return model
