"""Gradient boosting for squared error that starts from the mean label, and forests of bootstrap samples.

Both grow their trees over the same binned rows (``estately/operators/trees.py``) and end as the usual
MLlib models, which are saved, loaded and chained like any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame

from estately.operators.trees import BinnedRows, Tree, ensemble, grow, grow_one
from estately.session import checkpoint_dir

ROUNDS_PER_CHECKPOINT = 20


def _less(tree: Tree, weight: float, blocks: Iterable) -> Iterator[tuple]:
    """What is left of the labels after a tree."""
    for number, codes, labels in blocks:
        yield number, codes, labels - weight * tree.value.take(tree.places(codes))


@dataclass
class MeanStartBoosting:
    """Fits ``rounds`` trees of at most ``max_depth`` levels after the mean.

    The first tree is a single leaf, the mean, with weight 1. Every later tree is fitted to what the
    trees before it leave over and counts by the learning rate.
    """

    rounds: int
    max_depth: int
    learning_rate: float
    seed: int

    def fit(self, train: DataFrame | BinnedRows) -> GBTRegressionModel:
        """Fit on ``features`` and ``label``.

        What is left over is kept between rounds and written to the checkpoint folder every
        ``ROUNDS_PER_CHECKPOINT`` rounds, so lineage doesn't grow with the rounds.
        """
        rows = train if isinstance(train, BinnedRows) else BinnedRows.of(train)
        checkpoint_dir(rows.spark)
        trees, left, before = [Tree.leaf(rows.mean, rows.n)], rows.blocks, None
        for number in range(1, self.rounds + 1):
            tree = Tree.leaf(0.0, rows.n)
            grow_one(rows.bins, left, tree, self.max_depth)
            trees.append(tree)
            if before is not None:
                before.unpersist()
            before = left if left is not rows.blocks else None
            if number < self.rounds:
                left = left.mapPartitions(partial(_less, tree, self.learning_rate)).persist(StorageLevel.MEMORY_AND_DISK)
                if number % ROUNDS_PER_CHECKPOINT == 0:
                    left.checkpoint()
        if before is not None:
            before.unpersist()
        if rows is not train:
            rows.release()
        params = {"maxDepth": self.max_depth, "maxIter": self.rounds, "stepSize": self.learning_rate, "seed": self.seed}
        return ensemble(rows.spark, GBTRegressionModel, trees, [1.0] + [self.learning_rate] * self.rounds, rows.bins, params)


#: How many of 65,536 equally likely numbers stand for up to 0, 1, ... draws of a row, when as many rows are drawn as there are.
_DRAWS = np.searchsorted(np.cumsum([np.exp(-1) / math.factorial(k) for k in range(9)]) * 2 ** 16, np.arange(2 ** 16), "right").astype(np.uint8)


def _bootstrap(seed: int, tree: int, block: tuple[int, int], n: int) -> np.ndarray:
    """How often each row of a block is in a tree's sample; the same whenever it is asked."""
    return _DRAWS.take(np.random.default_rng([seed, tree, *block]).integers(0, 2 ** 16, n, np.uint16))


@dataclass
class BootstrapForest:
    """Fits ``n_trees`` trees that consider every feature at each split, each to a sample of the rows.

    Samples are drawn with replacement, or are all rows where ``bootstrap`` is false.
    """

    n_trees: int
    max_depth: int
    seed: int
    bootstrap: bool = True

    def fit(self, train: DataFrame | BinnedRows) -> RandomForestRegressionModel:
        """Fit on ``features`` and ``label``; all trees grow by a level at a time."""
        rows = train if isinstance(train, BinnedRows) else BinnedRows.of(train)
        trees = [Tree.leaf(0.0, rows.n) for _ in range(self.n_trees)]
        grow(rows.bins, rows.blocks, trees, self.max_depth, partial(_bootstrap, self.seed) if self.bootstrap else None)
        if rows is not train:
            rows.release()
        params = {"maxDepth": self.max_depth, "numTrees": self.n_trees, "seed": self.seed, "bootstrap": self.bootstrap,
                  "featureSubsetStrategy": "all"}
        return ensemble(rows.spark, RandomForestRegressionModel, trees, [1.0] * self.n_trees, rows.bins, params, rows.mean)
