"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over neighbouring words that ignores some positions, so a copied
passage still hits when words under the gaps were replaced. Seeds of all benchmark items are
looked up in every document; around each hit the two texts are laid over each other and
compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.arrays import text_bytes, whole_row_chunks, word_hashes
from estately.sources.tables import read_table

#: Five words count in every mask, and four in those for items of up to SHORT_WORDS words. At one
#: replaced word in five, wherever the replaced words lie, at least one mask fits between them.
MASKS = ("11111", "111101", "110111", "1101101", "10110011")
SHORT_WORDS = 10
SHORT_MASKS = ("1111", "10111", "11011", "11101")
#: Words over which texts must agree (an item with fewer: all of them), and how many per cent.
STRETCH = 20
PERCENT = 80
#: Benchmark bytes that are looked up in one pass over the documents; their index takes some 15 times as much.
BLOCK_BYTES = 8 << 20
#: Words laid over each other at a time.
COMPARED_WORDS = 1 << 20
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = np.uint64(42)


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the words under the mask, for each place where it fits."""
    n = len(words) - len(mask) + 1
    total = np.full(max(n, 0), len(mask), dtype=np.uint64)
    for j, used in enumerate(mask):
        if used == "1" and n > 0:
            total = (total ^ words[j:j + n]) * _FACTORS[j]
            total ^= total >> np.uint64(32)
    return total


def _cuts(sizes: np.ndarray, total: int) -> list[int]:
    """Where to part a list so that the sizes in each part add up to about ``total``."""
    ends = np.cumsum(sizes)
    return [0, *np.searchsorted(ends, np.arange(total, ends[-1] if len(ends) else 0, total)).tolist(), len(sizes)]


def _masks(sizes: np.ndarray) -> dict[str, np.ndarray]:
    """The masks in use and, for each, the items that it is for: one with under five words is looked up whole."""
    long, short = sizes > SHORT_WORDS, (sizes > 4) & (sizes <= SHORT_WORDS)
    wanted = {**dict.fromkeys(MASKS, long), **dict.fromkeys(SHORT_MASKS, short)}
    for n in range(1, 5):
        wanted["1" * n] = wanted.get("1" * n, False) | (sizes == n)
    return {mask: items for mask, items in wanted.items() if items.any()}


class ItemIndex:
    """Seeds of a block of benchmark items, sorted by hash."""

    def __init__(self, texts: list[str]):
        data, offsets = text_bytes(pa.array(texts, pa.large_string()))
        self.words, self.bounds = word_hashes(data, offsets)
        item = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        wanted = _masks(np.diff(self.bounds))
        self.masks = list(wanted)
        for mask, items in wanted.items():
            found = _seeds(self.words, mask)
            first = item[:len(found)]
            inside = np.flatnonzero((first == item[len(mask) - 1:len(mask) - 1 + len(found)]) & items[first])
            keys.append(found[inside])
            places.append(inside)
        keys, places = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places, self.item = keys[order], places[order], item
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[(self.keys >> _SHIFT).astype(np.int64)] = True

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``words`` and in the items' words that have a seed in common."""
        for mask in self.masks:
            found = _seeds(words, mask)
            at = np.flatnonzero(self.seen[(found >> _SHIFT).astype(np.int64)])
            first = np.searchsorted(self.keys, found[at], side="left")
            count = np.searchsorted(self.keys, found[at], side="right") - first
            slices = _cuts(count, 1 << 20)
            for a, b in zip(slices[:-1], slices[1:]):
                n = count[a:b]
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield np.repeat(at[a:b], n), self.places[np.repeat(first[a:b], n) + nth]

    def leaks(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Rows, items, first words in the row, and agreeing words, for items found in the texts."""
        found = []
        for at, place in self.hits(words):
            row = np.searchsorted(bounds, at, side="right") - 1
            item = self.item[place]
            # where the item's first word would be if the texts are laid over each other here
            start = at - (place - self.bounds[item])
            found.append(np.unique(np.column_stack([row, item, start]), axis=0))
        laid = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)
        row, item, start = laid.T
        best = np.zeros(len(laid), dtype=np.int64)
        size = np.diff(self.bounds)[item]
        slices = _cuts(size, COMPARED_WORDS)
        for a, b in zip(slices[:-1], slices[1:]):
            if a < b:
                best[a:b] = self._agreement(words, bounds, row[a:b], item[a:b], start[a:b])
        enough = 100 * best >= PERCENT * np.minimum(size, STRETCH)
        row, item, start, best = row[enough], item[enough], start[enough], best[enough]
        order = np.lexsort((start, -best, item, row))
        row, item, start, best = row[order], item[order], start[order], best[order]
        new = np.append(True, (row[1:] != row[:-1]) | (item[1:] != item[:-1]))[:len(row)]
        return row[new], item[new], np.maximum(start - bounds[row], 0)[new], best[new]

    def _agreement(self, words, bounds, row, item, start) -> np.ndarray:
        """Most agreeing words in any stretch of the item, for each way the texts are laid."""
        size = np.diff(self.bounds)[item]
        ends = np.cumsum(size)
        place = np.arange(ends[-1]) - np.repeat(ends - size, size)
        other = np.repeat(start, size) + place
        inside = (other >= np.repeat(bounds[row], size)) & (other < np.repeat(bounds[row + 1], size))
        same = inside & (words[np.where(inside, other, 0)] == self.words[np.repeat(self.bounds[item], size) + place])
        total = np.concatenate([[0], np.cumsum(same)])
        stretch = np.minimum(size, STRETCH)
        last = np.repeat(size - stretch, size)
        reach = np.minimum(np.arange(ends[-1]) + np.repeat(stretch, size), ends[-1])
        agree = np.where(place <= last, total[reach] - total[:-1], 0)
        return np.maximum.reduceat(agree, ends - size)


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, with words replaced or not.

    An item is found where at least PERCENT per cent of its words over a stretch of STRETCH
    words, or of the whole item if it is shorter, stand in the document at the same distances.
    A-Z count as lower case; words are parted by ASCII white space. An item with fewer than five
    words is found where all of them stand. Null and blank items are never found; items with
    equal text are one, with the smallest id.

    Returns one row per document row and item found: ``id_col``, ``item_id``, ``first_word``
    (where in the document the item begins, from 0) and ``n_agreeing`` (in the best stretch).
    The benchmark is a query set: each block of BLOCK_BYTES of it is sent to the executors and
    looked up in all documents, however many blocks there are.
    """
    items = benchmark.where(F.col(item_text_col).isNotNull()).groupBy(F.col(item_text_col).alias("text")).agg(
        F.min(item_col).alias("item"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        index = spark.sparkContext.broadcast((ItemIndex([r["text"] for r in rows]), np.array(
            [-1 if r["item"] is None else r["item"] for r in rows], dtype=np.int64)))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known, names = index.value
            for batch in batches:
                data, offsets = text_bytes(batch.column(1))
                for a, b in whole_row_chunks(offsets):
                    base = offsets[a]
                    words, bounds = word_hashes(data[base:offsets[b]], offsets[a:b + 1] - base)
                    row, item, first, best = known.leaks(words, bounds)
                    if len(row):
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(row + a)), pa.array(names[item]), pa.array(first),
                             pa.array(best)], ["id", "item_id", "first_word", "n_agreeing"])

        part = given.mapInArrow(search, f"id {kind}, item_id long, first_word long, n_agreeing long")
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_col)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, and which ones."""
    return find_leaks(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
