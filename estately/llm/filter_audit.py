"""How text filters interact: what each removes at every place of every order.

A document either passes or fails each filter, so it survives a subset of filters or it
doesn't. Its survival word has one bit per subset; counting how often each bit is set over all
documents of a part tells what any order of filters keeps, without running one of them.
The bits of many words are counted at a time by carry-save addition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.arrays import text_bytes, whole_row_chunks, word_hashes
from estately.llm.components import saved
from estately.sources.tables import read_table

#: The filters by letter; the n-th one has bit n of a document's failures.
#: A too few words, B too repetitive, C too many capitals, D odd signs, E copy of an earlier text.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
ODD_SIGNS = b"#$%&*|"
#: Parts that a task counts before it hands its counts on.
PARTS_HELD = 4_096

_SUBSETS = np.arange(32)
#: By the failures of a document: the word whose bit s is set if it survives the filters in subset s.
SURVIVAL_WORDS = np.array([(1 << _SUBSETS[(_SUBSETS & fails) == 0]).sum() for fails in range(32)], dtype=np.uint32)
_IS_ODD = np.zeros(256, dtype=bool)
_IS_ODD[list(ODD_SIGNS)] = True


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of the 32 bits set.

    Three words become a sum and a carry of twice the weight, until two at most are left of
    each weight.
    """
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            words = np.concatenate([odd ^ c, words[3 * third:]])
        for word in words.tolist():
            counts += weight * (word >> _SUBSETS & 1)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _distinct_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(words, kind="stable")  # rows stay in order among equal words
    words, row = words[order], row[order]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[1:] != words[:-1]) | (row[1:] != row[:-1])
    return np.bincount(row[new], minlength=len(bounds) - 1)


def text_failures(column: pa.Array) -> np.ndarray:
    """The failures of every text at filters A to D, as bits; words are parted by ASCII white space."""
    data, offsets = text_bytes(column)
    found = [np.zeros(0, dtype=np.int32)]
    for a, b in whole_row_chunks(offsets):
        part, ends = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        hashes, bounds = word_hashes(part, ends, lower=False)
        words = np.diff(bounds)
        points = _per_row((part & 0xC0) != 0x80, ends)
        capitals = _per_row((part >= ord("A")) & (part <= ord("Z")), ends)
        fails = (words < LEAST_WORDS) * 1
        fails |= (100 * _distinct_words(hashes, bounds) < LEAST_DISTINCT_PERCENT * words) * 2
        fails |= (100 * capitals > MOST_CAPITALS_PERCENT * points) * 4
        fails |= (_per_row(_IS_ODD[part], ends) > 0) * 8
        found.append(fails.astype(np.int32))
    return np.concatenate(found)


def judge_documents(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    part_col: str = "lang") -> DataFrame:
    """``id``, ``part`` and ``fails`` (bits in the order of FILTERS) of every document.

    A null text is an empty one and a null part an empty string. A document fails E if a
    smaller id has the same text anywhere in the table; one without an id is never a copy.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            ends = offsets.tolist()
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(text_failures(batch.column(2)))],
                ["id", "part", "digest", "fails"])

    given = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.col(text_col).cast("string").alias("text"))
    # read twice, so kept; a row is small whatever its text
    judged = saved(spark, given.mapInArrow(judge, f"id {kind}, part string, digest binary, fails int"))
    # joined by id as well as text, so that the copies of one text are dealt out
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return judged.join(first, ["id", "digest"], "left").select(
        "id", "part", F.col("fails").bitwiseOR(F.when(copy, 16).otherwise(0)).alias("fails"))


def count_survivors(rows: DataFrame, marks: list[str]) -> DataFrame:
    """Per ``part`` and ``subset`` of filters: surviving rows (``n``), and those with each mark set.

    ``rows`` has ``part``, ``fails`` and a boolean column per mark. Every task adds up its own
    rows, so a large part sends no more than a small one.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            part = batch.column(0).dictionary_encode()
            number, words = np.asarray(part.indices), SURVIVAL_WORDS[np.asarray(batch.column(1))]
            flags = [np.ones(len(words), dtype=bool), *(np.asarray(c) for c in batch.columns[2:])]
            order = np.argsort(number, kind="stable")
            cuts = np.searchsorted(number[order], np.arange(len(part.dictionary) + 1))
            for i, name in enumerate(part.dictionary.to_pylist()):
                mine = order[cuts[i]:cuts[i + 1]]
                counts = np.stack([count_bits(words[mine[flag[mine]]]) for flag in flags])
                held[name] = held[name] + counts if name in held else counts
            if len(held) > PARTS_HELD:
                yield _survivor_rows(held, marks)
                held = {}
        if held:
            yield _survivor_rows(held, marks)

    columns = ["n", *marks]
    partial = rows.select("part", "fails", *marks).mapInArrow(
        add, "part string, subset int, " + ", ".join(f"{c} long" for c in columns))
    return partial.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in columns))


def _survivor_rows(held: dict[str, np.ndarray], marks: list[str]) -> pa.RecordBatch:
    counts = np.stack(list(held.values()))  # part, mark, subset
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.array(list(held), dtype=object), 32), pa.string()),
         pa.array(np.tile(_SUBSETS, len(held)).astype(np.int32)),
         *(pa.array(counts[:, i].ravel()) for i in range(counts.shape[1]))], ["part", "subset", "n", *marks])


def order_report(n: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> dict[str, list]:
    """What every step of every order of filters does, from the survivors of each subset."""
    orders = list(permutations(range(len(FILTERS))))
    steps = np.array(orders)
    bit = 1 << steps
    after = np.bitwise_or.accumulate(bit, axis=1)
    before = after ^ bit
    removed = n[before] - n[after]
    shapley = np.bincount(steps.ravel(), weights=removed.ravel()).astype(np.int64)
    return {
        "filter_order": np.repeat(["".join(FILTERS[i] for i in order) for order in orders], len(FILTERS)).tolist(),
        "step": np.tile(np.arange(1, len(FILTERS) + 1), len(orders)).tolist(),
        "kept": n[after].ravel().tolist(),
        "removed": removed.ravel().tolist(),
        "redundant": (n[0] - n[bit] - removed).ravel().tolist(),
        "unique_fails": (n[31 ^ bit] - n[31]).ravel().tolist(),
        "good_lost": (good[before] - good[after]).ravel().tolist(),
        "toxic_lost": (toxic[before] - toxic[after]).ravel().tolist(),
        "shapley": shapley[steps].ravel().tolist(),
    }


def audit_orders(survivors: DataFrame) -> DataFrame:
    """One row per part, order of filters and step, from ``part``, ``subset``, ``n``, ``good`` and ``toxic``.

    ``kept`` and ``removed`` count the rows of the part after and at this step; ``redundant``
    ones fail its filter but were removed before; ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are removed rows with that mark, and ``shapley`` is what the
    filter removes over all orders together.
    """
    counts = F.sort_array(F.collect_list(F.struct("subset", "n", "good", "toxic")))  # 32 of each part
    schema = "part string, filter_order string, step int, " + ", ".join(
        f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, found in zip(*(c.to_pylist() for c in batch.columns)):
                rows = order_report(*(np.array([f[c] for f in found]) for c in ("n", "good", "toxic")))
                size = len(rows["step"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * size, pa.string()), pa.array(rows["filter_order"], pa.string()),
                     pa.array(rows["step"], pa.int32()), *(pa.array(rows[c], pa.int64()) for c in list(rows)[2:])],
                    ["part", *rows])

    return survivors.groupBy("part").agg(counts.alias("counts")).mapInArrow(report, schema)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the text filters over all documents, by language, with what good and toxic ones they cost."""
    judged = judge_documents(spark, read_table(spark, tables_dir, "documents"))
    marked = (read_table(spark, tables_dir, "labels").where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("id"))
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    rows = judged.join(marked, "id", "left").select(
        "part", "fails", *(F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")))
    return audit_orders(count_survivors(rows, ["good", "toxic"]))
