"""Token counts by merging ragged arrays of symbols.

Counting needs no token ids, so pre-tokens lie side by side in one array and all of them are
merged at the same time: every round applies the lowest-ranking pair of each pre-token, and
with it the pairs that no later merge can touch. What survives is counted. Pre-tokens that
were counted before are looked up.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.columns import with_made_column
from estately.sources.tables import read_table

#: How byte-level vocabularies part a text into pre-tokens.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens a worker remembers before it starts afresh, and characters it splits before it merges.
REMEMBERED = 300_000
SPLIT_CHARS = 4 << 20
#: Bytes of pre-tokens merged in one go; a longer pre-token is merged alone.
MERGED_BYTES = 1 << 20
#: A text with more tokens doesn't fit into one training sequence.
SEQUENCE_TOKENS = 512


@dataclass(frozen=True)
class MergeTable:
    """The merges of a byte-level vocabulary as arrays; the last rank stands for "no merge"."""

    symbols: np.ndarray  # symbol of each byte value
    pairs: np.ndarray  # left symbol << 32 | right symbol, ascending
    ranks: np.ndarray  # rank of each of these pairs
    made: np.ndarray  # symbol that the merge of each rank makes
    next_use: np.ndarray  # lowest rank of a merge that takes this symbol
    added: tuple[str, ...]  # strings that are one token wherever they stand

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbours."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], len(self.made))


def _byte_letters() -> list[str]:
    """The letter that stands for each byte value in the vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = count(256)
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_merges(path: str) -> MergeTable:
    """Read the merges of a byte-level BPE tokenizer file (JSON) on the driver."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, before = content["model"], content.get("pre_tokenizer") or {}
    if (model.get("type") != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or content.get("normalizer") or model.get("ignore_merges")):
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    vocab = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, made = (np.array([vocab[x] for x in part], dtype=np.int64) for part in
                         ([m[0] for m in merges], [m[1] for m in merges], ["".join(m) for m in merges]))
    rank = np.arange(len(merges))
    use = np.full(max(vocab.values()) + 1, len(merges))
    np.minimum.at(use, left, rank)
    np.minimum.at(use, right, rank)
    if (use[made] <= rank).any():
        raise ValueError(f"{path} merges a symbol before it makes it")
    pairs = left << 32 | right
    order = np.argsort(pairs)
    return MergeTable(np.array([vocab[x] for x in _byte_letters()], dtype=np.int64), pairs[order], rank[order], made,
                      np.append(use[made], len(merges)), tuple(t["content"] for t in content.get("added_tokens", ())))


def count_symbols(pieces: list[bytes], table: MergeTable) -> np.ndarray:
    """How many symbols each pre-token has once nothing is left to merge."""
    left_over = np.array([len(p) for p in pieces], dtype=np.int64)
    number = np.flatnonzero(left_over)  # pre-tokens still at work
    sizes = left_over[number]
    symbols = table.symbols[np.frombuffer(b"".join(pieces), np.uint8)]
    none = len(table.made)
    rank = np.full(len(symbols), none)  # of the pair that begins here; none at the end of a pre-token
    inner = np.ones(len(symbols), dtype=bool)
    inner[np.cumsum(sizes) - 1] = False
    at = np.flatnonzero(inner)
    rank[at] = table.rank(symbols[at], symbols[at + 1])
    while len(number):
        starts = np.cumsum(sizes) - sizes
        # merges of this round only make pairs of this rank or more
        limit = np.repeat(np.minimum.reduceat(table.next_use[rank], starts), sizes)
        before, after = np.append(none, rank[:-1]), np.append(rank[1:], none)
        place = np.arange(len(rank))
        run = np.maximum.accumulate(np.where(rank != before, place, 0))  # where equal pairs in a row begin
        merged = (rank < limit) & (before[run] > rank) & (after >= rank) & ((place - run) % 2 == 0)
        merges = np.add.reduceat(merged, starts, dtype=np.int64)
        symbols[merged] = table.made[rank[merged]]
        gone = np.flatnonzero(merged) + 1
        stays = np.repeat(merges > 0, sizes)
        stays[gone] = False
        left_over[number] -= merges
        number, sizes = number[merges > 0], (sizes - merges)[merges > 0]
        symbols, rank, merged = symbols[stays], rank[stays], merged[stays]
        # pairs with a new symbol get their rank anew, unless the pre-token ends there
        last = np.zeros(len(rank), dtype=bool)
        last[np.cumsum(sizes) - 1] = True
        new = merged.copy()
        new[:-1] |= merged[1:]
        at = np.flatnonzero(new & ~last)
        rank[new] = none
        rank[at] = table.rank(symbols[at], symbols[at + 1])
    return left_over


class TokenCounter:
    """Counts the tokens of texts, remembering the pre-tokens it has merged."""

    def __init__(self, table: MergeTable, pattern: str = SPLIT_PATTERN):
        self.table, self.split = table, regex.compile(pattern).findall
        longest_first = sorted(table.added, key=len, reverse=True)
        self.part = regex.compile("|".join(map(regex.escape, longest_first))).split if longest_first else None
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.sizes = np.zeros(0, dtype=np.int64)

    def _merge_new(self) -> None:
        new = islice(self.numbers, len(self.sizes), None)
        found, pieces, held = [self.sizes], [], 0
        for piece in new:
            pieces.append(piece.encode())
            held += len(pieces[-1])
            if held >= MERGED_BYTES:
                found.append(count_symbols(pieces, self.table))
                pieces, held = [], 0
        found.append(count_symbols(pieces, self.table))
        self.sizes = np.concatenate(found)

    def _numbered(self, text: str) -> tuple[np.ndarray, int]:
        """The numbers of a text's pre-tokens, and how many added tokens it holds."""
        parts = self.part(text) if self.part else [text]
        pieces = self.split(text) if len(parts) == 1 else [p for part in parts for p in self.split(part)]
        return np.fromiter(map(self.numbers.__getitem__, pieces), np.int32, len(pieces)), len(parts) - 1

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Number of tokens of each text; a null or empty text has none."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(self._numbered(text or ""))
            chars += len(text or "")
            if chars >= SPLIT_CHARS:
                yield from self._sums(waiting)
                waiting, chars = [], 0
        yield from self._sums(waiting)

    def _sums(self, waiting: list[tuple[np.ndarray, int]]) -> list[int]:
        self._merge_new()
        sums = [int(self.sizes[numbers].sum()) + added for numbers, added in waiting]
        if len(self.numbers) > REMEMBERED:
            self._forget()
        return sums


def count_tokens(spark: SparkSession, df: DataFrame, table: MergeTable, text_col: str = "text",
                 count_col: str = "n_tokens") -> DataFrame:
    """Add ``count_col``: how many tokens the whole text has, without begin, end or padding.

    Added tokens, such as an end-of-text mark, count one wherever their string stands in a
    text. A null or empty text has no tokens. All rows and other columns stay; a column already
    named ``count_col`` is replaced, so with the same name for both the text isn't sent back.
    """
    shared = spark.sparkContext.broadcast(table)  # a vocabulary, whatever the table's size

    def start():
        counter = TokenCounter(shared.value)

        def counts(texts: pa.Array) -> list[int]:
            return list(counter.count(texts.to_pylist()))

        return counts

    return with_made_column(df, text_col, count_col, "long", start)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    table = read_merges(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("text").alias("n_tokens"))
    counted = count_tokens(spark, docs, table, "n_tokens", "n_tokens")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))
