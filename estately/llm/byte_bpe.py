"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A text is cut into pre-tokens by a split pattern; each pre-token's bytes are merged, lowest
rank first and leftmost first among equals. The queue keeps list positions in one bucket per
merge rank and finds the lowest non-empty bucket from a two-level bitmap, so a pre-token of n
bytes takes about n queue steps however long it is. Repeated pre-tokens are looked up.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.columns import with_made_column
from estately.sources.tables import read_table

#: How the byte-level vocabularies with 50,256 ranks part a text into pre-tokens.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pre-tokens a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: Longer pre-tokens are merged one by one: alone they would keep the common queue busy.
LONG_BYTES = 256
#: Pre-tokens that one queue merges together.
QUEUED = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file on the driver: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    n = len(piece)
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    following = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    pair = [-1] * n  # rank of the token that starts here joined with the next one
    buckets: dict[int, list[int]] = {}
    leaves: dict[int, int] = {}
    summary = 0
    rank_of = ranks.get
    for at in range(n - 1):
        rank = rank_of(piece[at:at + 2])
        if rank is not None:
            pair[at] = rank
            if rank in buckets:
                buckets[rank].append(at)  # ascending, so it is a heap already
            else:
                buckets[rank] = [at]
                high = rank >> 8
                leaves[high] = leaves.get(high, 0) | 1 << (rank & 255)
                summary |= 1 << high
    while summary:
        high = (summary & -summary).bit_length() - 1
        leaf = leaves[high]
        rank = high << 8 | (leaf & -leaf).bit_length() - 1
        bucket = buckets[rank]
        at = heappop(bucket)
        if not bucket:
            del buckets[rank]
            leaf &= leaf - 1
            leaves[high] = leaf
            if not leaf:
                summary &= summary - 1
        if pair[at] != rank:
            continue  # one of the two tokens has been merged meanwhile
        gone = following[at]
        end = following[gone]
        following[at] = end
        pair[gone] = pair[at] = -1
        changed = []
        if end < n:
            before[end] = at
            changed.append((at, following[end]))
        if before[at] >= 0:
            changed.append((before[at], end))
        for start, stop in changed:
            new = rank_of(piece[start:stop])
            if new is None:
                pair[start] = -1
                continue
            pair[start] = new
            if new in buckets:
                heappush(buckets[new], start)
            else:
                buckets[new] = [start]
                high = new >> 8
                leaves[high] = leaves.get(high, 0) | 1 << (new & 255)
                summary |= 1 << high
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:following[at]]])
        at = following[at]
    return ids


class PairRanks:
    """Which rank two neighbouring tokens merge into, for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs) or [-1], dtype=np.int64)
        self.values = np.array([pairs.get(k, -1) for k in self.keys.tolist()], dtype=np.int64)
        self.single = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.values[at], -1)


def merge_many(pieces: list[bytes], pair_ranks: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many pre-tokens through one rank queue: all ids, and how many each has.

    The pre-tokens lie in one linked list whose gaps never merge. Taking the lowest rank of
    all and merging its leftmost place in every pre-token gives each the order it has alone.
    """
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    n = int(sizes.sum())
    if n == 0:
        return np.zeros(0, np.int64), sizes
    owner = np.append(np.repeat(np.arange(len(pieces)), sizes), -1)  # the last place is a stop
    token = np.append(pair_ranks.single[np.frombuffer(b"".join(pieces), np.uint8)], -1)
    following = np.minimum(np.arange(1, n + 2), n)
    before = np.arange(-1, n)
    pair = np.full(n + 1, -1, dtype=np.int64)
    pair[:-1] = np.where(owner[:-1] == owner[1:], pair_ranks(token[:-1], token[1:]), -1)
    alive = np.ones(n, dtype=bool)

    buckets: dict[int, list[np.ndarray]] = {}
    leaves: dict[int, int] = {}
    summary = 0

    def push(ranks: np.ndarray, places: np.ndarray) -> None:
        nonlocal summary
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for a, b, rank in zip(starts, [*starts[1:], len(ranks)], ranks[starts].tolist()):
            if rank in buckets:
                buckets[rank].append(places[a:b])
            else:
                buckets[rank] = [places[a:b]]
                high = rank >> 8
                leaves[high] = leaves.get(high, 0) | 1 << (rank & 255)
                summary |= 1 << high

    first = np.flatnonzero(pair >= 0)
    if len(first):
        push(pair[first], first)
    while summary:
        high = (summary & -summary).bit_length() - 1
        leaf = leaves[high]
        rank = high << 8 | (leaf & -leaf).bit_length() - 1
        held = buckets.pop(rank)
        leaves[high] = leaf = leaf & (leaf - 1)
        if not leaf:
            summary &= summary - 1
        at = held[0] if len(held) == 1 else np.concatenate(held)
        at = at[pair[at] == rank]  # others are stale: one of their tokens has been merged
        if len(at) > 1:
            at = np.sort(at)
            leftmost = np.append(True, owner[at[1:]] != owner[at[:-1]])
            if not leftmost.all():
                rest = at[~leftmost]
                push(np.full(len(rest), rank), rest)
                at = at[leftmost]
        elif not len(at):
            continue
        gone = following[at]
        end = following[gone]
        token[at] = rank
        alive[gone] = False
        pair[gone] = -1
        following[at] = end
        before[end] = at
        left = before[at]
        left = left[(left >= 0) & (owner[left] == owner[at])]
        changed = np.concatenate([at, left])
        right = following[changed]
        new = np.where(owner[changed] == owner[right], pair_ranks(token[changed], token[right]), -1)
        pair[changed] = new
        if (new >= 0).any():
            push(new[new >= 0], changed[new >= 0])
    return token[:-1][alive], np.bincount(owner[:-1][alive], minlength=len(pieces))


class _Numbers(dict):
    """A number for every pre-token, in order of appearance."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class Encoder:
    """Encodes batches of texts, remembering the pre-tokens it has merged."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.pair_ranks = ranks, PairRanks(ranks)
        self.split = regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(0, dtype=np.uint32)
        self.starts = np.zeros(1, dtype=np.int64)  # where the ids of each pre-token begin

    def _merge_new(self) -> None:
        new = itertools.islice(self.numbers, len(self.starts) - 1, None)
        ids, sizes = [self.ids], [np.diff(self.starts)]
        while pieces := [piece.encode() for piece in itertools.islice(new, QUEUED)]:
            # pre-tokens for the common queue; b"" stands for one that is merged by itself
            alone = {i: merge(p, self.ranks) for i, p in enumerate(pieces) if p in self.ranks or len(p) > LONG_BYTES}
            merged, counts = merge_many([b"" if i in alone else p for i, p in enumerate(pieces)], self.pair_ranks)
            places = np.repeat(np.cumsum(counts)[list(alone)], [len(x) for x in alone.values()]) if alone else []
            ids.append(np.insert(merged, places, list(itertools.chain.from_iterable(alone.values()))).astype(np.uint32))
            counts[list(alone)] = [len(x) for x in alone.values()]
            sizes.append(counts)
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        number = self.numbers.__getitem__
        coded = []
        for text in texts:
            pieces = self.split(text) if text else ()
            coded.append(np.fromiter(map(number, pieces), np.int32, len(pieces)))
        self._merge_new()
        for numbers in coded:
            starts = self.starts[numbers]
            sizes = self.starts[numbers + 1] - starts
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            yield self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(total)].astype("<u4").tobytes()


_workers: dict[tuple, Encoder] = {}


def _encoder(ranks: dict[bytes, int], pattern: str, key: tuple) -> Encoder:
    """The encoder that this worker process keeps from task to task."""
    if key not in _workers:
        _workers.clear()
        _workers[key] = Encoder(ranks, pattern)
    return _workers[key]


def encode_text(spark: SparkSession, df: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
                pattern: str = SPLIT_PATTERN, ids_col: str = "token_ids") -> DataFrame:
    """Add ``ids_col``: the text's token ids as packed little-endian unsigned 32-bit integers.

    Control strings are ordinary text. A null or empty text has no tokens (an empty value).
    All rows and other columns stay; a column already named ``ids_col`` is replaced.
    """
    shared = spark.sparkContext.broadcast(ranks)  # a vocabulary file, whatever the table's size
    key = (len(ranks), pattern, hash(frozenset(ranks.items())))
    return with_made_column(df, text_col, ids_col, "binary",
                            lambda: lambda texts: _encoder(shared.value, pattern, key).encode(texts.to_pylist()))


def decode_text(spark: SparkSession, df: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids",
                bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``: the UTF-8 bytes that packed token ids stand for; null ids give no bytes."""
    shared = spark.sparkContext.broadcast(ranks)

    def convert() -> Callable:
        token = {rank: piece for piece, rank in shared.value.items()}.__getitem__
        return lambda packed: (b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) if ids else b""
                               for ids in packed.to_pylist())

    return with_made_column(df, ids_col, bytes_col, "binary", convert)


def default_ranks() -> dict[bytes, int]:
    """The ranks of the vocabulary in the folder that the environment names as TOKENIZER_DIR."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again: token counts, and digests of ids and bytes."""
    ranks = default_ranks()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = decode_text(spark, encode_text(spark, docs, ranks).drop("text"), ranks)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
