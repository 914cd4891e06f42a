"""Suffix-array removal of passages that an earlier document already holds.

Texts are bytes, and a passage is any string of ``length`` bytes. To find equal passages
anywhere in the corpus without comparing all texts, each text is cut into chunks of passages
that have the same smallest hash of their short substrings. Equal passages have the same one,
so they meet in one shard, and each passage of the corpus lies in exactly one shard. Where a
hash is so common that its passages would overfill a shard, they are parted by their next
smallest hash, which equal passages share too.

A shard sorts its suffixes by Larsson-Sadakane refinement in numpy and takes their common
prefixes by Kasai's method; a shard beyond SHARD_BYTES is sorted in parts, whose distinct
passages are merged by binary search. The smallest document id per passage then says which
bytes go.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.llm.arrays import text_bytes, whole_row_chunks
from estately.sources.tables import read_table

#: Bytes of the substrings whose smallest hash says where a passage goes.
ANCHOR = 8
#: Most bytes of a chunk, so that its length fits one byte.
CHUNK = 255
#: Text that one shard should hold, and the most whose suffixes are sorted together.
SHARD_TARGET = 8 << 20
SHARD_BYTES = 4 << 20
#: One slice of text in so many, of so many bytes, is cut to find the hashes that are too common.
SAMPLE_EVERY = 64
SAMPLE_SLICE = 4096
#: How often passages are parted by one more hash.
MOST_PARTED = 4
#: Text of whole documents that is cut at a time.
BATCH_BYTES = 12 << 20
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FAR = np.iinfo(np.int64).max
_LAST = np.uint64(np.iinfo(np.uint64).max)


def _words(data: np.ndarray) -> np.ndarray:
    """At every position the next eight bytes as one number, the first byte highest."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), ">u8", padded, strides=(1,)).astype(np.uint64)


def _hash_strings(words: np.ndarray, length: int, n: int) -> np.ndarray:
    """Hashes of the strings of ``length`` (8 or more) bytes at the first ``n`` positions."""
    total = np.zeros(n, dtype=np.uint64)
    for j, at in enumerate([*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]):
        part = words[at:at + n] * _FACTORS[j]
        part ^= part >> np.uint64(31)
        total += part
        total *= _FACTORS[j + 20]
    total ^= total >> np.uint64(32)
    return total * _FACTORS[63]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of many ranges, one after another."""
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return data[:0]
    return data[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]


def _part(least: np.ndarray, hashes: np.ndarray, fits: np.ndarray, reach: int, common: np.ndarray) -> np.ndarray:
    """Smallest hashes of passages, those in ``common`` mixed with the next smallest of the same passage.

    That is repeated while the mixed hash is in ``common`` too. ``hashes`` are those of the
    short substrings, of which each passage has ``reach``.
    """
    heads = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    runs = np.isin(least[heads], common)
    if not runs.any():
        return least
    wanted = np.flatnonzero(np.repeat(runs, np.diff(np.append(heads, len(least)))) & fits)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, reach)
    keys = least.copy()
    for a in range(0, len(wanted), 1 << 15):
        at = wanted[a:a + (1 << 15)]
        last = least[at]
        while len(at):
            window = windows[at]
            last = np.where(window > last[:, None], window, _LAST).min(axis=1)
            keys[at] = (keys[at] ^ last) * _FACTORS[60]
            keys[at] ^= keys[at] >> np.uint64(32)
            again = (last != _LAST) & np.isin(keys[at], common)
            at, last = at[again], last[again]
    return keys


def _cut(data: np.ndarray, offsets: np.ndarray, length: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Chunks of whole texts: first byte, number of bytes, row, shard hash and content hash."""
    n = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    words = _words(data)
    least = hashes = _hash_strings(words, ANCHOR, len(data) - ANCHOR + 1)
    span, reach = 1, length - ANCHOR + 1
    while span < reach:
        step = min(span, reach - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    fits = np.arange(length, n + length) <= offsets[1:][rows]
    if len(common):
        least = _part(least, hashes, fits, reach, common)
    first = fits.copy()
    first[1:] &= ~fits[:-1] | (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(first)
    if not len(starts):
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    passages = np.add.reduceat(fits, starts, dtype=np.int64)
    most = CHUNK - length + 1
    if (passages > most).any():  # repetitive text: one chunk becomes several
        parts = -(-passages // most)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, passages = np.repeat(starts, parts) + nth * most, np.repeat(passages, parts) - nth * most
        passages = np.minimum(passages, most)
    content = np.add.reduceat(np.append(_hash_strings(words, length, n), np.uint64(0)) *
                              _place_factors(starts, passages, n + 1), _pairs(starts, passages))[::2]
    return starts, passages + length - 1, rows[starts], least[starts], content ^ passages.astype(np.uint64)


def _pairs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.column_stack([starts, starts + sizes]).reshape(-1)


def _place_factors(starts: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """A factor by place within the chunk, so that order counts in a sum of hashes."""
    factors = np.zeros(n, dtype=np.uint64)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    factors[np.repeat(starts, sizes) + place] = (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * _FACTORS[50]
    return factors


def _pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(a).tobytes() for a in arrays), 1)


def _pack_text(data: np.ndarray) -> bytes:
    return zstandard.compress(data, 3)


def _chunk_keys(length: int, common: np.ndarray):
    """Batches of texts to the shard hash, content hash and size of their chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in whole_row_chunks(offsets):
                base = offsets[a]
                _, sizes, _, least, content = _cut(data[base:offsets[b]], offsets[a:b + 1] - base, length, common)
                _, first = np.unique(content, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(x[first].view(np.int64)) for x in (least, content, sizes)],
                                                 ["key", "content", "size"])

    return run


def _common_hashes(given: DataFrame, length: int, most: int) -> np.ndarray:
    """Shard hashes whose chunks hold more than about ``most`` bytes of distinct text.

    Estimated from slices spread over all texts: it only matters for the shards' sizes, not for
    what is found, as equal passages are parted alike.
    """
    step = SAMPLE_EVERY * SAMPLE_SLICE
    slices = given.withColumn("first", F.pmod(F.xxhash64("id"), F.lit(SAMPLE_EVERY)) * SAMPLE_SLICE + 1).where(
        F.octet_length("text") >= F.col("first")).select(F.explode(F.transform(
            F.sequence(F.col("first"), F.octet_length("text").cast("long"), F.lit(step).cast("long")),
            lambda at: F.substring(F.col("text"), at.cast("int"), F.lit(SAMPLE_SLICE)))).alias("text"))
    common = np.zeros(0, np.uint64)
    for _ in range(MOST_PARTED):
        chunks = slices.mapInArrow(_chunk_keys(length, common), "key long, content long, size long")
        found = (chunks.groupBy("key", "content").agg(F.first("size").alias("size")).groupBy("key").agg(F.sum("size").alias("size"))
                 .where(F.col("size") * SAMPLE_EVERY > most).select("key").collect())  # fewer than there are shards
        fresh = np.setdiff1d(np.array([r["key"] for r in found], np.int64).view(np.uint64), common)
        if not len(fresh):
            break
        common = np.union1d(common, fresh)
    return common


def _to_shards(length: int, shards: int, common: np.ndarray):
    """Batches of (id, text) to packed chunks by shard.

    Of equal chunks that are cut together only the smallest id's carries its text on: the
    others are known to be repeats, so a passage that very many documents hold reaches its
    shard as text once per BATCH_BYTES.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            data, offsets = text_bytes(batch.column(1))
            for a, b in whole_row_chunks(offsets, BATCH_BYTES):
                base = offsets[a]
                yield deal(ids[a:b], data[base:offsets[b]], offsets[a:b + 1] - base)

    def deal(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        found = []
        for a, b in whole_row_chunks(offsets):
            base = offsets[a]
            starts, sizes, rows, least, content = _cut(data[base:offsets[b]], offsets[a:b + 1] - base, length,
                                                      common)
            found.append((starts + base, sizes, rows + a, (least % np.uint64(shards)).astype(np.int64), content))
        starts, sizes, rows, shard, content = (np.concatenate(x) for x in zip(*found))
        documents = ids[rows]
        repeat = _is_repeat(content, documents)
        order = np.lexsort((starts, documents, shard))
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        out = []
        for s in np.flatnonzero(np.diff(cuts)):
            mine = order[cuts[s]:cuts[s + 1]]
            text = mine[~repeat[mine]]
            out.append((s, len(mine), _pack(np.diff(documents[mine], prepend=0), starts[mine] - offsets[rows[mine]],
                                            sizes[mine].astype(np.uint8), repeat[mine]),
                        _pack_text(_gather(data, starts[text], sizes[text]))))
        return _batch(out, ("shard", "n", "places", "texts"))

    return run


def _batch(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    """Rows of two whole numbers and then packed bytes."""
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * (len(names) - 2)]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)


def _is_repeat(content: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Which chunks, told by their content's hash, a smaller document id has too."""
    _, same = np.unique(content, return_inverse=True)
    smallest = np.full(same.max(initial=-1) + 1, _FAR)
    np.minimum.at(smallest, same, documents)
    return documents > smallest[same]


def suffix_array(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions sorted by at least their next ``length`` bytes, each position's place in that
    order, and whether it equals its predecessor in all the bytes that were compared.

    Larsson-Sadakane refinement: starting from the order by eight bytes, only groups that are
    still equal are sorted again, by the place of what follows, which doubles the sorted length.
    """
    n = len(data)
    keys = _words(data)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), np.arange(n), 0))
    place = np.empty(n + 1, dtype=np.int64)
    place[n] = -1
    place[order] = group
    sorted_to = 8
    while sorted_to < length:
        equal = np.append(group[1:] == group[:-1], False)
        equal[1:] |= equal[:-1]
        unsorted = np.flatnonzero(equal)
        if not len(unsorted):
            break
        at = order[unsorted]
        keys = group[unsorted] << 32 | place[np.minimum(at + sorted_to, n)] + 1
        by = np.argsort(keys, kind="stable")
        at, keys = at[by], keys[by]
        order[unsorted] = at
        fresh = np.append(True, keys[1:] != keys[:-1])
        group[unsorted] = np.maximum.accumulate(np.where(fresh, unsorted, 0))
        place[at] = group[unsorted]
        sorted_to *= 2
    place[order] = np.arange(n)
    equal = np.zeros(n, dtype=bool)
    equal[order[1:]] = group[1:] == group[:-1]
    return order, place[:-1], equal


def common_prefixes(data: np.ndarray, order: np.ndarray, place: np.ndarray, equal: np.ndarray,
                    starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """For each position, the bytes it has in common with its predecessor in ``order``, up to ``length``.

    Kasai's method, which starts from what the position before it had in common less one byte,
    run over all chunks (``starts``, ``sizes``) side by side. After a position that equals its
    predecessor nothing is known, as the order between those two is arbitrary.
    """
    padded = np.concatenate([data, np.zeros(length + 1, np.uint8)])
    previous = np.where(place > 0, order[place - 1], -1)
    common = np.zeros(len(data), dtype=np.int64)
    by_size = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[by_size], sizes[by_size]
    known = np.zeros(len(starts), dtype=np.int64)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        live = int(np.searchsorted(-sizes, -step, side="left"))  # chunks longer than step
        at = starts[:live] + step
        other = previous[at]
        shared = np.maximum(known[:live] - 1, 0)
        shared[other < 0] = 0
        shared[equal[at]] = length
        going = np.flatnonzero((other >= 0) & (shared < length))
        while len(going):
            going = going[padded[at[going] + shared[going]] == padded[other[going] + shared[going]]]
            shared[going] += 1
            going = going[shared[going] < length]
        common[at] = shared
        known[:live] = np.where(equal[at], 0, shared)
    return common


def _earliest(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray, length: int):
    """Passages of one sorted part: their positions, the group each is in, and per group its
    string and smallest document id; groups are in order of their strings."""
    owner = np.repeat(np.arange(len(starts)), sizes)
    is_passage = np.arange(len(data)) + length <= (starts + sizes)[owner]
    order, place, equal = suffix_array(data, length)
    common = common_prefixes(data, order, place, equal, starts, sizes, length)
    group = np.maximum.accumulate(np.where(common[order] < length, np.arange(len(data)), 0))
    # strings that run over a chunk's end are no passages of any document
    passages = is_passage[order]
    order, group = order[passages], group[passages]
    heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    smallest = np.minimum.reduceat(ids[owner[order]], heads)
    strings = np.lib.stride_tricks.sliding_window_view(data, length)[order[heads]]
    number = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(order))))
    return order, number, np.ascontiguousarray(strings).view(f"S{length}").reshape(-1), smallest


def _passage_hashes(data: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the passage at every position of the joined chunks; 0 where none begins."""
    ends = np.cumsum(sizes)
    hashes = np.zeros(len(data), dtype=np.uint64)
    for a, b in whole_row_chunks(np.append(0, ends)):
        first, last = ends[a] - sizes[a], ends[b - 1]
        n = last - first - length + 1
        hashes[first:first + n] = _hash_strings(_words(data[first:last]), length, n) | np.uint64(1)
        hashes[first:last][np.arange(first, last) + length > np.repeat(ends[a:b], sizes[a:b])] = 0
    return hashes


def _chunk_hashes(hashes: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each whole chunk, from as many of its passages as cover it."""
    starts = np.cumsum(sizes) - sizes
    total = sizes.astype(np.uint64)
    for at in range(0, CHUNK, length):
        total = (total ^ hashes[starts + np.minimum(at, sizes - length)]) * _FACTORS[40]
        total ^= total >> np.uint64(32)
    return total


def repeated_passages(data: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray, length: int,
                      part_bytes: int = SHARD_BYTES) -> np.ndarray:
    """Positions in the joined chunks where a passage starts that a smaller id has too."""
    starts = np.cumsum(sizes) - sizes
    # Chunks whose passages all differ from any other can't hold a repeat.
    passage = np.flatnonzero(hashes)
    hashes = hashes[passage]
    twice = np.sort(hashes)
    twice = twice[1:][twice[1:] == twice[:-1]]
    seen = np.zeros(1 << 22, dtype=bool)
    seen[(twice >> np.uint64(42)).astype(np.int64)] = True
    maybe = np.flatnonzero(seen[(hashes >> np.uint64(42)).astype(np.int64)])
    maybe = passage[maybe[np.isin(hashes[maybe], twice)]]
    wanted = np.unique(np.searchsorted(starts, maybe, side="right") - 1)
    parts = []
    for a, b in whole_row_chunks(np.append(0, np.cumsum(sizes[wanted])), part_bytes):
        mine = wanted[a:b]
        local = np.cumsum(sizes[mine]) - sizes[mine]
        at, number, strings, smallest = _earliest(_gather(data, starts[mine], sizes[mine]), local, sizes[mine],
                                                  ids[mine], length)
        owner = mine[np.searchsorted(local, at, side="right") - 1]
        parts.append([at - local[np.searchsorted(local, at, side="right") - 1] + starts[owner], owner, number,
                      strings, smallest])
    for i, left in enumerate(parts):
        for right in parts[i + 1:]:
            at = np.minimum(np.searchsorted(left[3], right[3]), len(left[3]) - 1)
            same = np.flatnonzero(left[3][at] == right[3])
            left[4][at[same]] = right[4][same] = np.minimum(left[4][at[same]], right[4][same])
    found = [at[ids[owner] > smallest[number]] for at, owner, number, _, smallest in parts]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _find_repeats(length: int, buckets: int):
    """One shard's chunks to the byte ranges that go, packed by bucket of document ids."""

    def run(table: pa.Table) -> pa.Table:
        ids, places, sizes, repeat, texts = [], [], [], [], []
        unpack = zstandard.decompress
        for n, packed, text in zip(table["n"].to_pylist(), table["places"].to_pylist(), table["texts"].to_pylist()):
            raw = unpack(packed)
            ids.append(np.cumsum(np.frombuffer(raw, np.int64, n)))
            places.append(np.frombuffer(raw, np.int64, n, 8 * n))
            sizes.append(np.frombuffer(raw, np.uint8, n, 16 * n).astype(np.int64))
            repeat.append(np.frombuffer(raw, bool, n, 17 * n))
            texts.append(np.frombuffer(unpack(text), np.uint8))
        ids, places, sizes, repeat, data = map(np.concatenate, (ids, places, sizes, repeat, texts))
        # equal chunks of different batches are one here as well
        given = np.flatnonzero(~repeat)
        hashes = _passage_hashes(data, sizes[given], length)
        again = _is_repeat(_chunk_hashes(hashes, sizes[given], length), ids[given])
        text = np.repeat(~again, sizes[given])
        data, hashes = data[text], hashes[text]
        repeat = repeat.copy()
        repeat[given[again]] = True
        given = given[~again]
        at = repeated_passages(data, hashes, sizes[given], ids[given], length)
        starts = np.cumsum(sizes[given]) - sizes[given]
        owner = np.searchsorted(starts, at, side="right") - 1
        head = np.append(True, (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1]))[:len(at)]
        last = np.append(head[1:], True)[:len(at)]
        first = places[given[owner[head]]] + at[head] - starts[owner[head]]
        documents = np.concatenate([ids[repeat], ids[given[owner[head]]]])
        begin = np.concatenate([places[repeat], first])
        size = np.concatenate([sizes[repeat], at[last] - at[head] + length])
        bucket = documents % buckets
        order = np.lexsort((begin, documents, bucket))
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(b, cuts[b + 1] - cuts[b], _pack(np.diff(documents[m := order[cuts[b]:cuts[b + 1]]], prepend=0),
                                                 begin[m], size[m])) for b in np.flatnonzero(np.diff(cuts))]
        return pa.Table.from_batches([_batch(rows, ("bucket", "n", "ranges"))])

    return run


def _pack_texts(buckets: int):
    """Batches of (id, text) to packed texts by bucket of document ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column(1))
            bucket = np.where(known, ids, np.arange(len(ids))) % buckets
            sizes = np.diff(offsets)
            yield _batch([(b, len(m), _pack(ids[m], sizes[m], known[m]),
                           zstandard.compress(b"".join(data[offsets[i]:offsets[i + 1]] for i in m), 3))
                          for b in np.unique(bucket) for m in [np.flatnonzero(bucket == b)]],
                         ("bucket", "n", "places", "texts"))

    return run


def _remove(key: tuple, docs: pa.Table, found: pa.Table) -> pa.Table:
    """Texts of one bucket of documents without the ranges that were found in them."""
    documents, begins, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n, packed in zip(found["n"].to_pylist(), found["ranges"].to_pylist()):
        raw = np.frombuffer(zstandard.decompress(packed), np.int64).reshape(3, n)
        documents.append(np.cumsum(raw[0]))
        begins.append(raw[1])
        sizes.append(raw[2])
    documents, begins, sizes = map(np.concatenate, (documents, begins, sizes))
    order = np.lexsort((begins, documents))
    documents, begins, ends = documents[order], begins[order], (begins + sizes)[order]
    ids, kept, spans = [], [], []
    for n, places, texts in zip(docs["n"].to_pylist(), docs["places"].to_pylist(), docs["texts"].to_pylist()):
        raw, texts, at = zstandard.decompress(places), zstandard.decompress(texts), 0
        for i, size, known in zip(np.frombuffer(raw, np.int64, n).tolist(), np.frombuffer(raw, np.int64, n, 8 * n).tolist(),
                                  np.frombuffer(raw, bool, n, 16 * n).tolist()):
            text = texts[at:at + size]
            at += size
            ids.append(i if known else None)
            a, b = np.searchsorted(documents, [i, i + 1]) if known else (0, 0)
            reach = np.minimum(np.maximum.accumulate(ends[a:b]), size)
            head = np.append(True, begins[a + 1:b] > reach[:-1])[:b - a]
            gaps = list(zip(begins[a:b][head].tolist(), reach[np.append(head[1:], True)[:b - a]].tolist()))
            edges = [0, *(x for gap in gaps for x in gap), size]
            kept.append(b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2])))
            spans.append([{"start": x, "end": y} for x, y in gaps if x < y])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.table({"id": pa.array(ids, pa.int64()), "kept": pa.array(kept, pa.binary()),
                     "removed": pa.array(spans, pa.list_(span))})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Texts without the bytes that lie in a passage which a document with a smaller id has too.

    A passage is any string of ``length`` (20 to 200) bytes of one text in UTF-8; overlapping
    passages count, and all are judged on the given texts. Returns ``id_col``, ``kept`` (the
    other bytes, joined; it may cut a character) and ``removed`` (maximal byte ranges, end
    exclusive), one row per input row. A null text is empty. A row without an id keeps its
    text and removes nothing elsewhere. Ids should be unique: rows that share one count as
    one document, so what is removed from one of them is removed from all.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    total = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = math.ceil((total + 1) * 3.5 / SHARD_TARGET)
    buckets = math.ceil((total + 1) / SHARD_TARGET) | 1  # odd, against ids in even steps
    known = given.where("id is not null")
    common = _common_hashes(known, length, SHARD_TARGET) if shards > 1 else np.zeros(0, np.uint64)
    chunks = known.mapInArrow(
        _to_shards(length, shards, common), "shard long, n long, places binary, texts binary")
    found = chunks.groupBy("shard").applyInArrow(_find_repeats(length, buckets), "bucket long, n long, ranges binary")
    texts = given.mapInArrow(_pack_texts(buckets), "bucket long, n long, places binary, texts binary")
    return (texts.groupBy("bucket").cogroup(found.groupBy("bucket"))
            .applyInArrow(_remove, "id long, kept binary, removed array<struct<start: long, end: long>>")
            .withColumnRenamed("id", id_col))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and what is left."""
    docs = read_table(spark, tables_dir, "documents")
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return remove_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + size).cast("long").alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
