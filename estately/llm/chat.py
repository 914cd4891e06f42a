"""Chat formatting by columnar byte assembly.

Turns become training text with marked roles. For a whole Arrow batch the lengths of all
segments give their offsets, and headers and contents are scattered into one preallocated
buffer, which becomes the output column as it is. Control strings inside texts are escaped
reversibly, and the loss mask covers exactly the assistants' texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estately.llm.arrays import text_bytes

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
ANSWERING_ROLE = "assistant"


def _escaped(column: pa.Array) -> pa.Array:
    """Texts in which "<|" can't occur: one backslash more stands between the two characters."""
    return pc.replace_substring_regex(column, r"<(\\*)\|", r"<\1\\|")


def unescaped(text: Column) -> Column:
    """The text as it was before formatting."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _scatter(buffer: np.ndarray, at: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy the rows of a byte column to the places ``at``."""
    buffer[np.repeat(at - offsets[:-1], np.diff(offsets)) + np.arange(len(data))] = data


def assemble(conversations: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Format turns that are in order, with each conversation's turns together."""
    n = len(roles)
    head = np.append(True, pc.not_equal(pc.fill_null(conversations[1:], -1 << 63), pc.fill_null(
        conversations[:-1], -1 << 63)).to_numpy(zero_copy_only=False))[:n]
    first = np.flatnonzero(head)
    role_data, role_offsets = text_bytes(_escaped(pc.replace_substring(pc.replace_substring(
        pc.fill_null(roles, ""), "\\", "\\\\"), "\n", "\\n")))
    text_data, text_offsets = text_bytes(_escaped(pc.fill_null(texts, "")))
    start, end = (np.frombuffer(s.encode(), np.uint8) for s in (TURN_START, TURN_END))
    sizes = np.column_stack([np.full(n, len(start)), np.diff(role_offsets), np.ones(n, np.int64),
                             np.diff(text_offsets), np.full(n, len(end))])
    ends = np.cumsum(sizes)
    at = (ends - sizes.reshape(-1)).reshape(n, 5)
    buffer = np.empty(int(ends[-1]) if n else 0, dtype=np.uint8)
    buffer[at[:, :1] + np.arange(len(start))] = start
    _scatter(buffer, at[:, 1], role_data, role_offsets)
    buffer[at[:, 2]] = ord("\n")
    _scatter(buffer, at[:, 3], text_data, text_offsets)
    buffer[at[:, 4:] + np.arange(len(end))] = end

    offsets = np.append(at[first, 0], len(buffer))
    formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(buffer))
    characters = np.concatenate([[0], np.cumsum((buffer & 0xC0) != 0x80)])
    answers = np.flatnonzero(pc.fill_null(pc.equal(roles, ANSWERING_ROLE), False).to_numpy(zero_copy_only=False))
    conversation = np.cumsum(head)[answers] - 1
    base = characters[offsets[conversation]]
    spans = pa.StructArray.from_arrays([pa.array(characters[at[answers, 3]] - base),
                                        pa.array(characters[at[answers, 4]] - base)], ["start", "end"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(conversation, np.arange(len(first) + 1)), pa.int32()), spans)
    return pa.RecordBatch.from_arrays([conversations.take(pa.array(first)), formatted.cast(pa.string()), lists],
                                      ["id", "formatted", "loss"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to conversations; one that a batch cuts waits for its other turns."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0)
        if waiting and waiting[-1].column(0)[-1] == ids[-1]:
            if ids[0] == ids[-1]:
                waiting.append(batch)
                continue
        last = int(pc.index(pc.fill_null(ids, -1 << 63), ids[-1] if ids[-1].is_valid else pa.scalar(-1 << 63)).as_py())
        ready = pa.Table.from_batches([*waiting, batch.slice(0, last)]).combine_chunks()
        if ready.num_rows:
            yield assemble(*(c.chunk(0) for c in ready.columns))
        waiting = [batch.slice(last)]
    if waiting:
        yield assemble(*(c.chunk(0) for c in pa.Table.from_batches(waiting).combine_chunks().columns))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One training text per conversation, with its turns in ascending order.

    Returns ``id_col`` (a whole number), ``formatted`` and ``loss``: for each assistant turn
    the span of its text in ``formatted`` (code points, end exclusive). A null role or text is
    empty; turns with equal numbers are ordered by role and then text, turns without a number
    come last, and repeats stay. Turns without a conversation id form one conversation with a null id.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(role_col).cast("string").alias("role"),
               F.col(text_col).cast("string").alias("text"), F.col(turn_col).alias("turn")]
    ordered = turns.select(*columns).repartition("id").sortWithinPartitions(
        "id", F.asc_nulls_last("turn"), "role", "text")
    return (ordered.select("id", "role", "text")
            .mapInArrow(_format, "id long, formatted string, loss array<struct<start: long, end: long>>")
            .withColumnRenamed("id", id_col))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted conversation: an array of structs with ``role`` and ``text``."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    parts = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - 1 - len(TURN_END)
        plain = F.regexp_replace(F.regexp_replace(unescaped(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n"), r"\\\\", r"\\")
        return F.struct(plain.alias("role"), unescaped(F.substring(part, F.length(role) + 2, size)).alias("text"))

    return F.transform(parts, turn)


def read_answers(formatted: Column | str, loss: Column | str) -> Column:
    """The texts under the loss mask, joined."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(
        formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
