"""CSV feed files stored as text: records, validation and quarantine.

A feed file is one row holding the whole file. Its records are split on the
executors by a small CSV scanner (comma separator, double-quote quoting with
doubled quotes, quoted commas and line breaks, LF or CRLF line ends, a leading
byte-order mark ignored) that also reports, per record, how many fields it
had and whether a line break ended it. The header binds fields by name.

A data record is valid when it has exactly as many fields as the header and
ends with a line break; otherwise it is quarantined as ``truncated`` (a last
record cut off mid-way), ``too_many_fields`` or ``too_few_fields``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from estately.functions.cleaning import NULL_TOKENS
from estately.schema import RAW_FIELDS

BOM = "﻿"
_NULLS = frozenset(NULL_TOKENS)


def scan_records(text: str) -> list[tuple[list[str], bool, str]]:
    """``(fields, ended_by_line_break, raw_text)`` for every record; blank lines are skipped."""
    if text.startswith(BOM):
        text = text[1:]
    records = []
    n = len(text)
    i = 0
    fields: list[str] = []
    field: list[str] = []
    at_start = True
    quoted = False
    begun = False
    start = 0
    while i < n:
        ch = text[i]
        if quoted:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    field.append('"')
                    i += 2
                    continue
                quoted = False
            else:
                field.append(ch)
            i += 1
            continue
        if ch == '"' and at_start:
            quoted, at_start, begun = True, False, True
        elif ch == ",":
            fields.append("".join(field))
            field, at_start, begun = [], True, True
        elif ch == "\n" or text[i:i + 2] == "\r\n":
            end = i
            i += 1 if ch == "\n" else 2
            if begun:
                fields.append("".join(field))
                records.append((fields, True, text[start:end]))
            fields, field, at_start, begun, start = [], [], True, False, i
            continue
        else:
            field.append(ch)
            at_start, begun = False, True
        i += 1
    if begun or quoted:
        fields.append("".join(field))
        records.append((fields, False, text[start:n]))
    return records


def file_records(file_id: int, content: str | None) -> list[dict]:
    """Every data record of one file with its validity and its eight fields by header name."""
    if content is None:
        return []
    records = scan_records(content)
    if not records:
        return []
    header = records[0][0]
    expected = len(header)
    where = {}
    for i, name in enumerate(header):
        where.setdefault(name, i)
    out = []
    for number, (fields, ended, raw) in enumerate(records[1:], start=1):
        count = len(fields)
        if not ended:
            reason = "truncated"
        elif count > expected:
            reason = "too_many_fields"
        elif count < expected:
            reason = "too_few_fields"
        else:
            reason = None
        row = {"file_id": file_id, "record_no": number, "field_count": count, "expected": expected,
               "reason": reason, "raw_text": raw}
        for f in RAW_FIELDS:
            j = where.get(f)
            v = fields[j] if (reason is None and j is not None and j < count) else None
            row[f] = None if v is None or v in _NULLS else v
        out.append(row)
    return out


RECORD_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("record_no", T.IntegerType()),
    T.StructField("field_count", T.IntegerType()), T.StructField("expected", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("raw_text", T.StringType()),
    *[T.StructField(f, T.StringType()) for f in RAW_FIELDS],
])

_ARROW = pa.schema([
    pa.field("file_id", pa.int64()), pa.field("record_no", pa.int32()), pa.field("field_count", pa.int32()),
    pa.field("expected", pa.int32()), pa.field("reason", pa.string()), pa.field("raw_text", pa.string()),
    *[pa.field(f, pa.string()) for f in RAW_FIELDS],
])


def _scan_batches(batches):
    for batch in batches:
        rows = []
        for fid, content in zip(batch.column("file_id").to_pylist(), batch.column("content").to_pylist()):
            rows.extend(file_records(fid, content))
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def feed_records(feed_files: DataFrame) -> DataFrame:
    """One row per data record of every file, valid (``reason`` NULL) or not."""
    return feed_files.select("file_id", "content").mapInArrow(_scan_batches, RECORD_SCHEMA)
