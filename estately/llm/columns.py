"""Add a column that Python makes from another column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows whose values are Python objects at the same time.
ROWS = 2_000


def with_made_column(df: DataFrame, source: str, out: str, kind: str,
                     start: Callable[[], Callable[[pa.Array], Iterable]]) -> DataFrame:
    """``df`` with a column ``out`` of Spark type ``kind``, made from column ``source``.

    ``start()`` runs once per task and returns the function from a batch of source values to
    as many new values. All rows and columns stay; a column already named ``out`` is replaced.
    """
    names = [f"c{i}" for i in range(len(df.columns))]
    plain = df.toDF(*names)
    kept = [(n, c) for n, c in zip(names, df.columns) if c != out]
    fields = [f"{n} {t}" for n, t in plain.dtypes if n in dict(kept)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = start()
        types = {"binary": pa.binary(), "double": pa.float64(), "long": pa.int64(), "string": pa.string()}
        parts = (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))
        for batch in parts:
            made = pa.array(values(batch.column(len(kept))), types[kind])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], [*batch.schema.names[:-1], "made"])

    wanted = plain.select(*(n for n, _ in kept), F.col(names[df.columns.index(source)]).alias("source"))
    return (wanted.mapInArrow(run, ", ".join([*fields, f"made {kind}"]))
            .select(*(F.col(n).alias(c) for n, c in kept), F.col("made").alias(out)))
