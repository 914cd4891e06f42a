"""CSV feeds of listing rows: write with a header, read back by header name.

Spark's CSV defaults would lose data here: they trim white space on write,
escape quotes with a backslash and split quoted line breaks into records. The
writer below keeps white space and doubles quotes; the reader parses quoted
line breaks and binds columns by their header names, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.functions.cleaning import null_token

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def write_listings_csv(df: DataFrame, path: str) -> None:
    """Write rows as UTF-8 CSV with a header, replacing whatever the folder held."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder as strings, selecting ``columns`` by header name.

    A column the header lacks comes back as NULL. Empty cells, quoted or not,
    come back as NULL.
    """
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    present = set(raw.columns)
    out = []
    for c in columns:
        if c in present:
            v = F.col(f"`{c}`")
            out.append(F.when(v != "", v).alias(c))
        else:
            out.append(F.lit(None).cast("string").alias(c))
    return raw.select(*out)


def read_typed_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read a CSV folder into declared types, bound by header name.

    Text that is a missing-value marker becomes NULL, and a number that does
    not parse becomes NULL rather than failing the job.
    """
    strings = read_csv_strings(spark, path, list(types))
    cols = []
    for c, t in types.items():
        v = null_token(c)
        cols.append((v if t == "string" else v.try_cast(t)).alias(c))
    return strings.select(*cols)
