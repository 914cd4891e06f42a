"""Access to the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def zoned_timestamps(df: DataFrame) -> DataFrame:
    """Read wall-clock timestamps stored without a zone as UTC instants (``timestamp``).

    Crawl tables store times as UTC wall-clock values; jobs compare and report
    them as ordinary timestamps.
    """
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: _as_utc(F.col(c)) for c in ntz})


def _as_utc(c):
    """The instant whose UTC wall clock is ``c``, whatever the session time zone."""
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, with stored timestamps as UTC ``timestamp``."""
    return zoned_timestamps(spark.read.parquet(table_path(tables_dir, name)))
