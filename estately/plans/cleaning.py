"""Cleaning jobs over the raw listing table.

Each function takes the session and the folder holding the tables and returns a
lazy DataFrame. All cleaning is one projection over the scan: no shuffle, no
Python, and Catalyst prunes the columns a report does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estately.functions.cleaning import (
    NULL_TOKENS, WHITESPACE, clean_fields, cleaned_field, first_number, first_word, first_year,
    floor_level, location_name, null_token, price_digits, strip_whitespace, with_null_tokens,
)
from estately.schema import CATEGORICAL_INPUTS, NUMBER_FIELDS, RAW_FIELDS
from estately.sources.tables import read_table

RAW_COLUMNS = ["listing_id", "run_id", "scraped_at", *RAW_FIELDS]


def raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_listings").select(*RAW_COLUMNS)


def clean_listing_rows(raw: DataFrame) -> DataFrame:
    """The typed clean table: null tokens, the six field cleaners, null tokens again."""
    return clean_fields(raw, RAW_FIELDS)


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listings with every missing-value marker in the eight fields set to NULL."""
    return with_null_tokens(raw_listings(spark, tables_dir), RAW_FIELDS)


def _one_field(spark: SparkSession, tables_dir: str, field: str, rule) -> DataFrame:
    raw = read_table(spark, tables_dir, "raw_listings")
    return raw.select("listing_id", "run_id", rule(field).alias(field))


def clean_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbourhood name: the raw location before its first comma, stripped."""
    return _one_field(spark, tables_dir, "location", location_name)


def clean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking price: all ASCII digits of the raw text as one whole number."""
    return _one_field(spark, tables_dir, "price", price_digits)


def clean_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property type: the first white-space-delimited word."""
    return _one_field(spark, tables_dir, "property_type", first_word)


def clean_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor area: the first run of digits."""
    return _one_field(spark, tables_dir, "size", first_number)


def clean_year_built(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Construction year: the first four consecutive digits."""
    return _one_field(spark, tables_dir, "year_built", first_year)


def clean_floor_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor number: the ground-floor word is 0, else the first signed integer."""
    return _one_field(spark, tables_dir, "floor_number", floor_level)


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw listing row as a typed clean row; no row dropped or merged."""
    return clean_listing_rows(raw_listings(spark, tables_dir))


def category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories written in several ways, and for each spelling the one to use."""
    return spellings(clean_listings(spark, tables_dir), CATEGORICAL_INPUTS)


def plain_spelling(value: Column | str) -> Column:
    """What all spellings of one category have in common: lower case, single spaces, none around."""
    return F.lower(F.regexp_replace(strip_whitespace(value), f"{WHITESPACE}+", " "))


def spellings(clean: DataFrame, cols: list[str]) -> DataFrame:
    """Every value of each column with its rows, its category's most frequent spelling and number of spellings.

    Two values are one category if only case and white space tell them apart; any Unicode white
    space counts. Of equally frequent spellings the first by code point is preferred.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    values = (clean.select(F.inline(pairs)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    values = values.withColumn("plain", plain_spelling("value"))
    categories = values.groupBy("column_name", "plain").agg(
        F.min(F.struct(-F.col("rows"), "value"))["value"].alias("preferred"), F.count(F.lit(1)).alias("spellings"))
    return values.join(categories, ["column_name", "plain"]).select("column_name", "value", "preferred", "rows", "spellings")


def cleaning_report_of(raw: DataFrame) -> DataFrame:
    """Per field: all rows, values present, values left after cleaning, and failures.

    One aggregation pass computes all 25 counts (partial aggregation on every
    partition, a single-row final merge), then the counts are laid out one row
    per field.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in RAW_FIELDS:
        aggs.append(F.count(null_token(f)).alias(f"present_{f}"))
        aggs.append(F.count(cleaned_field(f)).alias(f"clean_{f}"))
    totals = raw.agg(*aggs)
    per_field = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("rows"), F.col(f"present_{f}").alias("present"),
                 F.col(f"clean_{f}").alias("clean_non_null"))
        for f in RAW_FIELDS
    ])
    return (totals.select(F.inline(per_field))
            .withColumn("failed", F.col("present") - F.col("clean_non_null")))


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw values each field has and how many of them fail to parse."""
    return cleaning_report_of(read_table(spark, tables_dir, "raw_listings"))


def number_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How adverts write their numbers, and what cleaning makes of each format."""
    return formats_of(raw_listings(spark, tables_dir), NUMBER_FIELDS)


def formats_of(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Per field and format: its values, those that cleaning can't read, the range it reads, and an example.

    A format is the raw text with a 9 for every run of digits, so ``125 000 €`` is ``9 9 €``. A wide
    range or a value far off shows a format that is read, but wrongly.
    """
    values = F.array(*[F.struct(F.lit(f).alias("column_name"), null_token(f).alias("raw"), cleaned_field(f).alias("clean"))
                       for f in fields])
    present = raw.select(F.inline(values)).where(F.col("raw").isNotNull())
    return present.groupBy("column_name", F.regexp_replace("raw", "[0-9]+", "9").alias("format")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("clean").isNull(), True)).alias("unread"),
        F.min("clean").alias("min_value"), F.max("clean").alias("max_value"), F.min("raw").alias("example"))


def dedupe_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with its number of copies.

    A hash aggregate on all columns: copies of a hot row collapse in the
    map-side partial aggregate, so no task ever holds more than one entry per
    distinct row it saw.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def dedupe_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated raw rows merged into one, with how many copies there were."""
    return dedupe_rows(raw_listings(spark, tables_dir))


# Equivalent SQL (DuckDB) for the cleaning jobs, over views named like the tables.

SQL_WHITESPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}\x{0b}]"
SQL_NON_WHITESPACE = r"[^\s\p{Z}\x{1c}-\x{1f}\x{85}\x{0b}]"
SQL_NULL_TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _sql_token(expr: str) -> str:
    return f"CASE WHEN {expr} IN ({SQL_NULL_TOKEN_LIST}) THEN NULL ELSE {expr} END"


def _sql_rule(field: str, expr: str) -> str:
    if field == "location":
        return f"regexp_replace(split_part({expr}, ',', 1), '^{SQL_WHITESPACE}+|{SQL_WHITESPACE}+$', '', 'g')"
    if field == "price":
        return f"TRY_CAST(regexp_replace({expr}, '[^0-9]', '', 'g') AS BIGINT)"
    if field == "property_type":
        return f"nullif(regexp_extract({expr}, '{SQL_NON_WHITESPACE}+'), '')"
    if field == "size":
        return f"TRY_CAST(regexp_extract({expr}, '[0-9]+') AS BIGINT)"
    if field == "year_built":
        return f"TRY_CAST(regexp_extract({expr}, '[0-9]{{4}}') AS BIGINT)"
    if field == "floor_number":
        return (f"CASE WHEN {expr} = 'Партер' THEN CAST(0 AS BIGINT) "
                f"ELSE TRY_CAST(regexp_extract({expr}, '-?[0-9]+') AS BIGINT) END")
    return expr


def sql_clean_expr(field: str) -> str:
    """DuckDB expression for one field cleaned as the clean table has it."""
    value = _sql_rule(field, _sql_token(field))
    if field in ("location", "property_type", "construction_type", "floor_type"):
        value = _sql_token(f"({value})")
    return value


NULL_TOKENS_SQL = (
    "SELECT listing_id, run_id, scraped_at, "
    + ", ".join(f"{_sql_token(f)} AS {f}" for f in RAW_FIELDS)
    + " FROM raw_listings"
)

CLEAN_LOCATION_SQL = f"SELECT listing_id, run_id, {_sql_rule('location', 'location')} AS location FROM raw_listings"
CLEAN_PRICE_SQL = f"SELECT listing_id, run_id, {_sql_rule('price', 'price')} AS price FROM raw_listings"
CLEAN_PROPERTY_TYPE_SQL = (
    f"SELECT listing_id, run_id, {_sql_rule('property_type', 'property_type')} AS property_type FROM raw_listings")
CLEAN_SIZE_SQL = f"SELECT listing_id, run_id, {_sql_rule('size', 'size')} AS size FROM raw_listings"
CLEAN_YEAR_BUILT_SQL = (
    f"SELECT listing_id, run_id, {_sql_rule('year_built', 'year_built')} AS year_built FROM raw_listings")
CLEAN_FLOOR_NUMBER_SQL = (
    f"SELECT listing_id, run_id, {_sql_rule('floor_number', 'floor_number')} AS floor_number FROM raw_listings")

CLEAN_LISTINGS_SELECT = (
    "SELECT listing_id, run_id, scraped_at, "
    + ", ".join(f"{sql_clean_expr(f)} AS {f}" for f in RAW_FIELDS)
)
CLEAN_LISTINGS_SQL = CLEAN_LISTINGS_SELECT + " FROM raw_listings"

CLEANING_REPORT_SQL = (
    "WITH c AS (SELECT "
    + ", ".join(f"{_sql_token(f)} AS p_{f}, {sql_clean_expr(f)} AS c_{f}" for f in RAW_FIELDS)
    + " FROM raw_listings) "
    + " UNION ALL ".join(
        f"SELECT '{f}' AS field, count(*) AS rows, count(p_{f}) AS present, count(c_{f}) AS clean_non_null, "
        f"count(p_{f}) - count(c_{f}) AS failed FROM c"
        for f in RAW_FIELDS)
)

DEDUPE_RAW_LISTINGS_SQL = (
    "SELECT listing_id, run_id, scraped_at, " + ", ".join(RAW_FIELDS)
    + ", count(*) AS copies FROM raw_listings GROUP BY ALL"
)

_SPACE_SQL = "[\\s\\p{Z}\\x{1c}-\\x{1f}\\x{85}\\x{0b}]+"

CATEGORY_SPELLINGS_SQL = (
    "WITH clean AS (" + CLEAN_LISTINGS_SQL + "), v AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM clean WHERE {c} IS NOT NULL" for c in CATEGORICAL_INPUTS)
    + "), n AS (SELECT column_name, value, count(*) AS rows, lower(trim(regexp_replace(value, '" + _SPACE_SQL
    + "', ' ', 'g'))) AS plain FROM v GROUP BY ALL)"
    " SELECT column_name, value, first_value(value) OVER (PARTITION BY column_name, plain"
    " ORDER BY rows DESC, value COLLATE \"C\" ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS preferred,"
    " rows, count(*) OVER (PARTITION BY column_name, plain) AS spellings FROM n")

NUMBER_FORMATS_SQL = (
    "WITH v AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS column_name, {_sql_token(f)} AS raw, {sql_clean_expr(f)} AS clean FROM raw_listings" for f in NUMBER_FIELDS)
    + ") SELECT column_name, regexp_replace(raw, '[0-9]+', '9', 'g') AS format, count(*) AS rows,"
    " count(*) - count(clean) AS unread, min(clean) AS min_value, max(clean) AS max_value, min(raw) AS example"
    " FROM v WHERE raw IS NOT NULL GROUP BY ALL")
