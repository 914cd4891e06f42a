"""Field cleaners as Column expressions.

Every cleaner maps one raw text column to its typed value, passes NULL through
and never fails: text that does not parse becomes NULL (``try_cast``), so a bad
row cannot stop a job. All of them are built-in expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately.schema import CLEAN_TYPES, RAW_FIELDS

# Cell values a CSV reader treats as missing (the pandas default NA markers),
# matched exactly, case and spaces included.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# One white-space character as Python's str.isspace sees it: Java's \s, every
# Unicode separator (no-break spaces included), the information separators
# 0x1c-0x1f, NEL and the vertical tab.
WHITESPACE = r"[\s\p{Z}\x1c-\x1f\x85\x0b]"
NON_WHITESPACE = r"[^\s\p{Z}\x1c-\x1f\x85\x0b]"

# The ground-floor word, mapped to floor 0 when it is the whole value.
GROUND_FLOOR = "Партер"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str) -> Column:
    """NULL when the value is NULL or exactly one of ``NULL_TOKENS`` (compared as text)."""
    c = _col(c).cast("string")
    return F.when(~c.isin(NULL_TOKENS), c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def location_name(c: Column | str) -> Column:
    """The text before the first comma, stripped (the neighbourhood)."""
    return strip_whitespace(F.substring_index(_col(c), ",", 1))


def price_digits(c: Column | str) -> Column:
    """Every ASCII digit of the value, in order, read as a bigint."""
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("bigint")


def first_word(c: Column | str) -> Column:
    """The first run of non-white-space characters; NULL when there is none."""
    return F.nullif(F.regexp_extract(_col(c), f"{NON_WHITESPACE}+", 0), F.lit(""))


def first_number(c: Column | str) -> Column:
    """The first run of ASCII digits, read as a bigint."""
    return F.regexp_extract(_col(c), "[0-9]+", 0).try_cast("bigint")


def first_year(c: Column | str) -> Column:
    """The first four consecutive ASCII digits, read as a bigint."""
    return F.regexp_extract(_col(c), "[0-9]{4}", 0).try_cast("bigint")


def floor_level(c: Column | str) -> Column:
    """0 for the exact ground-floor word, else the first signed integer."""
    c = _col(c)
    return (F.when(c == GROUND_FLOOR, F.lit(0).cast("bigint"))
            .otherwise(F.regexp_extract(c, "-?[0-9]+", 0).try_cast("bigint")))


FIELD_CLEANERS = {
    "location": location_name,
    "price": price_digits,
    "property_type": first_word,
    "size": first_number,
    "year_built": first_year,
    "floor_number": floor_level,
}


def cleaned_field(field: str, c: Column | str | None = None) -> Column:
    """The clean value of one raw field: null tokens, its cleaner, null tokens again."""
    source = null_token(c if c is not None else field)
    cleaner = FIELD_CLEANERS.get(field)
    value = cleaner(source) if cleaner else source
    if isinstance(CLEAN_TYPES[field], T.StringType):
        value = null_token(value)
    return value


def with_null_tokens(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Replace null tokens by NULL in the given text fields (default: the raw eight)."""
    fields = fields or RAW_FIELDS
    return df.withColumns({f: null_token(f) for f in fields})


def clean_fields(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Clean the listing fields in place; other columns and every row are kept."""
    fields = fields or RAW_FIELDS
    return df.withColumns({f: cleaned_field(f).cast(CLEAN_TYPES[f]) for f in fields})
