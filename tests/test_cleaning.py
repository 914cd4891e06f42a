"""Field cleaners: literal cases, the null-token rule, and equivalent SQL over the tables."""

import pytest
from pyspark.sql import functions as F

from estately.functions import cleaning as C
from estately.plans import cleaning as P
from estately.schema import RAW_FIELDS
from oracle import assert_same_rows

NBSP = " "

CASES = {
    "location": [
        ("Лозенец, София", "Лозенец"), ("  Младост 1 ,София, BG", "Младост 1"), ("Център", "Център"),
        (f"{NBSP}Изток{NBSP}, София", "Изток"), (", София", ""), ("\tБояна\n", "Бояна"),
        ("гр. София, Хълма", "гр. София"), (None, None),
    ],
    "price": [
        ("125 000 €", 125000), (f"125{NBSP}000 €", 125000), ("99 999.50 €", 9999950),
        ("100 000 € 195 583 лв.", 100000195583), ("-500", 500), ("По договаряне", None), ("0 €", 0),
        ("1234567890123456789012345", None), ("١٢٣", None), (None, None),
    ],
    "property_type": [
        ("Двустаен апартамент", "Двустаен"), ("  Мезонет", "Мезонет"), (f"Тристаен{NBSP}апартамент", "Тристаен"),
        ("Ателие, Таван", "Ателие,"), ("   ", None), ("", None), (None, None),
    ],
    "size": [
        ("85 кв.м", 85), ("72.5 кв.м", 72), ("1 200 кв.м", 1), ("m2 90", 2), ("няма", None), (None, None),
    ],
    "year_built": [
        ("2008 г.", 2008), ("1980-1989", 1980), ("123456", 1234), ("9999", 9999), ("98 г.", None),
        ("В строеж", None), (None, None),
    ],
    "floor_number": [
        ("Партер", 0), ("партер", None), (" Партер", None), ("Партер от 5", 5), ("3-ти етаж", 3),
        ("-1 етаж", -1), ("ет.-2", -2), ("7 от 12", 7), ("Сутерен", None), (None, None),
    ],
}

RULES = {
    "location": C.location_name, "price": C.price_digits, "property_type": C.first_word,
    "size": C.first_number, "year_built": C.first_year, "floor_number": C.floor_level,
}


@pytest.mark.parametrize("field", sorted(CASES))
def test_field_rules(spark, field):
    rows = CASES[field]
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(rows)], "i int, raw string")
    got = {r["i"]: r["v"] for r in df.select("i", RULES[field]("raw").alias("v")).collect()}
    for i, (raw, want) in enumerate(rows):
        assert got[i] == want, (field, raw, got[i], want)


def test_null_tokens_exact(spark):
    values = [*C.NULL_TOKENS, "-", "none", " NA ", "na", "NA"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(C.null_token("v")).collect()]
    kept = ["-", "none", " NA ", "na"]
    assert got == [None] * len(C.NULL_TOKENS) + kept + [None]


def test_clean_listing_rows_applies_tokens_before_and_after(spark):
    schema = "listing_id bigint, run_id bigint, scraped_at timestamp, " + ", ".join(f"{f} string" for f in RAW_FIELDS)
    # Two made-up raw listing rows.
    rows = [
        (1, 1, None, ", София", "N/A", "NA апартамент", "", " Тухла ", "null", "Партер", "Първи "),
        (2, 1, None, "NA, София", "12 000 €", "  ", "55 кв.м", "NA", "2001 г.", "5 етаж", ""),
    ]
    out = P.clean_listing_rows(spark.createDataFrame(rows, schema)).orderBy("listing_id").collect()
    assert out[0]["location"] is None and out[0]["price"] is None and out[0]["property_type"] is None
    assert out[0]["size"] is None and out[0]["construction_type"] == " Тухла " and out[0]["year_built"] is None
    assert out[0]["floor_number"] == 0 and out[0]["floor_type"] == "Първи "
    assert out[1]["location"] is None and out[1]["price"] == 12000 and out[1]["property_type"] is None
    assert out[1]["construction_type"] is None and out[1]["floor_type"] is None


def test_cleaning_has_no_python_in_plan(spark, small_dir):
    plan = P.clean_listings(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


SQL_QUERIES = [
    ("null_tokens", P.NULL_TOKENS_SQL), ("clean_location", P.CLEAN_LOCATION_SQL), ("clean_price", P.CLEAN_PRICE_SQL),
    ("clean_property_type", P.CLEAN_PROPERTY_TYPE_SQL), ("clean_size", P.CLEAN_SIZE_SQL),
    ("clean_year_built", P.CLEAN_YEAR_BUILT_SQL), ("clean_floor_number", P.CLEAN_FLOOR_NUMBER_SQL),
    ("clean_listings", P.CLEAN_LISTINGS_SQL), ("cleaning_report", P.CLEANING_REPORT_SQL),
    ("dedupe_raw_listings", P.DEDUPE_RAW_LISTINGS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_QUERIES, ids=[n for n, _ in SQL_QUERIES])
def test_against_equivalent_sql(spark, odd_dir, name, sql):
    assert assert_same_rows(getattr(P, name)(spark, odd_dir), odd_dir, sql) > 0


def test_dedupe_copies_sum_to_rows(spark, odd_dir):
    total = P.raw_listings(spark, odd_dir).count()
    copies = P.dedupe_raw_listings(spark, odd_dir).agg(F.sum("copies")).first()[0]
    assert copies == total
