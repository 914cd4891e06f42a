"""Differential test: Spark cleaners against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from estately.functions import cleaning as C

ALPHABET = st.sampled_from(list("0123456789 -.,\t\n  аПартерг€лвNAn/") + ["Партер", "١", " "])
TEXT = st.lists(ALPHABET, max_size=12).map("".join)

BIGINT_MAX = 2 ** 63 - 1


def _int(digits: str):
    if not digits:
        return None
    v = int(digits)
    return v if -BIGINT_MAX - 1 <= v <= BIGINT_MAX else None


def py_location(s):
    return s.split(",")[0].strip()


def py_price(s):
    return _int(re.sub(r"[^0-9]", "", s))


def py_first_word(s):
    parts = s.split()
    return parts[0] if parts else None


def py_first_number(s):
    m = re.search(r"[0-9]+", s)
    return _int(m.group(0)) if m else None


def py_first_year(s):
    m = re.search(r"[0-9]{4}", s)
    return _int(m.group(0)) if m else None


def py_floor(s):
    if s == "Партер":
        return 0
    m = re.search(r"-?[0-9]+", s)
    return _int(m.group(0)) if m else None


PAIRS = [
    (C.location_name, py_location), (C.price_digits, py_price), (C.first_word, py_first_word),
    (C.first_number, py_first_number), (C.first_year, py_first_year), (C.floor_level, py_floor),
]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_cleaners_agree_with_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    cols = [rule("v").alias(f"c{j}") for j, (rule, _) in enumerate(PAIRS)]
    rows = {r["i"]: r for r in df.select("i", *cols).collect()}
    for i, v in enumerate(values):
        for j, (_, py) in enumerate(PAIRS):
            assert rows[i][f"c{j}"] == py(v), (repr(v), j, rows[i][f"c{j}"], py(v))
