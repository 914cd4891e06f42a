"""Column names and roles of the listing data."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight raw text fields every listing card carries, in feed order.
RAW_FIELDS = [
    "location", "price", "property_type", "size",
    "construction_type", "year_built", "floor_number", "floor_type",
]

# Fields parsed into whole numbers by cleaning.
NUMBER_FIELDS = ["price", "size", "year_built", "floor_number"]

# Model inputs: four categorical, three numeric, and the target.
CATEGORICAL_INPUTS = ["location", "property_type", "construction_type", "floor_type"]
NUMERIC_INPUTS = ["size", "floor_number", "year_built"]
TARGET = "price"

# Identity of a raw listing sighting.
LISTING_KEY = ["listing_id", "run_id"]

# Field labels as the listing site prints them (Bulgarian), by field.
FIELD_LABELS = {
    "price": "Цена",
    "property_type": "Вид на имота",
    "size": "Квадратура",
    "construction_type": "Вид строителство",
    "year_built": "Година на строителство",
    "floor_number": "Номер на етажа",
    "floor_type": "Етаж",
}

CLEAN_TYPES = {
    "location": T.StringType(), "price": T.LongType(), "property_type": T.StringType(),
    "size": T.LongType(), "construction_type": T.StringType(), "year_built": T.LongType(),
    "floor_number": T.LongType(), "floor_type": T.StringType(),
}
