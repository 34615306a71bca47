"""Expressions for building and parsing product keys and titles."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    substring_index,
    when,
)

# Fuel names used in the bulletin, keyed by category.
BULLETIN_FUEL_NAMES = {"g95": "Euro-super 95", "diesel": "Automotive diesel"}


def map_values(key_col: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a column's value in a small static mapping. Unmapped keys return null."""
    cases = (when(key_col == key, lit(value)) for key, value in mapping.items())
    return coalesce(*cases, lit(None))


def build_product_key(owner_col: str) -> Column:
    """Build ``external_id`` as ``<owner>:<category>``, where the owner is a station id or country."""
    return concat(owner_col, lit(":"), "category")


def extract_owner(external_id: Column | str = "external_id") -> Column:
    """Extract the owner from a ``build_product_key`` key, even if the owner contains a colon."""
    return regexp_replace(external_id, r":[^:]*\z", "")


def extract_station_id(external_id: Column | str = "external_id") -> Column:
    """Extract the station id (the text before the first colon) from a product key."""
    return substring_index(external_id, ":", 1)


def build_station_title() -> Column:
    return concat("brand", lit(" — "), "municipality", lit(" ("), "category", lit(")"))


def build_bulletin_title() -> Column:
    return concat(
        "country", lit(" — "), map_values(col("category"), BULLETIN_FUEL_NAMES)
    )
