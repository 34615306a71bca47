"""Explicit schemas for all input tables. Schema inference is never used."""

from collections.abc import Mapping

Columns = Mapping[str, str]

PRICE_TYPE = "decimal(10,3)"
PRICE_DIFFERENCE_TYPE = "decimal(11,3)"
PRICE_TOTAL_TYPE = "decimal(38,3)"
SHARE_TYPE = "decimal(14,3)"

# Identifies a landed file by day folder and file name. A greater key means a newer file.
FILE_KEY = {"raw_day": "date", "file_name": "string"}
# Identifies one download of a file. For the same file key, a greater id means a newer fetch.
FETCH_KEY = FILE_KEY | {"fetch_id": "bigint"}

SOURCES = {"id": "bigint", "name": "string", "kind": "string", "base_url": "string"}

PRODUCTS = {
    "id": "bigint",
    "source_id": "bigint",
    "external_id": "string",
    "title": "string",
    "category": "string",
    "url": "string",
    "attrs": "string",
    "first_seen_at": "timestamp",
}

# The two possible schemas of the JSON object in ``products.attrs``.
STATION_ATTRS = {
    "brand": "string",
    "province": "string",
    "municipality": "string",
    "address": "string",
    "lat": "double",
    "lon": "double",
}
BULLETIN_ATTRS = {"country": "string"}

SNAPSHOTS = {
    "id": "bigint",
    "product_id": "bigint",
    "collected_at": "date",
    "price_eur": PRICE_TYPE,
    "price_pre_tax_eur": PRICE_TYPE,
    "is_available": "boolean",
}

RUNS = {
    "id": "bigint",
    "source_id": "bigint",
    "started_at": "timestamp",
    "finished_at": "timestamp",
    "items_ok": "bigint",
    "items_failed": "bigint",
    "status": "string",
}

STATION_RECORDS = {
    **FILE_KEY,
    "pos": "int",
    "landed_at": "timestamp",
    "feed_stamp": "string",
    "station_id": "string",
    "brand": "string",
    "province": "string",
    "municipality": "string",
    "address": "string",
    "lat": "string",
    "lon": "string",
    "price_g95": "string",
    "price_g98": "string",
    "price_diesel": "string",
    "opening_hours": "string",
}

CELL = {
    "sheet": "string",
    "row_no": "int",
    "col_no": "int",
    "text_value": "string",
    "number_value": "double",
    "date_value": "date",
}
BULLETIN_CELLS = {**FILE_KEY, **CELL, "landed_at": "timestamp"}

RAW_FILES = {
    "fetch_id": "bigint",
    **FILE_KEY,
    "landed_at": "timestamp",
    "content": "binary",
}

BULLETIN_PAGES = {
    "page_id": "bigint",
    "fetched_at": "timestamp",
    "url": "string",
    "html": "string",
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
