"""Builders for small input tables from Python rows. All stations and prices are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt import schemas

DAY = date(2026, 7, 19)
WEEK = date(2026, 7, 13)
NOON = datetime(2026, 7, 19, 12, tzinfo=UTC)
STATION_SOURCE = 1
BULLETIN_SOURCE = 2
OTHER_SOURCE = 3
TAXED = "Prices with taxes"
UNTAXED = "Prices wo taxes"

SOURCES = [
    {
        "id": STATION_SOURCE,
        "name": "fuel_es",
        "kind": "api",
        "base_url": "https://a.example",
    },
    {
        "id": BULLETIN_SOURCE,
        "name": "eu_bulletin",
        "kind": "html",
        "base_url": "https://b.example",
    },
    {
        "id": OTHER_SOURCE,
        "name": "fleet_cards",
        "kind": "api",
        "base_url": "https://c.example",
    },
]
TABLE_COLUMNS = {
    "sources": schemas.SOURCES,
    "products": schemas.PRODUCTS,
    "price_snapshots": schemas.SNAPSHOTS,
    "runs": schemas.RUNS,
    "station_records": schemas.STATION_RECORDS,
    "bulletin_cells": schemas.BULLETIN_CELLS,
    "raw_files": schemas.RAW_FILES,
    "bulletin_pages": schemas.BULLETIN_PAGES,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    schemas.PRICE_TYPE: pa.decimal128(10, 3),
}


def write_tables(output_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except `sources`, which defaults to SOURCES."""
    rows.setdefault("sources", SOURCES)
    for name, columns in TABLE_COLUMNS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def make_product(
    product_id: int, source_id: int, owner: str, category: str, attrs: dict
) -> dict:
    return {
        "id": product_id,
        "source_id": source_id,
        "external_id": f"{owner}:{category}",
        "title": "stored title",
        "category": category,
        "attrs": json.dumps(attrs),
        "first_seen_at": NOON - timedelta(days=100),
    }


def make_station_product(
    product_id: int, station_id: str, category: str = "diesel", **attrs
) -> dict:
    defaults = {
        "brand": "ALFA",
        "province": "NORTE",
        "municipality": "Villa",
        "address": "CALLE 1",
    }
    return make_product(
        product_id, STATION_SOURCE, station_id, category, defaults | attrs
    )


def make_country_product(product_id: int, country: str, category: str = "g95") -> dict:
    return make_product(
        product_id, BULLETIN_SOURCE, country, category, {"country": country}
    )


def make_snapshot(
    product_id: int, collected_at: date, price, pre_tax=None, is_available: bool = True
) -> dict:
    return {
        "id": product_id * 1_000_000 + collected_at.toordinal(),
        "product_id": product_id,
        "collected_at": collected_at,
        "price_eur": Decimal(price),
        "price_pre_tax_eur": None if pre_tax is None else Decimal(pre_tax),
        "is_available": is_available,
    }


def run(
    run_id: int, source_id: int, started_at: datetime, status="ok", seconds=1.0
) -> dict:
    return {
        "id": run_id,
        "source_id": source_id,
        "started_at": started_at,
        "finished_at": (
            None if seconds is None else started_at + timedelta(seconds=seconds)
        ),
        "items_ok": 10,
        "items_failed": 1,
        "status": status,
    }


def make_station_record(
    station_id: str | None, pos: int = 0, raw_day: date = DAY, **overrides
) -> dict:
    return {
        "raw_day": raw_day,
        "file_name": "fuel_es.json.gz",
        "pos": pos,
        "landed_at": NOON,
        "feed_stamp": "01/01/1999 00:00:00",
        "station_id": station_id,
        "brand": "ALFA",
        "province": "NORTE",
        "municipality": "Villa",
        "address": "CALLE 1",
        "lat": "40,5",
        "lon": "-3,5",
        "price_g95": "1,500",
        "price_g98": "",
        "price_diesel": "",
    } | overrides


def make_six_station_records(raw_day: date = DAY) -> list[dict]:
    """Build six station records with 13 prices whose means are easy to check by hand."""
    fields = (
        "brand",
        "province",
        "municipality",
        "price_g95",
        "price_g98",
        "price_diesel",
    )
    stations = {
        "10765": ("CARREFOUR", "ALBACETE", "Albacete", "1,599", "1,779", "1,669"),
        "4375": ("Nº 10.935", "ALBACETE", "Abengibre", "1,489", "", "1,549"),
        "14377": ("P347", "ALBACETE", "Albacete", "", "", "1,539"),
        "13064": ("ARMENTIA", "ARABA/ÁLAVA", "Vitoria-Gasteiz", "1,559", "", ""),
        "3118": ("REPSOL", "MADRID", "Ajalvir", "1,709", "1,829", "1,775"),
        "5313": ("CEPSA", "ALBACETE", "Albacete", "1,669", "1,809", "1,779"),
    }
    return [
        make_station_record(station_id, pos, raw_day, **dict(zip(fields, values)))
        for pos, (station_id, values) in enumerate(stations.items())
    ]


def make_price_sheet(headers: list, *weekly_rows: list) -> list[list]:
    """Build a price sheet grid with a header row, two caption rows, the weekly rows and a footer."""
    return [
        ["Date", *headers],
        [None, "EUR per 1000 l"],
        [],
        *weekly_rows,
        ["Provisional", 1234.5],
    ]


def cells(
    sheets: dict, raw_day: date = DAY, file_name="eu_bulletin_history.xlsx"
) -> list[dict]:
    """Flatten grids keyed by sheet name into one record per non-empty cell."""
    column_by_type = {
        str: "text_value",
        float: "number_value",
        int: "number_value",
        date: "date_value",
    }
    file_metadata = {"raw_day": raw_day, "file_name": file_name, "landed_at": NOON}
    return [
        file_metadata
        | {
            "sheet": name,
            "row_no": row_no,
            "col_no": col_no,
            column_by_type[type(value)]: value,
        }
        for name, grid in sheets.items()
        for row_no, row in enumerate(grid)
        for col_no, value in enumerate(row)
        if value is not None
    ]
