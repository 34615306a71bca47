"""Synthetic edge-case tables with nulls, duplicates, ties, gaps, orphan records and skewed keys."""

from datetime import date, timedelta
from random import Random

from tests.support import rows
from tests.support.rows import NOON, TAXED, UNTAXED, WEEK, day

BRANDS = ["ALFA"] * 5 + ["alfa ", "BETA", "Ñandú", "", None]
PROVINCES = ["NORTE"] * 4 + ["SUR", "Sur", "", None]
PRICES = ["1.500"] * 3 + [
    "1.501",
    "1.479",
    "1.455",
    "1.430",
    "1.545",
    "0",
    "-1.250",
    "15.010",
]
PRE_TAX_PRICES = [None, "0.9", "2"]
PRICE_TEXTS = ["1,500", "1,545", "1,455", "1,501", ""] * 5 + [
    *(
        "1,4785",
        "-1,4785",
        "1.5",
        "\t1,5\xa0",
        " ",
        None,
        "0",
        "+,5",
        "15e-1",
        "9999999,999",
    ),
    *("9999999,9995", "1e9", "NaN", "1_5", "1.612,9", "١,٥"),
]
# Coordinates cover a town, both sides of the antimeridian, the North Pole, and invalid values.
CLUSTER_CENTRES = [(40.4, -3.7)] * 6 + [
    (-16.8, 179.99),
    (-16.8, -179.99),
    (89.99, 10.0),
    (89.99, -170.0),
]
INVALID_COORDINATES = [(0, 0), (None, -3.7), (40400.0, -3.7)]


def _generate_stored_tables(rng: Random) -> dict[str, list[dict]]:
    products = []
    for index in range(45):
        lat, lon = rng.choice(CLUSTER_CENTRES)
        if index % 3:
            lat = lat - rng.uniform(0, 0.07)
            lon = lon + rng.uniform(-0.009, 0.009)
        lat, lon = (
            INVALID_COORDINATES[index]
            if index < len(INVALID_COORDINATES)
            else (lat, lon)
        )
        station_id = f"7:{index}" if index % 11 == 0 else str(index)
        for fuel in rng.sample(["g95", "g98", "diesel"], rng.randint(2, 3)):
            attrs = {"brand": rng.choice(BRANDS), "province": rng.choice(PROVINCES)}
            attrs |= {
                "municipality": rng.choice(["Villa", None]),
                "lat": lat,
                "lon": lon,
            }
            products.append(
                rows.make_station_product(len(products) + 1, station_id, fuel, **attrs)
            )
    days = [
        day(offset)
        for offset in (*range(-40, -33), *range(-22, 0))
        if offset not in (-9, -8)
    ]
    snapshots = [
        rows.make_snapshot(
            product["id"],
            snapshot_date,
            rng.choice(PRICES),
            rng.choice([None] * 9 + ["0.9"]),
        )
        | {"is_available": rng.random() < 0.9}
        for product in products[2:]
        for snapshot_date in days
        if rng.random() < 0.85
    ]
    weeks = [
        WEEK - timedelta(days=days_ago)
        for days_ago in (0, 4, 7, 14, 28, 360, 364, 369, 1096, 1097)
    ]
    for country in ("ES", "FR", "PT", "IT", "DE", "EU", "PL"):
        for fuel in ("g95", "diesel"):
            products.append(rows.make_country_product(len(products) + 1, country, fuel))
            snapshots += [
                rows.make_snapshot(
                    len(products),
                    snapshot_date,
                    rng.choice(PRICES),
                    rng.choice(PRE_TAX_PRICES),
                )
                for snapshot_date in weeks
                if rng.random() < 0.85
            ]
    for source_id in (rows.OTHER_SOURCE, 99):
        products.append(
            rows.make_product(
                len(products) + 1, source_id, "5", "g95", {"country": "ES"}
            )
        )
        snapshots.append(rows.make_snapshot(len(products), day(30), "9.999"))
    products[0]["url"] = "𝒖" * 501
    snapshots += [
        rows.make_snapshot(len(products) + id_offset, day(-1), "7")
        for id_offset in range(1, 5000)
    ]
    return {"products": products, "price_snapshots": snapshots}


def _generate_runs(rng: Random) -> list[dict]:
    return [
        rows.run(
            run_id,
            rng.choice([1, 1, 1, 2, 99]),
            NOON
            + timedelta(
                days=rng.choice([-12, -7, -6, 0]), minutes=15 * rng.randint(0, 70)
            ),
            rng.choice(["ok", "failed", "failed", "failed", "running"]),
            rng.choice([None, 2.5, rng.uniform(-1, 4)]),
        )
        for run_id in rng.sample(range(1, 2_000_000), 300)
    ]


def _generate_station_records(rng: Random) -> list[dict]:
    records = []
    for offset in (-3, -2, -1, 0, 2, 3, 12, 13, 14):
        for file_name in ("fuel_es.json.gz", "fuel_es_b.json.gz"):
            landed_at = NOON + timedelta(days=offset, hours=rng.choice([0, 0, 13, 400]))
            for pos in range(30):
                fields = {
                    f"price_{f}": rng.choice(PRICE_TEXTS)
                    for f in ("g95", "g98", "diesel")
                }
                fields |= {
                    "brand": rng.choice(BRANDS),
                    "province": rng.choice(PROVINCES),
                }
                fields["lat"] = rng.choice(
                    ["40,5"] * 12 + ["40.50", "", "9999", "norte", None]
                )
                station_id = rng.choice(
                    ["5"] * 8 + [*map(str, range(36, 52)), "7:99", "", None]
                )
                file_metadata = {"file_name": file_name, "landed_at": landed_at}
                records.append(
                    rows.make_station_record(
                        station_id, pos, day(offset), **file_metadata, **fields
                    )
                )
    return records + rng.choices(records, k=60) + [records[7]] * 200


def _generate_bulletin_cells(rng: Random) -> list[dict]:
    headers = [
        *(
            f"{c}_price_wo_tax_{f}"
            for c in ("ES", "EU", "LU")
            for f in ("euro95", "diesel")
        ),
        *(
            "ES_price_with_tax_euro95",
            "EUR_price_with_tax_diesel",
            "FR_price_with_tax_diesel\n",
        ),
    ]
    values = [1542.5, 1543.5, 1500.0, 1500.0, 0.0, -2.5, 1e10, 1e300, "1500", None]
    weeks = [WEEK, WEEK, date(2026, 7, 22), date(2005, 1, 3), "13/07/2026"]
    cells = []
    for index in range(6):
        sheets = {
            name: rows.make_price_sheet(
                rng.sample(headers, len(headers)),
                *([week, *rng.choices(values, k=len(headers))] for week in weeks),
            )
            for name in (TAXED, UNTAXED, "Other prices")
        }
        workbook = rows.cells(
            sheets, day(index // 2), f"eu_bulletin_history{index % 2}.xlsx"
        )
        landed_at = NOON + timedelta(days=rng.randint(0, 30))
        cells += [cell | {"landed_at": landed_at} for cell in workbook]
    return cells + rng.choices(cells, k=300)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    file_names = [
        "fuel_es.json.gz",
        "fuel_es 2%.json.gz",
        "eu_bulletin_history.xlsx",
        "FUEL_ES.json.gz",
    ]
    fetches = [
        {
            "fetch_id": fetch_id,
            "raw_day": day(rng.choice([0, 1, 4])),
            "file_name": rng.choice(file_names),
            "landed_at": NOON,
            "content": rng.randbytes(rng.choice([0, 5, 50])),
        }
        for fetch_id in range(25)
    ]
    fetches.append(
        fetches[0] | {"fetch_id": 99, "raw_day": day(6), "file_name": "notes.txt"}
    )
    return _generate_stored_tables(rng) | {
        "runs": _generate_runs(rng),
        "station_records": _generate_station_records(rng),
        "bulletin_cells": _generate_bulletin_cells(rng),
        "raw_files": fetches,
    }
