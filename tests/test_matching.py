"""Tests for brand normalisation, chain matching and site resolution on synthetic stations."""

from forecourt.operators import brands, chains, identity, prices
from tests.support.compare import assert_same_rows, rows
from tests.support.rows import day, make_station_record, make_station_product

LONG_BRAND_NAME = "COMBUSTIBLES HERMANOS VALDERRAMA"


def make_branded_stations(brand_counts: dict) -> list[dict]:
    brand_names = [brand for brand, count in brand_counts.items() for _ in range(count)]
    return [
        make_station_record(str(i), i, brand=brand)
        for i, brand in enumerate(brand_names)
    ]


def test_brand_variants_map_to_most_frequent_spelling(tables_of):
    brand_counts = {
        "ÑANDÚ": 2,
        "Ñandú": 2,
        " nan-du.": 1,
        "NANDUS": 1,
        "": 3,
        "-": 1,
        None: 1,
    }
    records = make_branded_stations(brand_counts)
    tables = tables_of(
        station_records=[
            *records,
            *records[2:4],
            make_station_record(None, 99, brand="Ñandú"),
        ]
    )
    assert_same_rows(
        rows(brands.group_brand_spellings(tables.station_records)),
        [
            ("ÑANDÚ", 2, "NANDU", "ÑANDÚ"),
            ("Ñandú", 2, "NANDU", "ÑANDÚ"),
            (" nan-du.", 1, "NANDU", "ÑANDÚ"),
            ("NANDUS", 1, "NANDUS", "NANDUS"),
            ("", 3, "", ""),
            ("-", 1, "", "-"),
        ],
    )


def test_chain_matching_links_variants_and_excludes_independents(tables_of):
    expected = {
        "PETROMÓN": ("PETROMÓN", "spelling"),
        " petro-mon.": ("PETROMÓN", "spelling"),
        "E.S. PETROMÓN S.A.": ("PETROMÓN", "generic_words"),
        "PETROMN": ("PETROMÓN", "misspelt"),
        "PETORMÓN": ("PETROMÓN", "misspelt"),
        "PTEROMON": ("PETROMÓN", "misspelt"),
        "ETROMON": ("PETROMÓN", "misspelt"),
        "NETROMOP": ("PETROMÓN", "misspelt"),
        LONG_BRAND_NAME: (LONG_BRAND_NAME, "spelling"),
        "OMBUSTIBLES ERMANOS VALDERRAMA": (LONG_BRAND_NAME, "misspelt"),
        "PETROMÓN LAS VEGAS": ("PETROMÓN", "suffixed"),
        "VALCARSA ENERGÍA": ("VALCARSA ENERGÍA", "spelling"),
        "VALCARSA": ("VALCARSA ENERGÍA", "shortened"),
        "PETROMAN": ("PETROMAN", "spelling"),
        "QX": ("QX", "spelling"),
    }
    independents = [
        "QXA",
        "COOP. PETROMIN",
        "ENERGÍA",
        "LA VEGA S.L.",
        "COOP. LA VEGA",
        "LA VEGA",
    ]
    expected |= dict.fromkeys([*independents, "S.A.", ""], (None, "independent"))
    brand_counts = {
        "PETROMÓN": 30,
        "PETROMAN": 20,
        "VALCARSA ENERGÍA": 9,
        "QX": 5,
        "PETROMN": 4,
        "": 6,
    }
    brand_counts[LONG_BRAND_NAME] = 7
    tables = tables_of(
        station_records=make_branded_stations(dict.fromkeys(expected, 1) | brand_counts)
    )
    matched = rows(
        chains.match_chains(tables.station_records), "brand", "chain", "matched_by"
    )
    assert {brand: (chain, rule) for brand, chain, rule in matched} == expected


def test_small_chain_is_matched_with_skewed_brand_counts(tables_of):
    brand_counts = {"VALCARSA": 20, "VALCARSA S.A.": 1, "PETROMON": 12_000}
    records = tables_of(
        station_records=make_branded_stations(brand_counts)
    ).station_records
    assert (
        dict(rows(chains.match_chains(records), "brand", "chain"))["VALCARSA S.A."]
        == "VALCARSA"
    )


def test_reregistered_stations_resolve_to_same_site(tables_of):
    listings = {
        "first": (0, 9, "Calle Río 5", "40,00002"),
        "second": (12, 19, "CALLE RIO, 5", "0"),
        "third": (20, 29, "CALLE RÍO, 5", "40,0001"),
        "abbreviated": (31, 40, "CALE RÍO, 5", "40,0002"),
        "across the road": (35, 40, "AVENIDA DEL SOL, 2", "40,0001"),
        "same road far away": (45, 50, "CALLE RÍO, 5", "40,05"),
        "northbound": (0, 20, "AUTOVÍA KM 3", "41,000"),
        "southbound": (10, 40, "AUTOVÍA KM 3", "41,001"),
    }
    records = [
        make_station_record(
            station_id,
            pos,
            day(offset),
            address=address,
            lat=lat,
            lon="0",
            brand=station_id,
        )
        for pos, (station_id, (*offsets, address, lat)) in enumerate(listings.items())
        for offset in offsets
    ]
    existing_product = make_station_product(
        1, "stored", address="CALLE RÍO, 5", lat=40.0, lon=0.0
    )
    tables = tables_of(station_records=records, products=[existing_product])
    sites = identity.resolve_sites(
        tables.station_records, prices.get_station_products(tables)
    )
    assert_same_rows(
        rows(sites, "station_id", "site_id", "previous_station_id", "evidence"),
        [
            ("stored", "stored", None, None),
            ("first", "stored", "stored", "same_address"),
            ("second", "stored", "first", "same_address"),
            ("third", "stored", "second", "same_address"),
            ("abbreviated", "stored", "third", "same_spot"),
            *(
                (unmatched_id, unmatched_id, None, None)
                for unmatched_id in list(listings)[4:]
            ),
        ],
    )


def test_site_resolution_handles_colocated_stations_and_missing_coordinates(tables_of):
    listings = {
        "north": (0, 9, "AUTOVÍA KM 3", "41,000"),
        "south": (0, 9, "AUTOVÍA KM 3", "41,001"),
        "north again": (10, 20, "AUTOVÍA KM 3", "41,000"),
        "south again": (10, 20, "AUTOVÍA KM 3", None),
        "a": (0, 9, "PLAZA MAYOR", "43"),
        "b": (0, 9, "PLAZA MAYOR", "43"),
        "a again": (10, 20, "PLAZA MAYOR", "43"),
        "b again": (10, 20, "PLAZA MAYOR", "43"),
        "corner": (0, 8, "CALLE RÍO 5", "42"),
        "neighbour": (0, 9, "AVENIDA DEL SOL", "42"),
        "corner again": (10, 20, "CALE RÍO 5", "42"),
        "nowhere": (0, 20, None, None),
    }
    records = [
        make_station_record(station_id, pos, day(offset), address=address, lat=lat)
        for pos, (station_id, (*offsets, address, lat)) in enumerate(listings.items())
        for offset in offsets
    ]
    tables = tables_of(station_records=records)
    sites = identity.resolve_sites(
        tables.station_records, prices.get_station_products(tables)
    )
    expected = {
        station_id: station_id.removesuffix(" again") for station_id in listings
    }
    assert dict(rows(sites, "station_id", "site_id")) == expected
