"""Tests for upserting station records and workbook cells into the price store."""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit, year

from forecourt.feeds import FEEDS
from forecourt.jobs import load, migrate
from forecourt.operators import prices
from forecourt.operators.constraints import audit_constraints
from forecourt.operators.merge import fill_missing_ids, assign_increasing_ids
from forecourt.plans import loading
from forecourt.sources.store import PriceStore
from tests.support import rows as build
from tests.support.compare import assert_same_rows, rows, query_rows
from tests.support.rows import (
    DAY,
    NOON,
    TAXED,
    UNTAXED,
    WEEK,
    day,
    make_station_record,
    make_price_sheet,
    make_six_station_records,
)


def read_stored_prices(store: PriceStore) -> dict:
    prices_df = prices.get_prices_by_natural_key(store.tables())
    price_rows = rows(
        prices_df, "external_id", "collected_at", "price_eur", "price_pre_tax_eur"
    )
    by_key = {
        (key, price_date): (price, pre_tax)
        for key, price_date, price, pre_tax in price_rows
    }
    assert len(by_key) == len(price_rows)
    return by_key


def list_data_files(store: PriceStore) -> set[Path]:
    table_paths = (Path(str(table.path)) for table in (store.products, store.snapshots))
    return {file for path in table_paths for file in path.glob("source_id=*/**/part-*")}


def test_station_load_is_idempotent_and_upserts_incrementally(store, tables_of):
    def load_records(records):
        load.load_station_records(
            store, tables_of(station_records=records).station_records, NOON
        )
        return read_stored_prices(store)

    initial_prices = load_records(make_six_station_records())
    files, products = list_data_files(store), rows(
        store.products.read(), "external_id", "id"
    )
    assert len(initial_prices) == len(products) == 13
    assert initial_prices["4375:g95", DAY] == (Decimal("1.489"), None)
    assert ("4375:g98", DAY) not in initial_prices

    assert load_records(make_six_station_records()) == initial_prices
    assert list_data_files(store) == files, "a repeated load writes nothing"

    assert len(load_records(make_six_station_records(day(1)))) == 26
    assert not any("period=" in str(file) for file in files - list_data_files(store))

    files = list_data_files(store)
    corrected = load_records([make_station_record("4375", price_g95="1,999")])
    assert {file.parent.name for file in files ^ list_data_files(store)} == {
        f"period={DAY}"
    }
    assert len(corrected) == 26
    assert corrected["4375:g95", DAY] == (Decimal("1.999"), None)
    assert corrected["4375:diesel", DAY] == (Decimal("1.549"), None)
    assert_same_rows(rows(store.products.read(), "external_id", "id"), products)
    assert rows(audit_constraints(store.tables()).filter("n_violations > 0")) == []


def test_late_arriving_file_does_not_overwrite_newer_data(store, tables_of):
    newer = [
        make_station_record(
            "1", brand="NEW", file_name="fuel_es_b.json.gz", price_g95="1,600"
        )
    ]
    older = [
        make_station_record("1", brand="OLD", price_g95="1,400", price_diesel="1,300")
    ]
    for records, loaded_at in ((newer, NOON), (older, NOON + timedelta(days=1))):
        tables = tables_of(station_records=records)
        load.load_station_records(store, tables.station_records, loaded_at)

    assert read_stored_prices(store)["1:g95", DAY][0] == Decimal("1.600")
    assert_same_rows(
        rows(prices.get_station_products(store.tables()), "title", "first_seen_at"),
        [
            ("NEW — Villa (g95)", NOON),
            ("OLD — Villa (diesel)", NOON + timedelta(days=1)),
        ],
    )


@pytest.mark.parametrize("stop_after", [load.LoadStep.REJECTS, load.LoadStep.PRODUCTS])
def test_rerun_completes_interrupted_load(spark, store, tables_of, stop_after):
    tables = tables_of(
        products=[build.make_station_product(1, "1", "g95")],
        price_snapshots=[
            build.make_snapshot(1, day(-1), "1.1"),
            build.make_snapshot(1, DAY, "1.2", "0.7"),
        ],
        station_records=[
            make_station_record("1"),
            make_station_record("2", 1, day(20)),
            *[make_station_record("3", 2, lat="norte")] * 2,
        ],
    )
    migrate.import_tables(store, tables)
    load.load_station_records(store, tables.station_records, NOON, stop_after)
    assigned_ids = set(rows(store.products.read(), "external_id", "id"))
    assert store.snapshots.read().count() == 2

    reopened_store = PriceStore(spark, store.root)
    load.load_station_records(reopened_store, tables.station_records, NOON)
    assert read_stored_prices(reopened_store) == {
        ("1:g95", day(-1)): (Decimal("1.1"), None),
        ("1:g95", DAY): (Decimal("1.5"), None),
        ("2:g95", day(20)): (Decimal("1.5"), None),
    }
    assert assigned_ids <= set(
        rows(reopened_store.products.read(), "external_id", "id")
    )
    assert rows(reopened_store.rejected_records.read(), "station_id", "lat") == [
        ("3", "norte")
    ]


def test_resumed_load_handles_undated_duplicate_and_invalid_records(
    spark, store, tables_of
):
    # Synthetic records: an update, an insert for an existing date, a new date, and malformed rows.
    valid_records = [
        make_station_record("1"),
        make_station_record("2", 0, day(-1)),
        make_station_record("1", 0, day(1)),
        make_station_record("1", 0, None),
    ]
    invalid_records = [
        make_station_record(None, 1),
        make_station_record("3", 0, day(2), lat="norte"),
    ]
    tables = tables_of(
        products=[build.make_station_product(1, "1", "g95")],
        price_snapshots=[
            build.make_snapshot(1, day(-1), "1.1"),
            build.make_snapshot(1, DAY, "1.2"),
        ],
        station_records=[*valid_records, *invalid_records] * 2,
    )
    migrate.import_tables(store, tables)
    load.load_station_records(
        store, tables.station_records, NOON, load.LoadStep.CORRECTED_PRICES
    )
    corrected = {
        ("1:g95", day(-1)): (Decimal("1.1"), None),
        ("1:g95", DAY): (Decimal("1.5"), None),
    }
    assert read_stored_prices(store) == corrected

    inserted_keys = [("2:g95", day(-1)), ("1:g95", day(1)), ("1:g95", None)]
    for records in (tables.station_records, tables_of().station_records):
        load.load_station_records(PriceStore(spark, store.root), records, NOON)
        assert read_stored_prices(store) == corrected | dict.fromkeys(
            inserted_keys, (Decimal("1.5"), None)
        )
    rejected = rows(store.rejected_records.read(), *invalid_records[0])
    assert_same_rows(rejected, [tuple(record.values()) for record in invalid_records])


def test_loads_date_beyond_year_9999(store, tables_of):
    records = tables_of(station_records=[make_station_record("1")]).station_records
    load.load_station_records(
        store, records.withColumn("raw_day", expr("DATE '20260'")), NOON
    )
    assert rows(store.snapshots.read().select(year("collected_at"))) == [(20260,)]


def test_new_product_ids_do_not_collide_with_orphaned_snapshots(store, tables_of):
    orphans = [
        build.make_snapshot(product_id, day(-1), "9") for product_id in range(1, 10_000)
    ]
    tables = tables_of(
        price_snapshots=orphans, station_records=[make_station_record("1")]
    )
    migrate.import_tables(store, tables)
    load.load_station_records(store, tables.station_records, NOON)
    assert list(read_stored_prices(store)) == [("1:g95", DAY)]


def test_snapshot_ids_are_unique_with_large_product_ids(store, tables_of):
    products = [
        build.make_station_product(5, "1", "g95"),
        build.make_station_product(5 + 2**42, "2", "g95"),
    ]
    existing_snapshots = [build.make_snapshot(5, day(-1), "1")]
    migrate.import_tables(
        store, tables_of(products=products, price_snapshots=existing_snapshots)
    )
    for raw_day in (DAY, day(1)):
        tables = tables_of(
            station_records=[
                make_station_record("1", 0, raw_day),
                make_station_record("2", 1, raw_day),
            ]
        )
        load.load_station_records(store, tables.station_records, NOON)
    assert len(set(rows(store.snapshots.read(), "id"))) == 5


def test_bulletin_load_and_revision(store, tables_of):
    def load_workbook(sheets, raw_day):
        cells = tables_of(bulletin_cells=build.cells(sheets, raw_day)).bulletin_cells
        load.load_bulletin_cells(store, cells, NOON)
        return read_stored_prices(store)

    taxed = make_price_sheet(
        ["ES_price_with_tax_euro95", "EU_price_with_tax_euro95"], [WEEK, 1542.5, 1851.0]
    )
    untaxed = make_price_sheet(
        ["LU_price_wo_tax_diesel", "ES_price_wo_tax_euro95"], [WEEK, 800.0, 951.2]
    )
    assert load_workbook({TAXED: taxed, UNTAXED: untaxed}, DAY) == {
        ("ES:g95", WEEK): (Decimal("1.542"), Decimal("0.951")),
        ("EU:g95", WEEK): (Decimal("1.851"), None),
    }
    attrs = dict(rows(store.products.read(), "title", "attrs"))
    assert json.loads(attrs["LU — Automotive diesel"]) == {"country": "LU"}
    assert rows(store.workbook_counters.read(), "items_ok", "items_failed") == [(2, 1)]

    assert load_workbook(
        {TAXED: make_price_sheet(["ES_price_with_tax_euro95"], [WEEK, 1550.0])}, day(7)
    ) == {
        ("ES:g95", WEEK): (Decimal("1.550"), None),
        ("EU:g95", WEEK): (Decimal("1.851"), None),
    }


def test_bulletin_load_counts_workbooks_with_malformed_cells_or_no_prices(
    store, tables_of
):
    # Synthetic workbooks: one with duplicate and malformed cells, and two with no prices.
    taxed = make_price_sheet(
        ["ES_price_with_tax_euro95", "EUR_price_with_tax_euro95"], [WEEK, 1500.0, 9.0]
    )
    valid_cells = build.cells({TAXED: taxed}, DAY)
    malformed_cells = [
        cell | {field: None}
        for cell in valid_cells
        for field in ("sheet", "row_no", "col_no")
    ]
    notes_cells = build.cells({"Notes": taxed}, day(1))
    numeric_cells = [
        cell | {"raw_day": day(2)} for cell in valid_cells if cell.get("number_value")
    ]
    for cells in (
        [],
        [*valid_cells, *valid_cells, *malformed_cells, *notes_cells, *numeric_cells],
    ):
        load.load_bulletin_cells(
            store, tables_of(bulletin_cells=cells).bulletin_cells, NOON
        )
    assert read_stored_prices(store) == {("ES:g95", WEEK): (Decimal("1.5"), None)}
    assert_same_rows(
        rows(store.workbook_counters.read(), "raw_day", "items_ok", "items_failed"),
        [(DAY, 1, 0), (day(1), 0, 0), (day(2), 0, 0)],
    )


def test_register_sources_preserves_existing_rows_and_avoids_id_collisions(
    store, tables_of
):
    tables = tables_of(sources=build.SOURCES[:1], runs=[build.run(1, 7, NOON)])
    migrate.import_tables(store, tables)
    for _ in range(2):
        assert load.register_sources(store, FEEDS) == {"fuel_es": 1, "eu_bulletin": 8}
    assert_same_rows(
        rows(store.sources.read(), "kind", "base_url"),
        [("api", "https://a.example"), ("html", FEEDS[1].base_url)],
    )


def test_registers_sources_for_feeds_with_landed_files(spark, awkward):
    expected_sql = """
        SELECT s.*, count(file_name)
        FROM sources s LEFT JOIN landed_files ON source = name GROUP BY ALL
    """
    assert_same_rows(
        rows(loading.register_sources(spark, awkward)),
        query_rows(awkward, expected_sql),
    )


def test_snapshot_import_is_idempotent_and_retains_orphans(store, tables_of):
    snapshots = [
        build.make_snapshot(product_id, DAY, "1.5", is_available=False)
        for product_id in (1, 2, 3)
    ]
    products = [
        build.make_station_product(1, "1"),
        build.make_product(2, 99, "2", "g95", {}),
    ]
    tables = tables_of(products=products, price_snapshots=snapshots)
    for _ in range(2):
        migrate.import_matched_snapshots(store, tables)
    expected = [tuple(snapshot.values()) for snapshot in snapshots]
    assert rows(store.snapshots.read(), *snapshots[0]) == expected[:1]
    assert_same_rows(rows(store.orphan_snapshots.read()), expected[1:])


def test_new_ids_are_distinct_and_ordered_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(20_000).selectExpr("id AS key", "IF(id < 50, id, NULL) AS id")
    ids_by_key = dict(rows(fill_missing_ids(df, ["key"], after=lit(49)), "key", "id"))
    assert len(set(ids_by_key.values())) == 20_000 and all(
        ids_by_key[key] == key for key in range(50)
    )

    assigned_ids = [
        new_id
        for _, new_id in sorted(rows(assign_increasing_ids(df, ["key"], after=lit(49))))
    ]
    assert assigned_ids[0] == 50 and assigned_ids == sorted(set(assigned_ids))


def assert_ids_are_preserved_or_new(products, data_dir, source_id):
    ids = dict(rows(products, "external_id", "id"))
    source_products_sql = (
        f"SELECT external_id, id FROM products WHERE source_id = {source_id}"
    )
    existing_ids = dict(query_rows(data_dir, source_products_sql))
    used_ids = query_rows(data_dir, "SELECT id FROM products")
    new_ids = [product_id for key, product_id in ids.items() if key not in existing_ids]
    assert existing_ids.items() <= ids.items()
    assert new_ids and len(set(new_ids)) == len(new_ids)
    assert not set(new_ids) & {product_id for (product_id,) in used_ids}


def test_station_product_upsert_uses_latest_record(spark, awkward):
    products = loading.upsert_station_products(spark, awkward)
    expected_sql = """
        WITH newest AS (
            SELECT * FROM day_prices QUALIFY raw_day = max(raw_day) OVER (PARTITION BY external_id)
        )
        SELECT external_id, n.brand || ' — ' || n.municipality || ' (' || n.category || ')',
               n.category, url, n.brand, n.province, n.municipality, n.address, n.lat, n.lon,
               coalesce(first_seen_at, TIMESTAMPTZ '2026-09-01 00:00:00+00')
        FROM newest n LEFT JOIN station_products USING (external_id)
        UNION ALL
        SELECT external_id, title, category, url, brand, province, municipality, address, lat, lon,
               first_seen_at
        FROM station_products ANTI JOIN newest USING (external_id)
    """
    assert_same_rows(rows(products.drop("id")), query_rows(awkward, expected_sql))
    assert_ids_are_preserved_or_new(products, awkward, build.STATION_SOURCE)


def test_bulletin_products_cover_every_priced_series(spark, awkward):
    products = loading.upsert_bulletin_products(spark, awkward)
    titles = dict(rows(products, "external_id", "title"))
    assert len(titles) == 16
    assert titles["LU:diesel"] == "LU — Automotive diesel"
    assert titles["ES:g95"] == "ES — Euro-super 95"
    assert titles["FR:diesel"] == "stored title"
    assert_ids_are_preserved_or_new(products, awkward, build.BULLETIN_SOURCE)
