"""Check each query on small edge-case inputs against hand-calculated results."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from forecourt.cli import get_named_queries
from tests.support.compare import assert_same_rows, rows
from tests.support.rows import (
    DAY,
    NOON,
    TAXED,
    UNTAXED,
    WEEK,
    cells,
    make_country_product,
    day,
    make_station_record,
    run,
    make_price_sheet,
    make_snapshot,
    make_station_product,
    write_tables,
)

CORRECTION_FILE_NAME = "fuel_es_r1.json.gz"
PETROL = "ES_price_with_tax_euro95"
DEGREES_PER_KM = 1 / 111.19492664455873
MIDNIGHT = datetime(2026, 7, 19, tzinfo=UTC)


@dataclass(frozen=True)
class WorkedExample:
    """A query test case. Decimals in ``expected`` are written as floats."""

    query: str
    tables: dict
    columns: str
    expected: list[tuple]


def make_station_tables(*specs: tuple[dict, dict]) -> dict:
    """Build products (IDs from 1) and snapshots from (attributes, prices by day offset) pairs."""
    return {
        "products": [
            make_station_product(product_id, **{"station_id": str(product_id), **attrs})
            for product_id, (attrs, _) in enumerate(specs, 1)
        ],
        "price_snapshots": [
            make_snapshot(product_id, day(offset), *price.split())
            for product_id, (_, prices) in enumerate(specs, 1)
            for offset, price in prices.items()
        ],
    }


def make_same_day_station_specs(*prices: str, **attrs) -> list[tuple[dict, dict]]:
    return [(attrs, {0: price}) for price in prices]


def with_country_prices(tables: dict, **prices_by_country: dict) -> dict:
    """Add each country's diesel prices by day offset, formatted as "taxed" or "taxed untaxed"."""
    for product_id, (country, prices) in enumerate(prices_by_country.items(), 100):
        tables["products"].append(make_country_product(product_id, country, "diesel"))
        tables["price_snapshots"] += [
            make_snapshot(product_id, day(offset), *price.split())
            for offset, price in prices.items()
        ]
    return tables


def make_attrs_km_north(km: float, **attrs) -> dict:
    return {"lat": 40 + km * DEGREES_PER_KM, "lon": 1.0, **attrs}


def make_station_record_tables(*records: dict) -> dict:
    return {"station_records": list(records)}


def make_workbook_cells(
    offset: int, taxed: float | None, untaxed: float | None
) -> list[dict]:
    sheets = {
        TAXED: make_price_sheet([PETROL], [WEEK, taxed]),
        UNTAXED: make_price_sheet([PETROL], [WEEK, untaxed]),
    }
    return cells(sheets, day(offset))


WIDE_WORKBOOK_TABLES = {
    "bulletin_cells": cells(
        {
            TAXED: make_price_sheet(
                [PETROL, "EUR_price_with_tax_diesel"], [WEEK, 1542.5, 1], [WEEK, 1543.5]
            ),
            UNTAXED: make_price_sheet(
                [PETROL, "LU_price_wo_tax_diesel"], [WEEK, "900", 0]
            ),
        }
    )
}
REVISED_WORKBOOK_TABLES = {
    "bulletin_cells": make_workbook_cells(0, 1500, 900)
    + make_workbook_cells(7, 1500.4, 900)
    + make_workbook_cells(14, 1600, None)
    + make_workbook_cells(21, 1600, 1000)
    + make_workbook_cells(28, None, 700)
}

EXAMPLES = [
    WorkedExample(
        "last_observation",
        make_station_tables(({}, {0: "1.5 0.9", 5: "0"}), ({}, {})),
        "last_date price_eur pre_tax_date price_pre_tax_eur",
        [(day(5), 0.0, DAY, 0.9)],
    ),
    WorkedExample(
        "run_reliability",
        {
            "runs": [
                run(1, 1, NOON, "failed", 1),
                run(2, 1, NOON, "running", None),
                run(2**16 - 1, 1, NOON, "failed", 2),
                run(2**16, 1, NOON, "failed", 3),
                run(2**20, 1, NOON, "failed", 9.5),
                run(2**21, 77, NOON, "failed"),
            ]
        },
        "week n_runs n_unfinished longest_failure_streak median_seconds max_seconds",
        [(WEEK, 5, 1, 3, 2.5, 9.5)],
    ),
    WorkedExample(
        "source_health_history",
        {
            "runs": [
                run(1, 1, MIDNIGHT),
                run(2, 2, MIDNIGHT + timedelta(days=2), "failed"),
            ]
        },
        "check_date run_id state",
        [
            (DAY, 1, "healthy"),
            (day(1), 1, "healthy"),
            (day(2), 1, "stale"),
            (day(2), 2, "not_ok"),
        ]
        + [(day(offset), None, "no_runs") for offset in (0, 0, 1, 1, 2)],
    ),
    WorkedExample(
        "station_rejects",
        make_station_record_tables(
            *[make_station_record("1", brand=None, lat="1_5", price_g95="9999999,9995")]
            * 2,
            make_station_record(
                "2", 1, brand="", lat="999", price_g95="\xa09999999,9994"
            ),
        ),
        "pos field reason",
        [
            (0, "brand", "missing"),
            (0, "lat", "not_a_number"),
            (0, "price_g95", "too_large"),
        ],
    ),
    WorkedExample(
        "station_offers",
        make_station_record_tables(
            make_station_record("1", price_g95="1,4995", price_diesel="-0,0005"),
            make_station_record("2", 1, lon=None),
        ),
        "station_id category price_eur",
        [("1", "g95", 1.5), ("1", "diesel", -0.001)],
    ),
    WorkedExample(
        "load_preview",
        make_station_tables(
            *make_same_day_station_specs("1.5", "1.4", "1.3", category="g95"),
            ({}, {1: "1"}),
        )
        | make_station_record_tables(
            make_station_record("1"),
            make_station_record("2", 1),
            make_station_record("9", 2),
            make_station_record("9", 3),
        ),
        "raw_day n_insert n_update n_same n_kept",
        [(DAY, 1, 1, 1, 1)],
    ),
    WorkedExample(
        "price_vintages",
        make_station_record_tables(
            make_station_record("1", price_g95="1,6", file_name=CORRECTION_FILE_NAME),
            make_station_record(
                "1", price_g95="1,0", landed_at=NOON + timedelta(hours=12)
            ),
            make_station_record(
                "2", 1, price_g95="1,301", landed_at=NOON + timedelta(days=3)
            ),
        ),
        "known_on n_stations avg_price_eur revision_eur",
        [(DAY, 1, 1.6, None), (day(1), 1, 1.6, 0.0), (day(3), 2, 1.451, -0.149)],
    ),
    WorkedExample(
        "bulletin_melt",
        WIDE_WORKBOOK_TABLES,
        "price_kind row_no col_no country price_per_litre",
        [
            ("with_tax", 3, 1, "ES", 1.542),
            ("with_tax", 4, 1, "ES", 1.544),
            ("wo_tax", 3, 2, "LU", 0.0),
        ],
    ),
    WorkedExample(
        "tax_kind_pivot",
        WIDE_WORKBOOK_TABLES,
        "country price_eur price_pre_tax_eur",
        [("ES", 1.544, None), ("LU", None, 0.0)],
    ),
    WorkedExample(
        "load_counters", WIDE_WORKBOOK_TABLES, "items_ok items_failed", [(1, 1)]
    ),
    WorkedExample(
        "bulletin_revisions",
        REVISED_WORKBOOK_TABLES,
        "raw_day old_price new_price old_pre_tax new_pre_tax",
        [(day(14), 1.5, 1.6, 0.9, None), (day(21), 1.6, 1.6, None, 1.0)],
    ),
    WorkedExample(
        "stream_tax_shares",
        REVISED_WORKBOOK_TABLES,
        "raw_day price_eur tax_share",
        [(day(21), 1.6, 0.375)],
    ),
    WorkedExample(
        "stream_new_products",
        make_station_tables(({}, {}))
        | make_station_record_tables(
            make_station_record("1", price_diesel="1"),
            make_station_record("2", 1, day(1), price_g95="3"),
            make_station_record("2", 1, price_g95="2", file_name=CORRECTION_FILE_NAME),
            make_station_record("2", 2),
        ),
        "station_id category first_day first_price kind",
        [("1", "g95", DAY, 1.5, "new_fuel"), ("2", "g95", DAY, 2.0, "new_station")],
    ),
    WorkedExample(
        "station_attribute_history",
        make_station_record_tables(
            make_station_record("1"),
            make_station_record("1", 0, day(3), lat="40.50"),
            make_station_record("1", 0, day(4), brand="alfa"),
            make_station_record("1", 0, day(5)),
        ),
        "version valid_from valid_to brand",
        [
            (1, DAY, day(4), "ALFA"),
            (2, day(4), day(5), "alfa"),
            (3, day(5), None, "ALFA"),
        ],
    ),
    WorkedExample(
        "station_churn",
        make_station_record_tables(
            make_station_record("1"),
            make_station_record("2", 1, lat=None),
            make_station_record("1", 0, day(4)),
            make_station_record("2", 0, day(5)),
        ),
        "raw_day n_listed n_new n_returned n_dropped",
        [(DAY, 2, 2, 0, 0), (day(4), 1, 0, 0, 1), (day(5), 1, 0, 1, 1)],
    ),
    WorkedExample(
        "rebrand_restatement",
        make_station_record_tables(
            make_station_record("1"),
            make_station_record("1", 0, day(1), brand="BETA", price_g95="1,501"),
        ),
        "brand n_reported avg_reported n_current avg_current",
        [("ALFA", 1, 1.5, 0, None), ("BETA", 1, 1.501, 2, 1.501)],
    ),
    WorkedExample(
        "price_changes",
        make_station_tables(({}, {0: "1.5", 1: "1.5", 90: "0"})),
        "collected_at previous_date change_eur",
        [(day(90), day(1), -1.5)],
    ),
    WorkedExample(
        "price_spells",
        make_station_tables(({}, {0: "1.5", 9: "1.5", 10: "1.5 0.9", 11: "1.5"})),
        "valid_from last_seen valid_to n_snapshots",
        [
            (DAY, day(9), day(10), 2),
            (day(10), day(10), day(11), 1),
            (day(11), day(11), None, 1),
        ],
    ),
    WorkedExample(
        "coverage_gaps",
        make_station_tables(
            ({}, dict.fromkeys([0, 1, 2, 5, 6, 7], "1")), ({}, {1: "1", 6: "1"})
        ),
        "product_id first_missing last_missing n_days still_open",
        [(2, day(2), day(5), 2, False), (2, day(7), day(7), 1, True)],
    ),
    WorkedExample(
        "filled_daily_prices",
        make_station_tables(({}, {0: "1", 4: "2"})),
        "price_date price_eur is_filled",
        [
            (DAY, 1.0, False),
            (day(1), 1.0, True),
            (day(2), 1.0, True),
            (day(4), 2.0, False),
        ],
    ),
    WorkedExample(
        "rolling_price_stats",
        make_station_tables(({}, {0: "1", 24: "3", 30: "2.001", 31: "2"})),
        "n_7d mean_7d low_30d is_new_low",
        [
            (1, 1.0, None, False),
            (1, 3.0, 1.0, False),
            (2, 2.501, 1.0, False),
            (2, 2.001, 2.001, True),
        ],
    ),
    WorkedExample(
        "matched_price_index",
        make_station_tables(
            ({}, {0: "1", 3: "4", 4: "0"}), ({}, {0: "2", 3: "2"}), ({}, {4: "9"})
        ),
        "price_date n_matched link price_index",
        [(DAY, 0, 1.0, 100.0), (day(3), 2, 2.0, 200.0), (day(4), 0, 1.0, 200.0)],
    ),
    WorkedExample(
        "market_pass_through",
        make_station_tables(
            ({}, {0: "1", 7: "1.3", 13: "9"}), ({}, {0: "1", 7: "1.1", 14: "1"})
        ),
        "product_id n_up n_down slope_up slope_down",
        [(1, 1, 0, 1.5, None), (2, 1, 1, 0.5, 0.5)],
    ),
    WorkedExample(
        "monthly_price_rollup",
        make_station_tables(({}, {0: "1", 1: "1"}), ({"municipality": None}, {0: "2"})),
        "month level municipality n_products avg_price_eur",
        [
            (date(2026, 7, 1), "all", None, 2, 1.333),
            (date(2026, 7, 1), "province", None, 2, 1.333),
            (date(2026, 7, 1), "municipality", "Villa", 1, 1.0),
            (date(2026, 7, 1), "municipality", None, 1, 2.0),
        ],
    ),
    WorkedExample(
        "price_dispersion",
        make_station_tables(*make_same_day_station_specs(*"0123456789")),
        "p10 p50 p90 spread_eur",
        [(0.0, 4.0, 8.0, 8.0)],
    ),
    WorkedExample(
        "price_outliers",
        make_station_tables(
            *make_same_day_station_specs("1.5", "1.5", "1.5", "1.7", "1.299"),
            *make_same_day_station_specs("1", "9", province="SUR"),
        ),
        "product_id median_eur mad_eur",
        [(5, 1.5, 0.0)],
    ),
    WorkedExample(
        "cheapest_stations",
        make_station_tables(
            *make_same_day_station_specs("0", "2", "1", "2", "2"), ({}, {-1: "0.5"})
        ),
        "place product_id",
        [(1, 3), (2, 2), (3, 4)],
    ),
    WorkedExample(
        "fuel_differentials",
        make_station_tables(
            *make_same_day_station_specs(
                "1.5", station_id="a", category="g95", brand="PETROL"
            ),
            *make_same_day_station_specs("1.4", station_id="a"),
            *make_same_day_station_specs("1.9", station_id="b", category="g98"),
        ),
        "brand n_g98 n_diesel g98_minus_g95 diesel_minus_g95",
        [("PETROL", 0, 1, None, -0.1)],
    ),
    WorkedExample(
        "brand_premium",
        make_station_tables(
            *make_same_day_station_specs("1", "2"),
            *make_same_day_station_specs("3", brand="BETA"),
            *make_same_day_station_specs("9", province="SUR"),
        ),
        "brand n_prices own_mean rival_mean price_ratio",
        [("ALFA", 2, 1.5, 3.0, 0.5), ("BETA", 1, 3.0, 1.5, 2.0)],
    ),
    WorkedExample(
        "brand_concentration",
        make_station_tables(
            *make_same_day_station_specs("1", "1", brand=None),
            *make_same_day_station_specs("1", "1", brand="Z"),
            *make_same_day_station_specs("2"),
        ),
        "n_stations n_brands top_brand concentration avg_price_eur",
        [(5, 3, "Z", 0.36, 1.2)],
    ),
    WorkedExample(
        "stations_vs_bulletin",
        with_country_prices(
            make_station_tables(({}, {-1: "9", 0: "1", 6: "1.001", 7: "9"})),
            ES={0: "1.1"},
            FR={0: "2"},
        ),
        "week n_days station_mean gap_eur",
        [(DAY, 2, 1.001, -0.099)],
    ),
    WorkedExample(
        "station_net_prices",
        with_country_prices(
            make_station_tables(({}, {-1: "1", 0: "1", 99: "0.5"})),
            ES={0: "1.5 0.9", 7: "1.6"},
        ),
        "collected_at tax_week net_price_eur",
        [(day(-1), None, None), (DAY, DAY, 0.4), (day(99), DAY, -0.1)],
    ),
    WorkedExample(
        "country_gap_to_eu",
        with_country_prices(
            make_station_tables(),
            EU={0: "1.4 0.8"},
            ES={0: "1.5 1"},
            PT={0: "1.5"},
            FR={0: "2 1"},
        ),
        "country price_rank gap_eur tax_gap_eur",
        [("ES", 1, 0.1, -0.1), ("PT", 1, 0.1, None), ("FR", 3, 0.6, 0.4)],
    ),
    WorkedExample(
        "yearly_change_split",
        with_country_prices(
            make_station_tables(),
            ES={-368: "9", -360: "1 0.5", -359: "9", 0: "1.5 0.6"},
            FR={-369: "1", 0: "2"},
            PT={-368: "1", 0: "2 1"},
        ),
        "country base_week change_eur tax_change_eur",
        [("ES", day(-360), 0.5, 0.4), ("PT", day(-368), 1.0, None)],
    ),
    WorkedExample(
        "nearest_competitors",
        make_station_tables(
            (make_attrs_km_north(0), {}),
            (make_attrs_km_north(-0.0002), {}),
            (make_attrs_km_north(10.0004, brand=None), {}),
        ),
        "station_id competitor_id distance_m",
        [("1", "3", 10_000), ("3", "1", 10_000)],
    ),
    WorkedExample(
        "local_price_gap",
        make_station_tables(
            *make_same_day_station_specs("1", "0", **make_attrs_km_north(0)),
            *make_same_day_station_specs("2", **make_attrs_km_north(5)),
            *make_same_day_station_specs("3", **make_attrs_km_north(10.001)),
        ),
        "product_id n_rivals n_cheaper rival_min gap_eur",
        [(1, 1, 0, 2.0, -1.0), (3, 1, 1, 1.0, 1.0), (4, 0, 0, None, None)],
    ),
    WorkedExample(
        "local_markets",
        make_station_tables(
            *((make_attrs_km_north(km), {}) for km in (4, 0, 2, 6.001)),
            ({"lat": 0.0, "lon": 0.0}, {}),
        ),
        "station_id market_id n_stations",
        [("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("4", "4", 1), ("5", "5", 1)],
    ),
    WorkedExample(
        "entry_exit_price_effect",
        make_station_tables(
            (make_attrs_km_north(0), {14: "2", 27: "2"}),
            (make_attrs_km_north(5), {0: "3", 14: "1"}),
            (make_attrs_km_north(5.001), {0: "1", 14: "3"}),
            (make_attrs_km_north(50), {13: "1"}),
        ),
        "product_id event event_date n_rivals level_before level_after effect_ratio",
        [
            (1, "entry", day(14), 1, 1.5, 0.5, 1 / 3),
            (4, "exit", day(14), 0, None, None, None),
        ],
    ),
]


@pytest.fixture(scope="module")
def answers(request, spark, pool, tmp_path_factory):
    """Start all selected examples concurrently and return their futures by query name."""

    def run_example(example: WorkedExample, path: Path) -> list[tuple]:
        folder = write_tables(path, **example.tables)
        actual_rows = rows(
            get_named_queries()[example.query](spark.newSession(), folder),
            *example.columns.split(),
        )
        return [
            tuple(float(x) if isinstance(x, Decimal) else x for x in row)
            for row in actual_rows
        ]

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    return {
        example.query: pool.submit(
            run_example, example, tmp_path_factory.mktemp("example")
        )
        for example in (item.callspec.params["example"] for item in selected_items)
    }


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda example: example.query)
def test_worked_example(answers, example):
    assert_same_rows(answers[example.query].result(), example.expected)
