"""Check that sketch estimates stay within their stated error bounds of the exact values."""

import math
from collections import Counter

import pytest

from forecourt.plans import analysis, feeds
from tests.support.compare import rows, query_rows
from tests.support.rows import day, make_station_record, write_tables


@pytest.fixture(scope="module")
def long_tail(tmp_path_factory):
    """Write a dataset with far more stations and brands than the sketches can track exactly."""
    frequent_brands = {0: "", 1: "ALFA", 2: "ALFA", 3: "ALFA"}
    records = [
        make_station_record(
            str(i), i, day(i % 3 * 20), brand=frequent_brands.get(i % 100, str(i))
        )
        for i in range(60_000)
    ]
    return write_tables(tmp_path_factory.mktemp("long_tail"), station_records=records)


@pytest.mark.parametrize("dataset", ["awkward", "long_tail"])
def test_approx_station_counts(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    exact_counts_sql = """
        SELECT province, date_trunc('month', raw_day)::DATE AS month, count(DISTINCT station_id)
        FROM station_records WHERE station_id IS NOT NULL AND province IS NOT NULL
        GROUP BY CUBE (province, month)
    """
    estimates = {
        row[:2]: row[2] for row in rows(feeds.approx_station_counts(spark, folder))
    }
    exact_counts = {row[:2]: row[2] for row in query_rows(folder, exact_counts_sql)}
    assert estimates == pytest.approx(exact_counts, rel=0.03)


@pytest.mark.parametrize("dataset", ["awkward", "long_tail"])
def test_approx_frequent_brands(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    monthly_brands_sql = """
        SELECT date_trunc('month', raw_day)::DATE, brand
        FROM station_records WHERE brand IS NOT NULL
    """
    exact_counts = Counter(query_rows(folder, monthly_brands_sql))
    monthly_totals = Counter(month for month, _ in exact_counts.elements())
    estimates = {
        row[:2]: row[2] for row in rows(feeds.approx_frequent_brands(spark, folder))
    }
    assert {
        key for key, n in exact_counts.items() if n >= 0.01 * monthly_totals[key[0]]
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[key])
            <= 0.005 * monthly_totals[key[0]]
            <= exact_counts[key]
        )


@pytest.mark.parametrize("dataset", ["awkward", "sample"])
def test_approx_price_quantiles(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    grouped_prices_sql = """
        SELECT brand, category, date_trunc('month', collected_at)::DATE, list(price_eur)
        FROM station_prices GROUP BY ALL
    """
    prices_by_group = {
        row[:3]: row[3] for row in query_rows(folder, grouped_prices_sql)
    }
    estimates = {
        row[:3]: row[3:] for row in rows(analysis.approx_price_quantiles(spark, folder))
    }
    assert estimates.keys() == prices_by_group.keys()
    for key, (n_prices, *quantiles) in estimates.items():
        assert n_prices == len(prices_by_group[key]) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            assert quantile in prices_by_group[key]
            assert sum(p < quantile for p in prices_by_group[key]) <= math.ceil(
                (probability + 0.01) * n_prices
            )
            assert sum(p <= quantile for p in prices_by_group[key]) >= math.floor(
                (probability - 0.01) * n_prices
            )
