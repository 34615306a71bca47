from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forecourt.functions import dates, money, numbers, text
from forecourt.operators.groups import exact_median
from tests.support.compare import rows

few_examples = settings(max_examples=5, deadline=None, database=None)


@pytest.fixture(scope="module")
def apply(spark):
    """Evaluate a column function on a list of values."""

    def evaluate(column_fn, values, dtype=None):
        df = spark.createDataFrame(pa.table({"value": pa.array(values, dtype)}))
        return [value for (value,) in rows(df.select(column_fn(col("value"))))]

    return evaluate


def test_prices_are_trimmed_and_rounded_half_away_from_zero(apply):
    expected = {
        "1,479": Decimal("1.479"),
        "\t1.5\xa0　": Decimal("1.500"),
        "1,4785": Decimal("1.479"),
        "-1,4785": Decimal("-1.479"),
        "1,47849999999999999999999999999999999999999999": Decimal("1.478"),
        "0,0005": Decimal("0.001"),
        "0e99": Decimal(0),
        "1e-999999999": Decimal(0),
        "9999999,9994": Decimal("9999999.999"),
        "9999999,9995": None,
        "1e2147483647": None,
        "   ": None,
        None: None,
    }
    prices = apply(
        lambda raw: numbers.parse_price(numbers.extract_number_string(raw)),
        list(expected),
    )
    assert prices == list(expected.values())


def test_extract_number_string_accepts_only_decimal_and_scientific_notation(apply):
    valid = ["1", "1,", ",5", "+1.5", "1E+3", " 1,5\n"]
    invalid = [
        "n/a",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "1_0",
        "1.234,5",
        "1, 5",
        ",",
        "1e",
        "١",
    ]
    is_numeric = apply(
        lambda raw: numbers.extract_number_string(raw).isNotNull(), valid + invalid
    )
    assert is_numeric == [True] * len(valid) + [False] * len(invalid)


@few_examples
@given(
    st.lists(
        st.integers(-(10**7), 10**7).map(lambda n: n / 20), min_size=50, max_size=200
    )
)
def test_prices_per_litre_round_half_to_even(apply, amounts):
    amounts = [1542.5, 1543.5, *amounts]
    exact_prices = [Decimal(str(amount)) / 1000 for amount in amounts]
    expected = [
        price.quantize(money.THOUSANDTH, ROUND_HALF_EVEN) for price in exact_prices
    ]
    assert apply(money.per_litre, amounts) == expected


@few_examples
@given(st.lists(st.decimals(-5, 5, places=3), min_size=1, max_size=8))
def test_mean_price_is_exact(apply, prices):
    expected = (sum(prices) / len(prices)).quantize(money.THOUSANDTH, ROUND_HALF_UP)
    assert apply(money.mean_price, prices, pa.decimal128(10, 3)) == [expected]


def test_mean_price_avoids_double_rounding_for_large_groups(apply):
    prices = [Decimal("1.501")] * 5750 + [Decimal("1.500")] * 5751
    assert apply(money.mean_price, prices, pa.decimal128(10, 3)) == [Decimal("1.500")]


def test_timestamps_are_interpreted_in_utc(apply):
    timestamps = [
        datetime(2026, 3, 8, 0, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
    ]
    assert apply(dates.utc_date, timestamps) == [ts.date() for ts in timestamps]
    hours = apply(
        lambda ts: dates.time_bucket_start(ts, timedelta(hours=1)), timestamps
    )
    assert hours == [ts.replace(minute=0) for ts in timestamps]


def test_subtract_years_clamps_leap_day_to_february_28(apply):
    assert apply(lambda day: dates.subtract_years(day, 3), [date(2024, 2, 29)]) == [
        date(2021, 2, 28)
    ]


def test_normalizes_case_accents_and_punctuation_in_names(apply):
    names = [" Área-24 h", "straße", "Nº ①", "石油", "--", None]
    assert apply(text.spelling_key, names) == [
        "AREA24H",
        "STRASSE",
        "NO1",
        "石油",
        "",
        None,
    ]
    assert apply(text.plain_words, ["E.S. Ñandú-Oil S.L."]) == [
        ["ES", "NANDU", "OIL", "SL"]
    ]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(-30, 30)), min_size=20, max_size=80
    )
)
def test_exact_median_matches_sort_based_median(spark, pairs):
    df = spark.createDataFrame(pairs, "key int, value bigint")
    groups = {key: sorted(value for k, value in pairs if k == key) for key, _ in pairs}
    expected = {
        key: (v[(len(v) - 1) // 2] + v[len(v) // 2]) / 2 for key, v in groups.items()
    }
    assert dict(rows(exact_median(df, ["key"], "value", bucket_width=7))) == expected
