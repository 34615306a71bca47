"""Parse, validate and deduplicate raw station feed records.

A record is one station entry in one file, identified by ``RECORD_KEY``. It is *invalid* if any
field fails validation. Each non-blank price in a valid record is an *offer*. Deduplication keeps
the offer with the highest ``RECORD_KEY``, so arrival order and duplicate rows have no effect.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from forecourt.concurrency import repartition_by_key, repartition_by_day
from forecourt.functions.dates import utc_date
from forecourt.functions.labels import build_product_key, build_station_title
from forecourt.functions.money import rounded_mean
from forecourt.functions.numbers import is_not_blank, extract_number_string, parse_price
from forecourt.schemas import FILE_KEY, PRICE_TYPE, PRICE_DIFFERENCE_TYPE, STATION_ATTRS

RECORD_KEY = (*FILE_KEY, "pos")
STATION_DAY = ("raw_day", "station_id")
ORDER_IN_DAY = ("file_name", "pos")
FIRST, LAST = -1, 1
REQUIRED_TEXT_FIELDS = ("station_id", "brand", "province", "municipality", "address")
COORDINATES = ("lat", "lon")
PRICE_FIELDS = {"g95": "price_g95", "g98": "price_g98", "diesel": "price_diesel"}
FUELS = tuple(PRICE_FIELDS)
NUMERIC_FIELDS = (*COORDINATES, *PRICE_FIELDS.values())


@cache
def _numeric_text_columns() -> dict[str, Column]:
    return {f"{name}_text": extract_number_string(name) for name in NUMERIC_FIELDS}


@cache
def _parsed_value_columns() -> dict[str, Column]:
    return {
        **{
            f"{name}_value": col(f"{name}_text").try_cast("double")
            for name in COORDINATES
        },
        **{
            f"{name}_value": parse_price(col(f"{name}_text"))
            for name in PRICE_FIELDS.values()
        },
    }


@cache
def _validation_error_columns() -> dict[str, Column]:
    """Map each validated field to a column with its error reason, or null if it is valid."""
    errors = {name: when(isnull(name), "missing") for name in REQUIRED_TEXT_FIELDS}
    for name in NUMERIC_FIELDS:
        has_number = isnotnull(f"{name}_text")
        error = when(~has_number & is_not_blank(col(name)), "not_a_number")
        if name in COORDINATES:
            errors[name] = error.when(isnull(name), "missing")
        else:
            errors[name] = error.when(has_number & isnull(f"{name}_value"), "too_large")
    return errors


def _parse_numeric_fields(records: DataFrame) -> DataFrame:
    return records.withColumns(_numeric_text_columns()).withColumns(
        _parsed_value_columns()
    )


def is_validated(records: DataFrame) -> bool:
    return "is_bad" in records.columns


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``is_bad``, ``n_prices`` and each numeric field's ``_value``, unless already validated.

    Every function in this module accepts both raw and validated records, so a job that reuses the
    records can materialize them after validation and parse them only once.
    """
    if is_validated(records):
        return records
    n_prices = " + ".join(f"nvl2({name}_text, 1, 0)" for name in PRICE_FIELDS.values())
    validation_cols = {
        "is_bad": coalesce(*_validation_error_columns().values()).isNotNull(),
        "n_prices": expr(n_prices),
    }
    return (
        _parse_numeric_fields(records)
        .withColumns(validation_cols)
        .drop(*_numeric_text_columns())
    )


def prune_raw_fields(records: DataFrame) -> DataFrame:
    """Validate records and null out raw fields that loads do not read, except in invalid rows."""
    unused_fields = (*NUMERIC_FIELDS, "feed_stamp", "opening_hours")
    masked_cols = {name: when(col("is_bad"), col(name)) for name in unused_fields}
    return validate_records(records).withColumns(masked_cols)


def summarize_validation(records: DataFrame) -> DataFrame:
    """Return invalid records in full and one placeholder per day for valid ones, with ``n_rows``.

    This is enough to quarantine invalid records and size a load without another full scan.
    """
    records = validate_records(records).drop(*_parsed_value_columns(), "n_prices")
    detail_cols = (
        name for name in records.columns if name not in ("raw_day", "is_bad")
    )
    masked_cols = {name: when(col("is_bad"), col(name)) for name in detail_cols}
    return (
        records.withColumns(masked_cols)
        .groupBy(*records.columns)
        .agg(count("*").alias("n_rows"))
    )


def _filter_without_pushdown(records: DataFrame, condition: str) -> DataFrame:
    """Validate records and filter them with a generator to prevent predicate pushdown.

    Catalyst would inline all parsing expressions into a regular filter. That parses every record
    twice and makes the generated method too large for the JVM to JIT-compile.
    """
    filter_generator = expr(f"explode(IF({condition}, array(true), NULL))")
    return validate_records(records).withColumn("kept", filter_generator).drop("kept")


def bad_records(records: DataFrame) -> DataFrame:
    """Return the distinct invalid records with their raw values."""
    return (
        _filter_without_pushdown(records, "is_bad")
        .drop(*_parsed_value_columns(), "is_bad", "n_prices")
        .distinct()
    )


def get_valid_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return valid records with coordinates as doubles, prices as decimals and blanks as null."""
    numeric_exprs = (f"{name}_value AS {name}" for name in NUMERIC_FIELDS)
    valid_df = _filter_without_pushdown(records, "NOT is_bad")
    return valid_df.selectExpr(
        *RECORD_KEY, *REQUIRED_TEXT_FIELDS, *numeric_exprs, *carry
    )


def explode_field_errors(invalid_df: DataFrame) -> DataFrame:
    """Return one row per record and invalid field, with the raw value and error reason."""
    error_structs = [
        struct(
            lit(name).alias("field"),
            col(name).alias("raw_value"),
            error.alias("reason"),
        )
        for name, error in _validation_error_columns().items()
    ]
    return (
        _parse_numeric_fields(invalid_df)
        .select(*RECORD_KEY, inline(array(*error_structs)))
        .dropna(subset=["reason"])
    )


def explode_offers(records: DataFrame) -> DataFrame:
    """Return one row per valid record and priced fuel, including superseded offers."""
    field_to_fuel = {name: fuel for fuel, name in PRICE_FIELDS.items()}
    valid_df = get_valid_records(records).distinct().withColumnsRenamed(field_to_fuel)
    id_cols = [*RECORD_KEY, "station_id", *STATION_ATTRS]
    unpivoted_df = valid_df.unpivot(id_cols, list(FUELS), "category", "price_eur")
    return unpivoted_df.filter(col("price_eur").isNotNull())


def _explode_by_fuel(offers_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per fuel offer. Unlike ``unpivot``, a generator preserves partitioning."""
    stack_args = ", ".join(f"'{fuel}', {fuel}" for fuel in FUELS)
    return (
        offers_df.selectExpr(
            *key_cols, f"stack({len(FUELS)}, {stack_args}) AS (category, offer)"
        )
        .filter(col("offer").isNotNull())
        .select(*key_cols, "category", "offer.*")
    )


def _deduplicate_offers(
    valid_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Keep the latest offer by ``order_cols`` per key and fuel, with its ``carry`` columns.

    The three fuels are aggregated as columns before being unpivoted, so each record is sorted and
    shuffled once rather than once per fuel.
    """

    def latest_offer(price_col: str) -> Column:
        offer_fields = ", ".join([*order_cols, f"{price_col} AS price_eur", *carry])
        return expr(f"max(IF({price_col} IS NULL, NULL, struct({offer_fields})))")

    agg_exprs = (latest_offer(name).alias(fuel) for fuel, name in PRICE_FIELDS.items())
    return _explode_by_fuel(valid_df.groupBy(*key_cols).agg(*agg_exprs), key_cols)


def get_daily_prices(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the latest price per station, fuel and ``raw_day``. Blanks never overwrite a price."""
    return _deduplicate_offers(
        get_valid_records(records), STATION_DAY, ORDER_IN_DAY, carry
    )


def merge_daily_prices(
    existing_df: DataFrame,
    records: DataFrame,
    daily_row_counts: Sequence[int],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Merge records into ``get_daily_prices`` output, in one shuffle that also partitions by day.

    ``daily_row_counts`` holds the combined row count of both inputs for each day.
    """
    price_cols = {
        name: when(col("category") == fuel, col("price_eur"))
        for fuel, name in PRICE_FIELDS.items()
    }
    columns = [*STATION_DAY, *ORDER_IN_DAY, *price_cols, *carry]
    valid_df = get_valid_records(records).select(*columns)
    valid_df = valid_df.union(existing_df.withColumns(price_cols).select(*columns))
    valid_df = repartition_by_day(valid_df, "raw_day", "station_id", daily_row_counts)
    key_cols = ["raw_day", "station_id", "slice"]
    return _deduplicate_offers(valid_df, key_cols, ORDER_IN_DAY, carry).drop("slice")


def _get_boundary_offers(
    records: DataFrame, direction: int, carry: Sequence[str]
) -> DataFrame:
    """Return each station and fuel's price on its ``FIRST`` or ``LAST`` day (max ``day_rank``).

    Aggregating strings forces a sort-based aggregate. To sort fewer rows, records are first grouped
    by their string columns and reduced with a hash aggregate over numeric values only.
    """
    day_rank = f"nvl({direction}L * unix_date(raw_day), {-(2**29)})"
    sort_key = f"shiftleft({day_rank}, 33) + nvl(pos, {-(2**31) - 1})"
    string_cols = [name for name in carry if name in REQUIRED_TEXT_FIELDS]

    def boundary_offer(price_col: str) -> Column:
        def value_expr(name: str) -> str:
            return (
                name
                if name in string_cols
                else f"max_by({name}, IF({price_col} IS NULL, NULL, place))"
            )

        fields = [
            f"{direction} * unix_date({value_expr('raw_day')}) AS day_rank",
            "file_name",
            *(f"{value_expr(name)} AS {name}" for name in ("pos", "raw_day")),
            f"{value_expr(price_col)} AS price_eur",
            *(f"{value_expr(name)} AS {name}" for name in carry),
        ]
        return expr(
            f"IF({value_expr(price_col)} IS NULL, NULL, struct({', '.join(fields)}))"
        )

    offers_df = (
        get_valid_records(records)
        .withColumn("place", expr(sort_key))
        .groupBy("station_id", "file_name", *string_cols)
        .agg(*(boundary_offer(name).alias(fuel) for fuel, name in PRICE_FIELDS.items()))
        .groupBy("station_id")
        .agg(*(F.max(fuel).alias(fuel) for fuel in FUELS))
    )
    return _explode_by_fuel(offers_df, ["station_id"])


def get_latest_offers(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each station and fuel's price on the last day it was offered."""
    return _get_boundary_offers(records, LAST, carry)


def get_first_offers(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return each station and fuel's price on the first day it was offered."""
    return _get_boundary_offers(records, FIRST, carry)


def product_updates(records: DataFrame) -> DataFrame:
    """Build product updates with the title and attributes from each product's latest offer."""
    attrs = to_json(struct(*STATION_ATTRS), {"ignoreNullFields": "false"})
    return get_latest_offers(records, carry=list(STATION_ATTRS)).select(
        build_product_key("station_id").alias("external_id"),
        "category",
        build_station_title().alias("title"),
        attrs.alias("attrs"),
        *FILE_KEY,
    )


def price_updates(records: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Build price updates, dated by collection day rather than by the feed's own timestamp.

    The output stays partitioned by ``owner``, so joining it to products needs no extra shuffle.
    Triggers a count of the records unless ``n_rows`` is given.
    """
    n_rows = records.count() if n_rows is None else n_rows
    valid_df = repartition_by_key(
        get_valid_records(records), "station_id", n_rows=n_rows
    )
    return _deduplicate_offers(valid_df, STATION_DAY, ORDER_IN_DAY, carry=()).select(
        col("station_id").alias("owner"),
        build_product_key("station_id").alias("external_id"),
        col("raw_day").alias("collected_at"),
        "price_eur",
        lit(None).cast(PRICE_TYPE).alias("price_pre_tax_eur"),
        *FILE_KEY,
    )


def load_preview(records: DataFrame, station_prices: DataFrame) -> DataFrame:
    """Count the prices a load would insert, update, match or leave untouched, per day and fuel."""
    incoming_df = get_daily_prices(records).select(
        build_product_key("station_id").alias("external_id"),
        "raw_day",
        "category",
        col("price_eur").alias("offered"),
    )
    load_days_df = broadcast(records.select("raw_day").distinct())
    stored_df = station_prices.select(
        "external_id",
        col("collected_at").alias("raw_day"),
        "category",
        col("price_eur").alias("stored"),
    ).join(load_days_df, "raw_day", "left_semi")
    return (
        incoming_df.join(stored_df, ["external_id", "raw_day", "category"], "full")
        .groupBy("raw_day", "category")
        .agg(
            count_if(col("stored").isNull()).alias("n_insert"),
            count_if(col("offered") != col("stored")).alias("n_update"),
            count_if(col("offered") == col("stored")).alias("n_same"),
            count_if(col("offered").isNull()).alias("n_kept"),
        )
    )


def price_vintages(records: DataFrame) -> DataFrame:
    """Compute each day's mean price per fuel as of every date on which offers for it arrived.

    Each arrival is reduced to count and sum deltas, which are accumulated over time. This avoids
    repeating station prices for every later date. Both windows hold only one row per arrival date.
    """
    arrivals_df = records.withColumn("known_on", utc_date("landed_at"))
    key_cols = ["station_id", "raw_day", "known_on"]
    offers_df = _deduplicate_offers(
        get_valid_records(arrivals_df, ["known_on"]), key_cols, ORDER_IN_DAY, carry=()
    )
    station_window = Window.partitionBy("station_id", "raw_day", "category").orderBy(
        "known_on"
    )
    market_window = Window.partitionBy("category", "raw_day").orderBy("known_on")
    as_of_price = F.max(struct("file_name", "pos", "price_eur")).over(station_window)[
        "price_eur"
    ]
    revision = col("avg_price_eur") - lag("avg_price_eur").over(market_window)
    return (
        offers_df.withColumn("price", as_of_price)
        .withColumn("replaced", lag("price").over(station_window))
        .groupBy("category", "raw_day", "known_on")
        .agg(
            count_if(col("replaced").isNull()).alias("joined"),
            F.sum(col("price") - zeroifnull("replaced")).alias("added"),
        )
        .withColumn("n_stations", F.sum("joined").over(market_window))
        .withColumn(
            "avg_price_eur",
            rounded_mean(F.sum("added").over(market_window), col("n_stations")),
        )
        .withColumn("revision_eur", revision.cast(PRICE_DIFFERENCE_TYPE))
        .drop("joined", "added")
    )
