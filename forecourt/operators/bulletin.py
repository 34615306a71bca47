"""Unpivot the bulletin's wide sheets into weekly country prices.

Country blocks vary in position and width between workbooks, so columns are identified by header and
rows by date. Every workbook repeats earlier weeks and may revise them. A *statement* is one
workbook's price record for one country, fuel and week.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    max_by,
    regexp_extract,
    shiftleft,
    struct,
    to_json,
    when,
)

from forecourt.functions.labels import (
    build_bulletin_title,
    map_values,
    build_product_key,
)
from forecourt.functions.money import per_litre
from forecourt.operators.groups import latest_per_key
from forecourt.schemas import FILE_KEY

# Workbook layout: price sheet names, the price column header pattern, its fuel codes, and the first
# data row. Requiring a two-letter country code includes EU but excludes the euro area.
SHEET_KINDS = {"Prices with taxes": "with_tax", "Prices wo taxes": "wo_tax"}
PRICE_HEADER_PATTERN = r"\A([A-Z]{2})_price_(with|wo)_tax_(euro95|diesel)\z"
HEADER_FUELS = {"euro95": "g95", "diesel": "diesel"}
FIRST_WEEK_ROW = 3

SERIES_WEEK_KEY = ("country", "category", "week")


def extract_sheet_headers(cells: DataFrame) -> DataFrame:
    """Return each sheet's distinct price columns (``is_column``) and week rows (``is_week``).

    All other cells collapse into placeholder rows, so a workbook without prices is still listed.
    """
    is_column = (col("row_no") == 0) & col("text_value").rlike(PRICE_HEADER_PATTERN)
    is_row_header = (col("row_no") >= FIRST_WEEK_ROW) & (col("col_no") == 0)
    is_week = is_row_header & col("date_value").isNotNull()
    header = when(is_column, col("text_value"))
    return cells.select(
        *FILE_KEY,
        "sheet",
        is_column.alias("is_column"),
        when(is_column, col("col_no")).alias("col_no"),
        regexp_extract(header, PRICE_HEADER_PATTERN, 1).alias("country"),
        map_values(regexp_extract(header, PRICE_HEADER_PATTERN, 3), HEADER_FUELS).alias(
            "category"
        ),
        is_week.alias("is_week"),
        when(is_week, col("row_no")).alias("row_no"),
        when(is_week, col("date_value")).alias("week"),
    ).distinct()


def _filter_price_sheets(df: DataFrame) -> DataFrame:
    return df.filter(col("sheet").isin(*SHEET_KINDS)).withColumn(
        "price_kind", map_values(col("sheet"), SHEET_KINDS)
    )


def _unpivot_cells(cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Join price cells to their column and row headers.

    The join keys include the column or row number, so even one very large workbook is distributed
    across the cluster.
    """
    sheet_key = [*FILE_KEY, "price_kind"]
    headers = _filter_price_sheets(
        extract_sheet_headers(cells) if headers is None else headers
    )
    columns = headers.filter("is_column").select(
        *sheet_key, "col_no", "country", "category"
    )
    weeks = headers.filter("is_week").select(*sheet_key, "row_no", "week")
    data_cells = _filter_price_sheets(cells).filter(col("row_no") >= FIRST_WEEK_ROW)
    numeric_cells = data_cells.filter(col("number_value").isNotNull()).select(
        *sheet_key,
        "row_no",
        "col_no",
        per_litre(col("number_value")).alias("price_per_litre"),
    )
    return (
        numeric_cells.filter(col("price_per_litre").isNotNull())
        .join(columns, [*sheet_key, "col_no"])
        .join(weeks, [*sheet_key, "row_no"])
        .select(*sheet_key, "row_no", "col_no", *SERIES_WEEK_KEY, "price_per_litre")
    )


def extract_price_cells(cells: DataFrame) -> DataFrame:
    """Return one row per numeric cell in a price column and week row, as a price per litre.

    The sheet name determines whether a price includes tax, regardless of the column header.
    """
    return _unpivot_cells(cells).distinct()


def statements(cells: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Pivot to taxed and pre-tax prices per workbook, country, fuel and week; either may be null.

    If a workbook has a duplicate week or header, the last cell is used. ``n_cells`` is the number
    of input rows aggregated into a statement. Pass ``headers`` from ``extract_sheet_headers`` to
    scan the cells only once.
    """

    def last_price(price_kind: str) -> Column:
        position = shiftleft(col("row_no").cast("bigint"), 32) + col("col_no")
        return max_by(
            "price_per_litre", when(col("price_kind") == price_kind, position)
        )

    return (
        _unpivot_cells(cells, headers)
        .groupBy(*FILE_KEY, *SERIES_WEEK_KEY)
        .agg(
            last_price("with_tax").alias("price_eur"),
            last_price("wo_tax").alias("price_pre_tax_eur"),
            count("*").alias("n_cells"),
        )
    )


def _filter_taxed_prices(statements_df: DataFrame) -> DataFrame:
    """Drop pre-tax-only statements, which must not create a snapshot or overwrite an older one."""
    return statements_df.filter(col("price_eur").isNotNull()).drop("n_cells")


def get_current_prices(statements_df: DataFrame) -> DataFrame:
    """Return each week's prices from the latest workbook that has a taxed price for it."""
    return latest_per_key(
        _filter_taxed_prices(statements_df), SERIES_WEEK_KEY, list(FILE_KEY)
    )


def workbook_counters(statements_df: DataFrame) -> DataFrame:
    """Count price cells, accepted statements and skipped pre-tax-only statements per workbook."""
    return statements_df.groupBy(*FILE_KEY).agg(
        F.sum("n_cells").alias("n_items"),
        count("price_eur").alias("items_ok"),
        count_if(col("price_eur").isNull()).alias("items_failed"),
    )


def build_product_updates(statements_df: DataFrame) -> DataFrame:
    """Build a product row for each country and fuel with any price, even if only pre-tax."""
    series_key = ["country", "category"]
    return latest_per_key(
        statements_df.select(*series_key, *FILE_KEY), series_key, list(FILE_KEY)
    ).select(
        build_product_key("country").alias("external_id"),
        "category",
        build_bulletin_title().alias("title"),
        to_json(struct("country")).alias("attrs"),
        *FILE_KEY,
    )


def build_price_updates(statements_df: DataFrame) -> DataFrame:
    """Build price updates from the workbooks, keyed like the store's snapshots."""
    return get_current_prices(statements_df).select(
        col("country").alias("owner"),
        build_product_key("country").alias("external_id"),
        col("week").alias("collected_at"),
        "price_eur",
        "price_pre_tax_eur",
        *FILE_KEY,
    )


def find_revisions(statements_df: DataFrame) -> DataFrame:
    """Return statements whose prices differ from the previous workbook's for the same week.

    Duplicate cells are already aggregated, so each window partition has one row per workbook.
    """
    revision_window = Window.partitionBy(*SERIES_WEEK_KEY).orderBy(*FILE_KEY)
    prices = struct("price_eur", "price_pre_tax_eur")
    return (
        _filter_taxed_prices(statements_df)
        .withColumn("old", lag(prices).over(revision_window))
        .filter(col("old") != prices)
        .select(
            *SERIES_WEEK_KEY,
            *FILE_KEY,
            col("old.price_eur").alias("old_price"),
            col("price_eur").alias("new_price"),
            col("old.price_pre_tax_eur").alias("old_pre_tax"),
            col("price_pre_tax_eur").alias("new_pre_tax"),
        )
    )
