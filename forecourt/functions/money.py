"""Exact price arithmetic. Prices are decimals with scale 3 and are never converted to doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, try_divide, when

from forecourt.schemas import PRICE_TYPE, PRICE_TOTAL_TYPE, SHARE_TYPE

THOUSANDTH = Decimal("0.001")


def rounded_mean(total: Column, count: Column, dtype: str = PRICE_TYPE) -> Column:
    """Return ``total / count`` rounded once, half away from zero, or null if the count is 0.

    Spark's ``avg`` rounds to scale 7 first, and this double rounding can change the third decimal
    in groups of over 10,000 rows. Reducing the total's precision gives the quotient a scale of 18,
    enough for 10^14 rows.
    """
    return F.round(try_divide(total.cast("decimal(23,3)"), count), 3).cast(dtype)


def mean_price(price: Column | str = "price_eur") -> Column:
    """Aggregate non-null prices to their exact mean, rounded to three decimal places."""
    return rounded_mean(F.sum(price), F.count(price))


def sum_prices(price: Column | str = "price_eur") -> Column:
    """Aggregate prices to their exact sum."""
    return F.sum(price).cast(PRICE_TOTAL_TYPE)


def tax_share(price: Column, pre_tax_price: Column) -> Column:
    """Return tax as a share of the pump price, or null for a zero price or null pre-tax price."""
    return F.round(try_divide(price - pre_tax_price, price), 3).cast(SHARE_TYPE)


def to_thousandths(price: Column) -> Column:
    """Convert a price to integer thousandths, which are much faster than decimals in sliding windows."""
    return (price * 1000).cast("bigint")


def from_thousandths(thousandths: Column) -> Column:
    return thousandths * lit(THOUSANDTH)


def per_litre(per_1000_litres: Column) -> Column:
    """Convert a workbook price per 1000 litres to a price per litre, or null on overflow.

    This is the only place that rounds half to even. Three decimals per litre equal whole euros per
    1000 litres, and doubles represent .5 ties exactly, so ``rint`` adds no floating-point error.
    """
    whole_euros = rint(per_1000_litres)
    return when(
        F.abs(whole_euros) < 1e10,
        from_thousandths(whole_euros.cast("bigint")).cast(PRICE_TYPE),
    )
