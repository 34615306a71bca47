"""Parsing of the station feed's numeric strings, which use a decimal comma."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, regexp_extract, replace, when

from forecourt.schemas import PRICE_TYPE

# Stricter than a cast, which accepts "NaN" and "1d". (?U) makes \s match Unicode whitespace, such as
# the non-breaking spaces the feed uses as padding.
PADDED_NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def extract_number_string(raw_value: Column | str) -> Column:
    """Trim a numeric string and replace its decimal comma with a point. Return null if not numeric."""
    number_str = nullif(regexp_extract(raw_value, PADDED_NUMBER_PATTERN, 1), lit(""))
    return replace(number_str, lit(","), lit("."))


def is_not_blank(raw_value: Column) -> Column:
    """Check whether a string contains any non-whitespace character."""
    return (raw_value != "") & raw_value.rlike(r"(?U)\S")


def parse_price(number_str: Column) -> Column:
    """Parse a numeric string as a price, rounding half away from zero. Return null on overflow.

    Values in scientific notation are range-checked first, because rescaling a decimal such as
    ``1e-999999999`` would stall the task.
    """
    magnitude = F.abs(number_str.cast("double"))
    has_no_exponent = ~number_str.contains("e") & ~number_str.contains("E")
    bounded_str = (
        when(has_no_exponent, number_str)
        .when(magnitude < 1e-4, "0")
        .when(magnitude < 1e8, number_str)
    )
    return bounded_str.try_cast(PRICE_TYPE)
