"""Text normalization for matching names regardless of case, accents and punctuation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, pandas_udf, regexp_replace, split

from forecourt.workers import register_pickle_by_value

register_pickle_by_value(__name__)

NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{Nd}]+"


def _normalize_nfkd_upper(texts: pd.Series) -> pd.Series:
    return texts.astype("string").str.normalize("NFKD").str.upper()


def _normalize_text(text: Column | str) -> Column:
    """Normalize text to uppercase NFKD.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct
    names to limit the cost.
    """
    return pandas_udf(_normalize_nfkd_upper, "string")(text)


def spelling_key(text: Column | str) -> Column:
    """Normalize a name to an alphanumeric key: ``" Área-24 h"`` becomes ``AREA24H``."""
    return regexp_replace(_normalize_text(text), NON_ALPHANUMERIC_PATTERN, "")


def plain_words(text: Column | str) -> Column:
    """Tokenize a name, stripping accents and dots: ``"Área S.L."`` becomes ``[AREA, SL]``."""
    cleaned_text = regexp_replace(
        _normalize_text(text), r"\p{M}|(?<=\b\p{L})\.(?=\p{L}\b)", ""
    )
    return array_remove(split(cleaned_text, NON_ALPHANUMERIC_PATTERN), "")
