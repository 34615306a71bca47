"""Distinguish multiple fetches of the same file during decoding.

Readers and operators key files by day and name, so the fetch id is encoded as a file name suffix.
The encoded name has the same sort order as the (name, id) pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, lpad, nullif, split_part, when

# Sorts before any character that is valid in a file name.
SEPARATOR = "\0"


def with_unique_file_names(files_df: DataFrame) -> DataFrame:
    """Encode ``fetch_id`` into ``file_name`` so that each fetch has a unique name."""
    sort_key = lpad(F.hex(col("fetch_id").bitwiseXOR(-(1 << 63))), 16, "0")
    return files_df.withColumn(
        "file_name", concat_ws(SEPARATOR, "file_name", sort_key, "fetch_id")
    )


def with_fetch_ids(rows: DataFrame) -> DataFrame:
    """Decode ``file_name`` into the original name and ``fetch_id`` (null if none is encoded)."""
    name, fetch_id = (split_part("file_name", lit(SEPARATOR), lit(n)) for n in (1, 3))
    has_id = col("file_name").contains(SEPARATOR)
    name = when(has_id, name).otherwise(col("file_name"))
    fetch_id = when(has_id, nullif(fetch_id, lit("")).cast("bigint"))
    return rows.withColumns({"file_name": name, "fetch_id": fetch_id})
