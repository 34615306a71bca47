"""Join-based upserts and surrogate key generation for inserted rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

INSERT, UPDATE, KEEP = "insert", "update", "keep"
ID_BUCKETS = 4096
ROW_BITS = 33


def _struct_sql(alias: str, columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'{alias}.{name}' for name in columns)})"


def merge(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    version: Sequence[str] = (),
    fixed: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``incoming_df`` into ``existing_df`` and label each row with its merge ``action``.

    Both inputs must have the same columns and be unique on ``key_cols``. An incoming row overwrites
    the existing one, nulls included, unless the existing ``version`` is greater. This makes loads
    idempotent and order-independent. ``fixed`` columns are set on insert and never updated.
    """
    value_cols = [name for name in existing_df.columns if name not in key_cols]
    mutable_cols = [name for name in value_cols if name not in fixed]
    update_condition = f"new IS NOT NULL AND {_struct_sql('new', mutable_cols)} != {_struct_sql('old', mutable_cols)}"
    if version:
        update_condition += (
            f" AND {_struct_sql('new', version)} >= {_struct_sql('old', version)}"
        )
    action = (
        when(isnull("old"), INSERT).when(expr(update_condition), UPDATE).otherwise(KEEP)
    )

    def build_column_sql(name: str) -> str:
        use_incoming = (
            f"action = '{INSERT}'" if name in fixed else f"action != '{KEEP}'"
        )
        return f"IF({use_incoming}, new.{name}, old.{name}) AS {name}"

    values_struct = f"struct({', '.join(value_cols)})"
    return (
        existing_df.selectExpr(*key_cols, f"{values_struct} AS old")
        .join(
            incoming_df.selectExpr(*key_cols, f"{values_struct} AS new"),
            list(key_cols),
            "full",
        )
        .withColumn("action", action)
        .selectExpr(
            *key_cols, *(build_column_sql(name) for name in value_cols), "action"
        )
    )


def changes(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    version: Sequence[str] = (),
    fixed: Sequence[str] = (),
) -> DataFrame:
    """Return only the rows that ``merge`` would insert or update."""
    return merge(existing_df, incoming_df, key_cols, version, fixed).filter(
        col("action") != KEEP
    )


def fill_missing_ids(
    df: DataFrame, key_cols: Sequence[str], after: Column
) -> DataFrame:
    """Replace each null ``id`` with a unique id greater than ``after``.

    Rows are hashed into buckets that are numbered independently, with interleaved id sequences.
    This avoids a single-partition window and is deterministic across task retries. Unlike
    hash-based ids, these cannot collide.
    """
    row_number = F.row_number().over(
        Window.partitionBy("lane").orderBy(asc_nulls_first("id"), *key_cols)
    )
    new_id = after + 1 + (row_number - 1).cast("bigint") * ID_BUCKETS + col("lane")
    return (
        df.withColumn("lane", pmod(xxhash64(*key_cols), lit(ID_BUCKETS)))
        .withColumn("id", coalesce("id", new_id))
        .drop("lane")
    )


def assign_increasing_ids(
    df: DataFrame, order_by: Sequence[Column | str], after: Column
) -> DataFrame:
    """Add an ``id`` greater than ``after`` that increases with ``order_by``, which must have no ties.

    The sort is distributed, so ids have gaps between partitions.
    """
    return df.orderBy(*order_by).withColumn(
        "id", after + 1 + monotonically_increasing_id()
    )


def task_row_position() -> Column:
    """Return a struct of the partition id (``task``) and the index within that partition (``row``).

    The values are stable only once they have been written out.
    """
    row_index = monotonically_increasing_id() % (1 << ROW_BITS)
    return struct(spark_partition_id().alias("task"), row_index.alias("row"))


def max_id(*id_dfs: DataFrame) -> Column:
    """Return the maximum value across single-column DataFrames, with a lower bound of 0."""
    union_df = id_dfs[0].toDF("id")
    for id_df in id_dfs[1:]:
        union_df = union_df.union(id_df)
    return greatest(union_df.agg(F.max("id")).scalar(), lit(0))
