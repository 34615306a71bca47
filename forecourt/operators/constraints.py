"""Integrity constraints for the stored tables. Parquet does not enforce them, so a job counts violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from forecourt import schemas
from forecourt.sources.tables import Tables


@dataclass(frozen=True)
class TableConstraints:
    columns: schemas.Columns
    unique: Sequence[Sequence[str]]
    nullable: Sequence[str] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)


# Unique keys, nullable columns, foreign keys and maximum string lengths of the four stored tables.
CONSTRAINTS = {
    "sources": TableConstraints(
        schemas.SOURCES,
        unique=[["id"], ["name"]],
        max_lengths={"name": 100, "kind": 10, "base_url": 500},
    ),
    "products": TableConstraints(
        schemas.PRODUCTS,
        unique=[["id"], ["source_id", "external_id"]],
        nullable=["url"],
        foreign_keys={"source_id": "sources"},
        max_lengths={"external_id": 100, "category": 50, "url": 500},
    ),
    "price_snapshots": TableConstraints(
        schemas.SNAPSHOTS,
        unique=[["id"], ["product_id", "collected_at"]],
        nullable=["price_pre_tax_eur"],
        foreign_keys={"product_id": "products"},
    ),
    "runs": TableConstraints(
        schemas.RUNS,
        unique=[["id"]],
        nullable=["finished_at"],
        foreign_keys={"source_id": "sources"},
        max_lengths={"status": 20},
    ),
}


def _violation_struct(
    rule: str, columns: Sequence[str], n_violations: Column
) -> Column:
    return struct(
        lit(rule).alias("rule"),
        lit(",".join(columns)).alias("column_names"),
        coalesce(n_violations, lit(0)).alias("n_violations"),
    )


def _aggregate_violations(df: DataFrame, *violations: Column) -> DataFrame:
    return df.agg(array(*violations).alias("findings"))


def _check_rows(
    df: DataFrame,
    constraints: TableConstraints,
    tables_by_name: Mapping[str, DataFrame],
) -> DataFrame:
    """Count not-null, max-length and foreign key violations in a single scan.

    Rows are pre-aggregated by foreign key before the join, so even a heavily skewed key is looked
    up only once.
    """
    required_columns = (
        name for name in constraints.columns if name not in constraints.nullable
    )
    predicates = {("not_null", name): isnull(name) for name in required_columns}
    for name, max_length in constraints.max_lengths.items():
        predicates["max_length", name] = length(name) > max_length
    counts = df.groupBy(*constraints.foreign_keys).agg(
        count("*").alias("n_rows"),
        *(
            count_if(predicate).alias(f"{rule}_{name}")
            for (rule, name), predicate in predicates.items()
        ),
    )
    violations = [
        _violation_struct(rule, [name], F.sum(f"{rule}_{name}"))
        for rule, name in predicates
    ]
    for name, parent_table in constraints.foreign_keys.items():
        parent_ids = (
            tables_by_name[parent_table]
            .select(col("id").alias(f"known_{name}"))
            .distinct()
        )
        counts = counts.join(parent_ids, col(name) == col(f"known_{name}"), "left")
        orphan_count = when(isnotnull(name) & isnull(f"known_{name}"), col("n_rows"))
        violations.append(_violation_struct("foreign_key", [name], F.sum(orphan_count)))
    return _aggregate_violations(counts, *violations)


def _check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count duplicates of a unique key in a separate scan that reads and shuffles only its columns."""
    key_counts = df.select(*key).dropna().groupBy(*key).count()
    return _aggregate_violations(
        key_counts, _violation_struct("unique", key, F.sum(col("count") - 1))
    )


def audit_constraints(tables: Tables) -> DataFrame:
    """Return the number of violating rows for each constraint, including those with no violations."""
    tables_by_name = {
        "sources": tables.sources,
        "products": tables.products,
        "price_snapshots": tables.snapshots,
        "runs": tables.runs,
    }
    violation_dfs = []
    for name, constraints in CONSTRAINTS.items():
        df = tables_by_name[name]
        reports = [_check_rows(df, constraints, tables_by_name)]
        reports += [_check_unique(df, key) for key in constraints.unique]
        table_name = lit(name).alias("table_name")
        violation_dfs += [
            report.select(table_name, inline("findings")) for report in reports
        ]
    return reduce(DataFrame.unionByName, violation_dfs)
