"""Separate brand and location effects on price with a two-way ridge regression per fuel.

Given the province effects, a brand's effect is its sum of residuals divided by (its count + 1).
Substituting this closed form leaves a linear system in the province effects only, so the long tail
of brands never enters the solver. The system is solved by the conjugate gradient method, with all
vectors stored in DataFrames.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, when

from forecourt.operators.groups import join_group_summary
from forecourt.scratch import IterationCheckpoint, materialize

log = logging.getLogger(__name__)

BRAND = ["category", "brand"]
PROVINCE = ["category", "province"]
# Maximum residual allowed in any province's equation, in euros per price observation.
TOLERANCE = 1e-12


def _aggregate_brand_province_cells(latest_prices_df: DataFrame) -> DataFrame:
    """Aggregate prices by fuel, brand and province.

    ``n`` is the price count and ``excess`` is the summed deviation from the fuel's ``mean``.
    """
    cells_df = (
        latest_prices_df.filter(col("price_eur") > 0)
        .dropna(subset=["brand", "province"])
        .groupBy("category", "brand", "province")
        .agg(F.count("*").alias("n"), F.sum("price_eur").alias("total"))
    )
    fuel_means_df = cells_df.groupBy("category").agg(
        (F.sum("total").cast("double") / F.sum("n")).alias("mean")
    )
    excess = col("total") - col("n") * col("mean")
    return cells_df.join(broadcast(fuel_means_df), "category").withColumn(
        "excess", excess
    )


def _estimate_brand_effects(cells_df: DataFrame, residual: Column) -> DataFrame:
    """Compute the ridge estimate of each brand's effect from the per-cell ``residual``."""
    return cells_df.groupBy(*BRAND).agg(
        (F.sum(residual) / (F.sum("n") + 1)).alias("brand_effect")
    )


def _partial_out_brand_effects(cells_df: DataFrame, cell_total: Column) -> DataFrame:
    """Subtract the brand effects from ``cell_total`` and sum the result by province as ``net``."""
    joined_df = join_group_summary(
        cells_df, _estimate_brand_effects(cells_df, cell_total), BRAND
    )
    net = F.sum(cell_total - col("n") * col("brand_effect"))
    return joined_df.groupBy(*PROVINCE).agg(
        net.alias("net"), F.sum("n").alias("n_prices")
    )


def _with_preconditioned_residual(
    cells_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Add the preconditioned residual (``guess``) and its product with the system matrix (``pull``)."""
    state_df = state_df.withColumn("guess", col("residual") / (col("n_prices") + 1))
    joined_df = join_group_summary(
        cells_df, state_df.select(*PROVINCE, "guess"), PROVINCE
    )
    matvec_df = _partial_out_brand_effects(joined_df, col("n") * col("guess")).drop(
        "n_prices"
    )
    return (
        state_df.join(matvec_df, PROVINCE)
        .withColumn("pull", expr("net + guess"))
        .drop("net")
    )


def _conjugate_gradient_step(state_df: DataFrame) -> DataFrame:
    """Run one iteration per fuel, using the Chronopoulos-Gear variant to need only one aggregation."""
    dot_products_df = state_df.groupBy("category").agg(
        expr("sum(residual * guess) AS new_error"),
        expr("sum(pull * guess) AS stiffness"),
    )
    return (
        state_df.join(broadcast(dot_products_df), "category")
        .withColumn("turn", expr("zeroifnull(try_divide(new_error, error))"))
        .withColumn(
            "bend", expr("stiffness - zeroifnull(try_divide(turn * new_error, step))")
        )
        .selectExpr(
            *PROVINCE,
            "n_prices",
            "effect",
            "residual",
            "new_error AS error",
            "zeroifnull(try_divide(new_error, bend)) AS step",
            "guess + turn * direction AS direction",
            "pull + turn * image AS image",
        )
        .withColumn("effect", expr("effect + step * direction"))
        .withColumn("residual", expr("residual - step * image"))
    )


def _solve_province_effects(cells_df: DataFrame) -> DataFrame:
    """Run conjugate gradient to ``TOLERANCE``, preconditioned by each province's price count."""
    zero_columns = dict.fromkeys(
        ["effect", "direction", "image", "error", "step"], lit(0.0)
    )
    state_df = _partial_out_brand_effects(cells_df, col("excess")).withColumnRenamed(
        "net", "residual"
    )
    state_df = state_df.withColumns(zero_columns)
    checkpoint = IterationCheckpoint()
    for iteration in count():
        state_df, metrics = checkpoint.advance(
            _with_preconditioned_residual(cells_df, state_df),
            worst=F.max(F.abs("guess")),
        )
        if (metrics["worst"] or 0) <= TOLERANCE:
            log.info("the price levels converged after %d steps", iteration)
            return state_df.select(*PROVINCE, "effect")
        state_df = _conjugate_gradient_step(state_df)


def compute_adjusted_prices(latest_prices_df: DataFrame) -> DataFrame:
    """Return each brand's price level controlling for province, and each province's for brand."""
    cells_df = materialize(_aggregate_brand_province_cells(latest_prices_df))
    province_effects_df = _solve_province_effects(cells_df)
    n_prices = F.sum("n")
    province_effect = col("effect")
    brand_effect = F.sum(col("excess") - col("n") * province_effect) / (n_prices + 1)
    dimension_effect = when(col("dimension") == "brand", brand_effect).otherwise(
        F.max(province_effect)
    )
    id_columns = ["category", "mean", "n", "excess", "effect"]
    return (
        join_group_summary(cells_df, province_effects_df, PROVINCE)
        .unpivot(id_columns, ["brand", "province"], "dimension", "name")
        .groupBy("category", "dimension", "name")
        .agg(
            n_prices.alias("n_prices"),
            (F.max("mean") + dimension_effect).alias("adjusted_price"),
        )
    )
