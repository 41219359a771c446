"""Decompose accuracy into branch levels and product effects using ridge regression.

Given the branch levels, each product's optimal effect has a closed form. Substituting it leaves one linear equation per
branch, solved by the conjugate gradient method with one pass over the branch-product totals per iteration. Vectors are
columns of a per-branch DataFrame; the Chronopoulos and Gear (1989) variant needs one dot-product reduction per iteration.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.functions.accuracy import export_accuracy
from tallyhouse.operators.series import PRODUCT_KEY
from tallyhouse.plans.scratch import materialize, materialize_with_metrics


def fit_branch_and_product_effects(
    history: DataFrame, penalty: float = 50.0, tolerance: float = 1e-3
) -> DataFrame:
    """Minimise the squared residuals plus ``penalty`` times the squared product effects, to within ``tolerance``."""
    row_count = col("rows")
    damping = col("damping")
    totals = history.groupBy(*PRODUCT_KEY).agg(
        count("*").alias("rows"), F.sum(export_accuracy()).alias("total")
    )
    product_columns = {
        "damping": 1 / (_sum_over_product(row_count) + penalty),
        "product_total": _sum_over_product(col("total")),
    }
    totals = materialize(totals.withColumns(product_columns), "cells")
    equations = totals.groupBy("branch_cd").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(col("total") - row_count * damping * col("product_total")).alias(
            "residual"
        ),
        # The system is diagonally dominant by this margin, so residuals below it bound the error of every level.
        (F.sum(row_count * damping * penalty) * tolerance).alias("allowed_residual"),
    )
    branches = _solve_branch_levels(equations, totals)
    products = (
        totals.join(branches, "branch_cd")
        .groupBy("prod_cd")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum((col("total") - row_count * col("level")) * damping).alias("level"),
        )
    )
    return _format_factor_effects(branches, "branch", "branch_cd").union(
        _format_factor_effects(products, "product", "prod_cd")
    )


def _solve_branch_levels(equations: DataFrame, totals: DataFrame) -> DataFrame:
    """Solve for each branch's ``level`` using the preconditioned conjugate gradient method."""
    initial_state = equations.withColumns(
        dict.fromkeys(["level", "direction", "direction_image"], lit(0.0))
    )
    branches, metrics = materialize_with_metrics(
        initial_state, "levels", count=count("*")
    )
    preconditioned_residual = col("residual") / col("row_count")
    alpha = 1.0
    rho = float("inf")
    for _ in range(2 * metrics["count"] + 10):
        branches, metrics = materialize_with_metrics(
            _add_matrix_vector_product(
                branches.withColumn("scaled", preconditioned_residual), totals
            ),
            "levels",
            energy=F.sum(col("scaled") * col("residual")),
            curvature=F.sum(col("scaled") * col("image")),
            unsettled=count_if(F.abs("residual") > col("allowed_residual")),
        )
        if not metrics["unsettled"]:
            return branches
        beta = metrics["energy"] / rho
        rho = metrics["energy"]
        alpha = rho / (metrics["curvature"] - beta * rho / alpha)
        direction = col("scaled") + beta * col("direction")
        direction_image = col("image") + beta * col("direction_image")
        branches = branches.withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "level": col("level") + alpha * direction,
                "residual": col("residual") - alpha * direction_image,
            }
        )
    raise ArithmeticError(
        "The branch levels did not converge; the tolerance is too tight for floating point."
    )


def _add_matrix_vector_product(branches: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``image``, the product of the coefficient matrix and the ``scaled`` vector."""
    product_adjustment = (
        col("rows") * col("damping") * _sum_over_product(col("rows") * col("scaled"))
    )
    state = branches.drop("image")
    terms = totals.join(state, "branch_cd").withColumn(
        "term", col("rows") * col("scaled") - product_adjustment
    )
    return state.join(
        terms.groupBy("branch_cd").agg(F.sum("term").alias("image")), "branch_cd"
    )


def _sum_over_product(value: Column) -> Column:
    """Sum ``value`` per product. Each window partition has at most one row per branch."""
    return F.sum(value).over(Window.partitionBy("prod_cd"))


def _format_factor_effects(df: DataFrame, factor: str, key_column: str) -> DataFrame:
    factor_columns = lit(factor).alias("factor"), col(key_column).cast("string").alias(
        "factor_cd"
    )
    return df.select(*factor_columns, "row_count", col("level").alias("effect"))
