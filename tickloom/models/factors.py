"""Extract common factors from a watch list's minute returns using principal component analysis (PCA).

Uses Knyazev's LOBPCG, so the covariance matrix is never built. A few trial vectors are stored with one row per
product and multiplied by the covariance through two joins with the returns. The Ritz vectors, their residuals and
their last update form the next trial vectors. Only matrices sized by the trial width are collected to the driver.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    concat,
    expr,
    get,
    lit,
    max_by,
    posexplode,
    sequence,
    signum,
    transform,
    var_pop,
    xxhash64,
    zip_with,
)

from tickloom import scratch
from tickloom.functions.columns import nested_literal
from tickloom.operators.returns import compute_log_returns
from tickloom.schemas import DOUBLE, INT, STRING, build_schema
from tickloom.sources.tables import create_empty_df

LOADING_SCHEMA = build_schema(
    component=INT, product_id=STRING, loading=DOUBLE, variance_share=DOUBLE
)

# Extra vectors tracked beyond those requested, so that nearly equal eigenvalues do not slow convergence.
_OVERSAMPLING_DIMS = 9
_RESIDUAL_TOLERANCE = 1e-8
# Anything below this fraction of the sum of squared returns is floating-point noise.
_NOISE_TOLERANCE = 1e-13


def principal_factors(bars: DataFrame, num_components: int = 3) -> DataFrame:
    """Compute each product's loadings on the leading principal components, treating missing returns as zero.

    Each component has unit norm and its largest-magnitude entry is positive. Zero-variance components are dropped.
    """
    spark = bars.sparkSession
    log_return = col("log_return")
    returns = scratch.materialize(compute_log_returns(bars).drop("close"), "returns")
    num_minutes = returns.select("start_time").distinct().count()
    if num_minutes < 2:
        return create_empty_df(spark, LOADING_SCHEMA)
    product_stats = returns.groupBy("product_id").agg(
        (F.sum(log_return) / num_minutes).alias("mean"),
        F.sum(log_return**2).alias("squares"),
        (
            F.count("*")
            * (
                var_pop(log_return)
                + avg(log_return) ** 2 * (1 - F.count("*") / num_minutes)
            )
        ).alias("scatter"),
    )
    product_stats = scratch.materialize(product_stats, "products")
    total_scatter, noise_floor = product_stats.agg(
        F.sum("scatter"), _NOISE_TOLERANCE * F.sum("squares")
    ).first()

    eigenvectors, eigenvalues = _find_leading_eigenvectors(
        returns, product_stats, num_components, noise_floor
    )
    variance_shares = [
        value / total_scatter
        for value in eigenvalues[:num_components].tolist()
        if value > noise_floor
    ]
    entries = eigenvectors.select(
        "product_id",
        posexplode(F.slice("trial", 1, len(variance_shares))).alias("axis", "entry"),
    )
    signs = entries.groupBy("axis").agg(
        max_by(signum("entry"), F.abs("entry")).alias("sign")
    )
    return scratch.join_summary(entries, signs, "axis").select(
        (col("axis") + 1).alias("component"),
        "product_id",
        (col("entry") * col("sign")).alias("loading"),
        get(nested_literal(variance_shares, "array<double>"), "axis").alias(
            "variance_share"
        ),
    )


def _find_leading_eigenvectors(
    returns: DataFrame,
    product_stats: DataFrame,
    num_components: int,
    noise_floor: float,
) -> tuple[DataFrame, np.ndarray]:
    """Return the scatter matrix's leading eigenvectors (first in each product's `trial` array) and eigenvalues."""
    block_size = num_components + _OVERSAMPLING_DIMS
    width = 3 * block_size
    random_init = transform(
        sequence(lit(1), lit(width)), lambda i: xxhash64("product_id", i) / 2.0**63
    )
    trials = product_stats.select("product_id", "mean", random_init.alias("trial"))
    while True:
        subspace = scratch.materialize_and_clean_up(
            returns.sparkSession,
            "spanned",
            partial(_apply_scatter_matrix, trials, returns, width),
        )
        eigenvalues, ritz_coeffs = _solve_rayleigh_ritz(
            _inner_products(subspace, width), block_size
        )
        zeros = np.zeros_like(ritz_coeffs)
        step_coeffs = ritz_coeffs * (np.arange(width) >= len(eigenvalues))[:, None]
        update_matrix = np.block(
            [
                [ritz_coeffs, -ritz_coeffs * eigenvalues, step_coeffs],
                [zeros, ritz_coeffs, zeros],
            ]
        )
        trials = subspace.select(
            "product_id",
            "mean",
            _multiply_by_matrix(concat("trial", "image"), update_matrix).alias("trial"),
        )
        trials = scratch.materialize(trials, "trials")
        width = update_matrix.shape[1]

        squared_residual_norms = [
            F.sum(get("trial", len(eigenvalues) + i) ** 2)
            for i in range(min(num_components, len(eigenvalues)))
        ]
        if (
            np.sqrt(trials.agg(*squared_residual_norms).first())
            <= _RESIDUAL_TOLERANCE * eigenvalues[:num_components] + noise_floor
        ).all():
            return trials, eigenvalues


def _apply_scatter_matrix(
    trials: DataFrame, returns: DataFrame, width: int
) -> DataFrame:
    """Add an `image` column: the returns' scatter matrix multiplied by each trial vector."""

    def weighted_sums(weight_col: str, vector_col: str) -> Column:
        return expr(
            f"array({', '.join(f'sum({weight_col} * {vector_col}[{i}])' for i in range(width))})"
        )

    means = nested_literal(
        trials.agg(weighted_sums("mean", "trial")).first()[0], "array<double>"
    )
    centred = zip_with(
        weighted_sums("log_return", "trial"), means, lambda score, mean: score - mean
    )
    scores = (
        returns.join(trials, "product_id")
        .groupBy("start_time")
        .agg(centred.alias("scores"))
    )
    by_product = scratch.join_summary(returns, scores, "start_time").groupBy(
        "product_id"
    )
    return trials.join(
        by_product.agg(weighted_sums("log_return", "scores").alias("image")),
        "product_id",
    )


def _inner_products(subspace: DataFrame, width: int) -> np.ndarray:
    """Return the trial-by-trial and trial-by-image inner product matrices, stacked horizontally."""
    entries = subspace.select(
        posexplode("trial").alias("row", "left"), concat("trial", "image").alias("both")
    )
    entries = entries.select("row", "left", posexplode("both").alias("column", "right"))
    matrix = np.zeros((width, 2 * width))
    for row, column, value in (
        entries.groupBy("row", "column")
        .agg(F.sum(col("left") * col("right")))
        .collect()
    ):
        matrix[row, column] = value
    return matrix


def _solve_rayleigh_ritz(
    inner_products: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest Ritz values and their orthonormal Ritz vectors' coefficients in the trial basis."""
    gram, projected = np.hsplit(inner_products, 2)
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(gram / norms / norms[:, None])
    is_independent = gram_eigenvalues > 1e-10
    basis = (
        gram_eigenvectors[:, is_independent]
        / np.sqrt(gram_eigenvalues[is_independent])
        / norms[:, None]
    )
    ritz_values, rotation = np.linalg.eigh(basis.T @ projected @ basis)
    return ritz_values[::-1][:count], basis @ rotation[:, ::-1][:, :count]


def _multiply_by_matrix(row: Column, matrix: np.ndarray) -> Column:
    def dot(column: Column) -> Column:
        return aggregate(
            zip_with(row, column, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    return transform(nested_literal(matrix.T.tolist(), "array<array<double>>"), dot)
