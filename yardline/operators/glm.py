"""Linear and logistic regression where every pass over the rows is one Spark
aggregation and the driver only holds parameter-sized vectors and matrices.

Rows carry their covariates in an ``array<double>`` column.  Identical rows
are first collapsed to (x, count, sum of y), which bounds the table the
iterations scan by the number of distinct covariate rows, and the collapsed
table is checkpointed so that iterations neither recompute its lineage nor
depend on executors that may be lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.session import ensure_checkpoint_dir


def collapse_rows(df: DataFrame, x_col: str = "x", y_col: str = "y") -> DataFrame:
    """Distinct covariate rows with their multiplicity ``m`` and ``sy`` = sum of y."""
    ensure_checkpoint_dir(df.sparkSession)
    out = df.groupBy(F.col(x_col).alias("x")).agg(
        F.count(F.lit(1)).cast("double").alias("m"),
        F.sum(F.col(y_col).cast("double")).alias("sy"))
    return out.checkpoint(eager=True)


def fit_logistic_map(design: DataFrame, width: int, prior_sd: float = 5.0,
                     max_iter: int = 100, tol: float = 1e-10):
    """Posterior mode and Laplace covariance of a logistic regression.

    Model: P(y = 1) = 1 / (1 + e^-(a + x.b)) with independent Normal(0, prior_sd^2)
    priors on a and every entry of b.  Newton steps with step halving; each
    step is one aggregation of log-posterior, gradient and Hessian.
    Returns (beta, covariance, iterations, converged).
    """
    rows = collapse_rows(design)
    k = width + 1
    prec = 1.0 / (prior_sd * prior_sd)

    def evaluate(beta):
        """Log-posterior, gradient and negative Hessian at ``beta``."""
        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    m, sy = batch["m"].to_numpy(), batch["sy"].to_numpy()
                    x = np.column_stack([np.ones(len(batch)), np.stack(batch["x"]).astype(float)])
                    eta = x @ beta
                    p = np.exp(-np.logaddexp(0.0, -eta))
                    ll = sy @ eta - m @ np.logaddexp(0.0, eta)
                    hess = x.T @ (x * (m * p * (1.0 - p))[:, None])
                    yield pd.DataFrame({"v": [np.concatenate([[ll], x.T @ (sy - m * p), hess.ravel()])]})

        # the plan is the same in every step, so its code is generated once
        parts = rows.mapInPandas(sums, "v array<double>")
        row = parts.agg(*[F.sum(F.col("v")[i]) for i in range(1 + k + k * k)]).first()
        total = np.array([v or 0.0 for v in row])
        return (total[0] - 0.5 * prec * float(beta @ beta), total[1:1 + k] - prec * beta,
                total[1 + k:].reshape(k, k) + prec * np.eye(k))

    beta = np.zeros(k)
    obj, grad, hess = evaluate(beta)
    converged, it = False, 0
    for it in range(1, max_iter + 1):
        step = np.linalg.solve(hess, grad)
        scale = 1.0
        while True:
            cand = beta + scale * step
            c_obj, c_grad, c_hess = evaluate(cand)
            if c_obj >= obj - 1e-12 * abs(obj) or scale < 1e-6:
                break
            scale /= 2
        beta, obj, grad, hess = cand, c_obj, c_grad, c_hess
        if np.max(np.abs(scale * step)) < tol * (1 + np.max(np.abs(beta))):
            converged = True
            break
    return beta, np.linalg.inv(hess), it, converged


def quadratic_form(x: list[Column], matrix: np.ndarray) -> Column:
    """x M x' for a symmetric parameter-sized matrix, as a column expression."""
    total = F.lit(0.0)
    for i, one in enumerate(x):
        for j in range(i, len(x)):
            total = total + F.lit(float(matrix[i, j]) * (1.0 if i == j else 2.0)) * one * x[j]
    return total


def linear_form(x: list[Column], weights: np.ndarray) -> Column:
    """x . w as a column expression."""
    total = F.lit(0.0)
    for one, weight in zip(x, weights):
        total = total + F.lit(float(weight)) * one
    return total


@dataclass
class LeastSquares:
    """A least-squares fit, kept around the means so that large covariates cost no precision."""
    n: int
    mean_x: np.ndarray
    mean_y: float
    slopes: np.ndarray
    inverse: np.ndarray    # of the cross-products of the centred covariates
    variance: float        # of the residuals; NaN without degrees of freedom

    def coefficients(self) -> np.ndarray:
        """Intercept and slopes."""
        return np.concatenate([[self.mean_y - float(self.slopes @ self.mean_x)], self.slopes])

    def covariance(self) -> np.ndarray:
        """Covariance of intercept and slopes."""
        cross = -self.inverse @ self.mean_x
        corner = 1.0 / self.n - float(self.mean_x @ cross)
        return self.variance * np.block([[np.array([[corner]]), cross[None, :]], [cross[:, None], self.inverse]])

    def predict(self, x: list[Column]) -> tuple[Column, Column]:
        """Fitted value at covariates ``x``, and the standard error of a new observation there."""
        away = [one - F.lit(float(m)) for one, m in zip(x, self.mean_x)]
        spread = F.lit(1.0 + 1.0 / self.n) + quadratic_form(away, self.inverse)
        return F.lit(self.mean_y) + linear_form(away, self.slopes), F.sqrt(F.lit(self.variance) * spread)


def fit_least_squares(df: DataFrame, width: int, x_col: str = "x", y_col: str = "y") -> LeastSquares:
    """Ordinary least squares of y on an intercept and ``width`` covariates.

    Three aggregations: means, cross-products of centred covariates (so large raw
    values, such as a calendar year, do not cost precision), and the residual sum of
    squares.
    """
    feats = [F.col(x_col)[i].cast("double") for i in range(width)]
    y = F.col(y_col).cast("double")
    first = df.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"),
                   *[F.avg(f).alias(f"m{i}") for i, f in enumerate(feats)]).first()
    n, my = int(first["n"]), float(first["my"])
    mx = np.array([first[f"m{i}"] for i in range(width)], dtype=float)
    cx, cy = [f - F.lit(float(m)) for f, m in zip(feats, mx)], y - F.lit(my)
    row = df.agg(*[F.sum(cx[i] * cx[j]).alias(f"a{i}_{j}") for i in range(width) for j in range(i, width)],
                 *[F.sum(cx[i] * cy).alias(f"b{i}") for i in range(width)]).first()
    xtx = np.array([[row[f"a{min(i, j)}_{max(i, j)}"] for j in range(width)] for i in range(width)])
    slopes = np.linalg.solve(xtx, np.array([row[f"b{i}"] for i in range(width)]))
    residual = cy - linear_form(cx, slopes)
    rss = df.agg(F.sum(residual * residual)).first()[0]
    spare = n - (width + 1)
    return LeastSquares(n, mx, my, slopes, np.linalg.inv(xtx), rss / spare if spare > 0 else float("nan"))


def fit_ols(df: DataFrame, width: int, x_col: str = "x", y_col: str = "y"):
    """(coefficients, standard errors, n) of :func:`fit_least_squares`, intercept first."""
    fit = fit_least_squares(df, width, x_col, y_col)
    return fit.coefficients(), np.sqrt(np.diag(fit.covariance())), fit.n
