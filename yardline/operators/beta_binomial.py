"""Beta-binomial prior per group by maximum likelihood, from count histograms.

For pairs (x successes of n trials) the beta-binomial log-likelihood is, up
to a constant, sum_j [A_j ln(a + j) + B_j ln(b + j) - C_j ln(a + b + j)]
where A_j, B_j and C_j count the pairs with x > j, n - x > j and n > j.  So a
group is summarised by three histograms of its distinct counts, and past small
j only the runs between them matter (see :class:`Counts`).  The histograms are built with one ``groupBy``; each
group's fit then runs in ``applyInPandas`` on that bounded table: the mean
mu = a / (a + b) is solved by safeguarded Newton steps (the likelihood is
concave in mu for a fixed a + b) for a whole grid of log(a + b) values at once, and the grid is
refined by successively finer grids, capped from above.  A capped group
shows no overdispersion.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CONCENTRATION = 1e6
MIN_CONCENTRATION = 1e-4


HEAD = 256   # counts up to this j are summed term by term; beyond it, by runs


class Counts:
    """How many of a group's values exceed j, for every j: one of A, B or C.

    Built from the distinct ``values`` and how often each occurs.  The numbers are
    kept term by term below ``HEAD`` and as constant runs between distinct values
    above, where the sums sum_j c_j f(s + j) are taken run by run in closed form
    (log-gamma, digamma and trigamma differences, whose series are exact to double
    precision at arguments of at least ``HEAD``).  Memory and time are thus bounded
    by the number of distinct values, however large the values are.
    """

    def __init__(self, values: np.ndarray, times: np.ndarray):
        order = np.argsort(values)
        values, times = values[order].astype(np.int64), times[order].astype(float)
        at_least = np.append(np.cumsum(times[::-1])[::-1], 0.0)   # pairs from each value on
        top = min(int(values[-1]), HEAD) if len(values) else 0
        self.head = at_least[np.searchsorted(values, np.arange(top), side="right")]
        self.j = np.arange(top, dtype=float)
        large = values > HEAD
        self.hi = values[large].astype(float)
        self.lo = np.concatenate([[float(HEAD)], self.hi])[:len(self.hi)]
        self.cnt = at_least[:-1][large]

    def any(self) -> bool:
        return bool(self.head.any() or self.cnt.any())

    def total(self) -> float:
        return float(self.head.sum() + (self.cnt * (self.hi - self.lo)).sum())

    def _runs(self, fn, shift):
        if not len(self.cnt):
            return np.zeros(shift.shape[0])
        return (self.cnt * (fn(shift + self.hi) - fn(shift + self.lo))).sum(axis=1)

    def log_sum(self, shift):
        """sum_j c_j ln(shift + j) for every row of ``shift`` (shape (k, 1))."""
        return (self.head * np.log(shift + self.j)).sum(axis=1) + self._runs(_lgamma_large, shift)

    def inv_sum(self, shift):
        """sum_j c_j / (shift + j)."""
        return (self.head / (shift + self.j)).sum(axis=1) + self._runs(_digamma_large, shift)

    def inv2_sum(self, shift):
        """sum_j c_j / (shift + j)^2."""
        return (self.head / (shift + self.j) ** 2).sum(axis=1) - self._runs(_trigamma_large, shift)


def _lgamma_large(z):
    """ln Gamma(z) for z >= HEAD (Stirling series)."""
    r = 1.0 / z
    r2 = r * r
    return ((z - 0.5) * np.log(z) - z + 0.5 * np.log(2.0 * np.pi)
            + r * (1.0 / 12 - r2 * (1.0 / 360 - r2 / 1260)))


def _digamma_large(z):
    """digamma(z) for z >= HEAD (asymptotic series)."""
    r2 = 1.0 / (z * z)
    return np.log(z) - 0.5 / z - r2 * (1.0 / 12 - r2 * (1.0 / 120 - r2 / 252))


def _trigamma_large(z):
    """trigamma(z) for z >= HEAD (asymptotic series)."""
    r = 1.0 / z
    r2 = r * r
    return r + 0.5 * r2 + r * r2 * (1.0 / 6 - r2 * (1.0 / 30 - r2 / 42))


def _best_means(phis: np.ndarray, A: Counts, B: Counts) -> np.ndarray:
    """For each concentration in ``phis``, the mean maximising the likelihood.

    The likelihood is concave in the mean, so Newton steps kept inside a
    shrinking bracket (bisection when a step leaves it) converge; all
    concentrations are solved together.
    """
    lo = np.full(phis.shape, 1e-12)
    hi = np.full(phis.shape, 1.0 - 1e-12)
    if not A.any():
        return lo
    if not B.any():
        return hi
    ph = phis[:, None]
    m = np.full(phis.shape, A.total() / (A.total() + B.total()))
    for _ in range(100):
        mm = m[:, None]
        sa, sb = mm * ph, (1.0 - mm) * ph
        slope = A.inv_sum(sa) - B.inv_sum(sb)
        curve = -phis * (A.inv2_sum(sa) + B.inv2_sum(sb))
        up = slope > 0
        lo = np.where(up, m, lo)
        hi = np.where(up, hi, m)
        step = m - slope / curve
        bad = ~((step > lo) & (step < hi))
        new = np.where(bad, 0.5 * (lo + hi), step)
        if np.max(np.abs(new - m)) < 1e-15:
            return new
        m = new
    return m


def _profile(ts: np.ndarray, A: Counts, B: Counts, C: Counts):
    """Profile log-likelihood over log-concentrations ``ts`` and the best means."""
    phis = np.exp(ts)
    mus = _best_means(phis, A, B)
    a, b, ph = (mus * phis)[:, None], ((1.0 - mus) * phis)[:, None], phis[:, None]
    ll = A.log_sum(a) + B.log_sum(b) - C.log_sum(ph)
    return ll, mus


def fit_histograms(A: Counts, B: Counts, C: Counts, cap: float = MAX_CONCENTRATION):
    """(alpha, beta, capped) maximising the likelihood given the three histograms."""
    ts = np.linspace(np.log(MIN_CONCENTRATION), np.log(cap), 161)
    for _ in range(4):
        ll, mus = _profile(ts, A, B, C)
        i = int(np.argmax(ll))
        if i == len(ts) - 1 and ts[-1] >= np.log(cap):
            return mus[i] * cap, (1.0 - mus[i]) * cap, True
        ts = np.linspace(ts[max(i - 1, 0)], ts[min(i + 1, len(ts) - 1)], 41)
    ll, mus = _profile(ts, A, B, C)
    i = int(np.argmax(ll))
    phi = float(np.exp(ts[i]))
    return mus[i] * phi, (1.0 - mus[i]) * phi, False


def fit_beta_binomial(pairs: DataFrame, group_cols: Sequence[str], x_col: str = "x",
                      n_col: str = "n", cap: float = MAX_CONCENTRATION) -> DataFrame:
    """One row per group: ``players`` (pairs used), ``alpha``, ``beta``, ``prior_mean``, ``capped``.

    ``pairs`` must hold integer x and n with 0 <= x <= n and n >= 1.
    """
    group_cols = list(group_cols)
    x, n = F.col(x_col).cast("long"), F.col(n_col).cast("long")
    kinds = F.array(F.struct(F.lit(0).alias("kind"), x.alias("v")),
                    F.struct(F.lit(1).alias("kind"), (n - x).alias("v")),
                    F.struct(F.lit(2).alias("kind"), n.alias("v")))
    hist = (pairs.select(*group_cols, F.explode(kinds).alias("h"))
                 .groupBy(*group_cols, F.col("h.kind").alias("kind"), F.col("h.v").alias("v"))
                 .agg(F.count(F.lit(1)).alias("cnt")))
    key_fields = [f for f in hist.schema.fields if f.name in group_cols]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    schema += (", players long, alpha double, beta double, prior_mean double,"
               " capped boolean")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        kinds = [pdf[pdf["kind"] == k] for k in range(3)]
        A, B, C = (Counts(k["v"].to_numpy(), k["cnt"].to_numpy()) for k in kinds)
        players = int(kinds[2]["cnt"].sum())
        alpha, beta, capped = fit_histograms(A, B, C, cap)
        row = {c: pdf[c].iloc[0] for c in group_cols}
        row.update(players=players, alpha=alpha, beta=beta,
                   prior_mean=alpha / (alpha + beta), capped=bool(capped))
        return pd.DataFrame([row])

    # An explicit partition count keeps adaptive execution from packing every
    # (small) group into one Python worker; the grouping reuses this layout.
    parallel = pairs.sparkSession.sparkContext.defaultParallelism
    return (hist.repartition(parallel, *group_cols)
                .groupBy(*group_cols).applyInPandas(fit, schema))
