"""Exact posterior of a logit intercept from counts, for any number of groups.

A group with k successes of n Bernoulli trials and a Normal(0, sd^2) prior
on the log-odds a has log-posterior k*a - n*softplus(a) - a^2 / (2 sd^2).
Each group's row is exploded into a grid of points over c +/- 25 s, where c
is the empirical log-odds and s its standard error, and the posterior is
integrated there.  Work is (groups x points) rows; the window that finds
each group's maximum and cumulative mass spans one group's grid only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_POINTS = 20001
HALF_WIDTH = 25.0


def softplus(a: Column) -> Column:
    """log(1 + e^a) without overflow."""
    return F.greatest(a, F.lit(0.0)) + F.log1p(F.exp(-F.abs(a)))


def logistic(a: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-a))


def posterior_grid(counts: DataFrame, group_cols: Sequence[str], prior_sd: float = 5.0,
                   points: int = DEFAULT_POINTS, half_width: float = HALF_WIDTH) -> DataFrame:
    """One row per group and grid point: ``a``, weight ``w`` (max 1), ``_i``, ``c``."""
    k, n = F.col("k").cast("double"), F.col("n").cast("double")
    c = F.log((k + 0.5) / (n - k + 0.5))
    s = F.sqrt(1.0 / (k + 0.5) + 1.0 / (n - k + 0.5))
    g = (counts.withColumn("c", c).withColumn("s", s)
               .withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))))
    a = F.col("c") + F.col("s") * (F.lit(-half_width)
                                   + F.lit(2.0 * half_width / (points - 1)) * F.col("_i"))
    g = g.withColumn("a", a)
    g = g.withColumn("lp", F.col("k") * F.col("a") - F.col("n") * softplus(F.col("a"))
                     - F.col("a") * F.col("a") / (2.0 * prior_sd * prior_sd))
    whole = Window.partitionBy(*group_cols)
    return g.withColumn("w", F.exp(F.col("lp") - F.max("lp").over(whole)))


def summarize_posterior(counts: DataFrame, group_cols: Sequence[str], prior_sd: float = 5.0,
                        points: int = DEFAULT_POINTS) -> DataFrame:
    """Per group: n, k, alpha mean/sd/2.5%/97.5% quantiles, and moments of p.

    ``p_mean`` = E[p], ``p_var`` = Var[p], ``p_pq`` = E[p(1 - p)] with
    p = 1 / (1 + e^-a).  Moments are centred on the grid centre to keep
    precision when the posterior is narrow; quantiles interpolate the
    trapezoid cumulative mass linearly between grid points.
    """
    g = posterior_grid(counts, group_cols, prior_sd, points)
    ordered = Window.partitionBy(*group_cols).orderBy("_i")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols).orderBy("_i").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    first_w, last_w = F.first("w").over(whole), F.last("w").over(whole)
    # trapezoid cumulative mass up to each grid point, and in total
    g = (g.withColumn("_cum", F.sum("w").over(running) - (F.col("w") + first_w) / 2)
          .withColumn("_tot", F.sum("w").over(whole) - (first_w + last_w) / 2))
    g = g.withColumn("_F", F.col("_cum") / F.col("_tot"))
    g = (g.withColumn("_F_prev", F.lag("_F").over(ordered))
          .withColumn("_a_prev", F.lag("a").over(ordered)))
    d = F.col("a") - F.col("c")
    p = logistic(F.col("a"))
    pc = logistic(F.col("c"))

    def quantile(q: float) -> Column:
        hit = (F.col("_F_prev") < q) & (F.col("_F") >= q)
        interp = F.col("_a_prev") + (F.lit(q) - F.col("_F_prev")) / (
            F.col("_F") - F.col("_F_prev")) * (F.col("a") - F.col("_a_prev"))
        return F.max(F.when(hit, interp))

    agg = g.groupBy(*group_cols, "n", "k", "c").agg(
        F.sum("w").alias("_W"), F.sum(F.col("w") * d).alias("_D1"),
        F.sum(F.col("w") * d * d).alias("_D2"), F.sum(F.col("w") * p).alias("_P1"),
        F.sum(F.col("w") * (p - pc) * (p - pc)).alias("_P2"),
        F.sum(F.col("w") * p * (1 - p)).alias("_PQ"),
        quantile(0.025).alias("alpha_q025"), quantile(0.975).alias("alpha_q975"))
    m1 = F.col("_D1") / F.col("_W")
    p_mean = F.col("_P1") / F.col("_W")
    pcc = logistic(F.col("c"))
    return agg.select(
        *group_cols, F.col("n").cast("long").alias("n"), F.col("k").cast("long").alias("k"),
        (F.col("c") + m1).alias("alpha_mean"),
        F.sqrt(F.greatest(F.col("_D2") / F.col("_W") - m1 * m1, F.lit(0.0))).alias("alpha_sd"),
        "alpha_q025", "alpha_q975", p_mean.alias("p_mean"),
        F.greatest(F.col("_P2") / F.col("_W") - (p_mean - pcc) * (p_mean - pcc),
                   F.lit(0.0)).alias("p_var"),
        (F.col("_PQ") / F.col("_W")).alias("p_pq"))
