"""Estimators against worked cases and brute-force NumPy versions on small data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from yardline.operators.beta_binomial import fit_beta_binomial
from yardline.operators.glm import fit_logistic_map, fit_ols
from yardline.operators.logit_posterior import summarize_posterior
from yardline.plans import injury_models, panel


def skill_rows(spark, spec):
    """A skill cohort from {pos: (players, injured)}."""
    rows, i = [], 0
    for pos, (n, k) in spec.items():
        for r in range(n):
            rows.append((f"P-{i:05d}", pos, 1 if r < k else 0))
            i += 1
    return spark.createDataFrame(rows, "player string, pos string, injured int")


def grid_posterior(k, n, sd=5.0):
    a = np.linspace(-30, 30, 600001)
    lp = k * a - n * np.logaddexp(0, a) - a * a / (2 * sd * sd)
    w = np.exp(lp - lp.max())
    w /= w.sum()
    p = 1 / (1 + np.exp(-a))
    mean = (w * a).sum()
    return dict(mean=mean, sd=math.sqrt((w * (a - mean) ** 2).sum()), p_mean=(w * p).sum(),
                p_var=(w * p * p).sum() - (w * p).sum() ** 2, p_pq=(w * p * (1 - p)).sum())


def test_logit_pooled_worked_case(spark):
    counts = spark.createDataFrame([(100, 30)], "n long, k long")
    row = summarize_posterior(counts, []).first()
    assert row["alpha_mean"] == pytest.approx(-0.855227, abs=1e-6)
    assert row["alpha_sd"] == pytest.approx(0.219446, abs=1e-6)
    assert row["p_mean"] == pytest.approx(0.300342, abs=1e-6)
    assert row["alpha_q025"] < row["alpha_mean"] < row["alpha_q975"]


@pytest.mark.parametrize("n,k", [(10, 0), (10, 10), (1, 1), (5000, 17), (37, 20)])
def test_logit_posterior_matches_fine_grid(spark, n, k):
    counts = spark.createDataFrame([(n, k)], "n long, k long")
    row = summarize_posterior(counts, []).first()
    want = grid_posterior(k, n)
    assert math.isfinite(row["alpha_mean"])
    assert row["alpha_mean"] == pytest.approx(want["mean"], abs=1e-6)
    assert row["alpha_sd"] == pytest.approx(want["sd"], abs=1e-6)
    assert row["p_mean"] == pytest.approx(want["p_mean"], abs=1e-7)


def test_predictive_check_pooled_worked_case(spark):
    skill = skill_rows(spark, {"QB": (40, 12), "RB": (60, 18)})
    rows = {r["pos"]: r for r in injury_models.build_predictive_check_pooled(skill).collect()}
    assert set(rows) == {"QB", "RB", None}
    for r in rows.values():
        assert r["rep_mean"] == pytest.approx(0.300342, abs=1e-6)
        assert r["rep_sd"] == pytest.approx(0.064476, abs=1e-6)
    assert rows[None]["observed"] == pytest.approx(0.3)


def test_predictive_check_by_group_weights(spark):
    spec = {"QB": (40, 5), "RB": (60, 30), "WR": (7, 7)}
    skill = skill_rows(spark, spec)
    rows = {r["pos"]: r for r in injury_models.build_predictive_check_by_group(skill).collect()}
    total = sum(n for n, _ in spec.values())
    m = {p: grid_posterior(k, n) for p, (n, k) in spec.items()}
    for p, (n, k) in spec.items():
        v = m[p]["p_pq"] / n + m[p]["p_var"]
        assert rows[p]["rep_mean"] == pytest.approx(m[p]["p_mean"], abs=1e-6)
        assert rows[p]["rep_sd"] == pytest.approx(math.sqrt(v), abs=1e-6)
        assert rows[p]["observed"] == pytest.approx(k / n)
    overall = sum(n * m[p]["p_mean"] for p, (n, _) in spec.items()) / total
    assert rows[None]["rep_mean"] == pytest.approx(overall, abs=1e-6)


def test_replicate_distribution_is_a_mixture_of_binomials(spark):
    skill = skill_rows(spark, {"QB": (25, 6), "TE": (15, 2)})
    got = {r["j"]: r["probability"]
           for r in injury_models.build_replicate_rate_distribution(skill).collect()}
    n, k = 40, 8
    a = np.linspace(-30, 30, 200001)
    lp = k * a - n * np.logaddexp(0, a) - a * a / 50
    w = np.exp(lp - lp.max())
    w /= w.sum()
    p = 1 / (1 + np.exp(-a))
    log_choose = [math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
                  for j in range(n + 1)]
    want = [(w * np.exp(log_choose[j] + j * np.log(p) + (n - j) * np.log1p(-p))).sum()
            for j in range(n + 1)]
    assert sorted(got) == list(range(n + 1))
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for j in range(n + 1):
        assert got[j] == pytest.approx(want[j], abs=1e-6)
    check = injury_models.build_predictive_check_pooled(skill).first()
    assert sum(j / n * pr for j, pr in got.items()) == pytest.approx(check["rep_mean"], abs=1e-6)


def numpy_logistic_map(x, y, sd=5.0):
    X = np.column_stack([np.ones(len(y)), x])
    b = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        g = X.T @ (y - p) - b / sd ** 2
        h = X.T @ (X * (p * (1 - p))[:, None]) + np.eye(len(b)) / sd ** 2
        step = np.linalg.solve(h, g)
        b = b + step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ b))
    h = X.T @ (X * (p * (1 - p))[:, None]) + np.eye(len(b)) / sd ** 2
    return b, np.sqrt(np.diag(np.linalg.inv(h)))


def test_logistic_map_matches_dense_newton(spark):
    rng = np.random.default_rng(7)
    n = 600
    pos = rng.integers(0, 3, n)
    height = rng.normal(73, 3, n).round()
    weight = rng.normal(220, 25, n).round()
    x = np.column_stack([(pos == 1), (pos == 2), height, weight]).astype(float)
    eta = -3 + 0.5 * x[:, 0] - 0.4 * x[:, 1] + 0.02 * (height - 73) + 0.01 * (weight - 220)
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    df = spark.createDataFrame([(int(a), [float(v) for v in row]) for a, row in zip(y, x)],
                               "y int, x array<double>")
    beta, cov, _, converged = fit_logistic_map(df, 4)
    want_b, want_sd = numpy_logistic_map(x, y)
    assert converged
    np.testing.assert_allclose(beta, want_b, rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(np.sqrt(np.diag(cov)), want_sd, rtol=1e-6)


def test_ols_matches_lstsq(spark):
    rng = np.random.default_rng(3)
    n = 300
    year = rng.integers(2001, 2018, n).astype(float)
    dummy = (rng.random(n) < 0.4).astype(float)
    lag = rng.gamma(2, 50, n)
    y = -4000 + 2.1 * year + 8 * dummy + 0.7 * lag + rng.normal(0, 30, n)
    x = np.column_stack([year, dummy, lag])
    df = spark.createDataFrame([(float(a), [float(v) for v in row]) for a, row in zip(y, x)],
                               "y double, x array<double>")
    beta, se, count = fit_ols(df, 3)
    X = np.column_stack([np.ones(n), x])
    want, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
    s2 = float(rss[0]) / (n - 4)
    want_se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    assert count == n
    np.testing.assert_allclose(beta, want, rtol=1e-7)
    np.testing.assert_allclose(se, want_se, rtol=1e-6)


def beta_binomial_loglik(a, b, xs, ns):
    from math import lgamma
    return sum(lgamma(x + a) + lgamma(n - x + b) - lgamma(n + a + b)
               - lgamma(a) - lgamma(b) + lgamma(a + b) for x, n in zip(xs, ns))


def test_beta_binomial_prior_maximises_likelihood(spark):
    rng = np.random.default_rng(11)
    ns = rng.integers(1, 60, 400)
    ps = rng.beta(6, 9, 400)
    xs = rng.binomial(ns, ps)
    pairs = spark.createDataFrame([("g", int(x), int(n)) for x, n in zip(xs, ns)],
                                  "grp string, x long, n long")
    row = fit_beta_binomial(pairs, ["grp"]).first()
    assert row["players"] == 400 and not row["capped"]
    best = beta_binomial_loglik(row["alpha"], row["beta"], xs, ns)
    # no point of a fine grid around the fit does better
    for da in np.linspace(0.9, 1.1, 9):
        for db in np.linspace(0.9, 1.1, 9):
            assert beta_binomial_loglik(row["alpha"] * da, row["beta"] * db, xs, ns) <= best + 1e-6


def test_beta_binomial_without_overdispersion_is_capped(spark):
    pairs = spark.createDataFrame([("g", 5, 10)] * 50, "grp string, x long, n long")
    row = fit_beta_binomial(pairs, ["grp"]).first()
    assert row["capped"]
    assert row["prior_mean"] == pytest.approx(0.5, abs=1e-9)


def wide_rows(spark, rows):
    metrics = ", ".join(f"{m} bigint" for m in panel.METRICS)
    return spark.createDataFrame(rows, f"player string, seas int, pos1 string, {metrics}")


def wide_row(player, pos, **values):
    return (player, 2017, pos, *[values.get(m, 0) for m in panel.METRICS])


def test_empirical_bayes_worked_case_and_bounds(spark):
    wide = wide_rows(spark, [wide_row("A", "WR", receptions=3, targets=10),
                             wide_row("B", "WR", receptions=0, targets=0),
                             wide_row("C", "WR", receptions=5, targets=2)])
    prior = spark.createDataFrame([(2017, "WR", 2.0, 8.0)],
                                  "seas int, pos1 string, alpha double, beta double")
    got = {r["player"]: r["rec_trg"] for r in
           panel.build_empirical_bayes_rate(wide, prior).collect()}
    assert got["A"] == pytest.approx(0.25)
    # zero targets is one failed trial: between 0/1 and the prior mean 0.2
    assert got["B"] == pytest.approx(2 / 11)
    assert got["C"] is None


def test_pseudo_count_worked_case(spark):
    wide = wide_rows(spark, [wide_row("A", "RB", rush_yards=100, rush_attempts=20),
                             wide_row("B", "RB", rush_yards=0, rush_attempts=0),
                             wide_row("C", "RB", rush_yards=50, rush_attempts=5)])
    got = {r["player"]: r for r in panel.build_pseudo_count_rate(wide).collect()}
    assert got["A"]["ry_ra"] == pytest.approx(5.047619, abs=1e-6)
    assert got["B"]["ry_ra"] == pytest.approx(6.0)
    assert got["C"]["ry_ra"] == pytest.approx(9.333333, abs=1e-6)
    # no targets anywhere: the pooled rate is NULL, never infinite
    assert got["A"]["recy_trg"] is None


def test_predictive_check_with_per_group_sizes(spark):
    skill = skill_rows(spark, {"QB": (40, 12), "RB": (60, 18)})
    rows = {r["pos"]: r for r in
            injury_models.build_predictive_check_pooled(skill, per_group_size=True).collect()}
    post = grid_posterior(30, 100)
    for pos, size in (("QB", 40), ("RB", 60), (None, 100)):
        assert rows[pos]["rep_sd"] == pytest.approx(
            math.sqrt(post["p_pq"] / size + post["p_var"]), abs=1e-6)


def test_beta_binomial_memory_does_not_follow_the_largest_count(spark):
    rows = [("g", 40_000_000, 100_000_000), ("g", 3, 10), ("g", 300, 900), ("g", 0, 4), ("g", 7, 9)]
    row = fit_beta_binomial(spark.createDataFrame(rows, "grp string, x long, n long"), ["grp"]).first()
    xs, ns = [r[1] for r in rows], [r[2] for r in rows]
    best = beta_binomial_loglik(row["alpha"], row["beta"], xs, ns)
    assert row["players"] == 5
    for da, db in [(1.05, 1), (0.95, 1), (1, 1.05), (1, 0.95)]:
        assert beta_binomial_loglik(row["alpha"] * da, row["beta"] * db, xs, ns) <= best + 1e-6


def sds_and_correlations(u, q):
    """Effect sds and correlations from log sds and unconstrained correlations."""
    partial = iter(np.tanh(u[q:]))
    chol = np.eye(q)
    for i in range(1, q):
        for j in range(i):
            chol[i, j] = next(partial) * math.sqrt(1 - (chol[i, :j] ** 2).sum())
        chol[i, i] = math.sqrt(1 - (chol[i, :i] ** 2).sum())
    half = np.exp(u[:q])[:, None] * chol
    return np.concatenate([np.exp(u[:q]), (chol @ chol.T)[np.tril_indices(q, -1)]]), half @ half.T


def numeric_log_volume(u, q, h=1e-5):
    steps = h * np.eye(len(u))
    columns = [(sds_and_correlations(u + e, q)[0] - sds_and_correlations(u - e, q)[0]) / (2 * h) for e in steps]
    return np.linalg.slogdet(np.array(columns))[1]
