"""Injury counts of replicate cohorts, against sums over every outcome."""

from __future__ import annotations

import math

import numpy as np
import pytest

from yardline.plans import injury_models

COHORT = {"QB": (2, 1), "RB": (3, 0), "TE": (1, 1), "WR": (7, 3)}  # players and injured ones


def chances(n, k, prior_sd=5.0):
    """Posterior expectation of the binomial probabilities, on a fine grid of log-odds."""
    a = np.linspace(-60, 60, 400_001)
    log_posterior = k * a - n * np.logaddexp(0, a) - a * a / (2 * prior_sd ** 2)
    weight = np.exp(log_posterior - log_posterior.max())
    p = 1 / (1 + np.exp(-a))
    return [float((weight * math.comb(n, j) * p ** j * (1 - p) ** (n - j)).sum() / weight.sum()) for j in range(n + 1)]


def cohort(spark, counts):
    rows = [(pos, int(i < k)) for pos, (n, k) in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "pos string, injured int")


def test_rates_by_position_equal_enumeration(spark):
    got = injury_models.build_replicate_rates_by_position(cohort(spark, COHORT)).collect()
    total = [1.0]
    for pos, (n, k) in COHORT.items():
        want = chances(n, k)
        rows = sorted((r["j"], r["rate"], r["probability"]) for r in got if r["pos"] == pos)
        assert [r[:2] for r in rows] == [(j, j / n) for j in range(n + 1)]
        assert [r[2] for r in rows] == pytest.approx(want, abs=1e-7)
        longer = [0.0] * (len(total) + n)
        for i, p in enumerate(total):
            for j, q in enumerate(want):
                longer[i + j] += p * q
        total = longer
    overall = sorted((r["j"], r["probability"]) for r in got if r["pos"] is None)
    assert [j for j, _ in overall] == list(range(14))
    assert [p for _, p in overall] == pytest.approx(total, abs=1e-7)


def test_one_large_position_is_also_the_whole(spark, monkeypatch):
    monkeypatch.setattr(injury_models, "COUNT_BLOCK", 64)
    skill = cohort(spark, {"WR": (3000, 40)})
    got = {(r["pos"], r["j"]): r["probability"] for r in injury_models.build_replicate_rates_by_position(skill).collect()}
    assert len(got) == 2 * 3001 and sum(got.values()) == pytest.approx(2, abs=1e-7)
    assert max(abs(got["WR", j] - got[None, j]) for j in range(3001)) < 1e-12
    assert injury_models.build_replicate_rates_by_position(skill.limit(0)).count() == 0
