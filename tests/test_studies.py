"""The whole-job studies assemble their parts."""

from __future__ import annotations

import numpy as np
import pytest

from yardline.plans import injury_models, panel


def test_injury_risk_study_parts(spark, small):
    rows = injury_models.injury_risk_by_position_study(spark, small).collect()
    parts = {r["part"] for r in rows}
    assert parts == {"pooled_posterior", "position_posterior", "pooled_check", "position_check"}
    pooled = [r for r in rows if r["part"] == "pooled_posterior"]
    assert len(pooled) == 1 and 0 < pooled[0]["p_mean"] < 1


def test_injury_regression_densities_integrate_to_one(spark, small):
    rows = injury_models.injury_regression_study(spark, small).collect()
    coefs = [r for r in rows if r["part"] == "coefficient"]
    assert coefs and coefs[0]["term"] == "alpha"
    for c in coefs:
        dens = sorted((r["point"], r["x"], r["density"]) for r in rows
                      if r["part"] == "density" and r["term"] == c["term"])
        assert len(dens) == injury_models.DENSITY_POINTS
        x = np.array([d[1] for d in dens])
        y = np.array([d[2] for d in dens])
        assert np.trapezoid(y, x) == pytest.approx(1.0, abs=1e-3)


def test_weekly_rates_study_has_every_part(spark, small):
    df = panel.weekly_rates_study(spark, small)
    counts = {r["part"]: r["count"] for r in df.groupBy("part").count().collect()}
    assert set(counts) == {"panel", "histogram", "rate"}
    seasons = panel.pivot_metrics(spark, small).count()
    # thirteen totals and nine rates per player-season
    assert counts["rate"] == 22 * seasons


def test_smoothed_rates_agree_with_their_parts(spark, small):
    wide = panel.pivot_metrics(spark, small)
    rates = panel.season_smoothed_rates(spark, small)
    got = {(r["player"], r["seas"], r["metric"]): r["value"] for r in rates.collect()}
    positions = {(r["player"], r["seas"]): r["pos1"] for r in wide.collect()}
    assert len(got) == 22 * len(positions)
    catch = {(r["player"], r["seas"]): r["rec_trg"]
             for r in panel.empirical_bayes_rate(spark, small).collect()}
    pseudo = {(r["player"], r["seas"]): r for r in panel.pseudo_count_rate(spark, small).collect()}
    for key, pos in positions.items():
        if pos == "QB":
            assert got[key + ("rec_trg",)] == 0.0 and got[key + ("tdrec_trg",)] == 0.0
        else:
            assert got[key + ("ints_pa",)] == 0.0 and got[key + ("tdp_pa",)] == 0.0
            assert got[key + ("rec_trg",)] == pytest.approx(catch[key], abs=1e-12)
        if pos in ("TE", "WR"):
            assert got[key + ("tdr_ra",)] == 0.0
        for metric in ("ry_ra", "recy_trg", "py_pa"):
            want = pseudo[key][metric]
            assert (got[key + (metric,)] is None) == (want is None)
            if want is not None:
                assert got[key + (metric,)] == pytest.approx(want, abs=1e-12)
