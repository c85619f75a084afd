"""Forecasts with their errors, backtests of projections, and the load of stat lines."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from yardline.plans import cohorts, forecasts, injury_models, seasons
from yardline.sources import stat_lines


def test_forecast_matches_dense_least_squares(spark, small):
    points = seasons.season_points(spark, small).toPandas()
    points = points.sort_values(["player", "year"])
    points["lag"] = points.groupby("player").fanpts.shift()
    rows = points.dropna(subset=["lag"])
    levels = sorted(rows.pos1.unique())

    def design(year, pos, lag):
        return np.column_stack([np.ones(len(pos)), year, *[(pos == p).astype(float) for p in levels[1:]], lag])

    # years counted from 2000, which changes no forecast, keep the dense solution precise
    x = design(rows.year - 2000, rows.pos1, rows.lag)
    beta, rss, *_ = np.linalg.lstsq(x, rows.fanpts, rcond=None)
    inverse, variance = np.linalg.inv(x.T @ x), rss[0] / (len(x) - x.shape[1])
    last = points[points.year == points.year.max()]
    new = design(last.year - 1999, last.pos1, last.fanpts)
    want = dict(zip(last.player, zip(new @ beta, np.sqrt(variance * (1 + ((new @ inverse) * new).sum(1))))))
    got = forecasts.next_season_forecast(spark, small).toPandas()
    assert set(got.player) == set(want) and (got.year == points.year.max() + 1).all()
    for row in got.itertuples():
        assert (row.forecast, row.error_sd) == pytest.approx(want[row.player], rel=1e-6)
        better = got[(got.pos1 == row.pos1) & (got.forecast.round(6) > round(row.forecast, 6))]
        assert row.pos_rank == len(better) + 1


def test_forecast_of_unknown_positions_and_ties(spark):
    schema = "year int, player string, pos1 string, fanpts double"
    rows = [(2015 + k, f"P{i}", "QB", float((i * 7 + k * k * 3) % 11)) for i in range(6) for k in range(3)]
    rows += [(2017, "same", "QB", rows[2][3]), (2017, "first", "TE", 5.0), (None, "nobody", "QB", 1.0)]
    got = {r["player"]: r for r in forecasts.build_next_season_forecast(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 8 and got["same"]["pos_rank"] == got["P0"]["pos_rank"]
    assert got["first"]["forecast"] is None and got["first"]["error_sd"] is None and got["first"]["pos_rank"] is None
    single = spark.createDataFrame([(2017, "one", "QB", 3.0)], schema)
    assert forecasts.build_next_season_forecast(single).first()["forecast"] is None
    assert forecasts.build_next_season_forecast(single.limit(0)).count() == 0


def test_player_injury_risk_matches_dense_covariance(spark, small):
    cohort = cohorts.injury_cohort_full(spark, small)
    rows = cohort.where("height is not null and weight is not null and injured is not null").toPandas()
    levels = sorted(rows.pos.unique())
    x = np.column_stack([np.ones(len(rows)), *[rows.pos == p for p in levels[1:]], rows.height, rows.weight]).astype(float)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(beta)) / 25
        beta = beta + np.linalg.solve(hessian, x.T @ (rows.injured - p) - beta / 25)
    middle, sd = x @ beta, np.sqrt(((x @ np.linalg.inv(hessian)) * x).sum(1))
    want = {k: v for k, *v in zip(rows.player, *[1 / (1 + np.exp(-middle - z * sd)) for z in (0, -1.959964, 1.959964)])}
    got = injury_models.player_injury_risk(spark, small).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [r["probability"], r["lower"], r["upper"]] == pytest.approx(want[r["player"]], rel=1e-5)
    assert injury_models.build_player_injury_risk(cohort.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_backtest_and_load_match_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same_rows(forecasts.projection_backtest(spark, folder), folder, forecasts.PROJECTION_BACKTEST_SQL)
    assert_same_rows(stat_lines.stat_line_load(spark, folder), folder, stat_lines.STAT_LINE_LOAD_SQL)


def test_backtest_worked_case(spark):
    pairs = spark.createDataFrame(
        [("a", "P1", "QB", 10.0, 8.0), ("a", "P2", "QB", 10.0, 6.0), ("a", "P3", "QB", 4.0, 6.0),
         ("b", "P1", "QB", 6.0, 8.0), ("b", "P4", "TE", 1.0, 2.0)],
        "data_src string, player string, pos string, projected double, actual double")
    got = {(r["data_src"], r["pos"]): r for r in forecasts.build_projection_backtest(pairs).collect()}
    one = got["a", "QB"]  # ranks 2.5, 2.5, 1 and 3, 1.5, 1.5
    assert (one["compared"], one["bias"], one["mae"]) == (3, pytest.approx(4 / 3), pytest.approx(8 / 3))
    assert one["rmse"] == pytest.approx(8 ** 0.5) and one["rank_corr"] == pytest.approx(0.5)
    assert got["b", "QB"]["rank_corr"] is None and got["b", "TE"]["bias"] == -1
    mean = got[None, "QB"]  # projected 8, 10, 4
    assert (mean["compared"], mean["bias"]) == (3, pytest.approx(2 / 3)) and len(got) == 5


def test_every_line_is_in_one_table_and_reloading_changes_nothing(spark, odd, tmp_path):
    offense, game, player = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("offense", "game", "player"))
    path = str(tmp_path / "lines")

    def contents():
        kept, refused = spark.read.parquet(f"{path}/lines"), stat_lines.quarantined_lines(offense, path)
        return kept.count(), refused.count(), kept.agg(F.sum(F.xxhash64(*kept.columns).cast("decimal(38)"))).first()[0]

    fewer = player.where("pos1 <> 'QB'")
    half = offense.where("gid % 2 = 0")
    stat_lines.load_stat_lines(half, game, fewer, path)
    assert sum(contents()[:2]) == half.distinct().count()
    stat_lines.load_stat_lines(offense, game, player, path)  # quarterbacks have become known
    first = contents()
    assert sum(first[:2]) == offense.distinct().count()
    stat_lines.load_stat_lines(offense, game, player, path)
    assert contents() == first
    reasons = {r["reason"] for r in stat_lines.quarantined_lines(offense, path).select("reason").distinct().collect()}
    assert reasons <= {"unknown_game", "unknown_player", "both"} and "unknown_player" in reasons
