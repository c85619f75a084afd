"""Injury cohorts on rows made up for the tests."""

from __future__ import annotations

import pytest

from yardline.plans import cohorts

GAME = "gid bigint, seas int, wk int, v string, h string"
PLAYER = "player string, pname string, pos1 string, height int, weight int, dob string"


@pytest.fixture
def season(spark):
    game = spark.createDataFrame([(1, 2017, 1, "A", "B"), (2, 2017, 2, "A", "B"),
                                  (3, 2017, 3, "A", "B"), (4, 2017, 19, "A", "B"),
                                  (5, 2016, 1, "A", "B")], GAME)
    player = spark.createDataFrame([
        ("Q-1", "q", " QB", 75, 220, None), ("R-1", "r", "RB", 70, 210, None),
        ("W-1", "w", "WR", 72, 190, None), ("K-1", "k", "K", 70, 180, None),
        ("L-1", "l", "LS", 74, 240, None), ("D-1", "d", "DB", 71, 195, None),
        ("T-1", "t", "TE", None, 250, None)], PLAYER)
    offense = spark.createDataFrame(
        [(1, "Q-1"), (1, "R-1"), (2, "R-1"), (1, "K-1"), (1, "L-1"), (2, "T-1"),
         (1, "ZZ-0000"), (4, "W-1"), (5, "W-1")], "gid bigint, player string")
    # statuses as delivered: a trailing blank, upper case, NULL, repeats
    injury = spark.createDataFrame(
        [(1, "R-1", "Out "), (2, "R-1", "IR"), (2, "R-1", "IR"), (1, "Q-1", "OUT"),
         (1, "D-1", "Out"), (2, "W-1", None), (4, "T-1", "IR"), (1, "X-9", "IR")],
        "gid bigint, player string, gstat string")
    return game, offense, injury, player


def test_flags_count_reports_and_keep_the_null_player(spark, season):
    game, _, injury, player = season
    flags = {r["player"]: r for r in cohorts.build_injury_flags(game, injury, player).collect()}
    assert flags["R-1"]["games_inj"] == 3 and flags["R-1"]["injured"] == 1
    assert flags["Q-1"]["games_inj"] == 0       # upper-case OUT is not Out
    assert flags["W-1"]["games_inj"] == 0       # a missing status is not an injury
    assert "T-1" not in flags                    # a playoff report does not count
    assert flags["X-9"]["pos1"] is None and flags["X-9"]["injured"] == 1
    assert flags[None]["games_inj"] == 0        # game 3 has no report


def test_skill_cohort(spark, season):
    cohort = cohorts.build_season_cohort(*season)
    skill = {r["player"]: r for r in cohorts.skill_cohort(cohort).collect()}
    assert skill == {"Q-1": skill["Q-1"], "R-1": skill["R-1"], "T-1": skill["T-1"],
                     "W-1": skill["W-1"]}
    assert skill["Q-1"]["pos"] == "QB" and skill["Q-1"]["injured"] == 0
    assert skill["R-1"]["injured"] == 1
    # W-1 played only in a playoff game and another season, but has a report this season
    assert skill["W-1"]["injured"] == 0


def test_full_cohort_drops_kickers_snappers_and_orphans(spark, season):
    cohort = cohorts.build_season_cohort(*season)
    full = {r["player"]: r for r in cohorts.regression_cohort(cohort).collect()}
    assert "K-1" not in full and "L-1" not in full
    assert "ZZ-0000" not in full and None not in full and "X-9" not in full
    assert full["D-1"]["injured"] == 1 and full["D-1"]["pos"] == "DB"
    assert full["T-1"]["height"] is None
    orphans = {r["player"] for r in cohorts.build_orphans(cohort, season[3]).collect()}
    # the NULL player of the report-free game matches the NULL player of the line-free game
    assert orphans == {"ZZ-0000", "X-9", None}
    no_k = {r["player"] for r in cohorts.no_kicker_cohort(cohort).collect()}
    assert "L-1" in no_k and "K-1" not in no_k


def test_rates_overall_is_weighted_mean(spark, season):
    skill = cohorts.skill_cohort(cohorts.build_season_cohort(*season))
    rows = {r["pos"]: r for r in cohorts.build_rate_by_position(skill).collect()}
    total = rows[None]
    parts = [r for p, r in rows.items() if p is not None]
    assert total["players"] == sum(r["players"] for r in parts)
    assert total["rate"] == pytest.approx(
        sum(r["rate"] * r["players"] for r in parts) / total["players"])
    codes = {r["pos"]: r["code"] for r in cohorts.build_factor_codes(skill).collect()}
    assert codes == {"QB": 1, "RB": 2, "TE": 3, "WR": 4}


def test_recurrence_needs_consecutive_seasons(spark):
    members = spark.createDataFrame(
        [(2015, "a", "QB", 1), (2016, "a", "QB", 1), (2017, "a", "QB", 0), (2015, "b", "QB", 1), (2017, "b", "QB", 1)],
        "seas int, player string, pos string, injured int")
    got = [tuple(r) for r in cohorts.build_injury_recurrence(members).collect()]
    assert got == [("QB", 1, 2, 1, 0.5)]


def test_funnel_counts_each_exclusion(spark):
    rows = [("a", "QB", 70, 200, 1), ("b", "K", 70, 200, 1), (None, None, None, None, 0), ("d", "WR", None, 190, 1)]
    cohort = spark.createDataFrame(rows, "player string, pos string, height int, weight int, injured int")
    stages = ["merged", "positions", "known", "complete"]
    got = [tuple(r) for r in cohorts.build_cohort_funnel(cohort).orderBy("step").collect()]
    assert got == list(zip(range(1, 5), stages, (4, 3, 2, 1), (3, 2, 2, 1)))
    empty = cohorts.build_cohort_funnel(cohort.limit(0)).orderBy("step").collect()
    assert [tuple(r) for r in empty] == [(k, s, 0, 0) for k, s in enumerate(stages, 1)]
