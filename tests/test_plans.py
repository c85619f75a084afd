"""Plan properties: no Python in relational queries, filters reach the scans."""

from __future__ import annotations

import pytest

from yardline.plans import cohorts, matchups, panel, projections, seasons
from yardline.sources import stat_lines
from yardline.sources.tables import read_tables

RELATIONAL = [seasons.season_points, seasons.qb_anypa, seasons.sacks_by_season,
              seasons.lag_by_player, cohorts.injury_cohort_full, cohorts.injury_cohort_by_season,
              panel.weekly_panel, panel.season_metrics_long, panel.pseudo_count_rate,
              projections.consensus_projection, projections.projection_risk]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", RELATIONAL, ids=lambda q: q.__name__)
def test_no_python_in_relational_plans(spark, small, query):
    text = plan_text(query(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_season_filters_reach_the_scans(spark, small):
    text = plan_text(seasons.season_points(spark, small))
    assert "LessThanOrEqual(wk,17)" in text
    assert "In(pos1, [QB,RB,TE,WR])" in text


def test_unpivot_of_pivot_gives_the_long_table(spark, small):
    wide = panel.pivot_metrics(spark, small)
    longv = panel.season_metrics_long(spark, small)
    back = panel.long_metrics(wide)
    assert back.exceptAll(longv).count() == 0 and longv.exceptAll(back).count() == 0


def test_panel_has_seventeen_weeks_per_player_season(spark, small):
    counts = panel.weekly_panel(spark, small).groupBy("player", "seas").count()
    assert counts.where("count < 17").count() == 0


def test_repartitioning_changes_nothing(spark, small):
    a = seasons.season_points(spark, small)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = seasons.season_points(spark, small)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_salted_join_matches_plain_join(spark):
    from yardline.operators.skew import hot_keys, salted_join
    # made-up facts: one id carries half of all rows and is not in the keyed table
    facts = spark.createDataFrame([("HOT", i) for i in range(500)]
                                  + [(f"P-{i % 200}", i) for i in range(480)]
                                  + [(None, 1)] * 20, "player string, v int")
    keyed = spark.createDataFrame([(f"P-{i}", i) for i in range(30)] + [("HOT2", 0)],
                                  "player string, w int")
    hot = hot_keys(facts, "player")
    assert hot == ["HOT"]
    for how in ("inner", "left", "left_semi", "left_anti"):
        want = facts.join(keyed, "player", how)
        got = salted_join(facts, keyed, "player", how, hot + ["P-3"])
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, how


def test_playoff_only_season_is_empty_in_the_panel_and_absent_from_totals(spark):
    stats = ", ".join(f"{c} int" for c in ("pa", "pc", "py", "ints", "tdp", "ra", "ry", "tdr",
                                             "trg", "rec", "recy", "tdrec", "fuml", "conv",
                                             "tdret", "dcp", "year", "seas"))
    # made-up lines: a playoff-only season and one regular week with two lines
    offense = spark.createDataFrame(
        [(9, "W-1", *([1] * 15), 0, 2016, 0), (1, "W-1", *([2] * 15), 0, 2017, 0),
         (1, "W-1", *([3] * 15), 0, 2017, 0)], f"gid bigint, player string, {stats}")
    game = spark.createDataFrame([(9, 2016, 19, "A", "B"), (1, 2017, 4, "A", "B")],
                                 "gid bigint, seas int, wk int, v string, h string")
    player = spark.createDataFrame([("W-1", "w", "WR", 72, 190, None)],
                                   "player string, pname string, pos1 string, height int, "
                                   "weight int, dob string")
    rows = panel.build_weekly_panel(offense, player, game).collect()
    by_season = {}
    for r in rows:
        by_season.setdefault(r["seas"], []).append(r)
    assert len(by_season[2016]) == 17 and all(r["targets"] is None for r in by_season[2016])
    assert len(by_season[2017]) == 18          # week 4 has two lines
    wide = panel.build_season_wide(offense, player, game).collect()
    assert [(r["seas"], r["games"], r["receptions"]) for r in wide] == [(2017, 2, 5)]


def test_points_allowed_are_never_summed_by_player(spark, small):
    """Sums by player would fill a task's memory with as many groups as there are players."""
    text = matchups.points_allowed_by_team(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    summed = [line for line in text.splitlines() if "Aggregate" in line and "sum(" in line]
    assert summed and not any("player" in line for line in summed)


def test_stat_lines_move_once_to_meet_their_game(spark, small):
    accepted, _ = stat_lines.judge_lines(*read_tables(spark, small, "offense", "game", "player"))
    moves = [line for line in plan_text(accepted).splitlines() if "Exchange hashpartitioning" in line]
    assert sum("gid" in line for line in moves) >= 1 and not any("player" in line or "tdret" in line for line in moves)


def test_stat_lines_are_judged_by_game_and_player(spark):
    # made-up lines: one comes twice, three fit no game or no player
    offense = spark.createDataFrame([(1, "A", 7, 2000), (1, "A", 7, 2000), (1, "A", 8, 2000), (9, "A", 1, 2000), (1, "Z", 1, 2000),
                                     (9, "Z", 1, 2000), (None, "A", 1, 2000), (1, None, 1, None)], "gid long, player string, py int, seas int")
    game = spark.createDataFrame([(1, 2001, 3), (1, 2001, 2), (None, 2001, 1)], "gid long, seas int, wk int")
    player = spark.createDataFrame([("A",), ("A",), (None,)], "player string")
    accepted, refused = stat_lines.judge_lines(offense, game, player)
    assert sorted(map(tuple, accepted.select("gid", "player", "py", "line_seas", "seas", "wk").collect())) == [
        (1, "A", 7, 2000, 2001, 2), (1, "A", 8, 2000, 2001, 2)]
    assert {(r["gid"], r["player"], r["reason"]) for r in refused.collect()} == {
        (9, "A", "unknown_game"), (1, "Z", "unknown_player"), (9, "Z", "both"), (None, "A", "unknown_game"), (1, None, "unknown_player")}
