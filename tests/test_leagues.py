"""Leagues scored together, against the compiled rules of each league on its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from yardline.plans import leagues, projections

RULES = [  # league, category, stat, pos, points, threshold
    ("a", "rec", "rec", None, 1.0, None), ("a", "rec", "rec_yds", "WR", 0.1, None), ("a", "rec", "rec_yds", "TE", 0.2, None),
    ("a", "pts_bracket", "dst_pts_allowed", "DST", 10.0, 0), ("a", "pts_bracket", "dst_pts_allowed", "DST", 3.0, 14),
    ("b", "rec", "rec", None, 0.0, None), ("b", "rec", "rec_yds", None, 0.1, None), ("b", "rec", "rec_yds", None, 0.1, None),
    ("b", "pts_bracket", "dst_pts_allowed", "DST", 5.0, 7), ("b", "pts_bracket", "dst_pts_allowed", "DST", -1.0, 21),
    ("c", "misc", "no such statistic", None, 9.0, None),
]
LINES = [  # provider, player, pos, week, rec, rec_yds, dst_pts_allowed
    ("x", "w1", "WR", 0, 80.0, 900.0, None), ("y", "w1", "WR", 0, 60.0, None, None), ("x", "w2", "WR", 0, 70.0, 900.0, None),
    ("x", "t1", "TE", 0, 10.0, 100.0, None), ("y", "t1", "WR", 0, 10.0, 100.0, None), ("x", "none", "WR", 0, None, None, None),
    *[("x", f"d{i}", "DST", week, None, None, allowed) for i, (week, allowed) in enumerate(
        [(0, 0.0), (0, 112.0), (0, 113.0), (0, 900.0), (1, 14.0), (1, 14.5), (1, 0.0), (1, None)])],
]


@pytest.fixture(scope="module")
def tables(spark):
    rules = spark.createDataFrame(RULES, "league string, category string, stat string, pos string, points double, threshold int")
    lines = spark.createDataFrame(LINES, """data_src string, player string, pos string, week int, rec double, rec_yds double,
        dst_pts_allowed double""")
    return lines, rules


def test_points_equal_each_league_alone(tables):
    lines, rules = tables
    got = {(r["league"], r["player"]): r["points"] for r in leagues.build_league_points(lines, rules).collect()}
    assert len(got) == 3 * 12
    for league in "abc":
        own = rules.where(F.col("league") == league).withColumn("rule_set", F.lit("projection"))
        scored = projections.scored_lines(lines, projections.load_rules(own), projections.load_brackets(own))
        for r in scored.groupBy("player").agg(F.avg("total").alias("points")).collect():
            assert got[league, r["player"]] == pytest.approx(r["points"]), (league, r["player"])


def test_values_and_ranks(tables):
    lines, rules = tables
    receivers = lines.where("player in ('w1', 'w2', 'none')")
    values = leagues.build_league_values(receivers, rules, "b", {"WR": 2})
    got = {(r["league"], r["player"]): r[4:] for r in values.collect()}
    # league a: w2 160, w1 (170 + 60) / 2 = 115, none 0; league b: w2 180, w1 90, none 0; league c: all 0
    assert got["a", "w2"] == (pytest.approx(45), 1, 0) and got["a", "w1"] == (0, 2, 0)
    assert got["b", "w2"] == (pytest.approx(90), 1, 0) and got["b", "none"] == (pytest.approx(-90), 3, 0)
    assert got["c", "none"] == (0, 1, 2) and got["c", "w2"] == (0, 1, 0)
    assert leagues.build_league_values(receivers, rules, "unknown").where("rank_gain is not null").count() == 0
    assert leagues.build_league_values(lines.limit(0), rules, "a").count() == 0
    assert leagues.build_league_values(lines, rules.limit(0), "a").count() == 0
