"""Scoring rules, brackets, consensus and value over replacement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from yardline.plans import projections
from yardline.sources import read_table


@pytest.fixture(scope="module")
def rules(spark, small):
    table = read_table(spark, small, "scoring_rule")
    return projections.load_rules(table), projections.load_brackets(table)


def test_worked_rule_score(spark, rules):
    rule_list, _ = rules
    stats = {"pass_tds": 30.0, "pass_yds": 4000.0, "two_pts": 1.0, "pass_int": 10.0,
             "fumbles_lost": 3.0, "rush_tds": 2.0, "rush_yds": 200.0, "rec": None}
    cols = ", ".join(f"{c} double" for c in stats)
    line = spark.createDataFrame([tuple(stats.values())], cols).withColumn("pos", F.lit("QB"))
    got = line.select(projections.rules_points(rule_list, line.columns).alias("p")).first()["p"]
    assert got == pytest.approx(275.0)


def test_worked_brackets(spark, rules):
    _, brackets = rules
    per_game = [0, 6, 7, 20, 21, 34, 35, 100]
    rows = [(float(v * 16), 0) for v in per_game] + [(None, 0), (7.0, 3)]
    df = spark.createDataFrame(rows, "dst_pts_allowed double, week int")
    got = [r["b"] for r in df.select(projections.bracket_points(brackets).alias("b")).collect()]
    assert got == [160.0, 112.0, 64.0, 64.0, 0.0, 0.0, -64.0, -64.0, 0.0, 4.0]


def test_keep_latest_ties_and_repeats(spark):
    t1, t2 = dt.datetime(2018, 8, 1), dt.datetime(2018, 8, 2)
    rows = [("S1", "P-1", 2018, 0, t1, 10.0), ("S1", "P-1", 2018, 0, t2, 12.0),
            ("S1", "P-1", 2018, 0, t2, 12.0),          # an exact repeat counts once
            ("S1", "P-2", 2018, 0, t2, 1.0), ("S1", "P-2", 2018, 0, t2, 2.0)]  # a tie: both kept
    df = spark.createDataFrame(rows, "data_src string, player string, season int, week int, "
                                     "scraped_at timestamp, pass_yds double")
    got = sorted((r["player"], r["pass_yds"]) for r in projections.keep_latest(df).collect())
    assert got == [("P-1", 12.0), ("P-2", 1.0), ("P-2", 2.0)]


def test_consensus_types(spark):
    rows = [("A", "P-1", "QB", 10.0), ("B", "P-1", "QB", 20.0), ("C", "P-1", "QB", 60.0),
            ("A", "P-2", "RB", 5.0)]
    scored = spark.createDataFrame(rows, "data_src string, player string, pos string, total double")
    got = {(r["player"], r["avg_type"]): r for r in
           projections.build_consensus(scored, {"A": 2.0, "B": 1.0, "C": 1.0}).collect()}
    assert got[("P-1", "average")]["points"] == pytest.approx(30.0)
    assert got[("P-1", "weighted")]["points"] == pytest.approx((20 + 20 + 60) / 4)
    assert got[("P-1", "robust")]["points"] == pytest.approx(20.0)
    assert got[("P-1", "robust")]["floor"] == pytest.approx(11.0)
    assert got[("P-1", "robust")]["ceiling"] == pytest.approx(56.0)
    assert got[("P-2", "average")]["sd_pts"] is None
    assert got[("P-2", "weighted")]["points"] == pytest.approx(5.0)


def test_value_over_replacement_laws(spark, small):
    vor = projections.value_over_replacement(spark, small).collect()
    groups = {}
    for r in vor:
        groups.setdefault((r["avg_type"], r["pos"]), []).append(r)
    assert groups
    for (avg_type, pos), rows in groups.items():
        ordered = sorted(rows, key=lambda r: (-r["points"], r["player"]))
        rank = min(projections.REPLACEMENT_RANKS.get(pos, len(rows)), len(rows))
        assert ordered[rank - 1]["points_vor"] == pytest.approx(0.0)
        vors = [r["points_vor"] for r in ordered]
        assert vors == sorted(vors, reverse=True)


def test_draft_board_is_ordered_by_value(spark, small):
    board = projections.draft_board(spark, small).collect()
    assert board
    values = [r["points_vor"] for r in board if r["points_vor"] is not None]
    assert values == sorted(values, reverse=True)
    assert len({r["player"] for r in board}) == len(board)
    assert [r["board_rank"] for r in board] == list(range(1, len(board) + 1))
