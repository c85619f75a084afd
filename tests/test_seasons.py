"""Season totals, fantasy points, lags and sacks on small rows built here.

The rows are made up for the tests; ids look like the stored ones but name
no real player.
"""

from __future__ import annotations

import pytest

from yardline.plans import seasons

OFFENSE = ("gid bigint, player string, pa int, pc int, py int, ints int, tdp int, ra int, "
           "ry int, tdr int, trg int, rec int, recy int, tdrec int, fuml int, conv int, "
           "tdret int, dcp int, year int, team string, seas int")
PLAYER = "player string, pname string, pos1 string, height int, weight int, dob string"
GAME = "gid bigint, seas int, wk int, v string, h string"


def line(gid, player, year, dcp=0, **stats):
    values = {s: 0 for s in seasons.SEASON_STATS}
    values.update(stats)
    return (gid, player, *[values[s] for s in ("pa", "pc", "py", "ints", "tdp", "ra", "ry",
                                               "tdr", "trg", "rec", "recy", "tdrec", "fuml",
                                               "conv", "tdret")], dcp, year, "AAA", 0)


@pytest.fixture
def tables(spark):
    game = spark.createDataFrame([(1, 2016, 1, "A", "B"), (2, 2016, 2, "A", "B"),
                                  (3, 2016, 19, "A", "B"), (4, 2017, 1, "A", "B")], GAME)
    player = spark.createDataFrame([
        ("P-1", "One", "QB", 75, 220, "8/3/1990"),
        ("P-2", "Two", "RB", 70, 210, "08/03/1991"),
        ("P-3", "Three", "WR", 72, 190, "1992-01-01"),   # ISO form is not read
        ("P-4", "Four", "WR ", 72, 190, "1/1/1990"),      # trailing blank: not chosen
        ("P-5", "Five", "TE", 76, 250, None),             # no lines at all
    ], PLAYER)
    offense = spark.createDataFrame([
        line(1, "P-1", 2016, tdp=30, py=4000, conv=1, ints=10, fuml=3, tdr=2, ry=200),
        line(3, "P-1", 2016, tdp=9),                      # playoff game: not counted
        line(1, "P-2", 2016, ry=100, rec=4, dcp=1),
        line(2, "P-2", 2016, ry=50, rec=2),
        line(2, "P-2", 2016, ry=50, rec=2),               # an exact repeat counts again
        line(1, "P-3", 2016, rec=5, recy=None, trg=6),   # one missing value voids the sum
        line(4, "P-3", 2017, rec=3, recy=30, trg=4, dcp=None),
        line(1, "ZZ-0000", 2016, ry=999),                 # not in the player table
    ], OFFENSE)
    return offense, player, game


def test_worked_fantasy_points(spark, tables):
    offense, player, game = tables
    points = seasons.build_season_points(
        seasons.build_player_season_totals(offense, player, game))
    got = {(r["year"], r["player"]): (r["fanpts"], r["age"]) for r in points.collect()}
    assert got[(2016, "P-1")] == (288.0, 26)
    # 200 rush yards / 10 + 8 receptions / 2
    assert got[(2016, "P-2")] == (24.0, 25)
    # missing receiving yards void P-3's 2016 points; 2017 has no readable birth date
    assert (2016, "P-3") not in got
    assert got[(2017, "P-3")] == (4.5, None)


def test_strict_sums_starts_and_empty_players(spark, tables):
    offense, player, game = tables
    totals = seasons.build_player_season_totals(offense, player, game)
    rows = {(r["year"], r["player"]): r for r in totals.collect()}
    assert rows[(2016, "P-2")]["total_ry"] == 200
    assert rows[(2016, "P-2")]["total_starts"] == 2
    assert rows[(2016, "P-3")]["total_recy"] is None
    assert rows[(2016, "P-3")]["total_trg"] == 6
    assert rows[(2016, "P-3")]["total_rec"] == 5
    assert rows[(2017, "P-3")]["total_starts"] is None
    assert rows[(2016, "P-1")]["total_tdp"] == 30
    # a chosen player without lines keeps one empty row; an untrimmed position is not chosen
    assert rows[(None, "P-5")]["total_pa"] is None
    assert not any(p == "P-4" for _, p in rows)
    assert not any(p == "ZZ-0000" for _, p in rows)


def points_rows(spark, rows):
    return spark.createDataFrame(rows, "year int, player string, pos1 string, fanpts double")


def test_lag_by_player_worked_case(spark):
    pts = points_rows(spark, [(2016, "A", "QB", 10.0), (2017, "A", "QB", 30.0),
                              (2016, "B", "RB", 20.0), (2017, "B", "RB", 40.0),
                              (2014, "C", "WR", 5.0), (2017, "C", "WR", 7.0)])
    got = {(r["year"], r["player"]): r["lag_fanpts"]
           for r in seasons.build_lag_by_player(pts).collect()}
    assert got == {(2016, "A"): None, (2017, "A"): 10.0, (2016, "B"): None,
                   (2017, "B"): 20.0, (2014, "C"): None, (2017, "C"): 5.0}


def test_lag_as_written_worked_case(spark):
    pts = points_rows(spark, [(2016, "A", "QB", 10.0), (2017, "A", "QB", 30.0),
                              (2016, "B", "RB", 20.0), (2017, "B", "RB", 40.0),
                              (2016, "a", "WR", 1.0)])   # lower case sorts after upper case
    got = {(r["year"], r["player"]): r["lag_fanpts"]
           for r in seasons.build_lag_as_written(pts).collect()}
    assert got == {(2016, "A"): None, (2016, "B"): 10.0, (2016, "a"): 20.0,
                   (2017, "A"): None, (2017, "B"): 30.0}


def test_lag_as_written_survives_many_partitions(spark):
    rows = [(2000 + (i % 3), f"P-{i:05d}", "WR", float(i)) for i in range(500)]
    pts = points_rows(spark, rows).repartition(13)
    got = {(r["year"], r["player"]): r["lag_fanpts"]
           for r in seasons.build_lag_as_written(pts).collect()}
    for year in (2000, 2001, 2002):
        ids = sorted(p for (y, p, _, _) in rows if y == year)
        value = {p: v for (y, p, _, v) in rows if y == year}
        assert got[(year, ids[0])] is None
        for prev, cur in zip(ids, ids[1:]):
            assert got[(year, cur)] == value[prev]


def test_sacks_filler_games_and_shared_sacks(spark):
    game = spark.createDataFrame([(1, 2017, 1, "A", "B"), (2, 2017, 2, "A", "B"),
                                  (3, 2017, 20, "A", "B")], GAME)
    play = spark.createDataFrame([(10, 1), (11, 1), (12, 3)], "pid bigint, gid bigint")
    sack = spark.createDataFrame([(10, "Q-1", -7), (11, "Q-1", -3), (11, "Q-1", -3),
                                  (12, "Q-1", -9), (99, "Q-2", -5)],
                                 "pid bigint, qb string, ydsl int")
    got = {(r["seas"], r["qb"]): (r["total_ydsl"], r["total_sacks"])
           for r in seasons.build_sacks_by_season(sack, play, game).collect()}
    # a shared sack's two rows count twice; game 2 had no sack and is one filler row;
    # the playoff sack and the sack of an unknown play drop out
    assert got == {(2017, "Q-1"): (-13, 3), (2017, None): (None, 1)}


def test_anypa_options(spark):
    game = spark.createDataFrame([(1, 2017, 1, "A", "B"), (2, 2017, 2, "A", "B")], GAME)
    player = spark.createDataFrame([("Q-1", "One", "QB", 75, 220, "1/1/1990"),
                                    ("Q-2", "Two", "QB", 75, 220, "1/1/1991")], PLAYER)
    offense = spark.createDataFrame([line(1, "Q-1", 2017, pa=30, py=300, tdp=2, ints=1),
                                     line(2, "Q-2", 2017, pa=20, py=100)], OFFENSE)
    play = spark.createDataFrame([(10, 1)], "pid bigint, gid bigint")
    sack = spark.createDataFrame([(10, "Q-1", -10)], "pid bigint, qb string, ydsl int")

    def anypa(**options):
        rows = seasons.build_qb_anypa(offense, player, game, sack, play, **options).collect()
        return {r["player"]: r["anypa"] for r in rows}
    # (300 + 40 - 45 - 10) / (30 + 1)
    assert anypa() == {"Q-1": pytest.approx(285 / 31)}
    assert anypa(sack_yards_positive=True) == {"Q-1": pytest.approx(305 / 31)}
    kept = anypa(keep_unsacked=True)
    assert kept["Q-1"] == pytest.approx(285 / 31) and kept["Q-2"] == pytest.approx(5.0)


def test_position_rank_shares_places_and_looks_back_one_year(spark):
    rows = [(2015, "a", "QB", 10.0), (2015, "b", "QB", 10.0), (2015, "c", "QB", 5.0), (2016, "a", "QB", 1.0),
            (2016, "c", "QB", 9.0), (2017, "b", "QB", 3.0), (None, "d", "QB", 99.0)]
    points = spark.createDataFrame(rows, "year int, player string, pos1 string, fanpts double")
    got = {(r["year"], r["player"]): (r["pos_rank"], r["previous_rank"])
           for r in seasons.build_season_position_rank(points).collect()}
    assert got == {(2015, "a"): (1, None), (2015, "b"): (1, None), (2015, "c"): (3, None),
                   (2016, "a"): (2, 1), (2016, "c"): (1, 3), (2017, "b"): (1, None)}
