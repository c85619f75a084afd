"""Weekly line-up choices: recent form of players and strength of their opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.functions.nulls import strict_sum
from yardline.plans.panel import skill_players
from yardline.plans.seasons import FIRST_WEEK, LAST_WEEK, SKILL_POSITIONS, fantasy_points
from yardline.sources.tables import read_table

SCORED_STATS = ("tdp", "py", "conv", "ints", "fuml", "tdr", "tdrec", "tdret", "ry", "recy", "rec")
FORM_GAMES = 3


def build_weekly_points(offense: DataFrame, player: DataFrame, game: DataFrame) -> DataFrame:
    """Fantasy points per player and regular-season game, with the mean of the games before.

    ``form`` is the mean of the known points among the player's last three games of the
    season; the game itself never enters it.  Points are NULL if a statistic is missing.
    """
    sums = offense.groupBy("gid", "player").agg(*[strict_sum(s).alias(s) for s in SCORED_STATS])
    games = game.where(F.col("wk").between(FIRST_WEEK, LAST_WEEK)).select("gid", "seas", "wk").distinct()
    points = sums.select("gid", "player", fantasy_points("").cast("double").alias("fanpts"))
    before = Window.partitionBy("player", "seas").orderBy("wk", "gid").rowsBetween(-FORM_GAMES, -1)
    return (points.join(games, "gid").join(skill_players(player).distinct(), "player")
                  .select("gid", "player", "pos1", "seas", "wk", "fanpts", F.avg("fanpts").over(before).alias("form")))


def build_points_allowed(offense: DataFrame, player: DataFrame, game: DataFrame) -> DataFrame:
    """Fantasy points that each team allows per game to every skill position.

    A line counts against the other team of its game; lines of neither team drop.
    Missing statistics count 0.  Points are whole fiftieths, so they add up exactly in any
    order.  Lines get their position before they are summed: seasons, teams and positions
    are few, however many players there are.
    """
    games = game.where(F.col("wk").between(FIRST_WEEK, LAST_WEEK)).select("gid", "seas", "v", "h").distinct()
    against = F.when(F.col("team") == F.col("v"), F.col("h")).when(F.col("team") == F.col("h"), F.col("v"))
    known = offense.select("gid", "player", "team", *[F.coalesce(s, F.lit(0)).alias(s) for s in SCORED_STATS])
    lines = known.select("gid", "player", "team", F.round(50 * fantasy_points("")).cast("long").alias("fiftieths"))
    scored = (lines.join(games, "gid").where("v <> h").select("seas", against.alias("team"), "player", "fiftieths")
                   .where("team is not null").join(skill_players(player).distinct(), "player")
                   .groupBy("seas", "team", "pos1").agg((F.sum("fiftieths") / 50).alias("points")))
    teams = (games.select("seas", "gid", F.explode(F.array_distinct(F.array("v", "h"))).alias("team"))
                  .where("team is not null").groupBy("seas", "team").agg(F.count_distinct("gid").alias("games"))
                  .withColumn("pos1", F.explode(F.array(*map(F.lit, SKILL_POSITIONS)))))
    points = F.coalesce("points", F.lit(0.0))
    return teams.join(scored, ["seas", "team", "pos1"], "left").select(
        "seas", "team", "pos1", "games", points.alias("points"), (points / F.col("games")).alias("points_per_game"))


def weekly_points(spark: SparkSession, folder: str) -> DataFrame:
    """Game log of fantasy points with recent form."""
    return build_weekly_points(*(read_table(spark, folder, t) for t in ("offense", "player", "game")))


def points_allowed_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of match-ups: points allowed per game by season, team and position."""
    return build_points_allowed(*(read_table(spark, folder, t) for t in ("offense", "player", "game")))


# ---------------------------------------------------------------- the same results as SQL statements

_SKILL_CTE_SQL = """
skill AS (SELECT DISTINCT player, trim(pos1, ' \t\n\v\f\r') AS pos1 FROM player
          WHERE trim(pos1, ' \t\n\v\f\r') IN ('QB', 'RB', 'TE', 'WR'))"""

WEEKLY_POINTS_SQL = f"""WITH {_SKILL_CTE_SQL},
lines AS (
  SELECT gid, player, 4 * tdp + py / 25 + 2 * conv - 2 * ints - 2 * fuml + 6 * (tdr + tdrec + tdret)
    + (ry + recy) / 10 + rec / 2 AS points FROM offense),
games AS (SELECT DISTINCT gid, seas, wk FROM game WHERE wk BETWEEN 1 AND 17),
summed AS (SELECT gid, player, CASE WHEN count(points) = count(*) THEN sum(points) END AS fanpts
           FROM lines GROUP BY gid, player)
SELECT gid, player, pos1, seas, wk, fanpts, avg(fanpts) OVER (
  PARTITION BY player, seas ORDER BY wk, gid ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS form
FROM summed JOIN games USING (gid) JOIN skill USING (player)"""

POINTS_ALLOWED_BY_TEAM_SQL = f"""WITH {_SKILL_CTE_SQL},
games AS (SELECT DISTINCT gid, seas, v, h FROM game WHERE wk BETWEEN 1 AND 17),
sides AS (SELECT gid, seas, v AS team FROM games UNION SELECT gid, seas, h FROM games),
teams AS (SELECT seas, team, count(DISTINCT gid) AS games FROM sides WHERE team IS NOT NULL GROUP BY seas, team),
allowed AS (
  SELECT g.seas, CASE WHEN o.team = g.v THEN g.h ELSE g.v END AS team, s.pos1,
    4 * coalesce(tdp, 0) + coalesce(py, 0) / 25 + 2 * coalesce(conv, 0) - 2 * coalesce(ints, 0)
    - 2 * coalesce(fuml, 0) + 6 * (coalesce(tdr, 0) + coalesce(tdrec, 0) + coalesce(tdret, 0))
    + (coalesce(ry, 0) + coalesce(recy, 0)) / 10 + coalesce(rec, 0) / 2 AS points
  FROM offense o JOIN games g ON g.gid = o.gid AND g.v <> g.h AND o.team IN (g.v, g.h)
  JOIN skill s ON s.player = o.player),
summed AS (SELECT seas, team, pos1, sum(points) AS points FROM allowed GROUP BY seas, team, pos1)
SELECT t.seas, t.team, p.pos1, t.games, coalesce(a.points, 0) AS points, coalesce(a.points, 0) / t.games AS points_per_game
FROM teams t CROSS JOIN (VALUES ('QB'), ('RB'), ('TE'), ('WR')) AS p(pos1)
LEFT JOIN summed a ON a.seas = t.seas AND a.team = t.team AND a.pos1 = p.pos1"""
