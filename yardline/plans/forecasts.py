"""Forecasts of fantasy points, and how past projections compare with results.

* ``next_season_forecast``: points of the coming season from the least-squares model of
  points on year, position and the previous season's points, with the standard error of
  each forecast;
* ``projection_backtest``: error and rank correlation of each provider's season
  projections, and of the providers' mean, per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators.glm import fit_least_squares
from yardline.operators.ordering import with_ties
from yardline.plans import projections, seasons
from yardline.plans.models import points_design, points_terms, position_levels
from yardline.session import pin
from yardline.sources.tables import read_table

PLAYED_POSITIONS = ("QB", "RB", "WR", "TE")
BACKTEST_SEASON = 2017
# statistic names of the scoring rules and the stat-line columns that hold them
GAME_STATS = {
    "pass_att": "pa", "pass_comp": "pc", "pass_yds": "py", "pass_tds": "tdp", "pass_int": "ints",
    "rush_att": "ra", "rush_yds": "ry", "rush_tds": "tdr", "rec": "rec", "rec_yds": "recy", "rec_tds": "tdrec",
    "fumbles_lost": "fuml", "two_pts": "conv", "return_tds": "tdret",
}


def build_next_season_forecast(points: DataFrame) -> DataFrame:
    """Forecast points, standard error and position rank for the players of the last season.

    ``points`` holds season points (year, player, pos1, fanpts).  The standard error is
    that of a new observation, so it covers both the scatter of seasons and the
    uncertainty of the coefficients.  Players of a position without any pair of seasons
    get no forecast and no rank; equal forecasts share a rank.
    """
    points = pin(points.select("year", "player", "pos1", "fanpts"))
    last = points.agg(F.max("year")).first()[0]
    rows = pin(seasons.build_lag_by_player(points).where("lag_fanpts is not null and year is not null"))
    levels = position_levels(rows)
    ahead = points.where(F.col("year") == F.lit(last)).select(
        (F.col("year") + 1).cast("int").alias("year"), "player", "pos1", F.col("fanpts").alias("lag_fanpts"))
    value = error = F.lit(None).cast("double")
    if levels:
        fit = fit_least_squares(points_design(rows, levels), len(points_terms(levels)))
        dummies = [(F.col("pos1") == F.lit(level)).cast("double") for level in levels[1:]]
        value, error = fit.predict([F.col("year").cast("double"), *dummies, F.col("lag_fanpts")])
    known = F.col("pos1").isin(levels)
    forecast = ahead.withColumns({"forecast": F.when(known, value), "error_sd": F.when(known, error)})
    ranked = with_ties(forecast.withColumn("_down", -F.round("forecast", 6)), ["pos1"], "_down", "_better", "_equal")
    return ranked.select("year", "player", "pos1", "lag_fanpts", "forecast", "error_sd",
                         (F.col("_better") + 1).alias("pos_rank"))


def projected_and_actual(lines: DataFrame, offense: DataFrame, game: DataFrame, rules, season: int) -> DataFrame:
    """Projection lines (data_src, player, pos) with ``projected`` and ``actual`` points under the same rules.

    Repeated stat lines count again; a player without stat lines scored 0.
    """
    games = seasons.regular_season_games(game, season).select("gid")
    totals = offense.join(games, "gid", "left_semi").groupBy("player").agg(
        *[F.sum(column).alias(stat) for stat, column in GAME_STATS.items()])
    scored = projections.build_score_by_rules(lines, rules).withColumnRenamed("points", "projected")
    return scored.join(totals, "player", "left").select(
        "data_src", "player", "pos", "projected", projections.rules_points(rules, list(GAME_STATS)).alias("actual"))


def rank_correlation(pairs: DataFrame, groups: list[str], one: str, other: str) -> DataFrame:
    """``groups`` and ``rank_corr``: correlation of the ranks of two columns, ties sharing their mean rank.

    Equal pairs are counted together first.  A group where either column is constant has
    no correlation (NULL).  Values must not be NULL.
    """
    counts = pairs.groupBy(*groups, one, other).agg(F.count("*").alias("_m"))
    ranked = with_ties(with_ties(counts, groups, one, "_b1", "_e1", F.col("_m")), groups, other, "_b2", "_e2", F.col("_m"))
    sizes = pairs.groupBy(*[F.col(c).alias(f"_g_{c}") for c in groups]).agg(F.count("*").alias("_n"))
    met = ranked.join(sizes, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in groups])
    # twice the distance of a mean rank from the middle of the group: a whole number
    a, b = (2 * F.col(f"_b{k}") + F.col(f"_e{k}") - F.col("_n") for k in "12")
    a, b, m = a.cast("double"), b.cast("double"), F.col("_m")
    return met.groupBy(*groups).agg(
        F.try_divide(F.sum(m * a * b), F.sqrt(F.sum(m * a * a)) * F.sqrt(F.sum(m * b * b))).alias("rank_corr"))


def build_projection_backtest(pairs: DataFrame) -> DataFrame:
    """Errors and rank correlation per provider and position, from :func:`projected_and_actual`.

    Rows with a NULL ``data_src`` rate the mean of each player's projections.
    """
    each = pairs.select(F.lit(False).alias("_mean"), "data_src", "pos", "projected", "actual")
    mean = pairs.groupBy("pos", "player").agg(F.avg("projected").alias("projected"), F.max("actual").alias("actual")).select(
        F.lit(True).alias("_mean"), F.lit(None).cast("string").alias("data_src"), "pos", "projected", "actual")
    rated = pin(each.union(mean))
    groups, error = ["_mean", "data_src", "pos"], F.col("projected") - F.col("actual")
    errors = rated.groupBy(*groups).agg(
        F.count("*").alias("compared"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"))
    ranks = rank_correlation(rated.withColumns({c: F.round(c, 6) for c in ("projected", "actual")}),
                             groups, "projected", "actual").select(*[F.col(c).alias(f"_r{c}") for c in groups], "rank_corr")
    return errors.join(ranks, [F.col(c).eqNullSafe(F.col(f"_r{c}")) for c in groups]).select(
        "data_src", "pos", "compared", "bias", "mae", "rmse", "rank_corr")


# ---------------------------------------------------------------- analyses on a table folder

def next_season_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast points of the coming season for every player of the last one."""
    return build_next_season_forecast(seasons.season_points(spark, folder))


def projection_backtest(spark: SparkSession, folder: str, season: int = BACKTEST_SEASON) -> DataFrame:
    """A past season's projections against what the players then did."""
    projection, rules, offense, game = (read_table(spark, folder, name) for name in (
        "projection", "scoring_rule", "offense", "game"))
    lines = projections.current_lines(projection, positions=PLAYED_POSITIONS, season=season, week=0)
    return build_projection_backtest(projected_and_actual(lines, offense, game, projections.load_rules(rules), season))


# ---------------------------------------------------------------- the same results as SQL statements

# each provider and the provider mean against the points of the season's stat lines
PROJECTION_BACKTEST_SQL = f"""WITH chosen AS (
  SELECT * FROM projection WHERE season = {BACKTEST_SEASON} AND week = 0
    AND pos IN ({", ".join(f"'{p}'" for p in PLAYED_POSITIONS)})),
lines AS (SELECT row_number() OVER () AS line, * FROM (
  SELECT DISTINCT c.* FROM chosen c JOIN (
    SELECT data_src, player, max(scraped_at) AS newest FROM chosen GROUP BY ALL) n
  ON c.data_src IS NOT DISTINCT FROM n.data_src AND c.player IS NOT DISTINCT FROM n.player AND c.scraped_at = n.newest)),
rules AS (SELECT stat, pos, points FROM scoring_rule
          WHERE rule_set = 'projection' AND category <> '{projections.BRACKET_CATEGORY}'),
played AS (SELECT player, {", ".join(f"sum({c}) AS {s}" for s, c in GAME_STATS.items())} FROM offense
  WHERE gid IN (SELECT gid FROM game WHERE seas = {BACKTEST_SEASON} AND wk BETWEEN 1 AND 17) GROUP BY player),
expected AS (SELECT l.line, sum(s.v * r.points) AS points
  FROM (UNPIVOT lines ON {", ".join(projections.PROJECTED_STATS)} INTO NAME stat VALUE v) s
  JOIN lines l USING (line) JOIN rules r ON r.stat = s.stat AND (r.pos IS NULL OR r.pos = l.pos) GROUP BY l.line),
done AS (SELECT l.line, sum(s.v * r.points) AS points
  FROM (UNPIVOT played ON {", ".join(GAME_STATS)} INTO NAME stat VALUE v) s
  JOIN lines l ON l.player = s.player JOIN rules r ON r.stat = s.stat AND (r.pos IS NULL OR r.pos = l.pos) GROUP BY l.line),
pairs AS (SELECT l.data_src, l.player, l.pos, coalesce(e.points, 0) AS projected, coalesce(d.points, 0) AS actual
  FROM lines l LEFT JOIN expected e USING (line) LEFT JOIN done d USING (line)),
rated AS (SELECT false AS mean, data_src, pos, projected, actual FROM pairs
  UNION ALL SELECT true, NULL, pos, avg(projected), max(actual) FROM pairs GROUP BY pos, player),
ranked AS (SELECT *, rank() OVER p + (count(*) OVER (PARTITION BY mean, data_src, pos, round(projected, 6)) - 1) / 2 AS rp,
    rank() OVER a + (count(*) OVER (PARTITION BY mean, data_src, pos, round(actual, 6)) - 1) / 2 AS ra
  FROM rated WINDOW p AS (PARTITION BY mean, data_src, pos ORDER BY round(projected, 6)),
                    a AS (PARTITION BY mean, data_src, pos ORDER BY round(actual, 6)))
SELECT data_src, pos, count(*) AS compared, avg(projected - actual) AS bias, avg(abs(projected - actual)) AS mae,
  sqrt(avg((projected - actual) ** 2)) AS rmse,
  CASE WHEN min(rp) < max(rp) AND min(ra) < max(ra) THEN corr(rp, ra) END AS rank_corr
FROM ranked GROUP BY mean, data_src, pos"""
