"""Season-level player tables: totals, fantasy points, lags, sacks and ANY/A.

Plans aggregate stat lines by (season, player) *before* joining player
biographies, so the partial aggregate collapses hot keys (a placeholder id
can carry a large share of all lines) on the map side and the join sees one
row per player-season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.functions.nulls import strict_count_equal, strict_sum
from yardline.functions.text import parse_month_day_year
from yardline.operators.ordering import ordered_index
from yardline.sources.tables import read_table

SKILL_POSITIONS = ("QB", "RB", "TE", "WR")
FIRST_WEEK, LAST_WEEK = 1, 17   # the regular season
SEASON_STATS = ("pa", "pc", "py", "ints", "tdp", "ra", "ry", "tdr", "trg",
                "rec", "recy", "tdrec", "fuml", "conv", "tdret")
PASSING_STATS = ("pa", "pc", "py", "ints", "tdp")


# ---------------------------------------------------------------- building blocks

def regular_season_games(game: DataFrame, season: int | None = None) -> DataFrame:
    """``gid, seas`` of regular-season games (weeks 1-17), optionally of one season."""
    cond = F.col("wk").between(FIRST_WEEK, LAST_WEEK)
    if season is not None:
        cond = cond & (F.col("seas") == F.lit(season))
    return game.where(cond).select("gid", "seas")


def regular_season_lines(offense: DataFrame, game: DataFrame) -> DataFrame:
    """Stat lines whose game is a regular-season game (repeated lines kept)."""
    return offense.join(regular_season_games(game).select("gid"), "gid", "left_semi")


def strict_season_sums(lines: DataFrame, stats=SEASON_STATS,
                       keys=("year", "player")) -> DataFrame:
    """Strict ``total_<stat>`` sums and ``total_starts`` (lines with dcp = 0) by keys."""
    aggs = [strict_sum(s).alias(f"total_{s}") for s in stats]
    aggs.append(strict_count_equal("dcp", 0).alias("total_starts"))
    return lines.groupBy(*keys).agg(*aggs)


def with_age(df: DataFrame, year_col: str = "year", dob_col: str = "dob") -> DataFrame:
    """``age`` = season year minus the birth year read from month/day/year text."""
    return df.withColumn(
        "age", (F.col(year_col) - F.year(parse_month_day_year(dob_col))).cast("int"))


def fantasy_points(prefix: str = "total_"):
    """Historical fantasy points of a season line (NULL if any input is NULL).

    4 per pass touchdown, 1 per 25 pass yards, 2 per two-point conversion,
    -2 per interception and lost fumble, 6 per rushing, receiving or return
    touchdown, 1 per 10 rushing plus receiving yards, 0.5 per reception.
    """
    def c(name):
        return F.col(prefix + name)

    return (4 * c("tdp") + c("py") / 25 + 2 * c("conv") - 2 * c("ints") - 2 * c("fuml")
            + 6 * (c("tdr") + c("tdrec") + c("tdret")) + (c("ry") + c("recy")) / 10
            + c("rec") / 2)


# ---------------------------------------------------------------- analyses on DataFrames

def build_sacks_by_season(sack: DataFrame, play: DataFrame, game: DataFrame) -> DataFrame:
    """Sacks and sack yards per (season, quarterback) in the regular season.

    Each regular-season game without any sack contributes one filler row with
    a NULL quarterback, so the NULL group counts sack-free games.
    """
    sacks = sack.select("pid", "qb", "ydsl").join(play.select("pid", "gid"), "pid")
    rows = regular_season_games(game).join(sacks, "gid", "left")
    return rows.groupBy("seas", "qb").agg(
        strict_sum("ydsl").cast("long").alias("total_ydsl"),
        F.count(F.lit(1)).alias("total_sacks"))


def build_player_season_totals(offense: DataFrame, player: DataFrame, game: DataFrame,
                               positions=SKILL_POSITIONS) -> DataFrame:
    """Strict season sums of fifteen statistics and starts per chosen player.

    Players are chosen by exact ``pos1``; a chosen player without any
    regular-season line keeps one row with NULL year and totals.
    """
    totals = strict_season_sums(regular_season_lines(offense, game))
    chosen = player.where(F.col("pos1").isin(list(positions))).select(
        "player", "pos1", "pname", "height", "weight", "dob")
    joined = chosen.join(totals, "player", "left")
    return joined.select("year", "player", "pos1", "pname", "height", "weight",
                         *[F.col(f"total_{s}").cast("long") for s in SEASON_STATS],
                         F.col("total_starts").cast("long"), "dob")


def build_season_points(totals: DataFrame) -> DataFrame:
    """Fantasy points and age per player-season; seasons with NULL points drop."""
    scored = with_age(totals.withColumn("fanpts", fantasy_points().cast("double")))
    return (scored.where(F.col("fanpts").isNotNull())
                  .select("year", "player", "pos1", "pname", "fanpts", "age"))


def build_lag_by_player(points: DataFrame) -> DataFrame:
    """Points of the same player's previous recorded season.

    The window is partitioned by player, so a group is one player's seasons.
    A row with a missing year has no earlier season and is nobody's.
    """
    w = Window.partitionBy("player", F.col("year").isNull()).orderBy("year")
    return points.select("year", "player", "pos1", "fanpts",
                         F.lag("fanpts").over(w).alias("lag_fanpts"))


def build_lag_as_written(points: DataFrame) -> DataFrame:
    """Within a season, rows ordered by player id; each gets the previous row's points.

    Positions within a season come from :func:`ordered_index`, so no task
    holds a whole season; the previous row is then an equi-join on position.
    """
    ranked = ordered_index(points.select("year", "player", "pos1", "fanpts"),
                           ["year"], [F.col("player").asc()], name="_pos")
    prev = ranked.select(F.col("year").alias("_y"), (F.col("_pos") + 1).alias("_next"),
                         F.col("fanpts").alias("lag_fanpts"))
    out = ranked.join(prev, (ranked["year"].eqNullSafe(prev["_y"]))
                      & (ranked["_pos"] == prev["_next"]), "left")
    return out.select("year", "player", "pos1", "fanpts", "lag_fanpts")


def build_qb_anypa(offense: DataFrame, player: DataFrame, game: DataFrame,
                   sack: DataFrame, play: DataFrame, sack_yards_positive: bool = False,
                   keep_unsacked: bool = False) -> DataFrame:
    """Quarterback season passing totals with adjusted net yards per attempt.

    anypa = (yards + 20 * touchdowns - 45 * interceptions + sack yards)
            / (attempts + sacks); sack yards are stored as negative numbers.
    Seasons without a sack (or with a missing total) have no ANY/A and drop.

    ``sack_yards_positive`` subtracts sack yards for data that stores them as
    positive numbers; ``keep_unsacked`` keeps seasons without a sack, with no
    sacks and no sack yards, instead of dropping them.
    """
    totals = strict_season_sums(regular_season_lines(offense, game), stats=PASSING_STATS)
    qbs = player.where(F.col("pos1") == "QB").select("player", "pname", "height",
                                                     "weight", "dob")
    sacks = build_sacks_by_season(sack, play, game).where(F.col("qb").isNotNull())
    joined = (totals.join(qbs, "player")
                    .join(sacks, (F.col("year") == F.col("seas")) & (F.col("player") == F.col("qb")),
                          "left" if keep_unsacked else "inner"))
    if keep_unsacked:
        unsacked = F.col("qb").isNull()
        joined = joined.withColumns({
            "total_ydsl": F.when(unsacked, F.lit(0).cast("long")).otherwise(F.col("total_ydsl")),
            "total_sacks": F.when(unsacked, F.lit(0).cast("long")).otherwise(F.col("total_sacks"))})
    sack_yards = -F.col("total_ydsl") if sack_yards_positive else F.col("total_ydsl")
    numer = (F.col("total_py") + 20 * F.col("total_tdp") - 45 * F.col("total_ints")
             + sack_yards)
    denom = F.col("total_pa") + F.col("total_sacks")
    out = with_age(joined.withColumn("anypa", F.try_divide(numer.cast("double"),
                                                           denom.cast("double"))))
    out = out.where(F.col("anypa").isNotNull() & ~F.isnan("anypa"))
    return out.select("year", "player", "pname", "height", "weight",
                      *[F.col(f"total_{s}").cast("long") for s in PASSING_STATS],
                      F.col("total_starts").cast("long"), "total_ydsl", "total_sacks",
                      "anypa", "age", (F.col("age") * F.col("age")).cast("int").alias("age2"))


def _year_before(column: str):
    """``column`` of the same player's row for exactly the year before, NULL without one."""
    return F.max(column).over(Window.partitionBy("player").orderBy("year").rangeBetween(-1, -1))


def build_season_position_rank(points: DataFrame) -> DataFrame:
    """Rank by points within season and position, with the player's rank of the year before.

    Equal points share the best of their places.  Places come from
    :func:`ordered_index`, so no task holds all players of a position.
    """
    scored = points.where(F.col("year").isNotNull()).select(
        "year", "player", "pos1", "fanpts", F.round("fanpts", 6).alias("_score"))
    placed = ordered_index(scored, ["year", "pos1"], [F.desc("_score"), F.asc("player")], name="_place")
    shared = Window.partitionBy("year", "pos1", "_score")
    return placed.withColumn("pos_rank", F.min("_place").over(shared)).select(
        "year", "player", "pos1", "fanpts", "pos_rank", _year_before("pos_rank").alias("previous_rank"))


def build_points_change_by_age(points: DataFrame) -> DataFrame:
    """Mean change in points from one year to the next, by position and age in the later year.

    Only players with both years count, so the curve does not rise because weaker
    players drop out.
    """
    change = points.where(F.col("year").isNotNull()).withColumn("change", F.col("fanpts") - _year_before("fanpts"))
    return change.where("change is not null and age is not null").groupBy("pos1", "age").agg(
        F.count(F.lit(1)).alias("changes"), F.avg("change").alias("mean_change"),
        F.stddev_samp("change").alias("sd_change"))


# ---------------------------------------------------------------- analyses on a table folder

def sacks_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Sacks and sack yards per quarterback and regular season."""
    return build_sacks_by_season(read_table(spark, folder, "sack"),
                                 read_table(spark, folder, "play"),
                                 read_table(spark, folder, "game"))


def player_season_totals(spark: SparkSession, folder: str,
                         positions=SKILL_POSITIONS) -> DataFrame:
    """Season totals of skill-position players with biography."""
    t = build_player_season_totals(read_table(spark, folder, "offense"),
                                   read_table(spark, folder, "player"),
                                   read_table(spark, folder, "game"), positions)
    return t.drop("dob")


def season_points(spark: SparkSession, folder: str) -> DataFrame:
    """Historical fantasy points per skill-position player and season, with age."""
    totals = build_player_season_totals(read_table(spark, folder, "offense"),
                                        read_table(spark, folder, "player"),
                                        read_table(spark, folder, "game"))
    return build_season_points(totals)


def season_points_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total fantasy points of all skill-position players per season."""
    return season_points(spark, folder).groupBy("year").agg(F.sum("fanpts").alias("total"))


def season_position_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Where each player finished within the position, and the year before."""
    return build_season_position_rank(season_points(spark, folder))


def points_change_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year change in fantasy points by position and age."""
    return build_points_change_by_age(season_points(spark, folder))


def lag_by_player(spark: SparkSession, folder: str) -> DataFrame:
    """Season points with the same player's previous recorded season's points."""
    return build_lag_by_player(season_points(spark, folder))


def lag_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Season points with the previous player's (by id) points of the same season."""
    return build_lag_as_written(season_points(spark, folder))


def qb_anypa(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterback seasons with adjusted net yards per attempt, age and bio."""
    return build_qb_anypa(*[read_table(spark, folder, n)
                            for n in ("offense", "player", "game", "sack", "play")])


# ---------------------------------------------------------------- the same results as SQL statements
# Plain SQL statements of the same results, run by the tests in DuckDB over
# views named after the tables.

_STRICT_TOTALS_SQL = ",\n    ".join(
    f"CAST(CASE WHEN count({s}) = count(*) THEN sum({s}) END AS BIGINT) AS total_{s}"
    for s in SEASON_STATS)

_TOTALS_CTE_SQL = f"""
regular AS (SELECT gid FROM game WHERE wk BETWEEN 1 AND 17),
lines AS (SELECT * FROM offense WHERE gid IN (SELECT gid FROM regular)),
totals AS (
  SELECT year, player,
    {_STRICT_TOTALS_SQL},
    CAST(CASE WHEN count(dcp) = count(*) THEN count(*) FILTER (WHERE dcp = 0) END AS BIGINT)
      AS total_starts
  FROM lines GROUP BY year, player),
chosen AS (SELECT * FROM player WHERE pos1 IN ('QB', 'RB', 'TE', 'WR')),
season_totals AS (
  SELECT t.year, c.player, c.pos1, c.pname, c.height, c.weight,
    {", ".join(f"t.total_{s}" for s in SEASON_STATS)}, t.total_starts, c.dob
  FROM chosen c LEFT JOIN totals t ON t.player = c.player)"""

_BIRTH_YEAR_SQL = ("CASE WHEN regexp_matches(trim(dob), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
                   "THEN year(try_strptime(trim(dob), '%m/%d/%Y')) END")

_POINTS_CTE_SQL = _TOTALS_CTE_SQL + f""",
scored AS (
  SELECT year, player, pos1, pname,
    CAST(4 * total_tdp + total_py / 25 + 2 * total_conv - 2 * total_ints - 2 * total_fuml
      + 6 * (total_tdr + total_tdrec + total_tdret) + (total_ry + total_recy) / 10
      + total_rec / 2 AS DOUBLE) AS fanpts,
    CAST(year - {_BIRTH_YEAR_SQL} AS INTEGER) AS age
  FROM season_totals),
points AS (SELECT * FROM scored WHERE fanpts IS NOT NULL)"""

PLAYER_SEASON_TOTALS_SQL = f"""WITH {_TOTALS_CTE_SQL}
SELECT * EXCLUDE (dob) FROM season_totals"""

SEASON_POINTS_SQL = f"""WITH {_POINTS_CTE_SQL}
SELECT * FROM points"""

SEASON_POINTS_BY_YEAR_SQL = f"""WITH {_POINTS_CTE_SQL}
SELECT year, sum(fanpts) AS total FROM points GROUP BY year"""

LAG_BY_PLAYER_SQL = f"""WITH {_POINTS_CTE_SQL}
SELECT year, player, pos1, fanpts,
  lag(fanpts) OVER (PARTITION BY player, year IS NULL ORDER BY year) AS lag_fanpts
FROM points"""

LAG_AS_WRITTEN_SQL = f"""WITH {_POINTS_CTE_SQL}
SELECT year, player, pos1, fanpts,
  lag(fanpts) OVER (PARTITION BY year ORDER BY player COLLATE "C") AS lag_fanpts
FROM points"""

_SACKS_CTE_SQL = """
regular AS (SELECT gid, seas FROM game WHERE wk BETWEEN 1 AND 17),
attached AS (
  SELECT r.gid, r.seas, s.qb, s.ydsl
  FROM sack s JOIN play p ON p.pid = s.pid JOIN regular r ON r.gid = p.gid),
filler AS (
  SELECT seas, CAST(NULL AS VARCHAR) AS qb, CAST(NULL AS INTEGER) AS ydsl FROM regular
  WHERE gid NOT IN (SELECT gid FROM attached)),
sacks AS (
  SELECT seas, qb,
    CAST(CASE WHEN count(ydsl) = count(*) THEN sum(ydsl) END AS BIGINT) AS total_ydsl,
    count(*) AS total_sacks
  FROM (SELECT seas, qb, ydsl FROM attached UNION ALL SELECT * FROM filler)
  GROUP BY seas, qb)"""

SACKS_BY_SEASON_SQL = f"""WITH {_SACKS_CTE_SQL}
SELECT * FROM sacks"""

QB_ANYPA_SQL = f"""WITH {_SACKS_CTE_SQL},
regular_lines AS (SELECT * FROM offense WHERE gid IN (SELECT gid FROM regular)),
totals AS (
  SELECT year, player,
    {",".join(f"CAST(CASE WHEN count({s}) = count(*) THEN sum({s}) END AS BIGINT) AS total_{s}"
              for s in PASSING_STATS)},
    CAST(CASE WHEN count(dcp) = count(*) THEN count(*) FILTER (WHERE dcp = 0) END AS BIGINT)
      AS total_starts
  FROM regular_lines GROUP BY year, player),
joined AS (
  SELECT t.*, p.pname, p.height, p.weight, p.dob, s.total_ydsl, s.total_sacks,
    (t.total_py + 20 * t.total_tdp - 45 * t.total_ints + s.total_ydsl)::DOUBLE
      / nullif(t.total_pa + s.total_sacks, 0) AS anypa
  FROM totals t JOIN player p ON p.player = t.player AND p.pos1 = 'QB'
  JOIN sacks s ON s.seas = t.year AND s.qb = t.player)
SELECT year, player, pname, height, weight, total_pa, total_pc, total_py, total_ints,
  total_tdp, total_starts, total_ydsl, total_sacks, anypa,
  CAST(year - {_BIRTH_YEAR_SQL} AS INTEGER) AS age,
  CAST((year - {_BIRTH_YEAR_SQL}) * (year - {_BIRTH_YEAR_SQL}) AS INTEGER) AS age2
FROM joined WHERE anypa IS NOT NULL"""

SEASON_POSITION_RANK_SQL = f"""WITH points AS ({SEASON_POINTS_SQL}),
ranked AS (
  SELECT year, player, pos1, fanpts,
    rank() OVER (PARTITION BY year, pos1 ORDER BY round(fanpts, 6) DESC) AS pos_rank
  FROM points WHERE year IS NOT NULL)
SELECT r.*, b.pos_rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.player = r.player AND b.year = r.year - 1"""

POINTS_CHANGE_BY_AGE_SQL = f"""WITH points AS ({SEASON_POINTS_SQL})
SELECT p.pos1, p.age, count(*) AS changes, avg(p.fanpts - b.fanpts) AS mean_change,
  stddev_samp(p.fanpts - b.fanpts) AS sd_change
FROM points p JOIN points b ON b.player = p.player AND b.year = p.year - 1
WHERE p.age IS NOT NULL GROUP BY p.pos1, p.age"""
