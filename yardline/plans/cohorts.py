"""Season injury cohorts: who played, who was reported IR or Out, and by position.

A cohort combines two per-player tables of one season's regular-season
games: the active roster (players with a stat line) and the injury flags
(count of IR/Out reports).  Both are aggregated to one row per player before
they meet in a full outer join, so the join is keyed by player and never
sees raw lines.  A game without any line or report contributes a NULL
player, which stays a group of its own (NULL matches NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.functions.text import strip
from yardline.functions.nulls import in_set_or_false
from yardline.plans.seasons import FIRST_WEEK, LAST_WEEK, SKILL_POSITIONS
from yardline.sources.tables import read_table

INJURED_STATUSES = ("IR", "Out")
DEFAULT_SEASON = 2017


def season_games(game: DataFrame, season: int) -> DataFrame:
    """``gid`` of one season's regular-season games."""
    return game.where((F.col("seas") == season)
                      & F.col("wk").between(FIRST_WEEK, LAST_WEEK)).select("gid")


def bio(player: DataFrame) -> DataFrame:
    """``player, pos1 (trimmed), height, weight``."""
    return player.select("player", strip("pos1").alias("pos1"), "height", "weight")


def injured_report(gstat: str = "gstat"):
    """A report counts as an injury when its trimmed status is exactly IR or Out."""
    return in_set_or_false(strip(F.col(gstat)), INJURED_STATUSES)


def build_injury_flags(game: DataFrame, injury: DataFrame, player: DataFrame,
                       season: int = DEFAULT_SEASON) -> DataFrame:
    """Per player: IR/Out reports in the season's regular-season games, a 0/1 flag, bio."""
    reports = season_games(game, season).join(
        injury.select("gid", "player", "gstat"), "gid", "left")
    flags = reports.groupBy("player").agg(
        F.count_if(injured_report()).cast("long").alias("games_inj"))
    flags = flags.withColumn("injured", (F.col("games_inj") > 0).cast("int"))
    return (flags.join(bio(player), "player", "left")
                 .select("player", "pos1", "height", "weight", "games_inj", "injured"))


def build_active_roster(game: DataFrame, offense: DataFrame, player: DataFrame,
                        season: int = DEFAULT_SEASON) -> DataFrame:
    """Distinct players with a line in the season's regular-season games, with bio."""
    lines = season_games(game, season).join(offense.select("gid", "player"), "gid", "left")
    roster = lines.select("player").distinct()
    return roster.join(bio(player), "player", "left").select(
        "player", "pos1", "height", "weight")


def build_cohort(roster: DataFrame, flags: DataFrame) -> DataFrame:
    """Full outer join of roster and flags by player, NULL matching NULL.

    ``pos``, ``height`` and ``weight`` come from the roster side when present,
    else from the flags side; players without flags are not injured.
    """
    r = roster.select(F.col("player").alias("r_player"), F.col("pos1").alias("r_pos"),
                      F.col("height").alias("r_height"), F.col("weight").alias("r_weight"))
    f = flags.select(F.col("player").alias("f_player"), F.col("pos1").alias("f_pos"),
                     F.col("height").alias("f_height"), F.col("weight").alias("f_weight"),
                     F.col("injured").alias("f_injured"))
    j = r.join(f, r["r_player"].eqNullSafe(f["f_player"]), "full")
    return j.select(F.coalesce("r_player", "f_player").alias("player"),
                    F.coalesce("r_pos", "f_pos").alias("pos"),
                    F.coalesce("r_height", "f_height").alias("height"),
                    F.coalesce("r_weight", "f_weight").alias("weight"),
                    F.coalesce("f_injured", F.lit(0)).cast("int").alias("injured"))


def build_season_cohort(game, offense, injury, player, season=DEFAULT_SEASON) -> DataFrame:
    """The combined cohort of one season, before any position filter."""
    return build_cohort(build_active_roster(game, offense, player, season),
                        build_injury_flags(game, injury, player, season))


def skill_cohort(cohort: DataFrame) -> DataFrame:
    """Quarterbacks, running backs, tight ends and receivers: ``player, pos, injured``."""
    return cohort.where(F.col("pos").isin(list(SKILL_POSITIONS))).select(
        "player", "pos", "injured")


def no_kicker_cohort(cohort: DataFrame) -> DataFrame:
    """Every known position but kicker, with height and weight."""
    return cohort.where(F.col("pos").isNotNull() & (F.col("pos") != "K")).select(
        "player", "pos", "height", "weight", "injured")


def regression_cohort(cohort: DataFrame) -> DataFrame:
    """Every known position but kicker and long snapper (orphans removed)."""
    return cohort.where(F.col("pos").isNotNull() & ~F.col("pos").isin("K", "LS")).select(
        "player", "pos", "height", "weight", "injured")


def build_orphans(cohort: DataFrame, player: DataFrame) -> DataFrame:
    """Cohort rows without a position, looked up again in the player table."""
    orphans = cohort.where(F.col("pos").isNull()).select("player")
    return orphans.join(player.select("player", "pos1", "height", "weight"), "player", "left")


def build_rate_by_position(skill: DataFrame) -> DataFrame:
    """Observed injury rate per position plus a NULL-position row for the whole cohort."""
    agg = skill.rollup("pos").agg(F.count(F.lit(1)).alias("players"),
                                  F.sum("injured").cast("long").alias("injured_players"))
    return agg.withColumn("rate", F.col("injured_players") / F.col("players"))


def build_factor_codes(skill: DataFrame) -> DataFrame:
    """Positions numbered from 1 in code-point order, with cohort sizes.

    The window runs over the handful of distinct positions only.
    """
    levels = skill.groupBy("pos").agg(F.count(F.lit(1)).alias("players"))
    return levels.select("pos", F.row_number().over(Window.orderBy("pos")).cast("int")
                         .alias("code"), "players")


def skill_members(game: DataFrame, offense: DataFrame, injury: DataFrame, player: DataFrame,
                  positions=SKILL_POSITIONS) -> DataFrame:
    """``seas, player, pos, injured``: the skill cohorts of all seasons at once.

    Lines and reports are reduced to one (season, player) flag each and unioned,
    so one aggregation builds every season's cohort.
    """
    games = game.where(F.col("wk").between(FIRST_WEEK, LAST_WEEK)).select("gid", "seas")
    played = offense.select("gid", "player").join(games, "gid").select(
        "seas", "player", F.lit(0).alias("hurt"))
    reported = injury.select("gid", "player", "gstat").join(games, "gid").select(
        "seas", "player", injured_report().cast("int").alias("hurt"))
    members = played.unionByName(reported).groupBy("seas", "player").agg(
        F.max("hurt").alias("injured"))
    pos = player.select("player", strip("pos1").alias("pos")).where(
        F.col("pos").isin(list(positions)))
    return members.join(pos, "player").select("seas", "player", "pos", "injured")


def build_cohort_by_season(game: DataFrame, offense: DataFrame, injury: DataFrame,
                           player: DataFrame, positions=SKILL_POSITIONS) -> DataFrame:
    """Injury rate of skill positions for every season."""
    out = skill_members(game, offense, injury, player, positions).groupBy("seas", "pos").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("injured").cast("long").alias("injured_players"))
    return out.withColumn("rate", F.col("injured_players") / F.col("players"))


def build_injury_recurrence(members: DataFrame) -> DataFrame:
    """How often cohort members are injured in the next season, by position and injury in this one.

    A player counts once for each pair of consecutive seasons in which they were
    members; a missing season breaks the chain.
    """
    after = Window.partitionBy("player").orderBy("seas").rangeBetween(1, 1)
    pairs = members.withColumn("next", F.max("injured").over(after)).where("next is not null")
    out = pairs.groupBy("pos", F.col("injured").alias("injured_before")).agg(
        F.count(F.lit(1)).alias("players"), F.sum("next").cast("long").alias("injured_next"))
    return out.withColumn("rate", F.col("injured_next") / F.col("players"))


def build_cohort_funnel(cohort: DataFrame) -> DataFrame:
    """Players, and injured ones, left after each exclusion on the way to the injury regression."""
    played_on = F.col("pos").isNull() | ~F.col("pos").isin("K", "LS")
    known = played_on & F.col("pos").isNotNull()
    stages = {"merged": F.lit(True), "positions": played_on, "known": known,
              "complete": known & F.col("height").isNotNull() & F.col("weight").isNotNull()}
    counts = cohort.agg(*[F.struct(F.lit(k).alias("step"), F.lit(name).alias("stage"),
                                   F.count_if(kept).alias("players"),
                                   F.count_if(kept & (F.col("injured") == 1)).alias("injured_players")).alias(name)
                          for k, (name, kept) in enumerate(stages.items(), 1)])
    return counts.select(F.inline(F.array(*stages)))


# ---------------------------------------------------------------- analyses on a table folder

def _season_cohort(spark, folder, season):
    return build_season_cohort(read_table(spark, folder, "game"),
                               read_table(spark, folder, "offense"),
                               read_table(spark, folder, "injury"),
                               read_table(spark, folder, "player"), season)


def injury_recurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Injury rate in the season after an injury, and after none, per position."""
    return build_injury_recurrence(skill_members(
        *[read_table(spark, folder, name) for name in ("game", "offense", "injury", "player")]))


def injury_cohort_funnel(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """What each exclusion removes from a season's cohort."""
    return build_cohort_funnel(_season_cohort(spark, folder, season))


def injury_flags(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """IR/Out report counts and injured flag per player of a season."""
    return build_injury_flags(read_table(spark, folder, "game"),
                              read_table(spark, folder, "injury"),
                              read_table(spark, folder, "player"), season)


def active_roster(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Distinct players with a regular-season line in a season."""
    return build_active_roster(read_table(spark, folder, "game"),
                               read_table(spark, folder, "offense"),
                               read_table(spark, folder, "player"), season)


def injury_cohort_skill(spark: SparkSession, folder: str,
                        season: int = DEFAULT_SEASON) -> DataFrame:
    """Skill-position injury cohort with a 0/1 label."""
    return skill_cohort(_season_cohort(spark, folder, season))


def injury_cohort_no_kickers(spark: SparkSession, folder: str,
                             season: int = DEFAULT_SEASON) -> DataFrame:
    """Injury cohort of every position but kicker."""
    return no_kicker_cohort(_season_cohort(spark, folder, season))


def injury_cohort_full(spark: SparkSession, folder: str,
                       season: int = DEFAULT_SEASON) -> DataFrame:
    """Injury cohort for regression: no kickers, long snappers or orphans."""
    return regression_cohort(_season_cohort(spark, folder, season))


def orphan_players(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Cohort members without a position, looked up again in the player table."""
    return build_orphans(_season_cohort(spark, folder, season), read_table(spark, folder, "player"))


def injury_rate_by_position(spark: SparkSession, folder: str,
                            season: int = DEFAULT_SEASON) -> DataFrame:
    """Observed injury rate per skill position and overall."""
    return build_rate_by_position(injury_cohort_skill(spark, folder, season))


def factor_codes(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Alphabetical integer codes of the skill cohort's positions."""
    return build_factor_codes(injury_cohort_skill(spark, folder, season))


def injury_cohort_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Injury rate of skill positions for every season."""
    return build_cohort_by_season(*[read_table(spark, folder, n)
                                    for n in ("game", "offense", "injury", "player")])


# ---------------------------------------------------------------- the same results as SQL statements

def _cohort_cte_sql(season: int = DEFAULT_SEASON) -> str:
    return f"""
games AS (SELECT gid FROM game WHERE seas = {season} AND wk BETWEEN 1 AND 17),
bio AS (SELECT player, trim(pos1) AS pos1, height, weight FROM player),
flags0 AS (
  SELECT i.player, count(*) FILTER (WHERE trim(i.gstat) IN ('IR', 'Out')) AS games_inj
  FROM games g LEFT JOIN injury i ON i.gid = g.gid GROUP BY i.player),
flags AS (
  SELECT f.player, b.pos1, b.height, b.weight, f.games_inj,
    CAST(CASE WHEN f.games_inj > 0 THEN 1 ELSE 0 END AS INTEGER) AS injured
  FROM flags0 f LEFT JOIN bio b ON b.player = f.player),
roster AS (
  SELECT r.player, b.pos1, b.height, b.weight
  FROM (SELECT DISTINCT o.player FROM games g LEFT JOIN offense o ON o.gid = g.gid) r
  LEFT JOIN bio b ON b.player = r.player),
cohort AS (
  SELECT coalesce(r.player, f.player) AS player, coalesce(r.pos1, f.pos1) AS pos,
    coalesce(r.height, f.height) AS height, coalesce(r.weight, f.weight) AS weight,
    CAST(coalesce(f.injured, 0) AS INTEGER) AS injured
  FROM roster r FULL JOIN flags f ON r.player IS NOT DISTINCT FROM f.player),
skill AS (SELECT player, pos, injured FROM cohort WHERE pos IN ('QB', 'RB', 'TE', 'WR'))"""


INJURY_FLAGS_SQL = f"WITH {_cohort_cte_sql()}\nSELECT * FROM flags"
ACTIVE_ROSTER_SQL = f"WITH {_cohort_cte_sql()}\nSELECT * FROM roster"
INJURY_COHORT_SKILL_SQL = f"WITH {_cohort_cte_sql()}\nSELECT * FROM skill"
INJURY_COHORT_NO_KICKERS_SQL = f"""WITH {_cohort_cte_sql()}
SELECT * FROM cohort WHERE pos IS NOT NULL AND pos <> 'K'"""
INJURY_COHORT_FULL_SQL = f"""WITH {_cohort_cte_sql()}
SELECT * FROM cohort WHERE pos IS NOT NULL AND pos NOT IN ('K', 'LS')"""
ORPHAN_PLAYERS_SQL = f"""WITH {_cohort_cte_sql()}
SELECT c.player, p.pos1, p.height, p.weight
FROM cohort c LEFT JOIN player p ON p.player = c.player WHERE c.pos IS NULL"""
INJURY_RATE_BY_POSITION_SQL = f"""WITH {_cohort_cte_sql()}
SELECT pos, count(*) AS players, CAST(sum(injured) AS BIGINT) AS injured_players,
  sum(injured) / count(*) AS rate
FROM skill GROUP BY ROLLUP (pos)"""
FACTOR_CODES_SQL = f"""WITH {_cohort_cte_sql()}
SELECT pos, CAST(row_number() OVER (ORDER BY pos COLLATE "C") AS INTEGER) AS code,
  count(*) AS players
FROM skill GROUP BY pos"""
INJURY_COHORT_BY_SEASON_SQL = """WITH
games AS (SELECT gid, seas FROM game WHERE wk BETWEEN 1 AND 17),
members AS (
  SELECT seas, player, max(hurt) AS injured FROM (
    SELECT g.seas, o.player, 0 AS hurt FROM offense o JOIN games g ON g.gid = o.gid
    UNION ALL
    SELECT g.seas, i.player,
      CASE WHEN trim(i.gstat) IN ('IR', 'Out') THEN 1 ELSE 0 END
    FROM injury i JOIN games g ON g.gid = i.gid)
  GROUP BY seas, player),
cohort AS (
  SELECT m.seas, trim(p.pos1) AS pos, m.injured FROM members m
  JOIN player p ON p.player = m.player WHERE trim(p.pos1) IN ('QB', 'RB', 'TE', 'WR'))
SELECT seas, pos, count(*) AS players, CAST(sum(injured) AS BIGINT) AS injured_players,
  sum(injured) / count(*) AS rate
FROM cohort GROUP BY seas, pos"""

INJURY_RECURRENCE_SQL = """WITH
games AS (SELECT gid, seas FROM game WHERE wk BETWEEN 1 AND 17),
hurt AS (SELECT DISTINCT g.seas, i.player FROM injury i JOIN games g ON g.gid = i.gid
         WHERE trim(i.gstat) IN ('IR', 'Out')),
seen AS (SELECT g.seas, o.player FROM offense o JOIN games g ON g.gid = o.gid
         UNION SELECT g.seas, i.player FROM injury i JOIN games g ON g.gid = i.gid),
cohort AS (
  SELECT s.seas, s.player, trim(p.pos1) AS pos, CAST(h.player IS NOT NULL AS INTEGER) AS injured
  FROM seen s JOIN player p ON p.player = s.player
  LEFT JOIN hurt h ON h.seas = s.seas AND h.player = s.player
  WHERE trim(p.pos1) IN ('QB', 'RB', 'TE', 'WR'))
SELECT a.pos, a.injured AS injured_before, count(*) AS players,
  CAST(sum(b.injured) AS BIGINT) AS injured_next, sum(b.injured) / count(*) AS rate
FROM cohort a JOIN cohort b ON b.player = a.player AND b.seas = a.seas + 1
GROUP BY a.pos, a.injured"""

INJURY_COHORT_FUNNEL_SQL = f"""WITH {_cohort_cte_sql()},
reached AS (
  SELECT injured, CASE WHEN pos IN ('K', 'LS') THEN 1 WHEN pos IS NULL THEN 2
    WHEN height IS NULL OR weight IS NULL THEN 3 ELSE 4 END AS last FROM cohort),
stages(step, stage) AS (VALUES (1, 'merged'), (2, 'positions'), (3, 'known'), (4, 'complete'))
SELECT step, stage, count(last) AS players, count(*) FILTER (injured = 1) AS injured_players
FROM stages LEFT JOIN reached ON last >= step GROUP BY step, stage"""
