"""Data-quality audit of stat lines and typed player biographies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.text import clean_text, parse_month_day_year
from yardline.session import fresh_path
from yardline.sources.csv import write_typed
from yardline.sources.tables import read_table


def build_player_bio(player: DataFrame) -> DataFrame:
    """Trimmed position (empty is NULL) and a birth date parsed from M/D/YYYY text."""
    dob = parse_month_day_year("dob")
    return player.select("player", "pname", clean_text("pos1").alias("pos1"), "height",
                         "weight", dob.alias("dob"), F.year(dob).alias("birth_year"))


def build_offense_audit(offense: DataFrame, game: DataFrame, player: DataFrame) -> DataFrame:
    """Per recorded year: lines, and those with an unknown game, an unknown player,
    exact repeats (rows minus distinct rows), and rush touchdowns above attempts.

    Exact repeats collapse in one aggregation over all columns; the lookups
    of games and players then run on per-(year, gid) and per-(year, player)
    counts, so a player id carried by many lines reaches the join as a few
    rows, not as all of its lines.
    """
    distinct = offense.groupBy(*offense.columns).agg(F.count(F.lit(1)).alias("_m"))
    per_year = distinct.groupBy("year").agg(
        F.sum("_m").alias("lines"), F.sum(F.col("_m") - 1).alias("repeated"),
        F.sum(F.when(F.col("tdr") > F.col("ra"), F.col("_m")).otherwise(0))
         .alias("rush_td_over_att"))
    by_game = distinct.groupBy("year", "gid").agg(F.sum("_m").alias("_n"))
    games = game.select("gid").distinct().withColumn("_known", F.lit(True))
    unknown_game = (by_game.join(games, "gid", "left").where(F.col("_known").isNull())
                    .groupBy("year").agg(F.sum("_n").alias("unknown_game")))
    by_player = distinct.groupBy("year", "player").agg(F.sum("_m").alias("_n"))
    players = player.select("player").distinct().withColumn("_known", F.lit(True))
    unknown_player = (by_player.join(players, "player", "left").where(F.col("_known").isNull())
                      .groupBy("year").agg(F.sum("_n").alias("unknown_player")))

    def attach(left, right):
        r = right.withColumnRenamed("year", "_y")
        return left.join(r, left["year"].eqNullSafe(r["_y"]), "left").drop("_y")
    out = attach(attach(per_year, unknown_game), unknown_player)
    return out.select("year", F.col("lines").cast("long"),
                      F.coalesce("unknown_game", F.lit(0)).cast("long").alias("unknown_game"),
                      F.coalesce("unknown_player", F.lit(0)).cast("long").alias("unknown_player"),
                      F.col("repeated").cast("long"), F.col("rush_td_over_att").cast("long"))


def player_bio(spark: SparkSession, folder: str) -> DataFrame:
    """Typed player biography."""
    return build_player_bio(read_table(spark, folder, "player"))


def offense_quality_audit(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the stat-line audit table (to a new folder under the work folder by
    default) and return it."""
    audit = build_offense_audit(*[read_table(spark, folder, n)
                                  for n in ("offense", "game", "player")])
    return write_typed(audit, out_path or fresh_path(spark, "offense_quality_audit"))


# ---------------------------------------------------------------- the same results as SQL statements

PLAYER_BIO_SQL = """SELECT player, pname, nullif(trim(pos1), '') AS pos1, height, weight,
  CASE WHEN regexp_matches(trim(dob), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
    THEN CAST(try_strptime(trim(dob), '%m/%d/%Y') AS DATE) END AS dob,
  CAST(year(CASE WHEN regexp_matches(trim(dob), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
    THEN try_strptime(trim(dob), '%m/%d/%Y') END) AS INTEGER) AS birth_year
FROM player"""

OFFENSE_QUALITY_AUDIT_SQL = """WITH
d AS (SELECT *, count(*) AS m FROM offense GROUP BY ALL)
SELECT year, CAST(sum(m) AS BIGINT) AS lines,
  CAST(sum(CASE WHEN gid NOT IN (SELECT gid FROM game) THEN m ELSE 0 END) AS BIGINT)
    AS unknown_game,
  CAST(sum(CASE WHEN player NOT IN (SELECT player FROM player) THEN m ELSE 0 END) AS BIGINT)
    AS unknown_player,
  CAST(sum(m - 1) AS BIGINT) AS repeated,
  CAST(sum(CASE WHEN tdr > ra THEN m ELSE 0 END) AS BIGINT) AS rush_td_over_att
FROM d GROUP BY year"""
