"""Load raw stat lines into a clean table, and set aside lines that fit no game or player.

``load_stat_lines`` keeps two tables under one folder: ``lines``, stored by season, and
``quarantine``, stored by reason.  A load only adds lines that are not there yet, so
loading the same lines again changes neither table, and a load that was stopped is
completed by running it again.  Nothing that is stored is removed or rewritten.  Run one
load of a folder at a time.

A quarantined line whose game or player becomes known is accepted when it is loaded
again; ``quarantined_lines`` then leaves it out, so every distinct line is in exactly one
of the two results.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardline.session import fresh_path, pin
from yardline.sources.tables import read_table

PLACED = ("seas", "wk")  # season and week, taken from the game
BROADCAST_IDS = 1_000_000  # longer lists of unknown ids are joined by a shuffle


def absent(offense: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """``key``, ``no_<key>`` (true): the ids of ``offense`` that ``listed`` does not have."""
    ids = pin(offense.select(key).where(F.col(key).isNotNull()).distinct().join(listed, key, "left_anti")
                     .withColumn(f"no_{key}", F.lit(True)))
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def judge_lines(offense: DataFrame, game: DataFrame, player: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct stat lines: the accepted with season and week of their game, and the refused with a ``reason``.

    The reason is ``unknown_game``, ``unknown_player`` or ``both``.  The line's own season
    is renamed ``line_seas``.  Ids are compared exactly; a NULL id is unknown.  A game
    listed twice counts once, with its earliest season and week.

    Unknown ids are few, so they are looked up before any line moves.  Accepted lines then
    move once, to their game, where equal lines meet as well.
    """
    lines = offense.withColumnRenamed("seas", "line_seas")
    judged = lines.join(absent(offense, game, "gid"), "gid", "left").join(absent(offense, player, "player"), "player", "left")
    no_game, no_player = (F.col(key).isNull() | F.col(f"no_{key}").isNotNull() for key in ("gid", "player"))
    reason = F.when(no_game & no_player, "both").when(no_game, "unknown_game").when(no_player, "unknown_player")
    games = game.groupBy("gid").agg(F.min(F.struct(*PLACED)).alias("placed"))
    accepted = judged.where(~no_game & ~no_player).select(*lines.columns).repartition("gid").distinct().join(games, "gid")
    return (accepted.select(*lines.columns, "placed.*"),
            judged.where(no_game | no_player).select(*lines.columns, reason.alias("reason")).distinct())


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path``, None where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def without(rows: DataFrame, others: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` that equal no row of ``others`` in all ``columns``, NULL equal to NULL."""
    same = [F.col(f"one.{c}").eqNullSafe(F.col(f"other.{c}")) for c in columns]
    return rows.alias("one").join(others.select(*columns).alias("other"), same, "left_anti")


def load_stat_lines(offense: DataFrame, game: DataFrame, player: DataFrame, path: str) -> None:
    """Add the lines of ``offense`` that are new to the tables under ``path``."""
    spark = offense.sparkSession
    accepted, refused = judge_lines(offense, game, player)
    columns = [c for c in refused.columns if c != "reason"]
    there = stored(spark, f"{path}/lines", accepted.schema)
    if there is not None:
        seasons = [r["seas"] for r in offense.select("gid").join(game.select("gid", "seas"), "gid").select("seas").distinct().collect()]
        there = there.where(F.col("seas").isin(seasons) | F.col("seas").isNull())
    for rows, old, table, part in ((accepted, there, "lines", "seas"),
                                   (refused, stored(spark, f"{path}/quarantine", refused.schema), "quarantine", "reason")):
        new = rows if old is None else without(rows, old, columns)
        # one write task for each part of a season, however many tasks found its lines
        new.hint("rebalance", F.col(part)).write.mode("append").partitionBy(part).parquet(f"{path}/{table}")


def accepted_lines(offense: DataFrame, path: str) -> DataFrame:
    """The stored lines: columns of ``offense``, with season and week of the game after the ids."""
    lines = offense.sparkSession.read.parquet(f"{path}/lines")
    rest = [c for c in offense.columns if c not in ("gid", "player", *PLACED)]
    return lines.select("gid", "player", F.col("seas").cast("int").alias("seas"), "wk", *rest)


def quarantined_lines(offense: DataFrame, path: str) -> DataFrame:
    """The stored lines that were refused and not accepted since, with all columns of ``offense`` and the reason."""
    read = offense.sparkSession.read
    refused = read.parquet(f"{path}/quarantine")
    columns = [c for c in refused.columns if c != "reason"]
    return without(refused, read.parquet(f"{path}/lines"), columns).withColumnRenamed("line_seas", "seas").select(
        *offense.columns, "reason")


def stat_line_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid raw stat line once, loaded into a new table stored by season."""
    offense, game, player = (read_table(spark, folder, name) for name in ("offense", "game", "player"))
    path = fresh_path(spark, "stat-lines")
    load_stat_lines(offense, game, player, path)
    return accepted_lines(offense, path)


# distinct lines of known games and players, with the season and week of the game
STAT_LINE_LOAD_SQL = """SELECT o.gid, o.player, g.seas, g.wk, o.* EXCLUDE (gid, player, seas)
FROM (SELECT DISTINCT * FROM offense) o
JOIN (SELECT gid, min((seas, wk)) AS first, first[1] AS seas, first[2] AS wk FROM game GROUP BY gid) g ON g.gid = o.gid
WHERE o.player IN (SELECT player FROM player WHERE player IS NOT NULL)"""
