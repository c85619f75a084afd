"""Draft values of players in many leagues at once, each with scoring rules of its own.

Points are sums of amounts times points per unit, so projections are first added up to one row
per player and statistic and then joined with the rules of all leagues.  Points-allowed
brackets take part in the same join: a game counts as one unit of the whole number
of points allowed that it rounds up to, and a bracket gives points for every number in its range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardline.operators.ordering import ordered_index, with_ties
from yardline.plans.projections import (
    BRACKET_CATEGORY, PROJECTED_STATS, REPLACEMENT_RANKS, allowed_per_game, games_in,
)
from yardline.session import pin

GAMES_ALLOWING = "games allowing"   # amounts that brackets give points for
TAKES_PART = "takes part"           # gives every player a row in every league


def _unit_points(rules: DataFrame, low: int | None, high: int | None) -> DataFrame:
    """``league, stat, level, pos, points`` for one unit of each amount; levels are points allowed."""
    none = F.lit(None).cast("int")
    plain = rules.where(F.col("category") != BRACKET_CATEGORY).select(
        "league", "stat", none.alias("level"), "pos", "points")
    present = rules.select("league").distinct().select(
        "league", F.lit(TAKES_PART), none, F.lit(None).cast("string"), F.lit(0.0))
    if low is None:
        return plain.union(present)
    steps = rules.where((F.col("category") == BRACKET_CATEGORY) & F.col("threshold").isNotNull()).groupBy(
        "league", "threshold").agg(F.min("points").alias("points"))
    upwards = Window.partitionBy("league").orderBy("threshold")
    # the first bracket reaches down to the lowest threshold of all leagues, the last up to the highest
    start = F.coalesce(F.lag("threshold").over(upwards) + 1, F.lit(low))
    end = F.when(F.lead("threshold").over(upwards).isNull(), F.lit(high)).otherwise(F.col("threshold"))
    ranges = steps.select("league", "points", start.alias("start"), end.alias("end"))
    brackets = ranges.select("league", F.lit(GAMES_ALLOWING), F.explode(F.sequence("start", "end")),
                             F.lit(None).cast("string"), "points")
    return plain.union(present).union(brackets)


def _amounts(lines: DataFrame, low: int | None, high: int | None) -> DataFrame:
    """``player, pos, stat, level, amount`` added up over a player's lines of one position."""
    none = F.lit(None).cast("int")
    stats = [c for c in PROJECTED_STATS if c in lines.columns]
    totals = lines.groupBy("player", "pos").agg(*[F.sum(F.col(c).cast("double")).alias(c) for c in stats])
    each = F.array(F.struct(F.lit(TAKES_PART).alias("stat"), F.lit(0.0).alias("amount")),
                   *[F.struct(F.lit(c).alias("stat"), F.col(c).alias("amount")) for c in stats])
    amounts = totals.select("player", "pos", F.explode(each).alias("_a")).select(
        "player", "pos", "_a.stat", none.alias("level"), "_a.amount").where("amount is not null")
    if low is None:
        return amounts
    level = F.least(F.greatest(F.ceil(allowed_per_game()), F.lit(low)), F.lit(high)).cast("int")
    games = lines.where("pos = 'DST' and dst_pts_allowed is not null").groupBy("player", "pos", level.alias("level")).agg(
        F.sum(games_in()).cast("double").alias("amount"))
    return amounts.union(games.select("player", "pos", F.lit(GAMES_ALLOWING), "level", "amount"))


def build_league_points(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """``league, player, pos, points``: each player's mean points over the projection lines.

    ``rules`` holds ``league, category, stat, pos, points, threshold``.  A rule without a
    position applies to every line, and a repeated rule applies again.  Every player has a row in every
    league that has a rule, with 0 points if none applies.
    """
    low, high = rules.where(F.col("category") == BRACKET_CATEGORY).agg(F.min("threshold"), F.max("threshold")).first()
    units = _unit_points(rules, low, high).withColumnsRenamed({"stat": "_stat", "level": "_level", "pos": "_pos"})
    amounts = _amounts(lines, low, high)
    applies = ((F.col("stat") == F.col("_stat")) & F.col("level").eqNullSafe(F.col("_level"))
               & (F.col("_pos").isNull() | (F.col("_pos") == F.col("pos"))))
    totals = amounts.join(units, applies).groupBy("league", "player").agg(
        F.sum(F.col("amount") * F.col("points")).alias("total"))
    players = lines.groupBy(F.col("player").alias("_player")).agg(F.min("pos").alias("pos"), F.count("*").alias("lines"))
    return totals.join(players, F.col("player").eqNullSafe(F.col("_player"))).select(
        "league", "player", "pos", (F.col("total") / F.col("lines")).alias("points"))


def build_league_values(lines: DataFrame, rules: DataFrame, baseline: str,
                        ranks: Mapping[str, int] = REPLACEMENT_RANKS) -> DataFrame:
    """Points above the replacement player, overall rank, and ranks gained against the ``baseline`` league.

    The replacement player of a position is the one at its rank in ``ranks``, or the last one if there are
    fewer players or no such rank.  Players of equal value share a rank.  ``rank_gain`` is NULL if
    there is no baseline league.
    """
    ranked = ordered_index(build_league_points(lines, rules), ["league", "pos"],
                           [F.col("points").desc(), F.col("player").asc()], name="_rank")
    limit = F.element_at(F.create_map(*[F.lit(v) for pair in ranks.items() for v in pair]), F.col("pos"))
    replaced = ranked.where(limit.isNull() | (F.col("_rank") <= limit)).groupBy(
        F.col("league").alias("_league"), F.col("pos").alias("_pos")).agg(F.max_by("points", "_rank").alias("_level"))
    valued = ranked.join(replaced, (F.col("league") == F.col("_league")) & F.col("pos").eqNullSafe(F.col("_pos"))).select(
        "league", "player", "pos", "points", (F.col("points") - F.col("_level")).alias("points_vor"))
    placed = pin(with_ties(valued.withColumn("_down", -F.round("points_vor", 6)), ["league"], "_down", "_better", "_equal")
                 .withColumn("value_rank", F.col("_better") + 1))
    usual = placed.where(F.col("league") == baseline).select(F.col("player").alias("_player"), F.col("value_rank").alias("_usual"))
    return placed.join(usual, F.col("player").eqNullSafe(F.col("_player")), "left").select(
        "league", "player", "pos", "points", "points_vor", "value_rank",
        (F.col("_usual") - F.col("value_rank")).alias("rank_gain"))
