"""Season projections from several providers, scored, combined and ranked.

League scoring rules live in the ``scoring_rule`` table, a fixed-size
configuration table.  Its rows are read once and compiled into a single
column expression, so scoring a projection line is a projection inside
whole-stage code generation: no join, no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.text import parse_month_day_year, strip
from yardline.operators.ordering import ordered_index
from yardline.operators.upsert import keep_newest, upsert_newest
from yardline.session import fresh_path, pin
from yardline.sources.tables import read_table

PROJECTION_KEYS = ("data_src", "player", "season", "week")
PROJECTION_PARTITIONS = ("season", "week")   # an upsert rewrites only these partitions
DEFAULT_POSITIONS = ("QB", "RB", "WR", "TE", "DST")
DEFAULT_SEASON, DEFAULT_WEEK = 2018, 0
SEASON_GAMES = 16
BRACKET_CATEGORY = "pts_bracket"
# replacement-level rank per position for value over replacement
REPLACEMENT_RANKS = {"QB": 13, "RB": 35, "WR": 36, "TE": 13, "K": 8, "DST": 3}
AVG_TYPES = ("average", "weighted", "robust")


# ---------------------------------------------------------------- lines

def keep_latest(lines: DataFrame, keys: Sequence[str] = PROJECTION_KEYS,
                order_col: str = "scraped_at") -> DataFrame:
    """Per key, the line(s) with the greatest ``order_col``; exact repeats once."""
    return keep_newest(lines, keys, order_col)


def select_lines(projection: DataFrame, providers: Sequence[str] | None = None,
                 positions: Sequence[str] = DEFAULT_POSITIONS, season: int = DEFAULT_SEASON,
                 week: int = DEFAULT_WEEK) -> DataFrame:
    """Lines of the chosen providers, positions, season and week (exact match)."""
    cond = (F.col("season") == season) & (F.col("week") == week) & F.col("pos").isin(
        list(positions))
    if providers is not None:
        cond = cond & F.col("data_src").isin(list(providers))
    return projection.where(cond)


def current_lines(projection: DataFrame, **selection) -> DataFrame:
    """The latest line per provider, player, season and week of the selection."""
    return keep_latest(select_lines(projection, **selection))


# ---------------------------------------------------------------- scoring

def load_rules(scoring_rule: DataFrame, rule_set: str = "projection"):
    """(stat, pos, points) of a rule set, without the points-allowed brackets."""
    rows = (scoring_rule.where((F.col("rule_set") == rule_set)
                               & (F.col("category") != BRACKET_CATEGORY))
                        .select("stat", "pos", "points").collect())
    return [(r["stat"], r["pos"], float(r["points"])) for r in rows]


def load_brackets(scoring_rule: DataFrame, rule_set: str = "projection"):
    """(threshold, points) brackets in threshold order."""
    rows = (scoring_rule.where((F.col("rule_set") == rule_set)
                               & (F.col("category") == BRACKET_CATEGORY))
                        .select("threshold", "points").collect())
    return sorted((int(r["threshold"]), float(r["points"])) for r in rows)


def rules_points(rules, columns: Sequence[str], pos_col: str = "pos") -> Column:
    """Sum of statistic x points over the rules applying to the line's position.

    A rule with no position applies to every line.  A missing statistic, or a
    statistic the table has no column for, counts 0.
    """
    total = F.lit(0.0)
    for stat, pos, points in rules:
        if stat not in columns:
            continue
        term = F.coalesce(F.col(stat).cast("double"), F.lit(0.0)) * F.lit(points)
        if pos is not None:
            term = F.when(F.col(pos_col) == F.lit(pos), term).otherwise(F.lit(0.0))
        total = total + term
    return total


def games_in(week_col: str = "week") -> Column:
    return F.when(F.col(week_col) == 0, F.lit(SEASON_GAMES)).otherwise(F.lit(1))


def allowed_per_game(week_col: str = "week") -> Column:
    return F.col("dst_pts_allowed") / games_in(week_col)


def bracket_points(brackets, week_col: str = "week") -> Column:
    """Points of the smallest threshold >= points allowed per game (else the largest),
    times the games covered; 0 when points allowed are missing."""
    allowed = allowed_per_game(week_col)
    expr = None
    for threshold, points in brackets:
        expr = (F.when(allowed <= threshold, F.lit(points)) if expr is None
                else expr.when(allowed <= threshold, F.lit(points)))
    if expr is None:
        return F.lit(0.0)
    expr = expr.otherwise(F.lit(brackets[-1][1]))
    return F.when(F.col("dst_pts_allowed").isNull(), F.lit(0.0)).otherwise(
        expr * games_in(week_col))


def build_score_by_rules(lines: DataFrame, rules) -> DataFrame:
    return lines.select("data_src", "player", "pos", "season", "week",
                        rules_points(rules, lines.columns).alias("points"))


def build_score_brackets(lines: DataFrame, brackets) -> DataFrame:
    dst = lines.where(F.col("pos") == "DST")
    return dst.select("data_src", "player", "season", "week",
                      allowed_per_game().alias("allowed"),
                      bracket_points(brackets).alias("bracket_points"))


def scored_lines(lines: DataFrame, rules, brackets) -> DataFrame:
    """Each line with ``total`` = rule points plus bracket points (DST only)."""
    bonus = F.when(F.col("pos") == "DST", bracket_points(brackets)).otherwise(F.lit(0.0))
    return lines.withColumn("total", rules_points(rules, lines.columns) + bonus)


# ---------------------------------------------------------------- combining providers

def build_consensus(scored: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Per player: average, weighted and robust (median) points across providers,
    with sample sd, 5%/95% quantiles and the number of lines combined."""
    w = F.lit(1.0)
    if weights:
        expr = None
        for src, wt in weights.items():
            expr = (F.when(F.col("data_src") == src, F.lit(float(wt))) if expr is None
                    else expr.when(F.col("data_src") == src, F.lit(float(wt))))
        w = expr.otherwise(F.lit(1.0))
    agg = scored.withColumn("_w", w).groupBy("player").agg(
        F.min("pos").alias("pos"),
        F.avg("total").alias("average"),
        F.try_divide(F.sum(F.col("_w") * F.col("total")), F.sum("_w")).alias("weighted"),
        F.median("total").alias("robust"),
        F.stddev_samp("total").alias("sd_pts"),
        F.percentile("total", 0.05).alias("floor"),
        F.percentile("total", 0.95).alias("ceiling"),
        F.count(F.lit(1)).alias("providers"))
    kinds = F.array(*[F.struct(F.lit(t).alias("avg_type"), F.col(t).alias("points"))
                      for t in AVG_TYPES])
    return agg.select("player", "pos", F.explode(kinds).alias("_k"), "sd_pts", "floor",
                      "ceiling", "providers").select(
        "player", "pos", "_k.avg_type", "_k.points", "sd_pts", "floor", "ceiling", "providers")


def build_value_over_replacement(consensus: DataFrame,
                                 ranks: Mapping[str, int] = REPLACEMENT_RANKS) -> DataFrame:
    """Points above the replacement player of the same position and combination type.

    Ranks come from :func:`ordered_index` (points descending, player id
    ascending), so no task holds a whole position; the replacement of a group
    with fewer players than its rank is its last player.
    """
    rank_of = None
    for pos, r in ranks.items():
        rank_of = (F.when(F.col("pos") == pos, F.lit(r)) if rank_of is None
                   else rank_of.when(F.col("pos") == pos, F.lit(r)))
    base = consensus.select("player", "pos", "avg_type", "points")
    ranked = ordered_index(base, ["avg_type", "pos"],
                           [F.col("points").desc_nulls_last(), F.col("player").asc()],
                           name="_rank")
    sizes = ranked.groupBy("avg_type", "pos").agg(F.count(F.lit(1)).alias("_size"))
    with_size = ranked.join(F.broadcast(sizes), ["avg_type", "pos"])  # a few types and positions
    target = F.least(F.coalesce(rank_of, F.col("_size")), F.col("_size"))
    repl = with_size.where(F.col("_rank") == target).select(
        F.col("avg_type").alias("_t"), F.col("pos").alias("_p"),
        F.col("points").alias("_repl"))
    out = ranked.join(F.broadcast(repl), ranked["avg_type"].eqNullSafe(repl["_t"])
                      & ranked["pos"].eqNullSafe(repl["_p"]), "left")
    return out.select("player", "pos", "avg_type", "points",
                      (F.col("points") - F.col("_repl")).alias("points_vor"))


def build_expert_consensus_rank(expert_rank: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """Mean and sample sd of experts' position ranks, and the most frequent position."""
    rows = expert_rank.where(F.col("season") == season)
    stats = rows.groupBy("player").agg(
        F.avg("pos_rank").alias("ecr"), F.stddev_samp("pos_rank").alias("sd_ecr"),
        F.count("pos_rank").alias("experts"))
    modal = (rows.groupBy("player", "pos").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("player").agg(F.min_by("pos", F.struct(-F.col("_n"), F.col("pos")))
                                        .alias("pos")))
    return stats.join(modal, "player").select("player", "pos", "ecr", "sd_ecr", "experts")


def build_projection_risk(consensus: DataFrame, ecr: DataFrame) -> DataFrame:
    """Mean of the available within-position z-scores of projection and rank spread."""
    j = consensus.select("player", "avg_type", "pos", "sd_pts").join(
        ecr.select("player", "sd_ecr"), "player", "left")
    groups = j.groupBy("avg_type", "pos").agg(
        F.avg("sd_pts").alias("_m1"), F.stddev_samp("sd_pts").alias("_s1"),
        F.avg("sd_ecr").alias("_m2"), F.stddev_samp("sd_ecr").alias("_s2"))
    j = j.join(F.broadcast(groups), ["avg_type", "pos"], "left")

    def z(v, m, s):
        return F.when(F.col(s).isNotNull() & (F.col(s) != 0),
                      (F.col(v) - F.col(m)) / F.col(s))
    j = j.withColumn("_z1", z("sd_pts", "_m1", "_s1")).withColumn("_z2", z("sd_ecr", "_m2", "_s2"))
    n = F.col("_z1").isNotNull().cast("int") + F.col("_z2").isNotNull().cast("int")
    risk = F.when(n > 0, (F.coalesce("_z1", F.lit(0.0)) + F.coalesce("_z2", F.lit(0.0))) / n)
    return j.select("player", "avg_type", "pos", risk.alias("risk"))


def build_market_mean(draft_market: DataFrame, value: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Mean of a draft-market value per player across sites, and the sites counted."""
    return (draft_market.where(F.col("season") == season).groupBy("player")
                        .agg(F.avg(value).alias(value), F.count(value).alias("sites")))


def build_draft_value_gaps(vor: DataFrame, adp: DataFrame, avg_type: str = "weighted") -> DataFrame:
    """Rank by value over replacement against the rank at which the draft market takes a player.

    Only players with both take part; values equal to six decimals share a rank.
    """
    both = pin(vor.where(F.col("avg_type") == avg_type).join(adp.where("adp is not null"), "player").select(
        "player", "pos", "points_vor", "adp", (-F.round("points_vor", 6)).alias("_value"), F.round("adp", 6).alias("_market")))

    def ranks(by: str, name: str) -> DataFrame:
        placed = ordered_index(both.select(by, "player"), [], [F.col(by).asc_nulls_last(), F.col("player").asc()], name)
        return placed.groupBy(by).agg(F.min(name).alias(name))
    out = both
    for by, name in (("_value", "value_rank"), ("_market", "market_rank")):
        rank = ranks(by, name).withColumnRenamed(by, "_by")
        out = out.join(rank, out[by].eqNullSafe(rank["_by"])).drop("_by")
    return out.select("player", "pos", "points_vor", "adp", "value_rank", "market_rank",
                      (F.col("market_rank") - F.col("value_rank")).alias("gap"))


def build_player_info(lines: DataFrame, player: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    """Name, height, weight and age of each projected player (NULL when unknown)."""
    projected = lines.groupBy("player").agg(F.min("pos").alias("pos"))
    bio = player.select("player", strip("pname").alias("pname"), "height", "weight",
                        (F.lit(season) - F.year(parse_month_day_year("dob"))).cast("int")
                        .alias("age"))
    return projected.join(bio, "player", "left").select(
        "player", "pos", "pname", "height", "weight", "age")


def build_draft_board(projection, scoring_rule, expert_rank, draft_market, player,
                      season: int = DEFAULT_SEASON, avg_type: str = "weighted",
                      weights: Mapping[str, float] | None = None,
                      ranks: Mapping[str, int] = REPLACEMENT_RANKS) -> DataFrame:
    """Consensus points, value over replacement, expert ranks, risk, market and bio,
    for one combination type, ordered by value over replacement (highest first)."""
    lines = current_lines(projection, season=season)
    scored = scored_lines(lines, load_rules(scoring_rule), load_brackets(scoring_rule))
    consensus = pin(build_consensus(scored, weights))  # read by four branches
    vor = build_value_over_replacement(consensus, ranks).where(F.col("avg_type") == avg_type)
    ecr = pin(build_expert_consensus_rank(expert_rank, season))
    risk = build_projection_risk(consensus, ecr).where(F.col("avg_type") == avg_type)
    chosen = consensus.where(F.col("avg_type") == avg_type)
    board = (chosen.join(vor.select("player", "points_vor"), "player", "left")
                   .join(ecr.select("player", "ecr", "sd_ecr"), "player", "left")
                   .join(risk.select("player", "risk"), "player", "left")
                   .join(build_market_mean(draft_market, "adp", season).select("player", "adp"),
                         "player", "left")
                   .join(build_market_mean(draft_market, "aav", season).select("player", "aav"),
                         "player", "left")
                   .join(build_player_info(chosen, player, season)
                         .select("player", "pname", "age"), "player", "left"))
    # board_rank: 1 for the highest value over replacement, ties by player id; the
    # ordered index range-partitions instead of numbering all rows in one task
    ranked = ordered_index(board, [], [F.col("points_vor").desc_nulls_last(),
                                       F.col("player").asc()], name="board_rank")
    return ranked.select(F.col("board_rank").cast("int"), "player", "pname", "pos", "age",
                         "points", "points_vor", "sd_pts", "floor", "ceiling", "providers",
                         "ecr", "sd_ecr", "risk", "adp", "aav").orderBy("board_rank")


# ---------------------------------------------------------------- analyses on a table folder

def _lines(spark, folder):
    return current_lines(read_table(spark, folder, "projection"))


def _consensus(spark, folder):
    rules = read_table(spark, folder, "scoring_rule")
    return build_consensus(scored_lines(_lines(spark, folder), load_rules(rules),
                                        load_brackets(rules)))


def score_by_rules(spark: SparkSession, folder: str, rule_set: str = "projection") -> DataFrame:
    """League-rule fantasy points of each current projection line."""
    rules = load_rules(read_table(spark, folder, "scoring_rule"), rule_set)
    return build_score_by_rules(_lines(spark, folder), rules)


def score_brackets(spark: SparkSession, folder: str) -> DataFrame:
    """Points-allowed bracket score of each team-defence line."""
    brackets = load_brackets(read_table(spark, folder, "scoring_rule"))
    return build_score_brackets(_lines(spark, folder), brackets)


def consensus_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Average, weighted and robust consensus points per player."""
    return _consensus(spark, folder)


def value_over_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """Points above the replacement-level player per position and combination type."""
    return build_value_over_replacement(_consensus(spark, folder))


def expert_consensus_rank(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Mean and spread of expert position ranks."""
    return build_expert_consensus_rank(read_table(spark, folder, "expert_rank"), season)


def projection_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk score per player and combination type."""
    experts = build_expert_consensus_rank(read_table(spark, folder, "expert_rank"))
    return build_projection_risk(pin(_consensus(spark, folder)), pin(experts))


def average_draft_position(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Mean draft pick across sites."""
    return build_market_mean(read_table(spark, folder, "draft_market"), "adp", season)


def average_auction_value(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Mean auction price across sites."""
    return build_market_mean(read_table(spark, folder, "draft_market"), "aav", season)


def draft_value_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Bargains and overpriced players of the coming draft."""
    return build_draft_value_gaps(value_over_replacement(spark, folder), average_draft_position(spark, folder))


def projection_player_info(spark: SparkSession, folder: str) -> DataFrame:
    """Name, body measures and age of each projected player."""
    return build_player_info(_lines(spark, folder), read_table(spark, folder, "player"))


def draft_board(spark: SparkSession, folder: str) -> DataFrame:
    """The draft board: weighted consensus ordered by value over replacement."""
    return build_draft_board(*[read_table(spark, folder, n) for n in (
        "projection", "scoring_rule", "expert_rank", "draft_market", "player")])


# ---------------------------------------------------------------- the same results as SQL statements

# projected statistic columns of the projection table
PROJECTED_STATS = (
    "pass_att", "pass_comp", "pass_yds", "pass_tds", "pass_int", "rush_att", "rush_yds",
    "rush_tds", "rec", "rec_yds", "rec_tds", "fumbles_lost", "two_pts", "return_yds",
    "return_tds", "xp", "fg_0019", "fg_2029", "fg_3039", "fg_4049", "fg_50", "fg_miss",
    "dst_sacks", "dst_int", "dst_fum_rec", "dst_td", "dst_safety", "dst_blk", "dst_ret_yds",
    "dst_pts_allowed",
)

_PROJECTION_CTE_SQL = f"""
filtered AS (
  SELECT * FROM projection
  WHERE season = {DEFAULT_SEASON} AND week = {DEFAULT_WEEK}
    AND pos IN ({", ".join(f"'{p}'" for p in DEFAULT_POSITIONS)})),
newest AS (SELECT data_src, player, season, week, max(scraped_at) AS m
           FROM filtered GROUP BY data_src, player, season, week),
latest AS (
  SELECT DISTINCT f.* FROM filtered f JOIN newest n
    ON n.data_src = f.data_src AND n.player = f.player AND n.season = f.season
   AND n.week = f.week AND f.scraped_at = n.m),
lines AS (SELECT row_number() OVER () AS line_id, * FROM latest),
stats AS (
  UNPIVOT (SELECT line_id, {", ".join(PROJECTED_STATS)} FROM lines)
  ON {", ".join(PROJECTED_STATS)} INTO NAME stat VALUE v),
rules AS (SELECT stat, pos, points FROM scoring_rule
          WHERE rule_set = 'projection' AND category <> '{BRACKET_CATEGORY}'),
rule_points AS (
  SELECT s.line_id, sum(s.v * r.points) AS points
  FROM stats s JOIN lines l ON l.line_id = s.line_id
  JOIN rules r ON r.stat = s.stat AND (r.pos IS NULL OR r.pos = l.pos)
  GROUP BY s.line_id),
brackets AS (SELECT threshold, points FROM scoring_rule
             WHERE rule_set = 'projection' AND category = '{BRACKET_CATEGORY}'),
dst AS (
  SELECT l.*, CASE WHEN week = 0 THEN {SEASON_GAMES} ELSE 1 END AS games,
    dst_pts_allowed / (CASE WHEN week = 0 THEN {SEASON_GAMES} ELSE 1 END) AS allowed
  FROM lines l WHERE pos = 'DST'),
bracketed AS (
  SELECT d.*, CASE WHEN dst_pts_allowed IS NULL THEN 0.0 ELSE coalesce(
      (SELECT b.points FROM brackets b WHERE b.threshold >= d.allowed
       ORDER BY b.threshold LIMIT 1),
      (SELECT b.points FROM brackets b ORDER BY b.threshold DESC LIMIT 1)) * games END
    AS bracket_points
  FROM dst d),
scored AS (
  SELECT l.*, coalesce(p.points, 0.0) AS points,
    coalesce(p.points, 0.0) + coalesce(b.bracket_points, 0.0) AS total
  FROM lines l LEFT JOIN rule_points p ON p.line_id = l.line_id
  LEFT JOIN bracketed b ON b.line_id = l.line_id),
combined AS (
  SELECT player, min(pos) AS pos, avg(total) AS average, sum(total) / count(*) AS weighted,
    quantile_cont(total, 0.5) AS robust, stddev_samp(total) AS sd_pts,
    quantile_cont(total, 0.05) AS floor, quantile_cont(total, 0.95) AS ceiling,
    count(*) AS providers
  FROM scored GROUP BY player),
consensus AS (
  SELECT player, pos, 'average' AS avg_type, average AS points, sd_pts, floor, ceiling,
         providers FROM combined
  UNION ALL SELECT player, pos, 'weighted', weighted, sd_pts, floor, ceiling, providers
  FROM combined
  UNION ALL SELECT player, pos, 'robust', robust, sd_pts, floor, ceiling, providers
  FROM combined),
ecr AS (
  SELECT s.player, m.pos, s.ecr, s.sd_ecr, s.experts FROM (
    SELECT player, avg(pos_rank) AS ecr, stddev_samp(pos_rank) AS sd_ecr,
      count(pos_rank) AS experts
    FROM expert_rank WHERE season = {DEFAULT_SEASON} GROUP BY player) s
  JOIN (
    SELECT player, pos FROM (
      SELECT player, pos, row_number() OVER (
        PARTITION BY player ORDER BY count(*) DESC, pos COLLATE "C") AS r
      FROM expert_rank WHERE season = {DEFAULT_SEASON} GROUP BY player, pos)
    WHERE r = 1) m ON m.player = s.player)"""

SCORE_BY_RULES_SQL = f"""WITH {_PROJECTION_CTE_SQL}
SELECT data_src, player, pos, season, week, points FROM scored"""

SCORE_BRACKETS_SQL = f"""WITH {_PROJECTION_CTE_SQL}
SELECT data_src, player, season, week, allowed, bracket_points FROM bracketed"""

CONSENSUS_PROJECTION_SQL = f"""WITH {_PROJECTION_CTE_SQL}
SELECT * FROM consensus"""

VALUE_OVER_REPLACEMENT_SQL = f"""WITH {_PROJECTION_CTE_SQL},
ranked AS (
  SELECT player, pos, avg_type, points,
    row_number() OVER (PARTITION BY avg_type, pos
                       ORDER BY points DESC NULLS LAST, player COLLATE "C") AS rnk,
    count(*) OVER (PARTITION BY avg_type, pos) AS size,
    CASE pos {" ".join(f"WHEN '{p}' THEN {r}" for p, r in REPLACEMENT_RANKS.items())} END
      AS target
  FROM consensus),
repl AS (SELECT avg_type, pos, points AS repl_points FROM ranked
         WHERE rnk = least(coalesce(target, size), size))
SELECT r.player, r.pos, r.avg_type, r.points, r.points - p.repl_points AS points_vor
FROM ranked r LEFT JOIN repl p ON p.avg_type = r.avg_type AND p.pos = r.pos"""

EXPERT_CONSENSUS_RANK_SQL = f"""WITH {_PROJECTION_CTE_SQL}
SELECT * FROM ecr"""

PROJECTION_RISK_SQL = f"""WITH {_PROJECTION_CTE_SQL},
j AS (SELECT c.player, c.avg_type, c.pos, c.sd_pts, e.sd_ecr
      FROM consensus c LEFT JOIN ecr e ON e.player = c.player),
g AS (SELECT avg_type, pos, avg(sd_pts) AS m1, stddev_samp(sd_pts) AS s1,
        avg(sd_ecr) AS m2, stddev_samp(sd_ecr) AS s2 FROM j GROUP BY avg_type, pos),
z AS (
  SELECT j.player, j.avg_type, j.pos,
    CASE WHEN g.s1 IS NOT NULL AND g.s1 <> 0 THEN (j.sd_pts - g.m1) / g.s1 END AS z1,
    CASE WHEN g.s2 IS NOT NULL AND g.s2 <> 0 THEN (j.sd_ecr - g.m2) / g.s2 END AS z2
  FROM j JOIN g ON g.avg_type = j.avg_type AND g.pos = j.pos)
SELECT player, avg_type, pos,
  CASE WHEN z1 IS NULL AND z2 IS NULL THEN NULL
       WHEN z1 IS NULL THEN z2 WHEN z2 IS NULL THEN z1 ELSE (z1 + z2) / 2 END AS risk
FROM z"""

AVERAGE_DRAFT_POSITION_SQL = f"""SELECT player, avg(adp) AS adp, count(adp) AS sites
FROM draft_market WHERE season = {DEFAULT_SEASON} GROUP BY player"""

AVERAGE_AUCTION_VALUE_SQL = f"""SELECT player, avg(aav) AS aav, count(aav) AS sites
FROM draft_market WHERE season = {DEFAULT_SEASON} GROUP BY player"""

DRAFT_VALUE_GAPS_SQL = f"""WITH vor AS ({VALUE_OVER_REPLACEMENT_SQL}), market AS ({AVERAGE_DRAFT_POSITION_SQL}),
placed AS (
  SELECT v.player, v.pos, v.points_vor, m.adp,
    rank() OVER (ORDER BY round(v.points_vor, 6) DESC NULLS LAST) AS value_rank,
    rank() OVER (ORDER BY round(m.adp, 6)) AS market_rank
  FROM vor v JOIN market m ON m.player = v.player WHERE v.avg_type = 'weighted' AND m.adp IS NOT NULL)
SELECT *, market_rank - value_rank AS gap FROM placed"""

PROJECTION_PLAYER_INFO_SQL = f"""WITH {_PROJECTION_CTE_SQL},
projected AS (SELECT player, min(pos) AS pos FROM lines GROUP BY player)
SELECT q.player, q.pos, trim(p.pname) AS pname, p.height, p.weight,
  CAST({DEFAULT_SEASON} - CASE WHEN regexp_matches(trim(p.dob), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
    THEN year(try_strptime(trim(p.dob), '%m/%d/%Y')) END AS INTEGER) AS age
FROM projected q LEFT JOIN player p ON p.player = q.player"""


# ---------------------------------------------------------------- the current projection table

def projection_ingest(spark: SparkSession, folder: str, table_path: str | None = None,
                      providers: Sequence[str] | None = None,
                      positions: Sequence[str] = DEFAULT_POSITIONS,
                      season: int = DEFAULT_SEASON, week: int = DEFAULT_WEEK) -> DataFrame:
    """Upsert the chosen provider lines into the current projection table.

    The table keeps the newest scrape per provider, player, season and week;
    a rerun, or a run restarted after a stop, leaves the same table.
    """
    lines = select_lines(read_table(spark, folder, "projection"), providers=providers,
                         positions=positions, season=season, week=week)
    path = table_path or fresh_path(spark, "projection_current")
    return upsert_newest(spark, path, lines, PROJECTION_KEYS, "scraped_at",
                         partition_cols=PROJECTION_PARTITIONS)



_NEWEST_LINES_SQL = """
newest AS (SELECT data_src, player, season, week, max(scraped_at) AS m
           FROM filtered GROUP BY data_src, player, season, week)
SELECT DISTINCT f.* FROM filtered f JOIN newest n
  ON n.data_src = f.data_src AND n.player = f.player AND n.season = f.season
 AND n.week = f.week AND f.scraped_at = n.m"""

# the current table after ingesting the default selection
PROJECTION_INGEST_SQL = f"""WITH filtered AS (
  SELECT * FROM projection WHERE season = {DEFAULT_SEASON} AND week = {DEFAULT_WEEK}
    AND pos IN ({", ".join(f"'{p}'" for p in DEFAULT_POSITIONS)})),
{_NEWEST_LINES_SQL}"""

# the current table after streaming every line of every provider, season and week
PROJECTION_STREAM_LATEST_SQL = f"""WITH filtered AS (SELECT * FROM projection),
{_NEWEST_LINES_SQL}"""
