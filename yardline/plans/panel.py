"""Weekly panel, season metrics and smoothed per-attempt rates.

The dense 17-week panel is built only where it is the output.  Season
totals are aggregated straight from the stat lines that would survive the
panel's guards (regular-season weeks, targets present, rush touchdowns not
above attempts), wide and before any join with the player table, and are
made long only at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.text import strip
from yardline.operators.beta_binomial import fit_beta_binomial
from yardline.operators.skew import hot_keys, salted_join
from yardline.plans.seasons import FIRST_WEEK, LAST_WEEK, SKILL_POSITIONS
from yardline.session import pin
from yardline.sources.tables import read_table

# readable metric name, stat-line column
RENAMES = (
    ("pass_attempts", "pa"), ("pass_yards", "py"), ("pass_tds", "tdp"),
    ("interceptions", "ints"), ("rush_attempts", "ra"), ("rush_yards", "ry"),
    ("rush_tds", "tdr"), ("targets", "trg"), ("receptions", "rec"),
    ("rec_yards", "recy"), ("rec_tds", "tdrec"), ("fumbles", "fuml"),
)
METRICS = tuple(name for name, _ in RENAMES) + ("games",)
CATCH_POSITIONS = ("RB", "TE", "WR")
HISTOGRAM_BINS = 30


def skill_players(player: DataFrame, positions=SKILL_POSITIONS) -> DataFrame:
    """``player, pos1`` with the trimmed position among ``positions``."""
    return (player.select("player", strip("pos1").alias("pos1"))
                  .where(F.col("pos1").isin(list(positions))))


def dated_lines(offense: DataFrame, game: DataFrame) -> DataFrame:
    """Stat lines with the readable names and the game's season and week."""
    cols = [F.col(src).alias(name) for name, src in RENAMES]
    return (offense.select("gid", "player", *cols)
                   .join(game.select("gid", "seas", "wk"), "gid")
                   .drop("gid"))


def build_weekly_panel(offense: DataFrame, player: DataFrame, game: DataFrame) -> DataFrame:
    """Weeks 1-17 of every skill-position player-season that has a line.

    A week with several lines gives several rows; a week without one gives a
    row of NULL statistics.  ``games`` is 1 where targets are recorded.  Lines
    of ids that carry a large share of all lines (the team placeholder) are
    salted, so they are matched against the player table in many tasks.
    """
    lines = salted_join(dated_lines(offense, game), skill_players(player).select("player"),
                        "player", "left_semi", hot_keys(offense, "player"))
    spine = (lines.select("player", "seas").distinct()
                  .withColumn("wk", F.explode(F.sequence(F.lit(FIRST_WEEK), F.lit(LAST_WEEK)))))
    weeks = lines.where(F.col("wk").between(FIRST_WEEK, LAST_WEEK))
    panel = spine.join(weeks, ["player", "seas", "wk"], "left")
    return panel.select("player", "seas", "wk", *[F.col(n) for n, _ in RENAMES],
                        F.col("targets").isNotNull().cast("int").alias("games"))


def build_season_wide(offense: DataFrame, player: DataFrame, game: DataFrame) -> DataFrame:
    """One row per skill-position player-season: thirteen totals and ``pos1``.

    Only lines that pass the panel guards count; NULL statistics count 0.
    Aggregation happens before the join with the player table.
    """
    kept = dated_lines(offense, game).where(
        F.col("wk").between(FIRST_WEEK, LAST_WEEK) & F.col("targets").isNotNull()
        & (F.col("rush_tds") < F.col("rush_attempts") + 1))
    sums = [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n, _ in RENAMES]
    wide = kept.groupBy("player", "seas").agg(*sums, F.count(F.lit(1)).alias("games"))
    return wide.join(skill_players(player), "player").select(
        "player", "seas", "pos1", *METRICS)


def long_metrics(wide: DataFrame, metrics=METRICS, value_type: str = "long") -> DataFrame:
    """Unpivot metric columns to ``player, seas, metric, value``."""
    return wide.select("player", "seas", *[F.col(m).cast(value_type) for m in metrics]).unpivot(
        ["player", "seas"], list(metrics), "metric", "value")


def build_pooled_ratio(wide: DataFrame) -> DataFrame:
    """Pooled yards per rush, per target and per pass attempt by season and position."""
    def ratio(num, den):
        return F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double"))
    return wide.groupBy("seas", "pos1").agg(
        ratio("rush_yards", "rush_attempts").alias("ry_ra"),
        ratio("rec_yards", "targets").alias("recy_trg"),
        ratio("pass_yards", "pass_attempts").alias("py_pa"))


def build_pseudo_count_rate(wide: DataFrame, pooled: DataFrame | None = None) -> DataFrame:
    """Yards rates shrunk by one pseudo-attempt at the season-position pooled rate."""
    pooled = build_pooled_ratio(wide) if pooled is None else pooled
    p = pooled.select("seas", "pos1", *[F.col(c).alias(f"r_{c}")
                                        for c in ("ry_ra", "recy_trg", "py_pa")])
    j = wide.join(F.broadcast(p), ["seas", "pos1"], "left")  # one row a season and position

    def shrunk(yards, attempts, rate):
        return (F.col(yards) + F.col(rate)) / (F.col(attempts) + 1)
    return j.select("player", "seas", "pos1",
                    shrunk("rush_yards", "rush_attempts", "r_ry_ra").alias("ry_ra"),
                    shrunk("rec_yards", "targets", "r_recy_trg").alias("recy_trg"),
                    shrunk("pass_yards", "pass_attempts", "r_py_pa").alias("py_pa"))


def catch_pairs(wide: DataFrame) -> DataFrame:
    """Receptions out of max(targets, 1) for running backs, tight ends and receivers."""
    return wide.where(F.col("pos1").isin(list(CATCH_POSITIONS))).select(
        "player", "seas", "pos1", F.col("receptions").alias("x"),
        F.greatest(F.col("targets"), F.lit(1)).alias("n"))


def build_beta_binomial_prior(wide: DataFrame) -> DataFrame:
    """Catch-rate beta prior per season and position (pairs with x > n left out)."""
    pairs = catch_pairs(wide).where(F.col("x") <= F.col("n"))
    return fit_beta_binomial(pairs, ["seas", "pos1"]).select(
        "seas", "pos1", "players", "alpha", "beta", "prior_mean", "capped")


def build_empirical_bayes_rate(wide: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Catch rate per player-season shrunk toward its season-position prior."""
    prior = build_beta_binomial_prior(wide) if prior is None else prior
    pairs = catch_pairs(wide).join(F.broadcast(prior.select("seas", "pos1", "alpha", "beta")),
                                   ["seas", "pos1"], "left")
    rate = (F.col("x") + F.col("alpha")) / (F.col("n") + F.col("alpha") + F.col("beta"))
    return pairs.select("player", "seas", "pos1",
                        F.when(F.col("x") <= F.col("n"), rate).alias("rec_trg"))


def build_histogram_faceted(wide: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts behind a faceted histogram of season totals.

    Each metric gets ``bins`` bins spanning its range over all positions;
    counts are per position and metric.
    """
    longv = wide.select("player", "seas", "pos1", *METRICS).unpivot(
        ["player", "seas", "pos1"], list(METRICS), "metric", "value")
    longv = longv.withColumn("value", F.col("value").cast("double"))
    ranges = longv.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    j = longv.join(F.broadcast(ranges), "metric").withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(bins - 1))
    k = F.when(F.col("w") == 0, F.lit(0)).otherwise(
        F.greatest(F.ceil((F.col("value") - F.col("lo")) / F.col("w") - 0.5), F.lit(0)))
    j = j.withColumn("bin", k.cast("int"))
    return j.groupBy("pos1", "metric", "bin", "lo", "w").agg(
        F.count(F.lit(1)).alias("count")).select(
        "pos1", "metric", "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("center"),
        "count")


# The nine smoothed rates: name, numerator, trials, positions (None = all).
# Rates fitted by beta-binomial shrinkage; other positions get 0.
SHRUNK_RATES = (
    ("fuml_ratrg", "least(fumbles, rush_attempts + targets + pass_attempts)",
     "greatest(rush_attempts + targets + pass_attempts, 1)", None),
    ("ints_pa", "greatest(interceptions, 0)", "greatest(pass_attempts, 1)", ("QB",)),
    ("tdp_pa", "greatest(pass_tds, 0)", "greatest(pass_attempts, 1)", ("QB",)),
    ("rec_trg", "receptions", "greatest(targets, 1)", ("RB", "TE", "WR")),
    ("tdrec_trg", "rec_tds", "greatest(targets, 1)", ("RB", "TE", "WR")),
    ("tdr_ra", "rush_tds", "greatest(rush_attempts, 1)", ("QB", "RB")),
)
PSEUDO_COUNT_RATES = ("ry_ra", "recy_trg", "py_pa")


def build_season_smoothed_rates(wide: DataFrame) -> DataFrame:
    """Long table of the thirteen totals and nine smoothed rates per player-season."""
    entries = []
    for name, num, den, positions in SHRUNK_RATES:
        applies = F.lit(True) if positions is None else F.col("pos1").isin(list(positions))
        entries.append(F.when(applies, F.struct(F.lit(name).alias("metric"),
                                                F.expr(num).alias("x"),
                                                F.expr(den).alias("n"))))
    pairs = (wide.select("player", "seas", "pos1",
                         F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull()))
                          .alias("e"))
                 .select("player", "seas", "pos1", "e.metric", "e.x", "e.n"))
    priors = fit_beta_binomial(pairs.where(F.col("x") <= F.col("n")),
                               ["metric", "seas", "pos1"])
    shrunk = pairs.join(F.broadcast(priors.select("metric", "seas", "pos1", "alpha", "beta")),
                        ["metric", "seas", "pos1"], "left")
    shrunk = shrunk.select("player", "seas", "metric", F.when(
        F.col("x") <= F.col("n"),
        (F.col("x") + F.col("alpha")) / (F.col("n") + F.col("alpha") + F.col("beta")))
        .alias("value"))
    # positions a shrunk rate does not apply to get 0
    zero_entries = [F.when(~F.col("pos1").isin(list(p)), F.lit(name))
                    for name, _, _, p in SHRUNK_RATES if p is not None]
    zeros = (wide.select("player", "seas", F.explode(F.filter(F.array(*zero_entries),
                                                              lambda e: e.isNotNull()))
                         .alias("metric"))
                 .withColumn("value", F.lit(0.0)))
    pseudo = build_pseudo_count_rate(wide).unpivot(
        ["player", "seas"], list(PSEUDO_COUNT_RATES), "metric", "value")
    totals = long_metrics(wide, value_type="double")
    parts = [totals, shrunk, zeros, pseudo.select("player", "seas", "metric", "value")]
    return reduce(DataFrame.unionByName, parts)


def build_panel_coverage(panel: DataFrame) -> DataFrame:
    """Per season: panel rows and the weeks of them with a recorded stat line."""
    return panel.groupBy("seas").agg(F.count(F.lit(1)).alias("panel_rows"),
                                     F.sum("games").cast("long").alias("filled_weeks"))


def build_weekly_rates_study(offense: DataFrame, player: DataFrame, game: DataFrame) -> DataFrame:
    """The whole weekly-rates job as one long report.

    ``part`` is ``panel`` (per season: ``metric`` panel_rows or filled_weeks,
    ``count``), ``histogram`` (per position, metric and bin: ``value`` the bin
    centre, ``count``) or ``rate`` (per player-season and metric, the thirteen
    totals and nine smoothed rates in ``value``).  The season table is
    computed once and stored in the checkpoint folder; histogram, priors and
    pooled rates all read it.
    """
    coverage = build_panel_coverage(build_weekly_panel(offense, player, game)).unpivot(
        ["seas"], ["panel_rows", "filled_weeks"], "metric", "count")
    wide = pin(build_season_wide(offense, player, game))
    hist = build_histogram_faceted(wide).select(
        "pos1", "metric", "bin", F.col("center").alias("value"), "count")
    rates = build_season_smoothed_rates(wide).join(
        wide.select("player", "seas", "pos1"), ["player", "seas"])
    parts = [coverage.select(F.lit("panel").alias("part"), "*"),
             hist.select(F.lit("histogram").alias("part"), "*"),
             rates.select(F.lit("rate").alias("part"), "*")]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(
        "part", "player", "seas", "pos1", "metric", "bin", "value", "count")


# ---------------------------------------------------------------- analyses on a table folder

def _wide(spark, folder):
    return build_season_wide(read_table(spark, folder, "offense"),
                             read_table(spark, folder, "player"),
                             read_table(spark, folder, "game"))


def _stored_wide(spark, folder):
    """The season table for analyses that read it several times."""
    return pin(_wide(spark, folder))


def weekly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 17-week panel of skill-position player-seasons."""
    return build_weekly_panel(read_table(spark, folder, "offense"),
                              read_table(spark, folder, "player"),
                              read_table(spark, folder, "game"))


def season_metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    """Thirteen season totals per skill-position player-season, long."""
    return long_metrics(_wide(spark, folder))


def pivot_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Thirteen season totals per skill-position player-season, wide, with position."""
    return _wide(spark, folder)


def position_pooled_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled yards per attempt rates by season and position."""
    return build_pooled_ratio(_wide(spark, folder))


def pseudo_count_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Yards rates shrunk by one pseudo-attempt."""
    return build_pseudo_count_rate(_stored_wide(spark, folder))


def beta_binomial_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Catch-rate beta priors by season and position."""
    return build_beta_binomial_prior(_wide(spark, folder))


def empirical_bayes_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Catch rates shrunk toward their season-position prior."""
    return build_empirical_bayes_rate(_stored_wide(spark, folder))


def histogram_faceted(spark: SparkSession, folder: str) -> DataFrame:
    """Faceted histogram counts of season totals."""
    return build_histogram_faceted(_stored_wide(spark, folder))


def season_smoothed_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and smoothed rates per player-season, long."""
    return build_season_smoothed_rates(_stored_wide(spark, folder))


def weekly_rates_study(spark: SparkSession, folder: str) -> DataFrame:
    """Whole weekly-rates job: panel coverage, faceted histograms, totals and smoothed rates."""
    return build_weekly_rates_study(read_table(spark, folder, "offense"),
                                    read_table(spark, folder, "player"),
                                    read_table(spark, folder, "game"))


# ---------------------------------------------------------------- the same results as SQL statements

_LINES_CTE_SQL = f"""
skill AS (SELECT player, trim(pos1) AS pos1 FROM player
          WHERE trim(pos1) IN ('QB', 'RB', 'TE', 'WR')),
lines AS (
  SELECT o.player, g.seas, g.wk,
    {", ".join(f"o.{src} AS {name}" for name, src in RENAMES)}
  FROM offense o JOIN game g ON g.gid = o.gid
  WHERE o.player IN (SELECT player FROM skill)),
kept AS (SELECT * FROM lines WHERE wk BETWEEN 1 AND 17 AND targets IS NOT NULL
         AND rush_tds < rush_attempts + 1),
wide AS (
  SELECT k.player, k.seas, s.pos1,
    {", ".join(f"CAST(coalesce(sum(k.{name}), 0) AS BIGINT) AS {name}" for name, _ in RENAMES)},
    count(*) AS games
  FROM kept k JOIN skill s ON s.player = k.player GROUP BY k.player, k.seas, s.pos1),
long AS (
  UNPIVOT (SELECT player, seas, {", ".join(METRICS)} FROM wide)
  ON {", ".join(METRICS)} INTO NAME metric VALUE value),
pooled AS (
  SELECT seas, pos1,
    sum(rush_yards)::DOUBLE / nullif(sum(rush_attempts), 0) AS ry_ra,
    sum(rec_yards)::DOUBLE / nullif(sum(targets), 0) AS recy_trg,
    sum(pass_yards)::DOUBLE / nullif(sum(pass_attempts), 0) AS py_pa
  FROM wide GROUP BY seas, pos1)"""

WEEKLY_PANEL_SQL = f"""WITH {_LINES_CTE_SQL},
spine AS (SELECT DISTINCT player, seas FROM lines),
weeks AS (SELECT s.player, s.seas, CAST(w.wk AS INTEGER) AS wk
          FROM spine s, generate_series(1, 17) AS w(wk))
SELECT w.player, w.seas, w.wk, {", ".join(f"l.{name}" for name, _ in RENAMES)},
  CAST(CASE WHEN l.targets IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS games
FROM weeks w LEFT JOIN lines l ON l.player = w.player AND l.seas = w.seas AND l.wk = w.wk"""

SEASON_METRICS_LONG_SQL = f"""WITH {_LINES_CTE_SQL}
SELECT player, seas, metric, value FROM long"""

PIVOT_METRICS_SQL = f"""WITH {_LINES_CTE_SQL}
SELECT * FROM wide"""

POSITION_POOLED_RATIO_SQL = f"""WITH {_LINES_CTE_SQL}
SELECT * FROM pooled"""

PSEUDO_COUNT_RATE_SQL = f"""WITH {_LINES_CTE_SQL}
SELECT w.player, w.seas, w.pos1,
  (w.rush_yards + p.ry_ra) / (w.rush_attempts + 1) AS ry_ra,
  (w.rec_yards + p.recy_trg) / (w.targets + 1) AS recy_trg,
  (w.pass_yards + p.py_pa) / (w.pass_attempts + 1) AS py_pa
FROM wide w LEFT JOIN pooled p ON p.seas = w.seas AND p.pos1 = w.pos1"""

HISTOGRAM_FACETED_SQL = f"""WITH {_LINES_CTE_SQL},
vals AS (
  UNPIVOT (SELECT player, seas, pos1, {", ".join(METRICS)} FROM wide)
  ON {", ".join(METRICS)} INTO NAME metric VALUE value),
ranges AS (SELECT metric, min(value::DOUBLE) AS lo, max(value::DOUBLE) AS hi
           FROM vals GROUP BY metric),
binned AS (
  SELECT v.pos1, v.metric, r.lo, (r.hi - r.lo) / {HISTOGRAM_BINS - 1} AS w,
    CAST(CASE WHEN r.hi = r.lo THEN 0
         ELSE greatest(ceil((v.value::DOUBLE - r.lo) / ((r.hi - r.lo) / {HISTOGRAM_BINS - 1})
                            - 0.5), 0) END AS INTEGER) AS bin
  FROM vals v JOIN ranges r ON r.metric = v.metric)
SELECT pos1, metric, bin, lo + bin * w AS center, count(*) AS count
FROM binned GROUP BY pos1, metric, bin, lo, w"""
