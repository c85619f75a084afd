"""Injury probability models of a season's cohort.

* pooled and per-position logit intercepts with Normal(0, 5^2) priors,
  integrated exactly on a grid (:mod:`yardline.operators.logit_posterior`);
* predictive checks: the rate a replicate cohort would show, against the
  observed rates;
* the distribution of the injured count in a replicate cohort, pooled, per position and
  over all positions;
* the model matrix on position dummies, height and weight, and a logistic
  regression fitted by Newton steps (posterior mode, Laplace sd).
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.operators.glm import fit_logistic_map, linear_form, quadratic_form
from yardline.operators.logit_posterior import posterior_grid, softplus, summarize_posterior
from yardline.plans import cohorts
from yardline.plans.cohorts import DEFAULT_SEASON
from yardline.session import pin

PRIOR_SD = 5.0
DENSITY_POINTS = 512
DENSITY_HALF_WIDTH = 4.0     # coefficient density grids span estimate +/- 4 sd
REPLICATE_GRID_POINTS = 2001
COUNT_BLOCK = 4096
BAND_SDS = 1.959964          # half width of a 95% band

POSTERIOR_COLUMNS = ("n", "k", "alpha_mean", "alpha_sd", "alpha_q025", "alpha_q975", "p_mean")


def counts_by_position(skill: DataFrame) -> DataFrame:
    return skill.groupBy("pos").agg(F.count(F.lit(1)).alias("n"),
                                    F.sum("injured").cast("long").alias("k"))


def pooled_counts(skill: DataFrame) -> DataFrame:
    return skill.agg(F.count(F.lit(1)).alias("n"), F.sum("injured").cast("long").alias("k"))


def build_logit_pooled(skill: DataFrame, prior_sd: float = PRIOR_SD) -> DataFrame:
    """One-row posterior summary of a single log-odds for the whole cohort."""
    return summarize_posterior(pooled_counts(skill), [], prior_sd)


def build_logit_by_group(skill: DataFrame, prior_sd: float = PRIOR_SD) -> DataFrame:
    """Independent posterior summary per position (no pooling)."""
    return summarize_posterior(counts_by_position(skill), ["pos"], prior_sd)


def build_predictive_check_pooled(skill: DataFrame, prior_sd: float = PRIOR_SD,
                                  per_group_size: bool = False) -> DataFrame:
    """Each observed rate against the replicate rate under the pooled posterior.

    By default every replicate has the whole cohort's size N; with
    ``per_group_size`` a position's replicate has that position's size.
    """
    rates = cohorts.build_rate_by_position(skill)
    # the pooled posterior is one aggregated row: its moments enter as constants
    post = build_logit_pooled(skill, prior_sd).select("n", "p_mean", "p_pq", "p_var").first()
    if post is None or not post["n"]:
        return rates.select("pos", F.col("rate").alias("observed")).withColumns(
            {c: F.lit(None).cast("double") for c in ("rep_mean", "rep_sd", "z")}).limit(0)
    size = F.col("players") if per_group_size else F.lit(float(post["n"]))
    rep_mean = F.lit(float(post["p_mean"]))
    rep_sd = F.sqrt(F.lit(float(post["p_pq"])) / size + F.lit(float(post["p_var"])))
    out = rates.select("pos", F.col("rate").alias("observed"), rep_mean.alias("rep_mean"),
                       rep_sd.alias("rep_sd"))
    return out.withColumn("z", (F.col("observed") - F.col("rep_mean")) / F.col("rep_sd"))


def build_predictive_check_by_group(skill: DataFrame, prior_sd: float = PRIOR_SD) -> DataFrame:
    """Replicate rate per position, and the size-weighted overall rate, against observed."""
    post = build_logit_by_group(skill, prior_sd).select(
        "pos", "n", F.col("p_mean").alias("m"),
        (F.col("p_pq") / F.col("n") + F.col("p_var")).alias("v"))
    overall = post.agg(
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("rep_mean"),
        (F.sqrt(F.sum(F.col("n") * F.col("n") * F.col("v"))) / F.sum("n")).alias("rep_sd")
    ).select(F.lit(None).cast("string").alias("pos"), "rep_mean", "rep_sd")
    reps = post.select("pos", F.col("m").alias("rep_mean"),
                       F.sqrt("v").alias("rep_sd")).unionByName(overall)
    rates = cohorts.build_rate_by_position(skill).select(
        F.col("pos").alias("_pos"), F.col("rate").alias("observed"))
    out = reps.join(rates, reps["pos"].eqNullSafe(rates["_pos"]), "left")
    return out.select("pos", "observed", "rep_mean", "rep_sd",
                      ((F.col("observed") - F.col("rep_mean")) / F.col("rep_sd")).alias("z"))


def log_factorial(n: Column) -> Column:
    """log(n!) by Stirling's series, exact to about 1e-9; small values from a table."""
    small = F.array(*[F.lit(math.lgamma(k + 1)) for k in range(10)])
    x = F.greatest(n, F.lit(1)).cast("double")
    series = (x * F.log(x) - x + F.log(2 * math.pi * x) / 2
              + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5.0))))
    return F.when(n < 10, F.get(small, n.cast("int"))).otherwise(series)


def replicate_count_chances(counts: DataFrame, group_cols: Sequence[str], prior_sd: float) -> DataFrame:
    """``group_cols, n, j, probability``: chance of j injured in a replicate of each group of n players.

    The binomial is mixed over the group's posterior.  Each point of the posterior
    grid adds to the counts within nine standard deviations of its mean (and twenty
    counts more); outside, the binomial adds less than 1e-15.  So a group has rows in
    the order of the root of n; counts without a row have no chance.
    """
    grid = posterior_grid(counts, group_cols, prior_sd, REPLICATE_GRID_POINTS)
    grid = grid.withColumn("omega", F.col("w") / F.sum("w").over(Window.partitionBy(*group_cols)))
    n, chance = F.col("n"), 1 / (1 + F.exp(-F.col("a")))
    reach = 9 * F.sqrt(n * chance * (1 - chance)) + 20
    near = F.sequence(F.greatest(F.floor(n * chance - reach), F.lit(0)), F.least(F.ceil(n * chance + reach), n))
    pairs = grid.where("omega > 1e-15").select(*group_cols, "n", "a", "omega", F.explode(near).alias("j"))
    j = F.col("j")
    log_pmf = (log_factorial(n) - log_factorial(j) - log_factorial(n - j)
               - j * softplus(-F.col("a")) - (n - j) * softplus(F.col("a")))
    return pairs.groupBy(*group_cols, "n", "j").agg(F.sum(F.col("omega") * F.exp(log_pmf)).alias("probability"))


def build_replicate_rate_distribution(skill: DataFrame, prior_sd: float = PRIOR_SD) -> DataFrame:
    """P(j injured of N) for j = 0..N, mixing the binomial over the pooled posterior."""
    spark = skill.sparkSession
    counts = pooled_counts(skill)
    size = int(counts.first()["n"])
    if size == 0:
        return spark.createDataFrame([], "j bigint, rate double, probability double")
    mixed = replicate_count_chances(counts, [], prior_sd).select("j", "probability")
    every = spark.range(size + 1).select(F.col("id").alias("j")).join(mixed, "j", "left")
    return every.select("j", (F.col("j") / F.lit(float(size))).alias("rate"),
                        F.coalesce("probability", F.lit(0.0)).alias("probability"))


def _sum_of_counts(groups: pd.DataFrame) -> pd.DataFrame:
    """Distribution of the sum of independent counts, given the distribution of each."""
    parts = [(int(g["j"].min()), g) for _, g in groups.groupby("pos", dropna=False)]
    lowest = sum(low for low, _ in parts)
    length = sum(int(g["j"].max()) - low for low, g in parts) + 1
    spectrum = 1.0  # a sum's distribution is the convolution of its parts': a product of transforms
    for low, g in parts:
        chances = np.zeros(length)
        chances[g["j"].to_numpy() - low] = g["probability"]
        spectrum = spectrum * np.fft.rfft(chances, 2 * length)
    total = np.fft.irfft(spectrum, 2 * length)[:length]
    return pd.DataFrame({"pos": None, "j": lowest + np.arange(length), "probability": np.maximum(total, 0.0)})


def build_replicate_rates_by_position(skill: DataFrame, prior_sd: float = PRIOR_SD) -> DataFrame:
    """P(j injured) in a replicate of each position (``pos``) and of all together (NULL ``pos``).

    Positions have posteriors of their own and are independent, so the count over all of
    them is distributed as the convolution of theirs.  One task computes it, from a few
    positions' counts that have a chance: rows in the order of the root of the cohort's
    size.  An empty cohort gives no rows.
    """
    counts = pin(counts_by_position(skill))
    each = pin(replicate_count_chances(counts, ["pos"], prior_sd).select("pos", "j", "probability"))
    shape = "pos string, j bigint, probability double"
    overall = each.groupBy().applyInPandas(_sum_of_counts, shape)
    chances = each.withColumn("overall", F.lit(False)).union(overall.withColumn("overall", F.lit(True)))
    sizes = counts.select("pos", "n", F.lit(False).alias("overall")).union(
        counts.agg(F.lit(None).cast("string"), F.sum("n").alias("n"), F.lit(True)).where("n > 0"))
    # counts from 0 to n, in blocks, so that no array grows with n
    first = F.explode(F.sequence(F.lit(0), F.col("n"), F.lit(COUNT_BLOCK)))
    every = sizes.withColumn("_first", first).withColumn("j", F.explode(F.sequence(
        F.col("_first"), F.least(F.col("_first") + COUNT_BLOCK - 1, F.col("n")))))
    found = chances.select(F.col("pos").alias("_pos"), F.col("j").alias("_j"), F.col("overall").alias("_all"), "probability")
    return every.join(found, F.col("pos").eqNullSafe(F.col("_pos")) & (F.col("j") == F.col("_j"))
                      & (F.col("overall") == F.col("_all")), "left").select(
        "pos", "j", (F.col("j") / F.col("n")).alias("rate"), F.coalesce("probability", F.lit(0.0)).alias("probability"))


def design_levels(cohort_full: DataFrame) -> list[str]:
    """Distinct positions of the complete rows, in code-point order (a handful)."""
    rows = (_complete(cohort_full).select("pos").distinct().orderBy("pos").collect())
    return [r["pos"] for r in rows]


def _complete(cohort_full: DataFrame) -> DataFrame:
    return cohort_full.where(F.col("height").isNotNull() & F.col("weight").isNotNull()
                             & F.col("injured").isNotNull())


def covariates(levels: list[str]) -> list[Column]:
    """Dummies of the non-baseline positions, height and weight of a cohort row."""
    dummies = [(F.col("pos") == F.lit(lv)).cast("double") for lv in levels[1:]]
    return [*dummies, F.col("height").cast("double"), F.col("weight").cast("double")]


def build_design_matrix(cohort_full: DataFrame, levels: list[str] | None = None) -> DataFrame:
    """``player, y, x``: x = dummies of the non-baseline positions, height, weight."""
    levels = design_levels(cohort_full) if levels is None else levels
    return _complete(cohort_full).select("player", F.col("injured").cast("int").alias("y"),
                                         F.array(*covariates(levels)).alias("x"))


def build_table_shape(design: DataFrame) -> DataFrame:
    """Model sizes of a design matrix: ``n`` rows and ``k`` covariates (no intercept).

    One aggregation; ``k`` is the largest covariate array length (every row
    of a design matrix has the same length).
    """
    return design.agg(F.count(F.lit(1)).alias("n"),
                      F.coalesce(F.max(F.size("x")), F.lit(0)).cast("int").alias("k"))


def fit_injury_regression(complete: DataFrame, levels: list[str], prior_sd: float):
    """Posterior mode and covariance of the injury regression; warns of an unfinished fit."""
    beta, cov, steps, converged = fit_logistic_map(build_design_matrix(complete, levels),
                                                   len(covariates(levels)), prior_sd)
    if not converged:
        warnings.warn(f"the injury regression has not converged after {steps} steps", stacklevel=2)
    return beta, cov


def build_player_injury_risk(cohort_full: DataFrame, prior_sd: float = PRIOR_SD) -> DataFrame:
    """Injury probability of each complete cohort row under the fitted regression, with a 95% band.

    The band comes from the standard deviation of the row's log-odds, for which the
    coefficients' whole covariance is used.  An empty cohort gives no rows.
    """
    complete = pin(_complete(cohort_full))
    levels = design_levels(complete)
    x = [F.lit(1.0), *covariates(levels)]
    beta, cov = fit_injury_regression(complete, levels, prior_sd) if levels else (np.zeros(len(x)), np.eye(len(x)))
    scored = complete.select("player", "pos", F.col("injured").cast("int").alias("injured"),
                             linear_form(x, beta).alias("m"), F.sqrt(quadratic_form(x, cov)).alias("sd"))

    def chance(log_odds: Column) -> Column:
        return 1 / (1 + F.exp(-log_odds))
    reach = F.lit(BAND_SDS) * F.col("sd")
    return scored.select("player", "pos", "injured", chance(F.col("m")).alias("probability"),
                         chance(F.col("m") - reach).alias("lower"), chance(F.col("m") + reach).alias("upper"))


def build_logit_regression(cohort_full: DataFrame, prior_sd: float = PRIOR_SD) -> DataFrame:
    """Posterior mode and Laplace sd per term of the injury logistic regression."""
    spark = cohort_full.sparkSession
    complete = pin(_complete(cohort_full))
    levels = design_levels(complete)
    n = complete.count()
    beta, cov = fit_injury_regression(complete, levels, prior_sd)
    terms = ["alpha"] + [f"pos{lv}" for lv in levels[1:]] + ["height", "weight"]
    rows = [(t, float(b), float(cov[i, i]) ** 0.5, n) for i, (t, b) in enumerate(zip(terms, beta))]
    return spark.createDataFrame(rows, "term string, estimate double, sd double, n bigint")


def build_injury_risk_study(skill: DataFrame, prior_sd: float = PRIOR_SD) -> DataFrame:
    """Pooled and per-position injury posteriors with both predictive checks.

    One long report: ``part`` is ``pooled_posterior``, ``position_posterior``,
    ``pooled_check`` or ``position_check``; the posterior columns are filled
    on posterior rows, the check columns on check rows (``pos`` NULL is the
    whole cohort).
    """
    skill = pin(skill)
    parts = [
        build_logit_pooled(skill, prior_sd).select(
            F.lit("pooled_posterior").alias("part"), F.lit(None).cast("string").alias("pos"),
            *POSTERIOR_COLUMNS),
        build_logit_by_group(skill, prior_sd).select(
            F.lit("position_posterior").alias("part"), "pos", *POSTERIOR_COLUMNS),
        build_predictive_check_pooled(skill, prior_sd).select(
            F.lit("pooled_check").alias("part"), "*"),
        build_predictive_check_by_group(skill, prior_sd).select(
            F.lit("position_check").alias("part"), "*"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def coefficient_densities(coefficients: DataFrame, points: int = DENSITY_POINTS,
                          half_width: float = DENSITY_HALF_WIDTH) -> DataFrame:
    """Normal (Laplace) posterior density of each coefficient on a grid.

    ``coefficients`` has ``term, estimate, sd``; the grid has ``points``
    evenly spaced values over estimate +/- ``half_width`` sd.
    """
    step = 2.0 * half_width / (points - 1)
    g = coefficients.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("estimate") + F.col("sd") * (F.lit(-half_width) + F.lit(step) * F.col("point"))
    g = g.withColumn("x", x)
    u = (F.col("x") - F.col("estimate")) / F.col("sd")
    dens = F.exp(-u * u / 2.0) / (F.col("sd") * F.lit(2.5066282746310002))
    return g.select("term", F.col("point").cast("int").alias("point"), "x",
                    dens.alias("density"))


def build_injury_regression_study(cohort_full: DataFrame, prior_sd: float = PRIOR_SD) -> DataFrame:
    """Logistic regression of injury on position, height and weight, with the
    approximate posterior density of every coefficient.

    One long report: ``part`` ``coefficient`` rows carry ``term, estimate,
    sd, n``; ``density`` rows carry ``term, point, x, density``.
    """
    coefs = build_logit_regression(cohort_full, prior_sd)
    dens = coefficient_densities(coefs.select("term", "estimate", "sd"))
    return (coefs.select(F.lit("coefficient").alias("part"), "*")
                 .unionByName(dens.select(F.lit("density").alias("part"), "*"),
                              allowMissingColumns=True))


# ---------------------------------------------------------------- analyses on a table folder

def _skill(spark, folder, season):
    return cohorts.injury_cohort_skill(spark, folder, season)


def logit_pooled(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Posterior of one injury log-odds for the skill cohort."""
    return build_logit_pooled(_skill(spark, folder, season)).select(*POSTERIOR_COLUMNS)


def logit_by_group(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Posterior of the injury log-odds per position."""
    return build_logit_by_group(_skill(spark, folder, season)).select("pos", *POSTERIOR_COLUMNS)


def predictive_check_pooled(spark: SparkSession, folder: str,
                            season: int = DEFAULT_SEASON) -> DataFrame:
    """Observed rates against the pooled model's replicate rate."""
    return build_predictive_check_pooled(_skill(spark, folder, season))


def predictive_check_by_group(spark: SparkSession, folder: str,
                              season: int = DEFAULT_SEASON) -> DataFrame:
    """Observed rates against per-position replicate rates."""
    return build_predictive_check_by_group(_skill(spark, folder, season))


def replicate_rate_distribution(spark: SparkSession, folder: str,
                                season: int = DEFAULT_SEASON) -> DataFrame:
    """Distribution of the injured count of a replicate cohort."""
    return build_replicate_rate_distribution(_skill(spark, folder, season))


def replicate_rates_by_position(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Distribution of the injury rate in replicates of each position and of the whole cohort."""
    return build_replicate_rates_by_position(_skill(spark, folder, season))


def design_matrix(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Model matrix of the regression cohort."""
    return build_design_matrix(cohorts.injury_cohort_full(spark, folder, season))


def table_shape(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Rows and covariates of the injury regression's design matrix."""
    return build_table_shape(design_matrix(spark, folder, season))


def logit_regression(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Logistic regression of injury on position, height and weight."""
    return build_logit_regression(cohorts.injury_cohort_full(spark, folder, season))


def player_injury_risk(spark: SparkSession, folder: str, season: int = DEFAULT_SEASON) -> DataFrame:
    """Injury probability of every player of the regression cohort."""
    return build_player_injury_risk(cohorts.injury_cohort_full(spark, folder, season))


def injury_risk_by_position_study(spark: SparkSession, folder: str,
                                  season: int = DEFAULT_SEASON) -> DataFrame:
    """Whole injury-risk job: cohort, pooled and per-position posteriors, predictive checks."""
    return build_injury_risk_study(_skill(spark, folder, season))


def injury_regression_study(spark: SparkSession, folder: str,
                            season: int = DEFAULT_SEASON) -> DataFrame:
    """Whole regression job: cohort without K, LS and orphans, fit, coefficient densities."""
    return build_injury_regression_study(cohorts.injury_cohort_full(spark, folder, season))


# ---------------------------------------------------------------- the same results as SQL statements

# the model matrix: dummies of the non-baseline levels in code-point order, height, weight
DESIGN_MATRIX_SQL = f"""WITH {cohorts._cohort_cte_sql()},
kept AS (SELECT * FROM cohort WHERE pos IS NOT NULL AND pos NOT IN ('K', 'LS')
         AND height IS NOT NULL AND weight IS NOT NULL AND injured IS NOT NULL),
levels AS (SELECT list(pos ORDER BY pos COLLATE "C") AS lv FROM (SELECT DISTINCT pos FROM kept))
SELECT k.player, CAST(k.injured AS INTEGER) AS y,
  list_transform(l.lv[2:], lambda lev: CASE WHEN k.pos = lev THEN 1.0 ELSE 0.0 END)::DOUBLE[]
    || [CAST(k.height AS DOUBLE), CAST(k.weight AS DOUBLE)] AS x
FROM kept k, levels l"""

# rows and covariates of the model matrix
TABLE_SHAPE_SQL = f"""WITH {cohorts._cohort_cte_sql()},
kept AS (SELECT * FROM cohort WHERE pos IS NOT NULL AND pos NOT IN ('K', 'LS')
         AND height IS NOT NULL AND weight IS NOT NULL AND injured IS NOT NULL)
SELECT count(*) AS n,
  CAST(CASE WHEN count(*) = 0 THEN 0 ELSE count(DISTINCT pos) - 1 + 2 END AS INTEGER) AS k
FROM kept"""
