"""Likert survey statistics: scale scores, outliers, correlation, regression,
mediation with a distributed bootstrap, false-discovery control.

Every statistic is reduced to sufficient statistics with one Spark
aggregate (means, covariances, cross-product sums); only k x k matrices
reach the driver, where the linear algebra is done with numpy and the
results come back as small DataFrames.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.stats import normal_cdf, normal_quantile, t_p_value, t_quantile, \
    t_two_sided_p
from carelens.sources.schemas import SURVEY_SCALES
from carelens.sources.tables import Tables
from carelens.streaming.storage import shared_root

SCALES = [name for name, _k, _top in SURVEY_SCALES]
# Reverse-worded items and the highest answer of their scale.
REVERSED_ITEMS = {"cf_2": 7, "cf_3": 7, "cf_5": 7, "cf_10": 7, "ti_5": 5, "ti_6": 5}
OUTLIER_VARIABLES = ["caas", "pcb", "scci", "pp", "cf"]
OUTLIER_DF = 4
OUTLIER_ALPHA = 0.001
REGRESSION_MODELS = [("ti", ["pcb", "scci"]), ("pjfit", ["caas", "pp", "cf"])]
COVARIATES = ["gender", "age"]


def _items() -> list[tuple[str, list[str]]]:
    return [(name, [f"{name}_{j}" for j in range(1, k + 1)]) for name, k, _top in SURVEY_SCALES]


def survey_scale_scores(t: Tables) -> DataFrame:
    def build():
        s = t.survey_responses
        items = [c for _, cols in _items() for c in cols]
        means = s.agg(*[F.avg(c).alias(f"_mean_{c}") for c in items])
        s = s.crossJoin(F.broadcast(means))
        out = [F.col("respondent_id"), F.col("gender"), F.col("age")]
        for name, cols in _items():
            values = []
            for c in cols:
                x = F.coalesce(F.col(c).cast("double"), F.col(f"_mean_{c}"))
                top = REVERSED_ITEMS.get(c)
                if top is not None:
                    whole = (x == F.floor(x)) & x.between(1, top)
                    x = F.when(whole, F.lit(top + 1) - x).otherwise(x)
                values.append(x)
            # Mean of the non-null items (all are non-null after imputation
            # unless an item has no answer at all).
            total = sum(F.coalesce(v, F.lit(0.0)) for v in values)
            present = sum(F.when(v.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for v in values)
            out.append(F.try_divide(total, present).alias(name))
        return s.select(*out)
    return t.derived("survey_scale_scores", build)


def _scores_table(t: Tables) -> DataFrame:
    """Scale scores written once to the checkpoint folder.

    Every statistic reads the scores several times (moments, distances,
    then its own aggregate).  Reading the narrow written table keeps those
    plans small and avoids rescanning all item columns for each of them;
    it also cuts the lineage the statistics depend on.
    """
    def build():
        shared_root(t.spark)
        return survey_scale_scores(t).checkpoint(eager=True)
    return t.derived("scores_table", build)


def _moments(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """n, mean vector and sample covariance of ``cols`` from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    pairs = list(itertools.combinations_with_replacement(range(len(cols)), 2))
    aggs += [F.covar_samp(cols[i], cols[j]).alias(f"c_{i}_{j}") for i, j in pairs]
    row = df.agg(*aggs).first()
    mean = np.array([row[f"m_{c}"] for c in cols], dtype=float)
    cov = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
    return int(row["n"]), mean, cov


def _with_distance(t: Tables, variables: list[str], chi2_df: int, alpha: float) -> DataFrame:
    """Scale scores with Mahalanobis D², its chi-square tail p and the outlier flag."""
    def build():
        s = _scores_table(t)
        _n, mean, cov = _moments(s, variables)
        inv = np.linalg.inv(cov)
        centred = [f"({v} - {float(m)!r}D)" for v, m in zip(variables, mean)]
        d2 = " + ".join(f"{centred[i]} * {centred[j]} * {float(inv[i, j])!r}D"
                        for i in range(len(variables)) for j in range(len(variables)))
        half = F.col("d2") / 2
        # Upper chi-square tail for even degrees of freedom (closed form).
        tail = F.exp(-half) * sum_series(half, chi2_df // 2)
        return s.selectExpr("*", f"{d2} AS d2").withColumn("p", tail).withColumn(
            "outlier", F.col("p") < F.lit(alpha))
    if chi2_df % 2:
        raise ValueError("the closed-form chi-square tail needs an even df")
    return t.derived(f"distance:{variables}:{chi2_df}:{alpha}", build)


def mahalanobis_outliers(t: Tables, variables: list[str] = OUTLIER_VARIABLES,
                         chi2_df: int = OUTLIER_DF, alpha: float = OUTLIER_ALPHA) -> DataFrame:
    return _with_distance(t, variables, chi2_df, alpha).select("respondent_id", "d2", "p",
                                                               "outlier")


def sum_series(half: F.Column, terms: int) -> F.Column:
    """sum_{i < terms} half^i / i!  (chi-square tail factor)."""
    total = F.lit(1.0)
    power = F.lit(1.0)
    for i in range(1, terms):
        power = power * half / F.lit(float(i))
        total = total + power
    return total


def clean_scores(t: Tables) -> DataFrame:
    """Scale scores of respondents that are not multivariate outliers."""
    return t.derived("clean_scores", lambda: _with_distance(
        t, OUTLIER_VARIABLES, OUTLIER_DF, OUTLIER_ALPHA).filter(~F.col("outlier")).select(
        "respondent_id", "gender", "age", *SCALES))


def corr_matrix(t: Tables) -> DataFrame:
    s = clean_scores(t)
    pairs = list(itertools.combinations(SCALES, 2))
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"n_{a}_{b}"), F.corr(a, b).alias(f"r_{a}_{b}")]
    wide = s.agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', n_{a}_{b}, r_{a}_{b}" for a, b in pairs)
    long = wide.select(F.expr(f"stack({len(pairs)}, {stack}) AS (var_a, var_b, n, r)"))
    tstat = F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2, F.lit(1.0) - F.col("r") * F.col("r")))
    exact = (F.abs("r") >= 1) & (F.col("n") > 2)  # all points on a line
    long = long.withColumn("p", F.when(exact, 0.0).otherwise(t_p_value(tstat, (F.col("n") - 2).cast("double"))))
    return long.select("var_a", "var_b", F.col("n").cast("bigint"), "r", "p",
                       F.concat(F.round("r", 2).cast("string"), _stars()).alias("label"))


def _stars() -> F.Column:
    return (F.when(F.col("p") <= 0.01, "***").when(F.col("p") <= 0.05, "**")
            .when(F.col("p") <= 0.1, "*").otherwise(""))


def _pair_sums(items: list[str]):
    """Per pair of items, the sums over rows that answer both: whole numbers, so exact in any order."""
    first, second = np.triu_indices(len(items), 1)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((6, len(first)), np.int64)
        for frame in frames:
            values = frame[items].to_numpy(np.float64)
            known = ~np.isnan(values)
            x, known = np.nan_to_num(values), known.astype(np.float64)
            products = (known.T @ known, x.T @ known, known.T @ x, (x * x).T @ known, known.T @ (x * x), x.T @ x)
            total += np.stack([p[first, second] for p in products]).astype(np.int64)
        yield pd.DataFrame({"a": first, "b": second, **dict(zip(PAIR_SUMS, total))})

    return sums


PAIR_SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]


def corr_stars(t: Tables) -> DataFrame:
    """Correlation of every pair of survey items as answered, with its p-value and stars.

    Each pair uses the respondents who answered both.  Fewer than three of them,
    or an item that never varies among them, leave r and p null.
    """
    items = [c for _, cols in _items() for c in cols]
    partial = t.survey_responses.select(*items).mapInPandas(
        _pair_sums(items), "a int, b int, " + ", ".join(f"{c} bigint" for c in PAIR_SUMS))
    # Decimals keep n * sum exact, however many respondents there are.
    g = partial.groupBy("a", "b").agg(*[F.sum(c).cast("decimal(19,0)").alias(c) for c in PAIR_SUMS])

    def spread(squares: str, one: str, other: str) -> F.Column:
        return (F.col("n") * F.col(squares) - F.col(one) * F.col(other)).cast("double")

    g = g.select("a", "b", F.col("n").cast("bigint").alias("n"), spread("sxy", "sx", "sy").alias("xy"),
                 spread("sxx", "sx", "sx").alias("xx"), spread("syy", "sy", "sy").alias("yy"))
    defined = (F.col("n") >= 3) & (F.col("xx") > 0) & (F.col("yy") > 0)
    line = F.col("xy") * F.col("xy") >= F.col("xx") * F.col("yy")  # all points on a line
    r = F.when(line, F.signum("xy")).otherwise(F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")))
    g = g.withColumn("r", F.when(defined, r)).withColumn("line", line)
    tail = t_p_value(F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2, 1 - F.col("r") * F.col("r"))), (F.col("n") - 2).cast("double"))
    g = g.withColumn("p", F.when(F.col("r").isNotNull(), F.when(F.col("line"), 0.0).otherwise(tail)))
    names = F.array(*[F.lit(c) for c in items])
    return g.select(F.get(names, F.col("a")).alias("item_a"), F.get(names, F.col("b")).alias("item_b"), "n",
                    F.round("r", 12).alias("r"), F.round("p", 12).alias("p"), _stars().alias("stars"))


def pairwise_regression(t: Tables) -> DataFrame:
    s = clean_scores(t)
    pairs = list(itertools.permutations(SCALES, 2))
    aggs = []
    for x, y in pairs:
        aggs += [F.regr_slope(y, x).alias(f"s_{x}_{y}"), F.regr_intercept(y, x).alias(f"i_{x}_{y}"),
                 F.corr(x, y).alias(f"r_{x}_{y}")]
    wide = s.agg(*aggs)
    stack = ", ".join(f"'{x}', '{y}', s_{x}_{y}, i_{x}_{y}, r_{x}_{y}" for x, y in pairs)
    long = wide.select(F.expr(f"stack({len(pairs)}, {stack}) AS (x, y, slope, intercept, r)"))
    return long.select("x", "y", "slope", "intercept", (F.col("r") * F.col("r")).alias("r2"))


# --------------------------------------------------------------------------- regression

def _fit(n: int, mean: np.ndarray, cov: np.ndarray, names: list[str], outcome: str,
         predictors: list[str]) -> dict:
    """OLS with intercept from means and sample covariances."""
    ix = [names.index(p) for p in predictors]
    iy = names.index(outcome)
    sxx = cov[np.ix_(ix, ix)] * (n - 1)
    sxy = cov[ix, iy] * (n - 1)
    syy = cov[iy, iy] * (n - 1)
    beta = np.linalg.solve(sxx, sxy)
    intercept = mean[iy] - beta @ mean[ix]
    rss = syy - beta @ sxy
    k = len(predictors)
    dof = n - k - 1
    sigma2 = rss / dof
    cov_beta = sigma2 * np.linalg.inv(sxx)
    var_intercept = sigma2 / n + mean[ix] @ cov_beta @ mean[ix]
    r2 = 1.0 - rss / syy
    adj = 1.0 - (1.0 - r2) * (n - 1) / dof
    return {"coef": dict(zip(["Intercept"] + predictors, [intercept, *beta])),
            "se": dict(zip(["Intercept"] + predictors,
                           [math.sqrt(var_intercept), *np.sqrt(np.diag(cov_beta))])),
            "dof": dof, "r2": r2, "adj_r2": adj}


def _term_row(fit: dict, term: str) -> tuple:
    coef, se, dof = float(fit["coef"][term]), float(fit["se"][term]), fit["dof"]
    tval = coef / se
    q = t_quantile(0.975, dof)
    return coef, se, tval, t_two_sided_p(tval, dof), coef - q * se, coef + q * se


OLS_SCHEMA = T.StructType([T.StructField(n, ty, True) for n, ty in [
    ("model", T.StringType()), ("term", T.StringType()), ("coef", T.DoubleType()),
    ("se", T.DoubleType()), ("t", T.DoubleType()), ("p", T.DoubleType()),
    ("ci_low", T.DoubleType()), ("ci_high", T.DoubleType()), ("r2", T.DoubleType()),
    ("adj_r2", T.DoubleType())]])


def _masked_moments(df: DataFrame, models: list[list[str]]) -> list[tuple]:
    """``_moments`` of each column list over its own complete rows, in one aggregate.

    Each model keeps the rows where all of its columns are non-null; the
    values of other rows are masked to NULL, which every aggregate skips.
    """
    aggs = []
    for k, cols in enumerate(models):
        keep = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        aggs.append(f"count_if({keep}) AS n{k}")
        aggs += [f"avg(CASE WHEN {keep} THEN {c} END) AS m{k}_{i}" for i, c in enumerate(cols)]
        aggs += [f"covar_samp(CASE WHEN {keep} THEN {cols[i]} END, "
                 f"CASE WHEN {keep} THEN {cols[j]} END) AS c{k}_{i}_{j}"
                 for i, j in itertools.combinations_with_replacement(range(len(cols)), 2)]
    row = df.selectExpr(*aggs).first()
    out = []
    for k, cols in enumerate(models):
        mean = np.array([row[f"m{k}_{i}"] for i in range(len(cols))], dtype=float)
        cov = np.zeros((len(cols), len(cols)))
        for i, j in itertools.combinations_with_replacement(range(len(cols)), 2):
            cov[i, j] = cov[j, i] = row[f"c{k}_{i}_{j}"]
        out.append((int(row[f"n{k}"]), mean, cov))
    return out


def ols_table(t: Tables, models: list[tuple[str, list[str]]] = REGRESSION_MODELS) -> DataFrame:
    s = clean_scores(t)
    columns = [[outcome] + predictors for outcome, predictors in models]
    rows = []
    for (outcome, predictors), names, (n, mean, cov) in zip(
            models, columns, _masked_moments(s, columns)):
        fit = _fit(n, mean, cov, names, outcome, predictors)
        for term in ["Intercept"] + predictors:
            coef, se, tval, p, lo, hi = _term_row(fit, term)
            rows.append((outcome, term, coef, se, tval, p, lo, hi, float(fit["r2"]),
                         float(fit["adj_r2"])))
    return t.spark.createDataFrame(rows, OLS_SCHEMA)


RESIDUAL_MODELS = {
    "caas": ["pp", "cf"], "pcb": ["pp", "cf", "caas"], "scci": ["pp", "cf", "caas"],
    "pcs": ["pcb", "scci", "caas"], "ti": ["pcb", "scci", "caas"], "pjfit": ["pcb", "scci", "caas"],
}


def ols_residuals(t: Tables, models: dict[str, list[str]] = RESIDUAL_MODELS) -> DataFrame:
    """Observed, fitted and residual score of every respondent in every model, named by its outcome."""
    s = clean_scores(t)
    columns = [[outcome, *predictors] for outcome, predictors in models.items()]
    fitted = {}
    for (outcome, predictors), names, moments in zip(models.items(), columns, _masked_moments(s, columns)):
        coef = _fit(*moments, names, outcome, predictors)["coef"]
        fitted[outcome] = sum((F.lit(float(coef[p])) * F.col(p) for p in predictors), F.lit(float(coef["Intercept"])))
    rows = s.select("respondent_id", F.explode(F.array(*[
        F.struct(F.lit(outcome).alias("model"), F.col(outcome).alias("observed"), value.alias("fitted"))
        for outcome, value in fitted.items()])).alias("of"))
    return rows.select("respondent_id", "of.*", (F.col("of.observed") - F.col("of.fitted")).alias("residual"))


# --------------------------------------------------------------------------- mediation

MEDIATION_SCHEMA = T.StructType([T.StructField(n, ty, True) for n, ty in [
    ("path", T.StringType()), ("coef", T.DoubleType()), ("se", T.DoubleType()),
    ("p", T.DoubleType()), ("ci_low", T.DoubleType()), ("ci_high", T.DoubleType())]])


MOST_BLOCKS = 4096


def _solve_coef(gram: np.ndarray, names: list[str], outcome: str, predictors: list[str],
                term: str) -> np.ndarray:
    """Coefficient of ``term`` in outcome ~ 1 + predictors from (weighted) Gram matrices.

    ``gram`` has shape (R, p, p) over the columns ``["1"] + names``.
    """
    cols = ["1"] + names
    ix = [cols.index(c) for c in ["1"] + predictors]
    iy = cols.index(outcome)
    a = gram[:, ix][:, :, ix]
    b = gram[:, ix, iy]
    beta = np.linalg.solve(a, b[..., None])[..., 0]
    return beta[:, (["1"] + predictors).index(term)]


def _bootstrap_grams(data: DataFrame, n_rows: int, names: list[str], replicates: int,
                     seed: int, block_rows: int) -> DataFrame:
    """Per-replicate Gram matrices of a case-resampling bootstrap.

    Rows are split into blocks by a hash of the respondent id.  For every
    replicate, how many of the n resampled rows fall in a block is settled by
    halving the blocks again and again: each half gets a binomial share, drawn
    with a seed of that half's own, so all tasks agree without a table of draws.
    Each block then draws its rows' multiplicities, a few thousand rows at a time,
    and emits, per replicate, the weighted cross-product sums of its rows.  There
    are at most ``MOST_BLOCKS`` blocks, so their sizes fit anywhere.  Summing over blocks gives the
    exact Gram matrix of each resample, and the shuffle carries
    replicates x p^2 numbers per block regardless of the row count.
    """
    n_blocks = min(MOST_BLOCKS, max(1, math.ceil(n_rows / block_rows)))
    data = data.withColumn("_block", F.pmod(F.xxhash64("respondent_id"), F.lit(n_blocks)))
    sizes = {r["_block"]: r["count"] for r in data.groupBy("_block").count().collect()}
    blocks = sorted(sizes)
    before = np.concatenate([[0], np.cumsum([sizes[b] for b in blocks])])

    def draws_of(block: int) -> np.ndarray:
        place, low, high = blocks.index(block), 0, len(blocks)
        draws = np.full(replicates, n_rows, np.int64)
        while high - low > 1:
            middle = (low + high) // 2
            share = (before[middle] - before[low]) / (before[high] - before[low])
            left = np.random.default_rng([seed, low, high]).binomial(draws, share)
            draws, low, high = (left, low, middle) if place < middle else (draws - left, middle, high)
        return draws

    p = len(names) + 1
    out_schema = T.StructType([T.StructField("replicate", T.LongType())]
                              + [T.StructField(f"g{i}", T.DoubleType()) for i in range(p * p)])

    def block_grams(pdf: pd.DataFrame) -> pd.DataFrame:
        block = int(pdf["_block"].iloc[0])
        draws = draws_of(block)
        local = np.random.default_rng([seed, block])
        g = np.zeros((replicates, p * p))
        for start in range(0, len(pdf), block_rows):
            part = pdf.iloc[start:start + block_rows]
            z = np.column_stack([np.ones(len(part))] + [part[c].to_numpy(float) for c in names])
            outer = (z[:, :, None] * z[:, None, :]).reshape(len(part), p * p)
            here = local.binomial(draws, len(part) / (len(pdf) - start))
            draws = draws - here
            uniform = np.full(len(part), 1.0 / len(part))
            for lo in range(0, replicates, 512):
                g[lo:lo + 512] += local.multinomial(here[lo:lo + 512], uniform).astype(float) @ outer
        frame = pd.DataFrame(g, columns=[f"g{i}" for i in range(p * p)])
        frame.insert(0, "replicate", np.arange(replicates, dtype=np.int64))
        return frame

    grams = data.groupBy("_block").applyInPandas(block_grams, out_schema)
    return grams.groupBy("replicate").agg(*[F.sum(f"g{i}").alias(f"g{i}") for i in range(p * p)])


def _bias_corrected(boot: np.ndarray, estimate: float, alpha: float = 0.05) -> tuple:
    share = float(np.mean(boot < estimate))
    share = min(max(share, 1.0 / (2 * len(boot))), 1.0 - 1.0 / (2 * len(boot)))
    z0 = normal_quantile(share)
    lo = normal_cdf(2 * z0 + normal_quantile(alpha / 2))
    hi = normal_cdf(2 * z0 + normal_quantile(1 - alpha / 2))
    return float(np.percentile(boot, lo * 100)), float(np.percentile(boot, hi * 100))


def _boot_p(boot: np.ndarray, estimate: float) -> float:
    if estimate == 0:
        return 1.0
    return min(1.0, 2.0 * min(float(np.sum(boot > 0)), float(np.sum(boot < 0))) / len(boot))


def mediation(t: Tables, x: str, mediators: list[str], y: str,
              covariates: list[str] = COVARIATES, replicates: int = 10000, seed: int = 42,
              block_rows: int = 4096, single: bool = True) -> DataFrame:
    """Mediation paths with bootstrapped indirect effects (one or more mediators)."""
    names = [x, *mediators, *covariates, y]
    data = clean_scores(t).select("respondent_id", *names).dropna().cache()
    n, mean, cov = _moments(data, names)
    rows = []
    label = (lambda m: "M ~ X") if single else (lambda m: f"{m} ~ X")
    for m in mediators:
        fit = _fit(n, mean, cov, names, m, [x, *covariates])
        rows.append((label(m), *_mediation_row(fit, x)))
    for m in mediators:
        fit = _fit(n, mean, cov, names, y, [*mediators, *covariates])
        rows.append(("Y ~ M" if single else f"Y ~ {m}", *_mediation_row(fit, m)))
    total = _fit(n, mean, cov, names, y, [x, *covariates])
    direct = _fit(n, mean, cov, names, y, [x, *mediators, *covariates])
    rows.append(("Total", *_mediation_row(total, x)))
    rows.append(("Direct", *_mediation_row(direct, x)))

    grams = _bootstrap_grams(data, n, names, replicates, seed, block_rows)
    p = len(names) + 1
    table = grams.toPandas().sort_values("replicate")
    g = table.drop(columns="replicate").to_numpy(float).reshape(-1, p, p)
    data.unpersist()
    # Full-sample Gram matrix from the moments: sum z_i z_j = (n-1) cov + n m m'.
    m1 = np.concatenate([[1.0], mean])
    full = n * np.outer(m1, m1)
    full[1:, 1:] += (n - 1) * cov
    full = full.reshape(1, p, p)
    for m in mediators:
        a_boot = _solve_coef(g, names, m, [x, *covariates], x)
        b_boot = _solve_coef(g, names, y, [x, *mediators, *covariates], m)
        a_hat = _solve_coef(full, names, m, [x, *covariates], x)[0]
        b_hat = _solve_coef(full, names, y, [x, *mediators, *covariates], m)[0]
        boot = a_boot * b_boot
        est = float(a_hat * b_hat)
        lo, hi = _bias_corrected(boot, est)
        rows.append(("Indirect" if single else f"Indirect {m}", est, float(np.std(boot, ddof=1)),
                     _boot_p(boot, est), lo, hi))
    return t.spark.createDataFrame(rows, MEDIATION_SCHEMA)


def _mediation_row(fit: dict, term: str) -> tuple:
    coef, se, _tval, p, lo, hi = _term_row(fit, term)
    return coef, se, p, lo, hi


def mediation_single(t: Tables, replicates: int = 10000, seed: int = 42) -> DataFrame:
    return t.derived(f"mediation_single:{replicates}:{seed}", lambda: mediation(
        t, "pp", ["caas"], "scci", replicates=replicates, seed=seed, single=True))


def mediation_parallel(t: Tables, replicates: int = 10000, seed: int = 42) -> DataFrame:
    return t.derived(f"mediation_parallel:{replicates}:{seed}", lambda: mediation(
        t, "pp", ["caas", "cf"], "pjfit", replicates=replicates, seed=seed, single=False))


def benjamini_hochberg(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Adjusted p-values and rejections for a family of (model, path, p) rows.

    The family is the whole input; its size is the number of tests, so the
    window over it is bounded by the number of hypotheses, not by data.
    """
    m = tests.count()
    order = Window.orderBy(F.col("p").asc(), F.col("model"), F.col("path"))
    ranked = tests.withColumn("_i", F.row_number().over(order))
    raw = F.least(F.lit(1.0), F.col("p") * F.lit(float(m)) / F.col("_i"))
    suffix = Window.orderBy(F.col("_i").desc()).rowsBetween(Window.unboundedPreceding,
                                                            Window.currentRow)
    adjusted = ranked.withColumn("p_adj", F.min(raw).over(suffix))
    return adjusted.select("model", "path", "p", "p_adj", (F.col("p_adj") <= alpha).alias("reject"))


def fdr_bh(t: Tables, replicates: int = 10000, seed: int = 42) -> DataFrame:
    keep = (F.col("path") == "Direct") | F.col("path").startswith("Indirect")
    single = mediation_single(t, replicates, seed).filter(keep).select(
        F.lit("single").alias("model"), "path", "p")
    parallel = mediation_parallel(t, replicates, seed).filter(keep).select(
        F.lit("parallel").alias("model"), "path", "p")
    return benjamini_hochberg(single.unionByName(parallel))


# --------------------------------------------------------------------------- distributions

QQ_PROBS = [round(i / 100, 2) for i in range(1, 100)]


def qq_points(t: Tables, accuracy: int = 10000) -> DataFrame:
    s = clean_scores(t)
    pairs = ", ".join(f"'{c}', {c}" for c in SCALES)
    long = s.select(F.expr(f"stack({len(SCALES)}, {pairs}) AS (scale, value)")).filter(
        F.col("value").isNotNull())
    g = long.groupBy("scale").agg(
        F.percentile_approx("value", QQ_PROBS, accuracy).alias("q"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    z = F.array(*[F.lit(normal_quantile(p)) for p in QQ_PROBS])
    probs = F.array(*[F.lit(p) for p in QQ_PROBS])
    g = g.select("scale", "mean", "sd", F.arrays_zip(probs.alias("prob"), F.col("q").alias("sq"),
                                                     z.alias("z")).alias("pts"))
    pts = g.select("scale", "mean", "sd", F.explode("pts").alias("pt"))
    return pts.select("scale", F.col("pt.prob").alias("prob"), F.col("pt.sq").alias("sample_q"),
                      (F.col("mean") + F.col("sd") * F.col("pt.z")).alias("theoretical_q"))


# Value labels of the coded demographics; other codes keep their text.
DEMOGRAPHIC_LABELS = {
    "gender": {1: "Male", 2: "Female", 3: "Other"},
    "coop_exp": {1: "Yes", 2: "No"},
    "gpa_code": {i: f"GPA band {i}" for i in range(1, 13)},
}
# Codes collapsed into 'Other' per variable.
COLLAPSED_TO_OTHER = {"gender": [3]}


def survey_demographics(t: Tables) -> DataFrame:
    s = t.survey_responses
    pairs = ", ".join(f"'{v}', {v}" for v in DEMOGRAPHIC_LABELS)
    long = s.select(F.expr(f"stack({len(DEMOGRAPHIC_LABELS)}, {pairs}) AS (variable, code)")).filter(
        F.col("code").isNotNull())
    labels = t.spark.createDataFrame(
        [(v, c, "Other" if c in COLLAPSED_TO_OTHER.get(v, []) else lab)
         for v, codes in DEMOGRAPHIC_LABELS.items() for c, lab in codes.items()],
        "variable string, code int, label string")
    coded = long.join(F.broadcast(labels), ["variable", "code"], "left").select(
        "variable", F.coalesce("label", F.col("code").cast("string")).alias("label"))
    counts = coded.groupBy("variable", "label").agg(F.count(F.lit(1)).alias("respondents"))
    total = F.sum("respondents").over(Window.partitionBy("variable"))
    return counts.select("variable", "label", "respondents", (F.col("respondents") / total)
                         .alias("share")).orderBy("variable", F.desc("respondents"), "label")


def value_label_decode(t: Tables) -> DataFrame:
    """Respondents per label of every coded answer; a code without a label stands for itself."""
    stored = t.read("survey_value_labels")
    answers = t.survey_responses
    # At most one name per survey column.
    coded = [r.variable for r in stored.filter(F.col("variable").isin(answers.columns)).select("variable").distinct().collect()]
    labels = stored.groupBy("variable", F.col("code").cast("bigint").alias("code")).agg(F.min("label").alias("label"))
    if not coded:
        return labels.limit(0).select("variable", "label", F.lit(0).cast("bigint").alias("respondents"))
    counts = (answers.select(*[F.col(c).cast("bigint").alias(c) for c in sorted(coded)])
              .unpivot([], sorted(coded), "variable", "code").filter(F.col("code").isNotNull())
              .groupBy("variable", "code").count())
    return (counts.join(labels, ["variable", "code"], "left")
            .groupBy("variable", F.coalesce("label", F.col("code").cast("string")).alias("label"))
            .agg(F.sum("count").alias("respondents")).orderBy("variable", F.desc("respondents"), "label"))
