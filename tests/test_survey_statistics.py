"""Survey statistics against closed-form numpy on the same rows (sf0.01)."""

from __future__ import annotations

import os
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from carelens import jobs
from carelens.functions.stats import t_quantile, t_two_sided_p
from carelens.plans import survey

SCALES = survey.SCALES


@pytest.fixture(scope="module")
def scores(sf001) -> pd.DataFrame:
    raw = pd.read_parquet(os.path.join(sf001, "survey_responses.parquet"))
    out = raw[["respondent_id", "gender", "age"]].copy()
    for name, k, _top in survey.SURVEY_SCALES:
        cols = []
        for j in range(1, k + 1):
            c = f"{name}_{j}"
            x = raw[c].astype(float)
            x = x.fillna(x.mean())
            top = survey.REVERSED_ITEMS.get(c)
            if top is not None:
                whole = (x == np.floor(x)) & (x >= 1) & (x <= top)
                x = np.where(whole, top + 1 - x, x)
            cols.append(np.asarray(x, dtype=float))
        out[name] = np.nanmean(np.column_stack(cols), axis=1)
    return out


@pytest.fixture(scope="module")
def clean(scores) -> pd.DataFrame:
    x = scores[survey.OUTLIER_VARIABLES].to_numpy(float)
    c = x - x.mean(axis=0)
    d2 = np.einsum("ij,jk,ik->i", c, np.linalg.inv(np.cov(x, rowvar=False)), c)
    p = np.exp(-d2 / 2) * (1 + d2 / 2)
    return scores[p >= survey.OUTLIER_ALPHA].reset_index(drop=True)


def test_t_distribution_helpers():
    assert t_two_sided_p(2.0, 10) == pytest.approx(0.073388, abs=1e-6)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-6)
    assert t_quantile(0.025, 30) == pytest.approx(-2.042272, abs=1e-6)


def test_scale_scores(spark, sf001, scores):
    got = jobs.survey_scale_scores(spark, sf001).toPandas().sort_values("respondent_id")
    want = scores.sort_values("respondent_id")
    np.testing.assert_allclose(got[SCALES].to_numpy(float), want[SCALES].to_numpy(float), rtol=1e-9)


def test_mahalanobis(spark, sf001, scores):
    got = jobs.mahalanobis_outliers(spark, sf001).toPandas().sort_values("respondent_id")
    x = scores.sort_values("respondent_id")[survey.OUTLIER_VARIABLES].to_numpy(float)
    c = x - x.mean(axis=0)
    d2 = np.einsum("ij,jk,ik->i", c, np.linalg.inv(np.cov(x, rowvar=False)), c)
    np.testing.assert_allclose(got["d2"].to_numpy(), d2, rtol=1e-7)
    np.testing.assert_allclose(got["p"].to_numpy(), np.exp(-d2 / 2) * (1 + d2 / 2), rtol=1e-7)
    assert (got["outlier"].to_numpy() == (np.exp(-d2 / 2) * (1 + d2 / 2) < 0.001)).all()


def test_corr_matrix(spark, sf001, clean):
    got = jobs.corr_matrix(spark, sf001).toPandas()
    assert len(got) == 28
    for r in got.itertuples():
        a, b = clean[r.var_a].to_numpy(), clean[r.var_b].to_numpy()
        rr = np.corrcoef(a, b)[0, 1]
        n = len(a)
        assert r.n == n
        assert r.r == pytest.approx(rr, abs=1e-9)
        p = t_two_sided_p(rr * np.sqrt((n - 2) / (1 - rr ** 2)), n - 2)
        assert r.p == pytest.approx(p, rel=1e-6, abs=1e-12)
        stars = "***" if p <= 0.01 else "**" if p <= 0.05 else "*" if p <= 0.1 else ""
        assert r.label.endswith(stars) and not r.label.endswith("*" + stars)


def test_pairwise_regression(spark, sf001, clean):
    got = jobs.pairwise_regression(spark, sf001).toPandas()
    assert len(got) == 56
    for r in got.itertuples():
        slope, intercept = np.polyfit(clean[r.x], clean[r.y], 1)
        assert r.slope == pytest.approx(slope, rel=1e-7)
        assert r.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)
        assert r.r2 == pytest.approx(np.corrcoef(clean[r.x], clean[r.y])[0, 1] ** 2, rel=1e-7)


def _ols(df, y, xs):
    X = np.column_stack([np.ones(len(df))] + [df[c].to_numpy(float) for c in xs])
    yv = df[y].to_numpy(float)
    beta, *_ = np.linalg.lstsq(X, yv, rcond=None)
    resid = yv - X @ beta
    dof = len(yv) - X.shape[1]
    se = np.sqrt(np.diag(resid @ resid / dof * np.linalg.inv(X.T @ X)))
    r2 = 1 - resid @ resid / ((yv - yv.mean()) @ (yv - yv.mean()))
    return beta, se, dof, r2


def test_ols_table(spark, sf001, clean):
    got = jobs.ols_table(spark, sf001).toPandas()
    for outcome, preds in survey.REGRESSION_MODELS:
        beta, se, dof, r2 = _ols(clean, outcome, preds)
        rows = got[got.model == outcome].set_index("term")
        q = t_quantile(0.975, dof)
        for i, term in enumerate(["Intercept"] + preds):
            assert rows.loc[term, "coef"] == pytest.approx(beta[i], rel=1e-7, abs=1e-10)
            assert rows.loc[term, "se"] == pytest.approx(se[i], rel=1e-7)
            assert rows.loc[term, "ci_low"] == pytest.approx(beta[i] - q * se[i], rel=1e-6, abs=1e-9)
            assert rows.loc[term, "p"] == pytest.approx(t_two_sided_p(beta[i] / se[i], dof), rel=1e-6, abs=1e-12)
        assert rows["r2"].iloc[0] == pytest.approx(r2, rel=1e-7)
        k = len(preds)
        assert rows["adj_r2"].iloc[0] == pytest.approx(1 - (1 - r2) * (len(clean) - 1) / (len(clean) - k - 1), rel=1e-7)


def _bias_corrected(boot, est):
    nd = NormalDist()
    z0 = nd.inv_cdf(np.mean(boot < est))
    lo = nd.cdf(2 * z0 + nd.inv_cdf(0.025))
    hi = nd.cdf(2 * z0 + nd.inv_cdf(0.975))
    return np.percentile(boot, lo * 100), np.percentile(boot, hi * 100)


def test_mediation_single_against_numpy_bootstrap(spark, sf001, clean):
    reps = 4000
    got = survey.mediation(_tables(spark, sf001), "pp", ["caas"], "scci", replicates=reps, seed=7)
    got = got.toPandas().set_index("path")
    d = clean[["pp", "caas", "scci", "gender", "age"]].dropna()
    a = _ols(d, "caas", ["pp", "gender", "age"])[0][1]
    b = _ols(d, "scci", ["pp", "caas", "gender", "age"])[0][2]
    assert got.loc["M ~ X", "coef"] == pytest.approx(a, rel=1e-7)
    assert got.loc["Y ~ M", "coef"] == pytest.approx(_ols(d, "scci", ["caas", "gender", "age"])[0][1], rel=1e-7)
    assert got.loc["Total", "coef"] == pytest.approx(_ols(d, "scci", ["pp", "gender", "age"])[0][1], rel=1e-7)
    assert got.loc["Direct", "coef"] == pytest.approx(_ols(d, "scci", ["pp", "caas", "gender", "age"])[0][1], rel=1e-7)
    assert got.loc["Indirect", "coef"] == pytest.approx(a * b, rel=1e-7)
    rng = np.random.default_rng(123)
    boot = []
    for _ in range(reps):
        s = d.iloc[rng.integers(0, len(d), len(d))]
        boot.append(_ols(s, "caas", ["pp", "gender", "age"])[0][1]
                    * _ols(s, "scci", ["pp", "caas", "gender", "age"])[0][2])
    boot = np.array(boot)
    lo, hi = _bias_corrected(boot, a * b)
    width = hi - lo
    assert abs(got.loc["Indirect", "ci_low"] - lo) < 0.1 * width
    assert abs(got.loc["Indirect", "ci_high"] - hi) < 0.1 * width
    assert abs(got.loc["Indirect", "se"] - boot.std(ddof=1)) < 0.1 * width


def test_parallel_mediation_against_least_squares(spark, sf001, clean):
    got = survey.mediation_parallel(_tables(spark, sf001), replicates=500, seed=7).toPandas().set_index("path")
    mediators, covariates, outcome = ["caas", "cf"], ["gender", "age"], "pjfit"
    d = clean[["pp", outcome, *mediators, *covariates]].dropna()
    total = _ols(d, outcome, ["pp", *covariates])[0]
    without_x = _ols(d, outcome, [*mediators, *covariates])[0]
    full = _ols(d, outcome, ["pp", *mediators, *covariates])[0]
    want = {"Total": total[1], "Direct": full[1]}
    for place, mediator in enumerate(mediators):
        a = _ols(d, mediator, ["pp", *covariates])[0][1]
        want |= {f"{mediator} ~ X": a, f"Y ~ {mediator}": without_x[1 + place], f"Indirect {mediator}": a * full[2 + place]}
    assert set(got.index) == set(want)
    for path, coef in want.items():
        assert got.loc[path, "coef"] == pytest.approx(coef, rel=1e-7)
        assert got.loc[path, "ci_low"] < coef < got.loc[path, "ci_high"]


def _tables(spark, path):
    from carelens.sources.tables import Tables
    return Tables(spark, path)


def test_benjamini_hochberg_brute_force(spark):
    ps = [0.001, 0.04, 0.03, 0.2, 0.04]
    tests = spark.createDataFrame([("m", f"p{i}", p) for i, p in enumerate(ps)],
                                  "model string, path string, p double")
    got = {r.path: (r.p_adj, r.reject) for r in survey.benjamini_hochberg(tests).collect()}
    m = len(ps)
    order = sorted(range(m), key=lambda i: ps[i])
    for rank, i in enumerate(order, start=1):
        adj = min(min(1.0, ps[j] * m / (r + 1)) for r, j in enumerate(order) if r + 1 >= rank)
        assert got[f"p{i}"][0] == pytest.approx(adj)
        assert got[f"p{i}"][1] == (adj <= 0.05)


def test_qq_points_rank_error(spark, sf001, clean):
    got = jobs.qq_points(spark, sf001).toPandas()
    assert len(got) == 8 * 99
    nd = NormalDist()
    for scale in SCALES:
        v = np.sort(clean[scale].to_numpy(float))
        n = len(v)
        part = got[got.scale == scale]
        for r in part.itertuples():
            below = np.searchsorted(v, r.sample_q, side="left")
            above = np.searchsorted(v, r.sample_q, side="right")
            target = r.prob * n
            assert below - 0.005 * n - 1 <= target <= above + 0.005 * n + 1
            want = v.mean() + v.std(ddof=1) * nd.inv_cdf(r.prob)
            assert r.theoretical_q == pytest.approx(want, rel=1e-9)
