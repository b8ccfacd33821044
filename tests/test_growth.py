"""Growth percentiles and the quantile regression behind them."""

import numpy as np

from proglens.operators.quantile_regression import fit_quantiles
from proglens.plans import growth


def test_fitted_lines_split_each_group_at_their_quantile(spark):
    rnd = np.random.default_rng(1)
    z = rnd.normal(size=9000).round(2)
    y = (0.8 * z + (0.5 + 0.2 * np.abs(z)) * rnd.normal(size=9000)).round(2)   # made up: the spread depends on z
    group = np.arange(9000) % 3
    y[group == 2] = 2 * z[group == 2]   # no spread at all
    rows = [(int(g), float(a), [1.0, float(b), float(b * b), 0.0]) for g, a, b in zip(group, y, z, strict=True)]
    taus = [0.05, 0.25, 0.5, 0.9]
    found = fit_quantiles(spark.createDataFrame(rows, "cohort int, y double, x array<double>"), taus)
    x = np.stack([np.ones(9000), z, z * z, np.zeros(9000)], axis=1)
    for g in (0, 1):
        for part in (group == g, (group == g) & (z > 0.7), (group == g) & (z < -0.7)):
            below = (y[part, None] < x[part] @ found[g].T).mean(axis=0)
            assert np.abs(below - taus).max() < 0.035, (g, below)
    assert np.abs(x[group == 2] @ found[2].T - y[group == 2, None]).max() < 0.3
    assert fit_quantiles(spark.createDataFrame([], "cohort int, y double, x array<double>"), taus) == {}


def test_growth_percentiles_are_uniform_whatever_the_history(spark, sf001):
    found = growth.student_growth_percentiles(spark, sf001).toPandas()
    pairs = growth.flags(growth.inputs(spark, sf001)).where("prior_overall_ss IS NOT NULL").count()
    assert len(found) == pairs and not found.duplicated(["student_id", "test_year"]).any()
    assert found.sgp.between(1, 99).all() and set(found.n_priors) >= {1, 2}
    found["band"] = found.groupby(["test_year", "grade"]).prior_ss.rank(pct=True).mul(4).clip(upper=3.99).astype(int)
    for keys in (["n_priors"], ["band"], ["test_year"], ["n_priors", "band"]):
        for _, own in found.groupby(keys):
            if len(own) >= 300:
                assert abs(own.sgp.mean() - 50) < 4
                shares = np.histogram(own.sgp, [0, 20, 40, 60, 80, 100])[0] / len(own)
                assert np.abs(shares - 0.2).max() < 0.06, (keys, shares)
