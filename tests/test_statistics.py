"""Test the statistics functions on small samples against NumPy, pandas and worked examples."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from hearthline.sources.tables import create_local_dataframe
from hearthline.stats.correlation import correlation_matrix, strong_correlations
from hearthline.stats.distribution import Distribution
from hearthline.stats.effects import AdditiveModel
from hearthline.stats.moments import fold, value_counts
from hearthline.stats.regression import fit_least_squares
from hearthline.stats.residuals import residual_diagnostics
from hearthline.stats.selection import backward_elimination, prune_collinear
from hearthline.stats.ttest import two_sample_t_test
from tests.data_folders import INFINITY, NAN
from tests.support import assert_same_rows, configured, collect_rows

REGRESSION_POINTS = [
    (1.0, 2.0),
    (2.0, 3.0),
    (3.0, 5.0),
    (4.0, 6.0),
    (None, 9.0),
    (INFINITY, 1.0),
]


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    key = rng.zipf(1.5, 600) % 40
    pdf = pd.DataFrame({"key": key, "size": key % 7 * 1.0, "day": rng.normal(size=600)})
    pdf["rating"] = np.where(key % 5 == 0, NAN, key % 3)
    pdf["price"] = 50 + 9 * pdf["size"] + 4 * pdf["day"] + rng.exponential(10, 600)
    return pdf


@pytest.mark.parametrize("folded", [False, True])
@pytest.mark.parametrize("shift", [0, 5e9])
def test_correlations_use_pairwise_complete_rows(spark, sample, folded, shift):
    columns = ["size", "day", "rating", "price"]
    df = spark.createDataFrame(sample).withColumns({c: col(c) + shift for c in columns})
    if folded:
        df = fold(df, ["key", "size", "rating"], ["price", "day"])
    not_null = sample[columns].notna()
    corr = sample[columns].corr()
    expected = [
        (a, b, (not_null[a] & not_null[b]).sum(), corr[a][b])
        for a in columns
        for b in columns
    ]
    assert_same_rows(correlation_matrix(df, columns), expected, 1e-4 if shift else 1e-9)


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(spark):
    rows = [(i % 3, 0.1, float(i), None) for i in range(30)] + [(9, 0.7, None, None)]
    df = create_local_dataframe(
        spark, rows, "key int, a double, b double, c double"
    ).repartition(7)
    matrix = correlation_matrix(fold(df, ["key", "b", "c"], ["a"]), ["a", "b", "c"])
    cells = {row[:2]: row[2:] for row in collect_rows(matrix)}
    assert (cells["a", "b"], cells["a", "a"], cells["c", "a"]) == (
        (30, None),
        (31, 1),
        (0, None),
    )


def test_strong_correlations_exclude_negative_correlations(spark):
    df = spark.range(9).selectExpr("id AS a", "-id AS b", "id * id AS c")
    assert [row[:2] for row in collect_rows(strong_correlations(df, "abc"))] == [
        ("c", "a")
    ]


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ([1, 2, 3], [2, 4, 6], (3, 3, 2.0, 4.0, -2.0, -1.549193, 4, 0.196261)),
        ([1], [2, 4], (1, 2, 1.0, 3.0, -2.0, -1.154701, 1, 0.454371)),
        ([0.1] * 3, [0.7] * 7, (3, 7, 0.1, 0.7, -0.6, None, 8, None)),
        ([1], [2], (1, 1, 1.0, 2.0, -1.0, None, 0, None)),
        ([], [2, 4], (0, 2, None, 3.0, None, None, None, None)),
    ],
)
def test_pooled_t_test(spark, first, second, expected):
    rows = (
        [("a", v) for v in first]
        + [("b", v) for v in second]
        + [("c", 99), ("a", None)]
    )
    df = create_local_dataframe(spark, rows, "side string, v double")
    assert_same_rows(
        two_sample_t_test(df, "v", "side", {"a": "a", "b": "b"}), [expected], 1e-5
    )


def test_quartiles_use_linear_interpolation(spark):
    rows = [("a", 1), ("a", 2), ("a", 3), ("a", 10), ("a", NAN), ("b", 7), (None, 1)]
    distribution = Distribution(
        create_local_dataframe(spark, rows, "g string, v double"), "v", ["g"]
    )
    expected = [
        ("a", 4, 4.0, 4.082483, 1.0, 1.75, 2.5, 4.75, 10.0),
        ("b", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
    ]
    assert_same_rows(distribution.describe(), expected, 1e-6)
    assert collect_rows(distribution.density().select("g").distinct()) == [("a",)]


@pytest.mark.parametrize("outlier", [200.0, 1e6])
def test_densities_match_reference_kde(spark, sample, outlier):
    prices = np.append(np.repeat(sample["price"].to_numpy(), 30), outlier)
    h = prices.std(ddof=1) * len(prices) ** -0.2
    grid = np.linspace(prices.min() - 3 * h, prices.max() + 3 * h, 200)
    expected = (
        np.exp(-(((grid[:, None] - prices) / h) ** 2) / 2).mean(axis=1)
        / h
        / np.sqrt(2 * np.pi)
    )
    distribution = Distribution(
        spark.createDataFrame(pd.DataFrame({"price": prices})), "price"
    )
    assert_same_rows(distribution.density(), zip(range(200), grid, expected), 1e-8)
    binned = distribution.density(binned=True).orderBy("point").toPandas()
    assert np.abs(binned["density"] - expected).max() <= 0.01 * expected.max()


def test_value_counts_rejects_pre_aggregated_column(spark, sample):
    with pytest.raises(ValueError, match="folded"):
        value_counts(fold(spark.createDataFrame(sample), ["key"], ["price"]), "price")


def test_simple_regression_with_and_without_intercept(spark):
    df = create_local_dataframe(spark, REGRESSION_POINTS, "x double, y double")
    assert_same_rows(
        fit_least_squares(df, "y", ["x"]).estimates(), [(4, 1.4, 0.5, 0.98)]
    )
    no_intercept = fit_least_squares(df, "y", ["x"], intercept=False).estimates()
    assert_same_rows(no_intercept, [(4, 47 / 30, 47**2 / 30 / 74)])


@pytest.mark.parametrize(
    "source",
    [
        "SELECT id AS a, 0.1D * id + 3 AS b, id % 3 AS y FROM range(20)",
        "SELECT id AS a, 0.1D AS b, id % 3 AS y FROM range(20)",
        "SELECT id AS a, id * id AS b, id % 2 AS y FROM range(3)",
        "SELECT id AS a, id AS b, id AS y FROM range(0)",
    ],
    ids=["collinear", "constant predictor", "no freedom", "empty"],
)
def test_degenerate_fit_returns_only_sample_size(spark, source):
    df = spark.sql(source)
    fit = fit_least_squares(df, "y", ["a", "b"]).materialized()
    n = df.count()
    assert collect_rows(fit.coefficients()) == [
        (term, n, *[None] * 7) for term in ("a", "b", "const")
    ]
    assert collect_rows(fit.summary()) == [(n, *[None] * 8)]
    assert collect_rows(residual_diagnostics(df, fit.residual(), ["a"])) == [
        (n, *[None] * 7)
    ]


def test_perfect_fit_has_null_test_statistics_and_diagnostics(spark):
    df = spark.range(20).selectExpr("id AS x", "0.1D * id + 0.3D AS y")
    fit = fit_least_squares(df, "y", ["x"]).materialized()
    slope = fit.coefficients().where("term = 'x'")
    assert_same_rows(slope, [("x", 20, 0.1, 0.0, None, None, 0.1, 0.1, 1.0)])
    assert collect_rows(fit.summary())[0][:8] == (20, 1.0, 1.0, *[None] * 5)
    assert collect_rows(residual_diagnostics(df, fit.residual(), ["x"])) == [
        (20, *[None] * 7)
    ]


def test_durbin_watson_spans_partition_and_batch_boundaries(spark, sample):
    residuals = (sample["price"] - sample["price"].mean()).to_numpy()
    shuffled = pd.DataFrame({"at": range(len(residuals)), "r": residuals}).sample(
        frac=1
    )
    small_batch_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with configured(spark, small_batch_conf):
        actual = residual_diagnostics(
            spark.createDataFrame(shuffled), col("r"), ["at"]
        ).first()
    expected = np.square(np.diff(residuals)).sum() / np.square(residuals).sum()
    assert (actual.n, actual.durbin_watson) == (600, pytest.approx(expected, rel=1e-12))


def test_fitted_values_match_ols_with_collinear_indicators(spark, sample):
    pdf = sample.assign(
        twin=sample["rating"], parity=sample["key"] % 2, day=sample["day"] + 1e6
    )
    categorical_cols = ["rating", "twin", "parity"]
    dummies = pd.get_dummies(pdf[categorical_cols], columns=categorical_cols)
    design = np.column_stack([np.ones(len(pdf)), sample["day"], dummies])
    expected = design @ np.linalg.lstsq(design, pdf["price"])[0]
    df = spark.createDataFrame(pdf)
    fitted = AdditiveModel(df, "price", ["day"], categorical_cols).with_fitted_values(
        "fit"
    )
    assert_same_rows(fitted.select("price", "fit"), zip(pdf["price"], expected), 1e-8)


def test_high_cardinality_fit_matches_ols_or_raises(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {"host": rng.integers(1300, size=4000), "x": rng.normal(size=4000)}
    )
    pdf["area"] = (pdf["host"] + rng.integers(12, size=4000)) // 10
    pdf["y"] = 100 + pdf["x"] + pdf["host"] % 7 + rng.normal(size=4000)
    design = pd.get_dummies(pdf.drop(columns="y"), columns=["host", "area"]).to_numpy(
        float
    )
    expected = design @ np.linalg.lstsq(design, pdf["y"])[0]

    model_args = spark.createDataFrame(pdf), "y", ["x"], ["host", "area"]
    fitted = AdditiveModel(*model_args).with_fitted_values("fit")
    assert_same_rows(fitted.select("y", "fit"), zip(pdf["y"], expected))
    with pytest.raises(ArithmeticError, match="did not converge"):
        AdditiveModel(*model_args, max_iterations=5).with_fitted_values("fit")
    with pytest.raises(ValueError, match="pairs of levels exceed"):
        AdditiveModel(*model_args, max_products=1000)


def test_redundant_predictors_are_dropped_in_reverse_order(spark):
    df = spark.range(40).selectExpr(
        "id a", "id % 5 b", "2 * id c", "7 d", "id + id % 3 y"
    )
    pruned = collect_rows(prune_collinear(df, "abcd").where("removed"))
    assert pruned == [(1, "d", 1.0, None, True), (2, "c", pytest.approx(1), None, True)]
    removed = [row[1] for row in collect_rows(backward_elimination(df, "y", "abcd"))]
    assert removed == [None, "d", "c", "b"]
    assert backward_elimination(df, "d", "ab").isEmpty()
    assert prune_collinear(df.limit(0), "abcd").isEmpty()
