"""Test price queries with no SQL equivalent against NumPy and pandas on all priced days."""

import math

import numpy as np
import pandas as pd
import pytest

from hearthline.plans import aggregates, data_quality, hosts, price_models, prices
from hearthline.plans.shared_sql import TYPED_LISTINGS
from hearthline.rentals.fields import LISTING_CATEGORICAL_COLUMNS, MAIN_PROPERTY_TYPES
from hearthline.rentals.price_models import STRONG_PREDICTORS
from tests.support import (
    assert_same_rows,
    duck,
    priced_days,
    collect_rows,
    two_sided_t_p_value,
)

SIZE_COLUMNS = ["accommodates", "bedrooms"]


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def filter_complete_rows(days: pd.DataFrame, columns) -> pd.DataFrame:
    return days[np.isfinite(days[list(columns)].astype(float)).all(axis=1)]


def add_intercept(values) -> np.ndarray:
    return np.column_stack([np.asarray(values, dtype=float), np.ones(len(values))])


def ols_residuals(design: np.ndarray, target) -> np.ndarray:
    target = np.asarray(target, dtype=float)
    return target - design @ np.linalg.lstsq(design, target)[0]


def r_squared(predictors, target) -> float:
    return 1 - ols_residuals(add_intercept(predictors), target).var() / np.var(
        target.astype(float)
    )


def one_hot_policy_and_type(days: pd.DataFrame) -> pd.DataFrame:
    type_levels = [("property_type", name) for name in MAIN_PROPERTY_TYPES]
    levels = [("cancellation_policy", "strict"), *type_levels]
    return pd.DataFrame(
        {f"{name}_{level}": days[name] == level for name, level in levels}
    )


def expected_coefficient_rows(terms, design: np.ndarray, price: np.ndarray):
    dof = len(design) - len(terms)
    variance = np.square(ols_residuals(design, price)).sum() / dof
    std_errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * variance)
    for term, coef, std_error in zip(
        terms, np.linalg.lstsq(design, price)[0], std_errors
    ):
        p_value = round(two_sided_t_p_value(coef / std_error, dof), 6)
        yield term, len(design), coef, std_error, coef / std_error, p_value


def pooled_t_test(first: pd.Series, second: pd.Series) -> tuple:
    dof = len(first) + len(second) - 2
    mean_diff = first.mean() - second.mean()
    if first.nunique() == second.nunique() == 1:
        return mean_diff, None, dof, None
    pooled_var = (
        first.var() * (len(first) - 1) + second.var() * (len(second) - 1)
    ) / dof
    t_value = mean_diff / math.sqrt(pooled_var * (1 / len(first) + 1 / len(second)))
    return mean_diff, t_value, dof, two_sided_t_p_value(t_value, dof)


def split_by_superhost(df: pd.DataFrame, value_col: str = "price") -> list[pd.Series]:
    return [df[value_col][df["host_is_superhost"] == flag].dropna() for flag in "tf"]


def reference_kde(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    h = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
    kernels = (
        np.exp(-(((grid[:, None] - values) / h) ** 2) / 2) / h / math.sqrt(2 * math.pi)
    )
    return grid, kernels.mean(axis=1)


def dagostino_k_squared(skew: float, kurtosis: float, n: int) -> float:
    y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w2 = math.sqrt(2 * (beta - 1)) - 1
    z1 = math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(math.log(w2) / 2)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    sqrt_beta1 *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    z2 = 1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    return z1**2 + z2**2 * 9 * a / 2


def test_price_regression_coefficients_summary_and_diagnostics(spark, data_dir):
    days = filter_complete_rows(priced_days(data_dir), SIZE_COLUMNS).sort_values(
        ["listing_id", "date", "price"]
    )
    design = add_intercept(days[SIZE_COLUMNS])
    price = days["price"].to_numpy()
    n = len(days)
    residuals = ols_residuals(design, price)
    expected_r2 = r_squared(days[SIZE_COLUMNS], price)

    actual = collect_rows(price_models.price_regression(spark, data_dir))
    assert_same_rows(
        [row[:6] for row in actual],
        expected_coefficient_rows([*SIZE_COLUMNS, "const"], design, price),
    )
    for _, _, coef, std_error, _, _, ci_low, ci_high, r2 in actual:
        assert two_sided_t_p_value(
            (ci_high - coef) / std_error, n - 3
        ) == pytest.approx(0.05)
        assert (coef - ci_low, r2) == pytest.approx((ci_high - coef, expected_r2))

    f_value = expected_r2 / 2 / ((1 - expected_r2) / (n - 3))
    log_likelihood = -n / 2 * (math.log(2 * math.pi * residuals.var()) + 1)
    summary = (
        n,
        expected_r2,
        1 - (1 - expected_r2) * (n - 1) / (n - 3),
        f_value,
        round((1 + 2 * f_value / (n - 3)) ** (-(n - 3) / 2), 6),
        log_likelihood,
        6 - 2 * log_likelihood,
        3 * math.log(n) - 2 * log_likelihood,
        np.linalg.cond(design),
    )
    assert_same_rows(price_models.price_regression_fit(spark, data_dir), [summary])

    skew, kurtosis = (
        np.mean((residuals / residuals.std()) ** power) for power in (3, 4)
    )
    diagnostics = (
        n,
        skew,
        kurtosis,
        n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
        dagostino_k_squared(skew, kurtosis, n),
        np.square(np.diff(residuals)).sum() / np.square(residuals).sum(),
    )
    assert_same_rows(
        price_models.price_residual_diagnostics(spark, data_dir), [diagnostics]
    )


def test_price_regression_without_intercept(spark, small_dir):
    days = filter_complete_rows(priced_days(small_dir), ["accommodates"])
    design = pd.concat(
        [days["accommodates"], one_hot_policy_and_type(days)], axis=1
    ).astype(float)
    price = days["price"].to_numpy()
    uncentred_r2 = (
        1
        - np.square(ols_residuals(design.to_numpy(), price)).sum()
        / np.square(price).sum()
    )
    expected = [
        (*row, uncentred_r2)
        for row in expected_coefficient_rows(design.columns, design.values, price)
    ]
    assert_same_rows(
        price_models.price_regression_no_intercept(spark, small_dir), expected
    )


def test_price_regression_by_neighbourhood(spark, data_dir):
    def fit_ols(days):
        design = add_intercept(days[SIZE_COLUMNS])
        if np.linalg.matrix_rank(np.unique(design, axis=0)) < 3:
            return [None] * 4
        return [
            *np.linalg.lstsq(design, days["price"])[0],
            r_squared(days[SIZE_COLUMNS], days["price"]),
        ]

    groups = filter_complete_rows(priced_days(data_dir), SIZE_COLUMNS).groupby(
        "neighbourhood_cleansed"
    )
    expected = [
        (name, len(days), days["id"].nunique(), *fit_ols(days)) for name, days in groups
    ]
    actual = price_models.price_regression_by_neighbourhood(spark, data_dir)
    assert_same_rows(actual, expected, 1e-7)


def test_expected_listing_prices_match_fitted_values(spark, data_dir):
    days = filter_complete_rows(priced_days(data_dir), SIZE_COLUMNS)
    design = add_intercept(
        pd.get_dummies(days[[*SIZE_COLUMNS, *LISTING_CATEGORICAL_COLUMNS]])
    )
    days = days.assign(fitted=days["price"] - ols_residuals(design, days["price"]))
    expected = days.groupby("id").agg(
        n=("id", len), a=("price", "mean"), b=("fitted", "mean")
    )
    assert_same_rows(
        price_models.expected_listing_price(spark, data_dir), expected.itertuples()
    )


def test_backward_elimination_refits_every_sub_model(spark, data_dir):
    days = filter_complete_rows(priced_days(data_dir), SIZE_COLUMNS)
    remaining = pd.concat([days[SIZE_COLUMNS], one_hot_policy_and_type(days)], axis=1)
    price, n = days["price"], len(days)
    expected, removed = [], None
    for step in range(7):
        r2 = r_squared(remaining, price)
        n_predictors = remaining.shape[1]
        expected.append(
            (
                step,
                removed,
                n_predictors,
                r2,
                1 - (1 - r2) * (n - 1) / (n - n_predictors - 1),
            )
        )
        scores = {
            c: round(r_squared(remaining.drop(columns=c), price), 9)
            for c in remaining.columns[::-1]
        }
        removed = max(scores, key=scores.get)
        remaining = remaining.drop(columns=removed)
    assert_same_rows(price_models.price_backward_elimination(spark, data_dir), expected)


def test_collinear_pruning_drops_highest_vif_at_each_step(spark, data_dir):
    remaining = filter_complete_rows(priced_days(data_dir), STRONG_PREDICTORS)[
        list(STRONG_PREDICTORS)
    ]
    expected = []
    for step in (1, 2, 3):
        scores = {
            name: r_squared(remaining.drop(columns=name), remaining[name])
            for name in remaining.columns
        }
        removed = max(scores, key=scores.get)
        expected += [
            (step, name, r2, 1 / (1 - r2), name == removed)
            for name, r2 in scores.items()
        ]
        remaining = remaining.drop(columns=removed)
    assert_same_rows(
        price_models.collinear_predictor_pruning(spark, data_dir), expected
    )


def test_host_price_t_test_overall_and_by_segment(spark, data_dir):
    days = priced_days(data_dir)
    samples = split_by_superhost(days)
    overall = (
        *map(len, samples),
        *(s.mean() for s in samples),
        *pooled_t_test(*samples),
    )
    assert_same_rows(hosts.host_price_comparison(spark, data_dir), [overall], 1e-4)

    groups = days.groupby(["property_type", "year", "month"])
    segments = [(key, split_by_superhost(group)) for key, group in groups]
    expected = [
        (*key, *map(len, samples), *pooled_t_test(*samples))
        for key, samples in segments
        if min(map(len, samples)) >= 2
    ]
    actual = collect_rows(hosts.host_price_ttest_by_segment(spark, data_dir))
    assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    assert_same_rows(actual, expected, 1e-4)


def test_rating_t_test_uses_one_observation_per_listing(spark, awkward_dir):
    samples = split_by_superhost(
        duck(awkward_dir).sql(TYPED_LISTINGS).df(), "review_scores_rating"
    )
    expected = (
        *map(len, samples),
        *(s.mean() for s in samples),
        *pooled_t_test(*samples),
    )
    assert_same_rows(aggregates.rating_gap_test(spark, awkward_dir), [expected], 1e-7)


def test_overall_price_density_matches_reference_kde(spark, awkward_dir):
    grid, density = reference_kde(priced_days(awkward_dir)["price"].to_numpy())
    actual = aggregates.overall_price_density(spark, awkward_dir)
    assert_same_rows(actual, zip(range(200), grid, density))


def test_approximate_densities_are_within_one_percent(spark, data_dir):
    group_cols = ["property_type", "year", "month"]
    actual = (
        prices.approx_price_density(spark, data_dir)
        .toPandas()
        .sort_values("point")
        .groupby(group_cols)
    )
    groups = {
        k: d
        for k, d in priced_days(data_dir).groupby(group_cols)["price"]
        if d.nunique() > 1
    }
    assert set(actual.groups) == set(groups)
    for key, estimate in actual:
        grid, density = reference_kde(groups[key].to_numpy())
        assert estimate["x"].to_numpy() == pytest.approx(grid)
        assert np.abs(estimate["density"] - density).max() <= 0.01 * density.max()


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = priced_days(data_dir).groupby(["neighbourhood_cleansed", "room_type"])[
        "price"
    ]
    actual = collect_rows(prices.approx_price_quartiles(spark, data_dir))
    assert len(actual) == groups.ngroups
    for neighbourhood, room_type, n, min_price, *quartiles, max_price in actual:
        values = groups.get_group((neighbourhood, room_type))
        assert (n, min_price, max_price) == (len(values), values.min(), values.max())
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (probability + 0.01) * n + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * n - 1


def test_approximate_listing_counts_are_within_tolerance(spark, data_dir):
    days = priced_days(data_dir)[["date", "property_type", "id"]]
    periods = [
        days.assign(date=days["date"].dt.strftime(f))
        for f in ("%Y-%m-%d", "%Y-%m", "all")
    ]
    expected = (
        pd.concat(periods)
        .groupby(["date", "property_type"])["id"]
        .agg(["size", "nunique"])
    )
    actual = sorted(collect_rows(prices.approx_daily_listings(spark, data_dir)))
    assert [row[:3] for row in actual] == [
        (*key, size) for key, size in expected["size"].items()
    ]
    assert [row[3] for row in actual] == pytest.approx(
        list(expected["nunique"]), rel=0.04
    )


def test_approximate_cardinalities_are_within_tolerance(spark, data_dir):
    table_names = ("calendar", "listings", "messages")
    tables = {
        name: pd.read_parquet(f"{data_dir}/{name}.parquet") for name in table_names
    }
    actual = collect_rows(data_quality.approx_column_cardinality(spark, data_dir))
    assert len(actual) == sum(table.shape[1] for table in tables.values())
    for table, column, non_null_count, distinct_count in actual:
        assert non_null_count == tables[table][column].count()
        assert distinct_count == pytest.approx(
            tables[table][column].nunique(), rel=0.04
        )


@pytest.mark.parametrize(
    ("query", "index", "across", "value", "measure"),
    [
        (
            aggregates.price_by_policy,
            ["year", "month"],
            "cancellation_policy",
            "price",
            "mean",
        ),
        (
            aggregates.listings_by_policy,
            ["year", "month"],
            "cancellation_policy",
            "id",
            "nunique",
        ),
        (
            aggregates.price_by_host_type,
            ["year", "month"],
            "host_type",
            "price",
            "mean",
        ),
        (aggregates.price_by_property_type, ["date"], "property_type", "price", "mean"),
        (
            aggregates.listings_by_property_type,
            ["date"],
            "property_type",
            "id",
            "nunique",
        ),
        (aggregates.price_by_room_type, ["date"], "room_type", "price", "mean"),
    ],
)
def test_price_pivot_tables_match_pandas(
    spark, awkward_dir, query, index, across, value, measure
):
    expected = priced_days(awkward_dir).pivot_table(value, index, across, measure)
    actual = query(spark, awkward_dir).toPandas().drop(columns=index)
    assert all(
        name.startswith(level) for name, level in zip(actual, expected, strict=True)
    )
    np.testing.assert_allclose(actual.to_numpy(float), expected.to_numpy(float))
