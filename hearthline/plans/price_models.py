"""Nightly price correlations and regressions, with all priced days weighted equally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthline.jobs.rental_models import compare_price_models
from hearthline.rentals import price_models as models
from hearthline.rentals.market import Market
from hearthline.rentals.price_models import (
    POLICY_AND_TYPE_PREDICTORS,
    SIZE_PREDICTORS,
    STRONG_PREDICTORS,
)
from hearthline.rentals.reporting import round_p_values
from hearthline.sources.datasets import load_tables
from hearthline.stats import correlation
from hearthline.stats.selection import prune_collinear


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns using pairwise-complete rows."""
    aggregated_df = models.aggregate_numeric_features(Market.load(spark, data_dir))
    return correlation.correlation_matrix(
        aggregated_df, models.get_numeric_day_columns(aggregated_df)
    )


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric column pairs with correlation above 0.6, flagging those that include price."""
    return models.find_strong_correlations(
        models.aggregate_numeric_features(Market.load(spark, data_dir))
    )


def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on capacity and bedrooms; return coefficients, p-values and 95% CIs."""
    fit = models.fit_price_model(
        Market.load(spark, data_dir).folded_prices(*SIZE_PREDICTORS)
    )
    return round_p_values(fit.coefficients())


def price_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goodness-of-fit statistics for the regression of price on capacity and bedrooms."""
    fit = models.fit_price_model(
        Market.load(spark, data_dir).folded_prices(*SIZE_PREDICTORS)
    )
    return round_p_values(fit.summary())


def price_regression_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on capacity, strict cancellation and main property types, with no intercept."""
    source_columns = models.get_source_columns(
        ["accommodates", *POLICY_AND_TYPE_PREDICTORS]
    )
    fit = models.fit_price_model_without_intercept(
        Market.load(spark, data_dir).folded_prices(*source_columns)
    )
    return round_p_values(fit.coefficients()).drop("ci_low", "ci_high")


def price_residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the residuals of price on capacity and bedrooms for normality and autocorrelation."""
    market = Market.load(spark, data_dir)
    fit = models.fit_price_model(market.folded_prices(*SIZE_PREDICTORS))
    diagnostics_df = models.compute_residual_diagnostics(
        models.get_weighted_days(market, SIZE_PREDICTORS), SIZE_PREDICTORS, fit
    )
    return diagnostics_df.drop("jarque_bera_p", "omnibus_p")


def price_model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the four standard price models on explained variance and residual diagnostics."""
    return compare_price_models(
        **load_tables(spark, data_dir, "calendar", "listings"), output=output
    )


def price_regression_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal price of an additional guest or bedroom in each neighbourhood."""
    return models.fit_by_neighbourhood(Market.load(spark, data_dir))


def expected_listing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's actual price and the price predicted from its size and categories."""
    return models.predict_listing_prices(Market.load(spark, data_dir))


def price_backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return explained variance per backward elimination step of the size/policy/type model."""
    predictors = [*SIZE_PREDICTORS, *POLICY_AND_TYPE_PREDICTORS]
    aggregated_df = Market.load(spark, data_dir).folded_prices(
        *models.get_source_columns(predictors)
    )
    return models.eliminate_predictors(aggregated_df, predictors)


def collinear_predictor_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure multicollinearity among strong price predictors, pruning the most collinear first."""
    aggregated_df = Market.load(spark, data_dir).folded_prices(*STRONG_PREDICTORS)
    return prune_collinear(aggregated_df, STRONG_PREDICTORS)
