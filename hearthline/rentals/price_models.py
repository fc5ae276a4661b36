"""Regression models of nightly price. ``prices`` holds priced days, row-level or pre-aggregated."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hearthline.operators.columns import numeric_columns, require_columns
from hearthline.operators.indicators import Level, with_indicators
from hearthline.operators.rows import deduplicate_with_counts
from hearthline.operators.sizing import repartition_by_row_count
from hearthline.rentals.fields import (
    DAY_NUMERIC_COLUMNS,
    LISTING_CATEGORICAL_COLUMNS,
    MAIN_PROPERTY_TYPES,
    MONTH_COLUMNS,
    NEIGHBOURHOOD,
)
from hearthline.rentals.market import Market
from hearthline.rentals.prices import count_priced_listings
from hearthline.scratch import materialize
from hearthline.stats.correlation import strong_correlations
from hearthline.stats.effects import AdditiveModel
from hearthline.stats.moments import WEIGHT_COL
from hearthline.stats.regression import (
    INTERCEPT,
    LeastSquaresFit,
    filter_complete_rows,
    fit_least_squares,
)
from hearthline.stats.residuals import residual_diagnostics
from hearthline.stats.selection import backward_elimination

# A numeric column, or the indicator of one level of a categorical column.
Predictor = str | Level

SIZE_PREDICTORS = ("accommodates", "bedrooms")
POLICY_AND_TYPE_PREDICTORS = (
    Level("cancellation_policy", "strict"),
    *(Level("property_type", name) for name in MAIN_PROPERTY_TYPES),
)
# Columns that correlate strongly with price and with each other.
STRONG_PREDICTORS = (*SIZE_PREDICTORS, "beds", "weekly_price", "cleaning_fee")
DAY_SORT_COLUMNS = ("listing_id", "date", "price")


class PriceModel(NamedTuple):
    """Specification of a candidate regression model for nightly price."""

    predictors: Sequence[Predictor]
    intercept: bool = True


STANDARD_MODELS = {
    "size": PriceModel(SIZE_PREDICTORS),
    "initial": PriceModel(["accommodates", *POLICY_AND_TYPE_PREDICTORS]),
    "reduced": PriceModel(
        [
            "accommodates",
            *(
                p
                for p in POLICY_AND_TYPE_PREDICTORS
                if p.value not in ("House", "Townhouse")
            ),
        ]
    ),
    "origin": PriceModel(
        ["accommodates", *POLICY_AND_TYPE_PREDICTORS], intercept=False
    ),
}


def get_source_columns(predictors: Sequence[Predictor]) -> list[str]:
    """Return the distinct source columns of the predictors."""
    return list(
        dict.fromkeys(p.source if isinstance(p, Level) else p for p in predictors)
    )


def _with_predictors(
    prices: DataFrame, predictors: Sequence[Predictor]
) -> tuple[DataFrame, list[str]]:
    """Add indicator columns, and return the DataFrame and each predictor's column name."""
    levels = [predictor for predictor in predictors if isinstance(predictor, Level)]
    encoded_df = with_indicators(prices, levels)
    indicator_names = dict(zip(levels, encoded_df.columns[len(prices.columns) :]))
    return encoded_df, [
        indicator_names.get(predictor, predictor) for predictor in predictors
    ]


def fit_price_model(
    prices: DataFrame,
    predictors: Sequence[Predictor] = SIZE_PREDICTORS,
    intercept: bool = True,
) -> LeastSquaresFit:
    """Regress nightly price on the predictors, which default to listing size."""
    encoded_df, predictor_cols = _with_predictors(prices, predictors)
    return fit_least_squares(encoded_df, "price", predictor_cols, intercept)


def fit_price_model_without_intercept(prices: DataFrame) -> LeastSquaresFit:
    """Regress price on capacity, strict cancellation and main property types, with no intercept."""
    return fit_price_model(prices, *STANDARD_MODELS["origin"])


def eliminate_predictors(
    prices: DataFrame, predictors: Sequence[Predictor]
) -> DataFrame:
    """Run backward elimination on the price model, removing the least useful predictor first."""
    encoded_df, predictor_cols = _with_predictors(prices, predictors)
    return backward_elimination(encoded_df, "price", predictor_cols)


def aggregate_numeric_features(market: Market) -> DataFrame:
    """Pre-aggregate priced days per listing, with all their numeric features."""
    listing_cols = [
        name for name in numeric_columns(market.listings) if name not in ("id", "price")
    ]
    return market.folded_prices(*listing_cols, values=("price", *MONTH_COLUMNS))


def get_numeric_day_columns(prices: DataFrame) -> list[str]:
    """Return the ``DAY_NUMERIC_COLUMNS`` that are present in ``prices``."""
    return [name for name in DAY_NUMERIC_COLUMNS if name in prices.columns]


def find_strong_correlations(prices: DataFrame) -> DataFrame:
    """Find strongly correlated pairs of numeric columns, flagging those that include price."""
    pairs_df = strong_correlations(prices, get_numeric_day_columns(prices))
    return pairs_df.withColumn(
        "with_price", lit("price").isin(col("col_a"), col("col_b"))
    )


def fit_by_neighbourhood(market: Market) -> DataFrame:
    """Estimate the marginal price of an extra guest or bedroom in each neighbourhood."""
    prices = materialize(
        filter_complete_rows(
            market.folded_prices(NEIGHBOURHOOD, *SIZE_PREDICTORS), SIZE_PREDICTORS
        )
    )
    estimates_df = fit_least_squares(
        prices, "price", SIZE_PREDICTORS, by=[NEIGHBOURHOOD]
    ).estimates()
    return estimates_df.join(
        count_priced_listings(prices, [NEIGHBOURHOOD]), NEIGHBOURHOOD
    ).select(
        NEIGHBOURHOOD,
        "n",
        "listings",
        col("accommodates").alias("per_guest"),
        col("bedrooms").alias("per_bedroom"),
        col(INTERCEPT).alias("intercept"),
        "r_squared",
    )


def get_weighted_days(market: Market, predictors: Sequence[Predictor]) -> DataFrame:
    """Return deduplicated priced days, weighted by row count, with the predictors' source columns.

    Duplicate rows have equal residuals and are adjacent in :func:`compute_residual_diagnostics`.
    Collapsing them lets its sort partition a skewed listing that repeatedly resends the same days.
    """
    days_df = market.calendar_rows("date", "price")
    source_cols = get_source_columns(predictors)
    calendar_cols = [
        name for name in days_df.columns if name in (*DAY_SORT_COLUMNS, *source_cols)
    ]
    listing_cols = [name for name in source_cols if name not in (*calendar_cols, "id")]
    require_columns(market.listings, listing_cols, source="the listings")
    repartitioned_df = repartition_by_row_count(
        days_df.select(calendar_cols), DAY_SORT_COLUMNS, bound=market.calendar
    )
    return market.look_up(
        deduplicate_with_counts(repartitioned_df, WEIGHT_COL), *listing_cols
    )


def compute_residual_diagnostics(
    days_df: DataFrame, predictors: Sequence[Predictor], fit: LeastSquaresFit
) -> DataFrame:
    """Compute residual diagnostics for any fit on the output of :func:`get_weighted_days`.

    Residuals are ordered by listing, date and price.
    """
    encoded_df, predictor_cols = _with_predictors(days_df, predictors)
    sort_cols = list(dict.fromkeys([*DAY_SORT_COLUMNS, *predictor_cols]))
    return residual_diagnostics(
        filter_complete_rows(encoded_df, predictor_cols), fit.residual(), sort_cols
    )


def predict_listing_prices(market: Market) -> DataFrame:
    """Return each listing's mean price and the price predicted from its size and categories."""
    prices = materialize(
        market.folded_prices(*SIZE_PREDICTORS, *LISTING_CATEGORICAL_COLUMNS)
    )
    model = AdditiveModel(prices, "price", SIZE_PREDICTORS, LISTING_CATEGORICAL_COLUMNS)
    return model.with_fitted_values("expected_price").select(
        "id",
        col(WEIGHT_COL).alias("priced_days"),
        col("price").alias("mean_price"),
        "expected_price",
    )
