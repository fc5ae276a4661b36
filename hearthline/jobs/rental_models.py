"""Jobs that fit and compare models on the raw rental tables and write the results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hearthline.concurrency import map_concurrently
from hearthline.operators.rows import union_with_source
from hearthline.rentals import hosts, popularity, price_models
from hearthline.rentals.market import Market, bookings
from hearthline.rentals.price_models import STANDARD_MODELS, PriceModel
from hearthline.rentals.quality import require_money
from hearthline.rentals.reporting import round_p_values
from hearthline.scratch import materialize, scratch_scope
from hearthline.sources.reports import ReportFolder

COMPARISON_METRICS = (
    "r_squared",
    "adj_r_squared",
    "skew",
    "kurtosis",
    "jarque_bera",
    "jarque_bera_p",
    "omnibus",
    "omnibus_p",
    "durbin_watson",
)


def compare_price_models(
    calendar: DataFrame,
    listings: DataFrame,
    output: str | None = None,
    models: Mapping[str, PriceModel] = STANDARD_MODELS,
    strict: bool = False,
) -> DataFrame:
    """Fit candidate price models and return each model's R-squared and residual diagnostics.

    All models share one scan of the calendar. Only ``n`` is reported for a fit that is
    rank-deficient, is perfect or has too few rows for diagnostics. The full ``coefficients``,
    ``fit_summaries`` and ``residual_diagnostics`` tables are written. With ``strict``, an
    unparseable money value fails the job.
    """
    spark = calendar.sparkSession
    if strict:
        map_concurrently(spark, require_money, [calendar, listings])
    predictors = [
        predictor for model in models.values() for predictor in model.predictors
    ]

    def evaluate_model(model: PriceModel) -> list[DataFrame]:
        fit = price_models.fit_price_model(weighted_days, *model).materialized()
        diagnostics = price_models.compute_residual_diagnostics(
            weighted_days, model.predictors, fit
        )
        return [fit.coefficients(), fit.summary(), diagnostics]

    with scratch_scope(spark):
        market = Market.from_raw(calendar, listings)
        weighted_days = materialize(price_models.get_weighted_days(market, predictors))
        dfs_by_table = zip(*map_concurrently(spark, evaluate_model, models.values()))
        tables = (
            round_p_values(union_with_source(dict(zip(models, dfs)), "model"))
            for dfs in dfs_by_table
        )
        table_names = ["coefficients", "fit_summaries", "residual_diagnostics"]
        stored = ReportFolder(spark, output).write_all(dict(zip(table_names, tables)))

    joined = stored["fit_summaries"].join(
        stored["residual_diagnostics"].drop("n"), "model"
    )
    has_diagnostics = col("durbin_watson").isNotNull()
    metrics = (
        when(has_diagnostics, col(name)).alias(name) for name in COMPARISON_METRICS
    )
    return joined.select("model", "n", *metrics)


def analyze_host_earnings(
    calendar: DataFrame, listings: DataFrame, output: str | None = None
) -> DataFrame:
    """Estimate each listing's annual earnings and return a t-test comparing the host types."""
    reports = ReportFolder(calendar.sparkSession, output)
    earnings = reports.write(
        "earnings", hosts.earnings(Market.from_raw(calendar, listings))
    )
    return reports.write("earnings_test", hosts.run_earnings_t_test(earnings))


def analyze_booking_drivers(
    calendar: DataFrame, listings: DataFrame, output: str | None = None
) -> DataFrame:
    """Compute the booked-ratio variance explained by each listing feature, alone and jointly."""
    comparison = popularity.compute_factor_r_squared(
        materialize(bookings(calendar, listings))
    )
    return ReportFolder(calendar.sparkSession, output).write(
        "factor_comparison", comparison
    )
