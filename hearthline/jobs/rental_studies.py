"""Jobs for the three rental studies. Each reads the raw files and writes result tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from hearthline.concurrency import computed_once, map_concurrently
from hearthline.jobs.rental_inputs import RentalInputs
from hearthline.operators.columns import require_columns
from hearthline.operators.indicators import (
    collect_levels,
    describe_levels,
    with_indicators,
)
from hearthline.operators.rows import recode_values
from hearthline.operators.sizing import repartition_by_row_count
from hearthline.rentals import hosts, popularity, price_models, prices
from hearthline.rentals.fields import (
    DAY_CATEGORICAL_COLUMNS,
    FLAG_LABELS,
    LISTING_CATEGORICAL_COLUMNS,
)
from hearthline.rentals.hosts import HOST_FLAG
from hearthline.rentals.market import Market, bookings
from hearthline.rentals.reporting import round_p_values
from hearthline.scratch import materialize
from hearthline.sources.reports import ReportFolder
from hearthline.stats.correlation import correlation
from hearthline.stats.moments import WEIGHT_COL, weighted_count, mean_of, value_counts
from hearthline.stats.regression import LeastSquaresFit

# The studies need these columns, so they are never pruned, even if sparse or constant.
ANALYSIS_COLUMNS = (
    *LISTING_CATEGORICAL_COLUMNS,
    *price_models.SIZE_PREDICTORS,
    "review_scores_rating",
)
FULL_REPORT_NEIGHBOURHOODS = 21


class Study:
    """Cleaned inputs and materialized intermediate tables shared by the result tables.

    Each is computed lazily on first use and then reused.
    """

    def __init__(
        self,
        inputs: RentalInputs,
        reports: ReportFolder,
        predictors: Sequence[str] = price_models.SIZE_PREDICTORS,
        neighbourhoods: int = 10,
    ):
        self.inputs = inputs
        self.reports = reports
        self.predictors = predictors
        self.neighbourhoods = neighbourhoods

    @classmethod
    def of_files(
        cls,
        spark: SparkSession,
        calendar_csv: str,
        listings_csv: str,
        output: str,
        **options,
    ) -> Study:
        """Create a study from the calendar and listings CSV files."""
        inputs = RentalInputs.read(spark, calendar_csv, listings_csv)
        return cls(inputs, ReportFolder(spark, output), **options)

    def write(self, builders: TableBuilders) -> dict[str, DataFrame]:
        """Build and write the result tables concurrently, and return the written tables by name."""

        def write_table(name: str) -> DataFrame:
            return self.reports.write(name, builders[name](self))

        return dict(
            zip(builders, map_concurrently(self.reports.spark, write_table, builders))
        )

    @computed_once
    def market(self) -> Market:
        """The cleaned calendar and listings."""
        return self.inputs.cleaned(keep=ANALYSIS_COLUMNS)

    @property
    def monthly(self) -> Market:
        """The cleaned listings, with the calendar aggregated by listing, month and state."""
        return Market(self.inputs.monthly, self.market.listings)

    @computed_once
    def folded(self) -> DataFrame:
        """Priced days aggregated by listing, month and state, joined to all listing columns."""
        priced_df = self.monthly.calendar_rows("date", "price")
        return materialize(
            self.monthly.attach(priced_df, *self.market.listings.drop("id").columns)
        )

    @computed_once
    def priced_days(self) -> DataFrame:
        """Priced days joined to listings, for results that need individual dates or prices.

        This is the only join at daily granularity.
        """
        return materialize(
            self.market.priced_days(HOST_FLAG, "property_type", "room_type")
        )

    @computed_once
    def host_price_counts(self) -> DataFrame:
        """The frequency of each price by host type."""
        return materialize(value_counts(self.priced_days, "price", [HOST_FLAG]))

    @computed_once
    def bookings(self) -> DataFrame:
        """Every raw listing with its booked ratio. Also writes the ``bookings`` table."""
        return self.reports.write(
            "bookings", bookings(self.inputs.monthly, self.inputs.listings)
        )

    @computed_once
    def chosen_fit(self) -> LeastSquaresFit:
        """Regression of price on the study's predictors. Also writes the ``indicators`` table."""
        labelled_df = recode_values(self.folded, FLAG_LABELS)
        levels_df = self.reports.write(
            "indicators",
            describe_levels(labelled_df, DAY_CATEGORICAL_COLUMNS, WEIGHT_COL),
        )
        encoded_df = with_indicators(
            labelled_df, collect_levels(levels_df), drop=DAY_CATEGORICAL_COLUMNS
        )
        require_columns(encoded_df, self.predictors, source="the table of priced days")
        return price_models.fit_price_model(encoded_df, self.predictors).materialized()

    @computed_once
    def origin_fit(self) -> LeastSquaresFit:
        """No-intercept regression of price on capacity, strict cancellation and the main types."""
        return price_models.fit_price_model_without_intercept(
            self.folded
        ).materialized()


# Maps each output table name to the function that builds it.
TableBuilders = Mapping[str, Callable[[Study], DataFrame]]

INPUT_TABLES: TableBuilders = {"missing_values": lambda s: s.inputs.missing_values()}

PRICE_TABLES: TableBuilders = {
    "strong_correlations": lambda s: price_models.find_strong_correlations(s.folded),
    "monthly_price_by_property_type": lambda s: prices.compute_monthly_prices(
        s.folded, "property_type"
    ),
    "monthly_price_by_room_type": lambda s: prices.compute_monthly_prices(
        s.folded, "room_type"
    ),
    "monthly_price_by_policy": lambda s: prices.compute_monthly_prices(
        s.folded, "cancellation_policy"
    ),
    "property_type_shares": lambda s: prices.property_type_shares(s.folded),
    "capacity_profile": lambda s: prices.capacity_profile(s.folded),
    "policy_profile": lambda s: prices.policy_profile(s.folded),
    "review_scores": lambda s: prices.count_priced_listings(
        s.folded, ["review_scores_rating"]
    ),
}

REGRESSION_TABLES: TableBuilders = {
    "coefficients": lambda s: round_p_values(s.chosen_fit.coefficients()),
    "fit_summary": lambda s: round_p_values(s.chosen_fit.summary()),
}

HOST_TABLES: TableBuilders = {
    "host_price_summaries": lambda s: hosts.summarize_prices_by_host_type(
        s.host_price_counts
    ),
    "host_price_densities": lambda s: hosts.estimate_price_densities(
        s.host_price_counts
    ),
    "monthly_booked_by_host_type": lambda s: hosts.compute_booked_percentages(
        s.monthly
    ),
    "host_type_shares": lambda s: hosts.host_type_shares(s.folded),
    "monthly_price_by_host_type": lambda s: hosts.monthly_host_prices(s.folded),
    "monthly_price_by_property_and_host": lambda s: hosts.pivot_prices_by_property_and_host(
        s.folded
    ),
    "host_price_test": lambda s: hosts.run_price_t_test(s.folded),
}

RANKING_TABLES: TableBuilders = {
    "rankings": lambda s: popularity.rankings(s.bookings),
    "neighbourhood_count": lambda s: popularity.neighbourhood_count(s.bookings),
    "top_neighbourhoods": lambda s: popularity.top_neighbourhoods(
        s.bookings, s.neighbourhoods
    ),
}

# Additional tables that only the full report includes.
REPORT_TABLES: TableBuilders = {
    "joined_missing_values": lambda s: s.inputs.joined_missing_values(),
    "origin_coefficients": lambda s: round_p_values(s.origin_fit.coefficients()),
    "origin_fit_summary": lambda s: round_p_values(s.origin_fit.summary()),
    "ratio_by_property_type": lambda s: popularity.rank_property_types(s.bookings),
    "ratio_by_room_type": lambda s: popularity.rank_room_types(s.bookings),
    "ratio_by_response_rate": lambda s: popularity.mean_ratio_by_response_rate(
        s.bookings
    ),
    "ratio_by_capacity": lambda s: popularity.mean_ratio_by_capacity(s.bookings),
    "ratio_by_policy": lambda s: popularity.compute_mean_ratios(
        s.bookings, "cancellation_policy"
    ),
    "minimum_stay_points": lambda s: popularity.minimum_stay_points(s.bookings),
    "minimum_stay_profile": lambda s: popularity.minimum_stay_profile(s.bookings),
    "daily_property_types": lambda s: prices.profile_daily_prices_by_property_type(
        repartition_by_row_count(s.priced_days, ["listing_id", "date"])
    ),
    "daily_price_by_room_type": lambda s: prices.pivot_daily_prices_by_room_type(
        s.priced_days
    ),
}


def headline(study: Study) -> DataFrame:
    """Return a single row with the key metrics of all three studies."""
    priced_df = study.folded
    monthly_df = study.inputs.monthly
    metric_dfs = [
        study.inputs.listings.agg(count("*").alias("listings")),
        monthly_df.agg(weighted_count(monthly_df).alias("listing_days")),
        priced_df.agg(
            weighted_count(priced_df).alias("priced_days"),
            count_distinct("listing_id").alias("priced_listings"),
            mean_of(priced_df, "price").alias("mean_price"),
        ),
        correlation(priced_df, "price", "accommodates").toDF("capacity_r"),
        hosts.run_price_t_test(priced_df).select(
            col("mean_gap").alias("superhost_gap")
        ),
        study.bookings.agg(avg("booked_ratio").alias("mean_booked_ratio")),
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


FULL_REPORT: TableBuilders = {
    "headline": headline,
    **INPUT_TABLES,
    **REPORT_TABLES,
    **HOST_TABLES,
    **PRICE_TABLES,
    **RANKING_TABLES,
}


def run_price_study(
    spark: SparkSession,
    calendar_csv: str,
    listings_csv: str,
    output: str,
    predictors: Sequence[str] = price_models.SIZE_PREDICTORS,
) -> DataFrame:
    """Analyse what drives the nightly price, and return the regression coefficients.

    ``predictors`` are numeric columns or one-hot indicators of categorical columns, such as
    ``property_type_House``. The ``indicators`` table lists the available indicators.
    """
    study = Study.of_files(
        spark, calendar_csv, listings_csv, output, predictors=predictors
    )
    return study.write({**INPUT_TABLES, **REGRESSION_TABLES, **PRICE_TABLES})[
        "coefficients"
    ]


def run_superhost_study(
    spark: SparkSession, calendar_csv: str, listings_csv: str, output: str
) -> DataFrame:
    """Compare superhosts with regular hosts, and return the t-test of their price difference."""
    study = Study.of_files(spark, calendar_csv, listings_csv, output)
    return study.write({**INPUT_TABLES, **HOST_TABLES})["host_price_test"]


def run_popularity_study(
    spark: SparkSession,
    calendar_csv: str,
    listings_csv: str,
    output: str,
    neighbourhoods: int = 10,
) -> DataFrame:
    """Analyse which listings are booked most, and return the rankings of their features."""
    study = Study.of_files(
        spark, calendar_csv, listings_csv, output, neighbourhoods=neighbourhoods
    )
    return study.write({**INPUT_TABLES, **RANKING_TABLES})["rankings"]


def run_full_report(
    spark: SparkSession, calendar_csv: str, listings_csv: str, output: str
) -> DataFrame:
    """Run all three studies, cleaning the inputs only once, and return the key metrics."""
    study = Study.of_files(
        spark,
        calendar_csv,
        listings_csv,
        output,
        neighbourhoods=FULL_REPORT_NEIGHBOURHOODS,
    )
    return study.write(FULL_REPORT)["headline"]
