"""Test the model studies against reference computations and calendar loads on synthetic files."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from hearthline.jobs.calendar_intake import load_calendar_uploads
from hearthline.jobs.rental_models import compare_price_models
from hearthline.operators.indicators import Level
from hearthline.plans import hosts, popularity, popularity_sql, price_models
from hearthline.rentals.price_models import STANDARD_MODELS, PriceModel
from hearthline.sources.datasets import load_tables
from hearthline.sources.tables import create_local_dataframe
from tests.support import (
    assert_same_rows,
    duck,
    priced_days,
    collect_rows,
    two_sided_t_p_value,
)


def ols_residuals(design: pd.DataFrame, target: pd.Series) -> np.ndarray:
    matrix = design.to_numpy(float)
    return target.to_numpy() - matrix @ np.linalg.lstsq(matrix, target)[0]


def load_listings_with_ratios(data_dir: str) -> pd.DataFrame:
    ratios_sql = f"SELECT id, booked_ratio, price AS usual_price FROM ({popularity_sql.BOOKED_RATIO})"
    return (
        duck(data_dir)
        .sql(f"FROM listings JOIN ({ratios_sql}) USING (id)")
        .df()
        .set_index("id")
    )


def test_model_comparison_reports_fit_and_diagnostics_per_model(
    spark, awkward_dir, tmp_path
):
    seasonal = PriceModel(["month", "cleaning_fee", Level("room_type", "Private room")])
    models = {**STANDARD_MODELS, "seasonal": seasonal}
    tables = load_tables(spark, awkward_dir, "calendar", "listings")
    collinear = {"collinear": PriceModel(["id", "listing_id"])}
    actual = compare_price_models(
        **tables, output=str(tmp_path), models=models | collinear
    )
    actual = actual.toPandas().set_index("model")

    days = priced_days(awkward_dir).sort_values(["listing_id", "date", "price"])
    for name, (predictors, intercept) in models.items():
        features = [
            days[p.source] == p.value if isinstance(p, Level) else days[p]
            for p in predictors
        ]
        design = pd.concat(features, axis=1).astype(float).assign(one=float(intercept))
        is_complete = np.isfinite(design).all(axis=1)
        price = days["price"][is_complete]
        n = is_complete.sum()
        residuals = ols_residuals(design[is_complete], price)
        r2 = 1 - (residuals**2).sum() / ((price - intercept * price.mean()) ** 2).sum()
        z_scores = (residuals - residuals.mean()) / residuals.std()
        skew = (z_scores**3).mean()
        kurtosis = (z_scores**4).mean()
        jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
        expected = {
            "n": n,
            "r_squared": r2,
            "adj_r_squared": 1
            - (1 - r2) * (n - intercept) / (n - len(features) - intercept),
            "skew": skew,
            "kurtosis": kurtosis,
            "jarque_bera": jarque_bera,
            "jarque_bera_p": round(math.exp(-jarque_bera / 2), 6),
            "omnibus_p": round(math.exp(-actual["omnibus"][name] / 2), 6),
            "durbin_watson": (np.diff(residuals) ** 2).sum() / (residuals**2).sum(),
        }
        assert dict(actual.loc[name, list(expected)]) == pytest.approx(
            expected, rel=1e-7
        ), name

    assert actual.loc["collinear"].dropna().to_dict() == {"n": len(days)}
    assert (
        spark.read.parquet(f"{tmp_path}/coefficients").count() == 3 + 7 + 5 + 6 + 4 + 3
    )
    with pytest.raises(ValueError, match="bad value"):
        compare_price_models(**tables, strict=True)


def test_booking_drivers_report_r_squared_per_factor(spark, small_dir):
    numeric_cols = ["accommodates", "minimum_nights"]
    factors = {
        "property_type",
        "room_type",
        "neighbourhood_cleansed",
        "cancellation_policy",
    }
    factors |= set(numeric_cols)
    listings = load_listings_with_ratios(small_dir).dropna(
        subset=["booked_ratio", *numeric_cols]
    )

    def r_squared(predictors) -> float:
        design = pd.get_dummies(listings[sorted(predictors)]).assign(one=1)
        return 1 - ols_residuals(design, listings["booked_ratio"]).var() / np.var(
            listings["booked_ratio"]
        )

    actual = collect_rows(popularity.booking_drivers_study(spark, small_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (factor, len(listings)) for factor in factors
    )
    for factor, _, *r2_values in actual:
        expected = [
            r_squared({factor}),
            r_squared(factors - {factor}),
            r_squared(factors),
        ]
        assert r2_values == pytest.approx(expected, abs=1e-9)


def test_host_earnings_t_test(spark, small_dir, tmp_path):
    listings = load_listings_with_ratios(small_dir)
    mean_price = priced_days(small_dir).groupby("id")["price"].mean()
    earnings = (
        365
        * listings["booked_ratio"]
        * mean_price.combine_first(listings["usual_price"])
    )
    a, b = (earnings[listings["host_is_superhost"] == flag].dropna() for flag in "tf")
    dof = len(a) + len(b) - 2
    mean_diff = a.mean() - b.mean()
    pooled_var = (len(a) * np.var(a) + len(b) * np.var(b)) / dof
    t_value = mean_diff / math.sqrt(pooled_var * (1 / len(a) + 1 / len(b)))
    p_value = round(two_sided_t_p_value(t_value, dof), 6)

    actual = hosts.host_earnings_study(spark, small_dir, str(tmp_path))
    assert_same_rows(
        actual, [(len(a), len(b), a.mean(), b.mean(), mean_diff, t_value, dof, p_value)]
    )
    assert spark.read.parquet(f"{tmp_path}/earnings").count() == len(listings)


def test_studies_return_null_statistics_for_empty_tables(spark, empty_dir):
    assert collect_rows(hosts.host_earnings_study(spark, empty_dir)) == [
        (0, 0, *[None] * 6)
    ]
    factors = collect_rows(popularity.booking_drivers_study(spark, empty_dir))
    assert [row[1:] for row in factors] == [(0, None, None, None)] * 6
    models = collect_rows(price_models.price_model_comparison(spark, empty_dir))
    assert [row[1:] for row in models] == [(0, *[None] * 9)] * 4


def test_calendar_upload_is_fully_loaded_or_rejected_with_first_error(spark, tmp_path):
    valid_line = '1,2024-02-29,f,"$1,250.50"'
    expected_by_body = {
        f'\nh\r\n{valid_line}\n\r\n{valid_line}\r\n"NA",,t\n007': (
            4,
            None,
            None,
            4,
            2,
            2501.0,
        ),
        "h\n2,2024-03-01,f,N/A": (1, None, None, 1, 1, None),
        f"h\n{valid_line}\nx,y,t,z,\n-1": (3, "too_long", 2, 0, 0, None),
        f"h\n{'9' * 19},y,t,z": (1, "bad_id", 1, 0, 0, None),
        f"h\n{valid_line}\n{valid_line}\n1,2023-02-29,t,z": (
            3,
            "bad_date",
            3,
            0,
            0,
            None,
        ),
        "h\n1,,t,5.\nx": (2, "bad_price", 1, 0, 0, None),
        "h": (0, None, None, 0, 0, None),
        None: (0, None, None, 0, 0, None),
    }
    rows = [(i, "calendar", body) for i, body in enumerate(expected_by_body)] + [
        (9, "Calendar", "h\n1")
    ]
    uploads = create_local_dataframe(
        spark, rows, "upload_id bigint, dataset string, body string"
    )
    report = load_calendar_uploads(uploads, str(tmp_path))
    assert_same_rows(
        report, [(i, *outcome) for i, outcome in enumerate(expected_by_body.values())]
    )

    with pytest.raises(ValueError, match="upload 3 is refused: bad_id in record 1"):
        load_calendar_uploads(
            uploads.where("upload_id IN (1, 3)"), str(tmp_path), strict=True
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/uploaded_calendar"),
        [
            *[(0, 1, date(2024, 2, 29), "f", 1250.5)] * 2,
            (0, None, None, "t", None),
            (0, 7, None, None, None),
            (1, 2, date(2024, 3, 1), "f", None),
        ],
    )
