"""Helpers for comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.functions.scalars import ColumnFunction
from hearthline.plans.shared_sql import WITH_PRICED
from hearthline.sources.tables import create_local_dataframe


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@cache
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


@cache
def priced_days(data_dir: str) -> pd.DataFrame:
    """Compute the priced days and their listing columns in DuckDB, independently of Spark."""
    columns = "* EXCLUDE (summary, space, description, neighborhood_overview, notes, host_about)"
    return duck(data_dir).sql(f"{WITH_PRICED} SELECT {columns} FROM priced").df()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def apply(
    spark: SparkSession, function: ColumnFunction, values: Iterable, data_type="string"
) -> list:
    """Apply a column function to each value and return the results."""
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in collect_rows(df.select(function(col("value"))))]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def assert_same_rows(
    actual: DataFrame | list, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that rows match, ignoring order and comparing floats with a relative tolerance."""
    actual_rows = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    native_rows = (
        tuple(v.item() if isinstance(v, np.generic) else v for v in row)
        for row in expected
    )
    expected_rows = sorted(native_rows, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(
                a, b, rel_tol=tolerance, abs_tol=tolerance / 100
            )
        return a == b

    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(map(values_match, a, b)), f"{a} instead of {b}"


def assert_matches_sql(
    result: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that the result has the same column names and rows as a DuckDB reference query."""
    expected = duck(data_dir).sql(statement).to_arrow_table()
    assert result.schema.names == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def roc_auc(labels: Iterable, scores: Iterable) -> float:
    """Compute ROC AUC: the probability that a positive outranks a negative, with ties as 0.5."""
    is_positive = np.array(list(labels)) > 0
    ranks = pd.Series(list(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def two_sided_t_p_value(t_value: float, dof: int) -> float:
    """Compute the two-sided Student's t p-value by numerical integration.

    Uses the substitution ``angle = atan(t / sqrt(dof))``, where ``dof`` is the degrees of freedom.
    """
    angles = np.linspace(0, math.atan(abs(t_value) / math.sqrt(dof)), 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return max(
        1 - 2 * scale * float(np.trapezoid(np.cos(angles) ** (dof - 1), angles)), 0.0
    )
