"""Column naming and rounding for statistics in rental reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

P_VALUE_DECIMALS = 6
PRICE_STATISTICS = ("mean", "std", "min", "max")


def round_p_values(df: DataFrame) -> DataFrame:
    """Round p-value columns to the reporting precision."""
    p_value_cols = [name for name in df.columns if name.endswith(("p_value", "_p"))]
    return df.withColumns(
        {name: F.round(name, P_VALUE_DECIMALS) for name in p_value_cols}
    )


def rename_price_statistics(df: DataFrame) -> DataFrame:
    """Add a ``_price`` suffix to the ``mean``, ``std``, ``min`` and ``max`` columns."""
    return df.withColumnsRenamed({name: f"{name}_price" for name in PRICE_STATISTICS})
