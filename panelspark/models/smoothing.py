"""Recursive smoothing that window functions cannot express. Each series is processed with NumPy in a single task."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.operators.series import TimeSeriesSpec
from panelspark.plans.facts import (
    CASE_SERIES,
    PLACE_SERIES,
    TOTAL_DOSES,
    partition_daily_cases_by_code,
)


def smooth_cases(cases: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Exponentially smooth new cases per country. Invalid reports carry the smoothed value forward without decay."""

    def smooth(values: np.ndarray) -> np.ndarray:
        return (
            pd.Series(values, dtype=float)
            .ewm(alpha=alpha, adjust=False, ignore_na=True)
            .mean()
            .to_numpy()
        )

    daily_cases = partition_daily_cases_by_code(cases).select(
        "country_code", "date_reported", "new_cases"
    )
    return _transform_series(
        daily_cases, CASE_SERIES, "new_cases", smooth, "smoothed_cases"
    ).drop("new_cases")


def enforce_monotonic_doses(vaccinations: DataFrame) -> DataFrame:
    """Return each location's `reported` cumulative doses and their non-decreasing least-squares fit, `repaired`."""
    reported_doses = vaccinations.select(
        "location_key", "date", F.col(TOTAL_DOSES).alias("reported")
    ).dropna()
    return _transform_series(
        PLACE_SERIES.gather(reported_doses),
        PLACE_SERIES,
        "reported",
        never_falling,
        "repaired",
    )


def never_falling(values: np.ndarray) -> np.ndarray:
    """Fit an isotonic (non-decreasing) regression to integers using the pool adjacent violators algorithm."""
    if (values[:-1] <= values[1:]).all():
        return values.astype(float)
    sums: list[int] = []
    lengths: list[int] = []
    for value in values.tolist():
        block_sum, length = value, 1
        while sums and sums[-1] * length > block_sum * lengths[-1]:
            block_sum, length = block_sum + sums.pop(), length + lengths.pop()
        sums.append(block_sum)
        lengths.append(length)
    return np.repeat(
        [block_sum / length for block_sum, length in zip(sums, lengths)], lengths
    )


def _transform_series(
    df: DataFrame,
    spec: TimeSeriesSpec,
    input_col: str,
    transform: Callable[[np.ndarray], np.ndarray],
    output_col: str,
) -> DataFrame:
    """Apply `transform` to each series in date order and add the result as `output_col` (double). NaN represents null."""
    date_col = spec.date

    def transform_group(group: pa.Table) -> pa.Table:
        ordered = group.sort_by(date_col)
        return ordered.append_column(
            output_col,
            pa.array(transform(ordered[input_col].to_numpy()), from_pandas=True),
        )

    return df.groupBy(*spec.keys).applyInArrow(
        transform_group, StructType(list(df.schema)).add(output_col, "double")
    )
