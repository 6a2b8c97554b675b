"""Tests that approximate reports stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.jobs.dashboard import approx_rate_quantiles
from panelspark.jobs.vaccination import approx_reporting_locations
from panelspark.plans.facts import TOTAL_DOSES
from panelspark.plans.places import approx_count_reporting_places
from tests.comparison import run_query, collect_sorted_tuples
from tests.feeds import day

EXACT_PLACE_COUNTS_SQL = """
SELECT reporting_country, month_start, count(DISTINCT location_key) AS places
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM vaccinations)
WHERE reporting_country IS NOT NULL AND cumulative_vaccine_doses_administered IS NOT NULL
GROUP BY CUBE (reporting_country, month_start)
HAVING places > 0
"""


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir", "empty_dir"])
def test_approx_location_counts_are_within_five_percent_at_every_cube_level(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    exact_counts = {
        tuple(row.values())[:2]: row["places"]
        for row in run_query(data_dir, EXACT_PLACE_COUNTS_SQL).to_pylist()
    }

    approx_counts = {
        row[:2]: row.places
        for row in approx_reporting_locations(spark, data_dir).collect()
    }

    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_locations_are_counted_once_across_months_at_high_cardinality(spark):
    columns = alias_columns(
        location_key=(F.col("id") % 200_000).cast("string"),
        date=F.when(F.col("id") < 200_000, day(1)).otherwise(day(40)),
        reporting_country=F.lit("US"),
    )
    reports_df = spark.range(400_000).select(*columns, F.lit(1).alias(TOTAL_DOSES))

    assert [
        count
        for *_, count in collect_sorted_tuples(
            approx_count_reporting_places(reports_df)
        )
    ] == pytest.approx([200_000] * 6, rel=0.02)
