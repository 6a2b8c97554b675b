"""Growth alerts computed from the case report stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.functions.dates import DAYS_PER_WEEK
from panelspark.functions.numbers import non_negative
from panelspark.operators.series import rolling_sum
from panelspark.plans.facts import CASE_SERIES
from panelspark.plans.star import COUNTRY_DAY_KEYS
from panelspark.streaming.upserts import UpsertTable
from panelspark.streaming.views import BATCH_ID_COLUMN, StreamingView

MIN_PREVIOUS_CASES = 10

# Lookback window: an alert depends on its report date and this many preceding days.
_ALERT_SPAN_DAYS = 2 * DAYS_PER_WEEK - 1


class GrowthAlerts(StreamingView):
    """Flag report dates where the case total over seven calendar days is at least double that of the previous seven.

    A late report can trigger, change or clear alerts for the following 13 days, so those days are recomputed and
    upserted with an updated `is_alert` flag.
    """

    name = "growth_alerts"

    @property
    def _alerts(self) -> UpsertTable:
        return self._derived_table("alerts", "date_reported")

    def select(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(F.col("country_code").isNotNull())
        return valid_df.select(
            *COUNTRY_DAY_KEYS, non_negative("new_cases").alias("new_cases")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        reports_table = self._derived_table("reports", "date_reported")
        upserted_df = reports_table.upsert(
            batch_df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id)), batch_id
        )
        rolling_df = reports_table.read_near(
            upserted_df, "country_code", _ALERT_SPAN_DAYS
        ).select(
            *COUNTRY_DAY_KEYS,
            F.max(BATCH_ID_COLUMN)
            .over(CASE_SERIES.days(-_ALERT_SPAN_DAYS, 0))
            .alias(BATCH_ID_COLUMN),
            *alias_columns(
                weekly_cases=rolling_sum(
                    "new_cases", CASE_SERIES.days(1 - DAYS_PER_WEEK, 0)
                ),
                previous_weekly_cases=rolling_sum(
                    "new_cases", CASE_SERIES.days(-_ALERT_SPAN_DAYS, -DAYS_PER_WEEK)
                ),
            ),
        )
        prev_cases = F.col("previous_weekly_cases")
        has_doubled = (prev_cases >= MIN_PREVIOUS_CASES) & (
            F.col("weekly_cases") - prev_cases >= prev_cases
        )
        updates_df = rolling_df.filter(F.col(BATCH_ID_COLUMN) == batch_id).withColumn(
            "is_alert", has_doubled
        )
        self._alerts.upsert(updates_df, batch_id, is_dealt=True)

    def result(self) -> DataFrame:
        return self._alerts.read().filter("is_alert").drop(BATCH_ID_COLUMN, "is_alert")
