"""Streaming views built on vaccination reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.functions.dates import week_start
from panelspark.functions.numbers import (
    HUNDRED,
    non_negative,
    null_if_non_positive,
    safe_divide,
)
from panelspark.functions.places import is_country
from panelspark.plans.facts import (
    FEED_CODE,
    NEW_DOSES,
    TOTAL_DOSES,
    filter_known_countries,
    join_country_dimensions,
)
from panelspark.sources.target import Target
from panelspark.streaming.upserts import UpsertTable
from panelspark.streaming.views import BATCH_ID_COLUMN, DEFAULT_PERIOD, StreamingView


class WeeklyDoses(StreamingView):
    """Aggregate total doses and doses per hundred people by known country and week (Monday to Sunday)."""

    name = "weekly_doses"

    def __init__(
        self,
        target: Target,
        location: DataFrame,
        population: DataFrame,
        period: str = DEFAULT_PERIOD,
    ):
        super().__init__(target, period)
        self._location = location
        self._population = population

    @property
    def _weeks(self) -> UpsertTable:
        return self._derived_table("weeks", "week_start")

    def select(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            is_country("location_key") & (F.col(NEW_DOSES) >= 0)
        )
        week_start_column = week_start("date").alias("week_start")
        return valid_df.select(
            F.col("location_key").alias(FEED_CODE), "date", NEW_DOSES, week_start_column
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        week_keys = [FEED_CODE, "week_start"]
        daily_table = self._table("days", "week_start", DataFrame.distinct, week_keys)
        upserted_df = daily_table.upsert(batch_df, batch_id)
        totals_df = (
            daily_table.read_near(upserted_df, FEED_CODE)
            .groupBy(*week_keys)
            .agg(
                *alias_columns(days=F.count("*").cast("int"), doses=F.sum(NEW_DOSES)),
                F.lit(batch_id).alias(BATCH_ID_COLUMN),
            )
        )
        updates_df = totals_df.join(upserted_df, week_keys, "left_semi")
        weekly_df = filter_known_countries(
            join_country_dimensions(
                updates_df, self._location, self._population, "week_start"
            )
        )
        rate = safe_divide("doses", null_if_non_positive("population"), HUNDRED).alias(
            "doses_per_hundred"
        )
        self._weeks.upsert(
            weekly_df.select(
                "country_code", "week_start", "days", "doses", rate, BATCH_ID_COLUMN
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._weeks.read().drop(BATCH_ID_COLUMN)


class CasesWithDoses(StreamingView):
    """Combine cases, deaths and total doses for each alpha-2 code and date present in either feed.

    A stream-stream outer join would stop waiting for a match once the watermark passed. Instead, each side is
    upserted as a partial row and merged with the other side whenever it arrives.
    """

    name = "cases_with_doses"

    @staticmethod
    def half_rows(cases_df: DataFrame, vaccinations_df: DataFrame) -> DataFrame:
        """Union both feeds into one stream of partial rows in the output schema, each filling its own feed's columns."""
        case_rows_df = cases_df.select(
            "country_code",
            *alias_columns(
                date="date_reported",
                has_cases=F.lit(True),
                has_vaccinations=F.lit(False),
            ),
            *alias_columns(
                new_cases=non_negative("new_cases"),
                new_deaths=non_negative("new_deaths"),
            ),
        )
        flags = alias_columns(has_cases=F.lit(False), has_vaccinations=F.lit(True))
        dose_rows_df = vaccinations_df.select(
            F.col("location_key").alias("country_code"), "date", *flags, TOTAL_DOSES
        )
        return case_rows_df.unionByName(dose_rows_df, allowMissingColumns=True)

    @property
    def _rows(self) -> UpsertTable:
        keys = ["country_code", "date"]

        def merge_partial_rows(df: DataFrame) -> DataFrame:
            return df.groupBy(*keys).agg(
                *(F.max(name).alias(name) for name in df.columns if name not in keys)
            )

        return self._table("rows", "date", merge_partial_rows, keys)

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_country("country_code"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._rows.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._rows.read()
