"""Streaming views over the case updates feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import alias_columns
from panelspark.plans.revisions import filter_active_versions, newest
from panelspark.plans.star import COUNTRY_DAY_KEYS
from panelspark.sources.feeds import CASE_COUNTS
from panelspark.streaming.upserts import UpsertTable
from panelspark.streaming.views import BATCH_ID_COLUMN, StreamingView


class LatestRevisions(StreamingView):
    """The latest update for each country-day. Withdrawals are stored as tombstones and excluded from the result."""

    name = "newest_revisions"

    @property
    def _winners(self) -> UpsertTable:
        return self._table("winners", "date_reported", newest, COUNTRY_DAY_KEYS)

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *COUNTRY_DAY_KEYS, "update_id", "published_at", "withdrawn", *CASE_COUNTS
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._winners.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return filter_active_versions(self._winners.read())


class UpdateActivity(StreamingView):
    """Update and withdrawal counts per country and publication date, with the range of report dates they cover."""

    name = "update_activity"

    @property
    def _figures(self) -> UpsertTable:
        return self._derived_table("figures", "published_on")

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "update_id",
            *COUNTRY_DAY_KEYS,
            "withdrawn",
            F.to_date("published_at").alias("published_on"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        group_keys = ["country_code", "published_on"]
        updates_table = self._table(
            "updates", "published_on", DataFrame.distinct, group_keys
        )
        upserted_df = updates_table.upsert(batch, batch_id)
        metrics_df = (
            updates_table.read_near(upserted_df, "published_on")
            .groupBy(*group_keys)
            .agg(
                *alias_columns(
                    updates=F.count("*"), withdrawals=F.count_if("withdrawn")
                ),
                *alias_columns(
                    earliest_day=F.min("date_reported"),
                    latest_day=F.max("date_reported"),
                ),
            )
        )
        changed_df = metrics_df.join(
            upserted_df.select(*group_keys).distinct(), group_keys, "left_semi"
        )
        self._figures.upsert(
            changed_df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return self._figures.read().drop(BATCH_ID_COLUMN)
