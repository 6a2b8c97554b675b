"""Stored case tables that apply revisions incrementally, without a full reload.

Nearly every country revises its data, but mostly for recent weeks. The tables are therefore partitioned by time
rather than by country, and a load does not rewrite partitions that precede its earliest revision.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.dates import DAYS_PER_WEEK
from panelspark.operators.joins import distinct_join_keys
from panelspark.operators.ranking import top_k
from panelspark.operators.sizing import repartition_by_keys
from panelspark.plans import revisions
from panelspark.plans.facts import (
    CASE_SERIES,
    FEED_CODE,
    case_fact,
    build_case_fact_from_deduplicated,
    select_warehouse_columns,
)
from panelspark.sources.feeds import CASE_COUNTS
from panelspark.sources.target import Target

# Number of preceding rows needed to compute weekly growth.
_LOOKBACK_ROWS = 2 * DAYS_PER_WEEK - 1
_FACT_INPUT_COLUMNS = ("date_reported", "who_region", *CASE_COUNTS)


class RevisedFeed:
    """A stored case feed that holds the latest version of each country-day."""

    def __init__(self, target: Target, period: str = "year") -> None:
        self._table = target.table("revised_cases", "date_reported", period)

    def exists(self) -> bool:
        """Return whether the feed table exists."""
        return self._table.exists()

    def reset(self, cases: DataFrame) -> None:
        """Overwrite the table with the originally published feed."""
        self._table.replace(revisions.to_initial_versions(CASE_SERIES.gather(cases)))

    def merge(self, updates: DataFrame) -> None:
        """Upsert and soft-delete rows by key in a single idempotent operation."""
        self._table.merge(revisions.newest_of_stored(updates), revisions.newest_of_few)

    def rows(self) -> DataFrame:
        """Return the active rows, each with the `update_id` and `published_at` of its latest update, if any."""
        return revisions.filter_active_versions(self._table.read())


class IncrementalCaseFact:
    """An incrementally updated case fact table that matches a full rebuild from the revised feed after each load.

    The fact table includes its input counts, so no copy of the feed is needed. Only the latest update per key is
    stored separately, so that a late-arriving older update cannot overwrite a newer one.
    """

    def __init__(
        self,
        target: Target,
        location: DataFrame,
        population: DataFrame,
        period: str = "year",
    ) -> None:
        self._fact = target.table("incremental_case_fact", "date_reported", period)
        self._winners = target.table(
            "incremental_case_winners", "date_reported", self._fact.period()
        )
        self._dimensions = (location, population)

    def exists(self) -> bool:
        """Return whether the fact table exists."""
        return self._fact.exists()

    def reset(self, cases: DataFrame) -> None:
        """Rebuild the fact table from the originally published feed and clear the load history."""
        self._fact.replace(case_fact(cases, *self._dimensions))

    def applied_loads(self) -> list[str]:
        """Return the IDs of the loads applied to the fact table."""
        return self._fact.loads()

    def apply(self, load_id: str, updates: DataFrame) -> None:
        """Apply a load of updates unless it was already applied, recomputing only the affected country codes.

        The load ID is committed together with the new fact rows. If the job fails before that, retrying is safe
        because the merge of the latest updates is idempotent.
        """
        if load_id in self.applied_loads():
            return
        updated_periods = self._remember(updates.drop("country"))
        stored_periods = self._fact.partitions()
        unaffected_periods = [
            period
            for period in stored_periods
            if all(period < updated for updated in updated_periods)
        ]
        stale_periods = sorted(
            {*stored_periods, *updated_periods} - set(unaffected_periods)
        )

        updated_codes = distinct_join_keys(updates, "country_code")
        keys = CASE_SERIES.keys
        prior_inputs = self._inputs(unaffected_periods, updated_codes)
        stale_inputs = self._inputs(stale_periods, updated_codes)
        latest_updates = self._winners.read(updated_periods).join(
            updated_codes, "country_code", "left_semi"
        )
        prior_count = prior_inputs.count()
        lookback = top_k(
            repartition_by_keys(prior_inputs, keys, prior_count),
            keys,
            [F.desc("date_reported")],
            _LOOKBACK_ROWS,
        )
        estimated_rows = (
            min(prior_count, _LOOKBACK_ROWS * updated_codes.count())
            + stale_inputs.count()
            + latest_updates.count()
        )
        revised_cases = revisions.merge_latest_updates(
            lookback.drop("rank").unionByName(stale_inputs),
            latest_updates,
            estimated_rows,
        )
        rebuilt = build_case_fact_from_deduplicated(
            revised_cases, *self._dimensions
        ).filter(self._fact.falls_in(stale_periods))
        unchanged = self._fact.read(stale_periods).join(
            updated_codes.toDF(FEED_CODE), FEED_CODE, "left_anti"
        )
        unchanged_partitioned = repartition_by_keys(
            unchanged, [FEED_CODE], unchanged.count()
        )
        self._fact.replace_partitions(
            rebuilt.unionByName(unchanged_partitioned), stale_periods, load_id
        )

    def rows(self) -> DataFrame:
        """Return the current fact rows."""
        return select_warehouse_columns(self._fact.read())

    def _remember(self, updates: DataFrame) -> list[str]:
        """Upsert into the latest-updates table, or overwrite it after a reset, and return the affected partitions."""
        if self.applied_loads():
            return self._winners.merge(updates, revisions.newest_of_stored)
        self._winners.replace(revisions.newest_of_stored(updates))
        return self._winners.partitions()

    def _inputs(self, periods: list[str], codes: DataFrame) -> DataFrame:
        """Read the fact rows for the given periods and country codes, projected back to the feed's columns."""
        df = self._fact.read(periods).select(
            F.col(FEED_CODE).alias("country_code"), *_FACT_INPUT_COLUMNS
        )
        return df.join(codes, "country_code", "left_semi")


class YearlyCaseFact:
    """A case fact table in which a single year can be restated without changing the others."""

    def __init__(
        self, target: Target, location: DataFrame, population: DataFrame
    ) -> None:
        self._fact = target.table("yearly_case_fact", "date_reported")
        self._dimensions = (location, population)

    def exists(self) -> bool:
        """Return whether the fact table exists."""
        return self._fact.exists()

    def reset(self, cases: DataFrame) -> None:
        """Rebuild all years from `cases`."""
        self._fact.replace(
            select_warehouse_columns(case_fact(cases, *self._dimensions))
        )

    def restate(self, year: int, cases: DataFrame, updates: DataFrame) -> None:
        """Recompute one year from `cases` with `updates` applied and overwrite its partition.

        Later years are not read. Earlier years are, because weekly windows are row-based and can span any date range.
        """
        year_start = datetime.date(year, 1, 1)
        through_year_end = F.col("date_reported") <= datetime.date(year, 12, 31)
        revised_cases = revisions.apply_updates(
            cases.filter(through_year_end), updates.filter(through_year_end)
        )
        rebuilt = select_warehouse_columns(
            build_case_fact_from_deduplicated(revised_cases, *self._dimensions)
        )
        self._fact.replace_partitions(
            rebuilt.filter(F.col("date_reported") >= year_start),
            [year_start.isoformat()],
        )

    def rows(self) -> DataFrame:
        """Return the current fact rows."""
        return self._fact.read()


def compute_load_id(updates: DataFrame) -> str:
    """Compute a deterministic load ID from the row count and a checksum of the update IDs."""
    checksum_expr = F.coalesce(
        F.sum(F.xxhash64("update_id").cast("decimal(28)")), F.lit(0)
    )
    row_count, checksum = updates.agg(F.count("*"), checksum_expr).first()
    return f"{row_count} updates with checksum {checksum}"
