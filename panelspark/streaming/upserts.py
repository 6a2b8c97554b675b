"""A merge-on-read table: upsert cost scales with the batch size, and row versions are resolved at read time."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.joins import distinct_join_keys
from panelspark.operators.sizing import aggregate_groups
from panelspark.sources.folders import Folder
from panelspark.sources.tables import StoredTable

RECENT_BATCHES = 32


class UpsertTable:
    """A base table partitioned by the `period` of `date`, plus a ring buffer of unpartitioned recent batches.

    `resolve` deduplicates the versions of each row to one. It must be insensitive to row order and duplicates.
    All versions of a row share the same date and `keys`, and are shuffled by those keys into as many tasks as needed.
    Buffered batches are compacted into the base table before the ring wraps around, so no folder is reused too early.
    """

    def __init__(
        self,
        folder: Folder,
        date: str,
        period: str,
        resolve: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ) -> None:
        self._settled = StoredTable(
            folder.spark, f"{folder.path}/settled", date, period
        )
        self._ring = folder.child("recent")
        self._date = date
        self._resolve = resolve
        self._keys = keys
        if self._settled.period() != period:
            raise ValueError(
                f"{folder.path} is stored by {self._settled.period()}, not by {period}"
            )

    def upsert(
        self, rows: DataFrame, batch_id: int, is_dealt: bool = False
    ) -> DataFrame:
        """Write a batch, overwriting any earlier attempt at it, and return the stored rows.

        Batch ids must be consecutive and arrive in order. Set `is_dealt` if `rows` is already partitioned by the keys,
        so that it is not repartitioned and is computed only once.
        """
        if not self._settled.exists():
            self._settled.create(rows.schema)
        elif batch_id % RECENT_BATCHES == 0:
            self._settled.merge(self._recent(self._ring.names("")), self._resolved)
        slot = str(batch_id % RECENT_BATCHES)
        resolved_df = self._resolve(rows) if is_dealt else self._resolved(rows)
        # Sort by date so that later reads can skip the row groups of other dates.
        resolved_df.sortWithinPartitions(self._date).write.parquet(
            self._ring.child(slot).path, "overwrite"
        )
        return self._recent([slot])

    def read(self) -> DataFrame:
        """Return the current version of every row."""
        return self._resolved(self._versions(None))

    def read_near(self, rows: DataFrame, key: str, days: int = 0) -> DataFrame:
        """Return the current rows that match one of `rows` on `key` within `days` of its date, and possibly more."""
        date_col = F.col(self._date)
        dates_df = rows.select(date_col).distinct()
        dates_df = dates_df.select(
            F.explode(
                F.sequence(F.date_sub(date_col, days), F.date_add(date_col, days))
            ).alias(self._date)
        )
        min_date, max_date = dates_df.agg(F.min(date_col), F.max(date_col)).first()
        partitions = self._settled.partitions() and self._settled.partitions_of(
            dates_df
        )
        versions_df = self._versions(partitions).filter(
            date_col.between(min_date, max_date)
        )
        return self._resolved(
            versions_df.join(distinct_join_keys(rows, key), key, "left_semi")
        )

    def _resolved(self, versions_df: DataFrame) -> DataFrame:
        return aggregate_groups(versions_df, self._keys, self._resolve)

    def _versions(self, partitions: Collection[str] | None) -> DataFrame:
        return self._settled.read(partitions).unionByName(
            self._recent(self._ring.names(""))
        )

    def _recent(self, slots: Collection[str]) -> DataFrame:
        reader = self._ring.spark.read.schema(self._settled.schema())
        return reader.parquet(*(f"{self._ring.path}/{slot}" for slot in slots))
