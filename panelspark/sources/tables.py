"""Parquet tables with atomic full-table and partition overwrites."""

import datetime
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.functions.columns import ColumnOrName
from panelspark.functions.dates import format_iso_date
from panelspark.sources.folders import Folder
from panelspark.sources.scans import read_parquet_sized

PERIODS = ("week", "month", "quarter", "year")

_PARTITION_COLUMN = "part"
_SINGLE_PARTITION_VALUE = "all"
_FIRST_SLOT = "slot-0"


@dataclass(frozen=True)
class Commit:
    """Metadata for a table snapshot: its schema, partition locations and applied loads."""

    period: str
    version: int = 0
    schema: dict | None = None
    partitions: dict[str, str] = field(default_factory=dict)
    loads: list[str] = field(default_factory=list)

    @property
    def slots(self) -> set[str]:
        """The slot directories referenced by this snapshot."""
        return {path.split("/")[0] for path in self.partitions.values()}

    @property
    def free_slot(self) -> str:
        """The first slot directory not referenced by this snapshot."""
        return next(
            name for index in count() if (name := f"slot-{index}") not in self.slots
        )


class StoredTable:
    """A Parquet table with atomic commits. Supports one writer at a time.

    Each write goes to a free slot (a subdirectory the current snapshot does not reference) and becomes visible once
    a small commit file points to it. If the write fails before then, the previous snapshot remains readable. Free
    slots are reused, so a snapshot is safe to read until the second subsequent write begins.

    If `date` is given, its values must be non-null and the table is partitioned by `period`. Each partition is named
    after its start date (yyyy-MM-dd). The period is set at creation and can only change on a full overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date: ColumnOrName | None = None,
        period: str = "year",
    ) -> None:
        if period not in PERIODS:
            raise ValueError(
                f"period must be one of {', '.join(PERIODS)}, got {period!r}"
            )
        self._spark = spark
        self._folder = Folder(spark, path)
        self._date = date
        self._period = period

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._current().version > 0

    def loads(self) -> list[str]:
        """Return the names of the loads applied since the last full overwrite."""
        return self._current().loads

    def period(self) -> str:
        """Return the partition granularity."""
        return self._current().period

    def schema(self) -> StructType:
        """Return the schema of the latest commit."""
        return self._schema_of(self._current())

    def location(self) -> str:
        """Return the data directory URI. Only valid for tables that are always overwritten in full."""
        return f"{self._folder.uri}/{min(self._current().slots, default=_FIRST_SLOT)}"

    def partitions(self) -> list[str]:
        """Return the non-empty partitions in date order."""
        return sorted(self._current().partitions)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition values in `df`, in date order. The result size is bounded by the date range."""
        partitions_df = df.select(
            F.trunc(self._date, self.period()).alias(_PARTITION_COLUMN)
        ).distinct()
        return sorted(
            name
            for (name,) in partitions_df.select(
                format_iso_date(_PARTITION_COLUMN)
            ).collect()
        )

    def falls_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in any of `partitions`."""
        return F.trunc(self._date, self.period()).isin(
            [datetime.date.fromisoformat(name) for name in partitions]
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. If `partitions` is given, all others are pruned before file listing."""
        commit = self._current()
        paths = [
            path
            for name, path in commit.partitions.items()
            if partitions is None or name in partitions
        ]
        return read_parquet_sized(self._folder, self._schema_of(commit), *paths)

    def create(self, schema: StructType) -> None:
        """Create an empty table. The table must not already exist."""
        self._commit(Commit(self._period, 1, schema.jsonValue()))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._replace_with(df, self._current().free_slot)

    def replace_in_place(self, df: DataFrame) -> None:
        """Overwrite the table without retaining the previous version on disk, at the cost of writing the data twice.

        While the primary slot is overwritten, the table points to a full staging copy, which is deleted afterwards.
        """
        if _FIRST_SLOT not in self._current().slots:
            self._replace_with(df, _FIRST_SLOT)
            return
        with self._folder.draft() as staging_slot:
            self._replace_with(df, staging_slot)
            self._replace_with(self.read(), _FIRST_SLOT)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str], load: str | None = None
    ) -> None:
        """Overwrite `partitions` with `df`, dropping any that receive no rows. Other partitions are untouched.

        The `load` name is recorded in the same commit, so it is listed if and only if its rows were committed.
        """
        previous = self._current()
        written = self._write(df, previous.free_slot, previous.period)
        if unexpected_partitions := sorted(written.keys() - set(partitions)):
            raise ValueError(
                f"rows lie outside the partitions to replace, in {', '.join(unexpected_partitions)}"
            )
        unchanged = {
            name: path
            for name, path in previous.partitions.items()
            if name not in partitions
        }
        loads = (
            previous.loads
            if load is None or load in previous.loads
            else [*previous.loads, load]
        )
        self._commit(
            Commit(
                previous.period,
                previous.version + 1,
                df.schema.jsonValue(),
                unchanged | written,
                loads,
            )
        )

    def merge(
        self, df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Merge `df` into the table, rewriting only the affected partitions, and return their names.

        `resolve` takes the union of existing and incoming rows in those partitions and returns the rows to keep.
        """
        affected_partitions = self.partitions_of(df)
        combined_df = (
            self.read(affected_partitions).unionByName(df) if self.exists() else df
        )
        self.replace_partitions(resolve(combined_df), affected_partitions)
        return affected_partitions

    def _replace_with(self, df: DataFrame, slot: str) -> None:
        version = self._current().version + 1
        self._commit(
            Commit(
                self._period,
                version,
                df.schema.jsonValue(),
                self._write(df, slot, self._period),
            )
        )

    def _write(self, df: DataFrame, slot: str, period: str) -> dict[str, str]:
        """Write `df` to a free slot and return the relative path of each partition written."""
        folder = self._folder.child(slot)
        if self._date is None:
            df.write.parquet(folder.path, mode="overwrite")
            return {_SINGLE_PARTITION_VALUE: slot}
        with_partition_df = df.withColumn(
            _PARTITION_COLUMN, F.trunc(self._date, period)
        )
        # With yearly partitions, each task writes a few well-sized files. Shorter periods would produce many small
        # files per task, so rebalance to coalesce small partitions and split large ones.
        output_df = (
            with_partition_df
            if period == "year"
            else with_partition_df.hint("rebalance", _PARTITION_COLUMN)
        )
        output_df.write.parquet(
            folder.path, mode="overwrite", partitionBy=_PARTITION_COLUMN
        )
        return {
            name.split("=")[1]: f"{slot}/{name}"
            for name in folder.names(f"{_PARTITION_COLUMN}=")
        }

    def _commit(self, commit: Commit) -> None:
        self._folder.create_json(f"commit-{commit.version:010d}.json", asdict(commit))

    def _current(self) -> Commit:
        latest_file = self._folder.last_name("commit-")
        return (
            Commit(**self._folder.read_json(latest_file))
            if latest_file
            else Commit(self._period)
        )

    def _schema_of(self, commit: Commit) -> StructType:
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        return StructType.fromJson(commit.schema)
