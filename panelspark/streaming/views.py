"""Base class for streaming materialized views."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelspark.operators.versions import get_latest_versions
from panelspark.sources.folders import Folder
from panelspark.sources.target import Target
from panelspark.streaming.upserts import UpsertTable

DEFAULT_PERIOD = "quarter"
BATCH_ID_COLUMN = "batch_id"


class StreamingView(ABC):
    """A materialized view stored in `target` and updated incrementally with each micro-batch.

    `period` is the partition granularity: "week", "month", "quarter" or "year". A shorter period means less data
    read per batch but more files. Resuming a view with a different period raises an error.
    """

    name: str

    def __init__(self, target: Target, period: str = DEFAULT_PERIOD) -> None:
        self.target = target
        self.period = period

    def select(self, stream: DataFrame) -> DataFrame:
        """Select the rows and columns that the view needs. This part of the plan is pushed down to the scan."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of selected rows. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the view as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every `interval` if given, else process all available data and stop."""
        writer = self.select(stream).writeStream.foreachBatch(self.apply)
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", self.target.checkpoint(self.name)
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _table(
        self,
        table_name: str,
        date_col: str,
        resolve: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ) -> UpsertTable:
        folder = Folder(
            self.target.spark, f"{self.target.path}/tables/{self.name}/{table_name}"
        )
        return UpsertTable(folder, date_col, self.period, resolve, keys)

    def _derived_table(self, table_name: str, date_col: str) -> UpsertTable:
        """Return a metrics table that keeps the row with the highest `BATCH_ID_COLUMN` per country and `date_col`."""
        keys = ["country_code"]
        return self._table(
            table_name,
            date_col,
            lambda df: get_latest_versions(df, [*keys, date_col], [BATCH_ID_COLUMN]),
            keys,
        )
