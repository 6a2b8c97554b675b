"""Streaming ingestion of downloaded case files."""

from pyspark.sql import DataFrame

from panelspark.refresh.downloads import FETCHED_CASES
from panelspark.refresh.landing import STREAMED_FOLDER, MixedIngestionError
from panelspark.sources.downloads import parse_csv
from panelspark.sources.feeds import CASES
from panelspark.sources.files import write_documents
from panelspark.sources.folders import Folder
from panelspark.streaming.views import StreamingView


class CaseDownloads(StreamingView):
    """Appends valid lines to the raw case collection and quarantines invalid ones. The result is the ingestion ledger.

    Each micro-batch writes to its own folder in each of the three outputs and overwrites it on replay. A target that
    already holds batch-ingested downloads is rejected, since their lines would be ingested twice.
    """

    name = "case_downloads"

    def select(self, stream: DataFrame) -> DataFrame:
        return stream.filter(stream["feed"] == CASES.name)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if Folder(self.target.spark, FETCHED_CASES.ledger_path(self.target)).last_name(
            ""
        ):
            raise MixedIngestionError(
                f"downloads were landed in {self.target.path}; stream into another target"
            )
        batch_folder = f"{STREAMED_FOLDER}{batch_id}"
        with parse_csv(batch, CASES.name, CASES.schema).parsed_once() as parsed:
            write_documents(
                parsed.rows(), f"{self.target.raw(CASES.name)}/{batch_folder}"
            )
            parsed.quarantine().write.parquet(
                f"{self.target.quarantine(self.name)}/{batch_folder}", mode="overwrite"
            )
            # Write the ledger last, so a download is recorded only after its lines have been written.
            parsed.ledger().write.parquet(
                f"{self.target.report(self.name)}/{batch_folder}", mode="overwrite"
            )

    def result(self) -> DataFrame:
        ledger_df = self.target.spark.read.parquet(self.target.report(self.name))
        return ledger_df.select(
            "download_id", "fetched_at", "status", "good_lines", "bad_lines"
        )
