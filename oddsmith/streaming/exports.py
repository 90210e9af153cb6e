"""Streaming ingestion of new files from the export folder."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import collect_at_most, core_count
from oddsmith.plans.campaigns import prepare_finished_campaigns
from oddsmith.plans.incremental_load import FILES_PER_BATCH, ExportTables
from oddsmith.sources.csv_folder import FILE_SCHEMA, relative_path, spark_can_read
from oddsmith.sources.filesystem import FileEntry, escape_glob
from oddsmith.sources.tables import build_stream_reader
from oddsmith.streaming.job import StreamingJob


class ExportIngest(StreamingJob):
    """Appends the cleaned, labelled campaigns from each new export file to a table.

    The stream discovers new files, and each micro-batch is read like any other export, using the declared schema
    and parallel splits for large files. Rejected files and invalid records go to ``tables.file_report`` and
    ``tables.quarantine`` without failing the stream.

    Spark's file source skips some files, such as empty ones and ``_a.csv``, so ``catch_up`` and ``watch`` also
    poll the folder for them. A file can be ingested as soon as it is visible, so it must be written atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        reader = build_stream_reader(spark, FILE_SCHEMA, files_per_batch).option(
            "recursiveFileLookup", True
        )
        files_df = reader.format("binaryFile").load(escape_glob(input_folder))
        metadata_df = files_df.select(
            relative_path(spark, input_folder),
            "length",
            F.unix_millis("modificationTime"),
        )
        super().__init__(metadata_df, output_folder)
        self.files_per_batch = files_per_batch
        self.tables = ExportTables(
            spark,
            input_folder,
            output_folder,
            lambda df: prepare_finished_campaigns(df, "path", "record_no"),
        )
        self._writing = Lock()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Coalesce because Spark plans a task for every few files, even though only their metadata is read here.
        metadata_df = batch_df.coalesce(core_count(self.spark))
        new_files = (
            FileEntry(*row)
            for row in collect_at_most(
                metadata_df, self.files_per_batch, "files in one batch"
            )
        )
        with self._writing:
            self.tables.add_files(
                sorted(filter(spark_can_read, new_files)), f"batch{batch_id}"
            )

    def sweep(self) -> None:
        """Load and report all new files that Spark's file source cannot read."""
        with self._writing:
            self.tables.load_new_files(
                self.files_per_batch, wanted=lambda file: not spark_can_read(file)
            )

    def watch(self, every: str | None, sweep_seconds: float = 60) -> None:
        """Call ``start`` and block until the query terminates, running ``sweep`` periodically and once at the end."""
        query = self.start(every)
        while not query.awaitTermination(sweep_seconds):
            self.sweep()
        self.sweep()

    def catch_up(self) -> DataFrame:
        self.watch(every=None)
        return self.result()

    def result(self) -> DataFrame:
        return self.tables.records.read()
