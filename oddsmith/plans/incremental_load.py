"""Incrementally ingest export files into a records table, loading each file exactly once."""

import uuid
from collections.abc import Callable, Sequence
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import cached, in_parallel, create_local_dataframe
from oddsmith.plans.campaigns import label
from oddsmith.plans.exports import log_problems
from oddsmith.sources.csv_folder import CsvFolder
from oddsmith.sources.csv_scan import CsvScan
from oddsmith.sources.filesystem import FileEntry, list_files, scratch_scope
from oddsmith.sources.stored import StoredDocument, StoredTable
from oddsmith.sources.tables import CAMPAIGN_COLUMNS

FILES_PER_BATCH = 10_000


class ExportTables:
    """The ``records``, ``quarantine`` and ``file_report`` tables for an export folder, appended to in batches.

    ``transform`` is applied to the typed records before they are written. The file report is written last,
    so it also serves as the commit log of processed files.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        transform: Callable[[DataFrame], DataFrame] = lambda records: records,
    ):
        self.spark = spark
        self.input_folder = input_folder
        self.transform = transform
        self.records = StoredTable(spark, f"{output_folder}/records")
        self.quarantine = StoredTable(spark, f"{output_folder}/quarantine")
        self.file_report = StoredTable(spark, f"{output_folder}/file_report")
        self._planned = StoredDocument(spark, f"{output_folder}/batches")

    def load_new_files(
        self,
        files_per_batch: int = FILES_PER_BATCH,
        max_batches: int | None = None,
        wanted: Callable[[FileEntry], bool] = lambda file: True,
    ) -> int:
        """Load up to ``max_batches`` batches of unprocessed files matching ``wanted`` and return the file count.

        The folder is listed once. Each batch's manifest is saved before it starts. After an interruption, the next
        run replays that batch before loading any new files, so no rows are lost or duplicated.
        """
        last_batch_id = self._planned.latest_tag()
        if last_batch_id and not self.file_report.has_tag(last_batch_id):
            self.add_files(
                [FileEntry(*file) for file in self._planned.load()["files"]],
                last_batch_id,
            )

        matching_files = list(filter(wanted, list_files(self.spark, self.input_folder)))
        loaded_count = 0
        for files in islice(
            batched(self._unfinished(matching_files), files_per_batch), max_batches
        ):
            batch_id = uuid.uuid4().hex
            self._planned.save({"files": files}, batch_id)
            self.add_files(files, batch_id)
            loaded_count += len(files)
        if not self.file_report.exists():
            # Create empty tables so readers need no special case before the first file arrives.
            self.add_files([], "nothing")
        return loaded_count

    def add_files(self, files: Sequence[FileEntry], batch_id: str) -> None:
        """Ingest only the given files. Retrying a ``batch_id`` skips tables that already contain that batch."""
        with scratch_scope(self.spark):
            scan = CsvScan.of(
                CsvFolder(self.spark, self.input_folder, files), CAMPAIGN_COLUMNS
            )
            with cached(scan.checked), cached(scan.report()) as report:
                # This action populates both caches. On a cold cache, each parallel write would reparse the files.
                log_problems(report)
                in_parallel(
                    self.spark,
                    lambda: self.records.append(self.transform(scan.rows()), batch_id),
                    lambda: self.quarantine.append(scan.quarantine(), batch_id),
                )
                self.file_report.append(report, batch_id)

    def _unfinished(self, files: list[FileEntry]) -> list[FileEntry]:
        if not files or not self.file_report.exists():
            return files
        files_df = create_local_dataframe(
            self.spark, files, "path string, size bigint, modified bigint"
        )
        return sorted(
            FileEntry(*row)
            for row in files_df.join(
                self.file_report.read(), "path", "left_anti"
            ).collect()
        )


def summarize_load_by_file(records: DataFrame, *keys: str) -> DataFrame:
    """Return the row count, success count and last record number per file, for reconciliation with the source."""
    return records.groupBy("path", *keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(label() == 1).alias("successful"),
        F.max("record_no").alias("last_record_no"),
    )
