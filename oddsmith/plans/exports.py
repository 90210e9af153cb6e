"""Ingestion stages shared by all jobs: load CSV exports into typed records and build the feature table."""

import logging
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import in_parallel, materialize
from oddsmith.operators.encoding import Encoder
from oddsmith.plans.campaigns import FEATURE_SPEC, Study, prepare_finished_campaigns
from oddsmith.sources.csv_folder import CsvFolder
from oddsmith.sources.csv_scan import CsvScan
from oddsmith.sources.stages import StageCache
from oddsmith.sources.tables import CAMPAIGN_COLUMNS

log = logging.getLogger(__name__)


class ExportLoader:
    """Loads the exports in ``input_folder`` into tables under ``output_folder``, in cached stages.

    ``max_files`` limits the load to the first CSV files by name. Stages completed by a previous run are
    reused unless the selected files have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        max_files: int | None = None,
    ):
        self._files = CsvFolder.of(spark, input_folder, max_files)
        self.stages = StageCache(spark, output_folder, self._files.fingerprint())
        self._parsed: CsvScan | None = None
        self._parsing = Lock()

    def file_report(self) -> DataFrame:
        """Return the ``file_report`` stage: each file's load status, missing columns and bad record count."""
        return self.stages.table("file_report", lambda: self._scan().report())

    def quarantine(self) -> DataFrame:
        """Return the ``quarantine`` stage: invalid records with their location, failure reason and raw fields."""
        return self.stages.table("quarantine", lambda: self._scan().quarantine())

    def records(self) -> DataFrame:
        """Return the ``records`` stage: typed records with a 1-based ``row_id`` ordered by path and record number.

        Also writes the file report and quarantine table, so no data is dropped silently.
        """
        records, _, _ = in_parallel(
            self.stages.spark,
            lambda: self.stages.table("records", lambda: self._scan().numbered_rows()),
            lambda: log_problems(self.file_report()),
            self.quarantine,
        )
        return records

    def study(self) -> Study:
        """Build the study, running the ``cleaned``, ``encoder`` and ``incomplete`` (rows with null features) stages."""
        records = self.records()
        cleaned_df = self.stages.table(
            "cleaned", lambda: prepare_finished_campaigns(records, "row_id")
        )
        encoder = Encoder.from_dict(
            self.stages.document(
                "encoder", lambda: FEATURE_SPEC.fit(cleaned_df).to_dict()
            )
        )
        incomplete_count = self.stages.table(
            "incomplete", lambda: cleaned_df.where(~encoder.complete())
        ).count()
        level = logging.WARNING if incomplete_count else logging.INFO
        log.log(
            level,
            "%d campaigns have a null feature and are set aside in the table 'incomplete'.",
            incomplete_count,
        )
        return Study(cleaned_df, encoder)

    def feature_table(self, study: Study) -> DataFrame:
        """Return the ``features`` stage: ``row_id``, ``label`` and one named column per standardized feature."""
        input_df = study.cleaned.select(
            "row_id", "label", *FEATURE_SPEC.numeric, *FEATURE_SPEC.categorical
        )
        return self.stages.table("features", lambda: study.encoder.as_columns(input_df))

    def _scan(self) -> CsvScan:
        """Parse the files on first use and cache the scan for later stages."""
        with self._parsing:
            if self._parsed is None:
                scan = CsvScan.of(self._files, CAMPAIGN_COLUMNS)
                self._parsed = replace(scan, checked=materialize(scan.checked))
            return self._parsed


def log_problems(file_report: DataFrame) -> None:
    """Log a warning with the counts of rejected files and bad records, if there are any."""
    rejected_files, bad_records = file_report.agg(
        F.count_if(F.col("status") == "rejected"), F.sum("bad_records")
    ).first()
    if rejected_files or bad_records:
        log.warning(
            "%d files were rejected and %d records quarantined.",
            rejected_files,
            bad_records or 0,
        )
