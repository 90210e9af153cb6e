"""Tests that loading many small files does not launch one task per file, even with Spark's default settings."""

import pytest

from oddsmith.execution import core_count
from oddsmith.plans.incremental_load import ExportTables
from oddsmith.streaming.exports import ExportIngest
from tests.awkward_tables import HEADER, make_csv_record, write_files

pytestmark = pytest.mark.usefixtures("default_listing")


@pytest.fixture
def files(spark):
    return {
        f"{i}.csv": f"{HEADER}\n{make_csv_record()}"
        for i in range(50 + 8 * core_count(spark))
    }


def max_tasks_per_stage(spark, job_group):
    tracker = spark.sparkContext.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_stream_lists_new_files_with_few_tasks(spark, files, tmp_path):
    ingest = ExportIngest(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    query = ingest.start()
    query.awaitTermination()
    assert ingest.tables.file_report.read().where("records = 1").count() == len(files)
    assert max_tasks_per_stage(spark, str(query.runId)) < len(files) / 4


def test_stream_collects_batch_paths_with_at_most_one_task_per_core(
    spark, files, tmp_path, monkeypatch, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "4m")
    ingest = ExportIngest(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    loaded_files = []

    def store_in_job_group(batch_df, batch_id, store=ingest.store):
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", "arrivals")
        store(batch_df, batch_id)

    monkeypatch.setattr(ingest, "store", store_in_job_group)
    monkeypatch.setattr(
        ingest.tables,
        "add_files",
        lambda new_files, batch: loaded_files.extend(new_files),
    )
    ingest.start().awaitTermination()
    assert [file.path for file in loaded_files] == sorted(files)
    assert max_tasks_per_stage(spark, "arrivals") <= core_count(spark)


def test_incremental_load_lists_batch_files_with_few_tasks(spark, files, tmp_path):
    tables = ExportTables(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "load")
    try:
        tables.load_new_files()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tables.records.read().count() == len(files)
    assert max_tasks_per_stage(spark, "load") < len(files) / 4
