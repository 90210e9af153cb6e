"""Tests for stored tables, documents, stage caching, and the size checks in the execution helpers."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from oddsmith import execution
from oddsmith.execution import create_local_dataframe
from oddsmith.sources import filesystem
from oddsmith.sources.stages import StageCache, compute_content_digest
from oddsmith.sources.stored import KeyedTable, StoredDocument, StoredTable, read_stored
from tests.comparing import values

SCHEMA = "key string, version int, score double"


def test_append_is_idempotent_per_tag_and_replace_overwrites(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "odd [name]"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    for tag in ("a", "b", "a"):
        table.append(spark.range(2), tag)
    assert sorted(values(table.read())) == [0, 0, 1, 1]
    table.replace(spark.range(5, 6))
    table.append(spark.range(0))
    assert values(table.read()) == [5]


def test_read_deduplicates_batch_from_concurrent_writers(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path))
    monkeypatch.setattr(table, "has_tag", lambda tag: False)
    table.append(spark.range(1), "batch0")
    table.append(spark.range(1), "batch0")
    assert values(table.read()) == [0]


def test_failed_upsert_leaves_previous_version_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    table.upsert(create_local_dataframe(spark, [("a", 1, 0.5)], SCHEMA))
    failing_df = spark.range(2, numPartitions=2).selectExpr(
        "'a' AS key", "2 AS version", "1 / id AS score"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    failing_df.where("false").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(str(tmp_path / "000009-full-"))
    assert values(table.read()) == [("a", 1, 0.5)]
    table.upsert(create_local_dataframe(spark, [("a", 2, None)], SCHEMA))
    assert values(table.read()) == [("a", 2, None)]


@pytest.mark.parametrize(
    ("newest_by", "winner"), [(["version"], ("a", 9, 1.0)), ([], ("a", 2, 4.0))]
)
def test_upsert_keeps_latest_record_after_compaction(
    spark, tmp_path, newest_by, winner
):
    table = KeyedTable(spark, str(tmp_path), ["key"], newest_by, max_parts=2)
    for score, (key, version) in enumerate(
        [("b", 1), ("a", 9), ("a", 1), ("a", 3), ("a", 2)]
    ):
        table.upsert(
            create_local_dataframe(spark, [(key, version, float(score))], SCHEMA)
        )
    assert sorted(values(read_stored(spark, str(tmp_path)))) == [winner, ("b", 1, 0.0)]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) <= 2


def test_load_returns_latest_saved_document(spark, tmp_path):
    StoredDocument(spark, str(tmp_path)).save({"old": True})
    StoredDocument(spark, str(tmp_path)).save({"vidéo": [0.1 + 0.2, None]})
    assert StoredDocument(spark, f"file:{tmp_path}").load() == {
        "vidéo": [0.1 + 0.2, None]
    }


def test_cached_stage_is_reused_only_when_inputs_match(spark, tmp_path):
    def run_stages(input_digest: str, row_count: int) -> tuple:
        cache = StageCache(spark, str(tmp_path), input_digest)
        df = cache.table("table", lambda: spark.range(row_count))
        return df.count(), cache.document("document", lambda: {"n": row_count})["n"]

    assert [
        run_stages("a", 1),
        run_stages("a", 2),
        run_stages("b", 3),
        run_stages("a", 4),
    ] == [(1, 1), (1, 1), (3, 3), (4, 4)]


def test_digest_depends_on_content_but_not_row_order(spark):
    df = spark.range(50)
    assert (
        compute_content_digest(df)
        == compute_content_digest(df.repartition(3))
        != compute_content_digest(spark.range(1, 51))
    )


def test_lookup_table_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", 5)
    for n in (5, 6):
        lookup_df = execution.prepare_lookup_table(spark.range(n))
        assert lookup_df.count() == n
        assert (
            "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()
        ) == (n == 5)


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_a_cluster(
    spark, tmp_path, monkeypatch
):
    assert filesystem.create_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    monkeypatch.delenv("ODDSMITH_SCRATCH_DIR", raising=False)

    def make_unconfigured_session(master):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            getLocalProperty=lambda key: None,
        )
        conf = {"spark.sql.warehouse.dir": str(tmp_path)}
        return SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert filesystem.create_scratch_folder(
        make_unconfigured_session("local[2]"), "test"
    ).startswith(str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        filesystem.create_scratch_folder(make_unconfigured_session("yarn"), "test")


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def run_job():
        (intermediate_df,) = execution.in_parallel(
            spark, lambda: execution.materialize(spark.range(10))
        )
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.where("id < 4")

    assert execution.materialize_with_cleanup(spark, run_job).count() == 4
    assert intermediate_files and not any(
        filesystem.is_file(spark, path) for path in intermediate_files
    )
