"""Check that streaming results match batch results regardless of arrival order or restarts."""

import os
import re
import time

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from oddsmith.execution import create_local_dataframe
from oddsmith.plans.campaigns import prepare_finished_campaigns
from oddsmith.queries import features_sql, scores_sql, streams, streams_sql
from oddsmith.queries.inputs import load_campaign_study
from oddsmith.sources.tables import CAMPAIGN_COLUMNS, SCHEMAS, read_table, stream_table
from oddsmith.streaming.campaigns import (
    LatestScores,
    StreamingModelTrainer,
    StreamingScaler,
)
from oddsmith.streaming.exports import ExportIngest
from oddsmith.streaming.logs import DailyMetrics, StreamingFeatureScores
from tests import brute_force
from tests.awkward_tables import HEADER, make_csv_record, export_files, write_files
from tests.comparing import assert_matches_sql, assert_same_rows, values

SECONDS_PER_MONTH = 30 * 86_400


def crash_before_commit(job):
    """Run ``job`` and fail it after it writes a micro-batch but before Spark commits the batch to the checkpoint."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError("stopped by the test")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up()


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a function that streams a table to a job, simulating a crash and restart partway through.

    Rows arrive in random order across three files with decreasing modification times.
    Rows matching ``last`` arrive in a final, fourth file.
    """

    def run_stream(table_name, make_job, last=pc.scalar(False)):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        table = table.take(np.random.default_rng(7).permutation(table.num_rows))
        early_rows = table.filter(~last)
        batch_size = table.num_rows // 3
        source_dir = tmp_path / "feed" / f"{table_name}.parquet"
        source_dir.mkdir(parents=True)

        def create_job():
            return make_job(
                stream_table(
                    spark, str(source_dir.parent), table_name, files_per_batch=1
                ),
                str(tmp_path / "out"),
            )

        batches = [
            early_rows[:batch_size],
            early_rows[batch_size : 2 * batch_size],
            early_rows[2 * batch_size :],
            table.filter(last),
        ]
        for index, batch in enumerate(batches):
            pq.write_table(batch, source_dir / f"{index}.parquet")
            os.utime(
                source_dir / f"{index}.parquet",
                (time.time() - min(index, 2) * SECONDS_PER_MONTH + index,) * 2,
            )
            if index == 0:
                create_job().catch_up()
            if index == 1:
                crash_before_commit(create_job())
        return create_job().catch_up()

    return run_stream


def assert_model_is_optimal(model, local):
    valid_mask = np.isfinite(local.later_x).all(axis=1) & local.later.label.notna()
    reference_fit = brute_force.fit_logistic(
        local.later_x[valid_mask], local.later.label[valid_mask].to_numpy(int)
    )
    terms = zip([*local.names, "intercept"], np.append(*reference_fit))
    expected = [
        (term, pytest.approx(value, abs=1e-6), valid_mask.sum())
        for term, value in terms
    ]
    assert values(model) == expected


def test_streaming_scaler_matches_batch(deliver, awkward_dir):
    is_first_level = pc.field("category").isin(['{"slug":""}'])
    assert_matches_sql(
        deliver("campaigns", StreamingScaler, last=is_first_level),
        features_sql.FEATURE_SCALER,
        awkward_dir,
    )


def test_daily_metrics_match_batch(deliver, awkward_dir, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    assert_matches_sql(
        deliver("predictions", DailyMetrics), streams_sql.DAILY_METRICS, awkward_dir
    )


def test_feature_scores_match_batch_when_extra_fold_arrives_last(deliver, awkward_dir):
    scores = deliver("fold_scores", StreamingFeatureScores, last=pc.field("fold") == 15)
    assert_matches_sql(scores, scores_sql.LATEST_SCORES, awkward_dir)


def test_invalidated_run_rewrites_only_its_own_score_row(spark, awkward_dir, tmp_path):
    fold_scores_df = read_table(spark, awkward_dir, "fold_scores")
    source_dir = str(tmp_path / "fold_scores.parquet")
    extra_fold_df = fold_scores_df.where(
        "study_id = -1 AND feature = 'late starter' AND fold = 0"
    ).replace(0, 15, "fold")
    counts = []
    for batch_df in (fold_scores_df, extra_fold_df):
        batch_df.write.mode("append").parquet(source_dir)
        job = StreamingFeatureScores(
            stream_table(spark, str(tmp_path), "fold_scores"), str(tmp_path / "out")
        )
        counts.append(job.catch_up().count())
    assert counts[1] == counts[0] - 1
    assert spark.read.parquet(str(max(tmp_path.glob("out/scores/0*")))).count() == 1


def test_feature_scores_shuffle_before_partial_aggregation(
    spark, awkward_dir, tmp_path, capsys
):
    query = StreamingFeatureScores(
        stream_table(spark, awkward_dir, "fold_scores"), str(tmp_path)
    ).start()
    query.awaitTermination()
    query.explain()
    plan_nodes = re.findall(
        r"partial_count\(1\)|Exchange|StreamingDeduplicate", capsys.readouterr().out
    )
    assert plan_nodes[::-1] == [
        "Exchange",
        "StreamingDeduplicate",
        "Exchange",
        "partial_count(1)",
    ]


def test_feature_scores_handle_null_keys_irregular_folds_and_restart_with_new_partition_count(
    spark, tmp_path, set_conf
):
    folds_by_run = {
        (1, "sparse", 1): range(-700, 800, 100),
        (1, "null fold", 1): [*range(14), None],
        (1, "null run", None): range(15),
        (1, "repeated", 1): [*range(15)] * 200,
        (1, "one short", 1): [*range(14)] * 2,
        (1, None, 1): range(15),
    }
    for num_partitions, fold_slice in (
        ("3", slice(7)),
        ("5", slice(0)),
        ("5", slice(5, None)),
    ):
        set_conf("spark.sql.shuffle.partitions", num_partitions)
        rows = [
            (*run, fold, *[float(fold or 0)] * 7, None)
            for run, folds in folds_by_run.items()
            for fold in folds[fold_slice]
        ]
        create_local_dataframe(spark, rows, SCHEMAS["fold_scores"]).write.parquet(
            f"{tmp_path}/fold_scores.parquet", "append"
        )
        scores = streams.stream_upsert_scores(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    expected = {"sparse": 0, "null fold": 91 / 15, "null run": 7, "repeated": 7}
    assert dict(values(scores.select("feature", "test_f1"))) == pytest.approx(expected)


def test_latest_scores_match_batch(spark, deliver, awkward_dir):
    terms_df = read_table(spark, awkward_dir, "model_terms")
    scores = deliver(
        "new_campaigns",
        lambda stream_df, output_dir: LatestScores(stream_df, terms_df, output_dir),
    )
    assert_matches_sql(scores, streams_sql.LATEST_CAMPAIGN_SCORES, awkward_dir)


def test_streaming_model_matches_reference_fit(
    spark, deliver, awkward_dir, local, tmp_path
):
    encoder = load_campaign_study(spark, awkward_dir).encoder
    assert_model_is_optimal(
        deliver(
            "new_campaigns",
            lambda stream_df, output_dir: StreamingModelTrainer(
                stream_df, encoder, output_dir
            ),
        ),
        local,
    )
    row_ids_df = spark.read.parquet(
        str(tmp_path / "out" / "training_rows" / "*")
    ).select("row_id")
    assert row_ids_df.count() == row_ids_df.distinct().count()
    assert_model_is_optimal(streams.stream_refit_logreg(spark, awkward_dir), local)


def test_model_is_not_published_until_both_classes_are_seen(
    spark, awkward_dir, tmp_path
):
    encoder = load_campaign_study(spark, awkward_dir).encoder
    campaigns_df = read_table(spark, awkward_dir, "new_campaigns")
    published = []
    for state in ("failed", "successful"):
        campaigns_df.where(campaigns_df.state == state).write.mode("append").parquet(
            str(tmp_path / "new_campaigns.parquet")
        )
        job = StreamingModelTrainer(
            stream_table(spark, str(tmp_path), "new_campaigns"),
            encoder,
            str(tmp_path / "out"),
        )
        job.start().awaitTermination()
        published.append(job.published.exists())
    assert published == [False, True]


def test_export_ingest_matches_batch(spark, awkward_dir, tmp_path):
    spark_ignored_paths = [".c.csv", "_b.csv", "_k=v.csv", "_old/e.csv", "at 03:20.csv"]
    files = export_files(awkward_dir) | dict.fromkeys(
        spark_ignored_paths, f"{HEADER}\n{make_csv_record()}"
    )
    files |= {f"empty {index}.csv": "" for index in range(9)}
    paths = sorted(files, reverse=True)

    def prepare_ingest_job(*new_paths):
        source_dir = write_files(
            tmp_path / "in box", {path: files[path] for path in new_paths}
        )
        return ExportIngest(spark, source_dir, str(tmp_path / "out"), files_per_batch=8)

    crash_before_commit(prepare_ingest_job(*paths[:6]))
    job = prepare_ingest_job(*paths[6:])
    schema = "path string, record_no bigint, " + ", ".join(
        map(" ".join, CAMPAIGN_COLUMNS.items())
    )
    records_df = create_local_dataframe(
        spark, brute_force.parse_typed_records(files), schema
    )
    assert_same_rows(
        job.catch_up(), prepare_finished_campaigns(records_df, "path", "record_no")
    )
    assert sorted(values(job.tables.file_report.read().select("path"))) == sorted(files)
    assert job.tables.quarantine.read().where("path = 'bad values.csv'").count() == 6
