"""End-to-end job tests, from a folder of CSV files to stored results."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsmith import cli
from oddsmith.plans import incremental_load, jobs
from oddsmith.plans.classifier import SuccessClassifier
from oddsmith.plans.exports import ExportLoader
from oddsmith.plans.incremental_load import ExportTables
from oddsmith.plans.screening import BALANCED, CENTERED
from oddsmith.queries import components, features_sql, models, screening, screening_sql
from oddsmith.sources import csv_folder
from oddsmith.sources.stored import StoredTable
from oddsmith.sources.tables import CAMPAIGN_COLUMNS
from tests import brute_force
from tests.awkward_tables import HEADER, make_csv_record, export_files, write_files
from tests.comparing import assert_matches_sql, values


@pytest.fixture(scope="module")
def files(awkward_dir):
    return export_files(awkward_dir)


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("exports"), files)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    """Create a shared output folder so that the jobs reuse the results of their common initial stages."""
    return tmp_path_factory.mktemp("results")


@pytest.fixture(scope="module")
def loaded_dir(files, awkward_dir, tmp_path_factory):
    """Create a data folder whose ``campaigns`` table holds the export records as parsed in plain Python."""
    target_dir = shutil.copytree(
        awkward_dir, tmp_path_factory.mktemp("loaded"), dirs_exist_ok=True
    )
    numbered_records = enumerate(brute_force.parse_typed_records(files), 1)
    records = [
        dict(zip(CAMPAIGN_COLUMNS, record[2:]), row_id=row_id)
        for row_id, record in numbered_records
    ]
    pq.write_table(pa.Table.from_pylist(records), target_dir / "campaigns.parquet")
    return str(target_dir)


def list_committed_versions(output_dir):
    return sorted(output_dir.rglob("_SUCCESS"))


def test_row_ids_follow_path_and_record_order(spark, files, folder, output):
    records_df = ExportLoader(spark, folder, str(output)).records().orderBy("row_id")
    assert values(records_df) == [
        (row_id, *record)
        for row_id, record in enumerate(brute_force.parse_typed_records(files), 1)
    ]
    report_df, quarantine_df = (
        StoredTable(spark, str(output / name)).read()
        for name in ("file_report", "quarantine")
    )
    assert report_df.count() == len(files)
    assert values(report_df.groupBy().sum("records")) == [
        records_df.count() + quarantine_df.count()
    ]


def test_feature_table(spark, folder, output, loaded_dir, caplog):
    features_df, encoder = jobs.feature_table_job(spark, folder, str(output))
    assert features_df.columns == ["row_id", "label", *encoder.names]
    expected_sql = (
        f"SELECT row_id, label, feature, value FROM ({features_sql.LONG_FEATURES})"
    )
    assert_matches_sql(encoder.unpivot(features_df), expected_sql, loaded_dir)
    assert "files were rejected" in caplog.text


def test_screening(spark, folder, output, loaded_dir):
    leaderboards_df = jobs.screening_job(spark, folder, str(output), method=CENTERED)
    assert_matches_sql(leaderboards_df, screening_sql.FEATURE_LEADERBOARDS, loaded_dir)
    bic_df = (
        jobs.screening_job(spark, folder, str(output), method=BALANCED)
        .where("metric = 'bic'")
        .orderBy("rank")
    )
    expected = values(
        screening.screen_balanced(spark, loaded_dir).selectExpr(
            "round(test_bic, 9)", "feature"
        )
    )
    assert values(bic_df.selectExpr("round(mean, 9)", "feature")) == sorted(expected)
    assert StoredTable(spark, str(output / "balanced_holdout")).read().count() == len(
        expected
    )


def test_embedding_job_preserves_neighborhoods_and_is_idempotent(
    spark, folder, output, loaded_dir
):
    local = brute_force.LocalStudy(loaded_dir)
    embedding = (
        jobs.embedding_job(spark, folder, str(output)).toPandas().sort_values("row_id")
    )
    assert (list(embedding.row_id), list(embedding.label)) == (
        list(local.ids),
        list(local.y),
    )
    brute_force.assert_keeps_neighborhoods(
        local.x, embedding[["umap1", "umap2"]].to_numpy()
    )
    versions_before = list_committed_versions(output)
    assert np.array_equal(
        jobs.embedding_job(spark, folder, str(output)).toPandas().sort_values("row_id"),
        embedding,
    )
    assert list_committed_versions(output) == versions_before


def test_pca_job_matches_queries_and_is_idempotent(spark, folder, output, loaded_dir):
    def collect_metrics(df, section, key_expr, value_expr, condition="true"):
        pairs = values(
            df.where(condition).selectExpr(f"string({key_expr})", value_expr)
        )
        return {(section, key): value for key, value in pairs}

    report_df = models.pca_logreg_report(spark, loaded_dir)
    expected = {
        **collect_metrics(
            components.pca_variance_curve(spark, loaded_dir),
            "variance",
            "component",
            "cumulative",
        ),
        **collect_metrics(
            components.pca_top_loadings(spark, loaded_dir),
            "loading",
            "feature",
            "loading",
        ),
        **collect_metrics(
            models.component_sweep(spark, loaded_dir),
            "sweep",
            "20",
            "test_accuracy",
            "n_components = 20",
        ),
        **collect_metrics(
            models.grid_search(spark, loaded_dir),
            "grid",
            "'best_accuracy'",
            "mean_accuracy",
            "rank = 1",
        ),
        **collect_metrics(report_df, "final", "split || '_accuracy'", "accuracy"),
        **collect_metrics(
            screening.screen_balanced(spark, loaded_dir),
            "screening",
            "feature",
            "test_balanced_accuracy",
        ),
    }
    for metric in ("precision", "recall", "f1"):
        expected |= collect_metrics(
            report_df, "report", f"'{metric}_' || label", metric, "split = 'test'"
        )

    actual = sorted(values(jobs.pca_job(spark, folder, str(output))))
    assert actual == [
        (*key, pytest.approx(expected[key], abs=1e-5)) for key in sorted(expected)
    ]
    assert (
        SuccessClassifier.load(spark, str(output / "final_model")).model.pca.axes.shape[
            0
        ]
        == 20
    )
    versions_before = list_committed_versions(output)
    assert sorted(values(jobs.pca_job(spark, folder, str(output)))) == actual
    assert list_committed_versions(output) == versions_before


def test_reloads_when_files_or_max_files_change(spark, tmp_path):
    def load_and_count(max_files=None, **record_counts):
        exports = {
            f"{name}.csv": HEADER + f"\n{make_csv_record()}" * n
            for name, n in record_counts.items()
        }
        folder = write_files(tmp_path / "in", exports)
        return (
            ExportLoader(spark, folder, str(tmp_path / "out"), max_files)
            .records()
            .count()
        )

    assert [
        load_and_count(a=1),
        load_and_count(a=2, b=4),
        load_and_count(max_files=1),
    ] == [1, 6, 2]


def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, files, tmp_path, monkeypatch
):
    files = files | dict.fromkeys(
        [".c.csv", "_b.csv"], f"{HEADER}\n{make_csv_record()}"
    )

    def stage_files(paths):
        folder = write_files(tmp_path / "in", {path: files[path] for path in paths})
        return ExportTables(spark, folder, str(tmp_path / "out"))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    interrupted_tables = stage_files(sorted(files)[::2])
    monkeypatch.setattr(interrupted_tables.file_report, "append", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        interrupted_tables.load_new_files(files_per_batch=5)
    assert interrupted_tables.records.read().count() > 0

    tables = stage_files(sorted(files)[1::2])
    assert tables.load_new_files(files_per_batch=7) == len(files) - 5
    assert tables.load_new_files() == 0
    assert values(
        tables.records.read().orderBy("path", "record_no")
    ) == brute_force.parse_typed_records(files)
    assert sorted(values(tables.file_report.read().select("path"))) == sorted(files)


def test_batches_share_one_file_listing_and_clean_up_checkpoints(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_folder, "MAX_WHOLE_FILE_BYTES", 2)
    listing_calls = []
    list_files = incremental_load.list_files
    monkeypatch.setattr(
        incremental_load,
        "list_files",
        lambda *args: listing_calls.append(args) or list_files(*args),
    )
    folder = write_files(
        tmp_path / "in",
        dict.fromkeys(["a.csv", "b.csv"], f"{HEADER}\n{make_csv_record()}"),
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    assert (
        ExportTables(spark, folder, str(tmp_path / "out")).load_new_files(
            files_per_batch=1
        )
        == 2
    )
    assert len(listing_calls) == 1 and set(checkpoint_dir.iterdir()) == entries_before


def test_batch_is_parsed_and_cached_before_parallel_writes(
    spark, tmp_path, monkeypatch, caplog
):
    def get_cached_fractions():
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            info.id(): info.numCachedPartitions() / info.numPartitions()
            for info in rdd_infos
        }

    def spy_in_parallel(*steps):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        cached_fractions.extend(
            fraction
            for rdd_id, fraction in get_cached_fractions().items()
            if rdd_id not in cached_before
        )
        return in_parallel(*steps)

    cached_fractions = []
    cached_before = get_cached_fractions()
    in_parallel = incremental_load.in_parallel
    monkeypatch.setattr(incremental_load, "in_parallel", spy_in_parallel)
    # Synthetic data: a duplicated record, a record with an invalid goal, and two files without records.
    records = [
        HEADER,
        make_csv_record(blurb=""),
        make_csv_record(blurb=""),
        make_csv_record(goal="much"),
    ]
    folder = write_files(
        tmp_path / "in",
        {"a.csv": "\n".join(records), "empty.csv": "", "header.csv": HEADER},
    )
    tables = ExportTables(spark, folder, str(tmp_path / "out"))
    tables.load_new_files()
    assert values(tables.records.read().select("record_no", "blurb")) == [
        (1, None),
        (2, None),
    ]
    assert values(tables.quarantine.read().select("record_no", "bad_value")) == [
        (3, "much")
    ]
    assert "1 files were rejected and 1 records quarantined." in caplog.text
    assert cached_fractions == [1, 1]


def test_empty_folder_yields_empty_tables_and_missing_folder_raises(spark, tmp_path):
    (tmp_path / "in").mkdir()
    tables = ExportTables(spark, str(tmp_path / "in"), str(tmp_path / "grown"))
    assert tables.load_new_files() == tables.records.read().count() == 0
    assert (
        ExportLoader(spark, str(tmp_path / "in"), str(tmp_path / "loaded"))
        .records()
        .count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        ExportLoader(
            spark, str(tmp_path / "typo"), str(tmp_path / "loaded"), max_files=5
        )


def test_cli_runs_job_and_shows_stored_table(spark, folder, tmp_path, capsys):
    cli.main(["load", folder, str(tmp_path), "--max-files", "1"])
    cli.main(["show", str(tmp_path / "file_report")])
    stdout = capsys.readouterr().out
    assert "Upper first.csv|accepted" in stdout and "bad values.csv" not in stdout
