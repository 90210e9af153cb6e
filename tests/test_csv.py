"""Tests for reading CSV folders, using Python's CSV reader as the reference."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from oddsmith.execution import core_count, materialize
from oddsmith.sources import csv_folder, csv_scan
from oddsmith.sources.csv_folder import CsvFolder
from oddsmith.sources.csv_records import unquote
from oddsmith.sources.csv_scan import CsvScan
from oddsmith.sources.tables import CAMPAIGN_COLUMNS
from tests import brute_force
from tests.awkward_tables import (
    HEADER,
    EDGE_CASE_FILES,
    make_csv_record,
    export_files,
    write_files,
)
from tests.comparing import values


@pytest.fixture(params=["whole files", "split files"])
def either_reader(request, monkeypatch, set_conf):
    """Run a test with the defaults, then with nearly every file treated as large and read in small splits."""
    if request.param == "split files":
        monkeypatch.setattr(csv_folder, "MAX_WHOLE_FILE_BYTES", 2)
        monkeypatch.setattr(csv_folder, "DIRECT_SPLIT_BYTES", 37)
        set_conf("spark.sql.files.maxPartitionBytes", "1500")
        set_conf("spark.sql.files.openCostInBytes", "0")


def make_random_csv(seed: int) -> str:
    """Generate CSV records with embedded quotes, commas and line breaks. Some records are longer than a split."""
    rng = random.Random(seed)

    def make_field() -> str:
        if rng.random() < 0.4:
            return rng.choice(
                ["", "plain", '12" vinyl', 'a""b', "back\\", " ", "é\U0001f600"]
            )
        text = "".join(
            rng.choices(
                ['""', ",", "\n", "\r\n", "\n\n", "x", "yz ", "\\"],
                k=rng.choice([0, 3, 9]),
            )
        )
        return f'"{text}{"long\n" * 900 * (rng.random() < 0.004)}"'

    endings = rng.choices(["\n", "\r\n", "\n\r\n"], k=600)
    lines = [
        ",".join(make_field() for _ in range(rng.randint(1, 4))) + ending
        for ending in endings
    ]
    return '\ufeff"a","b\n"\n' + "".join(lines) + "no,line,end"


@pytest.mark.usefixtures("either_reader")
def test_record_parsing_matches_python_csv_reader(spark, tmp_path):
    files = {
        f"{name}.csv": make_random_csv(seed)
        for seed, name in enumerate(["0", "1", "2", "_3"])
    }
    records_df = CsvFolder.of(spark, write_files(tmp_path, files)).records(
        ["b\n", "c", "a"]
    )
    actual_df = records_df.select(
        "path", "record_no", "positions", F.transform("fields", unquote)
    )
    assert sorted(values(actual_df)) == [
        (path, record_no, [2, 0, 1], fields)
        for path, content in files.items()
        for record_no, fields in enumerate(brute_force.parse_csv_records(content))
    ]


@pytest.mark.usefixtures("either_reader")
def test_typed_rows(spark, awkward_dir, tmp_path):
    files = export_files(awkward_dir)
    scan = CsvScan.of(
        CsvFolder.of(spark, write_files(tmp_path / "a [folder] 100%", files)),
        CAMPAIGN_COLUMNS,
    )
    assert values(
        scan.rows().orderBy("path", "record_no")
    ) == brute_force.parse_typed_records(files)


@pytest.mark.usefixtures("either_reader")
def test_reports_every_file_and_quarantines_bad_records(spark, tmp_path):
    scan = CsvScan.of(
        CsvFolder.of(spark, write_files(tmp_path, EDGE_CASE_FILES)), CAMPAIGN_COLUMNS
    )
    assert sorted(values(scan.report())) == [
        ("Upper first.csv", "accepted", None, 3, 0),
        ("a+b 100% [é] {1}.csv", "accepted", None, 1, 0),
        ("bad values.csv", "accepted", None, 7, 6),
        ("blank.csv", "rejected", HEADER, None, None),
        ("empty.csv", "rejected", HEADER, None, None),
        ("folder.csv/nested.csv", "skipped", None, None, None),
        ("header only.csv", "accepted", None, 0, 0),
        ("misspelled.csv", "rejected", "goal", None, None),
        ("shouting.CSV", "skipped", None, None, None),
        ("year=2020/nested.csv", "skipped", None, None, None),
    ]
    quarantine_df = scan.quarantine().select(
        "record_no", "bad_fields", "bad_column", "bad_value", "staff_pick"
    )
    assert sorted(values(quarantine_df)) == [
        (1, 7, "backers_count", "backers_count", "staff_pick"),
        (2, 2, "goal", "5,000", "maybe"),
        (3, 1, "backers_count", "9223372036854775808", "false"),
        (4, 1, "backers_count", " 1", "false"),
        (5, 1, "goal", "Infinity", "false"),
        (6, 1, "goal", "1d", "false"),
    ]


@pytest.mark.parametrize("cap", [None, 2])
def test_reads_and_reports_file_names_unsupported_by_spark(spark, tmp_path, cap):
    loaded_paths = [".c.csv", "_b.csv", "a.csv", "at 03:20:00.csv"]
    skipped_paths = [".e.csv.crc", "_old/e.csv", "f.csv._COPYING_", "sub/_d.csv"]
    folder = write_files(
        tmp_path, dict.fromkeys(loaded_paths + skipped_paths, "a\n1\n")
    )
    scan = CsvScan.of(CsvFolder.of(spark, folder, cap), {"a": "bigint"})
    assert sorted(values(scan.rows())) == [(path, 1, 1) for path in loaded_paths[:cap]]
    expected = dict.fromkeys(loaded_paths[:cap], "accepted") | dict.fromkeys(
        [] if cap else skipped_paths, "skipped"
    )
    assert sorted(values(scan.report().select("path", "status"))) == sorted(
        expected.items()
    )


def test_unselected_files_are_not_opened(spark, tmp_path):
    listing = CsvFolder.of(
        spark,
        write_files(tmp_path, {"it's.csv": "a\n1", "other.csv": "a\n2"}),
        max_files=1,
    )
    (tmp_path / "other.csv").unlink()
    assert values(CsvScan.of(listing, {"a": "bigint"}).rows()) == [("it's.csv", 1, 1)]


def test_row_numbering_skips_bad_records_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_scan, "_STRETCH", 4)
    row_ids = iter(range(1, 1000))
    files = {
        f"{n}.csv": "a"
        + "".join(f"\n{next(row_ids) if r % n else 'x'}" for r in range(20))
        for n in (1, 2, 7)
    }
    scan = CsvScan.of(
        CsvFolder.of(spark, write_files(tmp_path, files)), {"a": "bigint"}
    )
    numbered_df = replace(scan, checked=materialize(scan.checked)).numbered_rows()
    assert not re.search(
        r"\bExchange |Sort |Window",
        numbered_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert sorted(values(numbered_df.select("row_id", "a"))) == [
        (n, n) for n in range(1, next(row_ids))
    ]


def test_very_long_fields_and_very_wide_records(spark, tmp_path):
    text = 'say "hi",\n' * 100_000
    content = f'{"other," * 30_000}text\n{"," * 30_000}"{text.replace('"', '""')}"\n'
    scan = CsvScan.of(
        CsvFolder.of(spark, write_files(tmp_path, {"a.csv": content})),
        {"text": "string"},
    )
    assert values(scan.rows()) == [("a.csv", 1, text)]


@pytest.mark.parametrize(
    ("cap", "chosen"),
    [(0, []), (2, ["a.csv", "b.csv"]), (9, ["a.csv", "b.csv", "c [1].csv"])],
)
def test_only_csv_files_count_toward_max_files(spark, tmp_path, cap, chosen):
    content = f"{HEADER}\n{make_csv_record()}\n"
    files = dict.fromkeys(
        ["c [1].csv", "b.csv", "0.txt", "D.CSV", "0.csv/inner.csv"], content
    ) | {"a.csv": ""}
    scan = CsvScan.of(
        CsvFolder.of(spark, write_files(tmp_path, files), cap), CAMPAIGN_COLUMNS
    )
    assert sorted(values(scan.paths)) == chosen
    assert sorted(values(scan.rows().select("path"))) == chosen[1:]


def test_normal_sized_files_are_read_without_shuffle_or_python_udfs(spark, tmp_path):
    files = {
        f"{i}.csv": HEADER + f"\n{make_csv_record()}" * 12_000
        for i in range(core_count(spark) + 1)
    }
    df = CsvScan.of(
        CsvFolder.of(spark, write_files(tmp_path, files)), CAMPAIGN_COLUMNS
    ).rows()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_unevenly_sized_small_files_do_not_skew_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_folder, "core_count", lambda _: 8)
    files = {f"{i}.csv": "a" + "\n1" * (500 if i < 16 else 1) for i in range(300)}
    df = CsvScan.of(
        CsvFolder.of(spark, write_files(tmp_path, files)), {"a": "bigint"}
    ).rows()
    assert max(Counter(values(df.select(F.spark_partition_id()))).values()) < 3000
