"""Read a folder of CSV files as a DataFrame of records."""

import codecs
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.execution import core_count, create_local_dataframe
from oddsmith.sources import filesystem
from oddsmith.sources.csv_records import parse_split_files, parse_whole_files
from oddsmith.sources.filesystem import FileEntry
from oddsmith.sources.stages import fingerprint

# Larger files are read in parallel splits instead of by one task.
MAX_WHOLE_FILE_BYTES = 32 << 20
# Split size for files that Spark cannot read, which are read through PyArrow instead.
DIRECT_SPLIT_BYTES = 32 << 20
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

_SUFFIX = ".csv"
_TINY_FILE_BYTES = 1 << 20
_BYTES_PER_TASK = 64 << 20


def is_top_level_csv(path: Column) -> Column:
    """Check whether a relative path is a top-level file ending in ``.csv`` (case-sensitive)."""
    return path.endswith(_SUFFIX) & ~path.contains("/")


def spark_can_read(file: FileEntry) -> bool:
    """Return whether Spark's batch and streaming readers support the file.

    They skip empty files and hidden or temporary names, and fail on paths containing a colon.
    """
    is_hidden = any(
        name.startswith(("_", ".")) or name.endswith("._COPYING_")
        for name in file.path.split("/")
    )
    return file.size > 0 and not is_hidden and ":" not in file.path


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Return the path of each row's source file, relative to ``folder``."""
    prefix = (
        unquote(urlsplit(filesystem.qualify_path(spark, folder)).path).rstrip("/") + "/"
    )
    encoded = F.regexp_replace("_metadata.file_path", r"^[\w+.-]+:(//[^/]*)?", "")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded, F.lit(len(prefix) + 1)).alias("path")


@dataclass(frozen=True)
class CsvFolder:
    """A list of ``files`` under ``folder``, sorted by path. Reading them does not list or open any other file."""

    spark: SparkSession
    folder: str
    files: Sequence[FileEntry]

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, max_files: int | None = None
    ) -> "CsvFolder":
        """List all files recursively, or the first ``max_files`` top-level CSV files by name without recursing."""
        source = cls(
            spark,
            folder,
            filesystem.list_files(spark, folder, recursive=max_files is None),
        )
        return (
            source
            if max_files is None
            else replace(source, files=source._candidates()[:max_files])
        )

    @property
    def paths(self) -> DataFrame:
        """The ``path`` of every file, including empty, nested and non-CSV files."""
        return create_local_dataframe(
            self.spark, ([file.path] for file in self.files), "path string"
        )

    def fingerprint(self) -> str:
        """Return a hash that changes whenever a file is added, removed or modified."""
        return fingerprint(*self.files)

    def records(self, wanted: Sequence[str]) -> DataFrame:
        """Parse all top-level CSV files into records. See the ``csv_records`` module for the output schema."""
        small_files = []
        large_files = []
        unsupported_files = []
        for file in self._candidates():
            if spark_can_read(file):
                (
                    large_files if file.size > MAX_WHOLE_FILE_BYTES else small_files
                ).append(file)
            elif file.size:
                unsupported_files.append(file)
        records_df = parse_whole_files(self._whole_files(small_files), wanted)
        for files, read_lines in (
            (large_files, self._scanned_lines),
            (unsupported_files, self._directly_read_lines),
        ):
            if files:
                records_df = records_df.unionByName(
                    parse_split_files(read_lines(files), wanted)
                )
        return records_df

    def _candidates(self) -> list[FileEntry]:
        return [
            file
            for file in self.files
            if file.path.endswith(_SUFFIX) and "/" not in file.path
        ]

    def _whole_files(self, files: Sequence[FileEntry]) -> DataFrame:
        df = self._scan(files, "binaryFile", FILE_SCHEMA).select(
            relative_path(self.spark, self.folder), "content"
        )
        total_bytes = sum(file.size for file in files)
        num_cores = core_count(self.spark)
        if len(files) <= num_cores or total_bytes >= len(files) * _TINY_FILE_BYTES:
            return df
        # Spark bin-packs tiny files by count in size order. Repartition to avoid the resulting task skew.
        return df.repartition(max(num_cores, total_bytes // _BYTES_PER_TASK))

    def _scanned_lines(self, files: Sequence[FileEntry]) -> DataFrame:
        key_cols = (
            relative_path(self.spark, self.folder),
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        )
        df = self._scan(files, "text", "value string", lineSep="\n")
        return df.select(*key_cols, "value").toDF("path", "split", "line", "text")

    def _directly_read_lines(self, files: Sequence[FileEntry]) -> DataFrame:
        """Read lines through PyArrow on the executors, with the same columns as ``_scanned_lines``.

        Each line belongs to the split in which it starts.
        """
        folder = filesystem.qualify_path(self.spark, self.folder).replace(
            "s3a:", "s3:", 1
        )
        split_bytes = DIRECT_SPLIT_BYTES

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = fs.FileSystem.from_uri(folder)
            for split in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                with io.BufferedReader(
                    file_system.open_input_file(f"{root}/{split['path'][0]}")
                ) as stream:
                    lines = _read_split_lines(
                        stream, split["split"][0].as_py(), split_bytes
                    )
                yield split.append_column(
                    "lines", pa.array([lines], pa.list_(pa.binary()))
                )

        offsets = [
            (file.path, start)
            for file in files
            for start in range(0, file.size, split_bytes)
        ]
        num_partitions = max(
            min(len(offsets), core_count(self.spark)),
            sum(file.size for file in files) // _BYTES_PER_TASK,
        )
        splits_df = create_local_dataframe(
            self.spark, offsets, "path string, split bigint"
        ).repartition(num_partitions)
        lines_df = splits_df.mapInArrow(
            read_splits, "path string, split bigint, lines array<binary>"
        )
        return lines_df.select(
            "path",
            "split",
            F.posexplode(F.col("lines").cast("array<string>")).alias("line", "text"),
        )

    def _scan(
        self, files: Sequence[FileEntry], file_format: str, schema: str, **options: str
    ) -> DataFrame:
        filesystem.configure_listing_parallelism(self.spark)
        # Recursive lookup disables partition discovery for folders named like "year=2020".
        paths = [filesystem.escape_glob(f"{self.folder}/{file.path}") for file in files]
        return self.spark.read.load(
            paths, file_format, schema, recursiveFileLookup=True, **options
        )


def _read_split_lines(stream: io.BufferedReader, start: int, size: int) -> list[bytes]:
    if start:
        stream.seek(start - 1)
        stream.readline(size + 1)
    data = stream.read(start + size - stream.tell())
    if not data:
        return []
    if not data.endswith(b"\n"):
        data += stream.readline()
    return (
        (data if start else data.removeprefix(codecs.BOM_UTF8))
        .removesuffix(b"\n")
        .split(b"\n")
    )
