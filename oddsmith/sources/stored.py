"""Versioned tables and documents with atomic writes.

Every write goes to a new numbered folder, such as ``000003-add-batch7``, and is committed only once that folder
contains Spark's ``_SUCCESS`` marker. Nothing is overwritten or deleted, so readers see either the old or the
new content, even on object stores. Concurrent writers to the same location are not supported.
"""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators.tables import get_latest_per_key
from oddsmith.sources import filesystem

_SUCCESS_MARKER = "_SUCCESS"
_KEY_METADATA_NAME = "keyed_by"
_VERSION_NAME = re.compile(r"(\d+)-(full|add)-([\w.-]*)")


class _Version(NamedTuple):
    number: int
    kind: str
    tag: str

    @property
    def name(self) -> str:
        return f"{self.number:06d}-{self.kind}-{self.tag}"


def _parse_versions(names: Sequence[str]) -> list[_Version]:
    matches = filter(None, map(_VERSION_NAME.fullmatch, names))
    return sorted(_Version(int(match[1]), match[2], match[3]) for match in matches)


class _VersionedStore:
    """Manages the version folders under one path. A version's tag identifies the input it was built from."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return bool(self._finished())

    def latest_tag(self) -> str | None:
        committed = self._finished()
        return committed[-1].tag if committed else None

    def has_tag(self, tag: str) -> bool:
        return any(version.tag == tag for version in self._finished())

    def _finished(self) -> list[_Version]:
        markers = filesystem.glob(
            self.spark, f"{filesystem.escape_glob(self.path)}/*/{_SUCCESS_MARKER}"
        )
        return _parse_versions([marker.split("/")[-2] for marker in markers])

    def _current_folders(self) -> list[str]:
        """Return the folders of the latest full snapshot and all later appends, deduplicated by tag."""
        committed = self._finished()
        if not committed:
            raise FileNotFoundError(f"Nothing is stored at {self.path}.")
        last_snapshot = max(
            (version.number for version in committed if version.kind == "full"),
            default=0,
        )
        current = {
            version.tag or version.number: version
            for version in committed
            if version.number >= last_snapshot
        }
        return [self._folder(version) for version in current.values()]

    def _next_number(self) -> int:
        all_versions = _parse_versions(
            filesystem.list_child_names(self.spark, self.path)
        )
        return all_versions[-1].number + 1 if all_versions else 1

    def _new_folder(self, kind: str, tag: str) -> str:
        version = _Version(self._next_number(), kind, tag)
        if not _VERSION_NAME.fullmatch(version.name):
            raise ValueError(
                f"A tag may hold only letters, digits, '_', '.' and '-', unlike {tag!r}."
            )
        return self._folder(version)

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/{version.name}"


class StoredDocument(_VersionedStore):
    """A small JSON document, such as a fitted model."""

    def save(self, content: dict, tag: str = "") -> None:
        folder = self._new_folder("full", tag)
        filesystem.write_text(
            self.spark, f"{folder}/document.json", json.dumps(content)
        )
        filesystem.write_text(self.spark, f"{folder}/{_SUCCESS_MARKER}", "")

    def load(self) -> dict:
        return json.loads(
            filesystem.read_bytes(
                self.spark, f"{self._current_folders()[-1]}/document.json"
            )
        )


class StoredTable(_VersionedStore):
    """A Parquet table that can be replaced or appended to."""

    def read(self) -> DataFrame:
        return self.spark.read.parquet(
            *map(filesystem.escape_glob, self._current_folders())
        )

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table's contents with ``rows`` and return a DataFrame that reads the new snapshot."""
        folder = self._write(rows, "full", tag)
        return self.spark.read.schema(rows.schema).parquet(
            filesystem.escape_glob(folder)
        )

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append ``rows``. The write is skipped if ``tag`` is already committed, so tagged replays are idempotent."""
        if not (tag and self.has_tag(tag)):
            self._write(rows, "add", tag)

    def _write(self, rows: DataFrame, kind: str, tag: str) -> str:
        folder = self._new_folder(kind, tag)
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        return folder


class KeyedTable(_VersionedStore):
    """A merge-on-read Parquet table that keeps the latest row per key, by ``newest_by`` and then write order.

    An upsert appends only its own rows, and reads deduplicate by key. Once ``max_parts`` writes have
    accumulated, the next upsert compacts them into one snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_parts: int = 16,
    ):
        super().__init__(spark, path)
        self.keys = keys
        self.newest_by = newest_by
        self.max_parts = max_parts
        self._parts = StoredTable(spark, path)
        self._description = StoredDocument(spark, f"{path}/{_KEY_METADATA_NAME}")

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``keys_df``, which has a subset of the key columns."""
        parts_df = self._parts.read()
        filtered_df = (
            parts_df
            if keys_df is None
            else parts_df.join(keys_df, keys_df.columns, "semi")
        )
        return self._winners(filtered_df).drop("_write_no", "_present")

    def upsert(self, rows: DataFrame, replacing: DataFrame | None = None) -> None:
        """Insert rows with new keys and fully replace rows with existing keys. The operation is idempotent.

        If the table has no ``newest_by``, keys in ``replacing`` but not in ``rows`` are deleted in the same commit.
        """
        if not self._description.exists():
            self._description.save(
                {"keys": list(self.keys), "newest_by": list(self.newest_by)}
            )
        rows = rows.withColumn("_present", F.lit(True))
        if replacing is not None:
            rows = rows.unionByName(
                replacing.withColumn("_present", F.lit(False)), allowMissingColumns=True
            )
        rows = rows.withColumn("_write_no", F.lit(self._next_number()))
        if self.exists() and len(self._current_folders()) >= self.max_parts:
            self._parts.replace(self._winners(rows.unionByName(self._parts.read())))
        else:
            self._parts.append(rows)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return get_latest_per_key(
            rows, self.keys, [*self.newest_by, "_write_no", "_present"]
        ).where("_present")


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the ``KeyedTable`` or ``StoredTable`` at ``path``."""
    key_metadata = StoredDocument(spark, f"{path}/{_KEY_METADATA_NAME}")
    return (
        KeyedTable(spark, path, **key_metadata.load())
        if key_metadata.exists()
        else StoredTable(spark, path)
    ).read()
