"""File operations using the Hadoop FileSystem API, so paths resolve the same way as in ``spark.read``."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark's local properties are thread-local and inherited by child threads.
_SCOPE_PROPERTY = "oddsmith.scratch.scope"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Matches the string form of a Hadoop FileStatus. Only files have a length.
_STATUS = re.compile(
    r"/([^/]*); isDirectory=\w+(?:; length=(\d+))?[^/]*; modification_time=(-?\d+)"
)


class FileEntry(NamedTuple):
    """A file's relative ``path``, size in bytes, and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_scala_seq(spark: SparkSession, java_array):
    return _get_jvm_class(spark, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        java_array
    )


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the paths in a FileStatus array, fetched from the JVM in one call instead of one per file."""
    if statuses is None:
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = _to_scala_seq(spark, paths).mkString("\0")
    return joined.split("\0") if joined else []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, with the scheme and host that Spark would use."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _extract_paths(spark, file_system.listStatus(hadoop_path))
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return _extract_paths(spark, file_system.globStatus(hadoop_path))


def list_files(
    spark: SparkSession, folder: str, recursive: bool = True
) -> list[FileEntry]:
    """List the files under ``folder`` sorted by path, including those that Spark's readers skip.

    Makes one listing call per folder.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"The folder {folder} does not exist.")
    if file_system.getUri().getScheme() == "file":
        # Use the raw file system, because LocalFileSystem hides anything named like a checksum file.
        file_system = file_system.getLocal(file_system.getConf()).getRaw()
    files, pending_prefixes = [], [""]
    while pending_prefixes:
        prefix = pending_prefixes.pop()
        statuses = file_system.listStatus(
            _get_fs_and_path(spark, f"{folder}/{prefix}")[1]
        )
        for status in filter(
            None, _to_scala_seq(spark, statuses).mkString("\0").split("\0")
        ):
            name, size, modified = _STATUS.search(status).groups()
            if size:
                files.append(FileEntry(prefix + name, int(size), int(modified)))
            elif recursive:
                pending_prefixes.append(f"{prefix}{name}/")
    return sorted(files)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Set file listing parallelism to one task per core, unless the session already configures it.

    By default each path gets its own task, whose result is many times larger than the file entry it contains. The
    setting is left on the session, because a stream lists each micro-batch's files long after it is defined.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, spark.sparkContext.defaultParallelism)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if it exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder, deleted when the enclosing ``scratch_scope`` or the application exits."""
    scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    folder = f"{scope or _get_scratch_root(spark).rstrip('/')}/oddsmith-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    if not scope:
        file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block when it exits."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = create_scratch_folder(spark, "scope")
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        file_system, hadoop_path = _get_fs_and_path(spark, folder)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to ``ODDSMITH_SCRATCH_DIR`` and then the warehouse directory."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    root = os.environ.get("ODDSMITH_SCRATCH_DIR") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    if qualify_path(spark, root).startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", sc.master
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return root
