"""Cache stage outputs so that a restarted job can reuse them if its inputs are unchanged."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.sources.stored import StoredDocument, StoredTable

log = logging.getLogger(__name__)


def fingerprint(*parts: object) -> str:
    """Return a short hash of plain Python values that is stable across sessions."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def compute_content_digest(df: DataFrame) -> str:
    """Return an order-independent fingerprint of a DataFrame's rows."""
    return fingerprint(
        *df.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))).first()
    )


class StageCache:
    """A job's named stage outputs under ``folder``, each tagged with the fingerprint of the job's ``inputs``."""

    def __init__(self, spark: SparkSession, folder: str, inputs: str):
        self.spark = spark
        self.folder = folder
        self.inputs = inputs

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def is_done(self, name: str) -> bool:
        """Return whether the stage's latest committed version was built from the current inputs."""
        return StoredTable(self.spark, self.path(name)).latest_tag() == self.inputs

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the cached table, building it first if it is missing or stale."""
        store = StoredTable(self.spark, self.path(name))
        if self.is_done(name):
            log.info("Reusing %s.", store.path)
            return store.read()
        return store.replace(build(), self.inputs)

    def document(self, name: str, build: Callable[[], dict]) -> dict:
        """Return the cached document, building it first if it is missing or stale."""
        store = StoredDocument(self.spark, self.path(name))
        if self.is_done(name):
            log.info("Reusing %s.", store.path)
        else:
            store.save(build(), self.inputs)
        return store.load()
