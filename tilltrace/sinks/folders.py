"""Hadoop file system helpers and scratch space in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tilltrace.session import defaults, is_local

# Shuffle files are not read again after materialization, so they can be cleaned up immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_parent: ContextVar[str | None] = ContextVar("scratch_parent", default=None)


class HadoopFolder:
    """Small-file access to a folder via the Hadoop FileSystem API, using session credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to this folder."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def exists(self, name: str) -> bool:
        """Return whether the named entry exists in this folder."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"another writer has already published {self.path}/{name}"
            )

    def new_child(self) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._child(f"tilltrace-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        child = self._child(f"tilltrace-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    In local mode, falls back to the system temp directory if none is configured.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for data that need not outlive the application."""
    if parent := _scratch_parent.get():
        return f"{parent}/{uuid.uuid4().hex}"
    return HadoopFolder(spark, get_shared_folder(spark)).new_child()


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit, to limit storage use in long jobs."""
    with HadoopFolder(spark, get_shared_folder(spark)).temporary_child() as parent:
        token = _scratch_parent.set(parent)
        try:
            yield
        finally:
            _scratch_parent.reset(token)


def _stored(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so it survives executor loss."""
    return _stored(df, new_scratch_folder(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch data."""
    path = new_scratch_folder(spark)
    with short_lived_scratch(spark):
        return _stored(compute(), path)


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count, without an extra pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
