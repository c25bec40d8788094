"""Shared storage for intermediate tables, and small-file I/O on any Hadoop file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardline.errors import UsageError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class TempFolder:
    """A uniquely named temporary directory owned by this run. The library deletes no other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._hadoop_path = _get_filesystem_and_path(
            spark, self.path
        )

    def create(self) -> str:
        """Create the directory for tasks that write files directly, and return its fully qualified URI."""
        self._file_system.mkdirs(self._hadoop_path)
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


_scoped_folders: ContextVar[list[TempFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the library's path under the shared checkpoint directory, which must be set except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise UsageError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp())
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/wardline"


def materialize(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to shared storage so it is computed only once, and return the stored copy.

    This truncates the lineage, survives executor loss and, unlike caching, allows column pruning downstream.
    The copy is deleted when the enclosing ``scratch_scope`` exits or, if there is none, when the application ends.
    """
    spark = table.sparkSession
    folder = TempFolder(spark, get_shared_folder(spark), purpose)
    table.write.parquet(folder.path)
    folder.remove_at_exit()
    if (scope_folders := _scoped_folders.get()) is not None:
        scope_folders.append(folder)
    return spark.read.schema(table.schema).parquet(folder.path)


def observe_metrics(
    table: DataFrame, **figures: Column
) -> tuple[DataFrame, Observation]:
    """Return the table and an ``Observation`` that collects metrics during the write, without an extra pass."""
    observation = Observation()
    return (
        table.observe(
            observation, *(metric.alias(name) for name, metric in figures.items())
        ),
        observation,
    )


def materialize_observed(
    table: DataFrame, purpose: str, **figures: Column
) -> tuple[DataFrame, dict]:
    """Materialize a table and return the stored copy and the metrics observed during the write."""
    table, observation = observe_metrics(table, **figures)
    return materialize(table, purpose), observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block on exit. Intended for streaming and other long-running applications."""
    folders: list[TempFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def list_files(
    spark: SparkSession, pattern: str
) -> Iterator[tuple[str, list[str], int]]:
    """Yield the path, relative path components and size in bytes of every file at or under a glob match."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    for match in file_system.globStatus(path) or ():
        root = match.getPath().toString()
        files = file_system.listFiles(match.getPath(), True)
        while files.hasNext():
            status = files.next()
            file = status.getPath().toString()
            yield file, file.removeprefix(root).split("/")[1:] or [
                file.rpartition("/")[2]
            ], status.getLen()


def get_folder_size(spark: SparkSession, folder: str) -> int:
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def write_note(spark: SparkSession, file: str, text: str) -> None:
    """Create or overwrite a small metadata file."""
    write_file(spark, file, text.encode())


def write_file(spark: SparkSession, file: str, contents: bytes) -> None:
    file_system, path = _get_filesystem_and_path(spark, file)
    stream = file_system.create(path, True)
    try:
        stream.write(contents)
    finally:
        stream.close()


def read_text_file(spark: SparkSession, file: str) -> str | None:
    """Return the text of a small metadata file, or None if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, file)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
