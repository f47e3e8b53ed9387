"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any file system the session can access.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = _resolve_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, source_path = _resolve_path(spark, path)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {path} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class AtomicFile:
    """A text file created atomically by renaming a temp file. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str, text: str):
        temp_path = f"{path}.{uuid4().hex}.draft"
        self._fs, self._location = _resolve_path(spark, path)
        stream = self._fs.create(_resolve_path(spark, temp_path)[1], False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        move(spark, temp_path, path)

    def remove(self) -> None:
        self._fs.delete(self._location, False)


class OwnedFolder:
    """A uniquely named folder under `parent`. Only folders owned this way are safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._fs, self._location = _resolve_path(spark, self.path)
        self._fs.mkdirs(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_children(self, names: Iterable[str]) -> None:
        for name in names:
            self._fs.delete(self._location.suffix(f"/{name}"), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
