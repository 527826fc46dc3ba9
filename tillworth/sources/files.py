"""Helpers for any Hadoop-compatible file system that the Spark session can access."""

import posixpath
import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def contains(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the path is a folder containing ``name``. HDFS rejects lookups under a file path."""
    return not is_file(spark, folder) and exists(spark, f"{folder}/{name}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        filter(
            _is_visible,
            (status.getPath().getName() for status in fs.listStatus(hadoop_path)),
        )
    )


def find_any_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the first data file found at or under a path or glob, without a full listing."""
    fs, hadoop_path = _locate(spark, pattern)
    for match in fs.globStatus(hadoop_path) or []:
        statuses = fs.listFiles(match.getPath(), True)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if _is_visible(name):
                return name
    return None


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.resolvePath(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_file(spark, path).decode()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using ``create_file``."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, contents: bytes) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{posixpath.dirname(path) or '.'}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(contents)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder with a single rename. Raise ``FileExistsError`` if the destination exists."""
    fs, hadoop_path = _locate(spark, new_path)
    fs.mkdirs(fs.makeQualified(hadoop_path).getParent())
    if fs.exists(hadoop_path) or not fs.rename(_locate(spark, path)[1], hadoop_path):
        raise FileExistsError(f"{new_path} exists already.")


class TemporaryFolder:
    """A new, uniquely named folder, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tillworth-{uuid.uuid4().hex}"
        self._store, self._location = _locate(spark, self.path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._store.cancelDeleteOnExit(self._location)
        self._store.delete(self._location, True)
