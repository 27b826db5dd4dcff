"""File and directory operations on any Hadoop file system that Spark is configured to access."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# File names that Spark treats as hidden, and the non-data artifacts left by output committers.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_COMMIT_ARTIFACT_PATTERN = re.compile("_SUCCESS|_temporary(-[0-9a-f]+)?")


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_hidden_or_empty_files(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, int, int]]:
    """Recursively yield (path, modification time in ms, size) for each hidden or empty file."""
    fs, hadoop_path = _resolve(spark, path)
    pending = [(hadoop_path, False)]
    while pending:
        directory, in_hidden_directory = pending.pop()
        for status in fs.listStatus(directory):
            entry = status.getPath()
            if _COMMIT_ARTIFACT_PATTERN.fullmatch(name := entry.getName()):
                continue
            is_hidden = in_hidden_directory or bool(
                _HIDDEN_FILE_PATTERN.fullmatch(name)
            )
            if status.isDirectory():
                pending.append((entry, is_hidden))
            elif is_hidden or not status.getLen():
                yield entry.toString(), status.getModificationTime(), status.getLen()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target path must not already exist."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


class TemporaryDirectory:
    """A new directory under ``parent``, deleted on application exit. ``parent`` is left intact."""

    def __init__(self, spark: SparkSession, parent: str):
        self._path = f"{parent.rstrip('/')}/cagebook-{unique_suffix()}"
        self._given_out: set[str] = set()
        make_directory(spark, self._path)
        fs, hadoop_path = _resolve(spark, self._path)
        fs.deleteOnExit(hadoop_path)

    def new_path(self) -> str:
        path = f"{self._path}/{unique_suffix()}"
        self._given_out.add(path)
        return path

    def take_back(self, spark: SparkSession, path: str) -> None:
        """Delete a path allocated by ``new_path``. Any other path raises ``KeyError``."""
        self._given_out.remove(path)
        fs, hadoop_path = _resolve(spark, path)
        fs.delete(hadoop_path, True)
