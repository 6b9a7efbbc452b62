"""File and directory operations on any Hadoop-compatible file system. No table data is processed."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    path = _get_hadoop_path_class(spark)(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified `uri`, with its scheme and without a trailing slash."""
    fs, path = _resolve(spark, uri)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _resolve(spark, uri)
    return fs.exists(path)


def make_folder(spark: SparkSession, uri: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve(spark, uri)
    fs.mkdirs(path)


def list_folder(spark: SparkSession, uri: str) -> dict[str, int]:
    """Map non-hidden entry names to sizes, sorted by name. Empty if the directory is missing."""
    fs, path = _resolve(spark, uri)
    if not fs.exists(path):
        return {}
    sizes = {
        status.getPath().getName(): status.getLen() for status in fs.listStatus(path)
    }
    return {
        name: sizes[name] for name in sorted(sizes) if not name.startswith(("_", "."))
    }


def get_size_bytes(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _resolve(spark, uri)
    return fs.getContentSummary(path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, raising `FileExistsError` if `target` already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, uri: str, text: str) -> None:
    """Write a short string to a new file."""
    fs, path = _resolve(spark, uri)
    with closing(fs.create(path, False)) as file:
        file.write(text.encode())


def can_concatenate(spark: SparkSession, uri: str) -> bool:
    """Return whether the file system at `uri` supports native concatenation, as HDFS does."""
    fs, path = _resolve(spark, uri)
    return fs.hasPathCapability(path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, parts: Sequence[str], uri: str) -> None:
    """Natively concatenate `parts`, in order, into a new file in the same directory."""
    fs, path = _resolve(spark, uri)
    sources = spark.sparkContext._gateway.new_array(
        _get_hadoop_path_class(spark), len(parts)
    )
    for index, part in enumerate(parts):
        sources[index] = _get_hadoop_path_class(spark)(part)
    fs.create(path, False).close()
    fs.concat(path, sources)


def supports_multipart_upload(spark: SparkSession, uri: str) -> bool:
    """Return whether the file system at `uri` supports multipart uploads, as S3 does."""
    fs, path = _resolve(spark, uri)
    return fs.hasPathCapability(path, "fs.capability.multipart.uploader")


def generate_unique_name(label: str) -> str:
    """Return a unique directory name that sorts by creation time."""
    return f"{label}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under `parent`, and delete anything left there on exit."""
    uri = f"{parent}/{generate_unique_name('staging')}"
    fs, path = _resolve(spark, uri)
    try:
        yield uri
    finally:
        fs.delete(path, True)


class SessionFolder:
    """A temporary directory under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.uri = f"{parent}/{generate_unique_name(label)}"
        self._system, self._path = _resolve(spark, self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
