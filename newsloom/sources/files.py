"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


@cache
def _get_java_class(context: SparkContext, name: str) -> JavaClass:
    return getattr(context._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark.sparkContext, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so that all readers resolve it alike."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(statuses[i].getPath().getName() for i in range(len(statuses)))


def get_last_name(spark: SparkSession, folder: str) -> str | None:
    """Return the name that sorts last in a folder, without fetching the others from the JVM."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/*")
    statuses = fs.globStatus(pattern)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


class InputFile(NamedTuple):
    uri: str
    size: int
    modified: int


def list_input_files(df: DataFrame, max_bytes: int) -> list[InputFile]:
    """List a DataFrame's input files, stopping once their total size exceeds ``max_bytes``."""
    spark = df.sparkSession
    input_files, total_bytes = [], 0
    # DataFrame.inputFiles would fetch every path up front, and a large table has millions.
    for uri in df._jdf.inputFiles():
        fs, hadoop_path = _get_fs_and_path(
            spark, _get_java_class(spark.sparkContext, "java.net.URI")(uri)
        )
        status = fs.getFileStatus(hadoop_path)
        input_files.append(
            InputFile(uri, status.getLen(), status.getModificationTime())
        )
        total_bytes += input_files[-1].size
        if total_bytes > max_bytes:
            break
    return input_files


def get_input_size(df: DataFrame, max_bytes: int) -> int:
    """Sum a DataFrame's input file sizes, stopping once the total exceeds ``max_bytes``."""
    return sum(file.size for file in list_input_files(df, max_bytes))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename_to_final(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written file or folder to its final path, which must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_get_fs_and_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not rename {temp_path} to {path}")


class ManagedFolder:
    """A newly created folder with a random name. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)
