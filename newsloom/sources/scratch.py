"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession

from newsloom.functions.expressions import aliased_exprs
from newsloom.sources.files import ManagedFolder, qualify_path

# The size of a table's content in bytes, independent of file compression.
CONTENT_BYTES_EXPR = "nvl(sum(octet_length(string(struct(*)))), 0)"

_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_application_folders: dict[tuple[SparkContext, str], str] = {}
_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    key = (spark.sparkContext, checkpoint_dir)
    if key not in _application_folders:
        folder = ManagedFolder(spark, checkpoint_dir, "newsloom")
        folder.remove_on_exit()
        _application_folders.setdefault(key, folder.path)
    return _application_folders[key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, kept until the application ends."""
    return f"{_get_application_folder(spark)}/{label}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new folder under ``spark.checkpoint.dir``, which can be removed before the end."""
    return ManagedFolder(spark, _get_application_folder(spark), label)


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether an absolute path is in scratch space, which is deleted on application exit."""
    folders = list(_application_folders.values())
    return any(path.startswith(f"{qualify_path(spark, folder)}/") for folder in folders)


@contextmanager
def _use_job_folder(folder: ManagedFolder) -> Iterator[None]:
    token = _job_folder.set(folder.path)
    try:
        yield
    finally:
        _job_folder.reset(token)


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so that streams do not accumulate files."""
    folder = create_scratch_folder(spark, "job")
    try:
        with _use_job_folder(folder):
            yield
    finally:
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, truncating its lineage.

    Unlike a checkpoint, the Parquet copy has a known size and supports column pruning.
    """
    spark = rows.sparkSession
    job_path = _job_folder.get()
    path = f"{job_path}/{uuid4().hex}" if job_path else new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(rows: DataFrame, **figures: str) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute the aggregate metrics in ``figures`` during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, *aliased_exprs(**figures)))
    return materialized, observation.get


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest result."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def replace(self, rows: DataFrame, **figures: str) -> tuple[DataFrame, dict]:
        """Run ``materialize_with_metrics``, deleting the previous result only after it succeeds."""
        spark = rows.sparkSession
        folder = ManagedFolder(
            spark, _job_folder.get() or _get_application_folder(spark), "step"
        )
        with _use_job_folder(folder):
            result = materialize_with_metrics(rows, **figures)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return result


def with_known_size(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Record an upper bound on a DataFrame's size, as measured at write time."""
    _sizes[rows] = size_bytes
    return rows


def materialize_table_with_metrics(
    rows: DataFrame, **figures: str
) -> tuple[DataFrame, dict]:
    """Like ``materialize_table``, with additional metrics as in ``materialize_with_metrics``."""
    materialized, metrics = materialize_with_metrics(
        rows, size=CONTENT_BYTES_EXPR, **figures
    )
    return with_known_size(materialized, metrics["size"]), metrics


def materialize_table(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and record its size so that joins do not have to measure it."""
    return materialize_table_with_metrics(rows)[0]


def get_known_size(rows: DataFrame) -> int | None:
    """Return the size in bytes recorded by ``materialize_table``: 0 if empty, None if unknown."""
    return _sizes.get(rows)
