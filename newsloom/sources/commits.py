"""Commit markers that track each table's visible batches and each job's progress.

Tables are append-only: each write adds a *batch* with a higher ID. A job commits by writing one
small marker file, which makes its batches visible atomically across all tables. Only the latest
marker is ever read.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

from newsloom.sources import files

# Batch IDs for job n are offset by n * BATCHES_PER_JOB.
BATCHES_PER_JOB = 1_000_000


@dataclass
class BatchRange:
    """A table's visible batches, ``first`` to ``last``. ``replaced`` sets the start per period."""

    columns: dict[str, str] = field(default_factory=dict)
    first: int = 0
    last: int = 0
    replaced: dict[str, int] = field(default_factory=dict)


@dataclass
class CommitMarker:
    """The latest commit. ``abandoned`` lists earlier jobs that wrote data but never committed."""

    version: int = 0
    last_batch: int = 0
    abandoned: list[int] = field(default_factory=list)
    tables: dict[str, BatchRange] = field(default_factory=dict)
    bookmarks: dict[str, Any] = field(default_factory=dict)

    def batches(self, name: str) -> BatchRange:
        return self.tables.get(name, BatchRange())

    def counts(self, name: str, batch_id: int, period: str) -> bool:
        """Return whether a batch is visible for the given day, month or bucket."""
        batch_range = self.batches(name)
        is_committed = batch_id // BATCHES_PER_JOB not in self.abandoned
        return (
            is_committed
            and batch_range.replaced.get(period, batch_range.first)
            <= batch_id
            <= batch_range.last
        )

    def condition(self, name: str, period_column: str | None) -> str:
        """Build the SQL equivalent of ``counts`` on the batch and period partition columns."""
        batch_range = self.batches(name)
        predicates = [f"batch BETWEEN {batch_range.first} AND {batch_range.last}"]
        if self.abandoned:
            predicates.append(
                f"batch div {BATCHES_PER_JOB} NOT IN ({str(self.abandoned)[1:-1]})"
            )
        if batch_range.replaced:
            pairs = ",".join(
                f"{period}:{batch_id}"
                for period, batch_id in batch_range.replaced.items()
            )
            min_batch_expr = (
                f"try_element_at(str_to_map('{pairs}'), string({period_column}))"
            )
            predicates.append(f"batch >= nvl(bigint({min_batch_expr}), 0)")
        return " AND ".join(predicates)


def _get_marker_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:012}.json"


def has_commits(spark: SparkSession, root: str) -> bool:
    return files.exists(spark, f"{root}/_commits")


def read_latest_marker(
    spark: SparkSession, root: str, cached: CommitMarker | None = None
) -> CommitMarker:
    """Return the latest marker, skipping the directory listing if ``cached`` is still current."""
    if (
        cached
        and cached.version
        and not files.exists(spark, _get_marker_path(root, cached.version + 1))
    ):
        return cached
    if not (filename := files.get_last_name(spark, f"{root}/_commits")):
        return CommitMarker()
    marker_data = json.loads(files.read_text(spark, f"{root}/_commits/{filename}"))
    tables = {
        table: BatchRange(**range_data)
        for table, range_data in marker_data.pop("tables").items()
    }
    return CommitMarker(tables=tables, **marker_data)


def reserve_batch_ids(spark: SparkSession, root: str, marker: CommitMarker) -> None:
    """Advance the marker to a batch ID range that no other job, committed or not, has used."""
    next_job_id = marker.last_batch // BATCHES_PER_JOB + 1
    job_id = next(
        n
        for n in count(next_job_id)
        if not files.exists(spark, f"{root}/_jobs/{n:012}")
    )
    files.write_text(spark, f"{root}/_jobs/{job_id:012}", "")
    marker.abandoned += range(next_job_id, job_id)
    marker.last_batch = job_id * BATCHES_PER_JOB


def write_commit(spark: SparkSession, root: str, marker: CommitMarker) -> None:
    """Write the next marker. Fails if a concurrent job has already committed that version."""
    marker.version += 1
    temp_path = f"{root}/_jobs/draft-{uuid4().hex}"
    files.write_text(spark, temp_path, json.dumps(asdict(marker)))
    files.rename_to_final(spark, temp_path, _get_marker_path(root, marker.version))
