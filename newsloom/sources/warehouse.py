"""Partitioned Parquet tables with a commit marker for transactional writes.

Overwriting partitions loses rows if a job fails midway, and deletes files that readers still need.
Instead, every write appends a batch, and reads filter on the partition columns::

    <root>/<table>/batch=<number>/[item_day=<date>/]part-*.parquet
    <root>/_commits/<version>.json

One writer at a time is supported. No file is ever deleted here; see ``Warehouse.unused_folders``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from newsloom.schemas import Table, quote_identifier
from newsloom.sources import catalog, commits, files
from newsloom.sources.scratch import job_scratch

# Enough shuffle partitions that days rarely share one; Spark coalesces the small ones.
REBALANCE_PARTITIONS = 512


def _enforce_schema(table: Table, df: DataFrame) -> DataFrame:
    """Cast a DataFrame to the table's schema. A null in a required column fails the write."""
    actual_types = dict(df.dtypes)
    if list(actual_types.items()) == list(table.columns.items()) and not table.required:
        return df
    columns = []
    for name, dtype in table.columns.items():
        expr = (
            quote_identifier(name)
            if actual_types.get(name) == dtype
            else f"CAST({quote_identifier(name)} AS {dtype})"
        )
        if name in table.required:
            expr = (
                f"coalesce({expr}, raise_error('{table.name}.{name} must not be null'))"
            )
        columns.append(f"{expr} AS {quote_identifier(name)}")
    return df.selectExpr(*columns)


def _write_batch(table: Table, df: DataFrame, path: str, rebalance: bool) -> list[str]:
    """Write a batch and return the partition values that received rows."""
    if not (partitioning := table.partitioning):
        df.observe(
            observation := Observation(), count("*").alias("rows")
        ).write.parquet(path)
        return [""] if observation.get["rows"] else []
    output_df = df.selectExpr(
        "*", f"{partitioning.expression} AS {partitioning.period}"
    )
    if rebalance:
        output_df = output_df.hint(
            "rebalance", REBALANCE_PARTITIONS, partitioning.period
        )
    output_df.write.partitionBy(partitioning.period).parquet(path)
    names = files.list_names(df.sparkSession, path)
    return [name.partition("=")[2] for name in names if "=" in name]


def build_day_list_expr(timestamp_expr: str = "item_date") -> str:
    """Build an aggregate of distinct days, space-separated. The date range bounds its size."""
    return f"array_join(collect_set(string(date({timestamp_expr}))), ' ')"


def collect_distinct_days(df: DataFrame, column: str = "item_date") -> list[str]:
    """Collect a column's distinct days in sorted order. The date range bounds the result size."""
    days = df.selectExpr(f"date({column}) AS day").distinct()
    return sorted(day for (day,) in days.selectExpr("string(day)").collect())


class Warehouse:
    """A snapshot of the tables under one root folder, refreshed when a transaction begins.

    In all methods, ``days`` selects the whole partitions that contain those days, and
    ``written_after`` excludes batches up to and including an earlier ``last_write``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._lock = Lock()
        self._marker = commits.read_latest_marker(spark, self.root)
        self._begun_at: commits.CommitMarker | None = None
        self._to_name: dict[str, Table] = {}

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically. A nested transaction joins the outer one."""
        if self._begun_at:
            yield
            return
        self._begun_at = commits.read_latest_marker(self.spark, self.root, self._marker)
        self._marker = deepcopy(self._begun_at)
        try:
            with job_scratch(self.spark):
                yield
            if self._marker != self._begun_at:
                commits.write_commit(self.spark, self.root, self._marker)
        except BaseException:
            self._marker = self._begun_at
            raise
        finally:
            pending_views, self._to_name, self._begun_at = self._to_name, {}, None
        for table in pending_views.values():
            catalog.register_view(self.spark, table.name, self.root, self._query(table))

    def expose(self, table: Table) -> None:
        """Register a table as a SQL view that is refreshed after every committed change."""
        with self.transaction():
            self._to_name[table.name] = table

    @property
    def version(self) -> int:
        """The commit version, incremented by every transaction that makes a change."""
        return self._marker.version

    @property
    def last_write(self) -> int:
        """The latest batch ID. Pass it as ``written_after`` for a later incremental read."""
        return self._marker.last_batch

    def bookmark(self, name: str, default: Any = None) -> Any:
        """Return a job's saved progress. Bookmarks are committed atomically with the tables."""
        return self._marker.bookmarks.get(name, default)

    def set_bookmark(self, name: str, value: Any) -> None:
        with self.transaction():
            self._marker.bookmarks[name] = value

    def batches(self, name: str) -> commits.BatchRange:
        """Return a table's visible batch range and its columns (empty if it does not exist)."""
        return self._marker.batches(name)

    def _stored(self, table: Table) -> catalog.CatalogTable:
        return catalog.CatalogTable(
            self.spark, self.root, table, self.batches(table.name).last
        )

    def _query(self, table: Table) -> str:
        period_column = table.partitioning and table.partitioning.period
        visibility_filter = self._marker.condition(table.name, period_column)
        return f"SELECT * EXCEPT (batch) FROM {self._stored(table).name} WHERE {visibility_filter}"

    def scan(
        self, table: Table, days: Collection[str] | None = None, written_after: int = 0
    ) -> DataFrame:
        """Like ``read``, but keep the period column so that filters on it prune partitions."""
        clauses = [self._query(table), f"batch > {written_after}"]
        if days:
            partitioning = table.partitioning
            period_literals = ", ".join(
                f"{partitioning.kind}('{period}')"
                for period in partitioning.holding(days)
            )
            clauses.append(f"{partitioning.period} IN ({period_literals})")
        if self.batches(table.name).last <= written_after or not (days or days is None):
            clauses.append("false")
        return self.spark.sql(" AND ".join(clauses))

    def read(
        self, table: Table, days: Collection[str] | None = None, written_after: int = 0
    ) -> DataFrame:
        """Read a snapshot of a table or selected partitions, unaffected by later writes."""
        df = self.scan(table, days, written_after)
        return df.drop(table.partitioning.period) if table.partitioning else df

    def partitions(
        self, table: Table, written_after: int = 0
    ) -> list[catalog.Partition]:
        """Return the catalog partitions that hold a table's current rows."""
        if self.batches(table.name).last <= written_after:
            return []
        newer = (
            part
            for part in self._stored(table).partitions()
            if part.batch > written_after
        )
        return [
            part
            for part in newer
            if self._marker.counts(table.name, part.batch, part.period)
        ]

    def periods(self, table: Table, written_after: int = 0) -> list[str]:
        """Return the partition values (days, months or buckets) for which a table has rows."""
        return sorted({part.period for part in self.partitions(table, written_after)})

    def unused_folders(self, table: Table) -> list[str]:
        """List the folders left by overwrites and failed jobs, for a retention policy to expire."""
        unused = set(self._stored(table).partitions()) - set(self.partitions(table))
        return [part.location for part in sorted(unused)]

    def create(self, table: Table) -> None:
        """Create an empty table if it does not already exist."""
        with self.transaction():
            if table.name not in self._marker.tables:
                self._marker.tables[table.name] = commits.BatchRange(
                    dict(table.columns)
                )
                self._stored(table)

    def append(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        self.replace(table, df, (), rebalance)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        days: Collection[str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Logically overwrite the whole table, or selected partitions, with ``df``.

        Rebalancing writes one file for a small day and splits a large day across tasks. Disable it
        if the DataFrame is already partitioned to match the desired file layout.
        """
        with self.transaction():
            catalog_table = self._stored(table)
            marker = self._marker
            with self._lock:
                if marker.last_batch == self._begun_at.last_batch:
                    commits.reserve_batch_ids(self.spark, self.root, marker)
                marker.last_batch = batch_id = marker.last_batch + 1
            path = f"{catalog_table.location}/batch={batch_id}"
            catalog_table.add_batch(
                batch_id,
                _write_batch(table, _enforce_schema(table, df), path, rebalance),
            )
            with self._lock:
                batch_range = (
                    commits.BatchRange(first=batch_id)
                    if days is None
                    else marker.batches(table.name)
                )
                batch_range.columns, batch_range.last = dict(table.columns), max(
                    batch_range.last, batch_id
                )
                if days:
                    batch_range.replaced |= dict.fromkeys(
                        table.partitioning.holding(days), batch_id
                    )
                marker.tables[table.name] = batch_range
            if catalog.is_table_registered(self.spark, table.name, self.root):
                self.expose(table)
