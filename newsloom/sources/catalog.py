"""Register warehouse tables in the Spark catalog and expose them to SQL as views.

Each is an external Parquet table, partitioned by ``batch`` and by its period if it has one. Spark
handles partition listing and pruning. A table's logical name is a view over its active batches.
"""

from __future__ import annotations

import atexit
import logging
from hashlib import sha256
from threading import RLock
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from newsloom.schemas import Table
from newsloom.sources.scratch import is_scratch

# Spark replaces a view by dropping and recreating it, which is not thread-safe.
CATALOG_LOCK = RLock()
# Warehouse root of each temporary view. Persistent views store the root in their comment.
_session_names: dict[tuple[SparkSession, str], str] = {}
# Per table, the batches at which this process knows all partitions were registered in the catalog.
_registered_batches: dict[tuple[SparkContext, str], set[int]] = {}

log = logging.getLogger(__name__)


class Partition(NamedTuple):
    """One batch's partition for a day, month or bucket. ``period`` is ``''`` if the table has none."""

    batch: int
    period: str
    location: str


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _drop_scratch_table(name: str) -> None:
    """Drop a scratch table from the catalog. The table is external, so its files are not deleted."""
    if spark := SparkSession.getActiveSession():
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class CatalogTable:
    """Catalog entry for a table under a warehouse root, with all batches up to ``last`` registered.

    The entry is created on first use and recovers partitions written by other applications, so it
    works with both an in-memory catalog and a shared metastore.
    """

    def __init__(self, spark: SparkSession, root: str, table: Table, last: int) -> None:
        self.spark = spark
        self.table = table
        self.location = f"{root}/{table.name}"
        digest = sha256(f"{self.location} {table.ddl}".encode()).hexdigest()
        self.name = f"default.{table.name}_{digest[:16]}"
        with CATALOG_LOCK:
            self._known = _registered_batches.setdefault(
                (spark.sparkContext, self.name), set()
            )
            if not self._known:
                self._create()
            if last and last not in self._known:
                spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
            self._known.add(last)

    def _create(self) -> None:
        partitioning = self.table.partitioning
        period_ddl = (
            f", {partitioning.period} {partitioning.kind}" if partitioning else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.table.ddl}) USING parquet"
            f" PARTITIONED BY (batch bigint{period_ddl}) LOCATION {_to_sql_literal(self.location)}"
        )
        is_persistent_catalog = (
            self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        )
        if is_persistent_catalog and is_scratch(self.spark, self.location):
            atexit.register(_drop_scratch_table, self.name)

    def add_batch(self, batch: int, periods: list[str]) -> None:
        """Register the partitions that a batch was written to."""
        partitioning = self.table.partitioning
        specs = (
            f", {partitioning.period} = '{period}'" if partitioning else ""
            for period in periods
        )
        if partition_clauses := " ".join(
            f"PARTITION (batch = {batch}{spec})" for spec in specs
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_clauses}"
            )
        self._known.add(batch)

    def partitions(self) -> list[Partition]:
        """List all partitions, including those of inactive batches."""
        partitions = []
        for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            batch, *period = (part.partition("=")[2] for part in path.split("/"))
            partitions.append(
                Partition(int(batch), "".join(period), f"{self.location}/{path}")
            )
        return sorted(partitions)


def _build_owner_comment(root: str) -> str:
    return f"kept by the warehouse at {quote(root, safe='/:')}"


def is_table_registered(spark: SparkSession, name: str, root: str) -> bool:
    """Return whether ``name`` is registered for the table under the given warehouse root."""
    with CATALOG_LOCK:
        if is_scratch(spark, root):
            return _session_names.get((spark, name)) == root
        name = f"{spark.catalog.currentDatabase()}.{name}"
        exists = spark.catalog.tableExists(name)
        return exists and spark.catalog.getTable(
            name
        ).description == _build_owner_comment(root)


def register_view(spark: SparkSession, name: str, root: str, query: str) -> None:
    """Create or replace the view ``name`` for a warehouse query.

    An existing table with that name is renamed to avoid data loss. Scratch storage lasts only as
    long as the application, so its tables are registered as session-scoped temporary views.
    """
    view_ddl = f"VIEW {name} COMMENT '{_build_owner_comment(root)}' AS {query}"
    with CATALOG_LOCK:
        if is_scratch(spark, root):
            spark.sql(f"CREATE OR REPLACE TEMPORARY {view_ddl}")
            _session_names[spark, name] = root
            return
        spark.catalog.dropTempView(name)
        _session_names.pop((spark, name), None)
        create_sql = f"CREATE OR REPLACE {view_ddl}"
        try:
            spark.sql(create_sql)
        except AnalysisException as error:
            if not (error.getCondition() or "").startswith("EXPECT_VIEW_NOT_TABLE"):
                raise
            backup_name = f"{name}_replaced_{uuid4().hex[:8]}"
            log.warning("the table %s is renamed to %s", name, backup_name)
            spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
            spark.sql(create_sql)
