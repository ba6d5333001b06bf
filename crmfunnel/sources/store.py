"""A table store: Parquet directories under one root, registered in the session catalog.

Layers (``raw``, ``staging``, ``marts``, ``audits`` ...) are catalog databases
and the versions of a table live in ``<root>/<layer>/<name>``.  The catalog
holds a view of the current version.  Altering a view is one step, whatever
its columns, so there is no moment without the table.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from crmfunnel.session import ensure_checkpoint_dir


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


class TableStore:
    """Full-refresh tables under ``root`` (by default the session's warehouse directory)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace ``layer.name`` with ``df`` and return the stored table.

        Every version gets a folder of its own, written once; only when it is
        complete does the table point to it.  A failure while computing or
        writing leaves the previous table as it was, and whoever reads the old
        version can finish.  Old versions stay until the storage's own
        retention removes them.
        """
        return self.publish(self.save(df, layer, name), layer, name)

    def save(self, df: DataFrame, layer: str, name: str) -> str:
        """Write a version of ``layer.name`` that nobody sees yet and return its folder."""
        location = f"{self.path(layer, name)}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(location)
        return location

    def publish(self, location: str, layer: str, name: str) -> DataFrame:
        """Make a saved version the current one."""
        self._register(layer, name, location)
        return self.spark.read.parquet(location)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once into the session's shared checkpoint folder and cut its lineage.

        The plan is cached while the checkpoint is written, so it runs only
        once; the checkpoint files live on shared storage, so losing an
        executor loses nothing, and the context cleaner removes them once the
        result is no longer referenced (``cleanCheckpoints``).
        """
        ensure_checkpoint_dir(self.spark)
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        stored = cached.checkpoint(eager=True)
        cached.unpersist()
        return stored

    def read(self, layer: str, name: str) -> DataFrame:
        """The current version of ``layer.name``."""
        return self.spark.table(f"{_quote(layer)}.{_quote(name)}")

    def _register(self, layer: str, name: str, location: str) -> None:
        table = f"{_quote(layer)}.{_quote(name)}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(layer)}")
        known = self.spark.catalog.tableExists(table)
        if known and self.spark.catalog.getTable(table).tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {table}")  # an external table of an older catalog; its files stay
            known = False
        change = "ALTER" if known else "CREATE"
        self.spark.sql(f"{change} VIEW {table} AS SELECT * FROM parquet.{_quote(location)}")

    def publish_view(self, df: DataFrame, name: str) -> None:
        """Name a query for the rest of the session without storing it."""
        df.createOrReplaceTempView(name)
