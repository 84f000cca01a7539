"""Publishing tables under one namespace, replaced wholly on every run.

A ``TableStore`` maps a namespace (a catalog database) to a folder on shared storage.
Every table is written as Parquet to ``<folder>/<namespace>.db/<table>`` in overwrite mode
and registered in the catalog under ``<namespace>.<table>``. Because each write replaces
the whole table at a fixed path, a rerun, also after a stop midway, leaves the same
contents. Reading a stored table back cuts the lineage of the plan that produced it, so a
lost executor recomputes from the stored files rather than from the raw extracts.

The folder is taken from the ``location`` argument or else from the session setting
``spark.checkpoint.dir``, the shared folder a cluster names for such data (falling back to
the table warehouse).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def shared_folder(spark: SparkSession, location: str | None = None) -> str:
    """The folder for stored tables and stream progress: ``location`` if given, else the
    session's ``spark.checkpoint.dir``, else its table warehouse
    (``spark.sql.warehouse.dir``)."""
    folder = (
        location
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    if not folder:
        raise ValueError(
            "no storage folder: pass location= or set spark.checkpoint.dir to a shared folder"
        )
    return folder.rstrip("/")


class TableStore:
    """Tables of one namespace, stored as Parquet under a shared folder."""

    def __init__(self, spark: SparkSession, namespace: str = "bank", location: str | None = None):
        if not _NAME.match(namespace):
            raise ValueError(f"invalid namespace {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        self.root = f"{shared_folder(spark, location)}/{namespace}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.root}'")

    def path(self, table: str) -> str:
        if not _NAME.match(table):
            raise ValueError(f"invalid table name {table!r}")
        return f"{self.root}/{table}"

    def qualified(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace ``table`` with the rows of ``df`` and return the stored table."""
        writer = df.write.mode("overwrite").format("parquet").option("path", self.path(table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(table))
        return self.read(table, df.schema)

    def read(self, table: str, schema=None) -> DataFrame:
        """The stored rows of ``table``; ``schema`` (partition columns included) lets an
        empty table be read."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(table))

    def write_all(self, tables: dict, partition_by: dict | None = None, parallel: int = 4) -> dict:
        """Write several independent tables as concurrent Spark jobs (``tables`` maps a
        table name to its DataFrame) and return the stored tables by name.

        Each write is its own job, so a small table does not wait behind a large one and
        the cluster stays busy; the result is the same as writing them one by one.
        """
        from concurrent.futures import ThreadPoolExecutor

        partition_by = partition_by or {}
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            futures = {
                name: pool.submit(self.write, df, name, partition_by.get(name))
                for name, df in tables.items()
            }
            return {name: future.result() for name, future in futures.items()}

    def replace_partitions(self, df: DataFrame, table: str, partition_by: list[str]) -> DataFrame:
        """Replace only the partitions of ``table`` that occur in ``df`` (dynamic partition
        overwrite); other partitions keep their files. Returns the stored table."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(table))
        )
        self.spark.catalog.recoverPartitions(self.qualified(table))
        return self.read(table, df.schema)

    def _hadoop_path(self, path: str):
        jvm = self.spark._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path, hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def has_marker(self, table: str, name: str) -> bool:
        """True when the file ``name`` exists in the table's folder."""
        path, fs = self._hadoop_path(f"{self.path(table)}/{name}")
        return fs.exists(path)

    def add_marker(self, table: str, name: str) -> None:
        """Create the empty file ``name`` in the table's folder."""
        path, fs = self._hadoop_path(f"{self.path(table)}/{name}")
        fs.create(path, True).close()

    def exists(self, table: str) -> bool:
        """True when ``table`` has been completely written at least once."""
        return self.has_marker(table, "_SUCCESS")
