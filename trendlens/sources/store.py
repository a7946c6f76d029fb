"""Stored trend tables with atomic replacement, and the shared working folder.

A table is a folder of immutable versions, ``{root}/{name}/version={t}-{id}``. A writer
adds a new version; Spark's job commit publishes it with a ``_SUCCESS`` marker, and
readers take the newest committed version. Readers therefore see the old or the
new table, never a mix, and a failed write leaves the previous version current.
Older versions stay on disk until an operator prunes them.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Names the catalog schema in which trend tables are registered, such as ``shop.trends``.
TARGET_CONF = "trendlens.target"
#: Marks the catalog tables that ``CatalogStore`` made.
_MARK = "trendlens.stored"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named in ``spark.checkpoint.dir``.

    Falls back to a checkpoint folder already set on the SparkContext. Only a
    local-mode session with neither gets a fresh temporary folder of its own (tests
    and single-machine runs), which then also serves ``DataFrame.checkpoint``; a
    cluster session must name a shared one.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendlens-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's own files."""
    return f"{shared_dir(spark)}/{purpose}/run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _candidates(self, name: str) -> list[str]:
        base = self.table_path(name)
        return sorted((c for c in list_children(self.spark, base) if c.startswith("version=")), reverse=True)

    def versions(self, name: str) -> list[str]:
        """Committed version folder names, oldest first."""
        base = self.table_path(name)
        return [c for c in reversed(self._candidates(name)) if path_exists(self.spark, f"{base}/{c}/_SUCCESS")]

    def replace(self, df: DataFrame, name: str) -> str:
        """Write ``df`` as the new current version of ``name``; returns its folder.

        Version names sort by write time; a random suffix keeps concurrent writers apart.
        """
        path = f"{self.table_path(name)}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def current_path(self, name: str) -> str:
        """The newest committed version (checked newest first, so usually one lookup)."""
        base = self.table_path(name)
        for child in self._candidates(name):
            if path_exists(self.spark, f"{base}/{child}/_SUCCESS"):
                return f"{base}/{child}"
        raise FileNotFoundError(f"table {name} has no committed version under {self.root}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current_path(name))


class CatalogStore(TableStore):
    """Stored tables that are also tables of Spark's catalog, in ``namespace``.

    Replacing a table writes a new version and then points the catalog to it, so that whoever reads the
    table by name sees the old rows or the new ones. A table of the same name that something else made is left alone.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str):
        super().__init__(spark, root)
        self.namespace = namespace

    def table(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def replace(self, df: DataFrame, name: str) -> str:
        table = self.table(name)
        exists = self.spark.catalog.tableExists(table)
        if exists and _MARK not in {r["key"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}:
            raise ValueError(f"{table} exists and was not made by this library")
        path = super().replace(df, name)
        location = path.replace("'", "\\'")
        written = self.spark.read.parquet(path).schema
        if exists and self.spark.table(table).schema == written:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            return path
        if exists:  # other weights can turn the score into a fraction
            self.spark.sql(f"DROP TABLE {table}")  # its files stay, as they lie outside the warehouse
        self.spark.sql(f"CREATE TABLE {table} USING parquet TBLPROPERTIES ('{_MARK}' = 'true') LOCATION '{location}'")
        return path

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))


def default_store(spark: SparkSession) -> TableStore:
    """Trend tables kept under the shared folder, and registered in the catalog if the session names a target."""
    root = os.path.join(shared_dir(spark), "trend_tables")
    namespace = spark.conf.get(TARGET_CONF, None)
    return CatalogStore(spark, namespace, f"{root}/{namespace}") if namespace else TableStore(spark, root)
