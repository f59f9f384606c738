"""Versioned table sets on shared storage, published atomically.

Parquet has no transactions, so a set of tables that must change together
(bronze, audit and cursor; or the silver star) is published as a new version:
every table is written into a fresh version folder, and only then is one row
appended to the set's commit log. Readers take the newest committed version, so
a crash before the commit leaves the previous state visible and a rerun simply
writes another version. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_CONF = "spark.price_warehouse.dir"

_COMMITS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("folder", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("appends", T.ArrayType(T.StringType())),
    # Partitions rewritten by this version, as "<table>/<partition folder>"; a table
    # listed in ``tables`` as well was written whole (older partitions no longer count).
    T.StructField("partitions", T.ArrayType(T.StringType())),
])


def warehouse_dir(spark: SparkSession) -> str:
    """Shared folder for job output: ``spark.price_warehouse.dir``, else under ``spark.checkpoint.dir``.

    In local mode with neither set, a scratch folder is created and registered
    as the checkpoint directory; on a cluster a shared folder must be configured.
    """
    conf = spark.conf.get(WAREHOUSE_CONF, None)
    if conf:
        return conf
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/price_warehouse"
    if spark.sparkContext.master.startswith("local"):
        scratch = tempfile.mkdtemp(prefix="price-warehouse-")
        spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
        spark.conf.set(WAREHOUSE_CONF, os.path.join(scratch, "warehouse"))
        return os.path.join(scratch, "warehouse")
    raise RuntimeError("set spark.checkpoint.dir or spark.price_warehouse.dir to a shared folder")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    warehouse_dir(spark)
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(warehouse_dir(spark).rstrip("/") + "/_checkpoints")
        current = spark.sparkContext.getCheckpointDir()
    return current


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the warehouse for one job run."""
    return f"{warehouse_dir(spark).rstrip('/')}/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = getattr(spark, "_jvm", None) or spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (for example the partitions a write produced)."""
    if not path_exists(spark, path):
        return []
    jvm = getattr(spark, "_jvm", None) or spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def path_is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder."""
    jvm = getattr(spark, "_jvm", None) or spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A DataFrame with no rows and the given schema, built without a Python-side dataset."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def rows_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few literal rows as a DataFrame (planned in the JVM; no Python workers are started)."""
    frames = [spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
              for row in rows]
    if not frames:
        return empty_table(spark, schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with its declared schema; a missing table reads as empty."""
    if not path_exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Write rows to a new table location with exactly the declared column types."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode("errorifexists").parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the warehouse and read it back.

    Later steps neither compute the rows again nor read columns that they don't use, and a
    lost executor costs a re-read.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _partition_paths(entries: list[dict], name: str, only: set[str] | None) -> dict[str, str]:
    found: dict[str, str] = {}
    for entry in reversed(entries):
        for item in entry["partitions"] or []:
            table, part = item.split("/", 1)
            if table == name and part not in found and (only is None or part in only):
                found[part] = f"{entry['folder']}/{name}/{part}"
        if name in entry["tables"]:
            break
    return found


class TableStore:
    """A set of tables published together under ``root``.

    The commit log has one small row per version. It is kept on the driver, so looking up
    a table costs no Spark job, and read again before each commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commit_log = f"{self.root}/_commits"
        self._entries: list[dict] | None = None

    def _commits(self) -> list[dict]:
        if self._entries is None:
            if path_exists(self.spark, self.commit_log):
                log = self.spark.read.schema(_COMMITS).parquet(self.commit_log).collect()
                self._entries = sorted((r.asDict() for r in log), key=lambda e: e["version"])
            else:
                self._entries = []
        return self._entries

    def version(self) -> int:
        """Newest committed version (0 when nothing was published)."""
        entries = self._commits()
        return entries[-1]["version"] if entries else 0

    def has(self, name: str) -> bool:
        """True when some committed version wrote or appended to ``name``."""
        return any(name in e["tables"] or name in (e["appends"] or []) for e in self._commits())

    def partition_paths(self, name: str, only: set[str] | None = None) -> dict[str, str]:
        """Newest committed folder of every partition of a partitioned table (optionally only some)."""
        return _partition_paths(self._commits(), name, only)

    def read(self, name: str, schema: T.StructType, version: int | None = None,
             partitions: set[str] | None = None) -> DataFrame:
        """A table as of the newest (or given) committed version.

        That is its last full write plus later appends, or for a table written by
        partitions, the newest folder of each partition (``partitions`` limits which).
        """
        entries = [e for e in self._commits() if version is None or e["version"] <= version]
        if any(p.startswith(f"{name}/") for e in entries for p in (e["partitions"] or [])):
            paths = list(_partition_paths(entries, name, partitions).values())
        else:
            paths = []
            for entry in reversed(entries):
                if name in (entry["appends"] or []):
                    paths.append(f"{entry['folder']}/{name}")
                if name in entry["tables"]:
                    paths.append(f"{entry['folder']}/{name}")
                    break
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def stage(self) -> "StagedVersion":
        """Start a new version: tables written to it stay invisible until :meth:`StagedVersion.commit`."""
        return StagedVersion(self)

    def publish(self, tables: dict[str, tuple[DataFrame, T.StructType]],
                appends: dict[str, tuple[DataFrame, T.StructType]] | None = None) -> int:
        """Write every table (and rows to append) into a new version folder, then commit them in one log row."""
        staged = self.stage()
        for name, (df, schema) in tables.items():
            staged.write(name, df, schema)
        for name, (df, schema) in (appends or {}).items():
            staged.append(name, df, schema)
        return staged.commit()

    def _commit(self, version: int, folder: str, tables: list[str], appends: list[str],
                partitions: list[str]) -> int:
        self._entries = None  # another writer may have committed since the log was read
        if version != self.version() + 1:
            raise RuntimeError(f"{self.root} moved to version {self.version()} while version {version} was staged")
        entry = {"version": version, "folder": folder, "tables": sorted(tables),
                 "committed_at": datetime.now(timezone.utc), "appends": sorted(appends),
                 "partitions": sorted(partitions)}
        row = rows_frame(self.spark, [tuple(entry[f.name] for f in _COMMITS.fields)], _COMMITS)
        row.coalesce(1).write.mode("append").parquet(self.commit_log)
        self._commits().append(entry)
        return version


class StagedVersion:
    """Tables of one version being written; later steps can read them back before the commit."""

    def __init__(self, store: TableStore):
        self.store = store
        self.version = store.version() + 1
        self.folder = f"{store.root}/v{self.version:08d}-{uuid.uuid4().hex[:12]}"
        self.tables: list[str] = []
        self.appends: list[str] = []
        self.partitions: list[str] = []

    def write(self, name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
        """Write one table of this version (replacing earlier versions) and return it read back."""
        path = f"{self.folder}/{name}"
        write_table(df, path, schema)
        self.tables.append(name)
        return self.store.spark.read.schema(schema).parquet(path)

    def append(self, name: str, df: DataFrame, schema: T.StructType) -> DataFrame:
        """Add rows to a table and return them read back.

        Readers see the table's last full write plus every committed append.
        """
        path = f"{self.folder}/{name}"
        write_table(df, path, schema)
        self.appends.append(name)
        return self.store.spark.read.schema(schema).parquet(path)

    def write_partitions(self, name: str, df: DataFrame, schema: T.StructType, partition: Column,
                         whole: bool = False) -> None:
        """Write rows of some partitions of a table; partitions not written keep their older folders.

        ``partition`` computes each row's partition value (it is not stored in the
        files). ``whole`` marks a full rewrite: partitions absent from ``df`` vanish.
        """
        path = f"{self.folder}/{name}"
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        # Few files for each partition, and several tasks for a large one.
        typed = typed.withColumn("part", partition).hint("rebalance", F.col("part"))
        typed.write.partitionBy("part").mode("errorifexists").parquet(path)
        self.partitions.extend(f"{name}/{p}" for p in child_folders(self.store.spark, path))
        if whole:
            self.tables.append(name)

    def commit(self) -> int:
        """Make every table of this version visible at once."""
        return self.store._commit(self.version, self.folder, self.tables, self.appends, self.partitions)
