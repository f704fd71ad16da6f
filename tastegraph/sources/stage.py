"""Stage tables: named intermediate results persisted between job steps.

Stages are catalog tables in a database whose location lies in the shared
folder the cluster names in ``spark.checkpoint.dir``, so that every executor
can read them and a lost executor never loses a finished step.  Writing a
stage and reading it back also cuts the lineage of long jobs.

Three behaviours exist when a stage is already present: fail (``error``),
keep the stored table (``ignore``) or drop and refill it (``overwrite``).
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

IF_EXISTS_MODES = ("error", "ignore", "overwrite")


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stage tables.

    Read from the session: ``spark.checkpoint.dir`` or a folder set with
    ``setCheckpointDir``.  When neither is set, a folder inside the session's
    warehouse (``spark.sql.warehouse.dir``, shared storage on a cluster) is
    made the checkpoint folder, so iterative jobs can checkpoint too.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/tastegraph_work"
        sc.setCheckpointDir(f"{root}/checkpoints")
    return root.rstrip("/")


def written(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet in the cluster's shared work folder and read back.

    Cuts the lineage, survives lost executors, and gives later joins the
    table's true size, so that only a really small table is broadcast.
    """
    path = f"{shared_work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _safe_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a valid table name: {name!r}")
    return name


class StageStore:
    """A database of stage tables under one location."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = _safe_name(database)
        if location is None:
            location = f"{shared_work_root(spark)}/{self.database}.db"
        self.location = location
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> StageStore:
        """A new, empty store for one run of a job."""
        return cls(spark, f"{_safe_name(prefix)}_{uuid.uuid4().hex[:12]}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{_safe_name(table)}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(_safe_name(table), self.database)

    def save(self, df: DataFrame, table: str, if_exists: str = "error") -> DataFrame:
        """Persist ``df`` as ``table`` and return the stored table.

        ``if_exists`` is ``error`` (fail when present), ``ignore`` (keep the
        stored rows and skip the write) or ``overwrite`` (drop and refill).
        """
        if if_exists not in IF_EXISTS_MODES:
            raise ValueError(f"if_exists must be one of {IF_EXISTS_MODES}")
        df.write.mode(if_exists).format("parquet").saveAsTable(self.name(table))
        return self.table(table)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Replace ``table`` atomically and return its new contents.

        The rows are written as a new version table first; only then is the
        view named ``table`` repointed to it, a single catalog update.  A
        reader sees the old or the new version, never a partial write, and a
        failed write leaves the published table untouched.  ``df`` may read
        the table it replaces.  Earlier versions are kept.
        """
        version = f"{_safe_name(table)}__v{uuid.uuid4().hex[:12]}"
        self.save(df, version, "error")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(table)} AS SELECT * FROM {self.name(version)}"
        )
        return self.table(table)


def save_stage(
    df: DataFrame, store: StageStore, table: str, if_exists: str = "error"
) -> DataFrame:
    """Persist one stage of a job; see :meth:`StageStore.save`."""
    return store.save(df, table, if_exists)
