"""Session helpers: the shared work area and lineage cuts.

Jobs that stage rows (before an append or a replacement), cut a long lineage,
or keep streaming checkpoints write them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a lost
executor never takes staged data with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "demandflow", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged tables, read from ``spark.checkpoint.dir``.

    Only a local-mode session (a test or a laptop run) gets a fresh private
    folder when the setting is missing; on a cluster a missing setting is an
    error, since a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="demandflow-"))
    root = root or context.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared work area."""
    return f"{work_root(spark)}/demandflow/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return a reader over it.

    Used where a result feeds more than one consumer (a write and its audit, a
    count and a numbering) so every consumer sees the same rows and the plan
    is computed only once.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Setting ``name`` for the jobs started inside, then as it was."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem that holds ``path`` and the JVM Path for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def complete_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix`` and were written to the end, in order."""
    fs, pattern = hadoop_fs(spark, f"{path}/{prefix}*/_SUCCESS")
    return sorted(st.getPath().getParent().getName() for st in fs.globStatus(pattern) or [])
