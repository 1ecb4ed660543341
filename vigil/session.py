"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Setting that names the folder where jobs write their output tables.  When it
# is unset, tables go beneath the cluster's checkpoint folder.
OUTPUT_DIR_CONF = "spark.vigil.output.dir"


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "vigil") -> SparkSession:
    """Create (or get) a session configured the way the jobs expect.

    On a cluster, pass ``master=None`` and size ``shuffle_partitions`` for the
    data (or leave AQE to coalesce them).
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    spark = (
        b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark


def use_utc(spark: SparkSession) -> None:
    """All event times are UTC; day and hour truncation follow the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def without_ansi(spark: SparkSession) -> Iterator[None]:
    """Columns added inside get casts that yield null where they can't convert."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside leave no shuffle files: these go when their query ends.

    Spark keeps them otherwise until the driver's garbage collector finds them unused.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder of its own; on a cluster
    the setting is required, since executors must share the folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        d = tempfile.mkdtemp(prefix="vigil-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def output_dir(spark: SparkSession) -> str:
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return d
    return os.path.join(checkpoint_dir(spark), "tables")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; repeated runs never collide."""
    return os.path.join(output_dir(spark), job, "run-" + uuid.uuid4().hex[:12])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@contextmanager
def passing_table(spark: SparkSession, df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` as a written Parquet table that is deleted when the block ends."""
    folder = run_dir(spark, job)
    try:
        df.write.parquet(folder)
        yield spark.read.parquet(folder)
    finally:
        p, fs = _fs(spark, folder)
        fs.delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (local, HDFS, object store)."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder on the cluster file system."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
