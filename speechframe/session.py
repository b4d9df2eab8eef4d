"""Session helpers: a configured local session for tests and tools, and the
shared checkpoint folder used to cut long lineages."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "speechframe") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster the session comes from the platform; this helper is for local
    runs and tests.  Adaptive execution coalesces small shuffle partitions,
    splits skewed join partitions and turns joins whose measured side is small
    into broadcast joins at run time.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent in a local session, a fresh folder under the
    system temporary directory is created and registered.  A cluster session
    without the setting is an error: a machine-local folder would not survive
    the loss of the executor that wrote it.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster session")
    local = tempfile.mkdtemp(prefix="speechframe-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a
    DataFrame reading it back.  Survives executor loss, unlike a local
    checkpoint, and keeps iterative plans short."""
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, out: str | None, name: str) -> str:
    """``out`` when given, else a new folder for ``name`` in the checkpoint folder."""
    return out if out is not None else scratch_path(spark, name)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new unique path inside the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` on its file system."""
    fs, p = _fs(spark, src)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not rename {src} to {dst}")
