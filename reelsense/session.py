"""Session settings and the shared work folder.

Jobs that write side outputs (rejects, topic folders, models, streaming
checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a local-mode session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "reelsense.output.dir"

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoints that cut lineage inside a job are removed once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (every message key seen, every leaderboard key) lives off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "reelsense",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, Arrow, no UI)."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh local folder is made and registered
    as the checkpoint folder; a cluster session without the setting is an
    error, because a machine-local folder would not survive a lost executor.
    """
    conf = spark.sparkContext.getConf()
    configured = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running reelsense jobs")
    folder = tempfile.mkdtemp(prefix="reelsense-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``reelsense.output.dir`` or a subfolder of the shared folder."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root
    return _join(shared_dir(spark), "reelsense-output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job; nothing earlier is touched."""
    return _join(output_root(spark), job, "run-" + uuid.uuid4().hex[:12])


def _join(base: str, *parts: str) -> str:
    base = base.rstrip("/")
    return "/".join([base, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so it works on any file system."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(hconf).exists(jpath)


def make_folder(spark: SparkSession, path: str) -> None:
    """Makes a folder and those above it where they are missing."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jpath)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Moves a file or folder to a name that is free; false if it could not."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    file_system = jvm_path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return not path_exists(spark, target) and file_system.rename(jvm_path(source), jvm_path(target))


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where one intermediate result feeds several branches of a job; a
    lost executor then re-reads the checkpoint instead of recomputing the
    whole input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
