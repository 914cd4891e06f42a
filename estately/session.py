"""Session helpers: a tuned local session and the shared folder for durable state."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.estately.output.dir"


def build_session(master: str = "local[*]", app_name: str = "estately", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time; Arrow
    batches for the HTML and CSV parsers are kept small because one row holds a
    whole page or file. The number of shuffle partitions is the cluster's unless given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). In
    local mode, where one machine is the whole cluster, an unset folder is
    replaced by a fresh temporary one; on a cluster an unset folder is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    path = tempfile.mkdtemp(prefix="estately-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's durable outputs: ``<spark.estately.output.dir>/<name>``.

    When ``spark.estately.output.dir`` is unset, outputs go under the checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "outputs")
    return os.path.join(root.rstrip("/"), name)


def job_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder for one job's durable state over one data folder.

    Outputs of different data folders never mix, so a restart-safe job only
    resumes work it began on the same tables.
    """
    import hashlib

    norm = os.path.normpath(tables_dir)
    tag = os.path.basename(norm) + "-" + hashlib.sha1(norm.encode()).hexdigest()[:8]
    return os.path.join(output_dir(spark, "jobs"), tag, name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has just made under a name of its own."""
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Say that everything in the folder has been written; call it last."""
    fs, marker = _fs(spark, os.path.join(path, "_COMPLETE"))
    fs.create(marker, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the folder was written to its end."""
    return path_exists(spark, os.path.join(path, "_COMPLETE"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
