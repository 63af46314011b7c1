"""Where jobs keep the files they write, and lineage cuts.

Jobs write into a shared folder that every executor can reach.  The folder is
taken from the session setting ``spark.ledgerline.work.dir``, else from the
cluster's ``spark.checkpoint.dir``.  Only a local-mode session with neither
setting gets a fresh local folder (and that folder also becomes its
checkpoint directory); on a cluster the job refuses to guess.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.ledgerline.work.dir"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to a ``target`` that does not exist yet."""
    fs, src = hadoop_fs(spark, source)
    _, dst = hadoop_fs(spark, target)
    if fs.exists(dst):
        raise FileExistsError(target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it is absent."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, jpath = hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that does not exist yet."""
    fs, jpath = hadoop_fs(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-checkpoints-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{work_root(spark)}/ledgerline-runs/{label}-{uuid.uuid4().hex[:12]}"


def write_cut(df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet in the shared checkpoint folder; the table read back and its folder."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/ledgerline-cuts/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def drop_cut(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``write_cut`` made in this run and nothing reads any more."""
    fs, jpath = hadoop_fs(spark, path)
    fs.delete(jpath, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint folder and read it back.

    Used between iterations and before a stored table is appended to, so that
    a lost executor recomputes from the written table and not from the start.
    Writing a table computes the plan once (an RDD checkpoint of an uncached
    plan computes it twice), and later reads prune columns.
    """
    return write_cut(df)[0]
