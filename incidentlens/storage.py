"""Where jobs keep their written tables and checkpoints.

On a cluster both live in shared storage named by the session:

* ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``) holds
  checkpoints that cut long lineages.
* ``spark.incidentlens.output.dir`` holds the tables a job writes; when unset they
  go below the checkpoint folder.

Only a session on one machine may leave both unset; it then writes below the SQL
warehouse.

Each job run writes below a fresh, uniquely named folder, so a run never
replaces what another run or a user put there.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.incidentlens.output.dir"


def _join(base: str, *parts: str) -> str:
    return posixpath.join(base.rstrip("/"), *parts)


def _on_one_machine(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the configuration when needed.

    On one machine the SQL warehouse serves when none is configured.  On a
    cluster that would be a folder only the driver sees, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _on_one_machine(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = _join(spark.conf.get("spark.sql.warehouse.dir"), "_incidentlens_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: the configured one, else one
    below the session's checkpoint folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    if _on_one_machine(spark):
        return _join(spark.conf.get("spark.sql.warehouse.dir"), "incidentlens")
    return _join(checkpoint_dir(spark), "incidentlens")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name no earlier run used, for one run of ``job``."""
    return _join(output_root(spark), job, f"run-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed blocks, and they give later stages a short plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in a new folder of ``job``.

    Its compressed columns take a small part of the room of a checkpoint, so this suits
    results as large as the input.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def new_model_dir(spark: SparkSession, name: str, key: str) -> str:
    """A new folder for a model identified by ``key`` (a fingerprint).

    Runs that fit the same model at the same time each save their own copy.
    """
    return _join(output_root(spark), "models", name, key, f"run-{uuid.uuid4().hex}")


def saved_model_dir(spark: SparkSession, name: str, key: str, mark: str) -> str | None:
    """The folder of a completely saved model, one that holds ``mark``, or None."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(_join(output_root(spark), "models", name, key, "run-*", mark))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return min((f.getPath().getParent().toString() for f in found or ()), default=None)
