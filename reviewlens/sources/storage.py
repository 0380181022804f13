"""Where jobs write their results and intermediate tables.

Folders are created under the shared checkpoint folder that the cluster names in
``spark.checkpoint.dir``, or under ``spark.reviewlens.output.dir`` when that is
set. Every run gets a fresh sub-folder, so a job never writes over earlier output
or over an input. A session without either setting gets a private temporary
folder, but only when it runs in local mode: on a cluster a machine-local folder
is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.reviewlens.output.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting it from the configuration if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="reviewlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder this library may create job folders in."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    return (root or ensure_checkpoint_dir(spark)).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{shared_root(spark)}/reviewlens/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    Its lineage ends there, it is computed once however often it is used, and
    Spark knows its real size when it picks a join.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ensure_distinct(output: str, *inputs: str) -> None:
    """Refuse to write a job's output over one of its inputs."""
    out = output.rstrip("/")
    for path in inputs:
        p = path.rstrip("/")
        if out == p or p.startswith(out + "/") or out.startswith(p + "/"):
            raise ValueError(f"output {output!r} overlaps input {path!r}")
