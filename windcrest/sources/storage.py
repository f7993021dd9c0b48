"""Where jobs keep intermediate and output data.

Jobs that write (extraction, reports, models, stream checkpoints) need a folder
every executor can reach. On a cluster that folder is the one the session names
in ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory); each run
takes a fresh sub-folder of it, so reruns never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for this session.

    A single-machine (``local``) session without one gets a fresh folder of
    its own. On a cluster an unset folder is an error: a machine-local
    temporary folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can read and write"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, name: str) -> str:
    """A named folder that later sessions find again (model registry, training runs).

    It lies in ``spark.windcrest.dir`` if the session sets that, else directly
    in ``spark.checkpoint.dir``. The context's own checkpoint folder is new in
    every session, so it only serves where neither is set.
    """
    root = spark.conf.get("spark.windcrest.dir", None) or spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    return f"{root.rstrip('/')}/{name}"


def file_facts(spark: SparkSession, path: str) -> list[list[str]]:
    """Name, size and modification time of a Parquet table's files: replaced data gives other facts."""
    facts = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    return sorted([str(x) for x in f] for f in spark.read.parquet(path).select(*facts).distinct().collect())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared folder (computed once, lineage cut)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, cutting its lineage.

    Used where a result feeds several later steps and must survive executor loss
    without recomputing a long plan.
    """
    path = run_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in as many partitions as the session has cores.

    Spark reads a row group in one task. Compressed text is small on disk, so
    a whole table may be one; this lets all cores share the work per row.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
