"""Where jobs keep their tables, and how they replace them.

Stored tables live under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), so that they
survive the loss of any executor and cut long lineages.  Only a local-mode
session with no such setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared working folder of this session.

    It is the folder named by ``spark.checkpoint.dir``, or the checkpoint
    folder set on the SparkContext.  Only a local-mode session with neither
    gets a private temporary folder; elsewhere a shared folder is required.
    """
    d = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder to store job tables")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def table_location(spark: SparkSession, name: str, out: str | None = None) -> str:
    """``out`` when given, else a folder named after the table in the working folder."""
    return (out or f"{work_dir(spark)}/adlens/{name}").rstrip("/")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of the table at ``path``.

    Partitioned rows are brought together first, so that each partition has a few
    files of a good size, not one from every task; large partitions are split again.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the whole content of the table at ``path`` and read it back.

    A re-run replaces the table instead of appending to it.  Reading the
    written files back gives callers a DataFrame whose lineage starts at the
    stored table.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType, format: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if nothing was stored there yet; any other failure is raised."""
    try:
        return spark.read.format(format).schema(schema).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
