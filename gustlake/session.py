"""Session settings and the shared scratch area for intermediate results.

Intermediate results are written as Parquet under the folder the cluster
names in ``spark.checkpoint.dir``: a shared file system that outlives any
executor, so a lost executor never loses a staged stage. Only a session with
no checkpoint folder gets a fresh one, and only if it runs on one machine.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one if none is set and all runs on one machine."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gustlake-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/gustlake/{purpose}-{uuid.uuid4().hex}"


def layer_root(spark: SparkSession) -> str:
    """A scratch location for layer tables that are only explored in this application.

    A session-scoped catalog forgets its tables when the application ends while
    their files stay, so each application gets its own folder and never meets a
    previous one's leftovers. Tables that are to last belong in the catalog's
    own location instead.
    """
    return f"{checkpoint_root(spark)}/gustlake/warehouse-{spark.sparkContext.applicationId}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return it read back.

    Later stages then read the written columns instead of recomputing the
    lineage, and Catalyst still prunes columns and pushes filters into the scan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created with :func:`scratch_path`.

    Only paths under the checkpoint folder's ``gustlake`` area are accepted,
    so a path from an argument, a setting or the data is never removed.
    """
    if not path.startswith(f"{checkpoint_root(spark)}/gustlake/"):
        raise ValueError(f"not a scratch folder of this library: {path}")
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, as every entry point of the pipeline does."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
