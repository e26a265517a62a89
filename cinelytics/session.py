"""Where jobs keep intermediate tables and outputs.

Every folder a job writes lives under one shared root: the folder the cluster names in
``spark.checkpoint.dir``.  Executors can be lost at any time, so lineage is cut by writing a
table there and reading it back (``materialize``), never by a local checkpoint.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables.

    It is ``spark.checkpoint.dir`` when the session names one.  A local-mode session without
    one (a laptop or a test) gets a fresh temporary folder; a cluster session without one is
    an error, because a machine-local folder is not visible to the other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        key = id(sc)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="cinelytics-")
            sc.setCheckpointDir(_LOCAL_ROOTS[key])
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root, for one run of one job."""
    return f"{work_root(spark)}/cinelytics/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the work root and return the table read back.

    This cuts the lineage: later stages read the stored rows instead of recomputing them, and
    a lost executor only costs the files it had not written yet.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
