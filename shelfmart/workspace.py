"""Session settings and scratch locations shared by the jobs.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
Without such a setting, a folder is created for a local master only.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the settings the jobs assume: UTC session clock, adaptive
    execution with skew-join splitting, dynamic partition overwrite."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, setting one only when unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        current = sc.getCheckpointDir()
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="shelfmart-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/shelfmart-{label}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Where input table ``name`` lives under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one of the input tables stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
