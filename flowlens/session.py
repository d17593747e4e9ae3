"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on; applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh private folder; on a cluster the setting is required,
    since a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="flowlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


#: Folders handed out while ``settled`` builds a result.
_handed_out: ContextVar[list[str] | None] = ContextVar("handed_out", default=None)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    path = f"{work_root(spark)}/flowlens/{purpose}/{uuid.uuid4().hex}"
    if (made := _handed_out.get()) is not None:
        made.append(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with ``new_work_dir``, or a part of it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def settled(spark: SparkSession, purpose: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``build``; the folders that it took for intermediate tables are removed."""
    result = new_work_dir(spark, purpose)
    made: list[str] = []
    before = _handed_out.set(made)
    try:
        frame = build()
        frame.write.parquet(result)
    finally:
        _handed_out.reset(before)
        for path in made:
            remove_work_dir(spark, path)
    return spark.read.schema(frame.schema).parquet(result)


def ensure_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
