"""Versioned table sets: write several tables, then make them visible together.

A published set lives under one root folder::

    <root>/_data/<version>/<table>/   Parquet files of one table of one version
    <root>/_manifest/                 one JSON record per (version, table)

A version becomes visible only when its manifest records are appended, after
every table of the version is fully written.  Readers resolve the newest
version listed in the manifest, so they see the old set or the new one, never
a mix.  A run that stops midway leaves an unlisted folder that no reader ever
opens; the rerun writes a fresh version.  Version ids sort by creation time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

MANIFEST_SCHEMA = "version string, table_name string, rows bigint, note string"


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def data_path(root: str, version: str, table: str) -> str:
    return f"{root.rstrip('/')}/_data/{version}/{table}"


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def read_manifest(spark: SparkSession, root: str) -> DataFrame | None:
    """The manifest records of ``root``, or None when nothing was published there yet."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(manifest_path(root))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_version(spark: SparkSession, root: str) -> tuple[str, dict[str, int], str | None] | None:
    """(version, rows per table, note) of the newest published version, or None.

    The manifest holds a handful of records per published run, so reading it
    to the driver is a bounded read.
    """
    m = read_manifest(spark, root)
    if m is None:
        return None
    records = m.collect()
    if not records:
        return None
    v = max(r["version"] for r in records)
    rows = [r for r in records if r["version"] == v]
    return v, {r["table_name"]: r["rows"] for r in rows}, next((r["note"] for r in rows if r["note"]), None)


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    cur = current_version(spark, root)
    if cur is None or table not in cur[1]:
        raise FileNotFoundError(f"no published version of {table} under {root}")
    return spark.read.parquet(data_path(root, cur[0], table))


def publish(spark: SparkSession, root: str,
            steps: list[tuple[str, Callable[[Mapping[str, DataFrame]], DataFrame]]],
            note: str | None = None) -> DataFrame:
    """Write each table of ``steps`` in order, then list the version in the manifest.

    Each step is (table name, build function); the build function receives the
    tables stored so far (read back from storage), so later tables derive from
    the stored copies of earlier ones.  Returns (table_name, rows) of the new
    version; row counts come from the stored Parquet files.
    """
    version = new_version()
    stored: dict[str, DataFrame] = {}
    counts: list[tuple[str, int]] = []
    for name, build in steps:
        path = data_path(root, version, name)
        build(stored).write.mode("errorifexists").parquet(path)
        stored[name] = spark.read.parquet(path)
        counts.append((name, stored[name].count()))
    records = [(version, name, n, note) for name, n in counts]
    spark.createDataFrame(records, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(manifest_path(root))
    return spark.createDataFrame([(n, c) for n, c in counts], "table_name string, rows bigint")
