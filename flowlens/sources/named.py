"""Named tables that jobs share: built once, then read until an input changes.

A table is stored under its name and a fingerprint of what it was built from:
the files of its inputs (path, size and time of change, no data is read) and the
settings of the job.  The same job over unchanged inputs finds the stored copy;
after any change the fingerprint is another one, so the table is built anew.
A build that breaks off is never listed, so it is never read.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import work_root
from flowlens.sources import store
from flowlens.sources.tables import table_path


def files_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Number of files under ``paths`` and a sum of hashes over their paths, sizes and times of change."""
    files = None
    for path in paths:
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length", "modificationTime")
        files = found if files is None else files.union(found)
    total = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("sum")).first()
    return f"{total['n']}:{total['sum']}"


def named_table(spark: SparkSession, name: str, tables_dir: str, inputs: Sequence[str], settings: Mapping[str, object],
                build: Callable[[], DataFrame], root: str | None = None) -> DataFrame:
    """The stored table ``name`` over the ``inputs`` in ``tables_dir``, built only if there is none for their present state.

    ``root`` is the shared folder of named tables, by default one under the session's
    work folder.  The table is also registered as a temporary view ``name``, so SQL
    can read it; a later call with other settings replaces that view.
    """
    state = files_fingerprint(spark, [table_path(tables_dir, i) for i in inputs])
    made_of = json.dumps([state, dict(settings)], sort_keys=True)
    place = f"{root or work_root(spark) + '/flowlens/named'}/{name}/{hashlib.sha256(made_of.encode()).hexdigest()[:32]}"
    if (current := store.current_version(spark, place)) is None:
        store.publish(spark, place, [(name, lambda _: build())], note=made_of)
        current = store.current_version(spark, place)
    table = spark.read.parquet(store.data_path(place, current[0], name))
    table.createOrReplaceTempView(name)
    return table
