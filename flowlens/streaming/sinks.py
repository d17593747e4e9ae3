"""Streaming sources and sinks with exactly-once output across restarts.

* Append outputs use Spark's file sink: its metadata log under the output
  folder lists only committed files, and the checkpoint records the source
  offsets, so a restarted query neither loses nor repeats rows.
* Tables updated in place use an update log: each micro-batch writes the rows
  it changed to ``<out>/changes/batch_id=<n>`` with overwrite, so replaying a batch
  after a failure rewrites the same folder.  Every ``COMPACT_EVERY`` batches the
  whole current table is published as a snapshot, and the changes it covers are
  removed.  The current table is the newest row per key of the last snapshot and
  the changes after it (:func:`current_rows`), so it grows with its keys and not
  with the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowlens.session import remove_work_dir
from flowlens.sources import store
from flowlens.sources.schemas import CONTRIBUTIONS

COMPACT_EVERY = 10


def contribution_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Contribution rows arriving as Parquet files in ``folder``, read with the declared schema.

    ``file_glob`` restricts the files picked up (for a folder shared with other
    tables); ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(CONTRIBUTIONS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def append_to_table(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True,
                    name: str | None = None) -> StreamingQuery:
    """Append every output row of ``stream`` to the Parquet table at ``out_dir``."""
    w = (stream.writeStream.format("parquet").outputMode("append")
         .option("path", out_dir).option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return _trigger(w, once).start()


def update_table(stream: DataFrame, out_dir: str, checkpoint: str, keys: Sequence[str], once: bool = True,
                 name: str | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep an aggregate ``stream`` with one row per ``keys`` current in the update log at ``out_dir``.

    Only folders that this run has written are removed, one snapshot later, so that readers can finish; what
    an earlier run has left stays and is not read any more.
    """
    columns = [c for c in stream.columns if c not in keys]
    written: list[str] = []  # changes since the snapshot before the last one
    covered: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")
        written.append(f"{out_dir}/changes/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            spark, root = batch.sparkSession, f"{out_dir}/snapshots"
            store.publish(spark, root, [("rows", lambda _: current_rows(spark, out_dir, keys, columns, stream.schema))], note=str(batch_id))
            for folder in covered:
                remove_work_dir(spark, folder)
            covered[:] = [*written, store.data_path(root, store.current_version(spark, root)[0], "rows")]
            written.clear()

    w = (stream.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    return _trigger(w, once).start()


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def current_rows(spark: SparkSession, out_dir: str, keys: Sequence[str], columns: Sequence[str],
                 schema: T.StructType) -> DataFrame:
    """The newest logged row of every key of an update log (NULL keys compare equal).

    ``columns`` are the value columns in output order and ``schema`` the
    stream's schema.  ``max_by`` is a partial aggregate, so a key updated in
    many batches is combined before the shuffle.
    """
    log = read_or_empty(spark, f"{out_dir}/changes", T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    if snapshot := store.current_version(spark, f"{out_dir}/snapshots"):
        version, _, last = snapshot
        rows = spark.read.schema(schema).parquet(store.data_path(f"{out_dir}/snapshots", version, "rows"))
        log = log.where(F.col("batch_id") > int(last)).unionByName(rows.withColumn("batch_id", F.lit(int(last)).cast("long")))
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col("__v." + c).alias(c) for c in columns])


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until every query has processed all available input (``availableNow``)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
