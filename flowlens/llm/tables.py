"""Stored intermediate tables and output columns shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import new_work_dir, remove_work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once to the cluster's shared work folder and return the stored copy.

    Later steps then read it, column by column, instead of computing it again,
    and a lost executor costs no more than the step that runs.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def drawn(frame: DataFrame, by: str, most: int) -> DataFrame:
    """At most ``most`` rows of ``frame``, those with the smallest hashes of column ``by``.

    Rows whose hash is far too large are left out first, so that what all tasks together hand on
    to the last one does not grow with the table.
    """
    draw, total = F.xxhash64(by), frame.count()
    if total > 2 * most:
        frame = frame.where(draw < int(2**64 * 2 * most / total) - 2**63)
    return frame.orderBy(draw).limit(most)


def with_own_ids(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets ``job`` take every row for a document of its own, also where ``doc_id`` is missing or repeated.

    Such a table is stored once with new ids in the order of the given ones, rows without an id first,
    and the given ids are put back afterwards.  ``job`` gives one row per document at most and keeps ``doc_id``.
    """
    @wraps(job)
    def run(docs: DataFrame, *args, **more) -> DataFrame:
        if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
            return job(docs, *args, **more)
        order = ["doc_id", F.xxhash64("text")]
        rows = stored(docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", F.monotonically_increasing_id()), "numbered")
        result = job(rows.withColumn("doc_id", F.col("__row")).drop("__row"), *args, **more)
        given = rows.select("__row", F.col("doc_id").alias("__given"))
        back = result.join(given, F.col("doc_id") == F.col("__row")).withColumn("doc_id", F.col("__given"))
        return back.select(*result.columns)
    return run


class Scratch:
    """The intermediate tables of one operator, removed when its result is stored."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose = spark, purpose
        self.folder, self.tables = new_work_dir(spark, purpose), 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        remove_work_dir(self.spark, self.folder)

    def stored(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` to the cluster's shared work folder and return the stored copy."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def result(self, frame: DataFrame) -> DataFrame:
        """Like ``stored``, for the one table that stays."""
        return stored(frame, self.purpose)
