"""Ranking operators: dense ranks and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", salt_buckets: int = 64, salt_of: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k without gaps.

    Exact two-phase top-k: rows are first ranked inside (group, salt) buckets, the
    salt being a hash of ``salt_of`` columns, and only each bucket's first ``k``
    rows survive; the final ranking per group then sees at most
    ``k * salt_buckets`` rows.  A group holding a large share of the rows is thus
    spread over many tasks instead of one.  ``order`` must be a total order
    (break ties on a unique column) for the result to be deterministic.
    """
    salt_cols = [F.col(c) for c in (salt_of or df.columns)]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    partial = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return partial.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= k)


def dense_rank_bounded(df: DataFrame, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """Dense rank over a whole, small table (ties share a rank).

    An unpartitioned window runs in one task, so callers use it only on tables
    whose size is bounded by a dimension (one row per candidate, for example).
    """
    return df.withColumn(rank_name, F.dense_rank().over(Window.orderBy(*order)))
