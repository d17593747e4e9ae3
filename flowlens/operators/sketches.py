"""Approximate summaries and sampling, all mergeable aggregates that run in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import work_root

# percentile_approx accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_median(df: DataFrame, key: str, value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key: non-NULL values and an approximate median (an actual value, rank error n/accuracy)."""
    return (df.where(F.col(value).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("amounts"),
                 F.percentile_approx(value, 0.5, accuracy).alias("median_est")))


def approx_quantiles(df: DataFrame, key: str, value: str, probs: Sequence[float] = DECILES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per (key, p) with an approximate p-quantile of the non-NULL values."""
    ps = F.array(*[F.lit(float(p)) for p in probs])
    g = (df.where(F.col(value).isNotNull()).groupBy(key)
         .agg(F.percentile_approx(value, ps, accuracy).alias("__q")))
    z = g.select(key, F.explode(F.arrays_zip(ps.alias("p"), F.col("__q").alias("v"))).alias("z"))
    return z.select(key, F.col("z.p").alias("p"), F.col("z.v").alias(value + "_est"))


def heavy_hitters(df: DataFrame, key: str, phi: float = 0.01) -> DataFrame:
    """Keys holding at least ``phi`` of all rows, with their row counts.

    One scan of the rows: partial counts per key are combined before the
    shuffle (the aggregation buffer is one counter per key present in a task),
    the per-key counts are checkpointed, and the total is summed from that
    stored copy, so the counts are exact and the input is read once.
    """
    work_root(df.sparkSession)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows_est")).checkpoint()
    total = counts.select(F.sum("rows_est")).first()[0] or 0
    return counts.where(F.col("rows_est") >= F.lit(phi) * total)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, cols: Sequence[str] | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    The draw is a hash of the row's values and the seed, so the sample does not
    depend on partitioning or row order; every stratum is sampled at the same rate.
    """
    cols = list(cols or df.columns)
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(float(fraction)))
