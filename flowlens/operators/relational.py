"""General relational operators over DataFrames.

They take column names as arguments, so they serve any table of payments
between regions, not only the campaign-finance inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is ever broadcast.  Dimensions are narrow
# (a handful of short strings), so this stays well under executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, int | None]:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows of ``df`` (a small job over a dimension).
    Beyond the bound the frame is returned unmarked, so the planner falls back to
    a shuffle join.  Returns the frame and the counted rows (None when too big).
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df), n
    return df, None


def bounded_count(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> int | None:
    """Rows of ``df`` when at most ``max_rows``, else None (counts at most ``max_rows + 1``)."""
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def null_safe_join_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol].eqNullSafe(right[rcol])
        cond = c if cond is None else cond & c
    return cond


def prefixed(df: DataFrame, prefix: str, cols: Sequence[str] | None = None) -> DataFrame:
    cols = cols or df.columns
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def fallback_lookup(fact: DataFrame, key: str, lookups: Sequence[tuple[DataFrame, str, str]],
                    attributes: Sequence[tuple[str, str]], how: str = "left") -> DataFrame:
    """Try ``key`` against several dimensions in order; each attribute comes from the first
    dimension whose matched value is not NULL (column by column).

    ``lookups`` holds (dimension, dimension key column, prefix) and ``attributes``
    holds (output name, dimension column); every dimension must carry the listed
    columns.  Joins are chained equi-joins (never an OR condition), so repeated
    dimension keys multiply rows, as a join does.  Each dimension's columns stay
    available as ``<prefix><column>``, so callers can tell which lookup matched.
    """
    out = fact
    for dim, dkey, prefix in lookups:
        d = prefixed(dim, prefix)
        out = out.join(d, out[key] == d[prefix + dkey], how)
    for name, attr in attributes:
        out = out.withColumn(name, F.coalesce(*[F.col(p + attr) for _, _, p in lookups]))
    return out


def attach_group_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[Column],
                          broadcast_rows: int | None = None) -> DataFrame:
    """Add per-group aggregates to every row, like an unordered window ``OVER (PARTITION BY keys)``.

    The aggregate is computed with ``groupBy`` (partial aggregation before the
    shuffle, so a hot group never lands whole in one task) and joined back with a
    null-safe equi-join.  When the number of groups is known to be at most
    ``broadcast_rows`` the measure table is broadcast and ``df`` is not shuffled.
    """
    agg = df.groupBy(*keys).agg(*measures)
    names = [f"__k{i}" for i in range(len(keys))]
    agg = agg.select(*[F.col(k).alias(n) for k, n in zip(keys, names)],
                     *[c for c in agg.columns if c not in keys])
    if broadcast_rows is not None and broadcast_rows <= MAX_BROADCAST_ROWS:
        agg = F.broadcast(agg)
    cond = null_safe_join_condition(df, agg, list(zip(keys, names)))
    return df.join(agg, cond, "left").drop(*names)


def key_profile(df: DataFrame, key: str, count_name: str = "records",
                distinct: Sequence[tuple[str, str | Column]] = ()) -> DataFrame:
    """Rows per key value (NULL is one group) and distinct non-NULL counts of other columns."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for name, c in distinct:
        aggs.append(F.count_distinct(F.col(c) if isinstance(c, str) else c).alias(name))
    return df.groupBy(key).agg(*aggs)


def top_rows(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """Sort then keep the first ``n`` rows (a top-k; ``None`` keeps all, sorted)."""
    out = df.orderBy(*order)
    return out if n is None else out.limit(n)


def filter_in(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Rows whose column equals one of ``values`` exactly; NULL never matches; None keeps all."""
    if values is None:
        return df
    return df.where(F.col(column).isin(list(values)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))
