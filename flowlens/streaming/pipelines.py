"""Streaming versions of the deduplication, the fact and the dashboard totals.

Every pipeline takes a streaming DataFrame of contribution rows (see
:func:`flowlens.streaming.sinks.contribution_stream`) and is built from
Spark's own stateful operators: ``dropDuplicates`` for whole-stream
deduplication, streaming aggregation for totals and stream-static joins against
the (fixed, broadcast) candidate lookups.  No result depends on the order of
rows inside a micro-batch, so the final state equals the batch job over the
same rows.

State: deduplication keeps one entry per distinct record for the life of the
stream (repeats may arrive arbitrarily late, so there is no watermark that
could expire them); use the RocksDB state store provider at scale.  The
duplicate alerts keep two load times per transaction id, for groups of ids together.

``run_*`` functions start the queries, process all available input
(``availableNow``) and return the resulting table as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowlens.functions.expressions import BUCKET_COLUMNS
from flowlens.operators.relational import null_safe_join_condition
from flowlens.plans import facts
from flowlens.plans.audits import load_delay_days
from flowlens.plans.dimensions import DEDUP_KEY, dedup_contributions
from flowlens.plans.reports import CANDIDATE_KEYS
from flowlens.streaming import sinks

AMT = "transaction_amt"
LATE_DAYS = 90
#: Groups of transaction ids that share a state entry, so that one Python call serves many ids.
ALERT_GROUPS = 1 << 13
LATE_COLUMNS = ["sub_id", "cmte_id", "tran_id", "transaction_dt", AMT, "load_ts", "delay_days"]
FACT_ROW_COLUMNS = [c for c in facts.FACT_COLUMNS if c not in facts.MEASURE_COLUMNS]


# ---- stream transformations ------------------------------------------------------------------

def dedup_stream(rows: DataFrame) -> DataFrame:
    """Each distinct record on the eight values, emitted once when first seen."""
    return dedup_contributions(rows).select(*DEDUP_KEY)


def late_rows_stream(rows: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Raw rows (each record id once) loaded more than ``days`` days after their transaction date."""
    dated = rows.where(F.col("transaction_dt").isNotNull()).withColumn("delay_days", load_delay_days())
    return dated.where(F.col("delay_days") > days).select(*LATE_COLUMNS).dropDuplicates(["sub_id"])


def daily_receipts_stream(rows: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Distinct on-time records counted and summed per (filer, transaction date)."""
    on_time = rows.where(F.col("transaction_dt").isNotNull() & (load_delay_days() <= days))
    return (dedup_contributions(on_time).groupBy("cmte_id", "transaction_dt")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(AMT).alias("total_amt")))


def out_of_state_stream(rows: DataFrame, cand: DataFrame, offices: Sequence[str] | None = ("S",)) -> DataFrame:
    """Fact rows without the whole-table measures, each emitted once."""
    dims = facts.filer_dims(cand, offices, wide=True)
    matched = facts.match_records(facts.relevant_records(rows, dims), dims)
    return facts.out_of_state_of_matched(matched).select(*FACT_ROW_COLUMNS)


def candidate_sums_stream(fact_rows: DataFrame, keys: Sequence[str] = CANDIDATE_KEYS) -> DataFrame:
    """Per candidate group: amount totals and donor-type totals (sums only)."""
    return fact_rows.groupBy(*keys).agg(
        F.sum(AMT).alias("contributions"), *[F.sum(c).alias(c) for c in BUCKET_COLUMNS])


def candidate_donors_stream(fact_rows: DataFrame, keys: Sequence[str] = CANDIDATE_KEYS) -> DataFrame:
    """Per candidate group: distinct non-NULL donors, as a count over deduplicated (group, donor) pairs."""
    pairs = fact_rows.where(F.col("unique_donor").isNotNull()).select(*keys, "unique_donor")
    return pairs.dropDuplicates().groupBy(*keys).agg(F.count(F.lit(1)).alias("donors"))


def second_rows_stream(rows: DataFrame) -> DataFrame:
    """An alert (tran_id, first_alert_ts) in the batch that brings the second row of a transaction id.

    ``first_alert_ts`` is the load time of the second row in load order.  A row that arrives later but was
    loaded earlier gives the id another alert with the corrected, smaller time.
    """
    def alerts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ids, first, second = state.get if state.exists else ([], [], [])
        seen = dict(zip(ids, zip(first, second)))
        before = {}
        for batch in batches:
            for tran_id, loaded in zip(batch["tran_id"].tolist(), batch["loaded"].tolist()):
                first, second = times = seen.get(tran_id, (None, None))
                before.setdefault(tran_id, second)
                if first is None or loaded < first:
                    times = loaded, first
                elif second is None or loaded < second:
                    times = first, loaded
                seen[tran_id] = times
        state.update((list(seen), [first for first, _ in seen.values()], [second for _, second in seen.values()]))
        found = [(tran_id, seen[tran_id][1]) for tran_id, second in before.items() if seen[tran_id][1] != second]
        if found:
            yield pd.DataFrame(found, columns=["tran_id", "loaded"])

    given = rows.where("tran_id is not null and load_ts is not null").select(
        F.pmod(F.xxhash64("tran_id"), F.lit(ALERT_GROUPS)).alias("ids"), "tran_id", F.unix_micros("load_ts").alias("loaded"))
    found = given.groupBy("ids").applyInPandasWithState(
        alerts, "tran_id string, loaded long", "ids array<string>, first array<long>, second array<long>", "append", GroupStateTimeout.NoTimeout)
    return found.select("tran_id", F.timestamp_micros("loaded").alias("first_alert_ts"))


def row_counts_stream(rows: DataFrame) -> DataFrame:
    """Raw rows per transaction id that is not NULL."""
    return rows.where(F.col("tran_id").isNotNull()).groupBy("tran_id").agg(F.count(F.lit(1)).alias("records"))


def distinct_amounts_stream(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL amounts per transaction id."""
    pairs = rows.where(F.col("tran_id").isNotNull() & F.col(AMT).isNotNull()).select("tran_id", AMT)
    return pairs.dropDuplicates().groupBy("tran_id").agg(F.count(F.lit(1)).alias("tx_amounts"))


# ---- assembling maintained tables --------------------------------------------------------------

def totals_view(sums: DataFrame, donors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Donors, amount and donor-type totals per ``keys`` from the two maintained tables."""
    d = donors.select(*[F.col(k).alias("__" + k) for k in keys], "donors")
    cond = null_safe_join_condition(sums, d, [(k, "__" + k) for k in keys])
    return sums.join(d, cond, "left").select(*keys, F.coalesce("donors", F.lit(0)).cast("long").alias("donors"), "contributions", *BUCKET_COLUMNS)


def candidate_totals_view(sums: DataFrame, donors: DataFrame) -> DataFrame:
    """The first dashboard table, in which donations repeat the amount total."""
    return totals_view(sums, donors, CANDIDATE_KEYS).select(
        *CANDIDATE_KEYS, F.col("contributions").alias("donations"), "donors", "contributions", *BUCKET_COLUMNS)


def duplicate_alerts_view(alerts: DataFrame, counts: DataFrame, amounts: DataFrame) -> DataFrame:
    """Ids on two or more raw rows, with final row count, distinct amounts and the alert time."""
    first = alerts.groupBy("tran_id").agg(F.min("first_alert_ts").alias("first_alert_ts"))
    return first.join(counts, "tran_id").join(amounts, "tran_id", "left").select(
        "tran_id", "records", F.coalesce("tx_amounts", F.lit(0)).cast("long").alias("tx_amounts"), "first_alert_ts")


# ---- runners -----------------------------------------------------------------------------------

def _paths(work_dir: str, name: str) -> tuple[str, str]:
    return f"{work_dir}/{name}/data", f"{work_dir}/{name}/_checkpoint"


def run_append(spark: SparkSession, stream: DataFrame, work_dir: str, name: str) -> DataFrame:
    """Append ``stream`` to ``<work_dir>/<name>/data`` until the input is used up; return the table."""
    out, ck = _paths(work_dir, name)
    sinks.run_to_end(sinks.append_to_table(stream, out, ck))
    return sinks.read_or_empty(spark, out, stream.schema)


def run_update(spark: SparkSession, stream: DataFrame, work_dir: str, name: str,
               keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Maintain ``stream`` in the update log ``<work_dir>/<name>/data``; return its current rows."""
    out, ck = _paths(work_dir, name)
    sinks.run_to_end(sinks.update_table(stream, out, ck, keys))
    return sinks.current_rows(spark, out, keys, columns, stream.schema)
