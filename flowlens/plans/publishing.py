"""Production jobs that store their results: dashboard publishing and incremental refresh.

Both write through :mod:`flowlens.sources.store`, so a published set becomes
visible at once and a stopped run leaves nothing half-visible.

Incremental refresh
-------------------
The fact's rows (before the whole-table measures) are a per-record function of
the deduplicated contribution records, so they can be maintained by appending:

1. read the rows loaded after the last refresh and up to ``as_of``;
2. deduplicate them and drop records already stored (null-safe anti-join on
   the eight dedup values), so a re-reported copy is never counted twice;
3. match only the new records to candidates and keep the out-of-state ones;
4. store the new records and new fact rows as parts of this refresh;
5. recompute the measures (median per filer, donor-state totals) over all
   stored fact rows and store the fact and both grouped tables from it.

Steps 1-3 touch only the newly loaded rows; step 5 reads the stored fact rows,
which are a small part of the contributions.  The ``as_of`` of each refresh
is recorded in the manifest with its version, so a rerun after a stop resumes
from the last refresh that completed.  Fingerprints of the candidates and of the
rows loaded so far are recorded too: if either has changed since (an amended
record, a row that came late under an old load time), appending would give a
wrong fact, and everything is built anew.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.relational import null_safe_join_condition
from flowlens.plans import facts, reports
from flowlens.plans.dimensions import DEFAULT_OFFICES
from flowlens.sources import store

#: Contribution columns that the fact's rows are made of.
RECORD_COLUMNS = ["cmte_id", "state", "tran_id", "transaction_amt", "transaction_dt", "transaction_pgi", "entity_tp",
                  "name", "zip_code", "employer", "occupation"]


def publish_dashboard_tables(spark: SparkSession, con: DataFrame, cand: DataFrame, root: str,
                             offices: Sequence[str] | None = DEFAULT_OFFICES) -> DataFrame:
    """Store the fact, then both grouped tables computed from the stored fact."""
    return store.publish(spark, root, [
        ("out_of_state_fact", lambda _: facts.out_of_state_fact(con, cand, offices)),
        ("candidate_totals", lambda t: reports.candidate_totals(t["out_of_state_fact"])),
        ("candidate_donor_state_totals", lambda t: reports.candidate_donor_state_totals(t["out_of_state_fact"])),
    ])


def _ts(value: dt.datetime):
    """A timestamp literal read in the session time zone (naive values are taken as written)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp")


def _fingerprint(rows: DataFrame, columns: Sequence[str]) -> str:
    """Row count and sum of row hashes: equal for equal rows in any order."""
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in columns))
    total = rows.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*columns, nulls).cast("decimal(38,0)")).alias("sum")).first()
    return f"{total.n}:{total['sum']}"


def _refreshes(spark: SparkSession, root: str) -> list[tuple[str, dict]]:
    """(version, note) of the refreshes that the stored fact is made of, oldest first (a few records each)."""
    m = store.read_manifest(spark, root)
    rows = [] if m is None else m.where(F.col("table_name") == "new_records").select("version", "note").distinct().collect()
    found = sorted(((r["version"], json.loads(r["note"])) for r in rows), key=lambda r: r[0])
    return [r for r in found if r[0] >= (found[-1][1]["since"] or found[-1][0])]


def _parts(spark: SparkSession, root: str, versions: list[str], table: str) -> DataFrame | None:
    if not versions:
        return None
    return spark.read.parquet(*[store.data_path(root, v, table) for v in versions])


def refresh_fact(spark: SparkSession, con: DataFrame, cand: DataFrame, root: str,
                 as_of: dt.datetime | None = None, offices: Sequence[str] | None = DEFAULT_OFFICES) -> DataFrame:
    """Bring the stored fact under ``root`` up to the rows loaded at or before ``as_of``.

    ``as_of=None`` takes every loaded row.  An ``as_of`` earlier than the
    stored one cannot be reached by appending, so it raises instead of
    returning a wrong fact (refresh into a new root to rebuild).  If the
    candidates, the offices or the rows of earlier loads have changed, the fact
    is built anew.  Returns the stored fact of the new version.
    """
    loaded_at = F.unix_micros("load_ts")  # a number, so that no time zone can move it
    limit = None if as_of is None else spark.range(1).select(F.unix_micros(_ts(as_of))).first()[0]
    history = _refreshes(spark, root)
    last = history[-1][1]["as_of"] if history else None
    if limit is not None and last is not None and limit < last:
        raise ValueError(f"stored fact is already later than {as_of.isoformat()}")
    loaded = con if limit is None else con.where(loaded_at <= limit)
    inputs = {"candidates": _fingerprint(cand, cand.columns), "offices": None if offices is None else list(offices)}
    if history:
        seen = loaded.where(F.coalesce(loaded_at <= last, F.lit(True)))
        if history[-1][1]["inputs"] != inputs or history[-1][1]["records"] != _fingerprint(seen, RECORD_COLUMNS):
            history = []
    window = loaded.where(loaded_at > last) if history else loaded
    if limit is None:
        limit = loaded.agg(F.max(loaded_at)).first()[0] or 0
    note = {"as_of": limit, "since": history[0][0] if history else None, "inputs": inputs, "records": _fingerprint(loaded, RECORD_COLUMNS)}
    dims = facts.filer_dims(cand, offices, wide=True)
    new_records = facts.relevant_records(window, dims)
    old_versions = [version for version, _ in history]
    old_records = _parts(spark, root, old_versions, "new_records")
    if old_records is not None:
        prior = old_records.select(*[F.col(c).alias("o_" + c) for c in new_records.columns])
        cond = null_safe_join_condition(new_records, prior, [(c, "o_" + c) for c in new_records.columns])
        new_records = new_records.join(prior, cond, "left_anti")

    def all_rows(t):
        stored = _parts(spark, root, old_versions, "new_rows")
        return t["new_rows"] if stored is None else stored.unionByName(t["new_rows"])

    steps = [
        ("new_records", lambda _: new_records),
        ("new_rows", lambda t: facts.out_of_state_of_matched(facts.match_records(t["new_records"], dims))),
        ("out_of_state_fact", lambda t: facts.add_fact_measures(all_rows(t), dims.bound).select(*facts.FACT_COLUMNS)),
        ("candidate_totals", lambda t: reports.candidate_totals(t["out_of_state_fact"])),
        ("candidate_donor_state_totals", lambda t: reports.candidate_donor_state_totals(t["out_of_state_fact"])),
    ]
    store.publish(spark, root, steps, note=json.dumps(note))
    return store.read_current(spark, root, "out_of_state_fact")
