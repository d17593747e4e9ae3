"""The out-of-state facts and filer resolution.

Plan shape of a fact (all dimensions are small and broadcast after a row-count
check; the contributions are the only large input):

1. semi-join the contributions to the filer ids that can match a candidate of
   the chosen offices (broadcast), so only relevant rows are shuffled;
2. deduplicate on the eight values (one hash shuffle on all of them);
3. left-match the filer as a candidate id, then as a principal committee
   (broadcast hash joins, no shuffle), taking each attribute from the first
   match that has it;
4. keep rows whose donor state and candidate state are non-NULL and differ;
5. attach the per-filer median and the two donor-state totals as grouped
   aggregates joined back, instead of unordered windows: aggregation is partial
   before its shuffle, so a filer or state holding a large share of the rows
   never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.expressions import BUCKET_COLUMNS, entity_bucket_columns, filer_type
from flowlens.operators.relational import attach_group_measures, bounded_count, fallback_lookup, sized_broadcast
from flowlens.session import work_root
from flowlens.plans.dimensions import (DEFAULT_OFFICES, candidate_dim, committee_candidate_bridge,
                                       committee_dim, dedup_contributions, filer_transactions,
                                       shared_committees)

MEASURE_COLUMNS = ["median_cont_to_can", "total_to_can_by_donor_state", "total_cont_by_donor_state"]

FACT_COLUMNS = (["tran_id", "filer_id", "filer_state", "candidate_id", "candidate", "office",
                 "unique_donor", "donor_state", "transaction_amt"] + MEASURE_COLUMNS + BUCKET_COLUMNS)

SENATE_FACT_COLUMNS = [c for c in FACT_COLUMNS if c not in ("candidate_id", "office")]

ROW_COLUMNS = [c for c in FACT_COLUMNS if c not in MEASURE_COLUMNS]


@dataclass
class FilerDims:
    """The two candidate lookups of a fact, marked for broadcast when their size is proven small."""

    direct: DataFrame
    bridge: DataFrame
    filer_ids: DataFrame
    bound: int | None  # upper bound on distinct filer ids, None when a lookup is too big to broadcast


def filer_dims(cand: DataFrame, offices: Sequence[str] | None = DEFAULT_OFFICES, wide: bool = True,
               exclusive: bool = False) -> FilerDims:
    """Build both lookups.  Each is a distinct projection of the candidate table, so the
    table's row count (one metadata-level count) bounds them and the filer ids."""
    direct = candidate_dim(cand, offices, wide)
    bridge = committee_candidate_bridge(cand, offices, wide)
    if exclusive:
        bridge = bridge.join(shared_committees(cand), "cand_pcc", "left_anti")
    ids = (direct.select(F.col("cand_id").alias("filer_key"))
           .union(bridge.select(F.col("cand_pcc").alias("filer_key")))
           .where(F.col("filer_key").isNotNull()).distinct())
    n = bounded_count(cand)
    if n is None:
        return FilerDims(direct, bridge, ids, None)
    return FilerDims(F.broadcast(direct), F.broadcast(bridge), F.broadcast(ids), 2 * n)


def matched_contributions(con: DataFrame, cand: DataFrame, offices: Sequence[str] | None = DEFAULT_OFFICES,
                          wide: bool = True, exclusive: bool = False, extra: Sequence[str] = (),
                          dims: FilerDims | None = None) -> DataFrame:
    """Deduplicated contributions with the filer matched to candidates, before any state filter.

    Columns: the eight dedup values (and ``extra``), plus filer_state, candidate_id,
    candidate and office from the direct candidate match, else the committee
    match, column by column.  Rows that match nothing are dropped: they could
    never pass the state filter of the reports, and the semi-join that drops
    them runs before the deduplication shuffle.  ``exclusive`` drops committees
    shared by several candidates from the committee match.
    """
    dims = dims or filer_dims(cand, offices, wide, exclusive)
    return match_records(relevant_records(con, dims, extra), dims)


def relevant_records(con: DataFrame, dims: FilerDims, extra: Sequence[str] = ()) -> DataFrame:
    """Deduplicated records of the filers that can match a candidate (semi-join before the shuffle)."""
    ids = dims.filer_ids
    relevant = con.join(ids, con["cmte_id"] == ids["filer_key"], "left_semi")
    return dedup_contributions(relevant, extra)


def match_records(rows: DataFrame, dims: FilerDims) -> DataFrame:
    """Deduplicated records with the filer matched to candidates; unmatched records dropped.

    Matching is per record, so the matched rows of a union of record sets are
    the union of their matched rows (the incremental refresh relies on this).
    """
    joined = fallback_lookup(
        rows, "cmte_id", [(dims.direct, "cand_id", "d_"), (dims.bridge, "cand_pcc", "b_")],
        [("filer_state", "state"), ("candidate_id", "cand_id"), ("candidate", "cand_name"),
         ("office", "cand_office")])
    keep = list(rows.columns) + ["filer_state", "candidate_id", "candidate", "office"]
    return joined.where(F.col("filer_state").isNotNull()).select(*keep)


def out_of_state_rows(con: DataFrame, cand: DataFrame, offices: Sequence[str] | None = DEFAULT_OFFICES,
                      wide: bool = True, exclusive: bool = False, extra: Sequence[str] = (),
                      dims: FilerDims | None = None) -> DataFrame:
    """The fact rows without the whole-table measures: matched rows whose donor state differs
    (case-sensitively) from the candidate's, with the donor-type buckets."""
    m = matched_contributions(con, cand, offices, wide, exclusive, extra, dims)
    return out_of_state_of_matched(m, wide, extra)


def out_of_state_of_matched(m: DataFrame, wide: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """Matched records whose donor state is non-NULL and differs from the candidate's, as fact rows."""
    kept = m.where(F.col("state").isNotNull() & (F.col("state") != F.col("filer_state")))
    cols = [c for c in ROW_COLUMNS if wide or c not in ("candidate_id", "office")]
    out = kept.select(
        "tran_id", F.col("cmte_id").alias("filer_id"), "filer_state", "candidate_id", "candidate", "office",
        "unique_donor", F.col("state").alias("donor_state"), "transaction_amt",
        *entity_bucket_columns("entity_tp", "transaction_amt"), *[F.col(c) for c in extra])
    return out.select(*cols, *extra)


def add_fact_measures(rows: DataFrame, filer_bound: int | None = None) -> DataFrame:
    """Per-filer interpolated median and the per (filer, donor state) and per donor state totals.

    The median (exact ``percentile`` on the amount as double) has one row per
    filer; ``filer_bound`` (rows of the lookups the filers came from) proves that
    bound, so it is broadcast.  Both totals are one aggregate keyed by (filer,
    donor state) joined back once; adaptive execution turns that join into a
    broadcast when the runtime size allows and skew-splits it otherwise.
    """
    amount = F.col("transaction_amt")
    with_median = attach_group_measures(
        rows, ["filer_id"], [F.percentile(amount.cast("double"), 0.5).alias("median_cont_to_can")],
        broadcast_rows=filer_bound)
    pair = rows.groupBy("filer_id", "donor_state").agg(F.sum(amount).alias("total_to_can_by_donor_state"))
    by_state = pair.groupBy("donor_state").agg(
        F.sum("total_to_can_by_donor_state").cast("decimal(24,2)").alias("total_cont_by_donor_state"))
    totals = pair.join(by_state, "donor_state").select(
        F.col("filer_id").alias("__f"), F.col("donor_state").alias("__s"),
        "total_to_can_by_donor_state", "total_cont_by_donor_state")
    cond = with_median["filer_id"].eqNullSafe(totals["__f"]) & with_median["donor_state"].eqNullSafe(totals["__s"])
    return with_median.join(totals, cond, "left").drop("__f", "__s")


def _fact(con: DataFrame, cand: DataFrame, offices, wide: bool, exclusive: bool, extra: Sequence[str] = ()) -> DataFrame:
    dims = filer_dims(cand, offices, wide, exclusive)
    # The rows feed the row output and all three measures; storing them once in the shared
    # checkpoint folder saves two scans and deduplications of the contributions and cuts lineage.
    work_root(con.sparkSession)
    rows = out_of_state_rows(con, cand, offices, wide, exclusive, extra, dims).checkpoint()
    cols = (FACT_COLUMNS if wide else SENATE_FACT_COLUMNS) + list(extra)
    return add_fact_measures(rows, dims.bound).select(*cols)


def out_of_state_fact(con: DataFrame, cand: DataFrame, offices: Sequence[str] | None = DEFAULT_OFFICES,
                      extra: Sequence[str] = ()) -> DataFrame:
    """The ungrouped dashboard fact for candidates of ``offices`` (raw codes; None means all)."""
    return _fact(con, cand, offices, wide=True, exclusive=False, extra=extra)


def senate_out_of_state_fact(con: DataFrame, cand: DataFrame) -> DataFrame:
    """The Senate fact of the leaderboard: no candidate id or office, narrow committee match."""
    return _fact(con, cand, ("S",), wide=False, exclusive=False)


def exclusive_committee_fact(con: DataFrame, cand: DataFrame,
                             offices: Sequence[str] | None = DEFAULT_OFFICES, extra: Sequence[str] = ()) -> DataFrame:
    """The fact without committees shared by several candidates: no payment is credited twice."""
    return _fact(con, cand, offices, wide=True, exclusive=True, extra=extra)


def transaction_filers(con: DataFrame, cand: DataFrame, cmte: DataFrame,
                       offices: Sequence[str] | None = DEFAULT_OFFICES, with_treasurer: bool = True) -> DataFrame:
    """Each distinct (filer, transaction id) labelled Candidate, Committee or Unknown.

    Unmatched rows stay; repeated committee rows (a second treasurer) multiply.
    The result is as large as the distinct pairs, so it is never collected.
    """
    tx = filer_transactions(con)
    can, _ = sized_broadcast(candidate_dim(cand, offices, wide=False))
    cm, _ = sized_broadcast(committee_dim(cmte, with_treasurer))
    j = fallback_lookup(tx, "cmte_id", [(can, "cand_id", "d_"), (cm, "cmte_id", "c_")], [])
    return j.select(
        "tran_id", F.col("cmte_id").alias("filer_id"),
        filer_type("d_cand_id", "c_cmte_id").alias("filer_type"),
        F.coalesce("d_state", "c_cmte_st").alias("filer_state"),
        F.coalesce("d_cand_name", "c_cmte_nm").alias("filer_name"))
