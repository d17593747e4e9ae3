"""Shared stages: the deduplicated contributions and the small dimensions.

The dimensions are ``SELECT DISTINCT`` projections of the candidate and
committee tables.  The deduplication before every join is part of the
semantics (it decides how often a payment is counted), so it is written out
rather than left to the optimizer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.expressions import donor_key, office_label, resolve_state

# The eight values a contribution record is deduplicated on.
DEDUP_KEY = ["state", "cmte_id", "tran_id", "transaction_amt", "transaction_dt",
             "transaction_pgi", "entity_tp", "unique_donor"]

DEFAULT_OFFICES = ("S",)


def with_donor_key(con: DataFrame) -> DataFrame:
    return con.withColumn("unique_donor", donor_key())


def dedup_contributions(con: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct records on the eight values, the donor key built first (NULLs equal).

    ``extra`` adds columns to the key (for jobs that report on another column,
    such as ZIP code or employer, and must not merge records that differ in it).
    One hash shuffle on all key columns, with partial aggregation before it, so
    no single filer or state concentrates the work.
    """
    cols = [F.col(c) for c in DEDUP_KEY if c != "unique_donor"]
    return (con.select(*cols[:7], donor_key().alias("unique_donor"), *[F.col(c) for c in extra if c not in DEDUP_KEY])
            .distinct())


def filter_offices(cand: DataFrame, offices: Sequence[str] | None) -> DataFrame:
    """Candidate rows whose raw office code is one of ``offices`` (None keeps all rows)."""
    if offices is None:
        return cand
    return cand.where(F.col("cand_office").isin(list(offices)))


def candidate_dim(cand: DataFrame, offices: Sequence[str] | None = DEFAULT_OFFICES, wide: bool = False) -> DataFrame:
    """Distinct (cand_id, cand_name, state, cand_office) of the chosen offices.

    ``state`` is the resolved race state; ``cand_office`` is the office label in
    the wide form and NULL in the narrow form.
    """
    label = office_label() if wide else F.lit(None).cast("string")
    return (filter_offices(cand, offices)
            .select("cand_id", "cand_name", resolve_state().alias("state"), label.alias("cand_office"))
            .distinct())


def has_two_candidates(cand: DataFrame) -> DataFrame:
    """A one-row frame when the table holds two or more distinct non-NULL cand_id, else empty."""
    return (cand.where(F.col("cand_id").isNotNull())
            .agg(F.count_distinct("cand_id").alias("ids"))
            .where(F.col("ids") > 1))


def committee_candidate_bridge(cand: DataFrame, offices: Sequence[str] | None = DEFAULT_OFFICES,
                               wide: bool = False) -> DataFrame:
    """Distinct committee-to-candidate rows used to credit committee filings.

    Empty unless the whole candidate table holds two or more distinct ids (an
    uncorrelated EXISTS: it keeps every row or none).  A committee shared by
    several candidates yields one row per candidate, so its money is credited to
    each.  The narrow form has no cand_id, so two ids with one name and state
    under one committee give a single row.
    """
    label = office_label() if wide else F.lit(None).cast("string")
    cid = F.col("cand_id") if wide else F.lit(None).cast("string")
    return (filter_offices(cand, offices)
            .where(has_two_candidates(cand).exists())
            .select("cand_pcc", cid.alias("cand_id"), "cand_name", resolve_state().alias("state"),
                    label.alias("cand_office"))
            .distinct())


def shared_committees(cand: DataFrame) -> DataFrame:
    """cand_pcc values with more than one distinct non-NULL cand_id among all rows of any office."""
    return (cand.where(F.col("cand_pcc").isNotNull())
            .groupBy("cand_pcc").agg(F.count_distinct("cand_id").alias("ids"))
            .where(F.col("ids") > 1).select("cand_pcc"))


def committee_dim(cmte: DataFrame, with_treasurer: bool = True) -> DataFrame:
    """Distinct (cmte_id, cmte_nm, tres_nm, cmte_st); tres_nm is NULL without the treasurer.

    With the treasurer a committee that changed treasurer yields two rows.
    """
    tres = F.col("tres_nm") if with_treasurer else F.lit(None).cast("string")
    return cmte.select("cmte_id", "cmte_nm", tres.alias("tres_nm"), "cmte_st").distinct()


def filer_transactions(con: DataFrame) -> DataFrame:
    """Distinct (cmte_id, tran_id) over all contribution rows, every filer kept."""
    return con.select("cmte_id", "tran_id").distinct()
