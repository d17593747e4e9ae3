"""Dashboard tables, leaderboards and flow reports over the out-of-state fact.

Inputs are fact DataFrames from :mod:`flowlens.plans.facts`; every report is a
grouped aggregate (partial aggregation before its shuffle; distinct counts are
planned by Spark as a two-level aggregate keyed by the grouping keys plus the
counted column, so a hot group is split across tasks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.expressions import BUCKET_COLUMNS
from flowlens.operators.relational import safe_ratio
from flowlens.operators.ranking import dense_rank_bounded, top_k_per_group

CANDIDATE_KEYS = ["candidate_id", "candidate", "office", "filer_state"]
AMT = "transaction_amt"


def _bucket_sums() -> list:
    return [F.sum(c).alias(c) for c in BUCKET_COLUMNS]


def _donors():
    return F.count_distinct("unique_donor").alias("donors")


def senate_donor_leaderboard(fact: DataFrame) -> DataFrame:
    """Per (filer, candidate): donations, distinct donors, average, median, total and buckets.

    Reads the narrow Senate fact.  The median is the filer's window median, equal
    on every row of the group.  Most donors first, ties by filer and name.
    """
    g = fact.groupBy("filer_id", "candidate").agg(
        F.count("tran_id").alias("donations"),
        _donors(),
        F.sum(AMT).alias("__sum"),
        F.count(AMT).alias("__n"),
        F.max("median_cont_to_can").alias("median_cont"),
        F.sum(AMT).alias("total_cont"),
        *_bucket_sums())
    return (g.select("filer_id", F.col("candidate").alias("cand_name"), "donations", "donors",
                     safe_ratio(F.col("__sum"), F.col("__n")).alias("avg_cont"),
                     "median_cont", "total_cont", *BUCKET_COLUMNS)
            .orderBy(F.desc("donors"), F.asc_nulls_last("filer_id"), F.asc_nulls_last("cand_name")))


def individual_donor_leaderboard(con: DataFrame, cand: DataFrame, cand_bound: int | None = None) -> DataFrame:
    """The simple first metric: raw IND rows paired with Senate candidates on their committee.

    No deduplication and every pairing counts; the race state is used as written.
    Donors are counted on name and ZIP code only.
    """
    senate = cand.where(F.col("cand_office") == "S").select("cand_pcc", "cand_name", "cand_office_st")
    if cand_bound is not None:
        senate = F.broadcast(senate)
    pairs = (con.where(F.col("entity_tp") == "IND")
             .select("cmte_id", "state", "name", "zip_code", AMT)
             .join(senate, F.col("cmte_id") == F.col("cand_pcc"), "inner")
             .where(F.col("state").isNotNull() & F.col("cand_office_st").isNotNull()
                    & (F.col("state") != F.col("cand_office_st"))))
    return (pairs.groupBy("cand_name", "cand_office_st")
            .agg(F.count(F.lit(1)).alias("donations"), F.sum(AMT).alias("total"),
                 F.count_distinct(F.concat("name", "zip_code")).alias("donors"))
            .orderBy(F.desc("donors"), F.asc_nulls_last("cand_name"), F.asc_nulls_last("cand_office_st")))


def candidate_totals(fact: DataFrame, donations: str = "sum") -> DataFrame:
    """Dashboard table one: donors, amounts and buckets per candidate, office and state.

    ``donations="sum"`` repeats the amount total (the published table's
    definition); ``"count"`` counts non-NULL transaction ids instead.
    """
    if donations not in ("sum", "count"):
        raise ValueError("donations must be 'sum' or 'count'")
    total = F.sum(AMT)
    dcol = total if donations == "sum" else F.count("tran_id").cast("decimal(24,2)")
    return fact.groupBy(*CANDIDATE_KEYS).agg(
        dcol.alias("donations"), _donors(), F.sum(AMT).alias("contributions"), *_bucket_sums())


def candidate_donor_state_totals(fact: DataFrame) -> DataFrame:
    """Dashboard table two: per candidate and donor state, with the filer measures carried by MAX."""
    return fact.groupBy(*CANDIDATE_KEYS, "donor_state").agg(
        _donors(),
        F.sum(AMT).alias("contributions"),
        F.max("median_cont_to_can").alias("overall_median_cont_to_can"),
        F.max("total_to_can_by_donor_state").alias("total_to_can_by_donor_state"),
        F.max("total_cont_by_donor_state").alias("total_cont_by_donor_state"),
        *_bucket_sums())


def counted_candidate_totals(rows: DataFrame) -> DataFrame:
    """Per candidate group: true donation count, donors, amount and buckets."""
    return rows.groupBy(*CANDIDATE_KEYS).agg(
        F.count("tran_id").alias("donations"), _donors(), F.sum(AMT).alias("contributions"), *_bucket_sums())


def filter_candidates(rows: DataFrame, names: Sequence[str] | None = None,
                      states: Sequence[str] | None = None) -> DataFrame:
    """Keep fact rows of the chosen candidate names and candidate states (exact match)."""
    if names is not None:
        rows = rows.where(F.col("candidate").isin(list(names)))
    if states is not None:
        rows = rows.where(F.col("filer_state").isin(list(states)))
    return rows


def donor_state_rollup(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Donors, donations and amount per donor state plus a total row (is_total, donor_state NULL).

    One ``rollup`` pass: distinct donors of the total are counted over its rows,
    not summed from the states.  An empty input gives no rows.
    """
    g = rows.rollup(*by, "donor_state") if not by else rows.groupingSets(
        [[*by, "donor_state"], list(by)], *by, "donor_state")
    out = g.agg(F.grouping("donor_state").alias("__g"), _donors(),
                F.count("tran_id").alias("donations"), F.sum(AMT).alias("contributions"))
    return out.select(*by, "donor_state", (F.col("__g") == 1).alias("is_total"),
                      "donors", "donations", "contributions")


def candidate_donor_overlap(rows: DataFrame) -> DataFrame:
    """Per pair of candidates with a common donor: donors of each, of both, and shared / either.

    Donors are first reduced to the sets of candidates they give to, with the number of donors per set; most share a
    set with many others.  Pairs are then taken from the distinct sets, which hold at most every candidate once.
    """
    gifts = rows.where("candidate_id is not null and unique_donor is not null")
    sets = (gifts.groupBy("unique_donor").agg(F.array_sort(F.collect_set("candidate_id")).alias("chosen"))
            .groupBy("chosen").agg(F.count("*").alias("n")))
    own = sets.select(F.explode("chosen").alias("candidate_id"), "n").groupBy("candidate_id").agg(F.sum("n").alias("donors"))
    first = sets.where(F.size("chosen") > 1).select(F.posexplode("chosen").alias("place", "candidate_a"), "chosen", "n")
    pairs = (first.select("candidate_a", F.explode(F.expr("slice(chosen, place + 2, size(chosen))")).alias("candidate_b"), "n")
             .groupBy("candidate_a", "candidate_b").agg(F.sum("n").alias("shared_donors")))
    for side in ("a", "b"):
        pairs = pairs.join(own.select(F.col("candidate_id").alias(f"candidate_{side}"), F.col("donors").alias(f"donors_{side}")), f"candidate_{side}")
    return pairs.select("candidate_a", "candidate_b", "donors_a", "donors_b", "shared_donors",
                        (F.col("shared_donors") / (F.col("donors_a") + F.col("donors_b") - F.col("shared_donors"))).alias("overlap"))


def totals_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Donors and money per candidate group of two dashboard tables, and their change; a missing group counts as 0.

    Both sides are one union and one aggregate, in which NULL keys meet like others.
    """
    def side(totals: DataFrame, name: str) -> DataFrame:
        return totals.select(*CANDIDATE_KEYS, F.col("donors").alias(f"donors_{name}"), F.col("contributions").alias(f"contributions_{name}"))

    both = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    values = {"donors": "long", "contributions": "decimal(24,2)"}
    g = both.groupBy(*CANDIDATE_KEYS).agg(*(
        F.coalesce(F.max(f"{v}_{name}"), F.lit(0)).cast(kind).alias(f"{v}_{name}") for v, kind in values.items() for name in ("before", "after")))
    for v, kind in values.items():
        g = g.withColumn(f"{v}_change", (F.col(f"{v}_after") - F.col(f"{v}_before")).cast(kind))
    return g.select(*CANDIDATE_KEYS, *(f"{v}_{part}" for v in values for part in ("before", "after", "change")))


def credited_leaderboard(direct: DataFrame, credited: DataFrame) -> DataFrame:
    """Candidate groups with their figures and rank without and with the gifts that conduits passed on to them."""
    both = totals_change(direct, credited).select(
        *CANDIDATE_KEYS, F.col("donors_before").alias("direct_donors"), F.col("donors_after").alias("donors"),
        F.col("contributions_before").alias("direct_contributions"), F.col("contributions_after").alias("contributions"))
    return dense_rank_bounded(dense_rank_bounded(both, [F.desc("direct_donors")], "direct_rank"), [F.desc("donors")])


def candidate_leaderboard_rank(totals: DataFrame) -> DataFrame:
    """Dense rank of candidate groups by donors, most first; one row per candidate group."""
    t = totals.select(*CANDIDATE_KEYS, "donors", "contributions")
    return dense_rank_bounded(t, [F.desc("donors")])


def out_of_state_share(matched: DataFrame) -> DataFrame:
    """In-state and out-of-state amounts per candidate group, from matched rows with both states."""
    m = matched.where(F.col("state").isNotNull())
    same = F.col("state") == F.col("filer_state")
    g = m.groupBy(*CANDIDATE_KEYS).agg(
        F.coalesce(F.sum(F.when(same, F.col(AMT))), F.lit(0)).cast("decimal(24,2)").alias("in_state_amount"),
        F.coalesce(F.sum(F.when(~same, F.col(AMT))), F.lit(0)).cast("decimal(24,2)").alias("out_of_state_amount"))
    return g.withColumn("out_of_state_share", safe_ratio(
        F.col("out_of_state_amount"), F.col("in_state_amount") + F.col("out_of_state_amount")))


def state_flow_matrix(rows: DataFrame) -> DataFrame:
    """Donors, donations and amount for every (donor state, candidate state) pair."""
    return rows.groupBy("donor_state", "filer_state").agg(
        F.count("tran_id").alias("donations"), _donors(), F.sum(AMT).alias("contributions"))


def state_net_flows(rows: DataFrame) -> DataFrame:
    """Per state: money its donors sent elsewhere, money its candidates received, and the net.

    Both sides are one union of narrow rows and one aggregate, so no join is needed.
    """
    zero = F.lit(None).cast("decimal(14,2)")
    both = (rows.select(F.col("donor_state").alias("state"), F.col(AMT).alias("s"), zero.alias("r"))
            .unionByName(rows.select(F.col("filer_state").alias("state"), zero.alias("s"), F.col(AMT).alias("r"))))
    g = both.groupBy("state").agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("decimal(24,2)").alias("sent"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("decimal(24,2)").alias("received"))
    return g.withColumn("net", (F.col("received") - F.col("sent")).cast("decimal(24,2)"))


def monthly_by_candidate(rows: DataFrame) -> DataFrame:
    """Donations, donors and amount per candidate and month of the transaction date."""
    return (rows.withColumn("month", F.trunc("transaction_dt", "month"))
            .groupBy("candidate_id", "month")
            .agg(F.count("tran_id").alias("donations"), _donors(), F.sum(AMT).alias("contributions")))


def cumulative_by_candidate(rows: DataFrame) -> DataFrame:
    """Daily amount per candidate and the running total to date.

    The running sum is a window over a candidate's days (at most one row per
    calendar day), so each window partition is small however many rows it sums.
    """
    daily = (rows.where(F.col("transaction_dt").isNotNull())
             .groupBy("candidate_id", "transaction_dt")
             .agg(F.coalesce(F.sum(AMT), F.lit(0)).cast("decimal(24,2)").alias("day_amount")))
    w = (Window.partitionBy("candidate_id").orderBy("transaction_dt")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_amount", F.sum("day_amount").over(w).cast("decimal(24,2)"))


def multi_state_donors(rows: DataFrame, m: int = 3) -> DataFrame:
    """Donors whose out-of-state gifts reach candidates in at least ``m`` different states."""
    g = (rows.where(F.col("unique_donor").isNotNull()).groupBy("unique_donor")
         .agg(F.count_distinct("filer_state").alias("filer_states"),
              F.count_distinct("candidate_id").alias("candidates"),
              F.sum(AMT).alias("contributions")))
    return g.where(F.col("filer_states") >= m)


def top_donors_by_candidate(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest donors of each candidate by amount, ranked 1..k (ties by donor key)."""
    per_donor = (rows.where(F.col("unique_donor").isNotNull())
                 .groupBy("candidate_id", "unique_donor").agg(F.sum(AMT).alias("contributions")))
    ranked = top_k_per_group(per_donor, ["candidate_id"],
                             [F.desc_nulls_last("contributions"), F.asc("unique_donor")], k,
                             salt_of=["unique_donor"])
    return ranked.select("candidate_id", F.col("rank").cast("int").alias("rank"), "unique_donor", "contributions")


def shared_committee_double_count(fact: DataFrame) -> DataFrame:
    """Filers whose fact rows are credited to two or more candidates, with the credited amount."""
    g = fact.groupBy("filer_id").agg(
        F.count_distinct("candidate_id").alias("candidates"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(AMT).alias("credited_amount"))
    return g.where(F.col("candidates") >= 2)


def fact_consistency_check(totals: DataFrame, by_state: DataFrame) -> DataFrame:
    """Candidate groups whose donor-state subtotals do not add up to the candidate total.

    Compares with NULL equal to NULL; a group missing on one side is reported
    with that side's total NULL.  A correct build returns no rows.
    """
    a = totals.select(*CANDIDATE_KEYS, F.col("contributions").alias("candidate_total"), F.lit(True).alias("__a"))
    b = (by_state.groupBy(*CANDIDATE_KEYS).agg(F.sum("contributions").cast("decimal(24,2)").alias("by_state_total"))
         .select(*[F.col(k).alias("__b_" + k) for k in CANDIDATE_KEYS], "by_state_total", F.lit(True).alias("__b")))
    cond = None
    for k in CANDIDATE_KEYS:
        c = a[k].eqNullSafe(b["__b_" + k])
        cond = c if cond is None else cond & c
    j = a.join(b, cond, "full_outer")
    differs = (F.col("__a").isNull() | F.col("__b").isNull()
               | ~F.col("candidate_total").eqNullSafe(F.col("by_state_total")))
    return j.where(differs).select(
        *[F.coalesce(F.col(k), F.col("__b_" + k)).alias(k) for k in CANDIDATE_KEYS],
        "candidate_total", "by_state_total")


def approx_distinct_donors(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Candidate groups with a HyperLogLog++ donor estimate (relative standard deviation ``rsd``)
    and the exact amount total."""
    return rows.groupBy(*CANDIDATE_KEYS).agg(
        F.approx_count_distinct("unique_donor", rsd).alias("donors_est"),
        F.sum(AMT).alias("contributions"))
