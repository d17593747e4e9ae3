"""Hand-sized cases with results worked out by hand, single-rule cases, invariants and plan checks.

All names, ids and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flowlens.plans import audits, dimensions, facts, reports
from flowlens.sources.schemas import CANDIDATES, COMMITTEES, CONTRIBUTIONS

from helpers import assert_same_rows, spark_rows

DAY = dt.date(2020, 1, 1)


def contribution(tran_id, cmte_id, state, name, employer, entity_tp, amt, sub_id, **kw):
    row = {f.name: None for f in CONTRIBUTIONS.fields}
    row.update(dict(tran_id=tran_id, cmte_id=cmte_id, state=state, name=name, employer=employer,
                    entity_tp=entity_tp, transaction_amt=None if amt is None else Decimal(str(amt)),
                    sub_id=sub_id, zip_code="01000", occupation="O", transaction_dt=DAY,
                    transaction_pgi="P", amndt_ind="N", transaction_tp="15", image_num="1", file_num=1,
                    load_ts=dt.datetime(2020, 1, 5)))
    row.update(kw)
    return tuple(row[f.name] for f in CONTRIBUTIONS.fields)


def candidate(cand_id, name, office, office_st, st, pcc):
    row = {f.name: None for f in CANDIDATES.fields}
    row.update(cand_id=cand_id, cand_name=name, cand_office=office, cand_office_st=office_st,
               cand_st=st, cand_pcc=pcc)
    return tuple(row[f.name] for f in CANDIDATES.fields)


def committee(cmte_id, name, tres, st):
    row = {f.name: None for f in COMMITTEES.fields}
    row.update(cmte_id=cmte_id, cmte_nm=name, tres_nm=tres, cmte_st=st)
    return tuple(row[f.name] for f in COMMITTEES.fields)


GOLDEN_CON = [
    contribution("t1", "C1", "NY", "a", "E", "IND", 100, 1),
    contribution("t1", "C1", "NY", "a", "E", "IND", 100, 1),   # exact repeat
    contribution("t1", "C1", "NY", "a", "E", "IND", 50, 2),    # same id, other amount
    contribution("t2", "C1", "GA", "b", "E", "IND", 900, 3),   # in state
    contribution("t3", "C1", None, "c", "E", "IND", 70, 4),    # no donor state
    contribution("t4", "C1", "", "d", None, None, 10, 5),      # blank state, no donor key, no type
    contribution("t5", "C1", "CA", "e", "E", "XYZ", 25, 6),    # in no bucket
    contribution("t6", "K1", "NY", "a", "E", "PAC", 200, 7),   # filed under the candidate id
    contribution("t7", "C2", "NY", "f", "E", "IND", 40, 8),    # shared committee
    contribution("t8", "C4", "NY", "g", "E", "IND", 30, 9),    # House candidate
    contribution("t9", "Z9", "NY", "h", "E", "IND", 5, 10),    # unknown filer
]
GOLDEN_CAND = [
    candidate("K1", "Alder", "S", "GA", "DC", "C1"),
    candidate("K2", "Birch", "S", "", "ME", "C2"),
    candidate("K3", "Cedar", "S", "TX", "TX", "C2"),
    candidate("K4", "Dogwood", "H", "OH", "OH", "C4"),
]
GOLDEN_CMTE = [
    committee("C1", "Alder Fund", "One", "GA"),
    committee("C2", "Shared Fund", "Two", "ME"),
    committee("C4", "Dogwood Fund", "Three", "OH"),
    committee("C4", "Dogwood Fund", "Four", "OH"),
]


@pytest.fixture(scope="module")
def golden(spark):
    con = spark.createDataFrame(GOLDEN_CON, CONTRIBUTIONS)
    cand = spark.createDataFrame(GOLDEN_CAND, CANDIDATES)
    cmte = spark.createDataFrame(GOLDEN_CMTE, COMMITTEES)
    return con, cand, cmte


def D(x):
    return Decimal(str(x))


def test_fact_rows_medians_and_state_totals(golden):
    con, cand, _ = golden
    fact = facts.out_of_state_fact(con, cand)
    got = sorted((r.tran_id, r.candidate, float(r.transaction_amt)) for r in fact.collect())
    assert got == sorted([("t1", "Alder", 100.0), ("t1", "Alder", 50.0), ("t4", "Alder", 10.0),
                          ("t5", "Alder", 25.0), ("t6", "Alder", 200.0), ("t7", "Birch", 40.0),
                          ("t7", "Cedar", 40.0)])
    medians = {r.filer_id: r.median_cont_to_can for r in fact.collect()}
    assert medians == {"C1": 37.5, "K1": 200.0, "C2": 40.0}
    by_state = {r.donor_state: r.total_cont_by_donor_state for r in fact.collect()}
    assert by_state == {"NY": D(430), "CA": D(25), "": D(10)}
    senate = facts.senate_out_of_state_fact(con, cand)
    assert senate.count() == 7
    assert "candidate_id" not in senate.columns


def test_senate_leaderboard(golden):
    con, cand, _ = golden
    rows = {(r.filer_id, r.cand_name): r for r in reports.senate_donor_leaderboard(
        facts.senate_out_of_state_fact(con, cand)).collect()}
    a = rows[("C1", "Alder")]
    assert (a.donations, a.donors, a.avg_cont, a.median_cont, a.total_cont) == (4, 2, 46.25, 37.5, D(185))
    assert (a.ind_cont, a.unknown_cont, a.pac_cont) == (D(150), D(10), D(0))
    k = rows[("K1", "Alder")]
    assert (k.donations, k.donors, k.total_cont, k.pac_cont) == (1, 1, D(200), D(200))
    for name in ("Birch", "Cedar"):
        r = rows[("C2", name)]
        assert (r.donations, r.donors, r.total_cont) == (1, 1, D(40))


def test_individual_leaderboard(golden):
    con, cand, _ = golden
    got = {(r.cand_name, r.cand_office_st): (r.donations, r.total, r.donors)
           for r in reports.individual_donor_leaderboard(con, cand).collect()}
    assert got == {("Alder", "GA"): (3, D(250), 1), ("Birch", ""): (1, D(40), 1), ("Cedar", "TX"): (1, D(40), 1)}


def test_transaction_filers(golden):
    con, cand, cmte = golden
    rows = facts.transaction_filers(con, cand, cmte).collect()
    assert len(rows) == 10
    kinds = sorted(r.filer_type for r in rows)
    assert kinds.count("Candidate") == 1 and kinds.count("Unknown") == 1 and kinds.count("Committee") == 8
    assert [r.tran_id for r in rows if r.filer_type == "Candidate"] == ["t6"]
    assert sorted(r.tran_id for r in rows if r.tran_id == "t8") == ["t8", "t8"]


def test_candidate_totals_and_donations_modes(golden):
    con, cand, _ = golden
    fact = facts.out_of_state_fact(con, cand)
    tot = {r.candidate_id: r for r in reports.candidate_totals(fact).collect()}
    assert (tot["K1"].donors, tot["K1"].contributions, tot["K1"].donations) == (2, D(385), D(385))
    buckets = ["ind_cont", "pac_cont", "org_cont", "can_cont", "com_cont", "ccm_cont", "pty_cont", "unknown_cont"]
    assert sum(tot["K1"][b] for b in buckets) == D(360)
    for k in ("K2", "K3"):
        assert (tot[k].donors, tot[k].contributions) == (1, D(40))
    counted = {r.candidate_id: r.donations for r in reports.candidate_totals(fact, "count").collect()}
    assert counted == {"K1": 5, "K2": 1, "K3": 1}


def test_candidate_donor_state_totals(golden):
    con, cand, _ = golden
    rows = {(r.candidate_id, r.donor_state): r
            for r in reports.candidate_donor_state_totals(facts.out_of_state_fact(con, cand)).collect()}
    assert len(rows) == 5
    k1 = rows[("K1", "NY")]
    assert (k1.donors, k1.contributions, k1.overall_median_cont_to_can, k1.total_to_can_by_donor_state) == \
        (1, D(350), 200.0, D(200))
    k2 = rows[("K2", "NY")]
    assert (k2.contributions, k2.total_to_can_by_donor_state) == (D(40), D(80))


def test_audits(golden):
    con, cand, _ = golden
    assert [tuple(r) for r in audits.duplicate_transaction_profile(con).collect()] == [("t1", 3, 2)]
    assert sorted(tuple(r) for r in audits.committee_candidate_profile(cand, "unique").collect()) == \
        [("C1", 1, 1), ("C4", 1, 1)]
    assert [tuple(r) for r in audits.committee_candidate_profile(cand, "repeated").collect()] == [("C2", 2, 2)]
    dup = sorted(tuple(r) for r in audits.fact_duplicate_check(facts.senate_out_of_state_fact(con, cand)).collect())
    assert dup == [("t1", 2), ("t7", 2)]
    assert dimensions.dedup_contributions(con).count() == 10


def test_exclusive_fact_filtered_totals_and_rollup(golden):
    con, cand, _ = golden
    excl = facts.exclusive_committee_fact(con, cand)
    assert excl.count() == 5
    assert {r.total_cont_by_donor_state for r in excl.where(F.col("donor_state") == "NY").collect()} == {D(350)}
    rows = facts.out_of_state_rows(con, cand, ("H", "S"))
    k4 = [r for r in reports.counted_candidate_totals(rows).collect() if r.candidate_id == "K4"]
    assert [(r.donations, r.donors, r.contributions) for r in k4] == [(1, 1, D(30))]
    roll = {(r.is_total, r.donor_state): (r.donors, r.donations, r.contributions)
            for r in reports.donor_state_rollup(facts.out_of_state_rows(con, cand)).collect()}
    assert roll[(True, None)] == (3, 7, D(465))
    assert roll[(False, "NY")] == (2, 5, D(430))
    assert roll[(False, "CA")] == (1, 1, D(25))
    assert roll[(False, "")] == (0, 1, D(10))


# ---- single-rule cases -------------------------------------------------------------------------

def _senate(spark, con_rows, cand_rows=None):
    cand_rows = cand_rows or [candidate("K1", "Alder", "S", "GA", "GA", "C1"),
                              candidate("K2", "Birch", "S", "TX", "TX", "C2")]
    con = spark.createDataFrame(con_rows, CONTRIBUTIONS)
    cand = spark.createDataFrame(cand_rows, CANDIDATES)
    return con, cand


def test_donor_key_has_no_separator(spark):
    con, cand = _senate(spark, [
        contribution("x1", "C1", "NY", "a", "AB", "IND", 10, 1, occupation="C"),
        contribution("x2", "C1", "NY", "a", "A", "IND", 20, 2, occupation="BC")])
    assert reports.candidate_totals(facts.out_of_state_fact(con, cand)).first().donors == 1


def test_median_interpolates(spark):
    con, cand = _senate(spark, [
        contribution("x1", "C1", "NY", "a", "E", "IND", "0.01", 1),
        contribution("x2", "C1", "NY", "b", "E", "IND", "0.02", 2)])
    assert {r.median_cont_to_can for r in facts.out_of_state_fact(con, cand).collect()} == {0.015}


def test_state_comparison_is_case_sensitive(spark):
    con, cand = _senate(spark, [contribution("x1", "C1", "ga", "a", "E", "IND", 10, 1)])
    assert facts.out_of_state_fact(con, cand).count() == 1


def test_null_amount_and_null_tran_id(spark):
    con, cand = _senate(spark, [
        contribution("x1", "C1", "NY", "a", "E", "IND", None, 1),
        contribution(None, "C2", "NY", "b", "E", "IND", 30, 2)])
    fact = facts.senate_out_of_state_fact(con, cand)
    board = {r.filer_id: r for r in reports.senate_donor_leaderboard(fact).collect()}
    only_null = board["C1"]
    assert only_null.total_cont is None and only_null.median_cont is None and only_null.ind_cont is None
    assert only_null.pac_cont == D(0)
    assert (board["C2"].donations, board["C2"].total_cont) == (0, D(30))


def test_us_race_state_with_null_mailing_state_is_dropped(spark):
    con, cand = _senate(spark, [contribution("x1", "C1", "NY", "a", "E", "IND", 10, 1)],
                        [candidate("K1", "Alder", "S", "US", None, "C1"), candidate("K2", "Birch", "S", "TX", "TX", "C2")])
    assert facts.out_of_state_fact(con, cand).count() == 0


def test_one_candidate_id_matches_nothing_through_committees(spark):
    con, cand = _senate(spark, [contribution("x1", "C1", "NY", "a", "E", "IND", 10, 1)],
                        [candidate("K1", "Alder", "S", "GA", "GA", "C1")])
    assert facts.out_of_state_fact(con, cand).count() == 0


def test_rows_differing_in_date_or_election_both_stay(spark):
    con, cand = _senate(spark, [
        contribution("x1", "C1", "NY", "a", "E", "IND", 10, 1),
        contribution("x1", "C1", "NY", "a", "E", "IND", 10, 2, transaction_pgi="G")])
    assert facts.out_of_state_fact(con, cand).count() == 2


# ---- invariants ------------------------------------------------------------------------------

def test_duplicated_and_repartitioned_input_gives_same_facts(golden):
    con, cand, cmte = golden
    doubled = con.unionByName(con).repartition(5)
    for build in (lambda c: facts.out_of_state_fact(c, cand), lambda c: facts.senate_out_of_state_fact(c, cand),
                  lambda c: facts.transaction_filers(c, cand, cmte)):
        assert_same_rows(spark_rows(build(doubled)), spark_rows(build(con)), context="doubled input")


def test_state_subtotals_add_up_to_candidate_totals(golden):
    con, cand, _ = golden
    fact = facts.out_of_state_fact(con, cand)
    assert reports.fact_consistency_check(reports.candidate_totals(fact),
                                          reports.candidate_donor_state_totals(fact)).count() == 0


def test_grouped_measures_equal_window_measures(golden):
    from pyspark.sql import Window
    con, cand, _ = golden
    fact = facts.out_of_state_fact(con, cand)
    w1, w2 = Window.partitionBy("filer_id"), Window.partitionBy("filer_id", "donor_state")
    w3 = Window.partitionBy("donor_state")
    windowed = fact.select(
        "tran_id", "filer_id", "candidate_id", "transaction_amt",
        F.percentile(F.col("transaction_amt").cast("double"), 0.5).over(w1).alias("m"),
        F.sum("transaction_amt").over(w2).alias("p"), F.sum("transaction_amt").over(w3).alias("s"))
    grouped = fact.select("tran_id", "filer_id", "candidate_id", "transaction_amt", "median_cont_to_can",
                          "total_to_can_by_donor_state", "total_cont_by_donor_state")
    assert_same_rows(spark_rows(grouped), spark_rows(windowed), context="grouped vs window")


def test_exclusive_equals_full_without_shared_committees(spark):
    con, cand = _senate(spark, [contribution("x1", "C1", "NY", "a", "E", "IND", 10, 1),
                                contribution("x2", "C2", "CA", "b", "E", "IND", 20, 2)])
    assert_same_rows(spark_rows(facts.exclusive_committee_fact(con, cand)),
                     spark_rows(facts.out_of_state_fact(con, cand)), context="no shared committee")


# ---- plans -----------------------------------------------------------------------------------

def test_fact_plan_broadcasts_dimensions_and_prunes_scan(spark, sf001):
    from flowlens import jobs
    fact = jobs.out_of_state_fact(spark, sf001)
    board = jobs.individual_donor_leaderboard(spark, sf001)
    for df in (fact, board):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "EvalPython" not in plan
    plan = board._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "memo_text" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_senate_fact_is_not_a_projection_of_the_wide_fact(spark):
    # two candidate ids with one name and state under one committee
    con, cand = _senate(spark, [contribution("x1", "C9", "NY", "a", "E", "IND", 10, 1)],
                        [candidate("K1", "Same", "S", "GA", "GA", "C9"), candidate("K5", "Same", "S", "GA", "GA", "C9")])
    assert facts.senate_out_of_state_fact(con, cand).count() == 1
    assert facts.out_of_state_fact(con, cand).count() == 2


def test_filer_resolution_without_treasurer_does_not_double(golden):
    con, cand, cmte = golden
    rows = facts.transaction_filers(con, cand, cmte, with_treasurer=False).collect()
    assert len(rows) == 9
    assert [r.tran_id for r in rows].count("t8") == 1
