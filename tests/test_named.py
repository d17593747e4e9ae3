"""Facts and dashboard tables that are stored once and shared, and reports that build on them."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import reports
from flowlens.sources import store
from flowlens.sources.tables import read_input

from helpers import assert_same_rows, spark_rows

INPUTS = ["contributions", "candidates", "committees", "contribution_lines"]


@pytest.fixture
def tables(spark, sf0001, tmp_path):
    """A private copy of the smallest tables, so that a test can change them."""
    for name in INPUTS:
        read_input(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_reports_share_one_stored_fact(spark, tables, monkeypatch):
    builds = []
    publish = store.publish
    monkeypatch.setattr(store, "publish", lambda spark, root, steps, note=None: builds.append(steps[0][0]) or publish(spark, root, steps, note))
    first, second = jobs.candidate_totals(spark, tables), jobs.state_flow_matrix(spark, tables)
    jobs.monthly_out_of_state_by_candidate(spark, tables)
    assert sorted(builds) == ["candidate_totals", "out_of_state_fact"]
    assert not any("contributions.parquet" in file for report in (first, second) for file in report.inputFiles())
    assert spark.sql("select sum(transaction_amt) from out_of_state_fact").first()[0] == first.agg(F.sum("contributions")).first()[0]


def test_a_changed_input_builds_the_fact_anew(spark, tables, tmp_path):
    before = jobs.candidate_totals(spark, tables)
    total = before.agg(F.sum("contributions")).first()[0]
    fact = jobs.out_of_state_fact(spark, tables)
    row = fact.where("transaction_amt > 0").first()
    extra = read_input(spark, tables, "contributions").where(F.col("tran_id").eqNullSafe(row.tran_id) & (F.col("cmte_id") == row.filer_id)).limit(1)
    extra.withColumn("tran_id", F.lit("A-NEW-ONE")).withColumn("transaction_amt", F.lit(5).cast("decimal(14,2)")).write.mode("append").parquet(f"{tables}/contributions.parquet")
    after = jobs.candidate_totals(spark, tables)
    gained = jobs.out_of_state_fact(spark, tables).where("tran_id = 'A-NEW-ONE'").count()
    assert gained > 0 and after.agg(F.sum("contributions")).first()[0] == total + 5 * gained
    assert before.agg(F.sum("contributions")).first()[0] == total  # what was read before stays readable


def test_rollup_of_chosen_candidates(spark, sf001):
    rows = jobs._rows(spark, sf001, ("H", "S"))
    name, state = rows.groupBy("candidate", "filer_state").count().orderBy(F.desc("count"), "candidate").first()[:2]
    kept = [r for r in rows.collect() if r.candidate == name and r.filer_state == state]
    groups = defaultdict(list)
    for r in kept:
        groups[r.donor_state, False].append(r)
        groups[None, True].append(r)
    want = [(*k, len({r.unique_donor for r in g} - {None}), sum(r.tran_id is not None for r in g), sum(r.transaction_amt or 0 for r in g)) for k, g in groups.items()]
    assert_same_rows(spark_rows(jobs.filtered_donor_state_rollup(spark, sf001, names=[name], states=[state])), want)
    assert jobs.filtered_donor_state_rollup(spark, sf001, names=["NOBODY"]).count() == 0
    assert_same_rows(spark_rows(jobs.filtered_donor_state_rollup(spark, sf001, offices=("S",))), spark_rows(jobs.donor_state_rollup(spark, sf001)))


def test_batch_impact_before_and_after_the_merge(spark, tables, tmp_path_factory):
    report = {tuple(r[:4]): r[4:] for r in jobs.batch_impact_report(spark, tables).collect()}
    merged = str(tmp_path_factory.mktemp("merged"))
    jobs.upsert_contribution_lines(spark, tables).write.parquet(f"{merged}/contributions.parquet")
    for name in INPUTS[1:]:
        read_input(spark, tables, name).write.parquet(f"{merged}/{name}.parquet")
    sides = [{tuple(r[:4]): (r.donors, r.contributions or 0) for r in jobs.candidate_totals(spark, t).collect()} for t in (tables, merged)]
    assert sides[0] != sides[1] and set(report) == set(sides[0]) | set(sides[1])
    for key, row in report.items():
        (d0, c0), (d1, c1) = (side.get(key, (0, 0)) for side in sides)
        assert tuple(row) == (d0, d1, d1 - d0, c0, c1, c1 - c0)
    again = jobs.batch_impact_report(spark, merged)
    assert again.where("donors_change != 0 or contributions_change != 0").count() == 0
    assert {tuple(r[:4]) for r in again.collect()} == set(sides[1])


def test_overlap_of_donors_with_many_candidates(spark):
    # donors made up for the test: one gives to all candidates, others to pairs of them
    gifts = [(f"C{c}", "all") for c in range(40)] + [("C1", "x"), ("C2", "x"), ("C1", "y"), ("C2", "y"), ("C1", "y"), (None, "y"), ("C3", None)]
    got = {tuple(r[:2]): tuple(r[2:]) for r in reports.candidate_donor_overlap(spark.createDataFrame(gifts, "candidate_id string, unique_donor string")).collect()}
    assert len(got) == 40 * 39 // 2 and got["C1", "C2"] == (3, 3, 3, 1.0) and got["C1", "C3"] == (3, 1, 1, 1 / 3)
