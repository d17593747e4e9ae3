"""Restated figures, record versions, credited earmarks and excess gifts against plain Python over the same tables."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import reports
from flowlens.plans.dimensions import DEDUP_KEY
from flowlens.plans.history import VERSIONED
from flowlens.sources.tables import read_input

from helpers import assert_same_rows, spark_rows

FOLDERS = ["sf001", "odd"]


def _donor(r):
    parts = [r.name, r.zip_code, r.employer, r.occupation]
    return None if None in parts else "".join(parts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_figures_at_every_month_end(spark, request, folder):
    tables = request.getfixturevalue(folder)
    first = {}
    for r in read_input(spark, tables, "contributions").collect():
        key = (r.state, r.cmte_id, r.tran_id, r.transaction_amt, r.transaction_dt, r.transaction_pgi, r.entity_tp, _donor(r))
        first[key] = min(first.get(key, r.load_ts), r.load_ts)
    groups = defaultdict(list)
    columns = {"state": "donor_state", "cmte_id": "filer_id"}
    for r in jobs._rows(spark, tables, extra=jobs.FACT_EXTRAS).collect():
        month = first[tuple(r[columns.get(c, c)] for c in DEDUP_KEY)].date().replace(day=1)
        groups[tuple(r[c] for c in reports.CANDIDATE_KEYS)].append((month, r))
    want = []
    for key, rows in groups.items():
        for month in {m for m, _ in rows}:
            known, new = [r for m, r in rows if m <= month], [r for m, r in rows if m == month]
            amounts = [r.transaction_amt for r in known if r.transaction_amt is not None]
            want.append((month, *key, len({r.unique_donor for r in known} - {None}), sum(amounts) if amounts else None, sum(r.transaction_amt or 0 for r in new),
                         sum(r.transaction_amt or 0 for r in new if r.transaction_dt and r.transaction_dt < month)))
    assert_same_rows([(str(r[0]), *r[1:]) for r in spark_rows(jobs.published_figures_history(spark, tables))], [(str(r[0]), *r[1:]) for r in want])


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_versions_of_every_record(spark, request, folder):
    tables = request.getfixturevalue(folder)
    history = defaultdict(list)
    for r in read_input(spark, tables, "contributions").collect():
        history[r.sub_id] = [(None, None, [r[c] for c in VERSIONED], r.load_ts)]
    parsed = {}
    for r in jobs.load_contribution_lines(spark, tables).collect():
        if r.line_no >= parsed.get((r.file_name, r.sub_id), r).line_no:
            parsed[r.file_name, r.sub_id] = r
    for (file, sub_id), r in sorted(parsed.items()):
        record = [r[c] for c in VERSIONED]
        if not history[sub_id] or [v if v != "" else None for v in history[sub_id][-1][2]] != [v if v != "" else None for v in record]:
            history[sub_id].append((file, r.line_no, record, None))
    want = [(sub_id, k + 1, file, line, versions[k + 1][0] if k + 1 < len(versions) else None, *record, loaded)
            for sub_id, versions in history.items() for k, (file, line, record, loaded) in enumerate(versions)]
    got = jobs.contribution_version_history(spark, tables)
    assert any(r[1] > 2 or r[4] for r in want)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert jobs.contribution_version_history(spark, tables).inputFiles() == got.inputFiles()


def test_earmarked_gifts_are_credited(spark, sf001, tmp_path):
    con, cand = (read_input(spark, sf001, t) for t in ("contributions", "candidates"))
    con.withColumn("cmte_id", F.expr("nvl(other_id, cmte_id)")).write.parquet(f"{tmp_path}/contributions.parquet")
    cand.write.parquet(f"{tmp_path}/candidates.parquet")
    sides = [{tuple(r[:4]): (r.donors, r.contributions or 0) for r in jobs.candidate_totals(spark, t).collect()} for t in (sf001, str(tmp_path))]
    assert sides[0] != sides[1]
    merged = {key: [side.get(key, (0, 0)) for side in sides] for key in sides[0].keys() | sides[1].keys()}
    places = [sorted({pair[k][0] for pair in merged.values()}, reverse=True) for k in range(2)]
    want = [(*key, a[0], b[0], a[1], b[1], places[0].index(a[0]) + 1, places[1].index(b[0]) + 1) for key, (a, b) in merged.items()]
    assert_same_rows(spark_rows(jobs.earmark_credited_leaderboard(spark, sf001)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_gifts_above_the_limit(spark, request, folder):
    tables = request.getfixturevalue(folder)
    person = {r.sub_id: r.cluster_id for r in jobs.donor_identity_clusters(spark, tables).collect()}
    committees = {r.cand_pcc for r in read_input(spark, tables, "candidates").collect()} - {None}
    gifts = defaultdict(set)
    for r in read_input(spark, tables, "contributions").collect():
        recipient = r.cmte_id if r.other_id is None else r.other_id
        if r.entity_tp == "IND" and r.name is not None and r.transaction_amt is not None and recipient in committees:
            gifts[person[r.sub_id], recipient, r.transaction_pgi].add((r.tran_id, r.transaction_amt, r.transaction_dt))
    totals = [(*key, len(own), sum(g[1] for g in own)) for key, own in gifts.items()]
    assert_same_rows(spark_rows(jobs.excess_contributions(spark, tables)), [(*t, t[4] - 2800) for t in totals if t[4] > 2800])
    assert any(t[4] > 2800 for t in totals)
