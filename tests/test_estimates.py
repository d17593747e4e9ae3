"""Approximate, sampled and learned jobs checked against brute-force answers and held-out data."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import models
from flowlens.sources.tables import read_input


def _rank_ok(values, est, p, tol_frac=0.01):
    """True when ``est`` is one of ``values`` at a 1-based rank within the allowed error of p*n."""
    vs = sorted(values)
    n = len(vs)
    lo = next((i + 1 for i, v in enumerate(vs) if v == est), None)
    hi = max((i + 1 for i, v in enumerate(vs) if v == est), default=None)
    if lo is None:
        return False
    target, tol = p * n, tol_frac * n + 1
    return lo - tol <= target <= hi + tol


def _dedup_amounts(spark, tables, key):
    groups = defaultdict(list)
    for r in jobs.dedup_contributions(spark, tables).where(F.col("transaction_amt").isNotNull()).select(key, "transaction_amt").collect():
        groups[r[0]].append(r[1])
    return groups


def test_approx_median_by_filer_rank_error(spark, sf001):
    groups = _dedup_amounts(spark, sf001, "cmte_id")
    got = {r["cmte_id"]: r for r in jobs.approx_median_by_filer(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k]["amounts"] == len(vals)
        assert _rank_ok(vals, got[k]["median_est"], 0.5), k


def test_approx_deciles_by_state_rank_error(spark, sf001):
    groups = _dedup_amounts(spark, sf001, "state")
    got = jobs.approx_amount_quantiles_by_state(spark, sf001).collect()
    assert len(got) == 9 * len(groups)
    for r in got:
        assert _rank_ok(groups[r["state"]], r["amount_est"], r["p"]), (r["state"], r["p"])


def test_heavy_hitters_complete_and_sound(spark, sf001):
    rows = [r[0] for r in read_input(spark, sf001, "contributions").select("cmte_id").collect()]
    n, counts, phi = len(rows), Counter(rows), 0.01
    got = {r["cmte_id"]: r["rows_est"] for r in jobs.approx_heavy_hitter_filers(spark, sf001, phi).collect()}
    for k, c in counts.items():
        if c >= phi * n:
            assert k in got
        if c < (phi - 0.001) * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_approx_distinct_donors_within_bound(spark, sf001):
    exact = {tuple(r[:4]): r["donors"] for r in jobs.candidate_totals(spark, sf001).collect()}
    got = {tuple(r[:4]): r["donors_est"] for r in jobs.approx_distinct_donors_by_candidate(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, d in exact.items():
        assert abs(got[k] - d) <= max(0.05 * d, 2), k


def test_stratified_sample_rates_and_repeatability(spark, sf001):
    ded = jobs.dedup_contributions(spark, sf001)
    f = 0.05
    a = jobs.stratified_contribution_sample(spark, sf001, fraction=f, seed=11)
    b = jobs.stratified_contribution_sample(spark, sf001, fraction=f, seed=11)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.subtract(ded).count() == 0
    n_by = Counter(r[0] for r in ded.select("state").collect())
    k_by = Counter(r[0] for r in a.select("state").collect())
    for s, n in n_by.items():
        assert abs(k_by.get(s, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1, s


def test_donor_types_of_unseen_records(spark, sf01):
    rows = {(r.source, r.entity_tp): r for r in jobs.entity_type_accuracy(spark, sf01).collect()}
    assert len(rows) == 14
    for source in ("contributions", "paper_contributions"):
        own = [r for (s, _), r in rows.items() if s == source]
        held = read_input(spark, sf01, source).dropDuplicates(["sub_id"]).where(F.substring("zip_code", 5, 1).isin("0", "5"))
        want = {r[0]: r[1] for r in held.groupBy("entity_tp").count().collect()}
        assert all(r.records == want.get(r.entity_tp, 0) for r in own) and sum(r.predicted for r in own) == sum(r.records for r in own)
        assert all(r.recall == (r.correct / r.records if r.records else None) and r.precision == (r.correct / r.predicted if r.predicted else None) for r in own)
    recalls = [r.recall for (s, _), r in rows.items() if s == "paper_contributions"]
    assert sum(recalls) / 7 >= 0.85 and min(recalls) >= 0.7  # a constant answer has a mean of 1 / 7


def test_codes_of_held_out_records_are_not_used(spark, sf001):
    sources = {name: read_input(spark, sf001, name) for name in ("contributions", "paper_contributions")}
    other = F.when(F.col("entity_tp") == "PAC", "ORG").when(F.col("entity_tp") == "ORG", "PAC").otherwise(F.col("entity_tp"))
    swapped = {name: t.withColumn("entity_tp", F.when(models.is_held_out(), other).otherwise(F.col("entity_tp"))) for name, t in sources.items()}
    first, second = ({(r.source, r.entity_tp): r.predicted for r in models.entity_type_accuracy(t).collect()} for t in (sources, swapped))
    assert first == second


def test_unknown_donor_types_are_filled(spark, sf001):
    con = read_input(spark, sf001, "contributions")
    filled = jobs.entity_type_classifier(spark, sf001)
    unknown = con.dropDuplicates(["sub_id"]).where(F.col("entity_tp").isNull() | ~F.col("entity_tp").isin(["IND", "PAC", "ORG", "CAN", "COM", "CCM", "PTY"]))
    assert filled.count() == unknown.count()
    assert filled.where(F.col("predicted_entity_tp").isNull()).count() == 0


def test_forecast_matches_least_squares(spark, sf001):
    fc = jobs.receipts_forecast(spark, sf001, fit_days=56, horizon=7)
    rows = jobs._rows(spark, sf001, ("S",), extra=["transaction_dt"]).where(F.col("transaction_dt").isNotNull())
    end = np.datetime64("2020-12-31")
    series = defaultdict(lambda: np.zeros(56))
    for r in rows.select("candidate_id", "transaction_dt", "transaction_amt").collect():
        x = int((np.datetime64(r[1]) - end).astype(int)) + 56
        if 1 <= x <= 56 and r[2] is not None:
            series[r[0]][x - 1] += float(r[2])
    got = defaultdict(dict)
    for r in fc.collect():
        got[r["candidate_id"]][r["days_ahead"]] = r["forecast_amount"]
    every = {r.cand_id for r in jobs.candidate_dim(spark, sf001).collect()}
    assert set(got) == every >= set(series)
    xs = np.arange(1, 57, dtype=float)
    for cid, ys in series.items():
        slope, icept = np.polyfit(xs, ys, 1)
        for h in range(1, 8):
            want = max(0.0, icept + slope * (56 + h))
            assert abs(got[cid][h] - want) <= 1e-6 * max(1.0, abs(want)), (cid, h)


def test_forecast_of_candidates_without_recent_receipts(spark):
    rows = spark.createDataFrame([("old", dt.date(2019, 1, 1), 50.0), ("none", None, None), ("new", dt.date(2020, 12, 31), 56.0)], "candidate_id string, transaction_dt date, transaction_amt double")
    got = {(r.candidate_id, r.days_ahead): r.forecast_amount for r in models.receipts_forecast(rows, ["candidate_id"], "2020-12-31", horizon=3).collect()}
    assert len(got) == 9 and all((amount > 0) == (name == "new") for (name, _), amount in got.items())


def test_anomaly_scores_flag_extreme_amounts(spark, odd):
    scored = jobs.amount_anomaly_scores(spark, odd)
    ded = jobs.dedup_contributions(spark, odd).where(F.col("transaction_amt").isNotNull())
    assert scored.count() == ded.count()
    assert scored.where(F.col("score") < 0).count() == 0
    top = scored.orderBy(F.desc("transaction_amt")).first()
    assert top["flagged"]


def test_anomaly_scores_among_equal_gifts(spark):
    # gifts made up for the test: one filer takes 25 dollars from everybody but one
    gifts = [("C1", "t", "NY", "IND", f"donor {k}", dt.date(2020, 1, 1), Decimal(25)) for k in range(50)]
    gifts += [("C1", "big", "NY", "IND", "big", dt.date(2020, 1, 1), Decimal(5000)), ("C1", "near", "NY", "IND", "near", dt.date(2020, 1, 1), Decimal(30))]
    gifts += [("C1", f"often {k}", "NY", "IND", "often", dt.date(2020, 1, 1), Decimal(25)) for k in range(12)]
    ded = spark.createDataFrame(gifts, "cmte_id string, tran_id string, state string, entity_tp string, unique_donor string, transaction_dt date, transaction_amt decimal(14,2)")
    flagged = {r.unique_donor for r in models.amount_anomaly_scores(ded).where("flagged").collect()}
    assert flagged == {"big", "often"}
