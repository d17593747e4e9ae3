"""Donor resolution counts checked against a brute-force union-find in plain Python."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans.identity import NON_EMPLOYERS
from flowlens.sources.tables import read_input


def _norm(s):
    return None if s is None else re.sub(r"\s+", " ", s).strip().upper()


def _clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    hubs = {}
    for r in rows:
        parent.setdefault(r.sub_id, r.sub_id)
    for r in rows:
        name = _norm(r.name)
        z = r.zip_code[:5] if r.zip_code and re.fullmatch(r"[0-9]{5}", r.zip_code[:5]) else None
        emp = _norm(r.employer)
        emp = None if emp is None or emp == "" or emp in NON_EMPLOYERS else emp
        if name is None:
            continue
        for key in (("z", name, z), ("e", name, emp)):
            if key[2] is None:
                continue
            if key in hubs:
                union(hubs[key], r.sub_id)
            else:
                hubs[key] = r.sub_id
    return {s: find(s) for s in parent}


def test_resolved_counts_match_brute_force(spark, sf0001):
    con = read_input(spark, sf0001, "contributions")
    raw = con.select("sub_id", "name", "zip_code", "employer", "state", "cmte_id", "tran_id", "transaction_amt",
                     "transaction_dt", "transaction_pgi", "entity_tp", "occupation").collect()
    cluster = _clusters(raw)

    def key(r):
        donor = None if None in (r.name, r.zip_code, r.employer, r.occupation) else \
            r.name + r.zip_code + r.employer + r.occupation
        return (r.state, r.cmte_id, r.tran_id, r.transaction_amt, r.transaction_dt, r.transaction_pgi,
                r.entity_tp, donor)

    record_cluster = defaultdict(lambda: None)
    for r in raw:
        k = key(r)
        c = cluster[r.sub_id]
        record_cluster[k] = c if record_cluster[k] is None else min(record_cluster[k], c)
    fact = jobs.out_of_state_fact(spark, sf0001).collect()
    ded = jobs._rows(spark, sf0001, ("S",), extra=["transaction_dt", "transaction_pgi", "entity_tp"]).collect()
    want = defaultdict(set)
    for r in ded:
        k = (r.donor_state, r.filer_id, r.tran_id, r.transaction_amt, r.transaction_dt, r.transaction_pgi,
             r.entity_tp, r.unique_donor)
        want[(r.candidate_id, r.candidate, r.office, r.filer_state)].add(record_cluster[k])
    got = {tuple(r[:4]): r for r in jobs.resolved_donor_counts_by_candidate(spark, sf0001).collect()}
    assert set(got) == set(want)
    for k, clusters in want.items():
        assert got[k].resolved_donors == len({c for c in clusters if c is not None}), k
    assert sum(r.records for r in got.values()) == len(fact)
