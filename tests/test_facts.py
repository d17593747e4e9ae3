"""The out-of-state facts against a record-by-record build in plain Python."""

from collections import defaultdict
from statistics import median

import pytest

from flowlens import jobs
from flowlens.sources.tables import read_input

from helpers import assert_same_rows, spark_rows

CODES = ["IND", "PAC", "ORG", "CAN", "COM", "CCM", "PTY"]
LABELS = {"S": "Senate", "H": "House", "P": "President", "": "Unknown", None: "Unknown"}


def plain_fact(contributions, candidates, wide, exclusive):
    records = {(r.state, r.cmte_id, r.tran_id, r.transaction_amt, r.transaction_dt, r.transaction_pgi, r.entity_tp,
                None if None in (parts := (r.name, r.zip_code, r.employer, r.occupation)) else "".join(parts)) for r in contributions}
    holders = defaultdict(set)
    for c in candidates:
        holders[c.cand_pcc].add(c.cand_id)
    by_candidate, by_committee = defaultdict(set), defaultdict(set)
    for c in candidates:
        if c.cand_office == "S":
            home = c.cand_st if c.cand_office_st in ("US", "", None) else c.cand_office_st
            by_candidate[c.cand_id].add((c.cand_id, c.cand_name, LABELS[c.cand_office], home))
            if not (exclusive and len(holders[c.cand_pcc] - {None}) > 1):
                by_committee[c.cand_pcc].add((c.cand_id if wide else None, c.cand_name, LABELS[c.cand_office], home))
    rows = []
    for state, filer, tran, amount, _, _, kind, donor in records:
        for first in (filer is not None and by_candidate.get(filer)) or [(None,) * 4]:
            for second in (filer is not None and by_committee.get(filer)) or [(None,) * 4]:
                who, name, office, home = (b if a is None else a for a, b in zip(first, second))
                if state is not None and home is not None and state != home:
                    ids = (who, name, office) if wide else (name,)
                    buckets = [amount if kind == code else 0 for code in CODES] + [amount if kind in ("", None) else 0]
                    rows.append((tran, filer, home, *ids, donor, state, amount, buckets))
    amounts, pairs, states = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in rows:
        filer, state, amount = r[1], r[-3], r[-2]
        if amount is not None:
            for group, key in ((amounts, filer), (pairs, (filer, state)), (states, state)):
                group[key].append(amount)
    total = lambda values: sum(values) if values else None
    return [(*r[:-1], median(map(float, amounts[r[1]])) if amounts[r[1]] else None, total(pairs[r[1], r[-3]]), total(states[r[-3]]), *r[-1]) for r in rows]


@pytest.mark.parametrize("job, wide, exclusive", [(jobs.out_of_state_fact, True, False), (jobs.senate_out_of_state_fact, False, False),
                                                  (jobs.exclusive_committee_fact, True, True), (jobs.incremental_fact_refresh, True, False)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fact(spark, request, folder, job, wide, exclusive):
    tables = request.getfixturevalue(folder)
    con, cand = (read_input(spark, tables, t).collect() for t in ("contributions", "candidates"))
    want = plain_fact(con, cand, wide, exclusive)
    got = job(spark, tables)
    assert want
    assert_same_rows(spark_rows(got), want, context=job.__name__)
    assert dict(got.dtypes)["total_cont_by_donor_state"] == dict(got.dtypes)["total_to_can_by_donor_state"] == "decimal(24,2)"
