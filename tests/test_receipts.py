"""Receipts reports and loads on a handful of made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from flowlens.plans.dimensions import dedup_contributions
from flowlens.sources import bulk_lines
from flowlens.sources.schemas import CONTRIBUTIONS

from helpers import assert_same_rows, spark_rows
from test_golden import contribution

NEW, OLD = dt.date(2020, 3, 1), dt.date(2019, 3, 1)
ROWS = [
    contribution("t1", "C1", "NY", "ann", "Acme  Inc", "IND", 100, 1, transaction_dt=OLD, zip_code="01234-5678"),
    contribution("t1", "C1", "NY", "ann", "Acme  Inc", "IND", 100, 1, transaction_dt=OLD, zip_code="01234-5678"),  # exact repeat
    contribution("t2", "C1", "NY", "ann", "Acme  Inc", "IND", 300, 2, transaction_dt=NEW, zip_code="01234-5678"),
    contribution("t3", "C1", "GA", "bob", " acme inc ", "PAC", -50, 3, transaction_dt=NEW),
    contribution("t4", "C1", None, None, "", None, 2800, 4, transaction_dt=None),  # no donor key
    contribution("t5", "C2", "NY", "cid", "None", "XYZ", 0, 5, other_id="C1"),
    contribution("t6", "C2", "NY", "cid", "None", "XYZ", None, 6, other_id="C1", zip_code="12"),
]


@pytest.fixture(scope="module")
def con(spark):
    return spark.createDataFrame(ROWS, CONTRIBUTIONS)


@pytest.fixture(scope="module")
def ded(con):
    return dedup_contributions(con)


ANN, BOB, CID, CID2 = "ann01234-5678Acme  IncO", "bob01000 acme inc O", "cid01000NoneO", "cid12NoneO"
EXPECTED = {
    "committee_median_amount": [("C1", 4, 4, 200.0, D(3150)), ("C2", 2, 1, 0.0, D(0))],
    "committee_donor_state_totals": [("C1", "NY", 2, D(400), 400 / 3150), ("C1", "GA", 1, D(-50), -50 / 3150), ("C1", None, 1, D(2800), 2800 / 3150), ("C2", "NY", 2, D(0), None)],
    "donor_state_totals": [("NY", 4, 3, D(400)), ("GA", 1, 1, D(-50)), (None, 1, 0, D(2800))],
    "committee_entity_type_amounts": [("C1", D(3150), D(400), D(-50), D(0), D(0), D(0), D(0), D(0), D(2800)), ("C2", D(0), *[D(0)] * 8)],
    "contribution_size_bands": [("C1", "small", 1, 1, D(100)), ("C1", "medium", 1, 1, D(300)), ("C1", "refund", 1, 1, D(-50)), ("C1", "large", 1, 0, D(2800)), ("C2", "zero", 1, 1, D(0))],
    "refunds_by_committee": [("C1", 1, D(-50), D(3200), 50 / 3200)],
    "repeat_donor_retention": [("C1", 1, 2, 1, 1.0), ("C2", 0, 2, 0, None)],
    "donor_profiles": [(ANN, 2, D(400), OLD, NEW, 1, 1), (BOB, 1, D(-50), NEW, NEW, 1, 1), (CID, 1, D(0), dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1, 1),
                       (CID2, 1, None, dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1, 1)],
    "donor_key_counts": [(ANN, 2, D(400), 1, 1), (BOB, 1, D(-50), 1, 1), (CID, 1, D(0), 1, 1), (CID2, 1, None, 1, 1)],
}
FROM_ROWS = {
    "donor_zip5_totals": [("01234", 2, 1, D(400)), ("01000", 3, 2, D(2750)), (None, 1, 1, None)],
    "employer_totals": [("ACME INC", 3, 2, D(350)), (None, 1, 0, D(2800)), ("NONE", 2, 2, D(0))],
    "occupation_totals": [("O", 6, 4, D(3150))],
    "conduit_earmark_totals": [("C2", "C1", 2, 2, D(0))],
}


def line(sub_id: str, amount: str = "5", date: str = "01022020", cmte_id: str = "C1") -> str:
    values = {"cmte_id": cmte_id, "transaction_dt": date, "transaction_amt": amount, "sub_id": sub_id, "name": "ann"}
    return "|".join(values.get(field, "") for field in bulk_lines.LINE_FIELDS)


def test_lines_become_records_and_replace_old_ones(spark, con):
    texts = [("a", 1, "CMTE_ID|and|more"), ("a", 2, line("1", "70")), ("a", 3, line("1", "80") + "\r"), ("a", 4, ""), ("a", 5, line("9", "-1.5")),
             ("a", 6, line("2", "$3")), ("a", 7, line("2", date="02302020")), ("a", 8, "C1|x"), ("a", 9, line("x")), ("b", 1, line("2", cmte_id=""))]
    classified = bulk_lines.classify_lines(spark.createDataFrame(texts, "file_name string, line_no long, line string"))
    assert [r.reason for r in bulk_lines.rejected_lines(classified).orderBy("file_name", "line_no").collect()] == [
        "bad_transaction_amt", "bad_transaction_dt", "field_count", "bad_sub_id", "missing_cmte_id"]
    assert_same_rows(spark_rows(bulk_lines.line_quality(classified)), [("a", 9, 1, 1, 3, 4, 0), ("b", 1, 0, 0, 0, 1, 0)])
    batch = bulk_lines.latest_per_record(bulk_lines.parsed_records(classified))
    assert {(r.sub_id, r.transaction_amt, r.transaction_dt) for r in batch.collect()} == {(1, D(80), dt.date(2020, 1, 2)), (9, D("-1.5"), dt.date(2020, 1, 2))}
    merged = bulk_lines.merge_records(con, batch, F.lit("2021-01-01"))
    assert sorted((r.sub_id, r.transaction_amt) for r in merged.where("sub_id != 6").collect()) == [(1, D(80)), (2, D(300)), (3, D(-50)), (4, D(2800)), (5, D(0)), (9, D("-1.5"))]
