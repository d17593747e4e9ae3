"""Declared schemas of the inputs.

Every field is nullable and no key is unique.  Readers select exactly these
columns (extra columns in the files are ignored) and cast compatible types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

CONTRIBUTIONS = T.StructType([
    T.StructField("cmte_id", S),
    T.StructField("amndt_ind", S),
    T.StructField("rpt_tp", S),
    T.StructField("transaction_pgi", S),
    T.StructField("image_num", S),
    T.StructField("transaction_tp", S),
    T.StructField("entity_tp", S),
    T.StructField("name", S),
    T.StructField("city", S),
    T.StructField("state", S),
    T.StructField("zip_code", S),
    T.StructField("employer", S),
    T.StructField("occupation", S),
    T.StructField("transaction_dt", T.DateType()),
    T.StructField("transaction_amt", T.DecimalType(14, 2)),
    T.StructField("other_id", S),
    T.StructField("tran_id", S),
    T.StructField("file_num", T.LongType()),
    T.StructField("memo_cd", S),
    T.StructField("memo_text", S),
    T.StructField("sub_id", T.LongType()),
    T.StructField("load_ts", T.TimestampType()),
])

CANDIDATES = T.StructType([
    T.StructField("cand_id", S),
    T.StructField("cand_name", S),
    T.StructField("cand_pty_affiliation", S),
    T.StructField("cand_election_yr", T.IntegerType()),
    T.StructField("cand_office_st", S),
    T.StructField("cand_office", S),
    T.StructField("cand_office_district", S),
    T.StructField("cand_ici", S),
    T.StructField("cand_status", S),
    T.StructField("cand_pcc", S),
    T.StructField("cand_st1", S),
    T.StructField("cand_st2", S),
    T.StructField("cand_city", S),
    T.StructField("cand_st", S),
    T.StructField("cand_zip", S),
])

COMMITTEES = T.StructType([
    T.StructField("cmte_id", S),
    T.StructField("cmte_nm", S),
    T.StructField("tres_nm", S),
    T.StructField("cmte_st1", S),
    T.StructField("cmte_st2", S),
    T.StructField("cmte_city", S),
    T.StructField("cmte_st", S),
    T.StructField("cmte_zip", S),
    T.StructField("cmte_dsgn", S),
    T.StructField("cmte_tp", S),
    T.StructField("cmte_pty_affiliation", S),
    T.StructField("cmte_filing_freq", S),
    T.StructField("org_tp", S),
    T.StructField("connected_org_nm", S),
    T.StructField("cand_id", S),
])

CONTRIBUTION_LINES = T.StructType([
    T.StructField("file_name", S),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", S),
])

PAPER_COLUMNS = ["sub_id", "cmte_id", "transaction_tp", "entity_tp", "name", "city", "state", "zip_code", "employer", "occupation", "transaction_dt", "transaction_amt"]
PAPER_CONTRIBUTIONS = T.StructType([CONTRIBUTIONS[c] for c in PAPER_COLUMNS])

RECORD_PAIRS = T.StructType([
    T.StructField("pair_id", T.LongType()),
    T.StructField("sub_id_a", T.LongType()),
    T.StructField("sub_id_b", T.LongType()),
    T.StructField("same_person", T.BooleanType()),
])

SCHEMAS = {
    "contributions": CONTRIBUTIONS,
    "candidates": CANDIDATES,
    "committees": COMMITTEES,
    "contribution_lines": CONTRIBUTION_LINES,
    "paper_contributions": PAPER_CONTRIBUTIONS,
    "record_pairs": RECORD_PAIRS,
}
