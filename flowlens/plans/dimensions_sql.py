"""Statements of the shared stages: the deduplication, the dimensions and the plain scan.

Each constant is DuckDB SQL over views named after the inputs, stating what the job of the
same name returns; the tests run both and compare the results.
"""

from __future__ import annotations


DONOR_KEY = "name || zip_code || employer || occupation"

OFFICE_LABEL = ("CASE WHEN cand_office = 'S' THEN 'Senate' WHEN cand_office = 'H' THEN 'House' "
                "WHEN cand_office = 'P' THEN 'President' "
                "WHEN cand_office = '' OR cand_office IS NULL THEN 'Unknown' ELSE cand_office END")

RESOLVED_STATE = ("CASE WHEN cand_office_st IN ('US', '') OR cand_office_st IS NULL THEN cand_st "
                  "ELSE cand_office_st END")

DEDUP_SQL = f"""
SELECT DISTINCT state, cmte_id, tran_id, transaction_amt, transaction_dt, transaction_pgi, entity_tp,
       {DONOR_KEY} AS unique_donor
FROM contributions
"""

CANDIDATE_DIM_SQL = f"""
SELECT DISTINCT cand_id, cand_name, {RESOLVED_STATE} AS state, CAST(NULL AS VARCHAR) AS cand_office
FROM candidates WHERE cand_office IN ('S')
"""

COMMITTEE_CANDIDATE_BRIDGE_SQL = f"""
SELECT DISTINCT cand_pcc, CAST(NULL AS VARCHAR) AS cand_id, cand_name, {RESOLVED_STATE} AS state,
       CAST(NULL AS VARCHAR) AS cand_office
FROM candidates
WHERE cand_office IN ('S') AND (SELECT count(DISTINCT cand_id) FROM candidates) > 1
"""

COMMITTEE_DIM_SQL = "SELECT DISTINCT cmte_id, cmte_nm, tres_nm, cmte_st FROM committees"

FILER_TRANSACTIONS_SQL = "SELECT DISTINCT cmte_id, tran_id FROM contributions"

SCAN_CONTRIBUTIONS_SQL = "SELECT * FROM contributions"
