"""Statements of the streaming tables after every row has arrived.

Each constant is DuckDB SQL stating what the job of the same name returns; the tests run both and
compare the results.  The views are named after the inputs, and after the fact tables that a report
reads: ``out_of_state_fact``, ``senate_fact``, their rows without measures, and ``matched_contributions``.
"""

from __future__ import annotations

from flowlens.plans.dimensions_sql import DEDUP_SQL, DONOR_KEY
from flowlens.plans.reports_sql import BUCKET_SUMS, BUCKETS, CANDIDATE_TOTALS_SQL


# ---- streaming results (the state after every row has arrived) ---------------------------

LOAD_DELAY = "date_diff('day', transaction_dt, CAST(timezone('UTC', load_ts) AS DATE))"

STREAMING_DEDUP_CONTRIBUTIONS_SQL = DEDUP_SQL

STREAMING_CANDIDATE_TOTALS_SQL = CANDIDATE_TOTALS_SQL

STREAMING_CANDIDATE_DONOR_STATE_TOTALS_SQL = f"""
SELECT candidate_id, candidate, office, filer_state, donor_state, count(DISTINCT unique_donor) AS donors,
       sum(transaction_amt) AS contributions, {BUCKET_SUMS}
FROM out_of_state_rows r
GROUP BY candidate_id, candidate, office, filer_state, donor_state
"""

STREAMING_OUT_OF_STATE_ROWS_SQL = f"""
SELECT tran_id, filer_id, filer_state, candidate_id, candidate, office, unique_donor, donor_state,
       transaction_amt, {", ".join(BUCKETS)}
FROM out_of_state_fact f
"""

STREAMING_LATE_ROWS_SQL = f"""
SELECT DISTINCT sub_id, cmte_id, tran_id, transaction_dt, transaction_amt, load_ts,
       CAST({LOAD_DELAY} AS INTEGER) AS delay_days
FROM contributions WHERE transaction_dt IS NOT NULL AND {LOAD_DELAY} > 90
"""

STREAMING_DAILY_RECEIPTS_SQL = f"""
SELECT cmte_id, transaction_dt, count(*) AS records, sum(transaction_amt) AS total_amt
FROM (SELECT DISTINCT state, cmte_id, tran_id, transaction_amt, transaction_dt, transaction_pgi, entity_tp,
             {DONOR_KEY} AS unique_donor
      FROM contributions WHERE transaction_dt IS NOT NULL AND {LOAD_DELAY} <= 90) d
GROUP BY cmte_id, transaction_dt
"""

STREAMING_DUPLICATE_ALERTS_SQL = """
SELECT tran_id, count(*) AS records, count(DISTINCT transaction_amt) AS tx_amounts,
       list_sort(list(load_ts))[2] AS first_alert_ts
FROM contributions WHERE tran_id IS NOT NULL GROUP BY tran_id HAVING count(*) > 1
"""
