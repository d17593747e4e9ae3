"""Statements of the reports over all deduplicated receipts.

Each constant is DuckDB SQL over views named after the inputs, stating what the job of the
same name returns; the tests run both and compare the results.
"""

from __future__ import annotations

from flowlens.plans.dimensions_sql import DEDUP_SQL, DONOR_KEY


COMMITTEE_MEDIAN_AMOUNT_SQL = f"""
SELECT cmte_id, count(*) AS records, count(transaction_amt) AS amounts,
       quantile_cont(CAST(transaction_amt AS DOUBLE), 0.5) AS median_amt, sum(transaction_amt) AS total_amt
FROM ({DEDUP_SQL}) d GROUP BY cmte_id
"""

COMMITTEE_DONOR_STATE_TOTALS_SQL = f"""
SELECT cmte_id, state, records, total_amt,
       CASE WHEN sum(total_amt) OVER (PARTITION BY cmte_id) = 0 THEN NULL
            ELSE CAST(total_amt AS DOUBLE) / CAST(sum(total_amt) OVER (PARTITION BY cmte_id) AS DOUBLE) END AS share
FROM (SELECT cmte_id, state, count(*) AS records, sum(transaction_amt) AS total_amt
      FROM ({DEDUP_SQL}) d GROUP BY cmte_id, state) p
"""

DONOR_STATE_TOTALS_SQL = f"""
SELECT state, count(*) AS records, count(DISTINCT unique_donor) AS donors, sum(transaction_amt) AS total_amt
FROM ({DEDUP_SQL}) d GROUP BY state
"""


def _bucket_total(cond: str) -> str:
    return (f"CASE WHEN count(CASE WHEN {cond} THEN 1 END) = 0 THEN 0 "
            f"ELSE sum(CASE WHEN {cond} THEN transaction_amt END) END")


ENTITY_CODES = ["IND", "PAC", "ORG", "CAN", "COM", "CCM", "PTY"]

COMMITTEE_ENTITY_TYPE_AMOUNTS_SQL = (
    "SELECT cmte_id, sum(transaction_amt) AS total_amt, "
    + ", ".join(_bucket_total(f"entity_tp = '{c}'") + f" AS {c.lower()}_cont" for c in ENTITY_CODES)
    + ", " + _bucket_total("entity_tp = '' OR entity_tp IS NULL") + " AS unknown_cont"
    + f" FROM ({DEDUP_SQL}) d GROUP BY cmte_id")

CONTRIBUTION_SIZE_BANDS_SQL = f"""
SELECT cmte_id, band, count(*) AS records, count(DISTINCT unique_donor) AS donors, sum(transaction_amt) AS total_amt
FROM (SELECT *, CASE WHEN transaction_amt < 0 THEN 'refund' WHEN transaction_amt = 0 THEN 'zero'
                     WHEN transaction_amt <= 200 THEN 'small' WHEN transaction_amt <= 1000 THEN 'medium'
                     WHEN transaction_amt <= 2800 THEN 'large' ELSE 'over_limit' END AS band
      FROM ({DEDUP_SQL}) d WHERE transaction_amt IS NOT NULL) b
GROUP BY cmte_id, band
"""

REFUNDS_BY_COMMITTEE_SQL = f"""
SELECT cmte_id, refunds, refund_amt, gross_amt,
       CASE WHEN gross_amt = 0 THEN NULL ELSE -CAST(refund_amt AS DOUBLE) / CAST(gross_amt AS DOUBLE) END AS refund_ratio
FROM (SELECT cmte_id, count(CASE WHEN transaction_amt < 0 THEN 1 END) AS refunds,
             sum(CASE WHEN transaction_amt < 0 THEN transaction_amt END) AS refund_amt,
             coalesce(sum(CASE WHEN transaction_amt > 0 THEN transaction_amt END), 0) AS gross_amt
      FROM ({DEDUP_SQL}) d GROUP BY cmte_id) g
WHERE refunds > 0
"""

REPEAT_DONOR_RETENTION_SQL = f"""
SELECT cmte_id, count(*) FILTER (WHERE a) AS donors_2019, count(*) FILTER (WHERE b) AS donors_2020,
       count(*) FILTER (WHERE a AND b) AS retained,
       CASE WHEN count(*) FILTER (WHERE a) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE a AND b) AS DOUBLE) / count(*) FILTER (WHERE a) END AS retention
FROM (SELECT cmte_id, unique_donor, bool_or(year(transaction_dt) = 2019) AS a,
             bool_or(year(transaction_dt) = 2020) AS b
      FROM ({DEDUP_SQL}) d
      WHERE unique_donor IS NOT NULL AND transaction_dt IS NOT NULL
      GROUP BY cmte_id, unique_donor) x
GROUP BY cmte_id
"""

DONOR_PROFILES_SQL = f"""
SELECT unique_donor, count(*) AS records, sum(transaction_amt) AS total_amt, min(transaction_dt) AS first_dt,
       max(transaction_dt) AS last_dt, count(DISTINCT cmte_id) AS filers, count(DISTINCT state) AS states
FROM ({DEDUP_SQL}) d WHERE unique_donor IS NOT NULL GROUP BY unique_donor
"""

DONOR_KEY_COUNTS_SQL = f"""
SELECT unique_donor, count(*) AS records, sum(transaction_amt) AS total_amt, count(DISTINCT cmte_id) AS filers,
       count(DISTINCT state) AS states
FROM ({DEDUP_SQL}) d WHERE unique_donor IS NOT NULL GROUP BY unique_donor
"""


def _wide_dedup(extra: str) -> str:
    return f"""
SELECT DISTINCT state, cmte_id, tran_id, transaction_amt, transaction_dt, transaction_pgi, entity_tp,
       {DONOR_KEY} AS unique_donor, {extra}
FROM contributions
"""


def _normalized(c: str) -> str:
    return f"nullif(upper(trim(regexp_replace(trim({c}), '\\s+', ' ', 'g'))), '')"


DONOR_ZIP5_TOTALS_SQL = f"""
SELECT CASE WHEN regexp_matches(substr(zip_code, 1, 5), '^[0-9]{{5}}$') THEN substr(zip_code, 1, 5) END AS zip5,
       count(*) AS records, count(DISTINCT unique_donor) AS donors, sum(transaction_amt) AS total_amt
FROM ({_wide_dedup("zip_code")}) d GROUP BY 1
"""

EMPLOYER_TOTALS_SQL = f"""
SELECT {_normalized("employer")} AS employer_norm, count(*) AS records, count(DISTINCT unique_donor) AS donors,
       sum(transaction_amt) AS total_amt
FROM ({_wide_dedup("employer")}) d GROUP BY 1
"""

OCCUPATION_TOTALS_SQL = f"""
SELECT {_normalized("occupation")} AS occupation_norm, count(*) AS records,
       count(DISTINCT unique_donor) AS donors, sum(transaction_amt) AS total_amt
FROM ({_wide_dedup("occupation")}) d GROUP BY 1
"""

COMMITTEE_TYPE_RECEIPTS_SQL = f"""
SELECT t.cmte_tp, count(DISTINCT d.cmte_id) AS filers, count(*) AS records, sum(d.transaction_amt) AS total_amt
FROM ({DEDUP_SQL}) d LEFT JOIN (SELECT DISTINCT cmte_id, cmte_tp FROM committees) t ON d.cmte_id = t.cmte_id
GROUP BY t.cmte_tp
"""

CONDUIT_EARMARK_TOTALS_SQL = f"""
SELECT cmte_id AS conduit_id, other_id AS recipient_id, count(*) AS earmarks,
       count(DISTINCT unique_donor) AS donors, sum(transaction_amt) AS total_amt
FROM (SELECT DISTINCT state, cmte_id, other_id, tran_id, transaction_amt, transaction_dt, transaction_pgi,
             entity_tp, {DONOR_KEY} AS unique_donor
      FROM contributions WHERE other_id IS NOT NULL) d
GROUP BY 1, 2
"""
