"""Statements of the data-quality audits.

Each constant is DuckDB SQL stating what the job of the same name returns; the tests run both and
compare the results.  The views are named after the inputs, and after the fact tables that a report
reads: ``out_of_state_fact``, ``senate_fact``, their rows without measures, and ``matched_contributions``.
"""

from __future__ import annotations

from flowlens.plans.dimensions_sql import DEDUP_SQL


DUPLICATE_TRANSACTION_PROFILE_SQL = """
SELECT tran_id, count(*) AS records, count(DISTINCT transaction_amt) AS tx_amounts
FROM contributions GROUP BY tran_id HAVING count(*) > 1
ORDER BY records DESC, tran_id ASC NULLS LAST LIMIT 200
"""

INSPECT_TRANSACTIONS_SQL = """
SELECT * FROM contributions
WHERE tran_id IN (SELECT tran_id FROM contributions WHERE tran_id IS NOT NULL GROUP BY tran_id HAVING count(*) > 1
                  ORDER BY count(*) DESC, tran_id ASC LIMIT 3)
ORDER BY tran_id
"""

COMMITTEE_CANDIDATE_PROFILE_SQL = """
SELECT cand_pcc, count(*) AS records, count(DISTINCT cand_id) AS multiple_cands
FROM candidates GROUP BY cand_pcc HAVING count(*) = 1
ORDER BY records DESC, cand_pcc ASC NULLS LAST LIMIT 200
"""

INSPECT_COMMITTEE_CANDIDATES_SQL = """
SELECT * FROM candidates
WHERE cand_pcc IN (SELECT cand_pcc FROM candidates WHERE cand_pcc IS NOT NULL GROUP BY cand_pcc
                   HAVING count(*) > 1 ORDER BY count(*) DESC, cand_pcc ASC LIMIT 3)
ORDER BY cand_pcc, cand_id
"""

FACT_DUPLICATE_CHECK_SQL = """
SELECT tran_id, count(*) AS records FROM senate_fact f GROUP BY tran_id HAVING count(*) > 1
"""

FACT_LOOKUP_SQL = """
WITH f AS (SELECT * FROM senate_fact)
SELECT * FROM f WHERE tran_id = (SELECT tran_id FROM f WHERE tran_id IS NOT NULL GROUP BY tran_id
                                 HAVING count(*) > 1 ORDER BY count(*) DESC, tran_id ASC LIMIT 1)
"""

TREASURER_FANOUT_AUDIT_SQL = """
SELECT c.cmte_id, c.records, v.variants, c.treasurers
FROM (SELECT cmte_id, count(*) AS records, count(DISTINCT tres_nm) AS treasurers FROM committees GROUP BY cmte_id) c
JOIN (SELECT cmte_id, count(*) AS variants
      FROM (SELECT DISTINCT cmte_id, cmte_nm, tres_nm, cmte_st FROM committees) d GROUP BY cmte_id) v
  ON c.cmte_id IS NOT DISTINCT FROM v.cmte_id
WHERE v.variants > 1
"""

ORPHAN_FILERS_SQL = """
SELECT cmte_id, count(*) AS records, sum(transaction_amt) AS total_amt
FROM contributions
WHERE cmte_id NOT IN (SELECT cand_id FROM candidates WHERE cand_id IS NOT NULL)
  AND cmte_id NOT IN (SELECT cmte_id FROM committees WHERE cmte_id IS NOT NULL)
GROUP BY cmte_id
"""

FILER_ID_VARIANTS_SQL = """
SELECT cmte_id AS raw_id, upper(trim(cmte_id)) AS canonical_id, count(*) AS records, sum(transaction_amt) AS total_amt
FROM contributions
WHERE cmte_id NOT IN (SELECT cmte_id FROM committees WHERE cmte_id IS NOT NULL)
  AND upper(trim(cmte_id)) IN (SELECT cmte_id FROM committees WHERE cmte_id IS NOT NULL)
GROUP BY cmte_id
"""

REPEATED_ROW_PROFILE_SQL = f"""
SELECT r.cmte_id, r.records, r.distinct_sub_ids, coalesce(d.dedup_rows, 0) AS dedup_rows,
       r.records - r.distinct_sub_ids AS exact_repeats, r.distinct_sub_ids - coalesce(d.dedup_rows, 0) AS rereported
FROM (SELECT cmte_id, count(*) AS records, count(DISTINCT sub_id) AS distinct_sub_ids FROM contributions GROUP BY 1) r
LEFT JOIN (SELECT cmte_id, count(*) AS dedup_rows FROM ({DEDUP_SQL}) x GROUP BY 1) d
  ON r.cmte_id IS NOT DISTINCT FROM d.cmte_id
"""

LATE_LOADED_CONTRIBUTIONS_SQL = """
SELECT cmte_id, count(*) AS late_rows, sum(transaction_amt) AS late_amount, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT sub_id, cmte_id, tran_id, transaction_dt, transaction_amt, load_ts,
             date_diff('day', transaction_dt, CAST(timezone('UTC', load_ts) AS DATE)) AS delay
      FROM contributions WHERE transaction_dt IS NOT NULL) r
WHERE delay > 90
GROUP BY cmte_id
"""

CANDIDATE_KEY_AUDIT_SQL = """
SELECT c.cand_id, c.records, v.variants, c.pccs
FROM (SELECT cand_id, count(*) AS records, count(DISTINCT cand_pcc) AS pccs FROM candidates GROUP BY cand_id) c
JOIN (SELECT cand_id, count(*) AS variants FROM (SELECT DISTINCT * FROM candidates) d GROUP BY cand_id) v
  ON c.cand_id IS NOT DISTINCT FROM v.cand_id
WHERE c.records > 1
"""

CONTRIBUTION_VALIDATION_REPORT_SQL = """
WITH known AS (SELECT cand_id AS id FROM candidates WHERE cand_id IS NOT NULL
               UNION SELECT cmte_id FROM committees WHERE cmte_id IS NOT NULL),
t AS (
    SELECT c.transaction_amt,
           c.state IS NULL OR NOT regexp_full_match(c.state, '[A-Z]{2}') AS bad_state,
           c.transaction_dt IS NULL OR c.transaction_dt < DATE '2019-01-01'
               OR c.transaction_dt > DATE '2020-12-31' AS bad_date,
           c.transaction_amt IS NULL AS missing_amount,
           c.tran_id IS NULL AS missing_tran_id,
           c.entity_tp IS NULL OR c.entity_tp NOT IN ('IND', 'PAC', 'ORG', 'CAN', 'COM', 'CCM', 'PTY') AS unknown_entity_tp,
           c.cmte_id NOT IN (SELECT id FROM known) AS unknown_filer
    FROM contributions c)
SELECT 'bad_state' AS rule, count(*) FILTER (WHERE bad_state) AS rows,
       coalesce(sum(transaction_amt) FILTER (WHERE bad_state), 0) AS amount FROM t
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE bad_date), coalesce(sum(transaction_amt) FILTER (WHERE bad_date), 0) FROM t
UNION ALL SELECT 'missing_amount', count(*) FILTER (WHERE missing_amount), 0 FROM t
UNION ALL SELECT 'missing_tran_id', count(*) FILTER (WHERE missing_tran_id),
       coalesce(sum(transaction_amt) FILTER (WHERE missing_tran_id), 0) FROM t
UNION ALL SELECT 'unknown_entity_tp', count(*) FILTER (WHERE unknown_entity_tp),
       coalesce(sum(transaction_amt) FILTER (WHERE unknown_entity_tp), 0) FROM t
UNION ALL SELECT 'unknown_filer', count(*) FILTER (WHERE unknown_filer),
       coalesce(sum(transaction_amt) FILTER (WHERE unknown_filer), 0) FROM t
"""



def _null_profile_sql() -> str:
    from flowlens.sources.schemas import SCHEMAS
    parts = []
    for table in ["contributions", "candidates", "committees"]:
        for f in SCHEMAS[table].fields:
            blank = f"count(*) FILTER (WHERE {f.name} = '')" if f.dataType.simpleString() == "string" else "0"
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, {blank} AS blank_count "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


INPUT_NULL_PROFILE_SQL = _null_profile_sql()
