"""Statements of the connected components (reachability by a recursive query).

Each constant is DuckDB SQL over views named after the inputs, stating what the job of the
same name returns; the tests run both and compare the results.
"""

from __future__ import annotations

from flowlens.plans.dimensions_sql import DEDUP_SQL


# ---- connected components (reachability by a recursive query; fine for test-sized tables) --

COMMITTEE_CANDIDATE_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
    SELECT cand_id AS id FROM candidates WHERE cand_id IS NOT NULL
    UNION SELECT cand_pcc FROM candidates WHERE cand_pcc IS NOT NULL
    UNION SELECT cmte_id FROM committees WHERE cmte_id IS NOT NULL
    UNION SELECT cand_id FROM committees WHERE cand_id IS NOT NULL),
e0 AS (SELECT cand_id AS a, cand_pcc AS b FROM candidates WHERE cand_id IS NOT NULL AND cand_pcc IS NOT NULL
       UNION SELECT cmte_id, cand_id FROM committees WHERE cmte_id IS NOT NULL AND cand_id IS NOT NULL),
e AS (SELECT a, b FROM e0 UNION SELECT b, a FROM e0),
reach(id, r) AS (SELECT id, id FROM nodes UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.r = e.a),
comp AS (SELECT id, min(r) AS component_id FROM reach GROUP BY id),
cands AS (SELECT DISTINCT cand_id FROM candidates WHERE cand_id IS NOT NULL)
SELECT comp.id AS node_id, comp.component_id,
       count(*) OVER (PARTITION BY comp.component_id) AS component_size,
       count(cands.cand_id) OVER (PARTITION BY comp.component_id) AS candidates_in_component
FROM comp LEFT JOIN cands ON comp.id = cands.cand_id
"""

_NAME_NORM = "upper(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"

DONOR_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE r AS (
    SELECT DISTINCT sub_id, {_NAME_NORM.format(c='name')} AS nname,
           CASE WHEN regexp_full_match(substr(zip_code, 1, 5), '[0-9]{{5}}') THEN substr(zip_code, 1, 5) END AS zip5,
           CASE WHEN {_NAME_NORM.format(c='employer')} = ''
                  OR {_NAME_NORM.format(c='employer')} IN ('RETIRED', 'NOT EMPLOYED', 'SELF-EMPLOYED', 'SELF', 'NONE',
                                                           'N/A', 'INFORMATION REQUESTED', 'HOMEMAKER') THEN NULL
                ELSE {_NAME_NORM.format(c='employer')} END AS nemp
    FROM contributions),
e0 AS (SELECT sub_id AS a, min(sub_id) OVER (PARTITION BY nname, zip5) AS b FROM r
       WHERE nname IS NOT NULL AND zip5 IS NOT NULL
       UNION SELECT sub_id, min(sub_id) OVER (PARTITION BY nname, nemp) FROM r
       WHERE nname IS NOT NULL AND nemp IS NOT NULL),
e AS (SELECT a, b FROM e0 WHERE a <> b UNION SELECT b, a FROM e0 WHERE a <> b),
reach(id, c) AS (SELECT sub_id, sub_id FROM r UNION SELECT reach.id, e.b FROM reach JOIN e ON reach.c = e.a),
comp AS (SELECT id, min(c) AS cluster_id FROM reach GROUP BY id)
SELECT id AS sub_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""

COMMITTEE_FAMILY_RECEIPTS_SQL = f"""
WITH comp AS ({COMMITTEE_CANDIDATE_COMPONENTS_SQL}),
per AS (SELECT cmte_id, count(*) AS records, sum(transaction_amt) AS amount FROM ({DEDUP_SQL}) d GROUP BY cmte_id)
SELECT comp.component_id, max(comp.component_size) AS component_size,
       max(comp.candidates_in_component) AS candidates_in_component,
       count(per.cmte_id) AS filers_with_receipts, coalesce(sum(per.records), 0) AS records,
       sum(per.amount) AS amount
FROM comp LEFT JOIN per ON comp.node_id = per.cmte_id
GROUP BY comp.component_id
"""
