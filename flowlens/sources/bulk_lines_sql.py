"""Statements of the bulk-line load, its quality report and the upsert.

Each constant is DuckDB SQL over views named after the inputs, stating what the job of the
same name returns; the tests run both and compare the results.
"""

from __future__ import annotations


# ---- bulk-file lines ---------------------------------------------------------------------

LINE_FIELDS = ["cmte_id", "amndt_ind", "rpt_tp", "transaction_pgi", "image_num", "transaction_tp", "entity_tp",
               "name", "city", "state", "zip_code", "employer", "occupation", "transaction_dt",
               "transaction_amt", "other_id", "tran_id", "file_num", "memo_cd", "memo_text", "sub_id"]


def _line_value(name: str) -> str:
    f = f"f[{LINE_FIELDS.index(name) + 1}]"
    if name == "transaction_dt":
        return f"CAST(try_strptime(nullif({f}, ''), '%m%d%Y') AS DATE)"
    if name == "transaction_amt":
        return f"TRY_CAST(nullif({f}, '') AS DECIMAL(14,2))"
    if name in ("file_num", "sub_id"):
        return f"TRY_CAST(nullif({f}, '') AS BIGINT)"
    return f"nullif({f}, '')"


CLASSIFIED_LINES_SQL = """
WITH t AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM contribution_lines),
s AS (SELECT *, string_split(text, '|') AS f FROM t)
SELECT *, CASE WHEN text = '' THEN 'empty' WHEN f[1] = 'CMTE_ID' THEN 'header'
  WHEN len(f) = 21 AND f[1] <> ''
   AND regexp_full_match(f[21], '[0-9]+') AND TRY_CAST(f[21] AS BIGINT) IS NOT NULL
   AND (f[18] = '' OR (regexp_full_match(f[18], '[0-9]+') AND TRY_CAST(f[18] AS BIGINT) IS NOT NULL))
   AND (f[14] = '' OR (regexp_full_match(f[14], '[0-9]{8}') AND try_strptime(f[14], '%m%d%Y') IS NOT NULL))
   AND (f[15] = '' OR (regexp_full_match(f[15], '-?[0-9]+(\\.[0-9]{1,2})?')
                       AND TRY_CAST(f[15] AS DECIMAL(14,2)) IS NOT NULL))
  THEN 'valid' ELSE 'invalid' END AS kind
FROM s
"""

LOAD_CONTRIBUTION_LINES_SQL = (
    "SELECT file_name, line_no, " + ", ".join(f"{_line_value(n)} AS {n}" for n in LINE_FIELDS)
    + f" FROM ({CLASSIFIED_LINES_SQL}) c WHERE kind = 'valid'")

LINE_QUALITY_REPORT_SQL = f"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'empty') AS empty_lines,
       count(*) FILTER (WHERE kind = 'valid') AS valid_lines,
       count(*) FILTER (WHERE kind = 'invalid') AS invalid_lines,
       count(*) - count(DISTINCT text) AS repeated_lines
FROM ({CLASSIFIED_LINES_SQL}) c GROUP BY file_name
"""

UPSERT_CONTRIBUTION_LINES_SQL = f"""
WITH p AS ({LOAD_CONTRIBUTION_LINES_SQL}),
b AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY sub_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT * FROM contributions WHERE sub_id NOT IN (SELECT sub_id FROM b)
UNION ALL
SELECT {", ".join(LINE_FIELDS)}, (SELECT max(load_ts) FROM contributions) AS load_ts FROM b
"""
