"""Statements of what the publishing and refresh jobs store.

Each constant is DuckDB SQL stating what the job of the same name returns; the tests run both and
compare the results.  The views are named after the inputs, and after the fact tables that a report
reads: ``out_of_state_fact``, ``senate_fact``, their rows without measures, and ``matched_contributions``.
"""

from __future__ import annotations

from flowlens.plans.reports_sql import CANDIDATE_DONOR_STATE_TOTALS_SQL, CANDIDATE_TOTALS_SQL


PUBLISH_DASHBOARD_TABLES_SQL = f"""
SELECT 'out_of_state_fact' AS table_name, count(*) AS rows FROM out_of_state_fact a
UNION ALL SELECT 'candidate_totals', count(*) FROM ({CANDIDATE_TOTALS_SQL}) b
UNION ALL SELECT 'candidate_donor_state_totals', count(*) FROM ({CANDIDATE_DONOR_STATE_TOTALS_SQL}) c
"""
