"""Runnable jobs: one function per report, each taking a session and the folder of input tables.

Every job reads its inputs with their declared schemas and returns a
DataFrame over the whole tables.  Reports on out-of-state money share stored facts
(:mod:`flowlens.sources.named`); most other jobs run only when the caller acts on
their result.  Parameters keep the defaults of the published reports and can be passed
as keyword arguments.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.expressions import BUCKET_COLUMNS
from flowlens.operators import sketches
from flowlens.operators.relational import bounded_count
from flowlens.plans import audits, compliance, dimensions, donor_matching, facts, history, identity, models, publishing, receipts, reports
from flowlens.session import ensure_conf, new_work_dir
from flowlens.sources import bulk_lines, store
from flowlens.sources.named import named_table
from flowlens.streaming import pipelines as streams
from flowlens.streaming.sinks import contribution_stream
from flowlens.sources.tables import read_input, scan_contributions as _scan


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    ensure_conf(spark)
    return [read_input(spark, tables_dir, n) for n in names]


# ---- inputs and shared stages -------------------------------------------------------------

def scan_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_conf(spark)
    return _scan(spark, tables_dir)


def dedup_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    return dimensions.dedup_contributions(con)


def candidate_dim(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",),
                  wide: bool = False) -> DataFrame:
    (cand,) = _read(spark, tables_dir, "candidates")
    return dimensions.candidate_dim(cand, offices, wide)


def committee_candidate_bridge(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",),
                               wide: bool = False) -> DataFrame:
    (cand,) = _read(spark, tables_dir, "candidates")
    return dimensions.committee_candidate_bridge(cand, offices, wide)


def committee_dim(spark: SparkSession, tables_dir: str, with_treasurer: bool = True) -> DataFrame:
    (cmte,) = _read(spark, tables_dir, "committees")
    return dimensions.committee_dim(cmte, with_treasurer)


def filer_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    return dimensions.filer_transactions(con)


# ---- facts -------------------------------------------------------------------------------
# Each fact is a named table: the first job that needs it stores it, all later ones read it until
# the contributions or candidates change.

FACT_INPUTS = ("contributions", "candidates")
#: Record values that the stored facts keep for reports by date, election or donor type.
FACT_EXTRAS = ["transaction_dt", "transaction_pgi", "entity_tp"]


def _named_fact(spark: SparkSession, tables_dir: str, name: str, build: Callable[..., DataFrame],
                offices: Sequence[str] | None) -> DataFrame:
    con, cand = _read(spark, tables_dir, *FACT_INPUTS)
    settings = {"offices": None if offices is None else sorted(offices)}
    return named_table(spark, name, tables_dir, FACT_INPUTS, settings, lambda: build(con, cand))


def _wide_fact(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None, exclusive: bool = False) -> DataFrame:
    name, build = (("exclusive_committee_fact", facts.exclusive_committee_fact) if exclusive
                   else ("out_of_state_fact", facts.out_of_state_fact))
    return _named_fact(spark, tables_dir, name, lambda con, cand: build(con, cand, offices, FACT_EXTRAS), offices)


def out_of_state_fact(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",)) -> DataFrame:
    return _wide_fact(spark, tables_dir, offices).select(*facts.FACT_COLUMNS)


def senate_out_of_state_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _named_fact(spark, tables_dir, "senate_out_of_state_fact", facts.senate_out_of_state_fact, ("S",))


def exclusive_committee_fact(spark: SparkSession, tables_dir: str,
                             offices: Sequence[str] | None = ("S",)) -> DataFrame:
    return _wide_fact(spark, tables_dir, offices, exclusive=True).select(*facts.FACT_COLUMNS)


def transaction_filers(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",),
                       with_treasurer: bool = True) -> DataFrame:
    con, cand, cmte = _read(spark, tables_dir, "contributions", "candidates", "committees")
    return facts.transaction_filers(con, cand, cmte, offices, with_treasurer)


def _rows(spark, tables_dir, offices=("S",), exclusive=False, extra=()):
    """The fact's rows without its whole-table measures, and some of ``FACT_EXTRAS``."""
    return _wide_fact(spark, tables_dir, offices, exclusive).select(*facts.ROW_COLUMNS, *extra)


# ---- leaderboards and dashboard tables ----------------------------------------------------

def senate_donor_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.senate_donor_leaderboard(senate_out_of_state_fact(spark, tables_dir))


def individual_donor_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    con, cand = _read(spark, tables_dir, "contributions", "candidates")
    return reports.individual_donor_leaderboard(con, cand, bounded_count(cand))


def candidate_totals(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",),
                     donations_mode: str = "sum") -> DataFrame:
    """Dashboard table one, published as the named table ``candidate_totals``."""
    return named_table(spark, "candidate_totals", tables_dir, FACT_INPUTS, {"offices": offices and sorted(offices), "donations": donations_mode},
                       lambda: reports.candidate_totals(_rows(spark, tables_dir, offices), donations_mode))


def candidate_donor_state_totals(spark: SparkSession, tables_dir: str,
                                 offices: Sequence[str] | None = ("S",)) -> DataFrame:
    """Dashboard table two, published as the named table ``candidate_donor_state_totals``."""
    return named_table(spark, "candidate_donor_state_totals", tables_dir, FACT_INPUTS, {"offices": offices and sorted(offices)},
                       lambda: reports.candidate_donor_state_totals(out_of_state_fact(spark, tables_dir, offices)))


def filtered_candidate_totals(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None,
                              offices: Sequence[str] | None = ("H", "S"),
                              states: Sequence[str] | None = None) -> DataFrame:
    rows = reports.filter_candidates(_rows(spark, tables_dir, offices), names, states)
    return reports.counted_candidate_totals(rows)


def donor_state_rollup(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",)) -> DataFrame:
    return reports.donor_state_rollup(_rows(spark, tables_dir, offices))


def filtered_donor_state_rollup(spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None,
                                offices: Sequence[str] | None = ("H", "S"),
                                states: Sequence[str] | None = None) -> DataFrame:
    """In total and by donor state, for chosen candidate names, offices and candidate states."""
    return reports.donor_state_rollup(reports.filter_candidates(_rows(spark, tables_dir, offices), names, states))


def candidate_donor_overlap(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",)) -> DataFrame:
    """Pairs of candidates with out-of-state donors in common, and how far their donor bases overlap."""
    return reports.candidate_donor_overlap(_rows(spark, tables_dir, offices, exclusive=True))


def exclusive_donor_state_rollup(spark: SparkSession, tables_dir: str,
                                 offices: Sequence[str] | None = ("S",)) -> DataFrame:
    return reports.donor_state_rollup(_rows(spark, tables_dir, offices, exclusive=True))


def candidate_leaderboard_rank(spark: SparkSession, tables_dir: str,
                               offices: Sequence[str] | None = ("S",)) -> DataFrame:
    return reports.candidate_leaderboard_rank(candidate_totals(spark, tables_dir, offices))


def earmark_credited_leaderboard(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",)) -> DataFrame:
    """Candidates by out-of-state donors, with gifts through conduits credited to the committees they were meant for."""
    con, cand = _read(spark, tables_dir, "contributions", "candidates")
    passed_on = facts.out_of_state_rows(con.withColumn("cmte_id", F.coalesce("other_id", "cmte_id")), cand, offices)
    return reports.credited_leaderboard(candidate_totals(spark, tables_dir, offices), reports.candidate_totals(passed_on))


def published_figures_history(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",)) -> DataFrame:
    """Each candidate's out-of-state figures at the end of every month in which records were loaded."""
    con, cand = _read(spark, tables_dir, "contributions", "candidates")
    return history.published_figures_history(con, cand, offices)


def out_of_state_share_by_candidate(spark: SparkSession, tables_dir: str,
                                    offices: Sequence[str] | None = ("S",)) -> DataFrame:
    con, cand = _read(spark, tables_dir, "contributions", "candidates")
    return reports.out_of_state_share(facts.matched_contributions(con, cand, offices, wide=True))


def state_flow_matrix(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",)) -> DataFrame:
    return reports.state_flow_matrix(_rows(spark, tables_dir, offices))


def state_net_flows(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",)) -> DataFrame:
    return reports.state_net_flows(_rows(spark, tables_dir, offices))


def monthly_out_of_state_by_candidate(spark: SparkSession, tables_dir: str,
                                      offices: Sequence[str] | None = ("S",)) -> DataFrame:
    return reports.monthly_by_candidate(_rows(spark, tables_dir, offices, extra=["transaction_dt"]))


def cumulative_receipts_by_candidate(spark: SparkSession, tables_dir: str,
                                     offices: Sequence[str] | None = ("S",)) -> DataFrame:
    return reports.cumulative_by_candidate(_rows(spark, tables_dir, offices, extra=["transaction_dt"]))


def multi_state_donors(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",),
                       m: int = 3) -> DataFrame:
    return reports.multi_state_donors(_rows(spark, tables_dir, offices), m)


def top_donors_by_candidate(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",),
                            k: int = 10) -> DataFrame:
    return reports.top_donors_by_candidate(_rows(spark, tables_dir, offices), k)


def shared_committee_double_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shared_committee_double_count(_rows(spark, tables_dir, ("S",)))


def fact_consistency_check(spark: SparkSession, tables_dir: str, offices: Sequence[str] | None = ("S",)) -> DataFrame:
    fact = out_of_state_fact(spark, tables_dir, offices)
    return reports.fact_consistency_check(reports.candidate_totals(fact), reports.candidate_donor_state_totals(fact))


def approx_distinct_donors_by_candidate(spark: SparkSession, tables_dir: str,
                                        offices: Sequence[str] | None = ("S",)) -> DataFrame:
    return reports.approx_distinct_donors(_rows(spark, tables_dir, offices))


# ---- receipts over all deduplicated rows --------------------------------------------------

def _ded(spark, tables_dir):
    (con,) = _read(spark, tables_dir, "contributions")
    return dimensions.dedup_contributions(con)


def committee_median_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.committee_median_amount(_ded(spark, tables_dir))


def committee_donor_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.committee_donor_state_totals(_ded(spark, tables_dir))


def donor_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.donor_state_totals(_ded(spark, tables_dir))


def committee_entity_type_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.committee_entity_type_amounts(_ded(spark, tables_dir))


def contribution_size_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.contribution_size_bands(_ded(spark, tables_dir))


def refunds_by_committee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.refunds_by_committee(_ded(spark, tables_dir))


def repeat_donor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.repeat_donor_retention(_ded(spark, tables_dir))


def donor_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.donor_profiles(_ded(spark, tables_dir))


def donor_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return receipts.donor_key_counts(_ded(spark, tables_dir))


def donor_zip5_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    return receipts.donor_zip5_totals(con)


def employer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    return receipts.employer_totals(con)


def occupation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    return receipts.occupation_totals(con)


def committee_type_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    con, cmte = _read(spark, tables_dir, "contributions", "committees")
    return receipts.committee_type_receipts(dimensions.dedup_contributions(con), cmte, bounded_count(cmte))


def conduit_earmark_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    return receipts.conduit_earmark_totals(con)


# ---- approximate summaries and samples ----------------------------------------------------

def approx_median_by_filer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_median(_ded(spark, tables_dir), "cmte_id", "transaction_amt")


def approx_amount_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = sketches.approx_quantiles(_ded(spark, tables_dir), "state", "transaction_amt")
    return q.withColumnRenamed("transaction_amt_est", "amount_est")


def approx_heavy_hitter_filers(spark: SparkSession, tables_dir: str, phi: float = 0.01) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    return sketches.heavy_hitters(con, "cmte_id", phi)


def stratified_contribution_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                                   seed: int = 7) -> DataFrame:
    return sketches.bernoulli_sample(_ded(spark, tables_dir), fraction, seed)


# ---- audits ----------------------------------------------------------------------------------

def duplicate_transaction_profile(spark: SparkSession, tables_dir: str, n: int | None = 200) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    return audits.duplicate_transaction_profile(con, n)


def _first_values(df: DataFrame, column: str, n: int) -> list:
    """The first ``n`` non-NULL values of an already ordered report (a small, bounded read)."""
    return [r[0] for r in df.where(F.col(column).isNotNull()).select(column).limit(n).collect()]


def inspect_transactions(spark: SparkSession, tables_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    if ids is None:
        ids = _first_values(audits.duplicate_transaction_profile(con, None), "tran_id", 3)
    return audits.inspect_transactions(con, ids)


def committee_candidate_profile(spark: SparkSession, tables_dir: str, keep: str = "unique",
                                n: int | None = 200) -> DataFrame:
    (cand,) = _read(spark, tables_dir, "candidates")
    return audits.committee_candidate_profile(cand, keep, n)


def inspect_committee_candidates(spark: SparkSession, tables_dir: str,
                                 ids: Sequence[str] | None = None) -> DataFrame:
    (cand,) = _read(spark, tables_dir, "candidates")
    if ids is None:
        ids = _first_values(audits.committee_candidate_profile(cand, "repeated", None), "cand_pcc", 3)
    return audits.inspect_committee_candidates(cand, ids)


def fact_duplicate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.fact_duplicate_check(senate_out_of_state_fact(spark, tables_dir))


def fact_lookup(spark: SparkSession, tables_dir: str, tran_id: str | None = None) -> DataFrame:
    fact = senate_out_of_state_fact(spark, tables_dir)
    if tran_id is None:
        repeated = audits.fact_duplicate_check(fact).orderBy(F.desc("records"), F.asc("tran_id"))
        found = _first_values(repeated, "tran_id", 1) or _first_values(fact.orderBy("tran_id"), "tran_id", 1)
        tran_id = found[0] if found else ""
    return audits.fact_lookup(fact, tran_id)


def input_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    con, cand, cmte = _read(spark, tables_dir, "contributions", "candidates", "committees")
    return audits.input_null_profile({"contributions": con, "candidates": cand, "committees": cmte})


def treasurer_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    (cmte,) = _read(spark, tables_dir, "committees")
    return audits.treasurer_fanout_audit(cmte)


def orphan_filers(spark: SparkSession, tables_dir: str) -> DataFrame:
    con, cand, cmte = _read(spark, tables_dir, "contributions", "candidates", "committees")
    a, b = bounded_count(cand), bounded_count(cmte)
    return audits.orphan_filers(con, cand, cmte, None if a is None or b is None else a + b)


def filer_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    con, cmte = _read(spark, tables_dir, "contributions", "committees")
    return audits.filer_id_variants(con, cmte, bounded_count(cmte))


def repeated_row_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    return audits.repeated_row_profile(con)


def late_loaded_contributions(spark: SparkSession, tables_dir: str, d: int = 90) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    return audits.late_loaded_contributions(con, d)


def candidate_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    (cand,) = _read(spark, tables_dir, "candidates")
    return audits.candidate_key_audit(cand)


def contribution_validation_report(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rows and money breaking each format rule.

    Violating rows are first written, tagged with the rules they break, to
    ``quarantine_dir`` (a fresh folder under the work root by default); the
    report is computed from that stored copy, which is a small part of the input.
    """
    con, cand, cmte = _read(spark, tables_dir, "contributions", "candidates", "committees")
    known = audits.known_filer_ids(cand, cmte)
    if bounded_count(cand) is not None and bounded_count(cmte) is not None:
        known = F.broadcast(known)
    quarantine_dir = quarantine_dir or new_work_dir(spark, "quarantine")
    tagged = audits.tag_violations(con, known)
    tagged.where(F.size("rules") > 0).write.mode("errorifexists").parquet(quarantine_dir)
    return audits.validation_report(spark, spark.read.parquet(quarantine_dir))


# ---- bulk-file loads and published tables -----------------------------------------------

def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lines,) = _read(spark, tables_dir, "contribution_lines")
    return bulk_lines.line_quality(bulk_lines.classify_lines(lines))


def load_contribution_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw lines; store the typed records and, beside them, the rejected lines with a reason.

    Both tables are published together under ``out_dir`` (a fresh folder under
    the work root by default); the stored records are returned.
    """
    (lines,) = _read(spark, tables_dir, "contribution_lines")
    out_dir = out_dir or new_work_dir(spark, "contribution_lines")
    # Both outputs read one parse of the lines; the persisted copy also keeps the optimizer from
    # pushing the validity test below the parse, where it would split each line once per field test.
    classified = bulk_lines.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.publish(spark, out_dir, [
            ("records", lambda _: bulk_lines.parsed_records(classified)),
            ("rejected_lines", lambda _: bulk_lines.rejected_lines(classified)),
        ])
    finally:
        classified.unpersist()
    return store.read_current(spark, out_dir, "records")


def upsert_contribution_lines(spark: SparkSession, tables_dir: str, batch_ts: dt.datetime | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Merge the parsed batch into contributions by record id and publish the new table version.

    ``batch_ts`` is the load time given to merged records; by default the
    latest load time already in contributions.
    """
    con, lines = _read(spark, tables_dir, "contributions", "contribution_lines")
    out_dir = out_dir or new_work_dir(spark, "contributions")
    classified = bulk_lines.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    batch = bulk_lines.latest_per_record(bulk_lines.parsed_records(classified))
    ts = (F.lit(batch_ts.isoformat(sep=" ")).cast("timestamp") if batch_ts is not None
          else F.lit(con.agg(F.max("load_ts")).first()[0]).cast("timestamp"))
    try:
        store.publish(spark, out_dir, [("contributions", lambda _: bulk_lines.merge_records(con, batch, ts))])
    finally:
        classified.unpersist()
    return store.read_current(spark, out_dir, "contributions")


def contribution_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each contribution record, stored as the named table ``contribution_version_history``.

    A further run over the same tables reads the stored history.
    """
    con, lines = _read(spark, tables_dir, "contributions", "contribution_lines")
    return named_table(spark, "contribution_version_history", tables_dir, ["contributions", "contribution_lines"], {},
                       lambda: history.contribution_version_history(con, bulk_lines.parsed_records(bulk_lines.classify_lines(lines))))


def batch_impact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How merging the raw lines would change each candidate's out-of-state donors and money; nothing is merged."""
    con, cand, lines = _read(spark, tables_dir, "contributions", "candidates", "contribution_lines")
    batch = bulk_lines.latest_per_record(bulk_lines.parsed_records(bulk_lines.classify_lines(lines)))
    merged = bulk_lines.merge_records(con, batch, F.lit(None).cast("timestamp"))
    return reports.totals_change(candidate_totals(spark, tables_dir), reports.candidate_totals(facts.out_of_state_rows(merged, cand)))


def publish_dashboard_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             offices: Sequence[str] | None = ("S",)) -> DataFrame:
    """Store the fact and both grouped tables derived from it; one row per stored table."""
    con, cand = _read(spark, tables_dir, "contributions", "candidates")
    out_dir = out_dir or new_work_dir(spark, "dashboard")
    return publishing.publish_dashboard_tables(spark, con, cand, out_dir, offices)


def incremental_fact_refresh(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                             state_dir: str | None = None) -> DataFrame:
    """Bring the stored Senate fact under ``state_dir`` up to the rows loaded by ``as_of``.

    With a fresh ``state_dir`` (the default) this is a full build; with the
    folder of an earlier refresh only the rows loaded since are processed.
    """
    con, cand = _read(spark, tables_dir, "contributions", "candidates")
    state_dir = state_dir or new_work_dir(spark, "fact_refresh")
    return publishing.refresh_fact(spark, con, cand, state_dir, as_of, ("S",))


# ---- streaming ------------------------------------------------------------------------------
# Each job reads contributions as a stream of Parquet files: ``landing_dir`` when given (a folder
# that receives new files), else the contributions table (a file or a folder of files) of ``tables_dir``.  It processes all
# available input, then returns the maintained table.  Output and checkpoints live under
# ``work_dir`` (a fresh folder by default); rerunning with the same ``work_dir`` resumes.

def _stream(spark: SparkSession, tables_dir: str, landing_dir: str | None) -> DataFrame:
    ensure_conf(spark)
    if landing_dir:
        return contribution_stream(spark, landing_dir)
    # written as a pattern, as a stream takes a plain path for a folder only
    return contribution_stream(spark, f"{tables_dir.rstrip('/')}/contributions.parque[t]")


def streaming_dedup_contributions(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                                  work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "stream")
    return streams.run_append(spark, streams.dedup_stream(_stream(spark, tables_dir, landing_dir)),
                              work_dir, "dedup_contributions")


def streaming_late_rows(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                        work_dir: str | None = None, days: int = 90) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "stream")
    return streams.run_append(spark, streams.late_rows_stream(_stream(spark, tables_dir, landing_dir), days),
                              work_dir, "late_rows")


def streaming_daily_receipts(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                             work_dir: str | None = None, days: int = 90) -> DataFrame:
    """On-time daily receipts per filer; the late rows go to the side output ``late_rows``."""
    work_dir = work_dir or new_work_dir(spark, "stream")
    src = _stream(spark, tables_dir, landing_dir)
    streams.run_append(spark, streams.late_rows_stream(src, days), work_dir, "late_rows")
    return streams.run_update(spark, streams.daily_receipts_stream(src, days), work_dir, "daily_receipts",
                              ["cmte_id", "transaction_dt"], ["records", "total_amt"])


def streaming_out_of_state_rows(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                                work_dir: str | None = None) -> DataFrame:
    (cand,) = _read(spark, tables_dir, "candidates")
    work_dir = work_dir or new_work_dir(spark, "stream")
    return streams.run_append(spark, streams.out_of_state_stream(_stream(spark, tables_dir, landing_dir), cand),
                              work_dir, "out_of_state_rows")


def streaming_candidate_totals(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                               work_dir: str | None = None) -> DataFrame:
    (cand,) = _read(spark, tables_dir, "candidates")
    work_dir = work_dir or new_work_dir(spark, "stream")
    rows = streams.out_of_state_stream(_stream(spark, tables_dir, landing_dir), cand)
    return streams.candidate_totals_view(*_maintained_totals(spark, rows, work_dir, reports.CANDIDATE_KEYS))


def streaming_candidate_donor_state_totals(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                                           work_dir: str | None = None) -> DataFrame:
    """The second dashboard table without its whole-table measures."""
    (cand,) = _read(spark, tables_dir, "candidates")
    work_dir = work_dir or new_work_dir(spark, "stream")
    rows = streams.out_of_state_stream(_stream(spark, tables_dir, landing_dir), cand)
    keys = [*reports.CANDIDATE_KEYS, "donor_state"]
    return streams.totals_view(*_maintained_totals(spark, rows, work_dir, keys), keys)


def _maintained_totals(spark: SparkSession, rows: DataFrame, work_dir: str, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The maintained tables of sums and of distinct donors per ``keys``."""
    sums = streams.run_update(spark, streams.candidate_sums_stream(rows, keys), work_dir, "candidate_sums", keys,
                              ["contributions", *BUCKET_COLUMNS])
    return sums, streams.run_update(spark, streams.candidate_donors_stream(rows, keys), work_dir, "candidate_donors", keys, ["donors"])


def streaming_duplicate_alerts(spark: SparkSession, tables_dir: str, landing_dir: str | None = None,
                               work_dir: str | None = None) -> DataFrame:
    """Transaction ids on several rows; the table ``alerts`` under ``work_dir`` gets each one with its second row."""
    work_dir = work_dir or new_work_dir(spark, "stream")
    src = _stream(spark, tables_dir, landing_dir)
    alerts = streams.run_append(spark, streams.second_rows_stream(src), work_dir, "alerts")
    counts = streams.run_update(spark, streams.row_counts_stream(src), work_dir, "row_counts", ["tran_id"], ["records"])
    amounts = streams.run_update(spark, streams.distinct_amounts_stream(src), work_dir, "distinct_amounts",
                                 ["tran_id"], ["tx_amounts"])
    return streams.duplicate_alerts_view(alerts, counts, amounts)


# ---- entity resolution ----------------------------------------------------------------------

def committee_candidate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    cand, cmte = _read(spark, tables_dir, "candidates", "committees")
    return identity.committee_candidate_components(cand, cmte)


def committee_family_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated receipts rolled up per family of linked candidate and committee ids."""
    con, cand, cmte = _read(spark, tables_dir, "contributions", "candidates", "committees")
    return identity.committee_family_receipts(identity.committee_candidate_components(cand, cmte),
                                              dimensions.dedup_contributions(con))


def donor_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    (con,) = _read(spark, tables_dir, "contributions")
    return identity.donor_identity_clusters(con)


def excess_contributions(spark: SparkSession, tables_dir: str, limit: Decimal = compliance.LIMIT) -> DataFrame:
    """People who gave one candidate's committee more than the legal limit for one election."""
    con, cand = _read(spark, tables_dir, "contributions", "candidates")
    return compliance.excess_contributions(con, cand, identity.donor_identity_clusters(con), limit)


def resolved_donor_counts_by_candidate(spark: SparkSession, tables_dir: str,
                                       offices: Sequence[str] | None = ("S",)) -> DataFrame:
    """Out-of-state donors per candidate group counted two ways: by the exact donor key, and by
    resolved identity (records linked by normalized name with ZIP area or employer)."""
    (con,) = _read(spark, tables_dir, "contributions")
    clusters = identity.donor_identity_clusters(con)
    rows = _rows(spark, tables_dir, offices, extra=FACT_EXTRAS)
    # clusters are made of all records, but only those of the reported filers are looked up in them
    reported = con.join(rows.select(F.col("filer_id").alias("cmte_id")).distinct(), "cmte_id", "left_semi")
    return identity.resolved_donor_counts(rows, identity.record_clusters(reported, clusters), reports.CANDIDATE_KEYS)


# ---- learned and statistical jobs -----------------------------------------------------------

def _coded(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Both tables with donor types; the names in the one keyed by hand tell most about the rare types."""
    names = ["contributions", "paper_contributions"]
    return dict(zip(names, _read(spark, tables_dir, *names)))


def entity_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a donor-type classifier on the coded records; predict the blank or unknown codes."""
    sources = _coded(spark, tables_dir)
    columns = ["sub_id", "entity_tp", "name", "employer", "occupation", "transaction_tp"]
    con, paper = (models.coded_records(records).select(columns) for records in sources.values())
    return models.fill_entity_types(models.train_entity_type_model(con.union(paper)), sources["contributions"])


def entity_type_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the donor-type classifier does on records of ZIP areas that it has not seen, per code."""
    return models.entity_type_accuracy(_coded(spark, tables_dir))


def donor_match_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People behind the contribution records, by a model learned from pairs of records that reviewers compared."""
    con, paper, reviewed = _read(spark, tables_dir, "contributions", "paper_contributions", "record_pairs")
    columns = ["sub_id", "name", "city", "state", "zip_code", "employer", "occupation"]
    return donor_matching.matched_people(con.select(columns).union(paper.select(columns)), reviewed)


def amount_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.amount_anomaly_scores(_ded(spark, tables_dir))


def receipts_forecast(spark: SparkSession, tables_dir: str, end_date: str = "2020-12-31",
                      offices: Sequence[str] | None = ("S",), fit_days: int = models.FIT_DAYS,
                      horizon: int = models.HORIZON_DAYS) -> DataFrame:
    """Daily out-of-state receipts per candidate projected ``horizon`` days past ``end_date``.

    Candidates who never had such receipts are included, with a forecast of zero.
    """
    every = candidate_dim(spark, tables_dir, offices, wide=True).toDF("candidate_id", "candidate", "filer_state", "office")
    rows = _rows(spark, tables_dir, offices, extra=["transaction_dt"]).unionByName(every, allowMissingColumns=True)
    return models.receipts_forecast(rows, reports.CANDIDATE_KEYS, end_date, fit_days, horizon)
