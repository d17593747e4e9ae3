"""Stateful jobs: restarts, incremental refreshes and re-applied batches give the full-rebuild result."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from flowlens import jobs
from flowlens.plans import facts
from flowlens.sources.schemas import CONTRIBUTIONS
from flowlens.sources.tables import conform, read_input
from flowlens.streaming import pipelines as streams
from flowlens.streaming import sinks
from flowlens.streaming.sinks import contribution_stream

from helpers import assert_same_rows, spark_rows


def _split_by_load_time(spark, tables, cut):
    """Write the contributions rows loaded up to ``cut`` and after it as two landing batches."""
    con = read_input(spark, tables, "contributions")
    early = con.where(F.col("load_ts") <= F.lit(cut).cast("timestamp"))
    late = con.where(~(F.col("load_ts") <= F.lit(cut).cast("timestamp")))
    return early, late


def _median_load_ts(spark, tables):
    con = read_input(spark, tables, "contributions")
    return con.select(F.percentile_approx("load_ts", 0.5)).first()[0].isoformat(sep=" ")


def test_stream_restart_gives_full_result(spark, sf001):
    work = tempfile.mkdtemp(prefix="flowlens-stream-")
    landing = f"{work}/landing"
    cut = _median_load_ts(spark, sf001)
    early, late = _split_by_load_time(spark, sf001, cut)
    early.repartitionByRange(3, "load_ts").write.parquet(landing)
    first = jobs.streaming_candidate_totals(spark, sf001, landing_dir=landing, work_dir=f"{work}/state")
    assert first.count() > 0
    late.repartitionByRange(3, "load_ts").write.mode("append").parquet(landing)
    resumed = jobs.streaming_candidate_totals(spark, sf001, landing_dir=landing, work_dir=f"{work}/state")
    full = jobs.candidate_totals(spark, sf001)
    assert_same_rows(spark_rows(resumed), spark_rows(full), context="resumed stream")


def test_stream_in_small_batches(spark, sf001):
    work = tempfile.mkdtemp(prefix="flowlens-stream-")
    landing = f"{work}/landing"
    read_input(spark, sf001, "contributions").repartitionByRange(6, "load_ts").write.parquet(landing)
    src = contribution_stream(spark, landing, max_files_per_trigger=1)
    alerts = streams.duplicate_alerts_view(
        streams.run_append(spark, streams.second_rows_stream(src), work, "alerts"),
        streams.run_update(spark, streams.row_counts_stream(src), work, "counts", ["tran_id"], ["records"]),
        streams.run_update(spark, streams.distinct_amounts_stream(src), work, "amounts", ["tran_id"], ["tx_amounts"]))
    one_batch = jobs.streaming_duplicate_alerts(spark, sf001)
    assert_same_rows(spark_rows(alerts), spark_rows(one_batch), context="alerts in batches")
    rows = streams.run_append(spark, streams.out_of_state_stream(src, read_input(spark, sf001, "candidates")),
                              work, "rows")
    fact = jobs.out_of_state_fact(spark, sf001).select(*streams.FACT_ROW_COLUMNS)
    assert_same_rows(spark_rows(rows), spark_rows(fact), context="fact rows in batches")


def test_alerts_come_with_the_second_row(spark, tmp_path):
    def arrive(*rows: tuple) -> dict:
        table = spark.createDataFrame([(tran_id, dt.datetime(2020, 1, day)) for tran_id, day in rows], "tran_id string, load_ts timestamp")
        conform(table.select(*(F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CONTRIBUTIONS)),
                CONTRIBUTIONS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = streams.second_rows_stream(contribution_stream(spark, f"{tmp_path}/in"))
        return {(r.tran_id, r.first_alert_ts.day) for r in streams.run_append(spark, stream, str(tmp_path), "alerts").collect()}

    assert arrive(("a", 1), ("b", 2), ("b", 2), (None, 1), (None, 1)) == {("b", 2)}
    assert arrive(("a", 5), ("b", 6), ("c", 6)) == {("b", 2), ("a", 5)}
    assert arrive(("a", 7), ("a", 3)) == {("b", 2), ("a", 5), ("a", 3)}  # loaded before the second row, so its time is corrected


def test_alerts_keep_many_ids_in_one_state_entry(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "ALERT_GROUPS", 4)
    for day, ids in ((1, range(50)), (2, range(0, 50, 2))):
        table = spark.createDataFrame([(f"t{k}", dt.datetime(2020, 1, day)) for k in ids], "tran_id string, load_ts timestamp")
        conform(table.select(*(F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CONTRIBUTIONS)),
                CONTRIBUTIONS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = streams.second_rows_stream(contribution_stream(spark, f"{tmp_path}/in"))
        query = sinks.append_to_table(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        sinks.run_to_end(query)
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
    alerts = sinks.read_or_empty(spark, f"{tmp_path}/out", stream.schema).collect()
    assert sorted((r.tran_id, r.first_alert_ts.day) for r in alerts) == sorted((f"t{k}", 2) for k in range(0, 50, 2))


def test_updated_table_is_compacted(spark, sf0001, tmp_path):
    read_input(spark, sf0001, "contributions").repartitionByRange(7, "load_ts").write.parquet(f"{tmp_path}/in")
    stream = streams.row_counts_stream(contribution_stream(spark, f"{tmp_path}/in", max_files_per_trigger=1))
    sinks.run_to_end(sinks.update_table(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", ["tran_id"], compact_every=2))
    assert sorted(p.name for p in (tmp_path / "out" / "changes").glob("batch_id=*")) == ["batch_id=4", "batch_id=5", "batch_id=6"]
    got = sinks.current_rows(spark, f"{tmp_path}/out", ["tran_id"], ["records"], stream.schema)
    want = read_input(spark, sf0001, "contributions").where("tran_id is not null").groupBy("tran_id").count()
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_refresh_in_two_steps_equals_full_build(spark, sf001):
    state = tempfile.mkdtemp(prefix="flowlens-refresh-") + "/state"
    cut = dt.datetime.fromisoformat(_median_load_ts(spark, sf001))
    jobs.incremental_fact_refresh(spark, sf001, as_of=cut, state_dir=state)
    stepped = jobs.incremental_fact_refresh(spark, sf001, as_of=None, state_dir=state)
    full = jobs.out_of_state_fact(spark, sf001)
    assert stepped.columns == full.columns
    assert_same_rows(spark_rows(stepped), spark_rows(full), context="two-step refresh")


def test_refresh_at_cut_equals_fact_of_loaded_rows(spark, sf001):
    cut = dt.datetime.fromisoformat(_median_load_ts(spark, sf001))
    got = jobs.incremental_fact_refresh(spark, sf001, as_of=cut)
    con = read_input(spark, sf001, "contributions").where(F.col("load_ts") <= F.lit(cut.isoformat(sep=" ")).cast("timestamp"))
    want = facts.out_of_state_fact(con, read_input(spark, sf001, "candidates"))
    assert_same_rows(spark_rows(got), spark_rows(want), context="refresh at cut")


def test_upsert_twice_is_idempotent(spark, sf001):
    ts = dt.datetime(2021, 3, 1, 12, 0, 0)
    once = jobs.upsert_contribution_lines(spark, sf001, batch_ts=ts)
    out = tempfile.mkdtemp(prefix="flowlens-upsert-")
    # the merged table becomes the contributions of a second folder, and the same batch is applied again
    once.write.parquet(f"{out}/contributions.parquet")
    spark.read.parquet(f"{sf001}/contribution_lines.parquet").write.parquet(f"{out}/contribution_lines.parquet")
    twice = jobs.upsert_contribution_lines(spark, out, batch_ts=ts)
    assert_same_rows(spark_rows(twice), spark_rows(once), context="upsert applied twice")


def test_publish_twice_gives_same_tables(spark, sf001):
    root = tempfile.mkdtemp(prefix="flowlens-publish-") + "/dash"
    a = spark_rows(jobs.publish_dashboard_tables(spark, sf001, out_dir=root))
    from flowlens.sources import store
    first = {t: spark_rows(store.read_current(spark, root, t)) for t in ("candidate_totals", "out_of_state_fact")}
    b = spark_rows(jobs.publish_dashboard_tables(spark, sf001, out_dir=root))
    assert sorted(a) == sorted(b)
    for t, rows in first.items():
        assert_same_rows(spark_rows(store.read_current(spark, root, t)), rows, context=t)


def _tables(spark, tables, con, cand=None):
    """A folder of tables, each stored as a folder of several files."""
    out = tempfile.mkdtemp(prefix="flowlens-tables-")
    con.repartition(4).write.parquet(f"{out}/contributions.parquet")
    (cand or read_input(spark, tables, "candidates")).repartition(2).write.parquet(f"{out}/candidates.parquet")
    return out


def test_streams_read_tables_of_several_files(spark, sf0001):
    out = _tables(spark, sf0001, read_input(spark, sf0001, "contributions"))
    for job in (jobs.streaming_dedup_contributions, jobs.streaming_late_rows, jobs.streaming_daily_receipts,
                jobs.streaming_out_of_state_rows, jobs.streaming_candidate_totals, jobs.streaming_candidate_donor_state_totals,
                jobs.streaming_duplicate_alerts):
        want = spark_rows(job(spark, sf0001))
        assert want
        if job is jobs.streaming_late_rows:  # any row of a record may stand for it
            assert len(spark_rows(job(spark, out))) == len(want)
        else:
            assert_same_rows(spark_rows(job(spark, out)), want, context=job.__name__)


def test_refresh_after_changes_equals_full_build(spark, sf0001):
    con, cand = (read_input(spark, sf0001, t) for t in ("contributions", "candidates"))
    state = tempfile.mkdtemp(prefix="flowlens-refresh-") + "/state"
    some = cand.where("cand_office = 'S' and pmod(xxhash64(cand_id), 2) = 0")
    amended = con.withColumn("transaction_amt", F.when(F.col("sub_id") % 3 == 0, F.lit(12)).otherwise(F.col("transaction_amt")).cast("decimal(14,2)"))
    late = con.withColumn("load_ts", F.lit("2020-01-01").cast("timestamp"))
    steps = [(con, some), (con, cand), (amended, cand), (late.where("sub_id % 2 = 0"), cand), (late, cand), (late, cand)]
    try:
        for k, (rows, candidates) in enumerate(steps):
            # a load time must mean the same moment in any session's zone
            spark.conf.set("spark.sql.session.timeZone", ("UTC", "Asia/Tokyo")[k % 2])
            tables = _tables(spark, sf0001, rows, candidates)
            got = spark_rows(jobs.incremental_fact_refresh(spark, tables, state_dir=state)) if k != 3 else spark_rows(
                jobs.incremental_fact_refresh(spark, tables, state_dir=(state := state + "-late")))
            assert_same_rows(got, spark_rows(jobs.out_of_state_fact(spark, tables)), context=f"step {k}")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_unreadable_manifest_is_no_empty_one(spark, tmp_path):
    from flowlens.sources import store
    assert store.read_manifest(spark, str(tmp_path)) is None
    with pytest.raises(Exception):
        store.read_manifest(spark, "nosuchstore://place")


def test_carriage_returns_at_line_ends(spark):
    from flowlens.sources.bulk_lines import classify_lines
    # lines made up for the test
    line = "|".join(["C1"] + [""] * 19 + ["77"])
    texts = [line, line + "\r", line + "\r\r", "", "\r", "\r\r", line + "\n"]
    rows = spark.createDataFrame([("f", k, t) for k, t in enumerate(texts)], "file_name string, line_no long, line string")
    assert [r.kind for r in classify_lines(rows).orderBy("line_no").collect()] == ["valid", "valid", "invalid", "empty", "empty", "invalid", "invalid"]
