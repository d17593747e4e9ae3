"""Data-quality audits of the inputs and of the built facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions.expressions import ENTITY_CODES
from flowlens.operators.relational import filter_in, key_profile, top_rows
from flowlens.plans.dimensions import dedup_contributions

AMT = "transaction_amt"
CYCLE_START, CYCLE_END = "2019-01-01", "2020-12-31"


def duplicate_transaction_profile(con: DataFrame, n: int | None = 200) -> DataFrame:
    """Transaction ids on more than one raw row, with rows and distinct amounts; most rows first."""
    p = key_profile(con, "tran_id", "records", [("tx_amounts", AMT)]).where(F.col("records") > 1)
    return top_rows(p, [F.desc("records"), F.asc_nulls_last("tran_id")], n)


def inspect_transactions(con: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Every raw row of the listed transaction ids, in id order."""
    return filter_in(con, "tran_id", ids).orderBy("tran_id")


def committee_candidate_profile(cand: DataFrame, keep: str = "unique", n: int | None = 200) -> DataFrame:
    """Rows and distinct candidate ids per principal committee.

    ``keep="unique"`` keeps committees on exactly one row; ``"repeated"`` those on more.
    """
    p = key_profile(cand, "cand_pcc", "records", [("multiple_cands", "cand_id")])
    if keep == "unique":
        p = p.where(F.col("records") == 1)
    elif keep == "repeated":
        p = p.where(F.col("records") > 1)
    else:
        raise ValueError("keep must be 'unique' or 'repeated'")
    return top_rows(p, [F.desc("records"), F.asc_nulls_last("cand_pcc")], n)


def inspect_committee_candidates(cand: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Every candidate row of the listed principal committees, by committee then candidate."""
    return filter_in(cand, "cand_pcc", ids).orderBy("cand_pcc", "cand_id")


def fact_duplicate_check(fact: DataFrame) -> DataFrame:
    """Transaction ids repeated in a fact after deduplication and matching."""
    return fact.groupBy("tran_id").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") > 1)


def fact_lookup(fact: DataFrame, tran_id: str) -> DataFrame:
    """The fact rows of one transaction id."""
    return fact.where(F.col("tran_id") == tran_id)


def input_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and empty-string counts of every column of every table, one pass per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias("n__" + f.name))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count(F.when(F.col(f.name) == "", 1)).alias("b__" + f.name))
        one = df.agg(*aggs)
        entries = [F.struct(F.lit(f.name).alias("column_name"), F.col("n__" + f.name).alias("null_count"),
                            (F.col("b__" + f.name) if isinstance(f.dataType, T.StringType)
                             else F.lit(0).cast("long")).alias("blank_count"))
                   for f in df.schema.fields]
        parts.append(one.select(F.lit(name).alias("table_name"), F.col("__rows").alias("rows"),
                                F.explode(F.array(*entries)).alias("e"))
                     .select("table_name", "e.column_name", "rows", "e.null_count", "e.blank_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def treasurer_fanout_audit(cmte: DataFrame) -> DataFrame:
    """Committee ids with more than one distinct descriptive row (NULLs equal)."""
    g = cmte.groupBy("cmte_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct("cmte_nm", "tres_nm", "cmte_st")).alias("variants"),
        F.count_distinct("tres_nm").alias("treasurers"))
    return g.where(F.col("variants") > 1)


def known_filer_ids(cand: DataFrame, cmte: DataFrame) -> DataFrame:
    """Distinct ids that name a filer: candidate ids and committee ids."""
    return (cand.select(F.col("cand_id").alias("known_id"))
            .union(cmte.select(F.col("cmte_id").alias("known_id")))
            .where(F.col("known_id").isNotNull()).distinct())


def orphan_filers(con: DataFrame, cand: DataFrame, cmte: DataFrame, dims_bound: int | None = None) -> DataFrame:
    """Filer ids matching neither a candidate id nor a committee id exactly, with rows and money."""
    per_filer = con.groupBy("cmte_id").agg(F.count(F.lit(1)).alias("records"), F.sum(AMT).alias("total_amt"))
    known = known_filer_ids(cand, cmte)
    if dims_bound is not None:
        known = F.broadcast(known)
    return per_filer.join(known, per_filer["cmte_id"] == known["known_id"], "left_anti")


def filer_id_variants(con: DataFrame, cmte: DataFrame, cmte_bound: int | None = None) -> DataFrame:
    """Filer ids that differ from a known committee id only by letter case or surrounding spaces."""
    ids = cmte.select(F.col("cmte_id").alias("known_id")).where(F.col("known_id").isNotNull()).distinct()
    if cmte_bound is not None:
        ids = F.broadcast(ids)
    per_filer = con.groupBy(F.col("cmte_id").alias("raw_id")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(AMT).alias("total_amt"))
    unknown = per_filer.join(ids, per_filer["raw_id"] == ids["known_id"], "left_anti")
    canon = unknown.withColumn("canonical_id", F.upper(F.trim(F.col("raw_id"))))
    matched = canon.join(ids, canon["canonical_id"] == ids["known_id"], "left_semi")
    return matched.select("raw_id", "canonical_id", "records", "total_amt")


def repeated_row_profile(con: DataFrame) -> DataFrame:
    """Per filer: raw rows, distinct record ids, rows left by the deduplication, and the differences."""
    raw = con.groupBy("cmte_id").agg(F.count(F.lit(1)).alias("records"),
                                    F.count_distinct("sub_id").alias("distinct_sub_ids"))
    ded = dedup_contributions(con).groupBy(F.col("cmte_id").alias("__c")).agg(F.count(F.lit(1)).alias("dedup_rows"))
    j = raw.join(ded, raw["cmte_id"].eqNullSafe(ded["__c"]), "left")
    return j.select("cmte_id", "records", "distinct_sub_ids",
                    F.coalesce("dedup_rows", F.lit(0)).alias("dedup_rows"),
                    (F.col("records") - F.col("distinct_sub_ids")).alias("exact_repeats"),
                    (F.col("distinct_sub_ids") - F.coalesce("dedup_rows", F.lit(0))).alias("rereported"))


def utc_date(ts: str | F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def load_delay_days(dt: str = "transaction_dt", ts: str = "load_ts") -> F.Column:
    return F.datediff(utc_date(ts), F.col(dt)).cast("int")


def late_rows(con: DataFrame, days: int = 90) -> DataFrame:
    """Raw records (each record id once) loaded more than ``days`` days after their transaction date."""
    recs = (con.select("sub_id", "cmte_id", "tran_id", "transaction_dt", AMT, "load_ts").distinct()
            .where(F.col("transaction_dt").isNotNull())
            .withColumn("delay_days", load_delay_days()))
    return recs.where(F.col("delay_days") > days)


def late_loaded_contributions(con: DataFrame, days: int = 90) -> DataFrame:
    """Per filer: records loaded long after their transaction date, their money and the longest delay."""
    return late_rows(con, days).groupBy("cmte_id").agg(
        F.count(F.lit(1)).alias("late_rows"), F.sum(AMT).alias("late_amount"),
        F.max("delay_days").cast("int").alias("max_delay_days"))


def candidate_key_audit(cand: DataFrame) -> DataFrame:
    """Candidate ids on more than one row, with distinct full rows and distinct committees."""
    g = cand.groupBy("cand_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.struct(*cand.columns)).alias("variants"),
        F.count_distinct("cand_pcc").alias("pccs"))
    return g.where(F.col("records") > 1)


# The validation rules, in report order.
VALIDATION_RULES = ["bad_state", "bad_date", "missing_amount", "missing_tran_id", "unknown_entity_tp", "unknown_filer"]


def tag_violations(con: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Contribution rows with ``rules``: the names of the format rules each row breaks."""
    known = known_ids.select(F.col("known_id").alias("__known"))
    j = con.join(known, con["cmte_id"] == known["__known"], "left")
    st, dt, et = F.col("state"), F.col("transaction_dt"), F.col("entity_tp")
    checks = {
        "bad_state": st.isNull() | ~st.rlike(r"^[A-Z]{2}\z"),
        "bad_date": dt.isNull() | (dt < F.lit(CYCLE_START).cast("date")) | (dt > F.lit(CYCLE_END).cast("date")),
        "missing_amount": F.col(AMT).isNull(),
        "missing_tran_id": F.col("tran_id").isNull(),
        "unknown_entity_tp": et.isNull() | ~et.isin(ENTITY_CODES),
        "unknown_filer": F.col("__known").isNull(),
    }
    rules = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in VALIDATION_RULES]), lambda x: x.isNotNull())
    return j.withColumn("rules", rules).drop("__known")


def validation_report(spark: SparkSession, violations: DataFrame) -> DataFrame:
    """Six rows, one per rule: violating rows and their non-NULL money (0 if none).

    Reads only the violating rows, which are a small part of the input.
    """
    per_rule = (violations.select(F.explode("rules").alias("rule"), AMT)
                .groupBy("rule").agg(F.count(F.lit(1)).alias("rows"), F.sum(AMT).alias("amount")))
    names = spark.createDataFrame([(r,) for r in VALIDATION_RULES], "rule string")
    return (names.join(per_rule, "rule", "left")
            .select("rule", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("amount", F.lit(0)).cast("decimal(24,2)").alias("amount")))
